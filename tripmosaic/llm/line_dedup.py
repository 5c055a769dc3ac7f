"""Remove boilerplate by keeping long lines shared by several documents only in the newest document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.llm.corpus import DOCUMENT_KEY, WHITE_SPACE, ascii_lower, pack_row
from tripmosaic.llm.line_runs import LineCountStore
from tripmosaic.operators.joins import lookup_join
from tripmosaic.sources.scratch import materialise, scratch_scope
from tripmosaic.sources.workspace import Workspace

MIN_CHARS = 20
MIN_DOCS = 3
LINES_EXPR = r"split(coalesce(text, ''), '\n', -1)"


def dedupe_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    n_batches: int = 4,
) -> DataFrame:
    """Return every row of ``docs`` as the struct ``row``, with ``n_lines``, ``n_dropped`` and the ``kept`` text.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    ``min_chars`` code points that occurs in at least ``min_docs`` documents is dropped from all but the
    largest ``doc_id``. Lines are counted in ``n_batches`` batches to bound the size of each shuffle. To
    persist the counts across incremental loads, call ``hash_lines``, ``find_duplicate_lines`` and
    ``remove_lines`` with your own ``LineCountStore``.

    Null or empty text counts as one empty line. Rows that share a ``doc_id`` count as one document; a row
    with a null ``doc_id`` is not counted and loses all of its frequent lines.
    """
    with scratch_scope(docs.sparkSession) as persist:
        lines = materialise(hash_lines(docs, min_chars))
        store = LineCountStore(Workspace(docs.sparkSession), min_docs)
        occurrences = lines.select("hash", "document.doc_id")
        for batch_id in range(n_batches):
            store.add(
                occurrences.filter(f"pmod(xxhash64(doc_id), {n_batches}) = {batch_id}"),
                batch_id,
            )
        duplicates = persist(find_duplicate_lines(lines, store))
    return remove_lines(docs, duplicates)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated and ``n_chars`` updated if present.

    Text with no dropped lines is unchanged, including nulls. Text with all lines dropped becomes empty.
    """
    updated_row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return (
        dedupe_lines(docs, min_chars, min_docs).select(row.alias("row")).select("row.*")
    )


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``document``, ``line_no`` and ``hash`` for each line with at least ``min_chars`` after trimming."""
    lines = docs.selectExpr(DOCUMENT_KEY, f"{LINES_EXPR} AS lines")
    exploded = lines.selectExpr("document", "posexplode(lines) AS (line_no, line)")
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    digest = F.substring(F.unhex(F.sha2(ascii_lower(F.col("line")), 256)), 1, 16)
    return trimmed.filter(F.length("line") >= min_chars).select(
        "document", "line_no", digest.alias("hash")
    )


def find_duplicate_lines(lines: DataFrame, store: LineCountStore) -> DataFrame:
    """Return, per ``document``, the line numbers (``surplus``) of frequent lines kept in another document."""
    frequent_lines = materialise(store.frequent())
    return (
        lookup_join(lines, frequent_lines, ["hash"], frequent_lines.count())
        .filter("keeper IS NOT NULL AND NOT keeper <=> document.doc_id")
        .groupBy("document")
        .agg(F.collect_set("line_no").alias("surplus"))
    )


def remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the lines in the materialised ``duplicates`` table, returning the ``dedupe_lines`` schema."""
    n_duplicates = duplicates.selectExpr("coalesce(sum(size(surplus)), 0)").first()[0]
    joined = lookup_join(
        pack_row(docs, DOCUMENT_KEY),
        duplicates,
        ["document"],
        n_duplicates,
        salt_by="document",
    )
    kept_indices = "array_except(sequence(0, size(lines) - 1), surplus)"
    return (
        joined.selectExpr("row", "row.text", "coalesce(surplus, array()) AS surplus")
        .selectExpr("row", "surplus", f"{LINES_EXPR} AS lines")
        .selectExpr(
            "row",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(surplus)) AS n_dropped",
            rf"array_join(transform({kept_indices}, n -> lines[n]), '\n') AS kept",
        )
    )
