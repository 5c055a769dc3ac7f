"""Small test tables for the corpus tests. All texts are synthetic."""

import random
import string
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripmosaic.sources.small import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row document key hash count size target position epoch fingerprint keeper kept lines surplus model "
    "blob path host rule data copies digest node wrapper keep n slice _salt"
).split()

_word_rng = random.Random(0)
WORDS = [
    "".join(_word_rng.choices(string.ascii_lowercase, k=_word_rng.randint(2, 8)))
    for _ in range(3_000)
]


def random_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences whose word frequencies follow a Zipf distribution."""
    rng = random.Random(seed)
    words = rng.choices(
        WORDS, [1 / rank for rank in range(1, len(WORDS) + 1)], k=num_words
    )
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def document_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Expand (doc_id, text[, lang[, source]]) tuples to the full five-column document schema."""
    return [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, document_rows(rows), DOCUMENT_SCHEMA).coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `a.map`",
    )


def write_table(directory: Path, name: str, df: DataFrame) -> None:
    pq.write_table(df.toArrow(), directory / f"{name}.parquet")


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table: pa.Table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def reachable_nodes(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
