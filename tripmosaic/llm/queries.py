"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmosaic.functions.expressions import texts
from tripmosaic.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    line_dedup,
    mixing,
    quality,
    simhash,
    substring_dedup,
    url_filter,
)
from tripmosaic.llm.corpus import WORD_COUNT
from tripmosaic.sources.raw import read_parquet
from tripmosaic.sources.scratch import materialise
from tripmosaic.sources.workspace import Workspace

# Assigned round-robin to sources in code-point order.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{table}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    return simhash.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, ordered by first position."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialise(docs.selectExpr("doc_id", "source", f"{WORD_COUNT} AS size"))
    plan = mixing.plan_mix(sizes, mixing.Schedule.sharpening(sizes, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "row.source",
        "size(positions) AS copies",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing up to 10% of its characters to differ."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and whether it passes the filter."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return quality.classify(docs, quality.get_trusted_ids(labels)).select(
        "document.doc_id", "keep", "lang", "perplexity", "threshold", "band"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, based on the URL rules or host reputation."""
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a hash of the remaining text."""
    return line_dedup.dedupe_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "row.doc_id", "n_lines", "n_dropped", "sha2(kept, 256) AS kept_sha256"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes; return each document's bytes removed and a hash of the rest."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding boilerplate."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine >= 0.95) and the smallest ID in its connected component."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
