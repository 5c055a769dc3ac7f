"""Shared helpers for corpus operators: word tokenisation and the key for joining results to documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmosaic.operators.joins import broadcast_if_small

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_COUNT = f"bigint(coalesce(regexp_count(text, r'{WORD_PATTERN}'), 0))"

# Join key that distinguishes rows even if ``doc_id`` is null or duplicated. Struct fields compare null-safely.
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text)) AS document"
TEXT_OR_EMPTY = "coalesce(text, '') AS text"


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. ``translate`` is slow, so pure ASCII text uses ``lower`` as a fast path."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def pack_row(docs: DataFrame, *expressions: str) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.selectExpr("struct(*) AS row", *expressions)


def drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialised ``rejected_df`` on ``document``, keeping all input columns."""
    rejected_keys = broadcast_if_small(
        rejected_df.select("document"), rejected_df.count()
    )
    return (
        pack_row(docs, DOCUMENT_KEY)
        .join(rejected_keys, "document", "left_anti")
        .select("row.*")
    )
