"""Join helpers that broadcast only when a known row count allows it, and otherwise handle key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.sources.settings import shuffle_partitions

# Broadcast tables hold a few numeric columns, so this is on the order of 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
SALTS_PER_PARTITION = 4

# Bloom filter size in 64-bit words. Each key sets two bits in a single word.
FILTER_WORDS = 1_000_000
MAX_FILTERED_ROWS = 32 * FILTER_WORDS


def broadcast_if_small(table: DataFrame, table_row_count: int) -> DataFrame:
    """Hint a broadcast join if the table is small enough, and a sort-merge join otherwise.

    The hint is explicit because the optimiser estimates an exploded table to be as small as its source.
    """
    return (
        F.broadcast(table)
        if table_row_count <= MAX_BROADCAST_ROWS
        else table.hint("merge")
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    table_row_count: int,
    salt_by: str = "*",
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` with unique keys and at most ``table_row_count`` rows."""
    if table_row_count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), "left")
    return salted_lookup_join(rows, table, keys, salt_by)


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: str = "*"
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` of any size, salting the keys with a hash of ``salt_by``.

    Lookup rows are replicated only for the salts their key actually uses, so rare keys add no overhead.
    """
    keys = list(keys)
    num_salts = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    salted_rows = rows.selectExpr(
        "*", f"pmod(xxhash64({salt_by}), {num_salts}) AS _salt"
    )
    salted_table = salted_rows.select(*keys, "_salt").distinct().join(table, keys)
    return salted_rows.join(salted_table, [*keys, "_salt"], "left").drop("_salt")


def prefilter_by_keys(
    existing: DataFrame, new: DataFrame, keys: Sequence[str], new_row_count: int
) -> DataFrame:
    """Return a superset of the ``existing`` rows that share a key with ``new``, ahead of joining the two.

    A small batch uses a broadcast semi-join, which filters ``existing`` without shuffling it. A larger
    one uses a fixed-size Bloom filter. If the batch would saturate the filter, no rows are removed.
    """
    if new_row_count <= MAX_BROADCAST_ROWS:
        return existing.join(F.broadcast(new.select(*keys)), list(keys), "left_semi")
    if new_row_count > MAX_FILTERED_ROWS:
        return existing
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({key_hash}, {FILTER_WORDS}) AS _word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 50)
    )
    bloom_filter = new.groupBy(word_index).agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    probed = existing.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return probed.filter(f"({bitmask}) & ~_bits = 0").drop("_word", "_bits")
