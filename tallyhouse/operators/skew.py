"""Salted joins for data with skewed join keys.

A placeholder order id or a very large shop would send all its rows to a single task. Adaptive
query execution cannot be relied on to split them: it skips full outer joins and joins that follow
an aggregation. Instead, the rows of a hot key are distributed across salts, and the other side's
rows for that key are replicated once per salt. All other keys join as usual. The choice of hot
keys affects only how work is distributed, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000
MAX_SALTS = 65_536
ROWS_PER_SALT = 1_024
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_ROWS_PER_SAMPLE = 128
_FIXED_COLUMN_BYTES = 24
_SALT_COUNT_COLUMN = "_salts"


def find_hot_keys(rows: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` of the most skewed keys with the number of salts each needs.

    Row counts are estimated from a sample. Sampling uses a hash of `row_id` and the keys, so it is
    deterministic: both sides of a join and any retried task get the same estimate.
    """
    is_sampled = F.xxhash64(row_id, *keys).between(0, 2**64 // _ROWS_PER_SAMPLE)
    salt_count = F.least(
        F.floor(F.count("*") * (_ROWS_PER_SAMPLE / ROWS_PER_SALT)), F.lit(MAX_SALTS)
    )
    return (
        rows.filter(is_sampled)
        .groupBy(*keys)
        .agg(salt_count.cast("int").alias(_SALT_COUNT_COLUMN))
        .filter(F.col(_SALT_COUNT_COLUMN) > 1)
        .orderBy(F.desc(_SALT_COUNT_COLUMN), *keys)
        .limit(MAX_HOT_KEYS)
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Run a salted equi-join where `left` may have hot keys and `right` has few rows per key.

    how: 'inner', 'left', 'left_semi', 'left_anti' or 'full'.
    row_id: a non-null column of `left` that is unique within each join key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    hot_keys = find_hot_keys(left, keys, row_id)
    joined = _assign_salts(left, hot_keys, keys, row_id, "_salt").join(
        _replicate_across_salts(right, hot_keys, keys, "_salt"), [*keys, "_salt"], how
    )
    if how == "full":
        # Drop unmatched right-side replicas: a hot key always has left rows under some salt.
        joined = joined.filter(
            F.col(row_id).isNotNull() | F.col(_SALT_COUNT_COLUMN).isNull()
        )
    return joined.drop("_salt", _SALT_COUNT_COLUMN)


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run an inner equi-join with two-dimensional salting to handle hot keys on either side.

    Neither side is broadcast. Spark estimates the size of exploded rows from their input, so it
    could build a broadcast table on the driver that is a hundred times larger than estimated.
    """
    left_hot = find_hot_keys(left, keys, left_id)
    right_hot = find_hot_keys(right, keys, right_id)
    left = _replicate_across_salts(
        _assign_salts(left, left_hot, keys, left_id, "_across"),
        right_hot,
        keys,
        "_down",
    )
    right = _replicate_across_salts(
        _assign_salts(right, right_hot, keys, right_id, "_down"),
        left_hot,
        keys,
        "_across",
    )
    joined = left.join(right.hint("merge"), [*keys, "_across", "_down"])
    return joined.drop("_across", "_down", _SALT_COUNT_COLUMN)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Join a lookup table that is usually small but may outgrow the broadcast limit.

    Broadcasts `table` if it passes `fits_broadcast`, to avoid shuffling `rows`, and falls back to
    `skew_join` otherwise. `table` must have one row per key, except in a semi or anti join.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    if how in ("left_semi", "left_anti"):
        table = table.select(*keys).distinct()
    return skew_join(rows, table, keys, how, row_id)


def fits_broadcast(table: DataFrame) -> bool:
    """Measure a table against `MAX_BROADCAST_BYTES`. Its arrays must hold fixed-width values."""
    row_bytes = F.lit(_FIXED_COLUMN_BYTES * len(table.columns)).cast("bigint")
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            element_count = F.coalesce(F.array_size(name), F.lit(0)).cast("bigint")
            row_bytes += element_count * _FIXED_COLUMN_BYTES
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _assign_salts(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    row_id: str,
    salt_col: str,
) -> DataFrame:
    return (
        rows.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn(
            salt_col,
            F.coalesce(F.pmod(F.hash(row_id), F.col(_SALT_COUNT_COLUMN)), F.lit(0)),
        )
        .drop(_SALT_COUNT_COLUMN)
    )


def _replicate_across_salts(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    max_salt = F.coalesce(F.col(_SALT_COUNT_COLUMN) - 1, F.lit(0))
    return rows.join(F.broadcast(hot_keys), list(keys), "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), max_salt))
    )
