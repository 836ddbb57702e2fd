"""Window calculations over groups that are too large for one task.

Small groups use a regular window, which sorts each group in a single task. Large groups are first
range-partitioned into evenly sized slices. The window runs per slice, and a small carry table
supplies each group's aggregates from its other slices. Only the first and last group in a slice
can cross a slice boundary, so the carry table has at most two rows per slice and is broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.skew import MAX_HOT_KEYS
from tallyhouse.storage.workspace import materialize

Ordering = Sequence[Column | str]

ROWS_PER_WINDOW = 20_000

_SLICE, _OPENS_SLICE = "_slice", "_opens_slice"


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Ordering, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each expression in `sums`.

    The expressions must be non-null, and `order` must uniquely identify rows within a group.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        running_window = window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return {name: F.sum(value).over(running_window) for name, value in sums.items()}

    def compute_sliced(large_groups: DataFrame) -> DataFrame:
        sliced = _slice(large_groups, keys, order)
        local_sums = build_window_columns(_slice_window(keys))
        carry_names = {name: f"_carried_{name}" for name in sums}
        partial_sums = _aggregate_split_groups(
            sliced, keys, {carry_names[name]: F.sum(sums[name]) for name in sums}
        )
        carry = partial_sums.withColumns(
            {c: F.sum(c).over(_preceding_slices_window()) for c in carry_names.values()}
        )
        totals = {
            name: local_sums[name] + zero_if_null(carry_names[name]) for name in sums
        }
        return _join_carry(sliced, carry, keys).withColumns(totals)

    return _apply_by_group_size(rows, keys, build_window_columns, compute_sliced)


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add `previous`: a struct of `order` and `columns` from the group's preceding row, or null."""
    row_struct = F.struct(*order, *columns)

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous": F.lag(row_struct).over(window.orderBy(*order))}

    def compute_sliced(large_groups: DataFrame) -> DataFrame:
        sliced = _slice(large_groups, keys, order)
        local_lag = build_window_columns(_slice_window(keys))["previous"]
        carry = _aggregate_split_groups(sliced, keys, {"_last": F.max(row_struct)})
        carry = carry.withColumn(
            "_last", F.max("_last").over(_preceding_slices_window())
        )
        return _join_carry(sliced, carry, keys).withColumn(
            "previous", F.coalesce(local_lag, "_last")
        )

    return _apply_by_group_size(rows, keys, build_window_columns, compute_sliced)


def rank_descending(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    tiebreakers: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column `name` with each row's SQL `rank` within its group, by descending `value`.

    `tiebreakers` lets many tied rows be split across slices. Tied rows still share a rank.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: F.rank().over(window.orderBy(F.desc("_value"))).cast("bigint")}

    def compute_sliced(large_groups: DataFrame) -> DataFrame:
        ranked = sliced = _slice(large_groups, keys, [F.desc("_value"), *tiebreakers])
        for group_keys, count_col in (
            (keys, "_earlier"),
            ([*keys, "_value"], "_earlier_ties"),
        ):
            carry = _aggregate_split_groups(
                sliced, group_keys, {count_col: F.count("*")}
            )
            carry = carry.withColumn(
                count_col, F.sum(count_col).over(_preceding_slices_window())
            )
            ranked = _join_carry(ranked, carry, group_keys)
        local_rank = build_window_columns(_slice_window(keys))[name]
        return ranked.withColumn(
            name, local_rank + zero_if_null("_earlier") - zero_if_null("_earlier_ties")
        )

    return _apply_by_group_size(
        rows.withColumn("_value", value), keys, build_window_columns, compute_sliced
    ).drop("_value")


def lower_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Return each group's exact lower median: position ceil(n/2) of its n ascending values."""
    sliced = _slice(
        rows.groupBy(*keys, value_col).agg(F.count("*").alias("_rows")),
        keys,
        [value_col],
    )
    carry = _aggregate_split_groups(sliced, keys, {"_own": F.sum("_rows")}).withColumns(
        {
            "_earlier": F.sum("_own").over(_preceding_slices_window()),
            "_whole": F.sum("_own").over(Window.partitionBy("_group")),
        }
    )
    running_count = F.sum("_rows").over(
        _slice_window(keys).orderBy(value_col)
    ) + zero_if_null("_earlier")
    group_size = F.coalesce("_whole", F.sum("_rows").over(_slice_window(keys)))
    return (
        _join_carry(sliced, carry, keys)
        .withColumn("_past_half", 2 * running_count - group_size)
        .filter((F.col("_past_half") >= 0) & (F.col("_past_half") < 2 * F.col("_rows")))
        .select(*keys, F.col(value_col).alias(name))
    )


def _apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    build_window_columns: Callable[[WindowSpec], dict[str, Column]],
    compute_sliced: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Slice groups larger than `ROWS_PER_WINDOW` and use a regular window for the rest.

    All rows are sliced if there are no keys or more than `MAX_HOT_KEYS` large groups.
    """
    window_columns = build_window_columns(Window.partitionBy(*keys))
    columns = list(dict.fromkeys([*rows.columns, *window_columns]))
    if not keys:
        return compute_sliced(rows).select(*columns)
    group_hash = F.xxhash64(*keys)
    large_group_sizes = (
        rows.groupBy(group_hash).count().filter(F.col("count") > ROWS_PER_WINDOW)
    )
    large_hashes = [row[0] for row in large_group_sizes.take(MAX_HOT_KEYS + 1)]
    if not large_hashes:
        return rows.withColumns(window_columns)
    is_large = (
        group_hash.isin(large_hashes)
        if len(large_hashes) <= MAX_HOT_KEYS
        else F.lit(True)
    )
    sliced = compute_sliced(rows.filter(is_large)).select(*columns)
    return rows.filter(~is_large).withColumns(window_columns).union(sliced)


def _slice(rows: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Range-partition and sort the rows, adding a slice id and a first-row flag.

    The result is materialized because Spark resamples the range bounds on every evaluation.
    """
    first_row_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    slice_columns = {
        _SLICE: F.spark_partition_id(),
        _OPENS_SLICE: F.monotonically_increasing_id() == first_row_id,
    }
    partitioned = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    return materialize(partitioned.withColumns(slice_columns))


def _group(keys: Sequence[str]) -> Column:
    """Return a null-safe composite group key, or a constant if there are no keys."""
    return F.struct(*keys) if keys else F.col(_SLICE) >= 0


def _aggregate_split_groups(
    sliced: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute per-slice aggregates for groups that start a slice, which covers all split groups."""
    boundary_groups = sliced.filter(_OPENS_SLICE).select(_group(keys).alias("_group"))
    return (
        sliced.withColumn("_group", _group(keys))
        .join(F.broadcast(boundary_groups), "_group", "left_semi")
        .groupBy("_group", _SLICE)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )


def _join_carry(sliced: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    keyed = sliced.withColumn("_group", _group(keys))
    return keyed.join(F.broadcast(carry), ["_group", _SLICE], "left").drop("_group")


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_SLICE, *keys)


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
