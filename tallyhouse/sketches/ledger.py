"""Ledger sketches for estimating distinct id counts and finding frequent ids (heavy hitters)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.sketches.merging import merge_group_id
from tallyhouse.sources.tables import read_ledger
from tallyhouse.storage.workspace import materialize, save_output

# 2^14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `daily_sketches` and use them to estimate distinct ids per day, month and overall."""
    sketches = daily_sketches(read_ledger(spark, data_dir))
    return estimate_distinct_counts(save_output(sketches, output_dir, "daily_sketches"))


def daily_sketches(ledger: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of order and transaction ids for each trade day."""
    return (
        ledger.filter("trade_day IS NOT NULL")
        .groupBy("trade_day")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("order_id", REGISTER_BITS).alias("orders"),
            F.hll_sketch_agg("transaction_id", REGISTER_BITS).alias("transactions"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches, counting each id once per period. A day may have several sketches."""
    periods = F.create_map(
        F.lit("day"),
        F.col("trade_day"),
        F.lit("month"),
        truncate_to_month("trade_day"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            _estimate_cardinality("orders").alias("order_estimate"),
            _estimate_cardinality("transactions").alias("transaction_estimate"),
        )
    )


def approx_frequent_references(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find catch-all order ids that would dominate the report; see `find_frequent_ids`."""
    return find_frequent_ids(read_ledger(spark, data_dir), share)


def find_frequent_ids(ledger: DataFrame, share: float) -> DataFrame:
    """Return all order ids on at least `share` of the rows with an id, and none below half that.

    Uses a single pass and shuffles only sketches. A sketch tracking m ids has a count error below
    3.5/m of its rows, and an id outside its top k accounts for less than 1/k of them. With the
    sizes below, the combined error is less than a quarter of `share`.
    """
    max_tracked = round(64 / share)
    k = round(8 / share)
    top_k = F.expr(f"approx_top_k(order_id, {k}, {max_tracked})")
    partial_counts = materialize(
        ledger.filter("order_id IS NOT NULL")
        .select("order_id", merge_group_id())
        .groupBy("merge_group")
        .agg(top_k.alias("top"), F.count("*").alias("rows"))
    )
    return (
        partial_counts.select(F.inline("top").alias("order_id", "estimate"))
        .groupBy("order_id")
        .agg(F.sum("estimate").alias("row_estimate"))
        .withColumn("ledger_count", partial_counts.agg(F.sum("rows")).scalar())
        .filter(F.col("row_estimate") >= F.col("ledger_count") * (0.75 * share))
    )


def _estimate_cardinality(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
