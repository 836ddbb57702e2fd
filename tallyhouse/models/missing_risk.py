"""Model the risk that an order is never paid.

Orders are segmented hierarchically by platform, first status, latest status, payment gateway and
presence of a payout id. A segment's risk is its unpaid rate, smoothed towards the risk of its
parent, so rare or unseen segments fall back to a coarser estimate. A per-shop factor then scales
the odds by the shop's smoothed ratio of observed to expected unpaid orders.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.matching import with_payment_totals
from tallyhouse.operators.orders import deduplicate_order_lines
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.tables import read_ledger, read_lines
from tallyhouse.storage.files import join_path, write_table
from tallyhouse.storage.workspace import materialize, resolve_output_folder

FEATURES = ("platform", "status", "latest_status", "gateway", "has_payout")

# Smoothing pseudo-counts: the weight of the parent segment's risk, in orders, and the weight of a
# neutral shop factor of 1, in unpaid orders.
SEGMENT_PRIOR = 20.0
SHOP_PRIOR = 10.0


def missing_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = date(2026, 5, 1),
) -> DataFrame:
    """Train on orders before `score_from`, write `missing_risk_model` and score the rest."""
    orders = materialize(
        with_payment_totals(
            extract_order_features(read_lines(spark, data_dir)),
            read_ledger(spark, data_dir),
        )
        .filter("order_id IS NOT NULL AND order_day IS NOT NULL")
        .select(
            *FEATURES, "shop_id", "order_row", "order_id", "order_day", "is_missing"
        )
    )
    path = join_path(resolve_output_folder(spark, output_dir), "missing_risk_model")
    model = MissingRiskModel.fit(orders.filter(F.col("order_day") < score_from), path)
    return model.score(orders.filter(F.col("order_day") >= score_from)).select(
        "platform", "order_row", "order_id", "order_day", "is_missing", "risk"
    )


def extract_order_features(lines: DataFrame) -> DataFrame:
    """Deduplicate lines into orders, deriving each order's `FEATURES` from its own lines."""
    return deduplicate_order_lines(
        lines,
        extras=[
            F.max_by("status", "row_no").alias("latest_status"),
            (F.count("payout_id") > 0).cast("string").alias("has_payout"),
        ],
    )


@dataclass(frozen=True)
class MissingRiskModel:
    """The persisted model: order counts per segment at every depth, and a factor per shop."""

    segments: DataFrame
    shops: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame, path: str) -> Self:
        """Fit on orders with `FEATURES` and the `is_missing` label, and save to `path`."""
        counts = (
            orders.select(_explode_segment_path(F.array(*FEATURES)), "is_missing")
            .groupBy("depth", "segment")
            .agg(F.count("*").alias("orders"), F.count_if("is_missing").alias("unpaid"))
        )
        segments = write_table(counts, join_path(path, "segments"))
        factor = (F.count_if("is_missing") + SHOP_PRIOR) / (
            F.sum("segment_risk") + SHOP_PRIOR
        )
        shop_factors = (
            _with_segment_risk(orders, segments)
            .groupBy("shop_id")
            .agg(factor.alias("shop_factor"))
        )
        return cls(segments, write_table(shop_factors, join_path(path, "shops")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            *[
                spark.read.parquet(join_path(path, table))
                for table in ("segments", "shops")
            ]
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a `risk` score from 0 to 1. The orders must have the `FEATURES` columns."""
        joined = lookup_join(
            _with_segment_risk(orders, self.segments),
            self.shops,
            ["shop_id"],
            "left",
            "order_row",
        )
        base_risk = F.col("segment_risk")
        scaled = base_risk * F.coalesce("shop_factor", F.lit(1.0))
        return joined.select(
            *orders.columns, (scaled / (scaled + (1 - base_risk))).alias("risk")
        )


def _explode_segment_path(features: Column) -> Column:
    """Explode into one (`depth`, `segment`) row per feature prefix, including the empty prefix."""
    prefixes = [
        F.to_json(F.slice(features, 1, depth)) for depth in range(len(FEATURES) + 1)
    ]
    return F.posexplode(F.array(*prefixes)).alias("depth", "segment")


def _with_segment_risk(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Add `segment_risk`, computed once per distinct feature combination rather than per order."""
    features = F.array(*FEATURES)
    combinations = orders.select(*FEATURES).distinct()
    paths = combinations.select(
        F.to_json(features).alias("traits"), _explode_segment_path(features)
    )
    segment_stats = F.when(F.col("orders") > 0, F.struct("depth", "orders", "unpaid"))

    def smooth_risk(parent_risk: Column, segment: Column) -> Column:
        smoothed = (segment.unpaid + SEGMENT_PRIOR * parent_risk) / (
            segment.orders + SEGMENT_PRIOR
        )
        return F.when(segment.depth == 0, segment.unpaid / segment.orders).otherwise(
            smoothed
        )

    risk = F.aggregate(
        F.sort_array(F.collect_list(segment_stats)), F.lit(0.0), smooth_risk
    )
    risks = materialize(
        lookup_join(paths, segments, ["depth", "segment"], "left", "traits")
        .groupBy("traits")
        .agg(risk.alias("segment_risk"))
    )
    keyed_orders = orders.withColumn("traits", F.to_json(features))
    return lookup_join(keyed_orders, risks, ["traits"], "inner", "order_row")
