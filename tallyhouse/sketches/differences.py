"""Estimate the distribution of reconciliation differences to help tune the threshold."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import NET_TYPE
from tallyhouse.plans.run import read_classified
from tallyhouse.rules import DEFAULT_THRESHOLD, Money
from tallyhouse.sketches.merging import merge_group_id

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error of at most about 0.04%.
SKETCH_SIZE = 8_192

_UNIT = Decimal("0.0001")


def approx_difference_quantiles(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Estimate quantiles of the absolute differences per platform and class, without sorting.

    The sketch stores integer ten-thousandths, so every estimate is exactly an observed difference;
    `percentile_approx` would convert the values to floats.
    """
    group_key = ["platform", "class_code"]
    scaled_difference = (F.abs("difference") * int(1 / _UNIT)).cast("bigint")
    estimates = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE), F.lit(list(QUANTILES.values()))
    )
    return (
        read_classified(spark, data_dir, threshold)
        .select(*group_key, scaled_difference.alias("units"), merge_group_id())
        .groupBy(*group_key, "merge_group")
        .agg(
            F.kll_sketch_agg_bigint("units", SKETCH_SIZE).alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy(*group_key)
        .agg(
            F.sum("rows").alias("row_count"),
            *[
                (estimates[i] * _UNIT).cast(NET_TYPE).alias(name)
                for i, name in enumerate(QUANTILES)
            ],
        )
    )
