"""Aggregate a run's summary metrics in a single pass and render the report text from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import wording
from tallyhouse.functions.classes import (
    MISSING,
    ORDER_CLASSES,
    ORPHAN,
    PENDING,
    is_anomaly,
    is_class,
)
from tallyhouse.functions.money import zero_if_null, sum_amount
from tallyhouse.functions.reuse import reused
from tallyhouse.sources.feeds import PLATFORMS, platform_rank

CLASS_COUNT_COLUMNS = ("row_count", *(f"{code}_count" for code in ORDER_CLASSES))
URGENT_ROW_COLUMNS = (
    "platform",
    "order_id",
    "order_row",
    "settlement_row",
    "total",
    "difference",
)


def class_counts() -> list[Column]:
    """Return the aggregates for `CLASS_COUNT_COLUMNS`.

    These count result rows, so an order paid twice is counted twice.
    """
    per_class = [
        F.count_if(is_class(code)).alias(f"{code}_count") for code in ORDER_CLASSES
    ]
    return [F.count("order_row").alias("row_count"), *per_class]


def orphan_count() -> Column:
    return F.count_if(is_class(ORPHAN)).alias("orphan_count")


def missing_amount() -> Column:
    """Return an aggregate that sums the amount expected from orders with no ledger row."""
    return sum_amount(F.abs("difference"), where=is_class(MISSING)).alias(
        "missing_amount"
    )


def most_urgent(*class_codes: str) -> Column:
    """Return an aggregate for the row with the largest absolute difference in the given classes.

    The value is a struct of `URGENT_ROW_COLUMNS`. Ties are broken by source order.
    """
    sort_key = F.struct(
        -F.abs("difference"), platform_rank(), "order_row", "settlement_row"
    )
    return F.min_by(
        F.struct(*URGENT_ROW_COLUMNS), F.when(is_class(*class_codes), sort_key)
    )


def summarize(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row of unrounded metrics per scope, or exactly one row if `scope` is empty."""
    return results.groupBy(*scope).agg(*_summary_aggregates())


def build_narratives(summary: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Render the conclusion and plain-language narrative for each summary row."""
    return summary.select(
        *scope,
        wording.conclusion().alias("conclusion"),
        wording.narrative().alias("narrative"),
    )


def build_footers(summary: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Render the report's footer counts and the placeholder notices for empty sheets."""
    return summary.select(
        *scope,
        wording.render_template(wording.FOOTER).alias("footer"),
        F.when(F.col("anomaly_count") == 0, wording.NO_ANOMALY_NOTICE).alias(
            "anomaly_notice"
        ),
        F.when(F.col("orphan_count") == 0, wording.NO_ORPHAN_NOTICE).alias(
            "orphan_notice"
        ),
    )


@reused
def _summary_aggregates() -> list[Column]:
    return [
        F.max(F.when(F.col("order_row").isNotNull(), F.col("threshold"))).alias(
            "threshold"
        ),
        *class_counts(),
        F.count_if(is_anomaly()).alias("anomaly_count"),
        orphan_count(),
        missing_amount(),
        sum_amount("settled_amount", where=is_class(ORPHAN)).alias("orphan_amount"),
        zero_if_null(F.max("difference")).alias("max_difference"),
        zero_if_null(F.min("difference")).alias("min_difference"),
        _platform_list(F.lit(True)).alias("platforms"),
        _platform_list(is_class(MISSING)).alias("missing_platforms"),
        most_urgent(MISSING).alias("top_missing"),
        most_urgent(PENDING).alias("top_pending"),
    ]


def _platform_list(condition: Column) -> Column:
    names = [
        F.when(F.bool_or(condition & (F.col("platform") == name)), name)
        for name in PLATFORMS
    ]
    return F.concat_ws(wording.LIST_SEPARATOR, *names)
