"""Score payments against per-shop baselines to detect outliers that a fixed threshold would miss.

Each feature gets a robust z-score: its deviation from the shop's median, scaled by a spread derived
from the shop's interdecile range. Shops with few payments are smoothed towards global statistics.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.cells import ascii_upper
from tallyhouse.operators.skew import lookup_join, skew_join
from tallyhouse.sources.tables import read_orders_and_ledger
from tallyhouse.storage.workspace import materialize

# Minimum spread per feature, so that small deviations in a low-variance shop score low.
# All features are log-scaled: 0.02 is two percent.
MIN_SPREADS = {"amount": 0.25, "fee": 0.15, "rate": 0.02, "delay": 0.25}
OUTLIER_THRESHOLD = 4.0
PRIOR_PAYMENTS = 20

_QUANTILES = [0.1, 0.5, 0.9]
_SIGMAS_BETWEEN_DECILES = 2.563
_PERCENTILE_ACCURACY = 1_000


def settlement_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every ledger row; see `score_payments`."""
    return score_payments(*read_orders_and_ledger(spark, data_dir, ["shop_id"]))


def score_payments(shop_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return a signed z-score per feature for each ledger row, null where the feature is missing.

    `outlier_score` is the largest absolute score and `main_trait` names its feature.
    """
    payments = materialize(_extract_features(shop_orders, ledger))
    with_baselines = lookup_join(
        payments,
        materialize(_compute_shop_baselines(payments)),
        ["shop_id"],
        "inner",
        "settlement_row",
    )
    scores = {
        feature: (F.col(feature) - F.col(f"{feature}_median"))
        / F.col(f"{feature}_spread")
        for feature in MIN_SPREADS
    }
    max_score = F.greatest(
        *[
            F.struct(F.abs(scores[name]).alias("size"), F.lit(name).alias("trait"))
            for name in scores
        ]
    )
    return with_baselines.select(
        "settlement_row",
        "shop_id",
        "order_id",
        "settled_amount",
        *[score.alias(f"{feature}_score") for feature, score in scores.items()],
        max_score["size"].alias("outlier_score"),
        max_score["trait"].alias("main_trait"),
        (max_score["size"] > OUTLIER_THRESHOLD).alias("is_outlier"),
    )


def _extract_features(shop_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute log-scaled USD amount, fee ratio, rate relative to the currency median, and delay."""
    rate = F.when(F.col("exchange_rate") > 0, F.col("exchange_rate").cast("double"))
    payments = ledger.withColumns(
        {
            "id_key": F.coalesce("order_id", F.lit("")),
            "currency": F.coalesce(
                ascii_upper(F.trim("settlement_currency")), F.lit("")
            ),
        }
    )
    median_rates = materialize(
        payments.filter("currency != ''")
        .groupBy("currency")
        .agg(F.percentile_approx(rate, 0.5, _PERCENTILE_ACCURACY).alias("usual_rate"))
    )
    order_days = (
        shop_orders.filter("order_id IS NOT NULL")
        .groupBy("shop_id", F.col("order_id").alias("id_key"))
        .agg(F.min("order_day").alias("order_day"))
    )
    with_order_day = skew_join(
        payments, order_days, ["shop_id", "id_key"], "left", "settlement_row"
    )
    usd_amount = F.abs("settled_amount").cast("double") / F.coalesce(
        "usual_rate", rate, F.lit(1.0)
    )
    fee = F.col("channel_fee").cast("double")
    delay_days = F.datediff("trade_day", "order_day")
    return lookup_join(
        with_order_day, median_rates, ["currency"], "left", "settlement_row"
    ).select(
        "settlement_row",
        "shop_id",
        "order_id",
        "settled_amount",
        F.log1p(usd_amount).alias("amount"),
        F.when(fee > 0, F.log(fee / (usd_amount + fee))).alias("fee"),
        F.log(rate / F.col("usual_rate")).alias("rate"),
        (F.signum(delay_days) * F.log1p(F.abs(delay_days))).alias("delay"),
    )


def _compute_shop_baselines(payments: DataFrame) -> DataFrame:
    def quantiles(feature: str) -> Column:
        return F.percentile_approx(feature, _QUANTILES, _PERCENTILE_ACCURACY)

    global_stats = payments.agg(
        *[quantiles(feature).alias(feature) for feature in MIN_SPREADS]
    ).first()
    agg_exprs = []
    for feature, min_spread in MIN_SPREADS.items():
        shop_weight = F.count(feature) / (F.count(feature) + PRIOR_PAYMENTS)
        low, median, high = (
            shop_weight * quantiles(feature)[i] + (1 - shop_weight) * global_quantile
            for i, global_quantile in enumerate(
                global_stats[feature] or [0.0] * len(_QUANTILES)
            )
        )
        spread = F.greatest((high - low) / _SIGMAS_BETWEEN_DECILES, F.lit(min_spread))
        agg_exprs += [
            median.alias(f"{feature}_median"),
            spread.alias(f"{feature}_spread"),
        ]
    return payments.groupBy("shop_id").agg(*agg_exprs)
