"""Estimate the probability that an orphan payment belongs to an unpaid order.

Uses Fellegi-Sunter (1969) record linkage. Pairs are compared on id, amount, date and shop. Each
outcome is weighted by the ratio of its probability among matches (m) to that among non-matches (u):

- Positive pairs are the payments that were matched by id.
- Negative pairs combine those same payments with unpaid orders from their shop.
- Matched payments have no corrupted ids to learn from, so the priors for orphans with a respelled,
  mistyped or unrelated id, or with no order, are estimated from the orphans by maximum likelihood.

Candidates are all pairs with a similar id or any amount outcome except 'far', regardless of date.
Probabilities are normalized over an orphan's candidates and the possibility of no match.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ids import one_edit_apart, plain_id
from tallyhouse.functions.money import within_tolerance, zero_if_null
from tallyhouse.operators.matching import match_orders_to_ledger
from tallyhouse.operators.skew import lookup_join, skew_join
from tallyhouse.recovery import candidates
from tallyhouse.recovery.candidates import ORDER_FIELDS, ORPHAN_FIELDS, OpenItems
from tallyhouse.rules import DEFAULT_RULES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_orders_and_ledger
from tallyhouse.storage.workspace import ScratchSpace, materialize, save_output

OUTCOMES = {
    "id_fit": ("respelled", "mistyped", "unrelated"),
    "amount_fit": ("exact", "less_fee", "close", "far"),
    "date_fit": ("before", "0-3", "4-7", "8-14", "15-30", "later", "unknown"),
    "shop_fit": ("same", "other"),
}
NEGATIVES_PER_SHOP = 32

# Maps each comparison to the probability of each of its outcomes.
OutcomeProbabilities = dict[str, dict[str, float]]

_TYPED, _KNOWN = "ledger_order_id", "order_id"
_PAIR_COLUMNS = (
    "ledger_shop_id",
    _TYPED,
    *ORPHAN_FIELDS,
    "shop_id",
    _KNOWN,
    *ORDER_FIELDS,
)
_LINK_COLUMNS = ("settlement_row", "platform", "order_row", _TYPED, _KNOWN, *OUTCOMES)
_MAX_NEWTON_STEPS = 50


def orphan_link_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decoys_per_shop: int = NEGATIVES_PER_SHOP,
) -> DataFrame:
    """Write the learned `link_weights` and return every candidate link with its probability."""
    return score_links(
        *read_orders_and_ledger(spark, data_dir), output_dir, decoys_per_shop
    )


def score_links(
    orders: DataFrame,
    ledger: DataFrame,
    output_dir: str | None = None,
    decoys_per_shop: int = NEGATIVES_PER_SHOP,
) -> DataFrame:
    """Score each pair of an orphan and an unpaid order with a similar id or amount.

    Orders that match an orphan on amount but not id, with identical comparison outcomes, collapse
    into one row. It identifies the first order and holds the count in `equal_orders`; its
    `probability` applies to each of them. An orphan's probabilities sum to at most 1, and `is_best`
    flags its most likely order.

    decoys_per_shop: the number of unpaid orders sampled per shop to build negative pairs. All
    matched payments are used for training, and all orphans and unpaid orders are scored.
    """
    spark = orders.sparkSession
    with ScratchSpace() as scratch:
        pairs = scratch.table(
            match_orders_to_ledger(orders, ledger)
            .withColumn("ledger_order_id", F.col("order_id"))
            .select(*_PAIR_COLUMNS)
        )
        matched = pairs.dropna(subset=["order_id", "order_row", "settlement_row"])
        items = candidates.open_items(pairs)
        negatives = _sample_negative_pairs(matched, items.unpaid, decoys_per_shop)
        m_probs, u_probs, links = run_concurrently(
            spark,
            lambda: _estimate_outcome_probabilities(
                _compare_pairs(matched, F.lit("respelled"))
            ),
            lambda: _estimate_outcome_probabilities(
                _compare_pairs(negatives, _classify_id_match())
            ),
            lambda: scratch.table(
                _match_by_id(items).unionByName(_match_by_amount(items))
            ),
        )
        weighted = materialize(_with_evidence(links, items.unpaid, m_probs, u_probs))
        m_probs["id_fit"] = _estimate_id_match_priors(
            weighted, items.orphans.count(), scratch
        )
    save_output(
        _build_weight_table(spark, m_probs, u_probs), output_dir, "link_weights"
    )
    odds = weighted.withColumn(
        "odds", F.col("evidence") * _lookup_probability(m_probs, "id_fit")
    )
    no_match_prior = 1 - sum(m_probs["id_fit"].values())
    orphan_stats = odds.groupBy("settlement_row").agg(
        (F.sum(F.col("odds") * F.col("equal_orders")) + no_match_prior).alias(
            "all_odds"
        ),
        F.min(F.struct(-F.col("odds"), "platform", "order_row")).alias("best"),
    )
    is_best = F.struct("platform", "order_row") == F.struct(
        "best.platform", "best.order_row"
    )
    return skew_join(
        odds, orphan_stats, ["settlement_row"], "inner", "order_row"
    ).select(
        *_LINK_COLUMNS,
        "equal_orders",
        (F.col("odds") / F.col("all_odds")).alias("probability"),
        is_best.alias("is_best"),
    )


def _match_by_id(items: OpenItems) -> DataFrame:
    """Find candidates by id: respelled ids across all shops, mistyped ids in the orphan's shop."""
    orphans = items.orphans.select(
        "*", F.col("shop_id").alias("ledger_shop_id"), _normalize_order_id(_TYPED)
    )
    unpaid = items.unpaid.select("*", _normalize_order_id(_KNOWN))
    pairs_by_outcome = {
        "respelled": candidates.respelled_pairs(
            OpenItems(orphans.drop("shop_id"), unpaid), ()
        ),
        "mistyped": candidates.mistyped_pairs(OpenItems(orphans, unpaid)),
    }
    matches = [
        _compare_pairs(
            pairs.filter(_classify_id_match() == outcome), F.lit(outcome)
        ).select("shop_id", *_LINK_COLUMNS)
        for outcome, pairs in pairs_by_outcome.items()
    ]
    return reduce(DataFrame.union, matches).withColumn("equal_orders", F.lit(1))


def _match_by_amount(items: OpenItems) -> DataFrame:
    """Find candidates by amount, merging orders with identical comparison outcomes.

    Both sides are deduplicated on the compared fields, so each distinct pair is compared once.
    """
    payment_key = F.struct("shop_id", "settled_amount", "channel_fee", "trade_day")
    orphans = items.orphans.withColumn("payment", payment_key)
    payments = orphans.groupBy("payment").agg(
        F.min("settlement_row").alias("settlement_row")
    )
    payments = payments.select("*", "payment.*")
    first_order = F.min(F.struct("platform", "order_row", _KNOWN)).alias("first")
    orders = items.unpaid.groupBy("shop_id", "expected_net", "order_day")
    orders = orders.agg(first_order, F.count("*").alias("equal_orders")).select(
        "*", "first.order_row"
    )

    paid_amount = F.col("payment.settled_amount")
    fee = F.col("payment.channel_fee")
    tolerance = DEFAULT_RULES.fee_tolerance
    threshold = DEFAULT_RULES.threshold
    fee_adjusted = payments.filter(fee + tolerance > threshold).withColumn(
        "settled_amount", F.explode(F.array(paid_amount + fee, paid_amount - fee))
    )
    large_fee_pairs = (
        candidates.amount_pairs(OpenItems(fee_adjusted, orders), tolerance, None)
        .withColumn("settled_amount", paid_amount)
        .filter(F.abs(candidates.difference()) > threshold)
    )
    pairs = candidates.amount_pairs(OpenItems(payments, orders), threshold, None)
    pairs = pairs.unionByName(large_fee_pairs).withColumn(
        "ledger_shop_id", F.col("shop_id")
    )
    groups = _compare_pairs(pairs, F.lit("unrelated")).groupBy("payment", *OUTCOMES)
    groups = groups.agg(
        F.min("first").alias("first"), F.sum("equal_orders").alias("equal_orders")
    )
    return (
        skew_join(orphans, groups, ["payment"], "inner", "settlement_row")
        .select("*", "first.*")
        .select("*", _normalize_order_id(_TYPED), _normalize_order_id(_KNOWN))
        .filter(_classify_id_match() == "unrelated")
        .select("shop_id", *_LINK_COLUMNS, "equal_orders")
    )


def _sample_negative_pairs(
    matched: DataFrame, unpaid: DataFrame, samples_per_shop: int
) -> DataFrame:
    """Pair matched payments with one hash-sampled unpaid order each from the same shop."""

    def hash_bucket(row_id: str) -> Column:
        return F.pmod(F.xxhash64(row_id), samples_per_shop).alias("lot")

    sampled_order = F.min_by(
        F.struct("order_id", *ORDER_FIELDS), F.xxhash64("platform", "order_row")
    )
    negatives = unpaid.groupBy("shop_id", hash_bucket("order_row")).agg(
        sampled_order.alias("drawn")
    )
    payments = matched.drop("order_id", *ORDER_FIELDS).select(
        "*", hash_bucket("settlement_row")
    )
    join_keys = ["shop_id", "lot"]
    pairs = lookup_join(
        payments,
        negatives.select(*join_keys, "drawn.*"),
        join_keys,
        "inner",
        "settlement_row",
    )
    return pairs.select("*", _normalize_order_id(_TYPED), _normalize_order_id(_KNOWN))


def _normalize_order_id(id_col: str) -> Column:
    return F.nullif(plain_id(id_col), F.lit("")).alias(f"plain_{id_col}")


def _classify_id_match() -> Column:
    """Classify id similarity. Requires normalized ids, best computed per side before the join."""
    return (
        F.when(F.col(f"plain_{_TYPED}") == F.col(f"plain_{_KNOWN}"), "respelled")
        .when(one_edit_apart(F.col(_TYPED), F.col(_KNOWN)), "mistyped")
        .otherwise("unrelated")
    )


def _compare_pairs(pairs: DataFrame, id_fit: Column) -> DataFrame:
    abs_diff = F.abs(candidates.difference())
    lag = candidates.lag_days()
    return pairs.withColumns(
        {
            "id_fit": id_fit,
            "amount_fit": F.when(abs_diff <= DEFAULT_RULES.fee_tolerance, "exact")
            .when(
                within_tolerance(
                    abs_diff, F.col("channel_fee"), DEFAULT_RULES.fee_tolerance
                ),
                "less_fee",
            )
            .when(abs_diff <= DEFAULT_RULES.threshold, "close")
            .otherwise("far"),
            "date_fit": F.when(lag < 0, "before")
            .when(lag <= 3, "0-3")
            .when(lag <= 7, "4-7")
            .when(lag <= 14, "8-14")
            .when(lag <= 30, "15-30")
            .when(lag > 30, "later")
            .otherwise("unknown"),
            "shop_fit": F.expr("if(ledger_shop_id = shop_id, 'same', 'other')"),
        }
    )


def _estimate_outcome_probabilities(comparisons: DataFrame) -> OutcomeProbabilities:
    """Estimate outcome probabilities with additive smoothing (a pseudo-count of 0.5).

    Collects one row per combination of outcomes to the driver.
    """
    counts = {name: dict.fromkeys(outcomes, 0.5) for name, outcomes in OUTCOMES.items()}
    for pattern in comparisons.groupBy(*OUTCOMES).count().collect():
        for name in OUTCOMES:
            counts[name][pattern[name]] += pattern["count"]
    return {
        name: {
            outcome: count / sum(histogram.values())
            for outcome, count in histogram.items()
        }
        for name, histogram in counts.items()
    }


def _with_evidence(
    links: DataFrame,
    unpaid: DataFrame,
    m_probs: OutcomeProbabilities,
    u_probs: OutcomeProbabilities,
) -> DataFrame:
    """Add `evidence`: a link's odds before applying the prior for its id outcome.

    The prior over orders is uniform across the shop's unpaid orders, or across all unpaid orders
    for a cross-shop link.
    """
    shop_sizes = unpaid.groupBy("shop_id").agg(F.count("*").alias("shop_orders"))
    pool_size = F.when(F.col("shop_fit") == "same", F.col("shop_orders")).otherwise(
        unpaid.count()
    )
    evidence = (
        _lookup_probability(m_probs, "shop_fit")
        / pool_size
        / _lookup_probability(u_probs, "id_fit")
    )
    for name in ("amount_fit", "date_fit"):
        evidence *= _lookup_probability(m_probs, name) / _lookup_probability(
            u_probs, name
        )
    joined = lookup_join(links, shop_sizes, ["shop_id"], "inner", "settlement_row")
    return joined.withColumn("evidence", evidence)


def _estimate_id_match_priors(
    links: DataFrame, orphan_count: int, scratch: ScratchSpace
) -> dict[str, float]:
    """Estimate the fraction of orphans matching an order per id outcome; the rest have no match.

    The log-likelihood is concave in the priors, so Newton's method converges in a few steps, each
    of which is one exact aggregation over all orphans. Every outcome has a pseudo-count of 1.
    """
    outcomes = OUTCOMES["id_fit"]
    weight = F.col("evidence") * F.col("equal_orders")
    coefficients = [
        (zero_if_null(F.sum(F.when(F.col("id_fit") == k, weight))) - 1).alias(k)
        for k in outcomes
    ]
    orphans = scratch.table(links.groupBy("settlement_row").agg(*coefficients))
    no_match_count = orphan_count - orphans.count() + 1
    moments = [
        *map(F.sum, outcomes),
        *(F.expr(f"sum({a} * {b})") for a, b in product(outcomes, outcomes)),
    ]
    priors = np.full(len(outcomes), 1 / (2 * len(outcomes)))
    for _ in range(_MAX_NEWTON_STEPS):
        likelihood = 1 + sum(
            F.col(outcome) * prior for outcome, prior in zip(outcomes, priors.tolist())
        )
        row_gradients = orphans.select(
            *[(F.col(outcome) / likelihood).alias(outcome) for outcome in outcomes]
        )
        sums = np.array([total or 0.0 for total in row_gradients.agg(*moments).first()])
        no_match_prior = 1 - priors.sum()
        gradient = sums[: len(outcomes)] + 1 / priors - no_match_count / no_match_prior
        curvature = sums[len(outcomes) :].reshape(len(outcomes), -1) + np.diag(
            priors**-2
        )
        step = np.linalg.solve(curvature + no_match_count / no_match_prior**2, gradient)
        # Damp the step so that no prior, including the no-match prior, drops by more than 80%.
        priors += step / max(
            1, *(-step / priors / 0.8), step.sum() / no_match_prior / 0.8
        )
        if gradient @ step < 1e-6:
            break
    return dict(zip(outcomes, priors.tolist(), strict=True))


def _lookup_probability(
    probabilities: Mapping[str, Mapping[str, float]], name: str
) -> Column:
    entries = [F.lit(item) for entry in probabilities[name].items() for item in entry]
    return F.create_map(*entries)[F.col(name)]


def _build_weight_table(
    spark: SparkSession, m_probs: OutcomeProbabilities, u_probs: OutcomeProbabilities
) -> DataFrame:
    rows = [
        {
            "comparison": name,
            "outcome": outcome,
            "true_share": m_probs[name][outcome],
            "chance_share": u_probs[name][outcome],
        }
        for name, outcomes in OUTCOMES.items()
        for outcome in outcomes
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
