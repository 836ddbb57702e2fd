"""Match lump-sum payments that reference no order to subsets of their shop's unpaid orders.

A payout usually covers a run of consecutive orders, on one platform or across the shop. Orders are
therefore numbered by date in one sequence (`lane`) per platform and one for the shop. With prefix
sums, a run of any length and age can be found by joining the sums at its endpoints. Subset-sum
search is a fallback for payments with no matching run among all their earlier orders. Both searches
first join each payment with its most recent orders. If nothing matches, `order_tiles` searches the
full history, distributing a high-volume shop across tasks without enumerating payment-order pairs.
"""

from collections.abc import Callable, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null, round_to_cents
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.operators.skew import lookup_join
from tallyhouse.recovery.candidates import OpenItems, read_open_items
from tallyhouse.recovery.misdirected import ID_SEPARATOR
from tallyhouse.recovery.order_tiles import (
    LANE_KEY,
    find_runs_in_tiles,
    find_subsets_in_tiles,
)
from tallyhouse.recovery.resolution import BY_ID, resolve
from tallyhouse.recovery.subset_sums import (
    SubsetSums,
    SumsMemoryLimitError,
    init_subset_sums,
)
from tallyhouse.session import register_pickle_by_value
from tallyhouse.sources.feeds import PLATFORMS, platform_rank
from tallyhouse.storage.workspace import ScratchSpace, materialize

SPLIT = "split"
SINGLE_ORDER = "single_order"
CONTESTED = "contested"
AMBIGUOUS = "ambiguous"
NO_SET = "no_set"
TOO_LARGE = "too_large"
UNDATED = "undated"

MAX_FALSE_MATCH_PROBABILITY = 0.002
MAX_SEARCH_BYTES = 32 << 20

_INITIAL_LOOKBACK = 64
_NEARBY_CENTS = 1024
_SHOP_WIDE_LANE = 0
_POSITIONS_PER_BLOCK = 4096
_POSITION_KEY = [*LANE_KEY, "place"]
_SEARCH_RESULT_COLUMNS = ["settlement_row", *_POSITION_KEY, "status", "is_run", "age"]


def bulk_payment_split(
    spark: SparkSession, data_dir: str, max_chance: float = MAX_FALSE_MATCH_PROBABILITY
) -> DataFrame:
    """Return the unpaid orders that make up each lump-sum orphan; see `split_lump_sums`."""
    _, unmatched_items = resolve(read_open_items(spark, data_dir), BY_ID)
    return split_lump_sums(unmatched_items, max_chance)


def split_lump_sums(
    items: OpenItems, max_chance: float = MAX_FALSE_MATCH_PROBABILITY
) -> DataFrame:
    """Return a `status` for each positive orphan with no id list, with one row per order if split.

    A matching subset is any number of the shop's orders, dated on or before the payment, that sum
    to the payment amount to the cent.

    split         matched to the latest run of consecutive orders, or else the latest other subset
    single_order  matched to exactly one order, so the payment is not a lump sum
    contested     a higher-priority payment claims one of its orders; no order is used twice
    ambiguous     a subset matches, but subsets also match over `max_chance` of the nearby amounts
    no_set        no subset matches
    too_large     no run matches, and the subset sums exceed `MAX_SEARCH_BYTES`: they span over
                  2.6 million dollars and have over four million distinct values
    undated       the payment has no trade day
    """
    has_id_list = F.coalesce(
        F.col("ledger_order_id").contains(ID_SEPARATOR), F.lit(False)
    )
    with ScratchSpace() as scratch:
        lump_sums = scratch.table(
            items.orphans.where(
                ~has_id_list & (_to_integer_cents("settled_amount") > 0)
            )
        )
        sequences = scratch.table(_build_order_sequences(lump_sums, items.unpaid))
        orders, payments = sequences.where("order_row IS NOT NULL"), sequences.where(
            "order_row IS NULL"
        )
        orders = orders.drop("settlement_row", "refunds")
        latest = F.col("place").alias("latest")
        payments = payments.select(
            "settlement_row", *LANE_KEY, latest, "due", "refunds"
        )
        sums = orders.select(*_POSITION_KEY, "cents", "reached")
        run_matches = _search_earlier_orders(
            payments,
            sums,
            lambda candidates: _expand_latest_run(_runs(candidates, sums)),
            lambda unresolved: _expand_latest_run(find_runs_in_tiles(unresolved, sums)),
            scratch,
        )
        shop_wide_payments = payments.where(F.col("lane") == _SHOP_WIDE_LANE)
        search = partial(latest_set, max_chance=max_chance)
        subset_results = _search_earlier_orders(
            shop_wide_payments.join(run_matches, "settlement_row", "left_anti"),
            sums,
            lambda candidates: _explode_subset_members(
                _search_subsets(candidates, max_chance)
            ),
            lambda unresolved: _explode_subset_members(
                find_subsets_in_tiles(unresolved, sums, search)
            ),
            scratch,
        )
        outcomes = _resolve_order_conflicts(
            run_matches.union(subset_results), orders, scratch
        )
        default_status = F.when(F.col("trade_day").isNull(), UNDATED).otherwise(NO_SET)
        return materialize(
            lump_sums.join(outcomes, "settlement_row", "left").select(
                "settlement_row",
                "shop_id",
                "trade_day",
                "settled_amount",
                F.coalesce("status", default_status).alias("status"),
                "order_count",
                "is_run",
                "platform",
                "order_row",
                "order_id",
                "order_day",
                "expected_net",
            )
        )


def latest_set(
    amounts: Sequence[int],
    target: int,
    max_chance: float,
    search_bytes: int = MAX_SEARCH_BYTES,
) -> tuple[str, list[int]]:
    """Search `amounts` (latest first) for a subset summing to `target`; return status and indices.

    Picks a subset with the shortest lookback. How sums are stored affects cost, not the result.
    """
    min_sum = sum(amount for amount in amounts if amount < 0)
    if sum(amounts) - min_sum < target:
        return NO_SET, []

    def scan_until_reachable(target_sum: int) -> tuple[int | None, SubsetSums]:
        sums = init_subset_sums(min_sum, target - min_sum + _NEARBY_CENTS, search_bytes)
        for position, amount in enumerate(amounts):
            sums.add(amount)
            if sums.count(target_sum, 1):
                return position, sums
        return None, sums

    try:
        position, sums = scan_until_reachable(target)
    except SumsMemoryLimitError:
        return TOO_LARGE, []
    if position is None:
        return NO_SET, []
    nearby_count = sums.count(max(target - _NEARBY_CENTS, min_sum), 2 * _NEARBY_CENTS)
    if nearby_count - 1 > max_chance * 2 * _NEARBY_CENTS:
        return AMBIGUOUS, []
    positions, remaining = [position], target
    while remaining := remaining - amounts[positions[-1]]:
        positions.append(scan_until_reachable(remaining)[0])
    return SPLIT, positions


def _to_integer_cents(amount: str) -> Column:
    return (round_to_cents(amount) * 100).cast("bigint")


def _build_order_sequences(lump_sums: DataFrame, unpaid: DataFrame) -> DataFrame:
    """Add position (`place`) and prefix sum (`reached`); payments inherit the preceding order's."""
    orders = unpaid.withColumns(
        {"cents": _to_integer_cents("expected_net"), "day": F.col("order_day")}
    )
    orders = orders.withColumn(
        "lane", F.explode(F.array(F.lit(_SHOP_WIDE_LANE), platform_rank()))
    )
    payments = lump_sums.select(
        "settlement_row",
        "shop_id",
        F.col("trade_day").alias("day"),
        _to_integer_cents("settled_amount").alias("due"),
        F.explode(F.sequence(F.lit(_SHOP_WIDE_LANE), F.lit(len(PLATFORMS)))).alias(
            "lane"
        ),
    )
    return with_running_sums(
        orders.where("cents != 0").unionByName(payments, True).where("day IS NOT NULL"),
        LANE_KEY,
        ["day", "settlement_row", "platform", "order_row"],
        {
            "place": F.col("order_row").isNotNull().cast("int"),
            "reached": zero_if_null("cents").cast("decimal(20,0)"),
            "refunds": F.least("cents", F.lit(0)).cast("decimal(20,0)"),
        },
    )


def _explode_positions(first: Column, last: Column, rows: DataFrame) -> DataFrame:
    """Explode to one row per `place` from `first` to `last`, in blocks to limit array size."""
    block_starts = F.sequence(first, last, F.lit(_POSITIONS_PER_BLOCK))
    block_positions = F.sequence(
        "place", F.least(F.col("place") + _POSITIONS_PER_BLOCK - 1, last)
    )
    rows = rows.where(first <= last).withColumn("place", F.explode(block_starts))
    return rows.withColumn("place", F.explode(block_positions))


def _search_earlier_orders(
    payments: DataFrame,
    sums: DataFrame,
    search_recent: Callable[[DataFrame], DataFrame],
    search_history: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Search each payment's earlier orders, returning one row per matched order or a status row.

    `search_recent` receives payments joined with their most recent orders, and `search_history` the
    payments left unresolved. Both prefer later orders, so older ones cannot beat an initial match.
    """
    latest = F.col("latest")
    earliest = F.greatest(latest - _INITIAL_LOOKBACK + 1, F.lit(1))
    probes = _explode_positions(earliest, latest, payments.drop("refunds"))
    candidates = lookup_join(probes, sums, _POSITION_KEY, "inner", "settlement_row")
    initial_results = scratch.table(
        search_recent(candidates).select(*_SEARCH_RESULT_COLUMNS)
    )
    unresolved = payments.where(latest > _INITIAL_LOOKBACK).join(
        initial_results, "settlement_row", "left_anti"
    )
    unresolved = scratch.table(unresolved)
    if unresolved.isEmpty():
        return initial_results
    return initial_results.union(
        scratch.table(search_history(unresolved).select(*_SEARCH_RESULT_COLUMNS))
    )


def _runs(candidates: DataFrame, sums: DataFrame) -> DataFrame:
    """Find each payment's matching runs that end at a candidate `place`, with any `start`."""
    starts = sums.selectExpr(
        "shop_id", "lane", "place AS start", "reached - cents AS before"
    )
    ends = candidates.withColumn("before", F.col("reached") - F.col("due"))
    return ends.join(starts.hint("merge"), [*LANE_KEY, "before"]).where(
        "start <= place"
    )


def _expand_latest_run(runs: DataFrame) -> DataFrame:
    """Expand each payment's latest run into one row per order."""
    run = F.expr(
        "struct(latest - place AS age, place - start AS span, lane, place AS end)"
    )
    runs = (
        runs.groupBy("settlement_row", "shop_id")
        .agg(F.min(run).alias("run"))
        .select("*", "run.*", F.lit(SPLIT).alias("status"), F.lit(True).alias("is_run"))
    )
    return _explode_positions(F.col("end") - F.col("span"), F.col("end"), runs)


def _search_subsets(candidates: DataFrame, max_chance: float) -> DataFrame:
    """Search subsets, bounding the input to as many copies of an amount as fit in the payment."""
    register_pickle_by_value()

    @F.pandas_udf("status string, positions array<int>")
    def search(amounts: pd.Series, targets: pd.Series) -> pd.DataFrame:
        results = [
            latest_set(a.tolist(), int(t), max_chance) for a, t in zip(amounts, targets)
        ]
        return pd.DataFrame(results, columns=["status", "positions"])

    cents = F.col("cents")
    refund = F.least(cents, F.lit(0)).cast("decimal(20,0)")
    total_refunds = F.sum(refund).over(Window.partitionBy("settlement_row"))
    amount_window = Window.partitionBy("settlement_row", cents).orderBy(F.desc("place"))
    occurrence = F.row_number().over(amount_window)
    sorted_orders = F.sort_array(F.collect_list(F.struct("place", cents)), asc=False)
    return (
        candidates.withColumn(
            "fits",
            occurrence.cast("decimal(10,0)") * cents <= F.col("due") - total_refunds,
        )
        .where("fits")
        .groupBy("settlement_row", "shop_id", "lane", "latest", "due")
        .agg(sorted_orders.alias("offers"))
        .withColumn("found", search.asNondeterministic()("offers.cents", "due"))
        .withColumn(
            "places",
            F.transform("found.positions", lambda idx: F.col("offers.place")[idx]),
        )
        .select("*", "found.status")
    )


def _explode_subset_members(search_results: DataFrame) -> DataFrame:
    return (
        search_results.where(F.col("status") != NO_SET)
        .withColumn("age", F.col("latest") - F.array_min("places"))
        .withColumn("place", F.explode_outer("places"))
        .withColumn("is_run", F.lit(False))
    )


def _resolve_order_conflicts(
    search_results: DataFrame, orders: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Resolve competing claims on an order: prefer runs, then lowest age, then settlement row."""
    match_size = F.count("place").over(Window.partitionBy("settlement_row"))
    with_counts = search_results.withColumn("order_count", match_size)
    claims = lookup_join(
        with_counts.where("order_count > 1"),
        orders,
        _POSITION_KEY,
        "inner",
        "settlement_row",
    )
    claims = scratch.table(claims)
    best_claim = F.min(
        F.struct(~F.col("is_run"), "age", "settlement_row", "order_count")
    ).alias("best")
    accepted_payments = (
        claims.groupBy("platform", "order_row")
        .agg(best_claim)
        .groupBy("best.settlement_row", "best.order_count")
        .count()
        .where("count = order_count")
    )
    n_orders = F.col("order_count")
    status_override = F.when(n_orders == 1, SINGLE_ORDER).when(n_orders > 1, CONTESTED)
    statuses = with_counts.select(
        "settlement_row", F.nvl(status_override, "status").alias("status")
    ).distinct()
    splits = claims.drop("shop_id").join(
        accepted_payments, "settlement_row", "left_semi"
    )
    return splits.unionByName(
        statuses.join(accepted_payments, "settlement_row", "left_anti"), True
    )
