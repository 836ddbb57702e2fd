"""Greedy one-to-one matching: accept pairs in rank order if both rows are still unmatched.

Candidate pairs are never enumerated. Rows with the same candidates form an equivalence class, and
a link between two classes represents all their pairs, ranked by the link's tier, then left row,
then right row. Each class's rows are therefore assigned in order, and the work is linear in the
number of rows and links.

A scope that fits in one task is matched sequentially. An oversized scope is first reduced in
passes, each of which accepts only pairs that the sequential algorithm would also accept:

- Pairs from links that rank first for both their classes, which usually resolves much of a scope.
- If that stalls, as on a long dependency chain, pairs from greedy matching over the top tiers.

See Blelloch, Fineman and Shun, "Greedy sequential maximal independent set and matching are
parallel on average" (2012).
"""

import heapq
from collections import defaultdict, deque
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import register_pickle_by_value
from tallyhouse.storage.workspace import ScratchSpace, materialize

MAX_LOAD_PER_PASS = 1_000_000

# A pass has stalled if more than this fraction of the oversized scopes' load remains.
_STALL_RATIO = 0.75
_SIDES = ("left", "right")
_PAIRS_SCHEMA = pa.schema(
    dict.fromkeys(("left_row", "right_part", "right_row"), pa.int64())
)


def assign_greedily(
    rows: DataFrame, links: DataFrame, max_load: int = MAX_LOAD_PER_PASS
) -> DataFrame:
    """Return the greedily matched pairs as `left_row`, `right_part` and `right_row`.

    rows: `scope`, `class_id`, `part`, `row`. Class ids are unique across scopes and sides. Left
        rows have part 0 and are ordered by `row`; right rows by `part` (from 1), then `row`.
    links: `scope`, `tier`, and the class ids `left` and `right`. All columns are integers.
    max_load: the maximum number of rows and links from one scope per task, except that a task
        always gets at least one whole tier.
    """
    matches, previous_load = [], float("inf")
    with ScratchSpace() as scratch:
        rows, links = scratch.table(rows), scratch.table(links)
        while True:
            loads = (
                rows.select("scope")
                .union(links.select("scope"))
                .groupBy("scope")
                .count()
            )
            oversized_scopes = loads.filter(F.col("count") > max_load)
            oversized_load = oversized_scopes.agg(F.sum("count")).first()[0]
            if not oversized_load:
                return materialize(
                    reduce(DataFrame.union, matches, _greedy_match(rows, links))
                )
            oversized_links = lookup_join(
                links, oversized_scopes, ["scope"], "left_semi", "left"
            )
            link_stats = scratch.table(_with_class_stats(oversized_links, rows))
            stalled = oversized_load > _STALL_RATIO * previous_load
            new_matches = (
                _match_top_links(rows, link_stats, max_load)
                if stalled
                else _match_mutual_best(rows, link_stats)
            )
            matches.append(scratch.table(new_matches))
            stale_tables = rows, links, link_stats
            rows, links = _remove_assigned(rows, links, matches[-1], scratch)
            scratch.release(*stale_tables)
            previous_load = float("inf") if stalled else oversized_load


def _with_class_stats(links: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each side's class `size` and `first` row, dropping links with an empty class."""
    class_stats = rows.groupBy("class_id").agg(
        F.count("*"), F.min(F.struct("part", "row"))
    )
    for side, other_side in zip(_SIDES, reversed(_SIDES), strict=True):
        side_stats = class_stats.toDF(side, f"{side}_size", f"{side}_first")
        links = lookup_join(links, side_stats, [side], "inner", other_side)
    return links


def _match_mutual_best(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Match rows on links that rank first for both of their classes.

    A link that ties with another on tier matches only its first pair; otherwise it matches as many
    pairs as possible.
    """
    best_links = []
    for side in _SIDES:
        first_link = F.min(
            F.struct("left_first", "right_first", *_SIDES, "left_size", "right_size")
        )
        tiers = links.groupBy(side, "tier").agg(
            first_link.alias("link"), F.count("*").alias("tied")
        )
        top_tier = tiers.groupBy(side).agg(
            F.min(F.struct("tier", "link", "tied")).alias("top")
        )
        best_links.append(top_tier.select("top.link.*", "top.tied"))
    quota = F.when(F.max("tied") > 1, 1).otherwise(
        F.min(F.least("left_size", "right_size"))
    )
    by_link = DataFrame.union(*best_links).groupBy(*_SIDES)
    mutual_best = by_link.agg(F.count("*").alias("n"), quota.alias("quota")).filter(
        "n = 2"
    )
    endpoints = mutual_best.select(
        "left", "quota", F.explode(F.array(*_SIDES)).alias("class_id")
    )
    candidates = lookup_join(rows, endpoints, ["class_id"], "inner", "row")
    ranked = with_running_sums(
        candidates, ["class_id"], ["part", "row"], {"place": F.lit(1)}
    )
    assigned = ranked.filter("place <= quota")
    is_left = F.col("class_id") == F.col("left")
    return (
        assigned.groupBy("left", "place")
        .agg(
            F.max(F.when(is_left, F.col("row"))).alias("left_row"),
            F.max(F.when(~is_left, F.col("part"))).alias("right_part"),
            F.max(F.when(~is_left, F.col("row"))).alias("right_row"),
        )
        .select(*_PAIRS_SCHEMA.names)
    )


def _match_top_links(rows: DataFrame, links: DataFrame, max_load: int) -> DataFrame:
    loads = links.groupBy("scope", "tier").agg(
        F.expr("sum(1 + left_size + right_size) AS load")
    )
    tiers = with_running_sums(loads, ["scope"], ["tier"], {"reached": F.col("load")})
    tiers = tiers.filter(F.col("reached") <= F.greatest("load", F.lit(max_load)))
    top_links = lookup_join(links, tiers, ["scope", "tier"], "left_semi", "left")
    return _greedy_match(_filter_linked_rows(rows, top_links), top_links)


def _filter_linked_rows(rows: DataFrame, links: DataFrame) -> DataFrame:
    classes = links.select(F.explode(F.array(*_SIDES)).alias("class_id")).distinct()
    return lookup_join(rows, classes, ["class_id"], "left_semi", "row")


def _remove_assigned(
    rows: DataFrame, links: DataFrame, matches: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    assigned = (
        matches.select(F.lit(0), "left_row")
        .union(matches.drop("left_row"))
        .toDF("part", "row")
    )
    unmatched = scratch.table(rows.join(assigned, ["part", "row"], "left_anti"))
    links = scratch.table(_with_class_stats(links, unmatched).select(*links.columns))
    rows = scratch.table(_filter_linked_rows(unmatched, links))
    scratch.release(unmatched)
    return rows, links


def _greedy_match(rows: DataFrame, links: DataFrame) -> DataFrame:
    register_pickle_by_value()
    return (
        rows.groupBy("scope")
        .cogroup(links.selectExpr("scope AS of", "tier", *_SIDES).groupBy("of"))
        .applyInArrow(
            _greedy_match_scope,
            ", ".join(f"{name} bigint" for name in _PAIRS_SCHEMA.names),
        )
    )


def _greedy_match_scope(rows: pa.Table, links: pa.Table) -> pa.Table:
    def iter_sorted(table: pa.Table, *columns: str) -> zip:
        table = table.sort_by([(name, "ascending") for name in columns])
        return zip(*(table[name].to_numpy().tolist() for name in columns), strict=True)

    unmatched, matches = defaultdict(deque), []
    for part, row, class_id in iter_sorted(rows, "part", "row", "class_id"):
        unmatched[class_id].append((part, row))
    for _, tier_links in groupby(iter_sorted(links, "tier", *_SIDES), itemgetter(0)):
        candidates = defaultdict(list)
        for _, left, right in tier_links:
            if unmatched[left] and unmatched[right]:
                candidates[left].append(unmatched[right])
        heap = sorted((unmatched[left][0], left) for left in candidates)
        while heap:
            _, left = heapq.heappop(heap)
            if best_queue := min(
                filter(None, candidates[left]), key=itemgetter(0), default=None
            ):
                matches.append((unmatched[left].popleft()[1], *best_queue.popleft()))
                if unmatched[left]:
                    heapq.heappush(heap, (unmatched[left][0], left))
    return (
        pa.table(list(zip(*matches)), schema=_PAIRS_SCHEMA)
        if matches
        else _PAIRS_SCHEMA.empty_table()
    )
