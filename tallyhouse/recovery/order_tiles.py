"""Match payments against all their earlier orders without materializing every pair.

A shop's payment-order pairs grow quadratically with its size. Payments are therefore hashed into
batches and order sequences split into blocks, which Spark joins into tiles. An order is shuffled
once per tile that can use it, and a task checks all of the tile's payments against that copy.

payments: `settlement_row`, `shop_id`, `lane`, `due` (amount in cents), `latest` (position of the
    last order before the payment) and `refunds` (cumulative refunds up to that position).
sums: `shop_id`, `lane`, `place` (1-based position), `cents` and `reached` (inclusive prefix sum).
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.session import register_pickle_by_value

SubsetSearch = Callable[[Sequence[int], int], tuple[str, list[int]]]

LANE_KEY = ["shop_id", "lane"]

# Tile sizes affect how work is distributed, never the result.
PLACES_PER_BLOCK = 32_768
RUN_SEARCHES_PER_TILE = 8_192
SET_SEARCHES_PER_TILE = 512

_FILTER_SLOTS_PER_START = 128
_PAYMENT = {"settlement_row": pa.int64(), "lane": pa.int64()}
_RUNS_SCHEMA = pa.schema(_PAYMENT | {"start": pa.int64(), "place": pa.int64()})
_SUBSETS_SCHEMA = pa.schema(
    _PAYMENT | {"status": pa.string(), "places": pa.list_(pa.int64())}
)


def find_runs_in_tiles(payments: DataFrame, sums: DataFrame) -> DataFrame:
    """Find runs (`start` to `place`) that sum to each payment, always including the latest one.

    A tile pairs a block of run ends with a block whose prefix-sum range could contain their starts.
    """
    sums = sums.join(
        payments.select(*LANE_KEY).distinct(), LANE_KEY, "left_semi"
    ).withColumns(
        {"block": _block("place"), "before": F.col("reached") - F.col("cents")}
    )

    def get_block_ranges(side: str, column: str) -> DataFrame:
        blocks = sums.groupBy(*LANE_KEY, "block").agg(F.min(column), F.max(column))
        return blocks.toDF(
            *LANE_KEY, f"{side}_block", f"least_{column}", f"most_{column}"
        )

    tile_key = [*LANE_KEY, "batch", "start_block", "end_block"]
    tiled_payments = (
        _assign_batches(payments, LANE_KEY, RUN_SEARCHES_PER_TILE)
        .join(get_block_ranges("end", "reached"), LANE_KEY)
        .where(F.col("end_block") <= _block("latest"))
        .join(get_block_ranges("start", "before"), LANE_KEY)
        .where("start_block <= end_block")
        .where(
            "due BETWEEN least_reached - most_before AND most_reached - least_before"
        )
        .select(*tile_key, "settlement_row", "latest", "due")
    )
    blocks = F.explode(F.array_distinct(F.array("start_block", "end_block")))
    required_blocks = (
        tiled_payments.select(*tile_key).distinct().withColumn("block", blocks)
    )
    tiled_orders = required_blocks.join(
        sums.drop("cents").hint("merge"), [*LANE_KEY, "block"]
    )
    return _search_tiles(
        payments, tiled_payments, tiled_orders, tile_key, _find_tile_runs, _RUNS_SCHEMA
    )


def find_subsets_in_tiles(
    payments: DataFrame, sums: DataFrame, search: SubsetSearch
) -> DataFrame:
    """Apply `search` to each payment's orders, latest first, adding `status` and `places`.

    A tile's payments share one block. Among the orders preceding them, the tile receives only as
    many copies of an amount as fit in its largest payment; each search prunes to its own payment.
    """
    block_key = [*LANE_KEY, "block"]
    tile_key = [*block_key, "batch"]
    tiled_payments = payments.withColumns(
        {"block": _block("latest"), "room": F.col("due") - F.col("refunds")}
    )
    tiled_payments = _assign_batches(tiled_payments, block_key, SET_SEARCHES_PER_TILE)
    bounds = tiled_payments.groupBy(*tile_key).agg(
        F.min("latest"), F.max("latest"), F.max("room")
    )
    amount_window = Window.partitionBy(*tile_key, "cents").orderBy(F.desc("place"))
    occurrence = (
        F.count_if(F.col("place") <= F.col("shared"))
        .over(amount_window)
        .cast("decimal(10,0)")
    )
    tiled_orders = (
        bounds.toDF(*tile_key, "shared", "last", "room")
        .withColumn(
            "order_block", F.explode(F.sequence(F.lit(0).cast("bigint"), "block"))
        )
        .join(
            sums.withColumn("order_block", _block("place")).hint("merge"),
            [*LANE_KEY, "order_block"],
        )
        .where("place <= last AND cents <= room")
        .withColumn("fits", occurrence * F.col("cents") <= F.col("room"))
        .where("fits")
        .select(*tile_key, "place", "cents")
    )
    return _search_tiles(
        payments,
        tiled_payments,
        tiled_orders,
        tile_key,
        partial(_find_tile_subsets, search),
        _SUBSETS_SCHEMA,
    )


def _block(place: str) -> Column:
    return F.expr(f"({place} - 1) DIV {PLACES_PER_BLOCK}")


def _assign_batches(payments: DataFrame, keys: list[str], size: int) -> DataFrame:
    batch_counts = payments.groupBy(*keys).agg(
        F.ceil(F.count("*") / size).alias("batches")
    )
    batch = F.pmod(F.xxhash64("settlement_row"), F.col("batches"))
    return payments.join(batch_counts, keys).withColumn("batch", batch).drop("batches")


def _search_tiles(
    payments: DataFrame,
    tiled_payments: DataFrame,
    tiled_orders: DataFrame,
    tile_key: list[str],
    search: Callable[[list[dict], pa.Table], list[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `search` per tile. Tiles are CPU-bound, so partition count follows cores, not size."""
    register_pickle_by_value()
    n_partitions = 2 * payments.sparkSession.sparkContext.defaultParallelism

    def search_tile(payment_batch: pa.Table, orders: pa.Table) -> pa.Table:
        results = (
            search(payment_batch.to_pylist(), orders.sort_by("place"))
            if len(orders)
            else []
        )
        return pa.Table.from_pylist(results, schema)

    left, right = (
        df.toDF(*df.columns).repartition(n_partitions, *tile_key).groupBy(*tile_key)
        for df in (tiled_payments, tiled_orders)
    )
    results = left.cogroup(right).applyInArrow(search_tile, from_arrow_schema(schema))
    return results.join(payments.hint("merge"), list(_PAYMENT))


def _find_tile_runs(payments: list[dict], orders: pa.Table) -> list[dict]:
    """Find each payment's latest, then shortest, run. A low-bit filter on sums prunes most ends."""
    ends = orders.filter(pc.equal(orders["block"], orders["end_block"]))
    starts = orders.filter(pc.equal(orders["block"], orders["start_block"]))
    starts_by_sum = defaultdict(list)
    for position, prefix_sum in zip(
        starts["place"].to_pylist(), starts["before"].to_pylist()
    ):
        starts_by_sum[int(prefix_sum)].append(position)
    mask = (_FILTER_SLOTS_PER_START << (len(starts_by_sum) - 1).bit_length()) - 1
    start_filter = np.zeros(mask + 1, bool)
    start_filter[[prefix_sum & mask for prefix_sum in starts_by_sum]] = True
    first_end = ends["place"][0].as_py()
    end_sums = list(map(int, ends["reached"].to_pylist()))
    low_bits = np.array([total & mask for total in end_sums], np.int64)
    matches = []
    for payment in payments:
        target = payment["due"]
        n_ends = payment["latest"] - first_end + 1
        for offset in np.flatnonzero(start_filter[(low_bits[:n_ends] - target) & mask])[
            ::-1
        ].tolist():
            start_positions = starts_by_sum.get(end_sums[offset] - target, ())
            if n_starts := bisect_right(start_positions, first_end + offset):
                matches.append(
                    payment
                    | {
                        "start": start_positions[n_starts - 1],
                        "place": first_end + offset,
                    }
                )
                break
    return matches


def _find_tile_subsets(
    search: SubsetSearch, payments: list[dict], orders: pa.Table
) -> list[dict]:
    positions = orders["place"].to_numpy()
    cents = orders["cents"].to_numpy()
    _, amount_ids, counts = np.unique(cents, return_inverse=True, return_counts=True)
    prior_occurrences = (
        np.argsort(np.argsort(cents, kind="stable"))
        - (counts.cumsum() - counts)[amount_ids]
    )
    results = []
    for payment in payments:
        eligible = slice(np.searchsorted(positions, payment["latest"], "right"))
        occurrence = (
            np.bincount(amount_ids[eligible])[amount_ids[eligible]]
            - prior_occurrences[eligible]
        )
        capacity = min(int(payment["room"]), np.iinfo(np.int64).max)
        candidate_indices = np.flatnonzero(
            (cents[eligible] < 0) | (occurrence <= capacity // cents[eligible])
        )[::-1]
        status, selected = search(cents[candidate_indices].tolist(), payment["due"])
        results.append(
            payment
            | {
                "status": status,
                "places": positions[candidate_indices[selected]].tolist(),
            }
        )
    return results
