from collections import Counter
from decimal import Decimal
from functools import partial
from itertools import accumulate
from random import Random

import pytest

from tallyhouse.recovery import lump_sums, order_tiles
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_order_line, make_payment

find_latest_subset = partial(lump_sums.latest_set, max_chance=0.05)


def generate_lanes_and_payments():
    rng = Random(5)
    lanes = {
        1: [rng.randrange(1, 900) for _ in range(90)],
        2: rng.choices([-70, 70, 70, 140, 350, 999, 999], k=90),
        3: [4 * 10**18] * 3 + [5, 9, 11] * 9,
    }
    search_bounds = [
        (shop, rng.randint(1, len(lanes[shop]))) for shop in lanes for _ in range(40)
    ]
    target_amounts = [
        max(1, rng.choice([sum(rng.sample(lanes[shop][3:], 3)), rng.randrange(300)]))
        for shop, _ in search_bounds
    ]
    return lanes, [
        (n, *search_bounds[n], target) for n, target in enumerate(target_amounts)
    ]


LANES, PAYMENTS = generate_lanes_and_payments()


@pytest.fixture
def in_small_tiles(spark, monkeypatch):
    for setting in (
        "PLACES_PER_BLOCK",
        "RUN_SEARCHES_PER_TILE",
        "SET_SEARCHES_PER_TILE",
    ):
        monkeypatch.setattr(order_tiles, setting, 7)
    payments = [
        (
            n,
            shop,
            0,
            last_pos,
            target,
            Decimal(sum(min(cents, 0) for cents in LANES[shop][:last_pos])),
        )
        for n, shop, last_pos, target in PAYMENTS
    ]
    prefix_sums = [
        (shop, 0, pos, cents, Decimal(prefix_sum))
        for shop, amounts in LANES.items()
        for pos, (cents, prefix_sum) in enumerate(zip(amounts, accumulate(amounts)), 1)
    ]
    key_schema = "shop_id long, lane long"
    sum_type = "decimal(30,0)"
    return (
        spark.createDataFrame(
            payments,
            f"settlement_row long, {key_schema}, latest long, due long, refunds {sum_type}",
        ).localCheckpoint(),
        spark.createDataFrame(
            prefix_sums, f"{key_schema}, place long, cents long, reached {sum_type}"
        ).localCheckpoint(),
    )


def test_finds_latest_contiguous_run_across_tile_boundaries(in_small_tiles):
    expected = []
    for n, shop, last_pos, target in PAYMENTS:
        spans = [
            (end, start)
            for end in range(1, last_pos + 1)
            for start in range(1, end + 1)
        ]
        if runs := [
            (end, start)
            for end, start in spans
            if sum(LANES[shop][start - 1 : end]) == target
        ]:
            expected.append((n, *max(runs)))
    runs = order_tiles.find_runs_in_tiles(*in_small_tiles).select(
        "settlement_row", "place", "start"
    )
    assert expected
    assert_same_rows(
        {run[0]: run for run in sorted(collect_rows(runs))}.values(), expected
    )


def test_tiled_subset_search_filters_candidates_per_payment(in_small_tiles):
    expected = []
    for n, shop, last_pos, target in PAYMENTS:
        amounts, amount_counts, candidates = LANES[shop][:last_pos], Counter(), []
        for pos, cents in reversed(list(enumerate(amounts, 1))):
            amount_counts[cents] += 1
            if amount_counts[cents] * cents <= target - sum(
                min(amount, 0) for amount in amounts
            ):
                candidates.append(pos)
        status, indices = find_latest_subset(
            [amounts[pos - 1] for pos in candidates], target
        )
        if status != "no_set":
            expected.append((n, status, [candidates[i] for i in indices]))
    subsets_df = order_tiles.find_subsets_in_tiles(
        *in_small_tiles, find_latest_subset
    ).filter("status != 'no_set'")
    assert {row[1] for row in expected} == {"split", "ambiguous"}
    assert (
        sorted(collect_rows(subsets_df.select("settlement_row", "status", "places")))
        == expected
    )


def test_large_shop_search_avoids_payment_order_cross_join(spark, books, monkeypatch):
    row_counts = []
    original_lookup_join = lump_sums.lookup_join

    def spy_lookup_join(df, *args):
        row_counts.append(df.count())
        return original_lookup_join(df, *args)

    monkeypatch.setattr(lump_sums, "lookup_join", spy_lookup_join)
    totals = ["101", "202", "900", "404", *["900"] * 2_000]
    lines = [make_order_line(f"#{n}", total) for n, total in enumerate(totals)]
    ledger = [
        make_payment("BULK", "505"),
        make_payment("BULK", "1102"),
        *[make_payment("BULK", "77")] * 200,
    ]
    split_df = lump_sums.bulk_payment_split(spark, books(lines, ledger))
    assert_same_rows(
        split_df.select("status", "is_run", "order_id"),
        [("split", n in (1, 2), f"#{n}") for n in range(4)]
        + [("no_set", None, None)] * 200,
    )
    assert sum(row_counts) < len(lines) * len(ledger) / 8
