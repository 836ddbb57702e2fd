from itertools import combinations
from operator import itemgetter
from random import Random
from random import Random

from tallyhouse.recovery.links import orphan_assignment, orphan_typo_matches
from tallyhouse.recovery.lump_sums import bulk_payment_split, latest_set
from tallyhouse.sql_statements import inline_dependencies
from tests.support.brute_force import greedy_match
from tests.support.compare import assert_same_rows, query_duckdb, collect_rows
from tests.support.tables import make_order_line, make_payment

RANKED_CANDIDATES_SQL = """-- uses: orphan_amount_candidates
SELECT settlement_row, platform, order_row, order_id, shop_id, difference, lag_days
FROM orphan_amount_candidates JOIN unpaid USING (platform, order_row, shop_id)
ORDER BY abs(difference), lag_days, settlement_row, platform_rank, order_row
"""
EARLIER_ORDERS_SQL = """-- uses: orphans, unpaid
SELECT settlement_row, settled_amount, list(expected_net) FILTER (order_day <= trade_day)
FROM orphans LEFT JOIN unpaid USING (shop_id)
WHERE round_even(settled_amount, 2) > 0
GROUP BY ALL
"""
BULK_PAYOUTS_SQL = "-- uses: orphans\nSELECT settlement_row FROM orphans WHERE order_id = 'BULK PAYOUT'"


def assert_assigned_greedily(spark, data_dir):
    ranked_candidates = collect_rows(
        query_duckdb(data_dir, inline_dependencies(RANKED_CANDIDATES_SQL))
    )
    expected = greedy_match(ranked_candidates, itemgetter(0), itemgetter(1, 2))
    assert_same_rows(orphan_assignment(spark, data_dir), expected)


def test_assigns_fixed_price_orders_without_enumerating_candidate_pairs(spark, books):
    lines = [make_order_line(f"#{n}", "19.99") for n in range(100_000)]
    assignments_df = orphan_assignment(
        spark, books(lines, [make_payment("?", "19.99")] * 100_000)
    )
    assert collect_rows(
        assignments_df.selectExpr("count(*)", "count_if(settlement_row = order_row)")
    ) == [(100_000, 100_000)]


def test_matches_typos_at_any_position_in_long_id(spark, books):
    order_id = "".join(Random(4).choices("ab😀", k=300_000))
    single_edit_ids = [
        order_id[:-1] + "x",
        order_id[1:],
        order_id[:1_500] + "x" + order_id[1_500:],
    ]
    references = [*single_edit_ids, "x" + order_id[1:-1] + "x", "ba", "a"]
    data_dir = books(
        [make_order_line(order_id, "10"), make_order_line("ab", "10")],
        [make_payment(ref, "10") for ref in references],
    )
    matches_df = orphan_typo_matches(spark, data_dir).select(
        "settlement_row", "order_row"
    )
    assert_same_rows(matches_df, [(1, 1), (2, 1), (3, 1), (6, 2)])


def test_subset_sum_search_matches_brute_force():
    rng = Random(5)
    for _ in range(30):
        amounts = [rng.choice([-1, 1, 1, 1]) * rng.randrange(1, 40) for _ in range(8)]
        subsets = [s for size in range(1, 9) for s in combinations(range(8), size)]
        for target in range(1, 130):
            solutions = [s for s in subsets if sum(amounts[i] for i in s) == target]
            status, indices = latest_set(amounts, target, max_chance=1)
            assert status == ("split" if solutions else "no_set")
            if solutions:
                assert tuple(sorted(indices)) in solutions
                assert max(indices) == min(map(max, solutions))


def test_bulk_split_handles_any_order_count_or_age_and_reports_status(spark, books):
    def make_orders(shop_id, *totals, day="2026-03-01"):
        return [
            make_order_line(
                f"{shop_id}/{day}/{n}", str(total), shop_id=shop_id, created_at=day
            )
            for n, total in enumerate(totals)
        ]

    cases = [
        (make_orders(1, 10, 20, 40, 80, 160, 320), "630", "split", 6),
        (make_orders(2, *range(101, 151)), "6275", "split", 50),
        (
            make_orders(3, 700, day="2026-01-20") + make_orders(3, 33, 10.01),
            "710.01",
            "split",
            2,
        ),
        (make_orders(4, 50, -10.01, 30), "69.99", "split", 3),
        (
            make_orders(5, 3, 4, day="2026-01-02") + make_orders(5, *[900] * 200),
            "7",
            "split",
            2,
        ),
        (make_orders(6, 10, 20), "20", "single_order", 1),
        (
            make_orders(7, 10, 20) + make_orders(7, 1, day="2026-04-01"),
            "31",
            "no_set",
            1,
        ),
        (make_orders(8, *[2**n / 100 for n in range(12)]), "13.65", "ambiguous", 1),
        (make_orders(9, 10, 20), "30", "split", 2),
    ]
    ledger = [
        make_payment("BULK", case[1], shop_id=n) for n, case in enumerate(cases, 1)
    ]
    ledger += [
        make_payment("BULK", "30", shop_id=9),
        make_payment("BULK", "30", shop_id=9, trade_date=""),
    ]
    ledger += [
        make_payment("X;Y", "30", shop_id=9),
        make_payment("BULK", "-30", shop_id=9),
    ]
    split_df = bulk_payment_split(
        spark, books([row for case in cases for row in case[0]], ledger)
    )
    expected = [(n, *case[2:]) for n, case in enumerate(cases, 1)]
    assert_same_rows(
        split_df.groupBy("settlement_row", "status").count(),
        [*expected, (10, "contested", 1), (11, "undated", 1)],
    )


def test_prefers_older_consecutive_orders_over_coincidental_newer_subsets(spark, books):
    rng = Random(2)
    random_totals = [str(rng.randrange(1_000, 9_000) / 100) for _ in range(200)]
    single_match_totals = [*["500"] * 197, "400", "450", "200.06"]
    lines = []
    for shop_id, newer_totals in enumerate([random_totals, single_match_totals], 1):
        for n, total in enumerate(["100.01", "200.02", "300.03", *newer_totals]):
            day = "2026-01-02" if n < 3 else "2026-03-01"
            lines.append(
                make_order_line(
                    f"{shop_id}/{n}", total, shop_id=shop_id, created_at=day
                )
            )
    ledger = [make_payment("BULK", "600.06", shop_id=shop_id) for shop_id in (1, 2)]
    assert_same_rows(
        bulk_payment_split(spark, books(lines, ledger)).select(
            "status", "is_run", "order_id"
        ),
        [("split", True, f"{shop_id}/{n}") for shop_id in (1, 2) for n in range(3)],
    )


def test_splits_large_bulk_payment_into_non_consecutive_orders(spark, books):
    totals = ["7000000.01", "1234.56", "9000000.02", "77.77", "5000000.04"]
    lines = [
        make_order_line(f"#{n}", total, created_at="2026-03-01")
        for n, total in enumerate(totals)
    ]
    ledger = [make_payment("BULK", "21000000.07"), make_payment("BULK", "20000000")]
    assert_same_rows(
        bulk_payment_split(spark, books(lines, ledger)).select("status", "order_id"),
        [("split", "#0"), ("split", "#2"), ("split", "#4"), ("no_set", None)],
    )


def test_sparse_and_dense_subset_sum_searches_agree():
    rng = Random(3)
    for _ in range(300):
        amounts = [rng.choice([-1, 1, 1, 1]) * rng.randint(1, 60_000) for _ in range(8)]
        target = max(sum(rng.sample(amounts, 4)) + rng.randrange(2), 20_000)
        assert latest_set(amounts, target, 0.002, 2_048) == latest_set(
            amounts, target, 0.002
        )


def test_subset_sum_search_returns_too_large_when_over_memory_limit():
    amounts = [10**9 + 2**n for n in range(12)]
    assert latest_set(amounts, sum(amounts), 1, 2_048) == ("too_large", [])
    assert latest_set(amounts, sum(amounts), 1) == ("split", [*range(11, -1, -1)])
