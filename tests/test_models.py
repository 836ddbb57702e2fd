from collections import Counter
from datetime import date, timedelta
from random import Random
from statistics import fmean

import pytest

from tallyhouse.models.missing_risk import (
    MissingRiskModel,
    extract_order_features,
    missing_risk_model,
)
from tallyhouse.models.orphan_links import orphan_link_model
from tallyhouse.models.outliers import settlement_outlier_scores
from tallyhouse.models.receipts import forecast, receipts_forecast
from tallyhouse.sources.tables import read_ledger, read_lines
from tallyhouse.sql_statements import inline_dependencies
from tests.support.compare import assert_same_rows, query_duckdb, collect_rows
from tests.support.tables import make_order_line, make_payment

JUNE_1 = date(2026, 6, 1)

RISK_BY_STATUS_SQL = """-- uses: order_payments
WITH known AS (
    SELECT platform, order_row, p.order_day, status, settlement_count = 0 AS is_missing,
           CASE WHEN p.order_day < '2026-05-01' THEN is_missing::INTEGER END AS outcome
    FROM order_payments p JOIN first_lines USING (platform, order_row)
    WHERE p.order_id IS NOT NULL
)
SELECT platform, order_row, is_missing,
       coalesce(avg(outcome) OVER (PARTITION BY platform, status), avg(outcome) OVER (), 0)
FROM known
QUALIFY order_day >= '2026-05-01'
"""
DAILY_RECEIPTS_SQL = """-- uses: ledger
SELECT shop_id, trade_day, sum(settled_amount)::DOUBLE FROM ledger
WHERE settlement_currency = 'USD' AND trade_day IS NOT NULL
GROUP BY ALL
"""


def generate_paid_orders(num_orders):
    """Generate orders for ten shops, each paid in full a few days later with a fee of about 1%."""
    rng, lines, ledger = Random(6), [], []
    for i in range(num_orders):
        order_id, shop_id = f"#ORD-{i:05}", i % 10
        order_date = date(2026, 1, 1) + timedelta(rng.randrange(150))
        total = rng.uniform(20, 120)
        trade_date = str(order_date + timedelta(rng.randrange(2, 6)))
        lines.append(
            make_order_line(
                order_id, f"{total:.2f}", shop_id=shop_id, created_at=str(order_date)
            )
        )
        fee = f"{total / 100:.2f}"
        ledger.append(
            make_payment(
                order_id, f"{total:.2f}", fee, shop_id=shop_id, trade_date=trade_date
            )
        )
    return lines, ledger


def test_risk_model_beats_per_status_baseline_on_holdout(spark, sample_dir):
    baseline = {
        row[:2]: row[2:]
        for row in collect_rows(
            query_duckdb(sample_dir, inline_dependencies(RISK_BY_STATUS_SQL))
        )
    }
    predictions = missing_risk_model(spark, sample_dir).collect()
    assert {row[:2]: row.is_missing for row in predictions} == {
        k: v[0] for k, v in baseline.items()
    }
    may_rows = [row for row in predictions if row.order_day < JUNE_1]
    brier_score = fmean((row.risk - row.is_missing) ** 2 for row in may_rows)
    assert brier_score < 0.97 * fmean(
        (baseline[row[:2]][1] - row.is_missing) ** 2 for row in may_rows
    )


def test_saved_risk_model_scores_orders_without_ledger(spark, odd_dir, tmp_path):
    risks_df = missing_risk_model(spark, odd_dir, tmp_path)
    expected = collect_rows(risks_df.select("platform", "order_row", "risk"))
    assert expected and all(0 <= risk <= 1 for _, _, risk in expected)
    model = MissingRiskModel.load(spark, str(tmp_path / "missing_risk_model"))
    features_df = extract_order_features(read_lines(spark, odd_dir))
    holdout_df = features_df.filter(
        "order_day >= '2026-05-01' AND order_id IS NOT NULL"
    )
    assert_same_rows(
        model.score(holdout_df).select("platform", "order_row", "risk"), expected
    )


def test_risk_is_zero_without_training_data(spark, books):
    data_dir = books([make_order_line("A", "10", created_at="2026-05-01")], [])
    (order,) = missing_risk_model(spark, data_dir).collect()
    assert (order.is_missing, order.risk) == (True, 0.0)


def test_forecast_beats_weekday_mean_baseline_on_holdout(spark, sample_dir):
    daily_rows = collect_rows(
        query_duckdb(sample_dir, inline_dependencies(DAILY_RECEIPTS_SQL))
    )
    receipts = Counter({(shop, day): amount for shop, day, amount in daily_rows})
    history = [
        (shop, amount) for (shop, day), amount in receipts.items() if day < JUNE_1
    ]
    active_shops = [
        shop
        for shop, days in Counter(shop for shop, _ in history).items()
        if days >= 60
    ]
    scale = {
        shop: sum(amount**2 for s, amount in history if s == shop)
        for shop in active_shops
    }
    rows = collect_rows(receipts_forecast(spark, sample_dir))
    days = [JUNE_1 + timedelta(offset) for offset in range(28)]
    assert_same_rows(
        [row[:2] for row in rows],
        [(shop, day) for shop in active_shops for day in days],
    )
    errors = Counter()
    for shop, day, actual, baseline, predicted in rows:
        lag_dates = [
            JUNE_1 + timedelta((day - JUNE_1).days % 7, weeks=-n) for n in range(1, 5)
        ]
        assert float(actual) == pytest.approx(receipts[shop, day])
        assert baseline == pytest.approx(
            fmean(receipts[shop, lag_date] for lag_date in lag_dates)
        )
        errors["baseline"] += (baseline - float(actual)) ** 2 / scale[shop]
        errors["forecast"] += (predicted - float(actual)) ** 2 / scale[shop]
    assert errors["forecast"] < 0.97 * errors["baseline"]


def test_forecast_does_not_leak_future_data(spark, odd_dir):
    ledger_df = read_ledger(spark, odd_dir)
    with_future, without_future = (
        collect_rows(forecast(df, JUNE_1, 4).drop("actual_amount"))
        for df in (ledger_df, ledger_df.filter(ledger_df.trade_day < JUNE_1))
    )
    assert without_future and all(
        abs(predicted) < float("inf") for *_, predicted in without_future
    )
    assert_same_rows(with_future, without_future)


def test_link_model_recovers_payments_with_corrupted_order_ids(spark, books, tmp_path):
    lines, ledger = generate_paid_orders(3_000)
    # Inject reformatted, mistyped and placeholder IDs; some reformatted ones also get a wrong shop.
    for i, row in enumerate(ledger[:200]):
        order_id = row["order_id"]
        row["order_id"] = (order_id.lower(), order_id + "7", "TRANSFER", order_id[1:])[
            i % 4
        ]
        row["shop_id"] += 100 * (i % 40 == 3)
    unrelated_payments = [
        make_payment(f"EXT/{n}", f"{Random(n).uniform(20, 120):.2f}", shop_id=n % 10)
        for n in range(200)
    ]
    data_dir = books(lines, ledger[:2_600] + unrelated_payments)
    links = orphan_link_model(spark, data_dir, tmp_path).collect()
    predicted_links = [link for link in links if link.probability > 0.5]
    true_positives = sum(
        link.settlement_row == link.order_row <= 200 for link in predicted_links
    )
    assert true_positives >= 190 and true_positives >= 0.97 * len(predicted_links)
    assert all(link.is_best for link in predicted_links)
    weights = (
        spark.read.parquet(str(tmp_path / "link_weights"))
        .filter("outcome = 'exact'")
        .first()
    )
    assert weights.true_share > 100 * weights.chance_share


def test_link_model_scores_large_fees_long_delays_and_tied_orders(spark, books):
    lines, ledger = generate_paid_orders(1_000)
    for row in ledger[:100]:
        row["order_id"] = "TRANSFER"
    lines += [
        make_order_line("BIG", "900", shop_id=50),
        make_order_line("SLOW", "77", shop_id=51),
    ]
    ledger += [make_payment("TRANSFER", "891", "9", shop_id=50)]
    ledger += [make_payment("TRANSFER", "77", shop_id=51, trade_date="2026-03-21")]
    lines += [make_order_line(f"SAME-{n}", "19.99", shop_id=52) for n in range(5_000)]
    ledger += [make_payment("TRANSFER", "19.99", shop_id=52)] * 5_000
    links_df = orphan_link_model(spark, books(lines, ledger)).filter(
        "settlement_row > 1000"
    )
    assert_same_rows(
        links_df.groupBy(
            "order_id", "amount_fit", "date_fit", "equal_orders", "is_best"
        ).count(),
        [
            ("BIG", "less_fee", "0-3", 1, True, 1),
            ("SLOW", "exact", "15-30", 1, True, 1),
            ("SAME-0", "exact", "0-3", 5_000, True, 5_000),
        ],
    )


def test_link_probabilities_sum_to_at_most_one_per_orphan(spark, odd_dir):
    probability_sums = Counter()
    best_counts = Counter()
    for link in orphan_link_model(spark, odd_dir).collect():
        assert link.probability >= 0
        probability_sums[link.settlement_row] += link.probability * link.equal_orders
        best_counts[link.settlement_row] += link.is_best
    assert max(probability_sums.values()) <= 1 + 1e-9 and set(best_counts.values()) == {
        1
    }


def test_injected_outliers_are_flagged_with_correct_feature(spark, books):
    lines, ledger = generate_paid_orders(1_000)
    ledger[0] |= {"settled_amount": "7000", "channel_fee": "70"}
    ledger[1] |= {"channel_fee": "15"}
    ledger[2] |= {"exchange_rate": "1.2"}
    ledger[3] |= {"trade_date": "2026-12-24"}
    scores_df = settlement_outlier_scores(spark, books(lines, ledger))
    assert_same_rows(
        scores_df.filter("is_outlier").select("settlement_row", "main_trait"),
        [(1, "amount"), (2, "fee"), (3, "rate"), (4, "delay")],
    )


def test_every_payment_gets_one_finite_score(spark, odd_dir):
    scores_df = settlement_outlier_scores(spark, odd_dir)
    scores = collect_rows(scores_df.select("settlement_row", "outlier_score"))
    ledger_rows = collect_rows(query_duckdb(odd_dir, "SELECT row_no FROM settlements"))
    assert_same_rows([row[:1] for row in scores], ledger_rows)
    assert all(0 <= score < float("inf") for _, score in scores)


@pytest.mark.parametrize(
    "job",
    [
        missing_risk_model,
        receipts_forecast,
        orphan_link_model,
        settlement_outlier_scores,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
