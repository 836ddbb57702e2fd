from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tallyhouse.sketches import ledger, orphan_screen
from tallyhouse.sketches.differences import QUANTILES, approx_difference_quantiles
from tallyhouse.sql_statements import inline_dependencies
from tests.support.compare import query_duckdb, collect_rows


def run_exact_query(data_dir, dependencies, sql):
    return collect_rows(
        query_duckdb(data_dir, inline_dependencies(f"-- uses: {dependencies}\n{sql}"))
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = "SELECT platform, class_code, list(abs(difference)) FROM classified GROUP BY ALL"
    abs_differences = {
        row[:2]: sorted(row[2]) for row in run_exact_query(data_dir, "classified", sql)
    }
    for row in approx_difference_quantiles(spark, data_dir).collect():
        values = abs_differences.pop((row.platform, row.class_code))
        assert row.row_count == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not abs_differences


def test_distinct_counts_roll_up_from_stored_sketches(spark, data_dir, tmp_path):
    sql = """
        SELECT grain, period_start, count(*),
               count(DISTINCT order_id), count(DISTINCT transaction_id)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
                     unnest([trade_day, date_trunc('month', trade_day)::DATE, NULL]) AS period_start
              FROM ledger WHERE trade_day IS NOT NULL)
        GROUP BY ALL
    """
    exact_counts = {
        row[:2]: row[2:] for row in run_exact_query(data_dir, "ledger", sql)
    }
    estimates_df = ledger.approx_distinct_orders(spark, data_dir, tmp_path)
    assert all("daily_sketches" in file for file in estimates_df.inputFiles())
    for grain, period_start, row_count, *estimates in collect_rows(estimates_df):
        expected_row_count, *distinct_counts = exact_counts.pop((grain, period_start))
        assert row_count == expected_row_count
        assert all(
            abs(estimate - n) <= (max(0.05 * n, 2) if n else 0)
            for estimate, n in zip(estimates, distinct_counts)
        )
    assert not exact_counts


def test_finds_frequent_ids_when_cardinality_exceeds_sketch_capacity(spark):
    order_id_expr = """
        CASE WHEN id % 3 = 0 THEN 'TILL' WHEN id % 999 = 1 THEN 'THIN' WHEN id < 1000 THEN 'BURST'
             WHEN id % 2100 = 2 THEN 'RARE' ELSE string(id) END AS order_id
    """
    df = spark.range(600_000, numPartitions=2).selectExpr(order_id_expr)
    exact_counts = dict(
        collect_rows(df.groupBy("order_id").count().filter("count >= 600"))
    )
    frequent_ids = collect_rows(ledger.find_frequent_ids(df, 0.001))
    assert (
        {order_id for order_id, _, _ in frequent_ids}
        == exact_counts.keys()
        == {"TILL", "THIN", "BURST"}
    )
    assert all(
        abs(estimate - exact_counts[order_id]) <= 300 and n == 600_000
        for order_id, estimate, n in frequent_ids
    )


def test_frequent_ids_exclude_nulls(spark, data_dir):
    sql = (
        "SELECT order_id, count(*) FROM ledger WHERE order_id IS NOT NULL GROUP BY ALL"
    )
    exact_counts = dict(run_exact_query(data_dir, "ledger", sql))
    total = sum(exact_counts.values())
    frequent_ids = collect_rows(ledger.approx_frequent_references(spark, data_dir))
    assert {row[0] for row in frequent_ids} >= {
        order_id for order_id, n in exact_counts.items() if n >= 0.001 * total
    }
    assert all(
        exact_counts[order_id] >= 0.0005 * total and n == total
        for order_id, _, n in frequent_ids
    )


def test_id_filter_is_compact_with_low_false_positive_rate(spark):
    df = spark.range(200_000).select(
        F.col("id").alias("settlement_row"),
        F.format_string("ORDER-%09d", "id").alias("order_id"),
    )
    id_filter_df = orphan_screen.build_id_filter(df.filter("settlement_row < 100000"))
    assert id_filter_df.count() * 40 < 3 * 100_000
    orphans_df = orphan_screen.find_definite_orphans(df, id_filter_df)
    orphan_count, min_settlement_row = orphans_df.agg(
        F.count("*"), F.min("settlement_row")
    ).first()
    assert min_settlement_row >= 100_000 and orphan_count > 99_700


def test_sketch_jobs_return_no_rows_for_empty_input(spark, empty_dir):
    jobs = (
        approx_difference_quantiles,
        ledger.approx_distinct_orders,
        ledger.approx_frequent_references,
        orphan_screen.approx_orphan_screen,
    )
    assert [job(spark, empty_dir).collect() for job in jobs] == [[]] * len(jobs)
