import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ordered
from tests.support.compare import assert_same_rows, collect_rows

pytestmark = [
    pytest.mark.usefixtures("like_a_cluster"),
    pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "ungrouped"]),
]


@pytest.fixture
def rows(spark, monkeypatch):
    """Build a skewed DataFrame with a hot key, many null keys, small groups and a dominant value.

    The hot key has half the rows. Some small groups are just large enough to be sliced too.
    """
    monkeypatch.setattr(ordered, "ROWS_PER_WINDOW", 9)
    return spark.range(3_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 3 = 0 THEN NULL ELSE id % 101 END AS key",
        "CASE WHEN id % 5 < 2 THEN 300 ELSE pmod(hash(id), 700) END AS value",
    )


def test_running_sums_match_native_window(rows, keys):
    window = Window.partitionBy(*keys).orderBy(F.desc("value"), "id")
    expected_df = rows.select(
        "*", F.row_number().over(window), F.sum("value").over(window)
    )
    sum_exprs = {"place": F.lit(1), "so_far": F.col("value")}
    actual_df = ordered.with_running_sums(
        rows, keys, [F.desc("value"), "id"], sum_exprs
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_previous_row_matches_lag_across_slices(rows, keys):
    expected_df = rows.select(
        "id", F.lag("id").over(Window.partitionBy(*keys).orderBy("value", "id"))
    )
    actual_df = ordered.with_previous_row(rows, keys, ["value", "id"])
    assert_same_rows(actual_df.select("id", "previous.id"), collect_rows(expected_df))


def test_ties_share_rank_across_slices(rows, keys):
    expected_df = rows.select(
        "*", F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("value")))
    )
    actual_df = ordered.rank_descending(rows, keys, F.col("value"), ["id"], "rank")
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_lower_median_is_exact(rows, keys):
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)")
    expected_df = rows.groupBy(*keys).agg(median)
    assert_same_rows(
        ordered.lower_median(rows, keys, "value", "median"), collect_rows(expected_df)
    )
