import pytest
from pyspark.sql import functions as F
from tallyhouse.operators import skew
from tests.support.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ROW_COUNT = 60_000


@pytest.fixture
def left(spark):
    """Return a skewed DataFrame: half the rows have key 0, a sixth key 1, the rest unique keys."""
    key = F.expr(
        f"CASE WHEN id < {ROW_COUNT // 2} THEN 0 WHEN id < {ROW_COUNT * 2 // 3} THEN 1 ELSE id END"
    )
    return spark.range(ROW_COUNT).select(key.alias("key"), "id")


@pytest.fixture
def right(spark):
    """Return a DataFrame with two rows for hot key 0, none for hot key 1, and some right-only keys."""
    key = F.expr(f"CASE WHEN id < 2 THEN 0 ELSE id + {ROW_COUNT - 50} END")
    return spark.range(100).select(key.alias("key"), F.col("id").alias("other"))


def get_max_partition_share(df):
    partition_counts_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in collect_rows(partition_counts_df)]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_skew_join_matches_regular_join(left, right, how):
    joined_df = skew.skew_join(left, right, ["key"], how, "id")
    assert_same_rows(joined_df, collect_rows(left.join(right, "key", how)))


def test_full_join_emits_no_unmatched_rows_for_unused_salts(left, right):
    low_cardinality_df = left.withColumn("id", F.col("id") % 400)
    joined_df = skew.skew_join(
        low_cardinality_df.unionAll(low_cardinality_df), right, ["key"], "full", "id"
    )
    assert (
        joined_df.filter("id IS NULL").count()
        == right.join(left, "key", "left_anti").count()
    )


def test_skew_join_distributes_hot_key_across_partitions(left, right):
    assert get_max_partition_share(left.join(right, "key", "full")) > 0.6
    assert (
        get_max_partition_share(skew.skew_join(left, right, ["key"], "full", "id"))
        < 0.3
    )


def test_hot_key_broadcast_is_bounded(left, right, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert [
        key for key, _ in collect_rows(skew.find_hot_keys(left, ["key"], "id"))
    ] == [0]
    joined_df = skew.skew_join(left, right, ["key"], "full", "id")
    assert_same_rows(joined_df, collect_rows(left.join(right, "key", "full")))


@pytest.mark.parametrize("swapped", [False, True])
def test_grid_join_distributes_hot_key_on_either_side(left, right, swapped):
    sides = [(left, "id"), (right, "other")]
    (first_df, first_id_col), (second_df, second_id_col) = (
        sides[::-1] if swapped else sides
    )
    joined_df = skew.grid_join(
        first_df, second_df, ["key"], first_id_col, second_id_col
    )
    assert_same_rows(joined_df, collect_rows(first_df.join(second_df, "key")))
    assert get_max_partition_share(joined_df) < 0.3


def test_grid_join_emits_each_pair_once_when_both_sides_are_skewed(spark):
    left_df, right_df = (
        spark.range(4_000).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    joined_df = skew.grid_join(left_df, right_df, ["key"], "a", "b")
    assert joined_df.agg(F.count("*"), F.sum(F.col("a") * F.col("b"))).first() == (
        4_000**2,
        sum(range(4_000)) ** 2,
    )


@pytest.mark.parametrize(("limit", "is_salted"), [(10**6, False), (100, True)])
def test_lookup_join_broadcasts_only_within_size_limit(
    left, right, monkeypatch, capsys, limit, is_salted
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    joined_df = skew.lookup_join(left, right, ["key"], "left", "id")
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == is_salted
    assert_same_rows(joined_df, collect_rows(left.join(right, "key", "left")))
