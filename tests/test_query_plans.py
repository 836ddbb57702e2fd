"""Tests for physical plan properties that results on small datasets cannot reveal."""

import re

import pytest

from tallyhouse.catalog import JOBS

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job_name):
        JOBS[job_name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_orphan_detection_prunes_feeds_to_id_columns(plan_of):
    assert get_scanned_columns(plan_of("orphan_settlements")) == {
        "order_name",
        "amazon_order_id",
        "order_id",
        "row_no",
        "transaction_id",
        "related_order_id",
        "fee",
        "settlement_amount",
        "currency",
    }


def test_reconciliation_uses_hash_aggregate_and_one_salted_join_without_python_udfs(
    plan_of,
):
    plan = plan_of("reconcile_strict_ids")
    assert len(re.findall(r"\(\d+\) SortMergeJoin", plan)) == 1
    assert re.search(r"Left keys \[2\]: \[order_id#\d+, _salt", plan)
    assert not re.search("SortAggregate|Window|Python|Cartesian|NestedLoop", plan)
    assert not get_scanned_columns(plan) & {"sku", "created_at", "loaded_at", "income"}


def test_top_anomalies_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 20, Partial" in plan_of("top_anomalies")


def test_load_orders_uses_hash_aggregate(plan_of, monkeypatch):
    monkeypatch.setattr("tallyhouse.plans.loading.save_output", lambda df, *_: df)
    assert (
        "HashAggregate" in (plan := plan_of("load_orders"))
        and "SortAggregate" not in plan
    )
