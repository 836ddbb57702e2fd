from types import SimpleNamespace

import pytest

from tallyhouse.operators.changes import log_and_recall, read_affected_rows
from tallyhouse.rules import Rules
from tallyhouse.session import run_concurrently
from tallyhouse.storage import batches
from tallyhouse.storage.batches import BatchLog, KeyedTable
from tallyhouse.storage.files import exists
from tallyhouse.storage.runs import Run
from tallyhouse.storage.workspace import (
    ScratchSpace,
    materialize,
    save_output,
    get_shared_folder,
)
from tests.support.compare import assert_same_rows

SCHEMA = "key string, value int"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_space_deletes_only_its_own_tables(spark):
    materialized_df = materialize(spark.range(3))
    with ScratchSpace() as scratch:
        released_df = scratch.table(materialized_df)
        unreleased_df = scratch.table(materialized_df)
        scratch.release(released_df, materialized_df)
        assert (
            not exists(spark, released_df.inputFiles()[0])
            and unreleased_df.count() == 3
        )
    assert (
        not exists(spark, unreleased_df.inputFiles()[0])
        and materialized_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_output_table_is_never_overwritten(spark, tmp_path):
    saved_df = save_output(spark.range(3), tmp_path, "numbers")
    with pytest.raises(Exception, match="already exists"):
        save_output(spark.range(5), tmp_path, "numbers")
    assert saved_df.count() == 3


def test_concurrent_runs_get_unique_ids(spark, tmp_path):
    runs = run_concurrently(spark, *[lambda: Run.start(spark, tmp_path, None)] * 8)
    assert len({run.run_id for run in runs}) == 8


@pytest.mark.parametrize(
    ("changed", "complaint"),
    [
        (Rules("5.00"), "threshold 2"),
        (Rules(null_ids_match=False), "null_ids_match True"),
        (Rules(fee_tolerance="0.05"), "fee_tolerance 0.01"),
    ],
)
def test_run_cannot_resume_with_different_rules(spark, tmp_path, changed, complaint):
    run = Run.start(spark, tmp_path, None, Rules("2.00"))
    assert Run.start(spark, tmp_path, run.run_id, Rules(2.0)) == run
    with pytest.raises(ValueError, match=complaint):
        Run.start(spark, tmp_path, run.run_id, changed)


@pytest.mark.parametrize(
    "run_id", ["../elsewhere", "2026071_020000", "20260231_020000"]
)
def test_run_id_must_be_valid_timestamp(spark, tmp_path, run_id):
    with pytest.raises(ValueError):
        Run.start(spark, tmp_path, run_id)


def test_batch_log_is_idempotent_and_rejects_out_of_order_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert_same_rows(log.read(), [])
    for batch_id, value in [(2, 1), (10, 2), (10, 3)]:
        log.write(batch_id, spark.createDataFrame([("a", value)], SCHEMA))
    assert_same_rows(log.read(), [("a", 1), ("a", 2)])
    assert_same_rows(log.read(before=10), [("a", 1)])
    with pytest.raises(ValueError, match="too late"):
        log.has(5)


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.write(0, spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], SCHEMA))
    deletes_df = spark.createDataFrame([("a",), (None,), ("unknown",)], "key string")
    table.merge(1, deletes_df, spark.createDataFrame([(None, None)], SCHEMA))
    assert_same_rows(table.read(), [("b", 1), (None, None)])
    table.write(2, spark.createDataFrame([("a", 2)], SCHEMA))
    table.write(3, spark.createDataFrame([("a", 3)], SCHEMA))
    assert_same_rows(table.read(), [("a", 3), ("b", 1), (None, None)])
    assert not any("batch=0" in file for file in table.read().inputFiles())
    assert_same_rows(table.read(before=1), [("a", 1), ("b", 1), (None, 1)])


def test_small_batch_prunes_buckets_and_scans_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BUCKET_BYTES", 8_000)
    log = BatchLog(spark, str(tmp_path), SCHEMA, "key")
    log.write(0, spark.range(20_000).selectExpr("nullif(id, 9) AS key", "id AS value"))
    batch_df = spark.createDataFrame([("7", -1), (None, -2)], SCHEMA)
    with log_and_recall(log, 1, batch_df, "value") as affected_df:
        assert_same_rows(
            affected_df.drop("key"), [(7, False), (9, False), (-1, True), (-2, True)]
        )
        assert not any(
            "_snapshots" in file or "batch=0" in file
            for file in affected_df.inputFiles()
        )
    assert len(list(tmp_path.glob("_snapshots/*/bucket=*"))) >= 16
    files = read_affected_rows(log, batch_df, "value", before=1).inputFiles()
    assert 1 <= len(files) <= 2 and all("bucket=" in file for file in files)
