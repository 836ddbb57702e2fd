"""Helpers for reading tables as file streams and running queries over all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.changes import union_lines_and_ledger
from tallyhouse.sources.feeds import LEDGER, standardize_ledger, standardize_lines
from tallyhouse.sources.tables import TableFolder, read_table, table_path
from tallyhouse.storage.batches import BatchLog
from tallyhouse.storage.files import join_path


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files, optionally limiting each batch to `files_per_batch` files."""
    reader = spark.readStream.schema(read_table(spark, data_dir, table).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files more than a week older than the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    # A glob pattern lets the path refer to either a single file or a directory.
    return reader.parquet(table_path(data_dir, "{" + table + "}"))


def stream_lines(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    feeds = TableFolder(spark, data_dir).platforms()
    return standardize_lines(
        {
            feed: stream_table(spark, data_dir, feed.table, files_per_batch)
            for feed in feeds
        }
    )


def stream_ledger(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return standardize_ledger(
        stream_table(spark, data_dir, LEDGER.table, files_per_batch)
    )


def stream_lines_and_ledger(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Union order lines and ledger rows into one stream so they share the same micro-batches."""
    return union_lines_and_ledger(
        stream_lines(spark, data_dir, files_per_batch),
        stream_ledger(spark, data_dir, files_per_batch),
    )


def build_batch_writer(
    stream: DataFrame,
    handler: Callable[[int, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `handler` with each micro-batch's ID and DataFrame.

    Batches can be replayed, so `handler` must be idempotent.
    """
    return stream.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: handler(batch_id, batch_df)
    )


def build_upsert_writer(updates: DataFrame, table: BatchLog) -> DataStreamWriter:
    """Build a writer that stores the rows updated by a stateful aggregation in each batch."""

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        if table.has(batch_id):
            # This replayed batch is already stored, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_id, batch_df)

    return build_batch_writer(updates, write_batch, "update")


def run_available_now(folder: str, **writers: DataStreamWriter) -> None:
    """Run the named streaming queries concurrently until all available files are processed."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint = join_path(folder, "_checkpoints", name)
            queries.append(
                writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
