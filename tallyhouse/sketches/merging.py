"""Merge large sketches in two stages, so no task receives one from every input partition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_MERGE_GROUPS = 128


def merge_group_id() -> Column:
    """Return the first-stage merge group for a row's partition."""
    return F.pmod(F.spark_partition_id(), F.lit(NUM_MERGE_GROUPS)).alias("merge_group")
