"""Tiled pairwise comparison within large groups, tracking links without materializing pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components

# Per-member output of a comparison task: an id in the same component, and the member's link count.
LINK_STATS_SCHEMA = "id bigint, connected_to bigint, n_links bigint"


def grid_shape(row_size: Column, block_size: int) -> list[Column]:
    """Return aggregates for `assign_tiles`: a group's probe-side and build-side block counts."""
    return [
        F.ceil(F.sum(F.when(F.col(side), row_size).otherwise(0)) / block_size).alias(
            name
        )
        for side, name in (("asks", "grid_rows"), ("answers", "grid_columns"))
    ]


def assign_tiles(members: DataFrame) -> DataFrame:
    """Add `tile`, replicating members so that each probe/build pair shares exactly one tile.

    `members` must have an `id`, the flags `asks` (probe side) and `answers` (build side), and the
    `grid_shape` columns of its group.
    """
    n_rows = F.col("grid_rows")
    n_cols = F.col("grid_columns")
    row = F.pmod(F.xxhash64("id"), n_rows)
    column = F.pmod(F.xxhash64("id"), n_cols)
    row_tiles = F.sequence(row * n_cols, row * n_cols + n_cols - 1)
    column_tiles = F.sequence(column, n_rows * n_cols - 1, n_cols)
    tiles = F.when(~F.col("asks"), column_tiles).when(~F.col("answers"), row_tiles)
    return (
        members.filter((n_rows > 0) & (n_cols > 0) & (F.col("asks") | F.col("answers")))
        .withColumn(
            "tile", F.explode(tiles.otherwise(F.array_union(row_tiles, column_tiles)))
        )
        .withColumn("asks", F.col("asks") & (F.expr("tile div grid_columns") == row))
        .withColumn("answers", F.col("answers") & (F.col("tile") % n_cols == column))
        .drop("grid_rows", "grid_columns")
    )


class LinkStats:
    """Link counts and component labels for one task, using memory linear in its member count."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray) -> None:
        self._ids, self._copies = ids, copies
        self._labels = ids.copy()
        self._n_links = np.zeros(len(ids), np.int64)

    def count(self, rows: np.ndarray, columns: np.ndarray, linked: np.ndarray) -> None:
        """Increase the link count of each of `rows` by the copy counts of its linked `columns`."""
        self._n_links[rows] += linked @ self._copies[columns]

    def connect(
        self, rows: np.ndarray, columns: np.ndarray, linked: np.ndarray
    ) -> None:
        for i in np.flatnonzero(linked.any(axis=1)):
            label = self._labels[rows[i]]
            neighbour_labels = self._labels[columns[linked[i]]]
            if len(neighbour_labels := neighbour_labels[neighbour_labels != label]):
                merged = np.append(neighbour_labels, label)
                self._labels[np.isin(self._labels, merged)] = merged.min()

    def table(self) -> pa.Table:
        """Return the members with at least one link as a `LINK_STATS_SCHEMA` table."""
        has_links = (self._labels != self._ids) | (self._n_links > 0)
        columns = {
            "id": self._ids,
            "connected_to": self._labels,
            "n_links": self._n_links,
        }
        return pa.table({name: values[has_links] for name, values in columns.items()})


def assign_components(representatives: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Add `component_id` and `n_links` to rows whose `id` represents `copies` identical items."""
    roots = connected_components(link_stats, "id", "connected_to").withColumnRenamed(
        "node", "id"
    )
    stats_by_id = (
        link_stats.select("id", "n_links")
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.sum("n_links").alias("found"), F.min("root").alias("root"))
    )
    return representatives.join(stats_by_id, "id", "left").select(
        *representatives.columns,
        F.coalesce("root", "id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"),
    )
