"""Near-duplicate clustering of embeddings with multi-probe lattice LSH.

In each hash table, a vector is indexed in its home cell and probes that cell and the nearest
neighbouring cells. Only keys are shuffled to find the cells with collisions; vectors are then sent
to those cells alone, in tiles of bounded size. Each candidate pair is verified by cosine similarity
and counted in the first cell where it collides, so pairs are never materialized.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import ArrowColumn, flatten_lists, to_list_array, to_numpy
from tallyhouse.llm.corpus import is_finite_vector, deduplicate_by_id
from tallyhouse.llm.e8_lattice import LatticeHash, build_lattice_hash
from tallyhouse.llm.links import (
    LINK_STATS_SCHEMA,
    LinkStats,
    grid_shape,
    assign_components,
    assign_tiles,
)
from tallyhouse.llm.tasks import apply_to_groups, make_batch_udf
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.workspace import ScratchSpace, materialize

_VECTOR_BATCH_SIZE = 512


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.99,
    tile_vectors: int = 768,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept`.

    The input has `vec_id`, `embedding` and `label`. Vectors with the same label and dimension are
    linked if they collide in a cell and their double-precision cosine similarity is at least
    `min_cosine`. The collision probability is `recall` at that threshold and rises with similarity;
    identical vectors always collide. `component_id` is the smallest id in the connected component,
    and that vector is marked `kept`.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a
    null or non-finite element. Rows with a null id get a null component and are kept. Duplicate ids
    are reduced to the row with the greatest vector. `tile_vectors` only affects performance.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    vector = F.col("embedding")
    is_valid = is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    is_valid &= F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    hash_parts = (F.xxhash64(F.lit(seed), "label", vector) for seed in (1, 2))
    rows = deduplicate_by_id(rows, "vec_id", "embedding")
    rows = rows.withColumn("fingerprint", F.when(is_valid, F.struct(*hash_parts)))
    lsh = build_lattice_hash(min_cosine, embeddings.count(), recall)
    with ScratchSpace() as scratch:
        representatives = (
            rows.filter(is_valid)
            .groupBy("label", "embedding", "fingerprint")
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        )
        representatives = scratch.table(_with_cells(representatives, lsh))
        cell_entries = _explode_cells(representatives, lsh)
        grid_shapes = scratch.table(
            cell_entries.groupBy("cell")
            .agg(F.count("*").alias("n"), *grid_shape(F.lit(1), tile_vectors))
            .filter("n > 1 AND grid_columns > 0")
            .drop("n")
        )
        tiles = assign_tiles(
            lookup_join(cell_entries, grid_shapes, ["cell"], "inner", "id")
        )
        verify = partial(_verify_tile, min_cosine, 1 + lsh.probes)
        group_keys = ["table", "label", "dimensions", "cell", "tile"]
        link_stats = scratch.table(
            apply_to_groups(tiles, group_keys, verify, LINK_STATS_SCHEMA)
        )
        clusters = assign_components(
            representatives.select("fingerprint", "id", "copies"), link_stats
        )
        linked = scratch.table(clusters.filter("n_links > 0").drop("id", "copies"))
        component = F.coalesce("component_id", "vec_id")
        return materialize(
            lookup_join(rows, linked, ["fingerprint"], "left", "vec_id").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _with_cells(representatives: DataFrame, lsh: LatticeHash) -> DataFrame:
    n_cells = lsh.tables * (1 + lsh.probes)

    def compute_cells(vectors: pa.Array) -> pa.Array:
        cells = np.empty((len(vectors), n_cells), np.int64)
        lengths = to_numpy(vectors.value_lengths())
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for batch in np.array_split(
                indices, -(-len(indices) // _VECTOR_BATCH_SIZE)
            ):
                scaled = _scale_vectors(vectors.take(batch))
                unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
                cells[batch] = lsh.cells(unit_vectors).reshape(len(batch), n_cells)
        return to_list_array(cells.ravel(), n_cells * np.arange(len(vectors) + 1))

    return representatives.withColumn(
        "cells", make_batch_udf(compute_cells, "array<bigint>")("embedding")
    )


def _explode_cells(representatives: DataFrame, lsh: LatticeHash) -> DataFrame:
    """Return one row per vector and cell, with the vector's cells in this and earlier tables."""
    per_table = 1 + lsh.probes
    table_index = (F.col("place") / per_table).cast("int")
    return representatives.select(
        "*", F.posexplode("cells").alias("place", "key")
    ).select(
        "id",
        "copies",
        "label",
        "embedding",
        F.size("embedding").alias("dimensions"),
        table_index.alias("table"),
        F.xxhash64("label", "key").alias("cell"),
        F.slice("cells", 1, (table_index + 1) * per_table).alias("cells"),
        F.lit(True).alias("asks"),
        (F.col("place") % per_table == 0).alias("answers"),
    )


def _scale_vectors(vectors: ArrowColumn) -> np.ndarray:
    """Stack equal-length vectors in a matrix, scaling each by a power of two to avoid overflow."""
    matrix = flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _verify_tile(
    min_cosine: float, per_table: int, _: tuple, tile: pa.Table
) -> pa.Table:
    ids = to_numpy(tile["id"])
    vectors = _scale_vectors(tile["embedding"])
    rows, columns = (
        np.flatnonzero(to_numpy(tile[side])) for side in ("asks", "answers")
    )
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
    linked = (cosines >= min_cosine) & (rows[:, None] != columns)
    link_stats = LinkStats(ids, to_numpy(tile["copies"]))
    if linked.any():
        tables = (
            flatten_lists(tile["cells"])[0]
            .reshape(len(tile), -1, per_table)
            .swapaxes(0, 1)
        )
        for table_number, cells in enumerate(tables, start=1):
            row, column = np.nonzero(linked)
            probe_indices = rows[row]
            build_indices = columns[column]
            is_duplicate = (cells[build_indices] == cells[probe_indices, :1]).any(
                axis=1
            )
            if table_number < len(tables):
                is_duplicate |= (cells[probe_indices] == cells[build_indices, :1]).any(
                    axis=1
                )
            else:
                is_duplicate &= ids[build_indices] < ids[probe_indices]
            linked[row[is_duplicate], column[is_duplicate]] = False
            if is_duplicate.all():
                break
        link_stats.count(rows, columns, linked)
        link_stats.count(columns, rows, linked.T)
        link_stats.connect(rows, columns, linked)
    return link_stats.table()
