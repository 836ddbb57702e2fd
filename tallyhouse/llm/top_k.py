"""Exact top-k maximum inner product search, using one ball tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one (shard, block) pair. Shards are processed in waves that grow by a factor of eight. Each
wave uses the kth-best scores so far as thresholds, which prunes its trees and keeps its output
close to k rows per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import flatten_lists, to_numpy
from tallyhouse.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from tallyhouse.llm.corpus import is_finite_vector, deduplicate_by_id
from tallyhouse.llm.tasks import apply_to_cogroups
from tallyhouse.storage.workspace import ScratchSpace, materialize

_WAVE_GROWTH = 8
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each valid `embedding` as floor(scale * x), returning `vec_id` and `vector`.

    Drops rows with a null ID, a null vector, a null or non-finite component, or a scaled L2 norm of
    2^31 or more, whose scores could overflow 64 bits. Rows are deduplicated by ID, keeping the
    greatest vector.
    """
    df = embeddings.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(embedding AS array<double>)"
    )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + (x * scale) ** 2
    )
    return (
        deduplicate_by_id(df.filter("vec_id IS NOT NULL"), "vec_id", "embedding")
        .filter(is_finite_vector(F.col("embedding")) & (squared_norm < 2.0**62))
        .select(
            "vec_id",
            F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector"),
        )
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    shard_vectors: int = 16_384,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return up to `k` best matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize`. Self-matches (same ID) are excluded,
    and ties go to the smaller ID. If dimensions differ, the shorter vector is treated as
    zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    with ScratchSpace() as scratch:
        queries = scratch.table(
            queries.select(F.col("vec_id").alias("query_id"), "vector")
        )
        vectors = scratch.table(vectors.select("vec_id", "vector"))
        n_blocks = max(1, math.ceil(queries.count() / block_queries))
        n_shards = max(1, math.ceil(vectors.count() / shard_vectors))
        queries = queries.withColumn(
            "block", F.pmod(F.hash("query_id"), F.lit(n_blocks))
        )
        vectors = vectors.withColumn("shard", F.pmod(F.hash("vec_id"), F.lit(n_shards)))
        best = vectors.sparkSession.createDataFrame(
            [], f"{_MATCH_SCHEMA}, rank int"
        ).limit(0)
        first_shard = 0
        while first_shard < n_shards:
            last_shard = min(max(1, first_shard * _WAVE_GROWTH), n_shards) - 1
            wave_queries = queries.join(
                best.filter(F.col("rank") == k), "query_id", "left"
            ).withColumn(
                "shard", F.explode(F.sequence(F.lit(first_shard), F.lit(last_shard)))
            )
            wave_vectors = vectors.filter(
                F.col("shard").between(first_shard, last_shard)
            ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
            grouped = (
                df.groupBy("shard", "block") for df in (wave_queries, wave_vectors)
            )
            matches = apply_to_cogroups(
                *grouped, partial(_search_shard, k), _MATCH_SCHEMA
            )
            prev_best, merged = best, best.drop("rank").union(matches).withColumn(
                "rank", rank
            )
            best = scratch.table(merged.filter(F.col("rank") <= k))
            scratch.release(prev_best)
            first_shard = last_shard + 1
        return materialize(best.select("query_id", "rank", "vec_id", "score"))


def _search_shard(k: int, block: pa.Table, shard: pa.Table) -> pa.Table:
    if not len(block) or not len(shard):
        return block.select(["query_id", "vec_id", "score"]).slice(0, 0)
    queries = _to_matrix(block["vector"])
    points = _to_matrix(shard["vector"])
    n_dims = min(queries.shape[1], points.shape[1])
    query_ids = to_numpy(block["query_id"])
    kth_scores = to_numpy(block["score"].fill_null(NO_SCORE))
    kth_ids = to_numpy(block["vec_id"].fill_null(0))
    search = TopKSearch(queries[:, :n_dims], query_ids, k, kth_scores, kth_ids)
    search.walk(BallTreeNode(points[:, :n_dims], to_numpy(shard["vec_id"])))
    is_new = (search.scores != kth_scores[:, None]) | (search.ids != kth_ids[:, None])
    matches = {"vec_id": search.ids[is_new], "score": search.scores[is_new]}
    return pa.table({"query_id": np.repeat(query_ids, is_new.sum(axis=1)), **matches})


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
