"""Best-fit-decreasing packing of documents into training sequences, separating related documents.

Pieces are hash-partitioned into shards, so every shard reflects the corpus's source distribution
and no source or cluster causes skew. Within a shard, pieces are placed longest first. Open bins
are sorted by remaining capacity, and each tracks its sources and clusters in two bitmaps. The
search starts at the tightest bin that fits the piece and scans forward until it finds a bin with
no source or cluster conflict.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import iter_slices, combine_chunks
from tallyhouse.llm.corpus import deduplicate_by_id, select_texts
from tallyhouse.llm.hashing import hash_words
from tallyhouse.llm.jaccard_join import cluster_by_jaccard
from tallyhouse.llm.tasks import apply_to_groups, make_batch_udf
from tallyhouse.operators.skew import lookup_join, skew_join
from tallyhouse.storage.workspace import materialize

_MEASURE_COLUMNS = ["n_tokens", "cluster_id"]
_PLACEMENT_SCHEMA = (
    "bin_id bigint, bin_offset bigint, doc_id bigint, token_start bigint, n_tokens bigint, "
    "source string, cluster_id bigint"
)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Compute the token count and cluster id of every row, as input for `pack`.

    The count is the number of words plus an end token, so it is 1 for a row without text. Texts
    with identical word sequences share a cluster; texts without words get a null cluster id.
    """
    measured = docs.select("doc_id", "source", _measure_text().alias("measures"))
    return measured.select("doc_id", "source", "measures.*")


def measure_with_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Like `measure_documents`, but cluster near-duplicates with `cluster_by_jaccard`.

    Every row is clustered by its own text, including rows with a duplicate or null id.
    """
    join_key = F.xxhash64("doc_id", "text")
    components = cluster_by_jaccard(
        docs.select(join_key.alias("doc_id"), "text"), shingle_words, min_percent
    )
    clusters = components.filter("n_shingles > 0")
    clusters = clusters.selectExpr("doc_id AS key", "component_id AS cluster_id")
    n_tokens = _measure_text()["n_tokens"].alias("n_tokens")
    items = docs.select("doc_id", "source", n_tokens, join_key.alias("key"))
    return lookup_join(items, clusters, ["key"], "left", "key").drop("key")


def pack(
    items: DataFrame,
    capacity: int = 2048,
    per_source: int = 1,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack items (`doc_id`, `n_tokens`, `source`, `cluster_id`) into bins of `capacity` tokens.

    A bin holds at most one piece per cluster and `per_source` pieces per source; null sources and
    clusters never conflict. Only items longer than a bin are split, into full bins plus a
    remainder. Every row counts as an item, including duplicates and rows with a null id, and an
    item without tokens yields a zero-length piece. Ties in length are broken by `doc_id`.

    Returns one row per piece: the `n_tokens` tokens starting at `token_start` in the item are
    placed at `bin_offset` in bin `bin_id`.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError("capacity and per_source must be at least 1")
    length = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(capacity))
    pieces = items.select(
        F.col("doc_id").cast("bigint"),
        F.explode(starts).alias("token_start"),
        length.alias("n_tokens"),
        F.col("source").cast("string"),
        F.col("cluster_id").cast("bigint"),
    ).withColumn(
        "n_tokens", F.least(F.col("n_tokens") - F.col("token_start"), F.lit(capacity))
    )
    # Salt duplicate rows with a copy number so that they are also spread across shards.
    piece_counts = materialize(pieces.groupBy(*pieces.columns).count())
    n_shards = max(
        1, math.ceil((piece_counts.agg(F.sum("count")).first()[0] or 0) / shard_pieces)
    )
    sharded = piece_counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    ).select(
        *pieces.columns,
        F.pmod(F.xxhash64(*pieces.columns, "copy"), F.lit(n_shards)).alias("shard"),
    )
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in pieces.columns),
    ]

    def pack_shard(shard_key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns("shard").sort_by(sort_keys)
        sources, clusters = (
            _dictionary_encode(rows[name]) for name in ("source", "cluster_id")
        )
        lengths = rows["n_tokens"].to_pylist()
        bin_ids, offsets = _pack_best_fit(
            lengths, sources, clusters, capacity, per_source
        )
        rows = rows.add_column(0, "bin_offset", pa.array(offsets, pa.int64()))
        return rows.add_column(
            0, "bin_id", pa.array(np.array(bin_ids) * n_shards + shard_key[0].as_py())
        )

    return apply_to_groups(sharded, ["shard"], pack_shard, _PLACEMENT_SCHEMA)


def with_piece_texts(
    placements: DataFrame, docs: DataFrame, capacity: int = 2048
) -> DataFrame:
    """Add a `text` column to pieces packed from `measure_documents` output.

    Pieces with a null id get null text. Rows that share an id all use the maximum text value.
    """
    chunk_pattern = F.lit(rf"\G\s*+((?:\s*+\S++){{1,{capacity}}}+)")
    texts = F.array_append(F.regexp_extract_all("text", chunk_pattern, 1), "")
    pieces = (
        deduplicate_by_id(select_texts(docs), "doc_id", "text")
        .select("doc_id", F.posexplode(texts).alias("number", "text"))
        .select("doc_id", (F.col("number") * capacity).alias("token_start"), "text")
    )
    joined = skew_join(placements, pieces, ["doc_id", "token_start"], "left", "bin_id")
    return joined.select(*placements.columns, "text")


def _measure_text() -> Column:
    def measure_batch(texts: pa.Array) -> pa.Array:
        chunks = []
        for batch_slice in iter_slices(texts):
            word_hashes, offsets = hash_words(texts[batch_slice])
            n_words = np.diff(offsets)
            digests = b"".join(
                map(xxhash.xxh3_64_digest, np.split(word_hashes, offsets[1:-1]))
            )
            cluster_ids = pa.array(np.frombuffer(digests, np.int64), mask=n_words == 0)
            chunks.append(
                pa.StructArray.from_arrays([n_words + 1, cluster_ids], _MEASURE_COLUMNS)
            )
        return pa.concat_arrays(chunks)

    return make_batch_udf(measure_batch, "n_tokens bigint, cluster_id bigint")("text")


def _dictionary_encode(column: pa.ChunkedArray) -> list[int | None]:
    return combine_chunks(column).dictionary_encode().indices.to_pylist()


def _pack_best_fit(
    lengths: list[int],
    sources: list[int | None],
    clusters: list[int | None],
    capacity: int,
    per_source: int,
) -> tuple[list[int], list[int]]:
    """Place pieces in input order and return the bin id and offset of each."""
    # Each entry is (remaining capacity, bin id, bitmap of sources at their limit, cluster bitmap).
    open_bins: list[tuple[int, int, int, int]] = []
    source_counts, n_bins = Counter(), 0
    bin_ids, offsets = [], []
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        source_bit = 0 if source is None else 1 << source
        cluster_bit = 0 if cluster is None else 1 << cluster
        for i in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_id, full_source_mask, cluster_mask = open_bins[i]
            if not (full_source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            full_source_mask = 0
            cluster_mask = 0
            n_bins += 1
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        source_counts[bin_id, source] += 1
        if source_counts[bin_id, source] == per_source:
            full_source_mask |= source_bit
        insort(
            open_bins,
            (remaining - length, bin_id, full_source_mask, cluster_mask | cluster_bit),
        )
    return bin_ids, offsets
