"""Near-duplicate clustering of documents by the exact Jaccard similarity of their word shingles.

Links are found by the metric-space join in `voronoi`. Unrelated texts are all at distance 1 from
each other and from any pivot, so pivots alone cannot partition a whole corpus. The join therefore
starts from regions around anchor documents, built in three exact steps:

1. Prune. A match can lack only a bounded number of a document's shingles, so a document with more
   shingles unique to it has no match. A fixed fraction of the hash range proves this for most.
2. Deduplicate. Documents with identical sets are reduced to one representative and a count.
3. Prefix filter. Matching documents share one of their rarest shingles. For each of these, a
   document joins the region of the first document containing it, so all matches share a region.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    flatten_lists,
    to_list_array,
    to_numpy,
    offsets_to_row_indices,
    row_sums,
    flag_run_starts,
)
from tallyhouse.llm.corpus import deduplicate_by_id, select_texts, join_annotations
from tallyhouse.llm.hashing import build_shingle_sets
from tallyhouse.llm.links import assign_components
from tallyhouse.llm.tallies import Shards, lookup_records, count_by_key
from tallyhouse.llm.tasks import map_texts
from tallyhouse.llm.voronoi import join_regions
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.workspace import ScratchSpace, materialize

TASK_SHINGLES = 1_500_000

# Fraction of the hash range sampled for pruning, as a multiple of the fraction a match may lack.
_SCREEN_MARGIN = 1.6
_SHARD_SHINGLES = 700_000


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    task_shingles: int = TASK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `min_percent` percent (inclusive). `component_id` is the smallest id in the connected component,
    and `n_links` counts direct matches. A text shorter than a shingle yields one shingle; a null or
    blank text has no shingles or links. Duplicate ids are reduced to the row with the greatest
    text. Rows with a null id have no links and a null component. `task_shingles` only affects
    performance.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    texts = deduplicate_by_id(select_texts(docs), "doc_id", "text")
    with ScratchSpace() as scratch:
        sample_fraction = _SCREEN_MARGIN * (1 - min_percent / 100)
        sketches = scratch.table(
            _build_shingle_sketches(texts, shingle_words, sample_fraction)
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = scratch.table(
            _filter_candidates(valid_sketches, min_percent)
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
        )
        set_sizes = scratch.table(sketches.drop("elements"))
        scratch.release(sketches)
        candidates = representatives.select(F.col("id").alias("doc_id"), "copies")
        candidate_texts = lookup_join(texts, candidates, ["doc_id"], "inner", "doc_id")
        sets = scratch.table(_build_shingle_sketches(candidate_texts, shingle_words))
        anchored = scratch.table(_with_anchors(sets, min_percent))
        scratch.release(sets)
        members = anchored.select("*", F.posexplode("anchors").alias("place", "region"))
        members = members.withColumn("met_in", F.slice("anchors", 1, F.col("place")))
        link_stats = scratch.table(
            join_regions(members, min_percent, task_shingles, scratch)
        )
        clusters = scratch.table(
            assign_components(representatives, link_stats).drop("id", "copies")
        )
        join_key = F.when(F.col("doc_id").isNotNull(), F.col("fingerprint"))
        keyed = set_sizes.withColumn("fingerprint", join_key)
        joined = lookup_join(keyed, clusters, ["fingerprint"], "left", "doc_id")
        return materialize(
            joined.select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the lowest-id document per Jaccard cluster and any null-id rows, with all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = cluster_by_jaccard(docs, shingle_words, min_percent).filter(
        "component_id != doc_id"
    )
    return join_annotations(docs, duplicates.select("doc_id"), "left_anti").select(
        "row.*"
    )


def _build_shingle_sketches(
    texts: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace `text` with the size, fingerprint and sampled elements of its shingle set.

    The sample holds the shingles in the lowest `sample_fraction` of the hash range.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = build_shingle_sets(batch["text"], width)
            shingle_sets = map(
                shingles.__getitem__, map(slice, offsets[:-1], offsets[1:])
            )
            sample_indices = np.flatnonzero(shingles <= max_hash)
            elements = to_list_array(
                shingles[sample_indices], np.searchsorted(sample_indices, offsets)
            )
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(np.diff(offsets)))
                .append_column(
                    "fingerprint", pa.array(map(xxhash.xxh3_128_digest, shingle_sets))
                )
                .append_column("elements", elements)
            )

    passthrough_ddl = "".join(
        f"{name} {dtype}, " for name, dtype in texts.drop("text").dtypes
    )
    sketch_ddl = "n_shingles bigint, fingerprint binary, elements array<bigint>"
    return map_texts(texts, sketch_batches, passthrough_ddl + sketch_ddl)


def _count_shingles(sets: pa.Table) -> np.ndarray:
    shingles, offsets = flatten_lists(sets["elements"])
    return count_by_key(shingles, np.repeat(to_numpy(sets["doc_id"]), np.diff(offsets)))


def _max_missing_shingles(sets: pa.Table, min_percent: int) -> np.ndarray:
    """Return the maximum number of each set's shingles that a matching set can lack."""
    return to_numpy(sets["n_shingles"]) * (100 - min_percent) // 100


def _filter_candidates(sketches: DataFrame, min_percent: int) -> DataFrame:
    """Drop documents whose sketch has too many unshared shingles for any match to exist."""

    def filter_shard(shard: pa.Table, totals: np.ndarray) -> pa.Table:
        shingles, offsets = flatten_lists(shard["elements"])
        n_unshared = row_sums(lookup_records(totals, shingles)["count"] == 0, offsets)
        return shard.select(["doc_id", "fingerprint"]).filter(
            n_unshared <= _max_missing_shingles(shard, min_percent)
        )

    shards = Shards(sketches, ["doc_id"], F.size("elements") + 8, _SHARD_SHINGLES)
    totals = shards.totals(
        lambda shard: count_by_key(flatten_lists(shard["elements"])[0]), min_count=2
    )
    return shards.apply(totals, filter_shard, "doc_id bigint, fingerprint binary")


def _with_anchors(sets: DataFrame, min_percent: int) -> DataFrame:
    """Add `anchors`: the first document containing each shared shingle in a set's prefix.

    The prefix consists of the set's rarest shingles. Sets with no anchors are dropped.
    """

    def assign_anchors(shard: pa.Table, totals: np.ndarray) -> pa.Table:
        shingles, offsets = flatten_lists(shard["elements"])
        # Any ordering shared by all shards is exact. This one yields few anchors per document.
        frequency_buckets = np.frexp(totals["count"])[1]
        ranked = totals[
            np.lexsort((totals["key"], totals["holder"], frequency_buckets))
        ]
        ranked["count"] = np.arange(len(ranked)) + 1
        rows = offsets_to_row_indices(offsets)
        ranks = (
            np.sort((rows << 32) | lookup_records(ranked, shingles)["count"])
            & 0xFFFFFFFF
        )
        in_prefix = (
            np.arange(len(rows))
            <= (offsets[:-1] + _max_missing_shingles(shard, min_percent))[rows]
        )
        positions = np.flatnonzero(in_prefix & (ranks > 0))
        anchor_ids = ranked["holder"][ranks[positions] - 1]
        is_run_start = flag_run_starts(anchor_ids) | flag_run_starts(rows[positions])
        anchors = to_list_array(
            anchor_ids[is_run_start], np.searchsorted(positions[is_run_start], offsets)
        )
        projected = shard.select(["doc_id", "copies", "elements"])
        return projected.rename_columns({"doc_id": "id"}).append_column(
            "anchors", anchors
        )

    shards = Shards(
        sets.drop("fingerprint"), ["doc_id"], F.col("n_shingles") + 8, _SHARD_SHINGLES
    )
    schema = "id bigint, copies bigint, elements array<bigint>, anchors array<bigint>"
    return (
        shards.apply(
            shards.totals(_count_shingles, min_count=2), assign_anchors, schema
        )
        .filter(F.size("anchors") > 0)
        .withColumn("anchors", F.sort_array(F.array_distinct("anchors")))
    )
