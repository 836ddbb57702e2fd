"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of `min_bytes` bytes in a document. A suffix array can only match windows
within its own shard, so windows are partitioned by content:

1. A window's anchor is the substring starting at its minimizer (the position with the smallest
   hash), so equal windows have equal anchors. A window whose anchor occurs nowhere else is unique
   and is skipped.
2. All other windows are partitioned by *origin*, the first location of their anchor in the corpus.
   Adjacent windows usually share an origin and are shuffled together as one piece.
3. Each shard is suffix-sorted, and every occurrence of a window after the earliest is a repeat.
   Hashes are used only for routing; matches are determined by comparing bytes.

A skewed origin is split across several shards. The first occurrences from each of those shards
then go through another iteration, with the whole window as the anchor.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import flatten_bytes, to_numpy, flag_run_starts, iter_slices
from tallyhouse.llm.corpus import (
    let,
    deduplicate_by_id,
    select_texts,
    replace_text,
    join_annotations,
)
from tallyhouse.llm.hashing import BYTE_MASKS, GOLDEN_GAMMA, hash_spans, uint64_windows
from tallyhouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tallyhouse.llm.tallies import Shards, lookup_records, count_by_key
from tallyhouse.llm.tasks import apply_to_groups
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.workspace import ScratchSpace, materialize

SHARD_BYTES = 1_000_000

_BLOCK_BYTES = 1 << 16
_ANCHORS_PER_SHARD = 500_000
_WINDOW_BATCH_SIZE = 1 << 15
_PIECE_SCHEMA = "doc_id bigint, start bigint, data binary, origin bigint"
_MATCH_SCHEMA = "doc_id bigint, start bigint, end bigint, data binary"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the maximal UTF-8 byte spans (`doc_id`, `start`, `end`) covered by repeated windows.

    A window is a repeat if the same bytes occur in a document with a smaller id or start earlier
    in the same document, overlaps included. Windows never cross documents, so null, empty and short
    texts have no spans. Rows are deduplicated by id, keeping the maximum text value. Rows with a
    null id cannot be ordered and are ignored. `shard_bytes` affects performance, not results.
    """
    return _find_repeated_spans(
        deduplicate_by_id(select_texts(docs), "doc_id", "text"), min_bytes, shard_bytes
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove repeated spans and return `doc_id`, `n_bytes`, `n_spans` and `kept` per document.

    `kept` holds the bytes outside the spans from `find_repeated_spans`. Rows with a null id keep
    their full text.
    """
    annotated = _with_span_bounds(select_texts(docs), min_bytes)
    data = F.col("row.text").cast("binary")
    deduplicated = let(
        data, lambda data: _remove_spans(data, F.col("starts"), F.col("ends"))
    )
    return annotated.select(
        "doc_id",
        F.length(data).cast("bigint").alias("n_bytes"),
        F.coalesce(F.array_size("starts"), F.lit(0)).cast("bigint").alias("n_spans"),
        F.when(F.col("starts").isNull(), data)
        .otherwise(deduplicated.cast("binary"))
        .alias("kept"),
    )


def trim_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each text, preserving all columns.

    A character is removed only if its first byte is, so texts remain valid UTF-8. A fully removed
    text becomes empty, and a null text stays null.
    """

    def remove_aligned_spans(data: Column) -> Column:
        def align_to_char(offset: Column) -> Column:
            next_bytes = F.hex(F.substring(data, offset + 1, 3))
            return offset + (
                F.length(F.regexp_extract(next_bytes, "^([89AB].)*", 0)) / 2
            ).cast("int")

        return _remove_spans(
            data,
            F.transform("starts", align_to_char),
            F.transform("ends", align_to_char),
        )

    trimmed = let(F.col("row.text").cast("binary"), remove_aligned_spans)
    return replace_text(
        _with_span_bounds(docs, min_bytes), F.when(F.col("starts").isNotNull(), trimmed)
    )


def _with_span_bounds(docs: DataFrame, min_bytes: int) -> DataFrame:
    docs = deduplicate_by_id(docs, "doc_id", "text")
    bounds = [
        F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
        for bound in ("start", "end")
    ]
    spans = _find_repeated_spans(select_texts(docs), min_bytes, SHARD_BYTES)
    return join_annotations(docs, spans.groupBy("doc_id").agg(*bounds))


def _remove_spans(data: Column, starts: Column, ends: Column) -> Column:
    segments = F.zip_with(
        F.concat(F.array(F.lit(0)), ends),
        F.concat(starts, F.array(F.length(data))),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    pieces = _split_into_blocks(texts, min_bytes)
    anchor_bytes = min_bytes // 2
    span_dfs, prev_total_bytes = [], math.inf
    with ScratchSpace() as scratch:
        while True:
            routed = scratch.table(_route_by_anchor(pieces, min_bytes, anchor_bytes))
            origin_sizes = scratch.table(
                routed.groupBy("origin").agg(F.expr("sum(length(data)) AS load"))
            )
            total_bytes, max_origin_bytes = (
                size or 0
                for size in origin_sizes.agg(F.sum("load"), F.max("load")).first()
            )
            if 2 * total_bytes > prev_total_bytes:
                shard_bytes *= 2
            sharded = _assign_shards(
                routed,
                origin_sizes,
                shard_bytes // 2,
                max(1, math.ceil(total_bytes / shard_bytes)),
            )
            find_matches = partial(_find_shard_repeats, min_bytes, shard_bytes)
            matches = scratch.table(
                apply_to_groups(sharded, ["shard"], find_matches, _MATCH_SCHEMA)
            )
            scratch.release(routed, origin_sizes)
            span_dfs.append(matches.filter("data IS NULL").drop("data"))
            if max_origin_bytes <= shard_bytes // 2:
                return materialize(_merged(reduce(DataFrame.union, span_dfs)))
            pieces = matches.filter("data IS NOT NULL").drop("end")
            anchor_bytes, prev_total_bytes = min_bytes, total_bytes


def _split_into_blocks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into bounded-size blocks that overlap so each window lies in exactly one."""
    starts = F.sequence(F.lit(0), F.length("data") - min_bytes, F.lit(_BLOCK_BYTES))
    block = F.substring("data", F.col("start") + 1, _BLOCK_BYTES + min_bytes - 1)
    return (
        texts.filter(
            F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
        )
        .select("doc_id", F.col("text").cast("binary").alias("data"))
        .select("doc_id", "data", F.explode(starts).alias("start"))
        .select("doc_id", F.col("start").cast("bigint"), block.alias("data"))
    )


def _route_by_anchor(pieces: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Return runs of windows whose anchors occur at least twice, tagged with their origin."""

    def count_anchors(shard: pa.Table) -> np.ndarray:
        piece_idx, _, _, keys = _find_anchors(shard["data"], min_bytes, anchor_bytes)
        block_ids = (to_numpy(shard["doc_id"]) << 15) + to_numpy(
            shard["start"]
        ) // _BLOCK_BYTES
        return count_by_key(keys, block_ids[piece_idx])

    def extract_candidates(shard: pa.Table, totals: np.ndarray) -> pa.Table:
        piece_idx, first, last, keys = _find_anchors(
            shard["data"], min_bytes, anchor_bytes
        )
        records = lookup_records(totals, keys)
        is_repeated = records["count"] > 0
        origin = records["holder"]
        is_run_start = (
            flag_run_starts(piece_idx)
            | flag_run_starts(origin)
            | flag_run_starts(is_repeated)
        )
        is_run_end = np.roll(is_run_start, -1)
        runs = _extract_spans(
            shard,
            first[is_run_start & is_repeated],
            last[is_run_end & is_repeated] + min_bytes,
        )
        return runs.drop_columns("end").append_column(
            "origin", pa.array(origin[is_run_start & is_repeated])
        )

    shard_load = _ANCHORS_PER_SHARD * (min_bytes - anchor_bytes + 2) // 2
    shards = Shards(pieces, ["doc_id", "start"], F.length("data"), shard_load)
    return shards.apply(
        shards.totals(count_anchors, min_count=2), extract_candidates, _PIECE_SCHEMA
    )


def _find_anchors(
    pieces: pa.ChunkedArray, min_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return (piece index, first window, last window, anchor hash) for each same-anchor run."""
    all_data, offsets = flatten_bytes(pieces)
    runs = [np.zeros((4, 0), np.int64)]
    for batch_slice in iter_slices(pieces):
        batch_offsets = (
            offsets[batch_slice.start : batch_slice.stop + 1]
            - offsets[batch_slice.start]
        )
        data = all_data[offsets[batch_slice.start] : offsets[batch_slice.stop]]
        anchors = _find_minimizers(
            data, min(anchor_bytes, 8), min_bytes - anchor_bytes + 1
        )
        anchors[_tail_positions(batch_offsets, min_bytes)] = -1
        run_starts = np.flatnonzero(flag_run_starts(anchors))
        valid_runs = np.flatnonzero(anchors[run_starts] >= 0)
        first = run_starts[valid_runs]
        last = run_starts[valid_runs + 1] - 1
        keys = hash_spans(data, anchors[first], np.full(len(first), anchor_bytes)).view(
            np.int64
        )
        piece_idx = (
            np.searchsorted(batch_offsets, first, "right") - 1 + batch_slice.start
        )
        base_offset = offsets[batch_slice.start]
        runs.append(
            np.stack((piece_idx, first + base_offset, last + base_offset, keys))
        )
    return np.concatenate(runs, axis=1)


def _find_minimizers(data: np.ndarray, ngram_bytes: int, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum-hash n-gram in each `width`-position range."""
    ngrams = uint64_windows(data)
    minimizers = np.empty(len(data), np.int32)
    positions = np.arange(_WINDOW_BATCH_SIZE + width, dtype=np.uint32)
    for start in range(0, len(data) - width + 1, _WINDOW_BATCH_SIZE):
        hashes = (
            ngrams[start : start + _WINDOW_BATCH_SIZE + width - 1]
            & BYTE_MASKS[ngram_bytes]
        )
        hashes *= GOLDEN_GAMMA
        hashes.view(np.uint32)[::2] = positions[: len(hashes)]
        covered_width = 1
        while step := min(covered_width, width - covered_width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered_width += step
        np.add(
            hashes.view(np.int32)[::2],
            start,
            out=minimizers[start : start + len(hashes)],
        )
    return minimizers


def _tail_positions(offsets: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the positions too close to the end of their piece to start a window."""
    return (offsets[1:, None] - np.arange(1, min_bytes)).ravel()


def _extract_spans(pieces: pa.Table, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Slice the concatenated pieces into `_MATCH_SCHEMA` rows with document-relative offsets."""
    data, offsets = flatten_bytes(pieces["data"])
    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    shift = to_numpy(pieces["start"])[piece_idx] - offsets[piece_idx]
    # Copy to bytes: Arrow never releases a converted memoryview, which would pin the whole shard.
    span_data = [
        data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
    ]
    return pa.table(
        {
            "doc_id": to_numpy(pieces["doc_id"])[piece_idx],
            "start": starts + shift,
            "end": ends + shift,
            "data": pa.array(span_data, pa.binary()),
        }
    )


def _assign_shards(
    routed: DataFrame, origin_sizes: DataFrame, split_bytes: int, n_shards: int
) -> DataFrame:
    skewed_origins = origin_sizes.filter(F.col("load") > split_bytes).select(
        "origin", F.ceil(F.col("load") / split_bytes).alias("parts")
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("parts"))
    return lookup_join(routed, skewed_origins, ["origin"], "left", "doc_id").select(
        "doc_id",
        "start",
        "data",
        "origin",
        F.col("parts").isNotNull().alias("is_split"),
        F.pmod(F.xxhash64("origin", salt), F.lit(n_shards)).alias("shard"),
    )


def _find_shard_repeats(
    min_bytes: int, sort_bytes: int, _: tuple, pieces: pa.Table
) -> pa.Table:
    """Find the repeats in one shard.

    Different origins never share a window, so an oversized shard is sorted in batches of origins.
    """
    pieces = pieces.sort_by("origin")
    starts = flatten_bytes(pieces["data"])[1][:-1]
    batch_ids = (
        np.maximum.accumulate(starts * flag_run_starts(to_numpy(pieces["origin"])))
        // sort_bytes
    )
    return pa.concat_tables(
        _find_repeats(pieces.filter(batch_ids == n), min_bytes)
        for n in np.unique(batch_ids)
    )


def _find_repeats(pieces: pa.Table, min_bytes: int) -> pa.Table:
    """Return repeated spans (null `data`) and first occurrences in split origins (with `data`)."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = flatten_bytes(pieces["data"])
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(data, suffix_array) < min_bytes)[suffix_array]
    )
    is_window = np.ones(len(data), bool)
    is_window[_tail_positions(offsets, min_bytes)] = False
    is_first = np.zeros(len(data), bool)
    positions = np.where(is_window[suffix_array], suffix_array, len(data) - 1)
    is_first[np.minimum.reduceat(positions, group_starts)] = True

    def mask_to_spans(window_mask: np.ndarray) -> pa.Table:
        bounds = np.flatnonzero(np.diff(window_mask & is_window, prepend=False))
        return _extract_spans(pieces, bounds[::2], bounds[1::2] + min_bytes - 1)

    repeats = mask_to_spans(~is_first).drop_columns("data")
    unresolved = mask_to_spans(
        is_first & np.repeat(to_numpy(pieces["is_split"]), np.diff(offsets))
    )
    return pa.concat_tables([repeats, unresolved], promote_options="default")


def _merged(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
        .drop("run")
    )
