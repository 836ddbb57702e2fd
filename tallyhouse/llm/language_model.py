"""Document scoring with a neural language model trained on the corpus itself.

A text is tokenized into words, with A-Z lowercased, plus an end token. The most frequent tokens are
the symbols of a `LogBilinear` model. All others map to the *rare* symbol, whose probability is
split among them by absolute discounting; the discounted mass goes to the unknown token. Counts
cover the whole corpus and stay distributed. Training runs in phases: each task trains on its
partition of the phase's documents, then the weights are averaged. Each document is used once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    ArrowColumn,
    to_numpy,
    lengths_to_offsets,
    row_sums,
    iter_slices,
)
from tallyhouse.llm.hashing import hash_words
from tallyhouse.llm.log_bilinear import LogBilinear
from tallyhouse.llm.tallies import Shards, lookup_records, count_by_key, unpack_records
from tallyhouse.llm.tasks import map_texts
from tallyhouse.storage.workspace import ScratchSpace, materialize

_END_TOKEN = 0
_RARE_SYMBOL = 0
_DISCOUNT = 0.75
_BASE_SMOOTHING = 0.1
_SHARD_BYTES = 16 << 20
_ROWS_PER_ID = 8
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "train_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Hashes and counts of the in-vocabulary tokens, plus totals for the training set."""

    keys: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_distinct: int

    @property
    def symbol_counts(self) -> np.ndarray:
        """Counts per symbol. The rare symbol is first, with 1 added to avoid zero probability."""
        return np.append(self.n_tokens - self.counts.sum() + 1, self.counts)

    def symbols(self, keys: np.ndarray) -> np.ndarray:
        return (
            to_numpy(pc.index_in(pa.array(keys), pa.array(self.keys)).fill_null(-1)) + 1
        )

    def share_of_rare(self, counts: np.ndarray) -> np.ndarray:
        unknown_count = 1 + _DISCOUNT * (self.n_distinct - len(self.keys))
        return (
            np.where(counts > 0, counts - _DISCOUNT, unknown_count)
            / self.symbol_counts[_RARE_SYMBOL]
        )


def score_documents(
    docs: DataFrame, held_out: Column, n_symbols: int = 4096, phases: int = 3
) -> DataFrame:
    """Train on the rows where `held_out` is false, then score every row.

    n_tokens, n_known  number of tokens in the text, and how many of them were seen in training
    train_tokens       total number of training tokens
    base_score         log10 probability under a unigram baseline with add-0.1 smoothing
    score              log10 probability under the model

    A null or blank text yields only the end token. Duplicates and rows with a null id are treated
    like any other row, and a null `held_out` counts as true. With no training rows, every token is
    unknown and both scores are 0. Tokens are identified by 64-bit hashes, which also break
    frequency ties.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    with ScratchSpace() as scratch:
        shards = _build_balanced_shards(rows, scratch)
        totals = scratch.table(shards.totals(_count_tokens, min_count=1))
        vocabulary = _build_vocabulary(totals, n_symbols - 1)
        model = LogBilinear(vocabulary.symbol_counts)
        for phase in range(phases):
            in_phase = F.pmod(F.xxhash64("doc_id"), F.lit(phases)) == phase
            _train_phase(
                model,
                vocabulary,
                rows.where(in_phase & ~F.col("held_out")).select("text"),
            )
        scores = shards.apply(
            totals,
            lambda shard, records: _score_shard(model, vocabulary, shard, records),
            from_arrow_schema(_SCORE_SCHEMA),
        )
        return materialize(scores)


def _build_balanced_shards(rows: DataFrame, scratch: ScratchSpace) -> Shards:
    """Shard rows by id, or by a surrogate key if duplicate or null ids would cause skew.

    Surrogate keys are materialized first so that shard assignment is stable across task retries.
    """
    row_bytes = F.octet_length("text").cast("bigint") + 32
    if rows.groupBy("doc_id").count().where(F.col("count") > _ROWS_PER_ID).isEmpty():
        return Shards(rows, ["doc_id"], row_bytes, _SHARD_BYTES)
    numbered = scratch.table(rows.withColumn("number", F.monotonically_increasing_id()))
    return Shards(numbered, ["number"], row_bytes, _SHARD_BYTES)


def _tokenize(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets."""
    keys = [np.zeros(0, np.int64)]
    lengths = [np.zeros(0, np.int64)]
    for batch_slice in iter_slices(texts):
        word_hashes, offsets = hash_words(texts[batch_slice])
        keys.append(np.insert(word_hashes.view(np.int64), offsets[1:], _END_TOKEN))
        lengths.append(np.diff(offsets) + 1)
    return np.concatenate(keys), lengths_to_offsets(np.concatenate(lengths))


def _build_examples(
    vocabulary: Vocabulary, context_size: int, keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's context and target symbols, left-padding each text with end tokens."""
    targets = vocabulary.symbols(keys)
    contexts = np.empty((len(targets), context_size), targets.dtype)
    shifted = targets
    for lag in range(context_size):
        shifted = np.roll(shifted, 1)
        shifted[offsets[:-1]] = targets[-1:]
        contexts[:, lag] = shifted
    return contexts, targets


def _count_tokens(shard: pa.Table) -> np.ndarray:
    keys, offsets = _tokenize(shard["text"])
    in_training = np.repeat(~to_numpy(shard["held_out"]), np.diff(offsets))
    return count_by_key(keys, shard["shard"][0].as_py(), in_training)


def _build_vocabulary(totals: DataFrame, size: int) -> Vocabulary:
    def deduplicate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, target_shards = unpack_records(batch, "receiver")
            records = records[records["holder"] == target_shards]
            yield pa.record_batch({"key": records["key"], "n": records["count"]})

    counts = totals.mapInArrow(deduplicate_counts, "key bigint, n bigint")
    n_tokens, n_distinct = counts.agg(F.sum("n"), F.count("*")).first()
    top_tokens = np.array(
        counts.orderBy(F.desc("n"), "key").take(size), np.int64
    ).reshape(-1, 2)
    return Vocabulary(top_tokens[:, 0], top_tokens[:, 1], n_tokens or 0, n_distinct)


def _train_phase(model: LogBilinear, vocabulary: Vocabulary, texts: DataFrame) -> None:
    """Train on each partition and set the model's weights to the token-weighted average."""
    weight_cols = [f"w{dim}" for dim in range(model.weights.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = (_tokenize(batch["text"]) for batch in batches)
        weights, n_tokens = model.trained(
            _build_examples(vocabulary, model.context, *t) for t in tokens
        )
        if n_tokens:
            columns = [
                np.arange(len(weights)),
                np.full(len(weights), n_tokens),
                *weights.T,
            ]
            yield pa.record_batch(columns, ["row", "n", *weight_cols])

    weights_ddl = ", ".join(f"{name} float" for name in weight_cols)
    partition_weights = map_texts(
        texts, train_partition, f"row bigint, n bigint, {weights_ddl}"
    )
    means = [
        F.sum(F.col(name).cast("double") * F.col("n")) / F.sum("n")
        for name in weight_cols
    ]
    for row, *values in partition_weights.groupBy("row").agg(*means).collect():
        model.weights[row] = values


def _score_shard(
    model: LogBilinear, vocabulary: Vocabulary, shard: pa.Table, records: np.ndarray
) -> pa.Table:
    scored = [_SCORE_SCHEMA.empty_table()]
    base_total = vocabulary.n_tokens + _BASE_SMOOTHING * (vocabulary.n_distinct + 1)
    for batch in (
        shard[batch_slice]
        for batch_slice in iter_slices(shard["text"], _SHARD_BYTES // 4)
    ):
        keys, offsets = _tokenize(batch["text"])
        counts = lookup_records(records, keys)["count"]
        contexts, targets = _build_examples(vocabulary, model.context, keys, offsets)
        log_probs = model.log_probabilities(contexts, targets) / math.log(10)
        log_probs += np.log10(
            np.where(targets == _RARE_SYMBOL, vocabulary.share_of_rare(counts), 1)
        )
        columns = [
            batch["doc_id"],
            batch["held_out"],
            np.diff(offsets),
            row_sums(counts > 0, offsets),
            np.full(len(batch), vocabulary.n_tokens),
            np.add.reduceat(
                np.log10((counts + _BASE_SMOOTHING) / base_total), offsets[:-1]
            ),
            np.add.reduceat(log_probs, offsets[:-1]),
        ]
        scored.append(pa.table(columns, schema=_SCORE_SCHEMA))
    return pa.concat_tables(scored)
