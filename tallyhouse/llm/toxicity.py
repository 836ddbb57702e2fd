"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and non-toxic text.

Only a few percent of words are abusive, and noise from the rest would overwhelm that signal, so
words are first mapped to symbols. A *marker* is a word or prefix that is significantly more
frequent in toxic text. The top markers get dedicated symbols, and the remaining markers share one.
All other words map to a single symbol, within which each model has its own distribution over a few
*grades*: buckets that pool the counts of words associated with toxic text but too rare to be
markers. Each model discounts its own bigram counts and backs off to the pooled counts of both
classes, which in turn back off to continuation counts. Rare expressions are therefore scored mostly
from the pooled statistics.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    flatten_bytes,
    to_numpy,
    offsets_to_row_indices,
    flag_run_starts,
    iter_slices,
)
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.hashing import hash_spans
from tallyhouse.llm.jaccard_join import cluster_by_jaccard
from tallyhouse.llm.plain_text import normalize_text
from tallyhouse.llm.tasks import BATCH_BYTES, make_batch_udf, map_texts
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.workspace import ScratchSpace

_OTHER, _BOUNDARY, _FIRST_MARKER = 0, 1, 2
_UNLABELLED = 2
# Marker prefix lengths in characters, taken from a word plus its trailing space.
_MARKER_LENGTHS = (4, 5, 6, 7, 8, 32)
# Minimum toxic to non-toxic frequency ratio and minimum G statistic for a marker.
_MIN_LIFT, _MIN_EVIDENCE = 6.0, 20.0
# Grade 0 means no toxic association. Each grade is smoothed with class-neutral pseudocounts.
_N_GRADES, _PRIOR_USES = 4, 20
_DISCOUNT = 0.75
_QUOTES_AND_DASHES = "«»‹›‘’‚“”„¡¿…–—"


@dataclass(frozen=True)
class Alphabet:
    """Mapping from words to symbols and grades.

    `markers` is ordered strongest first. Markers after the first `n_own` share one symbol.

    `rare_words` holds sorted word hashes. Each has three `grades`: for a non-toxic example, a toxic
    example and an unlabelled text. Training examples use leave-one-out counts to avoid target
    leakage; otherwise any word unique to a toxic example would count as evidence of toxicity.
    """

    markers: pa.Array
    n_own: int
    rare_words: np.ndarray
    grades: np.ndarray

    def __len__(self) -> int:
        return _FIRST_MARKER + min(len(self.markers), self.n_own + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated log-likelihood ratio classifier for toxic text.

    `log_ratios` holds ln P(toxic model) - ln P(non-toxic model) for each symbol bigram.
    `grade_ratios` holds the same for each grade of non-marker word, followed by a trailing 0.
    `margins` and `scores` are the knots of the monotonic calibration curve from margin to score.
    """

    alphabet: Alphabet
    log_ratios: np.ndarray
    grade_ratios: np.ndarray
    margins: tuple[float, ...] = (0.0,)
    scores: tuple[float, ...] = (0.5,)

    def margin(self, texts: pa.Array, labels: pa.Array | None = None) -> pa.Array:
        """Return each text's mean log-likelihood ratio per token, treating nulls as empty.

        Pass `labels` only for the model's own training examples; see `Alphabet`.
        """
        margins = np.empty(len(texts))
        for span in iter_slices(texts, BATCH_BYTES):
            batch_labels = None if labels is None else labels[span]
            bigrams, grades, offsets = _encode_bigrams(
                texts[span], self.alphabet, batch_labels
            )
            ratios = self.log_ratios.take(bigrams) + self.grade_ratios.take(grades)
            sums = np.add.reduceat(ratios, offsets[:-1], dtype=np.float64)
            margins[span] = sums / np.diff(offsets)
        return pa.array(margins)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the estimated probability that each text is toxic."""
        return pa.array(np.interp(self.margin(texts), self.margins, self.scores))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_markers: int = 2000
) -> ToxicityModel:
    """Fit a model on the documents labelled in `labels` (`doc_id`, `toxic` as 0 or 1).

    Null labels are ignored, and conflicting labels resolve to toxic. Examples are deduplicated to
    one per label and `cluster_by_jaccard` cluster, so that the words of a heavily duplicated text
    do not become markers. `max_markers` bounds the size of the bigram table; additional markers
    share one symbol. The model, including every word associated with toxic text, is shipped to each
    task. With no training examples, every score is 0.5.
    """
    doc_labels = (
        labels.select(F.col("doc_id").cast("bigint"), "toxic")
        .dropna()
        .groupBy("doc_id")
    )
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
    labelled = lookup_join(
        select_texts(docs), doc_labels, ["doc_id"], "inner", "doc_id"
    )
    with ScratchSpace() as scratch:
        examples = _deduplicate_examples(labelled, scratch)
        alphabet = _learn_alphabet(examples, max_markers)
        counts, grade_counts = _count_features(examples, alphabet)
        pooled_counts = counts.sum(axis=0)
        continuations = np.count_nonzero(pooled_counts, axis=0) + 1
        backoff = _apply_absolute_discounting(
            pooled_counts, continuations / continuations.sum()
        )
        nontoxic, toxic = (
            np.log(_apply_absolute_discounting(c, backoff)) for c in counts
        )
        log_ratios = (toxic - nontoxic).astype(np.float32)
        model = ToxicityModel(alphabet, log_ratios, _compute_grade_ratios(grade_counts))
        return _calibrate(model, examples)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for every row, including null and duplicate IDs.

    `predicted` is 1 if the score is at least `threshold`, and 0 otherwise.
    """
    scored = docs.select("doc_id", _apply_to_text(model.score).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns."""
    return docs.filter(_apply_to_text(model.score) < threshold)


def _apply_to_text(
    func: Callable[[pa.Array], pa.Array], dtype: str = "double"
) -> Column:
    return make_batch_udf(func, dtype)("text")


def _deduplicate_examples(labelled: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one (`toxic`, `text`) row per label and near-duplicate cluster, ignoring input IDs."""
    keyed = labelled.select(
        F.xxhash64("toxic", "text").alias("doc_id"), "toxic", "text"
    )
    texts = scratch.table(keyed.dropDuplicates(["doc_id"]))
    representative_ids = scratch.table(
        cluster_by_jaccard(texts)
        .join(texts.drop("text"), "doc_id")
        .groupBy("toxic", "component_id")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return lookup_join(
        texts, representative_ids, ["doc_id"], "left_semi", "doc_id"
    ).drop("doc_id")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (each word with a trailing space), word IDs and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(normalize_text(texts))
    words = word_lists.values.dictionary_encode()
    trimmed = pc.utf8_trim(words.dictionary, _QUOTES_AND_DASHES)
    vocabulary = pc.binary_join_element_wise(trimmed, "", " ")
    return vocabulary, to_numpy(words.indices), to_numpy(word_lists.offsets)


def _hash_vocabulary(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(
        pc.utf8_slice_codeunits(words, 0, max(_MARKER_LENGTHS))
    )
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def _encode_bigrams(
    texts: pa.Array, alphabet: Alphabet, labels: pa.Array | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each text's symbol bigrams, boundaries included, as flat indices into a square table.

    Also returns the grade of each bigram's second word (`_N_GRADES` for a marker or boundary) and
    the per-text offsets.
    """
    words, word_ids, offsets = _tokenize(texts)
    word_symbols = np.full(len(words), _OTHER, np.int32)
    word_grades = np.zeros((len(words), _UNLABELLED + 1), np.int8)
    if len(alphabet.rare_words):
        hashes = _hash_vocabulary(words)
        indices = np.searchsorted(alphabet.rare_words[:-1], hashes)
        is_known = alphabet.rare_words[indices] == hashes
        word_grades[is_known] = alphabet.grades[indices[is_known]]
    markers = alphabet.markers
    min_length = min(_MARKER_LENGTHS)
    prefixes = (
        pc.utf8_slice_codeunits(strings, 0, min_length) for strings in (words, markers)
    )
    candidates = np.flatnonzero(to_numpy(pc.is_in(*prefixes)))
    for length in _MARKER_LENGTHS:
        matches = pc.index_in(
            pc.utf8_slice_codeunits(words.take(candidates), 0, length), markers
        )
        ranks = np.minimum(to_numpy(matches.drop_null()), alphabet.n_own)
        word_symbols[candidates[to_numpy(matches.is_valid())]] = ranks + _FIRST_MARKER
    label_index = _UNLABELLED
    if labels is not None:
        label_index = np.repeat(to_numpy(labels).astype(np.int8), np.diff(offsets))
    symbols = np.insert(word_symbols[word_ids], offsets[1:], _BOUNDARY)
    grades = np.insert(word_grades[word_ids, label_index], offsets[1:], 0)
    grades[symbols != _OTHER] = _N_GRADES
    bigrams = np.roll(symbols, 1) * len(alphabet) + symbols
    return bigrams, grades, offsets + np.arange(len(offsets))


def _learn_alphabet(examples: DataFrame, max_markers: int) -> Alphabet:
    """Select the markers and grade every word associated with toxic text.

    Uses document frequency, so repetition within a single text is not enough evidence.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, word_ids, offsets = _tokenize(batch["text"])
            doc_words = np.sort((offsets_to_row_indices(offsets) << 32) | word_ids)
            doc_words = doc_words[flag_run_starts(doc_words)]
            bins = (doc_words & 0xFFFFFFFF) * 2 + to_numpy(batch["toxic"])[
                doc_words >> 32
            ]
            nontoxic, toxic = (
                np.bincount(bins, minlength=2 * len(words)).reshape(-1, 2).T
            )
            truncated = pc.utf8_slice_codeunits(words, 0, max(_MARKER_LENGTHS))
            yield pa.record_batch(
                {"word": truncated, "ordinary": nontoxic, "toxic": toxic}
            )

    sums = [F.sum(name).alias(name) for name in ("ordinary", "toxic")]
    counts = map_texts(
        examples, count_words, "word string, ordinary bigint, toxic bigint", BATCH_BYTES
    )
    with ScratchSpace() as scratch:
        words = scratch.table(counts.groupBy("word").agg(*sums))
        n_nontoxic, n_toxic = words.agg(*sums).first()
        if not n_nontoxic or not n_toxic:
            return Alphabet(
                pa.array([], pa.string()), max_markers, np.empty(0), np.empty(0)
            )

        def g_statistic(nontoxic: Column, toxic: Column) -> Column:
            rate = (nontoxic + toxic) / (n_nontoxic + n_toxic)
            toxic_term = 2 * toxic * F.ln(F.try_divide(toxic / n_toxic, rate))
            nontoxic_term = (
                2 * nontoxic * F.ln(F.try_divide(nontoxic / n_nontoxic, rate))
            )
            has_lift = (toxic > 0) & (
                toxic / n_toxic >= _MIN_LIFT * nontoxic / n_nontoxic
            )
            return F.when(
                has_lift, toxic_term + F.coalesce(nontoxic_term, F.lit(0.0))
            ).otherwise(0.0)

        nontoxic = F.col("ordinary")
        toxic = F.col("toxic")
        prefixes = F.array(
            *(F.substring("word", 1, length) for length in _MARKER_LENGTHS)
        )
        candidates = (
            words.withColumn("marker", F.explode(F.array_distinct(prefixes)))
            .groupBy("marker")
            .agg(*sums)
            .select("marker", g_statistic(nontoxic, toxic).alias("evidence"))
            .filter(F.col("evidence") >= _MIN_EVIDENCE)
            .toArrow()
            .sort_by([("evidence", "descending"), ("marker", "descending")])
        )
        stats = {
            "in_ordinary": g_statistic(F.greatest(nontoxic - 1, F.lit(0)), toxic),
            "in_toxic": g_statistic(nontoxic, toxic - 1),
            "in_unlabelled": g_statistic(nontoxic, toxic),
        }
        rare = (
            words.withColumns(stats)
            .filter("in_ordinary > 0")
            .select("word", *stats)
            .toArrow()
        )
    hashes, order = np.unique(_hash_vocabulary(rare["word"]), return_index=True)
    strength = (
        np.column_stack([to_numpy(rare[name]) for name in stats])[order] / _MIN_EVIDENCE
    )
    grades = np.ceil(np.clip(strength, 0, 1) * (_N_GRADES - 1)).astype(np.int8)
    return Alphabet(
        _select_prefix_free(candidates["marker"].to_pylist()),
        max_markers,
        hashes,
        grades,
    )


def _select_prefix_free(candidates: list[str]) -> pa.Array:
    """Greedily select a prefix-free subset in input order, so that evidence stays pooled."""
    markers, seen_prefixes = {}, set()
    for marker in candidates:
        prefixes = {marker[:length] for length in _MARKER_LENGTHS}
        if marker not in seen_prefixes and markers.keys().isdisjoint(prefixes):
            markers[marker] = None
            seen_prefixes |= prefixes
    return pa.array([*markers], pa.string())


def _count_features(
    examples: DataFrame, alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return counts indexed by (class, first symbol, second symbol) and by (class, grade)."""
    n_symbols = len(alphabet)
    n_features = n_symbols**2 + _N_GRADES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bigrams, grades, offsets = _encode_bigrams(
                batch["text"], alphabet, batch["toxic"]
            )
            class_offsets = n_features * np.repeat(
                to_numpy(batch["toxic"]), np.diff(offsets)
            )
            for indices in (
                class_offsets + bigrams,
                class_offsets + n_symbols**2 + grades,
            ):
                yield pa.record_batch(
                    list(np.unique(indices, return_counts=True)), ["cell", "n"]
                )

    partial_counts = map_texts(examples, count, "cell bigint, n bigint", BATCH_BYTES)
    totals = partial_counts.groupBy("cell").sum("n").toArrow()
    counts = np.zeros((2, n_features))
    counts.put(to_numpy(totals[0]), to_numpy(totals[1]))
    return (
        counts[:, : n_symbols**2].reshape(2, n_symbols, n_symbols),
        counts[:, n_symbols**2 : -1],
    )


def _compute_grade_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log-likelihood ratio of each grade, followed by a trailing 0.

    Pseudocounts are split in proportion to the class totals, so an unseen grade is neutral.
    """
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(_N_GRADES + 1, np.float32)
    nontoxic, toxic = np.log(counts / totals + _PRIOR_USES / totals.sum())
    return np.append(toxic - nontoxic, 0).astype(np.float32)


def _apply_absolute_discounting(counts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Return row-wise probabilities, redistributing the discounted mass according to `backoff`."""
    totals = counts.sum(axis=1, keepdims=True)
    mass = np.where(
        totals > 0, _DISCOUNT * np.count_nonzero(counts, axis=1, keepdims=True), 1
    )
    return (np.maximum(counts - _DISCOUNT, 0) + mass * backoff) / np.maximum(totals, 1)


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the calibration curve by isotonic regression.

    Margins are bounded, so rounding them leaves few enough bins to collect on the driver.
    """

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = model.margin(batch["text"], batch["toxic"])
            yield pa.record_batch({"margin": margins, "toxic": batch["toxic"]})

    bins = (
        map_texts(
            examples, compute_margins, "margin double, toxic boolean", BATCH_BYTES
        )
        .groupBy(F.round("margin", 3).alias("margin"))
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("ordinary"),
        )
        .collect()
    )
    if not bins:
        return model
    # Platt's smoothed targets keep scores away from 0 and 1 on small training sets.
    pos_target = 1 - 1 / (sum(row.toxic for row in bins) + 2)
    neg_target = 1 / (sum(row.ordinary for row in bins) + 2)
    blocks = []
    for margin, toxic, nontoxic in sorted(bins):
        start, total, size = (
            margin,
            toxic * pos_target + nontoxic * neg_target,
            toxic + nontoxic,
        )
        while blocks and blocks[-1][2] / blocks[-1][3] >= total / size:
            start, _, prev_total, prev_size = blocks.pop()
            total, size = total + prev_total, size + prev_size
        blocks.append((start, margin, total, size))
    knots = {edge: total / size for *edges, total, size in blocks for edge in edges}
    return replace(model, margins=tuple(knots), scores=tuple(knots.values()))
