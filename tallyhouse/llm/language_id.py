"""Compression-based language identification.

Zstandard can back-reference a raw-content dictionary as if it preceded the input, so a text
compresses best with the dictionary for its own language. Both texts and dictionaries are normalized
to ignore case and punctuation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_numpy
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.plain_text import normalize_text
from tallyhouse.llm.tasks import map_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Compress in segments, or a long text would back-reference itself instead of the dictionary.
_SEGMENT_BYTES = 4096
# Zstandard leaves a block uncompressed unless it saves a few bytes, so unpadded short texts tie.
_PADDING = b" " * 32
_PREDICTION_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, margin double, rejected boolean"
)


def fit_dictionaries(
    labelled_docs: DataFrame, sample_rows: int = 400, excerpt_chars: int = 160
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each `lang`, ordered by descending frequency.

    Each concatenates `excerpt_chars` characters from the middle of up to `sample_rows` distinct
    texts, sampled by hash. Rows with a null `lang` or no letters are not sampled. Raises ValueError
    for more than `MAX_LANGUAGES` languages, which bounds the data collected and sent to every task.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = labelled_docs.select("lang").dropna().groupBy("lang").count()
    languages = [
        row.lang
        for row in counts.orderBy(F.desc("count"), "lang").take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    start = F.greatest(F.floor((F.length("text") - excerpt_chars) / 2), F.lit(0)).cast(
        "int"
    )
    sample = (
        valid_docs.select(
            "lang", F.substring("text", start + 1, excerpt_chars).alias("excerpt")
        )
        .withColumn("lot", F.xxhash64("excerpt"))
        .groupBy("lang", F.pmod("lot", F.lit(sample_rows)).alias("place"))
        .agg(F.min_by("excerpt", "lot").alias("excerpt"))
    )
    excerpts = {language: [] for language in languages}
    for row in sorted(sample.collect(), key=lambda row: row.place):
        excerpts[row.lang].append(row.excerpt)
    joined = {
        language: " ".join(texts) for language, texts in excerpts.items() if texts
    }
    return dict(
        zip(
            joined,
            _to_normalized_bytes(pa.array(joined.values(), pa.string())),
            strict=True,
        )
    )


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of every row in `docs`, including duplicates and rows with a null id.

    lang_pred  the language that compresses the whole text best; ties go to the first dictionary.
               `UNDETERMINED` if the text is null or has no letters, or if there is no dictionary.
    score      that language's normalized weight, 0 to 1; weights halve with each extra byte
    margin     the fraction of bytes saved relative to the runner-up; 1 if there is none
    rejected   true if the margin is below `min_margin` or the language is undetermined
    language   `lang_pred`, or `UNDETERMINED` if rejected
    """
    labels = np.array([*dictionaries, UNDETERMINED], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_build_compressor(content) for content in dictionaries.values()]
        for batch in batches:
            is_scorable = to_numpy(
                pc.match_substring_regex(batch["text"], r"\pL")
            ) & bool(compressors)
            best = np.full(len(batch), len(compressors))
            score, margin = np.zeros((2, len(batch)))
            if is_scorable.any():
                texts = _to_normalized_bytes(batch["text"].filter(is_scorable))
                sizes = np.array(
                    [
                        [_compressed_size(compressor, text) for text in texts]
                        for compressor in compressors
                    ]
                )
                sorted_sizes = np.sort(sizes, axis=0)
                best[is_scorable] = sizes.argmin(axis=0)
                score[is_scorable] = 1 / np.exp2(sorted_sizes[0] - sorted_sizes).sum(
                    axis=0
                )
                margin[is_scorable] = (
                    1 - sorted_sizes[0] / sorted_sizes[1] if len(compressors) > 1 else 1
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(labels[best], pa.string()),
                    "score": score,
                    "margin": margin,
                    "rejected": ~is_scorable | (margin < min_margin),
                }
            )

    language = F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("lang_pred"))
    return map_texts(select_texts(docs), predict, _PREDICTION_SCHEMA).withColumn(
        "language", language
    )


def _to_normalized_bytes(texts: pa.Array) -> list[bytes]:
    return normalize_text(texts).cast(pa.binary()).to_pylist()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_SEGMENT_BYTES,
        dict_size=len(content),
        min_match=4,
        write_content_size=0,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    segments = (
        text[start : start + _SEGMENT_BYTES]
        for start in range(0, len(text), _SEGMENT_BYTES)
    )
    return sum(
        len(compressor.compress(_PADDING + segment + b" ")) for segment in segments
    )
