"""Credential detection and redaction with a trigram index, using only DataFrame functions.

Each rule's pattern is compiled to a Boolean trigram query. The postings of those trigrams identify
the candidate documents for each rule, and the pattern runs only on those candidates. A rule with
no required trigrams runs on every document.
"""

import codecs
import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import let, select_texts, replace_text, join_annotations
from tallyhouse.llm.trigram_queries import (
    MATCH_ALL,
    Query,
    build_trigram_query,
    trigrams_of,
)
from tallyhouse.storage.workspace import materialize

_BLOCK_BYTES = 4096
_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Reports leftmost non-overlapping matches, excluding those whose capture `group` is shorter than
    `min_length`. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Return the distinct (`trigram`, `doc_id`) postings of the lowercased texts.

    Without a `vocabulary`, every ASCII trigram is indexed, so the index can be stored and reused
    for any future rules.
    """
    data = F.col("data")
    block_starts = F.sequence(F.lit(1), F.length(data), F.lit(_BLOCK_BYTES))
    trigram = F.col("trigram")
    is_ascii_trigram = F.is_valid_utf8(trigram) & (F.length(trigram) == 3)
    return (
        select_texts(docs)
        .filter("doc_id IS NOT NULL AND text != ''")
        .select("doc_id", F.lower("text").cast("binary").alias("data"))
        .select("doc_id", "data", F.explode(block_starts).alias("start"))
        .select(
            "doc_id", F.substring(data, F.col("start"), _BLOCK_BYTES + 2).alias("data")
        )
        .select(
            "doc_id",
            "data",
            F.explode(F.sequence(F.lit(1), F.length(data))).alias("start"),
        )
        .select(
            F.substring(data, F.col("start"), 3).cast("string").alias("trigram"),
            "doc_id",
        )
        .filter(
            is_ascii_trigram if vocabulary is None else trigram.isin(sorted(vocabulary))
        )
        .distinct()
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return documents whose postings satisfy any query, with one `may_match` flag per query."""
    flags = [
        F.lit(False) if query == MATCH_ALL else _matches_query(query)
        for query in queries
    ]
    return (
        index.filter(F.col("trigram").isin(sorted(_collect_trigrams(queries))))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("doc_id", F.array(*flags).alias("may_match"))
        .filter(F.array_contains("may_match", True))
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and secret `spans` for every row, including duplicates and null ids.

    Each span has a `kind` and a `rule` index, and covers the full match as [`start`, `end`) in
    zero-based code points. Spans are sorted by start, then by rule, and spans from different rules
    may overlap. Null and empty texts have no spans. `index` is a stored `build_trigram_index`
    result for the documents; if omitted, only the postings that the rules need are built.
    """
    return _scan_documents(select_texts(docs), rules, index).select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each contiguous range of text covered by secret spans with a single `mask`.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    text, spans = F.col("row.text"), F.col("spans")

    def extract_gaps(utf32: Column, running_max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so a code point can be located without scanning the text before it.
        starts = F.concat(F.array(F.lit(0)), running_max_ends)
        ends = F.concat(spans["start"], F.array(F.length(text)))
        gaps = F.zip_with(
            starts, ends, lambda a, b: F.substring(utf32, 4 * a + 1, 4 * (b - a))
        )
        filtered_gaps = F.filter(
            gaps, lambda gap, i: (F.length(gap) > 0) | i.isin(0, F.size(spans))
        )
        # Decoding strips a leading byte order mark, so prepend one to preserve any in the text.
        bom = F.lit(codecs.BOM_UTF32_BE)
        return F.transform(
            filtered_gaps, lambda gap: F.decode(F.concat(bom, gap), "UTF-32")
        )

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    segments = let(
        F.encode(text, "UTF-32"), lambda utf32: extract_gaps(utf32, running_max_ends)
    )
    masked = F.when(F.size(spans) > 0, F.array_join(segments, mask))
    return replace_text(_scan_documents(docs, rules, None), masked)


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    index = (
        build_trigram_index(docs, _collect_trigrams(queries))
        if index is None
        else index
    )
    annotated = join_annotations(docs, materialize(find_candidates(index, queries)))
    text, rule_spans = F.col("row.text"), []
    for rule_index, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        # Rows with a null id cannot be indexed, so they are candidates for every rule.
        is_candidate = F.coalesce(
            F.col("may_match")[rule_index], F.col("doc_id").isNull()
        )
        is_match = (F.lit(True) if query == MATCH_ALL else is_candidate) & text.rlike(
            rule.pattern
        )
        rule_spans.append(
            F.when(is_match, _spans(text, rule_index, rule)).otherwise(
                F.array().cast(_SPANS_TYPE)
            )
        )
    return annotated.select(
        "doc_id", "row", F.sort_array(F.concat(*rule_spans)).alias("spans")
    )


def _spans(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Derive a rule's spans from match and gap lengths, as Spark does not return match offsets."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        matches = F.arrays_zip(
            _prefix_scan(
                F.zip_with(gap_lengths, match_lengths, lambda a, b: a + b), operator.add
            ).alias("end"),
            match_lengths.alias("length"),
            get_lengths(
                F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            ).alias("value"),
        )
        return F.transform(
            F.filter(matches, lambda match: match["value"] >= rule.min_length),
            lambda match: F.struct(
                match["end"] - match["length"],
                F.lit(rule_index),
                match["end"],
                F.lit(rule.kind),
            ),
        )

    return let(
        get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0)), build_spans
    ).cast(_SPANS_TYPE)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-negative array, doubling the stride at each step."""

    def step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)))
        return F.aggregate(
            F.transform(exponents, lambda n: F.pow(2, n).cast("int")), array, step
        )

    return let(values, scan)


def _matches_query(query: Query) -> Column:
    if isinstance(query, str):
        return F.array_contains("trigrams", query)
    return reduce(
        operator.and_ if query.needs_all else operator.or_,
        map(_matches_query, query.parts),
    )


def _collect_trigrams(queries: Sequence[Query]) -> set[str]:
    return set().union(*map(trigrams_of, queries))
