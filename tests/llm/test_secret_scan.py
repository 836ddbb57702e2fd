"""Tests for secret scanning and redaction. All credentials are fake."""

import re
from random import Random

import pytest

from tallyhouse.llm.secret_scan import (
    GENERIC_RULES,
    SecretRule,
    find_candidates,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from tallyhouse.llm.trigram_queries import MATCH_ALL, Clause, build_trigram_query
from tests.llm import brute_force
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, make_documents
from tests.support.compare import assert_same_rows

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2


def accepts(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        accepts(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern",
    ["ab+cab", "(abc|cb)a?bc", "(?i)a[bc]{2}a", "ab(c*|a)bca", "a.ca|bbb"]
    + [r"\bab(?=c)c", "a[^b]ca"],
)
def test_trigram_query_has_no_false_negatives(pattern):
    rng = Random(3)
    query = build_trigram_query(pattern)
    texts = ["".join(rng.choices("abcabcAB ", k=9)) for _ in range(20_000)]
    matching = [text for text in texts if re.search(pattern, text)]
    assert matching and all(accepts(query, text) for text in matching)


def test_trigram_query_uses_required_trigrams_or_falls_back_to_full_scan():
    expected = Clause(
        False, frozenset({"abc", Clause(True, frozenset({"wxy", "xyz"}))})
    )
    assert build_trigram_query(r"\d+(ABC|wxyz)\s") == expected
    for pattern in ("[0-9a-f]{24,}", "ab|cde", "(abc)?d", r"\p{L}abc", "[a-c&&b]cd"):
        assert build_trigram_query(pattern) == MATCH_ALL


def test_secret_spans_match_brute_force(spark):
    rng = Random(4)
    fragments = [
        "Token",
        "api_KEY",
        "apikey",
        "passwd",
        "secret",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "é",
        "abc",
    ]
    fragments += ["\n", ACCESS_KEY, ACCESS_KEY[:-1], HEX[:23], "\N{KELVIN SIGN}", "İ"]
    texts = [
        "".join(rng.choices(fragments, k=30)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token=token: abcdefgh",
        "x" * 4_093 + "password=123456",
        "é token=made-up " * 20_000,
    ]
    rows = [
        *enumerate(texts),
        (None, f"{ACCESS_KEY} secret:{HEX}"),
        (0, texts[0]),
        (0, "other"),
    ]
    actual = find_secrets(make_documents(spark, rows), GENERIC_RULES).collect()
    assert_same_rows(
        [
            (row.doc_id, tuple((s.kind, s.start, s.end) for s in row.spans))
            for row in actual
        ],
        [(doc_id, tuple(brute_force.generic_secrets(text))) for doc_id, text in rows],
    )


def test_indexed_scan_verifies_only_candidates_and_uses_no_python_udfs(spark, capsys):
    docs = make_documents(
        spark, [(1, "PIN-1234"), (2, "pin in-law"), (3, "pine"), (4, "PIN-9999")]
    )
    index = build_trigram_index(docs.where("doc_id < 4"))
    rule = SecretRule("pin", r"PIN-\d{4}")
    candidates_df = find_candidates(index, [build_trigram_query(rule.pattern)])
    assert_same_rows(candidates_df.select("doc_id"), [(1,), (2,)])
    secrets_df = find_secrets(docs, [rule], index)
    assert_same_rows(secrets_df.where("size(spans) > 0").select("doc_id"), [(1,)])
    index.explain()
    secrets_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    cases = [
        (f"😀 token={HEX} é", "😀 <SECRET> é"),
        (f"{ACCESS_KEY}{HEX[10:]}", "<SECRET>"),
        (f"\ufeffa {key} b ghp_{'x' * 36}", "\ufeffa <SECRET> b <SECRET>"),
        (f"{HEX}\ufeff{HEX}", "<SECRET>\ufeff<SECRET>"),
        *[(text, text) for text in (*EDGE_CASE_TEXTS, "the secret is out")],
    ]
    redacted_df = redact_secrets(
        make_documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    extra_values = ["mine"] * len(CONFLICTING_COLUMN_NAMES)
    assert_same_rows(
        redacted_df, [(n, case[1], *extra_values) for n, case in enumerate(cases)]
    )
