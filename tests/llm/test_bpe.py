import os
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tallyhouse.llm.token_automaton import NO_ARC, TokenAutomaton, TransitionTables
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support.compare import assert_same_rows


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_merges_sequentially(word, merges):
    tokens = list(word)
    for merge in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == merge:
                tokens[i : i + 2] = ["".join(merge)]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_accepts_only_canonical_bpe_tokenization(seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 12:
        left, right = rng.choices(tokens[: 3 + len(merges) // 2], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    automaton = TokenAutomaton("ab", merges)
    words = [
        "".join(letters)
        for length in (1, 9, 2)
        for letters in product("ab", repeat=length)
    ]
    expected = [apply_merges_sequentially(word, merges) for word in words]
    assert [automaton.path(word) for word in words] == expected
    tables = TransitionTables(automaton)
    arcs = tables.paths(
        np.array([*map(ord, "".join(words))]), np.cumsum([0, *map(len, words)])
    )
    assert [tables.labels[arc] for arc in arcs[arcs != NO_ARC]] == sum(expected, [])
    for labels in product(tokens, repeat=3):
        assert automaton.accepts(labels) == (
            apply_merges_sequentially("".join(labels), merges) == [*labels]
        )


def test_encode_and_decode_match_tokenizers_library(spark):
    rng = Random(6)
    path = tokenizer_file("word_bpe_49k.json")
    fragments = [
        *"aeIT's1 \n\x1c\x85\xa0\u2003ΣİßÀ×÷ÿ½漢😀\u0301\u200d<|>",
        "'ll",
        "'RE",
        "</w>",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "the", "가"]
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    texts += [
        "".join(chr(rng.randrange(33, upper_bound)) for _ in range(40))
        for upper_bound in (256, 0xD000)
    ]
    texts += [" ".join(map(chr, range(0x3000))), generate_text(rng, 50_000, "bb")]
    texts += ["a" * 50_001, "!" * 999]
    rows = [*enumerate(texts), (0, texts[0]), (None, "It's 42")]
    reference = Tokenizer.from_file(path)
    codec = BytePairCodec(path)
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), np.array(ids, "<u4").tobytes(), decoded))
    encoded = encode_documents(make_documents(spark, rows), codec)
    assert_same_rows(decode_documents(encoded, codec), expected)


def test_latin_and_non_latin_batches_match_tokenizers_library():
    rng = Random(4)
    path = tokenizer_file("word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    encode = BytePairCodec(path).encoder()
    chars = [chr(code) for code in (*range(32, 127), *range(0xC0, 0x100))]
    mixed_texts = [
        "".join(rng.choices(chars, k=rng.randint(1, 60))) for _ in range(2_000)
    ]
    for texts in (mixed_texts, ["Plain", "Über2go!?"], ["漢 it's"], [""]):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        packed = encode(pa.array(texts)).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == expected


def test_rejects_unsupported_tokenizers_and_out_of_order_merges():
    with pytest.raises(ValueError, match="word ends"):
        BytePairCodec(tokenizer_file("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="out of order"):
        TokenAutomaton("ab", [("ab", "a"), ("a", "b")])
