"""Byte-pair encoding and decoding of a corpus with a `TokenAutomaton`.

The automaton is compiled once from a tokenizer file and serialised with the tasks. Each batch of
texts is split on whitespace into chunks, and each distinct chunk into words. Words in short Latin
chunks are encoded in a vectorised pass over the transition tables. Other chunks go through the
file's own normaliser and pre-tokenizer, and the same automaton encodes their words one at a time.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    to_numpy,
    flag_run_starts,
    iter_slices,
)
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.tasks import BATCH_BYTES, make_batch_udf, map_texts
from tallyhouse.llm.token_automaton import NO_ARC, TokenAutomaton, TransitionTables

# Shifts a word's last character into a private use plane, making it a distinct automaton symbol.
_WORD_END_OFFSET = 0xF0000
_WORD_CACHE_SIZE = 300_000

# Supported preprocessing: lowercasing, whitespace removal and byte-level pre-tokenization.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# For Latin-1 letters and printable ASCII except apostrophes, bytes alone determine word boundaries.
_LATIN_CHUNK_PATTERN = r"^[!-&(-~À-ÖØ-öø-ÿ]{1,48}$"


class BytePairCodec:
    """Byte-level BPE codec with end-of-word suffixes, compiled from a `tokenizers` file."""

    def __init__(self, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        suffix = model["end_of_word_suffix"]
        byte_decoder = _build_byte_decoder()

        def to_symbols(token: str) -> str:
            symbols = token.removesuffix(suffix).translate(byte_decoder)
            return _mark_word_end(symbols) if token.endswith(suffix) else symbols

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ids = {
            to_symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        self._automaton = TokenAutomaton(
            [token for token in self._ids if len(token) == 1],
            [(to_symbols(left), to_symbols(right)) for left, right in pairs],
        )
        self._tables = TransitionTables(self._automaton)
        self._arc_ids = np.array(
            [self._ids[label] for label in self._tables.labels], "<u4"
        )
        self._splitter = json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special_ids).items()
        }
        self._labels = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode packed token ids into space-separated tokens.

        Tokens keep their vocabulary form, including end-of-word suffixes. Unknown ids are
        skipped, and null decodes to an empty string.
        """
        in_vocab = to_numpy(self._labels.is_valid())
        texts = [pa.array([], pa.string())]
        for row_slice in iter_slices(token_ids):
            data, offsets = flatten_bytes(token_ids[row_slice].fill_null(b""))
            ids = data.view("<u4")
            valid_indices = np.flatnonzero(in_vocab.take(ids, mode="clip"))
            tokens = self._labels.take(ids[valid_indices])
            token_lists = to_list_array(
                tokens, np.searchsorted(valid_indices, offsets // 4)
            )
            texts.append(pc.binary_join(token_lists, " "))
        return pa.concat_arrays(texts)

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes non-null texts as packed ids. Create one per task."""
        encode_chunk = self._chunk_encoder()

        def encode(texts: pa.Array) -> pa.Array:
            chunk_lists = pc.ascii_split_whitespace(texts)
            dict_encoded = chunk_lists.values.dictionary_encode()
            chunks = dict_encoded.dictionary
            is_latin = to_numpy(pc.match_substring_regex(chunks, _LATIN_CHUNK_PATTERN))
            for special_token in self._special_ids:
                is_latin = is_latin & ~to_numpy(
                    pc.match_substring(chunks, special_token)
                )
            fallback_ids = pa.array(
                map(encode_chunk, chunks.filter(~is_latin).to_pylist()), pa.binary()
            )
            packed_ids = pa.concat_arrays(
                [fallback_ids, self._encode_latin(chunks.filter(is_latin))]
            )
            positions = (
                np.where(
                    is_latin,
                    len(fallback_ids) + np.cumsum(is_latin),
                    np.cumsum(~is_latin),
                )
                - 1
            )
            ordered_ids = packed_ids.take(positions[to_numpy(dict_encoded.indices)])
            return pc.binary_join(
                pa.ListArray.from_arrays(chunk_lists.offsets, ordered_ids),
                pa.scalar(b""),
            )

        return encode

    def _encode_latin(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks of letter runs, punctuation runs and single digits as packed ids."""
        data, offsets = flatten_bytes(pc.utf8_lower(chunks))
        is_letter = (data >= 0x80) | (data - ord("a") < 26)
        is_digit = data - ord("0") < 10
        is_boundary = np.append(
            flag_run_starts(is_letter) | flag_run_starts(is_digit) | is_digit, True
        )
        is_boundary[offsets] = True
        arcs = self._tables.paths(
            data + _WORD_END_OFFSET * is_boundary[1:], np.flatnonzero(is_boundary)
        )
        token_ends = np.flatnonzero(arcs != NO_ARC)
        return to_binary_array(
            self._arc_ids[arcs[token_ends]], np.searchsorted(token_ends, offsets)
        )

    def _chunk_encoder(self) -> Callable[[str], bytes]:
        """Return a function that encodes text without ASCII whitespace as packed ids."""
        tokenizer = Tokenizer.from_str(self._splitter)
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        byte_decoder = _build_byte_decoder()
        token_to_id = self._ids.__getitem__
        tokenize = self._automaton.path

        @lru_cache(_WORD_CACHE_SIZE)
        def encode_word(word: str) -> bytes:
            return array(
                "I", map(token_to_id, tokenize(_mark_word_end(word)))
            ).tobytes()

        def encode_plain(text: str) -> bytes:
            words = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
            return b"".join(
                [encode_word(word.translate(byte_decoder)) for word, _ in words]
            )

        def encode(chunk: str) -> bytes:
            if not special_pattern.search(chunk):
                return encode_plain(chunk)
            return b"".join(
                (
                    array("I", [self._special_ids[part]]).tobytes()
                    if i % 2
                    else encode_plain(part)
                )
                for i, part in enumerate(special_pattern.split(chunk))
            )

        return encode


def encode_documents(
    docs_df: DataFrame, codec: BytePairCodec, decoded: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for every row, even with a duplicate or null id.

    Token ids are packed as little-endian uint32 so that training loaders can memory-map them.
    Null, empty or blank text produces no tokens. Special tokens are not added, but are recognised
    if they appear in the text. Setting `decoded` adds the `decode_documents` output in one pass.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = codec.encoder()
        for batch in batches:
            token_ids = encode_texts(batch["text"])
            round_trip = {"decoded": codec.decode(token_ids)} if decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids, **round_trip}
            )

    schema = "doc_id bigint, token_ids binary" + (", decoded string" if decoded else "")
    encoded_df = map_texts(select_texts(docs_df), encode, schema, BATCH_BYTES)
    return encoded_df.selectExpr(
        "doc_id", "length(token_ids) div 4 AS n_tokens", *encoded_df.columns[1:]
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a `decoded` column; see `BytePairCodec.decode`."""
    return encoded_df.withColumn(
        "decoded", make_batch_udf(codec.decode, "string")("token_ids")
    )


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(_WORD_END_OFFSET + ord(word[-1]))


def _build_byte_decoder() -> dict[int, int]:
    """Map a byte-level vocabulary's code points from 256 up back to their unprintable bytes."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {0x100 + index: byte for index, byte in enumerate(unprintable)}


def _check_supported(config: dict) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    options = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _WORD_PATTERN}
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    ):
        raise ValueError(
            "only lower-casing, byte-level BPE with word ends is supported"
        )
