from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm.packing import measure_documents, pack, with_piece_texts
from tallyhouse.llm.queries import packed_sequences
from tests.llm.samples import make_documents, apply_random_edits, generate_text
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"


def make_random_items(count):
    rng = Random(8)
    sources = ["hot"] * 4 + [*"abcdefg", None]
    clusters = [*range(40), None]
    return [
        (n, rng.randint(1, 70), rng.choice(sources), rng.choice(clusters))
        for n in range(count)
    ]


def pack_best_fit(items, capacity, per_source):
    bins = []
    for item in sorted(items, key=lambda item: (-item[1], item[0])):
        _, length, source, cluster = item
        candidate_bins = [
            bin_items
            for bin_items in bins
            if sum(other[1] for other in bin_items) + length <= capacity
            and (
                source is None
                or [other[2] for other in bin_items].count(source) < per_source
            )
            and (cluster is None or cluster not in [other[3] for other in bin_items])
        ]
        if candidate_bins:
            max(
                candidate_bins,
                key=lambda bin_items: sum(other[1] for other in bin_items),
            ).append(item)
        else:
            bins.append([item])
    return [
        (bin_id, item[0]) for bin_id, bin_items in enumerate(bins) for item in bin_items
    ]


@pytest.mark.parametrize("per_source", [1, 2])
def test_pack_assigns_each_piece_to_best_fit_compatible_bin(spark, per_source):
    items = make_random_items(400)
    packed_df = pack(
        spark.createDataFrame(items, ITEMS_SCHEMA), 100, per_source
    ).select("bin_id", "doc_id")
    assert_same_rows(packed_df, pack_best_fit(items, 100, per_source))


def test_sharded_packing_places_every_token_once_without_overflow_or_conflict(spark):
    edge_cases = [
        (-1, 250, "a", 1),
        (-2, 200, None, None),
        (-3, 0, "a", 1),
        (None, None, None, None),
    ]
    items = [*make_random_items(3_000), *edge_cases, *[(-4, 60, "b", 2)] * 300]
    pieces = pack(
        spark.createDataFrame(items, ITEMS_SCHEMA), 100, shard_pieces=500
    ).collect()
    bins, token_counts = defaultdict(list), Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        bin_pieces = bins[piece.bin_id]
        assert (
            piece.bin_offset
            == sum(other.n_tokens for other in bin_pieces)
            <= 100 - piece.n_tokens
        )
        for column in ("source", "cluster_id"):
            assert piece[column] is None or piece[column] not in [
                other[column] for other in bin_pieces
            ]
        bin_pieces.append(piece)
        token_counts[piece.doc_id] += piece.n_tokens
    assert +token_counts == sum(
        (Counter({item[0]: item[1] or 0}) for item in items), Counter()
    )
    assert len(pieces) == len(items) + 3
    assert sorted(piece.token_start for piece in pieces if piece.doc_id == -1) == [
        0,
        100,
        200,
    ]
    assert token_counts.total() > 0.8 * 100 * len(bins)


def test_measure_documents_counts_words_and_clusters_duplicates(spark):
    texts = ["One  two", "one\ntwo ", "two one", None, " ", "word " * 300_000]
    docs = make_documents(
        spark, [(n, text, None) for n, text in enumerate(texts)], "source"
    )
    items = sorted(measure_documents(docs).collect())
    assert [item.n_tokens for item in items] == [3, 3, 3, 1, 1, 300_001]
    assert items[0].cluster_id == items[1].cluster_id != items[2].cluster_id
    assert items[3].cluster_id is items[4].cluster_id is None


def test_near_duplicates_from_different_sources_never_share_a_sequence(spark, tmp_path):
    # The texts and their typos are synthetic.
    rng = Random(3)
    text = generate_text(rng, 200)
    texts = [
        *(apply_random_edits(rng, text, 1) for _ in range(4)),
        generate_text(rng, 200),
        None,
    ]
    docs = pa.table(
        {"doc_id": [1, 2, None, 3, 3, 4], "text": texts, "source": [*"abcdef"]}
    )
    packed_df = packed_sequences(spark, write_tables(tmp_path, {"documents": docs}))
    *duplicates, unrelated, empty = sorted(
        packed_df.collect(), key=lambda piece: piece.source
    )
    assert len({piece.bin_id for piece in duplicates}) == len(duplicates) == 4
    assert len({piece.cluster_id for piece in duplicates}) == 1
    assert (
        unrelated.cluster_id not in (None, duplicates[0].cluster_id)
        and empty.cluster_id is None
    )


def test_piece_texts_match_token_ranges(spark):
    rows = [(1, " a  b\nc d e f ", "s"), (2, "g h", "s"), (3, None, "s")]
    docs = make_documents(spark, rows, "source")
    pieces = with_piece_texts(
        pack(measure_documents(docs), capacity=3), docs, capacity=3
    )
    assert_same_rows(
        pieces.select("doc_id", "n_tokens", "text"),
        [(1, 3, "a  b\nc"), (1, 3, "d e f"), (1, 1, ""), (2, 3, "g h"), (3, 1, "")],
    )
