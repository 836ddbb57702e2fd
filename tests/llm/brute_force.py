"""Brute-force reference implementations of the operators, using in-memory rows."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def find_clusters(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to (smallest ID in its connected component, node degree)."""
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    degrees = Counter(node for edge in edges for node in edge)
    return {node: (find_root(node), degrees[node]) for node in ids}


def jaccard_classes(
    texts: dict[int, str | None], width: int, percent: int
) -> dict[int, tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = split_words(text)
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingles[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (left, right)
        for (left, right), overlap in overlaps.items()
        if 100 * overlap
        >= percent * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]
    return {
        doc_id: (len(shingles[doc_id]), *result)
        for doc_id, result in find_clusters(list(shingles), edges).items()
    }


def remove_repeated_spans(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed byte spans and the remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment_pattern = (
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def cluster_by_cosine(
    rows: list[tuple], min_cosine: float
) -> dict[int, tuple[int, int]]:
    groups, edges = defaultdict(dict), []
    for vec_id, vector, label in rows:
        if label is not None and is_finite(vector) and any(vector):
            groups[label, len(vector)][vec_id] = np.array(vector) / np.linalg.norm(
                vector
            )
    for unit_vectors in groups.values():
        ids, matrix = list(unit_vectors), np.array(list(unit_vectors.values()))
        pairs = np.argwhere(np.triu(matrix @ matrix.T >= min_cosine, 1))
        edges += [(ids[i], ids[j]) for i, j in pairs]
    return find_clusters([row[0] for row in rows], edges)


def top_matches(
    rows: list[tuple], k: int, every: int
) -> list[tuple[int, int, int, int]]:
    vectors = {
        row[0]: [math.floor(64 * x) for x in row[1]]
        for row in rows
        if is_finite(row[1])
    }
    matches = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % every == 0):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), candidate_id)
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        matches += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in top_k
        ]
    return matches


def unigram_scores(
    rows: list[tuple[bool, str | None]],
) -> list[tuple[int, int, int, float]]:
    """Score each (held_out, text) row with a smoothed unigram model.

    Return (token count, in-vocabulary count, training token count, log10 probability) per row.
    """
    tokenized = [[*split_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for (held_out, _), tokens in zip(rows, tokenized)
        if not held_out
        for token in tokens
    )
    n_train_tokens = counts.total()
    smoothed_total = n_train_tokens + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            n_train_tokens,
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for tokens in tokenized
    ]
