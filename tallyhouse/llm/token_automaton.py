"""A DFA that accepts exactly the canonical byte-pair encoding (BPE) tokenizations.

Follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). The
construction starts from a single state with a self-loop for every character. Applying a merge
(u, v) adds an arc uv to every state that has an arc u, and redirects the u arcs to a new copy of
their target that excludes the arc v. Arcs with the same label always share a target, so the
transition table only stores one target per token and the excluded labels per state.

A state that excludes v also excludes all later tokens that start with v. Token IDs are assigned so
that these form a contiguous range, and each table row is a short sorted list of range boundaries.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

START_STATE = 0
NO_ARC = -1


class TokenAutomaton:
    """BPE tokenization DFA over arbitrary string tokens.

    Each merge must combine two existing tokens into a new one. `arcs` maps each label to its token
    ID and target state, and `rows` maps each state to its excluded token ID ranges.
    """

    def __init__(
        self, alphabet: Iterable[str], merges: Sequence[tuple[str, str]]
    ) -> None:
        targets = dict.fromkeys(alphabet, START_STATE)
        _check_merge_order(set(targets), merges)
        token_ids, range_ends = _assign_token_ids(list(targets), merges)
        rows = {START_STATE: array("i")}
        ref_counts = defaultdict(int, {START_STATE: len(targets) + 1})
        for new_state, (left, right) in enumerate(merges, start=1):
            state = targets.get(left)
            if (
                state is None
                or right not in targets
                or _is_excluded(rows[state], token_ids[right])
            ):
                continue
            targets[left + right], targets[left] = targets[right], new_state
            rows[new_state] = _exclude_range(
                rows[state], token_ids[right], range_ends[new_state - 1]
            )
            ref_counts[targets[left + right]] += 1
            ref_counts[new_state] += 1
            ref_counts[state] -= 1
            if not ref_counts[state]:
                del rows[state]
        self.rows = rows
        self.arcs = {
            token: (token_ids[token], target) for token, target in targets.items()
        }
        self._longest = defaultdict(int)
        for token in targets:
            self._longest[token[:3]] = max(self._longest[token[:3]], len(token))

    def accepts(self, tokens: Iterable[str]) -> bool:
        state = START_STATE
        for token in tokens:
            if token not in self.arcs or _is_excluded(
                self.rows[state], self.arcs[token][0]
            ):
                return False
            state = self.arcs[token][1]
        return True

    def path(self, word: str) -> list[str]:
        """Return the tokens on the unique path for `word`, trying longer matches first."""
        arcs = self.arcs
        rows = self.rows
        longest = self._longest
        length = len(word)
        labels, states = [], [START_STATE]
        position = 0
        end = min(length, longest.get(word[:3], 2))
        while position < length:
            if end > position:
                label = word[position:end]
                arc = arcs.get(label)
                if arc is None or bisect_right(rows[states[-1]], arc[0]) & 1:
                    end -= 1
                    continue
                labels.append(label)
                states.append(arc[1])
                position = end
                end = min(length, end + longest.get(word[end : end + 3], 2))
            elif labels:
                # Backtrack. Each prefix has a unique tokenization, so no dead end is revisited.
                states.pop()
                position, end = position - len(labels.pop()), position - 1
            else:
                raise ValueError(f"the vocabulary lacks a letter of {word[:50]!r}")
        return labels


class TransitionTables:
    """Array-backed DFA for vectorized tokenization of short words. Arc IDs index into `labels`."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        self.labels = list(automaton.arcs)
        self._columns, self._targets = np.array(list(automaton.arcs.values())).T.copy()
        self._lengths = np.array([len(label) for label in self.labels])
        rows = sorted(automaton.rows.items())
        self._edges = np.concatenate(
            [state << 32 | np.array(row, np.int64) for state, row in rows]
        )
        # Build a trie of the labels in which each node stores its longest prefix match.
        arc_ids = {label: arc for arc, label in enumerate(self.labels)}
        prefixes = {
            label[:end] for label in self.labels for end in range(1, len(label) + 1)
        }
        nodes = {"": 0}
        edge_keys = [-1]
        longest = [NO_ARC]
        for prefix in sorted(sorted(prefixes), key=len):
            parent, nodes[prefix] = nodes[prefix[:-1]], len(nodes)
            edge_keys.append(parent << 32 | ord(prefix[-1]))
            longest.append(arc_ids.get(prefix, longest[parent]))
        self._steps = np.array(edge_keys)
        self._longest = np.array(longest)
        self._shorter = self._longest[[nodes[label[:-1]] for label in self.labels]]

    def paths(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize non-empty words given as code points and offsets.

        Returns the ID of the arc that ends at each character, or `NO_ARC` if none does.
        """
        path_arcs = np.full(len(chars), NO_ARC)
        start = offsets[:-1]
        end = offsets[1:]
        position = offsets[:-1].copy()
        arc = self._first_arcs(chars, position, end)
        while len(position):
            while len(backtrack := np.flatnonzero(arc == NO_ARC)):
                if (position[backtrack] == start[backtrack]).any():
                    raise ValueError("the vocabulary lacks a letter of a word")
                prev_arcs = path_arcs[position[backtrack] - 1]
                path_arcs[position[backtrack] - 1] = NO_ARC
                position[backtrack] -= self._lengths[prev_arcs]
                arc[backtrack] = self._shorter[prev_arcs]
            state = np.where(
                position == start, START_STATE, self._targets[path_arcs[position - 1]]
            )
            keys = state << 32 | self._columns[arc]
            accepted = np.flatnonzero(
                np.searchsorted(self._edges, keys, "right") % 2 == 0
            )
            position[accepted] += self._lengths[arc[accepted]]
            path_arcs[position[accepted] - 1] = arc[accepted]
            arc = self._shorter[arc]
            arc[accepted] = self._first_arcs(chars, position[accepted], end[accepted])
            active = np.flatnonzero(position < end)
            start = start[active]
            end = end[active]
            position = position[active]
            arc = arc[active]
        return path_arcs

    def _first_arcs(
        self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the first arc to try for each span: its longest prefix match."""
        nodes = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        depth = 0
        while len(active := active[starts[active] + depth < ends[active]]):
            edge_keys = nodes[active] << 32 | chars[starts[active] + depth]
            children = np.searchsorted(self._steps, edge_keys)
            exists = self._steps.take(children, mode="clip") == edge_keys
            active, depth = active[exists], depth + 1
            nodes[active] = children[exists]
        return self._longest[nodes]


def _check_merge_order(vocabulary: set[str], merges: Sequence[tuple[str, str]]) -> None:
    for left, right in merges:
        if (
            left not in vocabulary
            or right not in vocabulary
            or left + right in vocabulary
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} is out of order or repeated"
            )
        vocabulary.add(left + right)


def _assign_token_ids(
    alphabet: list[str], merges: Sequence[tuple[str, str]]
) -> tuple[dict[str, int], list[int]]:
    """Assign IDs in preorder: each token, then its right extensions, latest merge first.

    Also returns, for each merge, the end of the ID range that covers its right token and that
    token's later extensions.
    """
    subtree_sizes = defaultdict(lambda: 1)
    parent_offsets, range_sizes = {}, []
    for left, right in reversed(merges):
        parent_offsets[left + right] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[left + right]
        range_sizes.append(subtree_sizes[right])
    token_ids, next_id = {}, 0
    for char in alphabet:
        token_ids[char] = next_id
        next_id += subtree_sizes[char]
    for left, right in merges:
        token_ids[left + right] = token_ids[left] + parent_offsets[left + right]
    sizes = zip(merges, reversed(range_sizes), strict=True)
    return token_ids, [token_ids[right] + size for (_, right), size in sizes]


def _is_excluded(row: array, token_id: int) -> bool:
    return bisect_right(row, token_id) % 2 == 1


def _exclude_range(row: array, start: int, end: int) -> array:
    lo = bisect_left(row, start)
    hi = bisect_right(row, end)
    boundaries = [start] * (lo % 2 == 0) + [end] * (hi % 2 == 0)
    return row[:lo] + array("i", boundaries) + row[hi:]
