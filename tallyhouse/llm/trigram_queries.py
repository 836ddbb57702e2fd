"""Derive the trigrams that a text must contain to match a regular expression.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII, so one index supports both case-sensitive and case-insensitive patterns. A query may produce
false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

_MAX_EXACT_STRINGS = 16


class Clause(NamedTuple):
    """An AND (if `needs_all`) or OR over `parts`, each a trigram or a nested clause."""

    needs_all: bool
    parts: frozenset["Clause | str"]


MATCH_ALL = Clause(True, frozenset())

type Query = Clause | str
# Analysis result for a subpattern: the exact set of strings it can match, or a fallback query.
type _Knowledge = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for `pattern`.

    Returns `MATCH_ALL` if no trigram is required or the pattern uses Java-specific syntax.
    """
    if re.search(r"&&|\[[^\]]*\[|\\[0v]", pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))
    except (re.error, ValueError):
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _build_clause(needs_all: bool, queries: Iterable[Query]) -> Query:
    parts = set(queries)
    if MATCH_ALL in parts and not needs_all:
        return MATCH_ALL
    parts.discard(MATCH_ALL)
    return parts.pop() if len(parts) == 1 else Clause(needs_all, frozenset(parts))


def _as_query(known: _Knowledge) -> Query:
    if not isinstance(known, set):
        return known
    clauses = (
        _build_clause(True, (text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )
    return _build_clause(False, clauses)


def _analyze_sequence(nodes: Iterable[tuple]) -> _Knowledge:
    required, exact_set = [], {""}
    for node_info in (_analyze_node(*node) for node in nodes):
        if not isinstance(node_info, set):
            required += [_as_query(exact_set), node_info]
            exact_set = {""}
        elif len(exact_set) * len(node_info) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_set))
            exact_set = node_info
        else:
            exact_set = {
                prefix + suffix for prefix in exact_set for suffix in node_info
            }
    return (
        _build_clause(True, [*required, _as_query(exact_set)])
        if required
        else exact_set
    )


def _analyze_node(opcode: int, argument: object) -> _Knowledge:
    match opcode:
        case syntax.LITERAL:
            return {chr(argument).lower()} if argument < 0x80 else MATCH_ALL
        case syntax.RANGE if argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            codes = range(argument[0], argument[1] + 1)
            return _analyze_alternation(
                [_analyze_node(syntax.LITERAL, code) for code in codes]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if min_count == 0:
                return (
                    _analyze_alternation([{""}, _analyze_sequence(body)])
                    if max_count == 1
                    else MATCH_ALL
                )
            body_info = _analyze_sequence(list(body) * min(min_count, 3))
            return body_info if min_count == max_count <= 3 else _as_query(body_info)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyze_alternation(branches: list[_Knowledge]) -> _Knowledge:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _build_clause(False, map(_as_query, branches))
