"""Convert a regular expression to a Boolean query over the trigrams required for a match (Cox, 2012).

Trigrams are three UTF-8 bytes with ASCII letters lowercased. A query never excludes a matching text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from re import _parser as syntax
from typing import NamedTuple

_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
_MAX_UNROLLED_REPEATS = 3


class Query(NamedTuple):
    """An AND of ``parts`` if ``every`` is true, otherwise an OR. Each part is a subquery or a trigram."""

    every: bool
    parts: tuple[Query | bytes, ...]

    def trigrams(self) -> Iterator[bytes]:
        for part in self.parts:
            yield from [part] if isinstance(part, bytes) else part.trigrams()


MATCH_ALL = Query(True, ())


def required_trigrams(pattern: str) -> Query:
    """Return the query that a text must satisfy to contain a match for ``pattern``, compiled with ``re.ASCII``."""
    return _as_query(_sequence(syntax.parse(pattern, re.ASCII)))


# Analysis result for a subpattern: all the strings it can match, or a query if they are not enumerated.
_StringsOrQuery = set[bytes] | Query


def _all_of(queries: Iterable[Query]) -> Query:
    parts = (
        part for query in queries for part in (query.parts if query.every else [query])
    )
    return Query(True, tuple(dict.fromkeys(parts)))


def _any_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts[0] if len(parts) == 1 else Query(False, parts)


def _as_query(known: _StringsOrQuery) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, tuple(string[i : i + 3] for i in range(len(string) - 2)))
        for string in sorted(known)
    )


def _sequence(nodes: Iterable[tuple]) -> _StringsOrQuery:
    return _joined(_analyze_regex_node(*node) for node in nodes)


def _joined(parts: Iterable[_StringsOrQuery]) -> _StringsOrQuery:
    """Concatenate adjacent string sets as a Cartesian product, falling back to a query if it grows too large."""
    strings, clauses = {b""}, []
    for part in parts:
        if isinstance(part, Query):
            clauses += [_as_query(strings), part]
            strings = {b""}
            continue
        if len(strings) * len(part) > _MAX_STRINGS:
            clauses.append(_as_query(strings))
            suffixes = {string[-2:] for string in strings}
            strings = suffixes if len(suffixes) * len(part) <= _MAX_STRINGS else {b""}
        strings = {left + right for left in strings for right in part}
    return _all_of([*clauses, _as_query(strings)]) if clauses else strings


def _merge_alternatives(alternatives: list[_StringsOrQuery]) -> _StringsOrQuery:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _analyze_regex_node(opcode: object, value) -> _StringsOrQuery:
    match opcode:
        case syntax.LITERAL:
            return {chr(value).encode(errors="surrogatepass").lower()}
        case syntax.RANGE if value[1] - value[0] < _MAX_CHAR_CLASS_SIZE:
            return _merge_alternatives(
                [
                    _analyze_regex_node(syntax.LITERAL, code)
                    for code in range(value[0], value[1] + 1)
                ]
            )
        case syntax.IN:
            return _merge_alternatives(
                [_analyze_regex_node(*member) for member in value]
            )
        case syntax.BRANCH:
            return _merge_alternatives([_sequence(branch) for branch in value[1]])
        case syntax.SUBPATTERN if not value[1] & re.UNICODE:
            return _sequence(value[3])
        case syntax.ATOMIC_GROUP:
            return _sequence(value)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats = value[0]
            max_repeats = value[1]
            body = _sequence(value[2])
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{b""}, body])
            unrolled = [body] * min(min_repeats, _MAX_UNROLLED_REPEATS)
            return _joined(
                unrolled if max_repeats == len(unrolled) else [*unrolled, MATCH_ALL]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
    return MATCH_ALL
