"""Convert a regular expression to a Boolean query over the trigrams every match must contain.

Each subexpression is represented by either a small set of exact strings or a trigram query.
Adjacent string sets are expanded to their Cartesian product while it stays small. Strings are
lowercase ASCII, like the index. Anything else is treated as a wildcard, which can only add false
positives.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_KNOWN_STRINGS = 12


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of terms, where each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["TrigramQuery | str", ...] = ()

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


ANY_TEXT = TrigramQuery(needs_all=True)

_Part = set[str] | TrigramQuery


def _combine(needs_all: bool, terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    flat = []
    for term in terms:
        has_same_operator = (
            isinstance(term, TrigramQuery) and term.needs_all == needs_all
        )
        flat.extend(term.terms if has_same_operator else [term])
    return (
        ANY_TEXT
        if ANY_TEXT in flat
        else TrigramQuery(needs_all, tuple(dict.fromkeys(flat)))
    )


def _as_query(part: _Part) -> TrigramQuery:
    if isinstance(part, TrigramQuery):
        return part
    subqueries = (
        _combine(True, (s[i : i + 3] for i in range(len(s) - 2))) for s in sorted(part)
    )
    return _combine(False, subqueries)


def _character_class(members: list) -> _Part:
    code_points: set[int] = set()
    for op, value in members:
        if op not in (syntax.LITERAL, syntax.RANGE):
            return ANY_TEXT
        code_points.update(
            [value] if op is syntax.LITERAL else range(value[0], value[1] + 1)
        )
    chars = {chr(code_point).lower() for code_point in code_points}
    return (
        chars
        if max(code_points) < 128 and len(chars) <= MAX_KNOWN_STRINGS
        else ANY_TEXT
    )


def _alternation(parts: list[_Part]) -> _Part:
    if (
        all(isinstance(part, set) for part in parts)
        and sum(map(len, parts)) <= MAX_KNOWN_STRINGS
    ):
        return set().union(*parts)
    return _combine(False, map(_as_query, parts))


def _concatenation(parts: Iterable[_Part]) -> _Part:
    conjuncts, strings = [], {""}
    for part in parts:
        if isinstance(part, TrigramQuery):
            conjuncts, strings = [*conjuncts, strings, part], {""}
        elif len(strings) * len(part) > MAX_KNOWN_STRINGS:
            conjuncts, strings = [*conjuncts, strings], part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return (
        _combine(True, map(_as_query, [*conjuncts, strings])) if conjuncts else strings
    )


def _repetition(min_repeats: int, max_repeats: int, body: _Part) -> _Part:
    if (min_repeats, max_repeats) == (0, 1):
        return _alternation([{""}, body])
    required = [body] * min(min_repeats, 3)
    return _concatenation(
        required if max_repeats == len(required) else [*required, ANY_TEXT]
    )


def _node_to_query(op, value) -> _Part:
    match op:
        case syntax.LITERAL:
            return _character_class([(op, value)])
        case syntax.IN:
            return _character_class(value)
        case syntax.BRANCH:
            return _alternation([_sequence_to_query(branch) for branch in value[1]])
        case syntax.SUBPATTERN:
            return _sequence_to_query(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _repetition(value[0], value[1], _sequence_to_query(value[2]))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return ANY_TEXT


def _sequence_to_query(nodes) -> _Part:
    return _concatenation(_node_to_query(op, value) for op, value in nodes)


def extract_required_trigrams(pattern: str) -> TrigramQuery:
    """Return a query every matching text satisfies, or ``ANY_TEXT`` if no trigram is required."""
    return _as_query(_sequence_to_query(syntax.parse(pattern)))


def can_match_empty(pattern: str) -> bool:
    """Return whether the pattern can produce a zero-length match."""
    return syntax.parse(pattern).getwidth()[0] == 0
