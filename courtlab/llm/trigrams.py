"""Trigram inverted index, and translation of regexes into Boolean trigram queries (Cox, 2012).

Trigrams are three UTF-8 bytes with A-Z lowercased, so one index serves both case-sensitive and
case-insensitive rules.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

# A subpattern that expands to more literals than this is treated as matching anything.
_MAX_EXPANSIONS = 32


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR of ``terms``. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        """Return every trigram referenced by the query."""
        nested = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*nested)


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    return _query_for_sequence(syntax.parse(pattern, re.ASCII))


def _all_of(terms: Iterable) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _query_for_literals(literals: set[bytes]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _concat_expansions(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    if (
        heads is not None
        and tails is not None
        and len(heads) * len(tails) <= _MAX_EXPANSIONS
    ):
        return {head + tail for head in heads for tail in tails}


def _spellings(parts: Iterable[tuple]) -> set[bytes] | None:
    """Return all literals a sequence of pattern parts can match, or None if there are too many."""
    return reduce(
        _concat_expansions, (_expand_literals(*part) for part in parts), {b""}
    )


def _expand_literals(opcode, argument) -> set[bytes] | None:
    match opcode, argument:
        case syntax.LITERAL, code:
            return {chr(code).encode(errors="replace").lower()}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
        case syntax.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
            return _spellings(body)
        case syntax.RANGE, (low, high) if high - low < _MAX_EXPANSIONS:
            alternatives = [[(syntax.LITERAL, code)] for code in range(low, high + 1)]
        case syntax.IN, members:
            alternatives = [[member] for member in members]
        case syntax.BRANCH, (_, branches):
            alternatives = branches
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, body) if (
            max_count <= 3
        ):
            alternatives = [
                list(body) * count for count in range(min_count, max_count + 1)
            ]
        case _:
            return None
    expansions = [_spellings(alternative) for alternative in alternatives]
    return None if None in expansions else set().union(*expansions)


def _query_for_sequence(parts: Iterable[tuple]) -> Query:
    """Build a query requiring the trigrams of each literal run and of each remaining subpattern."""
    clauses, literal_run = [], {b""}
    for part in parts:
        literals = _spellings([part])
        if extended_run := _concat_expansions(literal_run, literals):
            literal_run = extended_run
            continue
        clauses.append(_query_for_literals(literal_run))
        literal_run = literals or {b""}
        match part:
            case syntax.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
                clauses.append(_query_for_sequence(body))
            case syntax.BRANCH, (_, branches):
                clauses.append(_any_of(map(_query_for_sequence, branches)))
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (
                min_count,
                _,
                body,
            ) if min_count:
                clauses.append(_query_for_sequence(body))
    return _all_of([*clauses, _query_for_literals(literal_run)])


class IndexSegment:
    """An inverted index mapping each of the given ``trigrams`` to the texts that contain it."""

    def __init__(self, texts: list[str], trigrams: Collection[bytes]):
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded).lower()
        trigram_codes = {
            trigram: int.from_bytes(trigram, "little") for trigram in trigrams
        }
        is_indexed_prefix = np.zeros(2**16, bool)
        is_indexed_prefix[[code & 0xFFFF for code in trigram_codes.values()]] = True
        padded = data + bytes(4)
        bigrams, fourgrams = (
            np.ndarray(len(data), dtype, padded, strides=1) for dtype in ("<u2", "<u4")
        )
        positions = np.flatnonzero(is_indexed_prefix[bigrams])
        positions = positions[
            np.isin(fourgrams[positions] & 0xFFFFFF, list(trigram_codes.values()))
        ]
        codes = fourgrams[positions].astype(np.int64) & 0xFFFFFF
        text_ends = np.cumsum([len(text) for text in encoded])
        text_indices = np.searchsorted(text_ends, positions, side="right")
        entries = np.unique(
            (codes << 32 | text_indices)[positions + 3 <= text_ends[text_indices]]
        )

        self._everything = np.arange(len(texts))
        self._postings = {}
        for trigram, code in trigram_codes.items():
            start, stop = np.searchsorted(entries, [code << 32, (code + 1) << 32])
            self._postings[trigram] = entries[start:stop] & 0xFFFFFFFF

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the sorted indices of the texts that satisfy the query."""
        if isinstance(query, bytes):
            return self._postings[query]
        if not query.needs_all:
            return np.unique(
                np.concatenate([self.candidates(term) for term in query.terms])
            )
        matches = self._everything
        for term in query.terms:
            if len(matches):
                matches = np.intersect1d(
                    matches, self.candidates(term), assume_unique=True
                )
        return matches
