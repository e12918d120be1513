"""BPE merging from a priority queue of candidates, with deterministic hash-based dropout.

The queue holds every adjacent pair of symbols that forms a piece. The highest-scoring candidate is
popped first, the leftmost on ties. If its keyed hash falls below the dropout rate it is discarded;
otherwise the pair is merged, and the new symbol's pairs with both neighbours are enqueued.

No merge can cross two characters that are never adjacent in a piece. These boundaries split a text
into segments, mostly words, whose queues are independent and can be vectorised in NumPy.
"""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

UNKNOWN, MERGED_AWAY = -1, -2

_POSITION_BITS = 32
_NO_CANDIDATE = 1 << 62
_UINT64_MASK = 2**64 - 1
# Rescanning a segment for its best candidate is quadratic, so longer segments use a heap.
_LONGEST_SCANNED = 512


def _splitmix64(key, piece_id):
    """Hash a key and piece id to a uniform 64-bit value. Accepts integers or unsigned arrays."""
    value = (key + piece_id * 0xD1B54A32D192ED03) & _UINT64_MASK
    value = ((value ^ value >> 30) * 0xBF58476D1CE4E5B9) & _UINT64_MASK
    return ((value ^ value >> 27) * 0x94D049BB133111EB) & _UINT64_MASK


def _hash_pair(left, right):
    return left * 0x9E3779B1 + right


class MergeTable:
    """Lookup table from a pair of pieces to its merge priority and merged piece."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        ranks = {
            score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1])
        }
        table = {
            _hash_pair(ids[left], ids[right]): (_NO_CANDIDATE, UNKNOWN)
            for piece in ids
            for left, right in pairwise(piece)
            if left in ids and right in ids
        }
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    pair = _hash_pair(ids[piece[:split]], ids[piece[split:]])
                    table[pair] = (ranks[scores[piece]] << _POSITION_BITS, piece_id)
        self._pairs = pd.Index(list(table), dtype=np.int64)
        # A missing pair is looked up as index -1, which selects the trailing sentinel entry.
        self._urgency, self._piece = np.array(
            [*table.values(), (_NO_CANDIDATE, UNKNOWN)]
        ).T.copy()

    def can_join(self, left: int, right: int) -> bool:
        """Return False if the two characters are never adjacent in a piece."""
        return _hash_pair(left, right) in self._pairs

    def apply(
        self,
        symbols: np.ndarray,
        keys: np.ndarray,
        text_starts: np.ndarray,
        dropout: float,
    ) -> None:
        """Merge ``symbols`` in place, storing each piece at the position of its first character."""
        threshold = int(dropout * 2**64)
        entries = self._pairs.get_indexer(_hash_pair(symbols[:-1], symbols[1:]))
        entries[text_starts[(text_starts > 0) & (text_starts < len(symbols))] - 1] = -1
        is_inner = np.concatenate(([False], entries >= 0, [False]))
        boundaries = np.flatnonzero(~is_inner)
        segments = np.column_stack((boundaries[:-1], boundaries[1:]))
        lengths = np.diff(boundaries)
        for start, stop in segments[lengths > _LONGEST_SCANNED]:
            span = slice(start, stop)
            symbols[span] = self._merge_one(
                symbols[span].tolist(), keys[span].tolist(), threshold
            )

        positions = np.arange(len(symbols) + 1)
        entries = np.append(entries, [-1, -1])
        queue = self._urgency[entries] | positions
        merge_ids = self._piece[entries]
        next_pos, prev_pos = positions + 1, positions - 1
        # Reverse the segments so that reduceat does no work on the gaps between them.
        segments = segments[(lengths > 1) & (lengths <= _LONGEST_SCANNED)][::-1]
        while len(segments):
            best = np.minimum.reduceat(queue, segments.ravel())[::2]
            active = np.flatnonzero(best < _NO_CANDIDATE)
            segments = segments.take(active, axis=0)
            left = best[active] & (2**_POSITION_BITS - 1)
            queue[left] = _NO_CANDIDATE
            left = left[
                _splitmix64(keys[left], merge_ids[left].view(np.uint64)) >= threshold
            ]
            right = next_pos[left]
            after = next_pos[right]
            symbols[left], symbols[right], queue[right] = (
                merge_ids[left],
                MERGED_AWAY,
                _NO_CANDIDATE,
            )
            next_pos[left], prev_pos[after] = after, left
            changed = np.concatenate(
                (prev_pos[left[is_inner[left]]], left[is_inner[after]])
            )
            entries = self._pairs.get_indexer(
                _hash_pair(symbols[changed], symbols[next_pos[changed]])
            )
            queue[changed] = self._urgency[entries] | changed
            merge_ids[changed] = self._piece[entries]

    def _merge_one(
        self, symbols: list[int], keys: list[int], threshold: int
    ) -> list[int]:
        """Merge a single long segment using a heap."""
        end = len(symbols)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap = []

        def pair_at(left: int) -> int | None:
            if left >= 0 and next_pos[left] < end:
                return _hash_pair(symbols[left], symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if (pair := pair_at(left)) in self._pairs:
                entry = self._pairs.get_loc(pair)
                if (piece_id := int(self._piece[entry])) != UNKNOWN:
                    heapq.heappush(
                        heap, (int(self._urgency[entry]), left, pair, piece_id)
                    )

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, pair, piece_id = heapq.heappop(heap)
            if pair_at(left) == pair and _splitmix64(keys[left], piece_id) >= threshold:
                right = next_pos[left]
                symbols[left], symbols[right] = piece_id, MERGED_AWAY
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols
