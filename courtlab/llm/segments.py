"""Maximal-scoring segments of a sequence and their statistical significance."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Segment(NamedTuple):
    """The item range [``start``, ``stop``), with the cumulative score before and after it."""

    start: int
    stop: int
    before: int
    after: int


def find_maximal_segments(positive_items: Iterable[Segment]) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``positive_items`` holds one single-item segment per positive score, in sequence order.
    """
    segments, predecessors = [], []
    for start, stop, before, after in positive_items:
        i = len(segments) - 1
        while True:
            # Each segment points to the last one that starts at a lower cumulative score, which
            # keeps the search linear.
            while i >= 0 and segments[i].before >= before:
                i = predecessors[i]
            if i < 0 or segments[i].after >= after:
                break
            start = segments[i].start
            before = segments[i].before
            merge_from = i
            i = predecessors[i]
            del segments[merge_from:], predecessors[merge_from:]
        segments.append(Segment(start, stop, before, after))
        predecessors.append(i)
    return segments


@dataclass(frozen=True)
class ExtremeValues:
    """An extreme-value null model for segment scores.

    A random sequence of n items is expected to contain ``rate * n * exp(-decay * s)`` segments
    scoring at least s, so the maximum follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_items: int, n_peaks: int, excess: float, floor: float
    ) -> "ExtremeValues":
        """Fit from the number of background segments above ``floor`` and their total ``excess``.

        Adds a pseudocount of one peak with decay 1, the theoretical value for exact log-odds.
        """
        decay = (n_peaks + 1) / (excess + 1)
        return cls((n_peaks + 1) / (n_items + 1) * math.exp(decay * floor), decay)

    def log_expected(self, scores: Sequence[float], n_items: int) -> float:
        """Return the log E-value for this many segments with at least this total score.

        For several segments this is the tail of the sum statistic (Karlin and Altschul, 1993).
        """
        n = len(scores)
        total = self.decay * sum(scores) - n * math.log(self.rate * n_items)
        return (
            (n - 1) * math.log(max(total, 1))
            - total
            - math.lgamma(n + 1)
            - math.lgamma(n)
        )

    def p_value(self, scores: Sequence[float], n_items: int) -> float:
        """Return the p-value of the segment scores under the null model."""
        return -math.expm1(-math.exp(min(self.log_expected(scores, n_items), 50)))
