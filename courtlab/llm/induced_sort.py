"""External-memory suffix array construction by induced sorting, with longest common prefixes (LCP).

Implements SA-IS (Nong, Zhang and Chan, 2009) with priority queues, as in Bingmann, Fischer and
Osipov (2013). A suffix is *L-type* if it sorts after the suffix to its right, otherwise *S-type*.
An S-type suffix with no S-type suffix directly to its left is *LMS* (leftmost S-type), and the
suffixes from one LMS suffix leftwards to the next form a *chain*. Given the sorted LMS suffixes, an
ascending scan induces the order of the L-type suffixes, and a descending scan that of the S-type
suffixes. The same two scans over unsorted LMS suffixes sort the LMS substrings. Naming these by
rank gives a reduced text of at most half the length, which is sorted recursively for the LMS order.

A symbol is encoded as the suffix array slot of its bucket head (L-type) or as the complement of its
bucket tail (S-type). That slot is the queue key of a (key, position, chain, shared) tuple, and a
scan holds only one page of slots in memory. ``shared`` is a lower bound on the LCP with the
previous tuple. It is propagated through the scans and up the recursion, so only the last few
symbols of a match are ever compared.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from courtlab.llm.spilling import Scratch, SpilledArray, SpilledQueue, stable_argsort

# Number of times LCP bounds are propagated along a chain within one page.
_CARRY_STEPS = 3
# Recursion stops at a text of this many pages, which can be sorted in the memory used by one scan.
_PAGES_IN_MEMORY = 4


def sort_suffixes(
    scratch: Scratch, text: SpilledArray, alphabet_size: int, max_lcp: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pages of (position, previous suffix's position, LCP) in descending suffix order.

    Symbols must be less than ``alphabet_size``. LCP values are exact up to ``max_lcp``.
    """
    if not len(text):
        return
    counts = sum(np.bincount(page, minlength=alphabet_size) for page in text.pages())
    tails = (np.cumsum(counts) - 1).astype(np.int32)
    heads = (tails - counts + 1).astype(np.int32)
    buckets = ((heads[page], tails[page]) for page in text.pages(backwards=True))
    comparator = _AdjacentSuffixComparator(text, scratch.page_size)
    for positions, min_lcp in _RecursionLevel(scratch, buckets, max_lcp).suffixes():
        yield positions, *comparator.compare(positions, min_lcp, max_lcp)


class _AdjacentSuffixComparator:
    """Computes the LCP of each suffix in a stream with its predecessor."""

    def __init__(self, text: SpilledArray, page_size: int):
        self._text = text
        self._page_size = page_size
        self._last = len(text)

    def compare(
        self, positions: np.ndarray, min_lcp, max_lcp
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return predecessor positions and LCPs, assuming the first ``min_lcp`` symbols match."""
        extended = np.append(np.int32(self._last), positions)
        previous, self._last = extended[:-1], extended[-1]
        upper_bound = np.minimum(
            max_lcp, len(self._text) - np.maximum(positions, previous)
        )
        lcp = np.minimum(min_lcp, upper_bound)
        active = np.flatnonzero(lcp < upper_bound)
        symbols, prev_symbols = (
            self._text.take((pos + lcp)[active]) for pos in (positions, previous)
        )
        active, width = active[symbols == prev_symbols], 4
        while len(active):
            symbols, prev_symbols = (
                self._text.take_runs(pos[active] + lcp[active], width)
                for pos in (positions, previous)
            )
            mismatch = symbols != prev_symbols
            n_matched = mismatch.argmax(axis=1)
            n_matched[(n_matched == 0) & ~mismatch[:, 0]] = width
            new_lcp = np.minimum(lcp[active] + n_matched, upper_bound[active])
            lcp[active] = new_lcp
            active = active[(n_matched == width) & (new_lcp < upper_bound[active])]
            width = min(4 * width, 4 * self._page_size // max(len(active), 1))
        return previous, lcp


class _Page:
    """A range of suffix array slots starting at ``first``. An empty slot has position -1."""

    def __init__(self, first: int, size: int):
        self.first, self.size = first, size
        self.position = np.full(size, -1, np.int32)
        self.chain = np.zeros(size, np.int32)
        self.shared = np.zeros(size, np.int32)
        self.free = np.arange(size)

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's bucket offset, or 0 if the bucket began on an earlier page."""
        return np.maximum(keys - self.first, 0, dtype=np.intp)

    def claim(self, buckets: np.ndarray) -> np.ndarray:
        """Allocate the next free slot per entry of sorted ``buckets``, possibly past the page."""
        slots = (
            self.free[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
        )
        self.free[buckets] = slots + 1
        return slots

    def fill(self, slots: np.ndarray, position, chain, lcp) -> None:
        """Write tuples to the given slots."""
        self.position[slots], self.chain[slots], self.shared[slots] = (
            position,
            chain,
            lcp,
        )

    def shared_between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP bound (range minimum) per pair of slots. ``right`` must be ascending."""
        zero_counts = np.cumsum(self.shared == 0, dtype=np.int32)
        # Reverse the ranges so that reduceat does no work on the gaps between them.
        nonzero = np.flatnonzero(zero_counts[left] == zero_counts[right])[::-1]
        bounds = np.column_stack((left[nonzero], right[nonzero])).ravel() + 1
        lcp = np.zeros(len(right), np.int32)
        lcp[nonzero] = np.minimum.reduceat(np.append(self.shared, np.int32(0)), bounds)[
            ::2
        ]
        return lcp


class _RecursionLevel:
    """One SA-IS recursion level, built from its symbols' bucket bounds in reverse text order."""

    def __init__(self, scratch: Scratch, buckets: Iterable[tuple], max_lcp: int):
        self._scratch, self._limit = scratch, max_lcp
        self._text = SpilledArray(
            scratch, _classify_suffix_types(buckets), backwards=True
        )
        # Chain j covers the positions from starts[j] up to its LMS suffix at starts[j + 1].
        self._starts = SpilledArray(scratch, _iter_chain_starts(self._text))
        self._n_seeds = len(self._starts) - 2
        self._n_pages = -(-len(self._text) // scratch.page_size)
        self._size = -(-len(self._text) // self._n_pages)
        self._n_places = self._n_pages * self._size

    def suffixes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pages of (position, LCP lower bound with the predecessor) in descending order."""
        lms_queue = self._queue()
        comparator = _AdjacentSuffixComparator(self._text, self._scratch.page_size)
        for chain, reduced_lcp in self._ordered_seeds():
            position = self._starts.take(chain + 1)
            min_lcp = self._starts.take(chain + 1 + reduced_lcp) - position
            _, lcp = comparator.compare(position, min_lcp, self._limit)
            lms_queue.push(
                self._falling_key(self._text.take(position)), position, chain, lcp
            )
        for page in self._induce(lms_queue, carries=True):
            yield page.position[page.position >= 0], page.shared[page.position >= 0]
        self._text.release()
        self._starts.release()

    def _ordered_seeds(self) -> Iterator[tuple]:
        """Yield chain ids in descending LMS order, with LCP bounds counted in LMS substrings."""
        lms_names = SpilledArray(self._scratch, self._named_substrings())
        by_chain = SpilledQueue(self._scratch, self._size)
        n_names = 0
        rank, head, last_tail = 0, 0, -1
        for chain, tail in (page.T for page in lms_names.pages(backwards=True)):
            is_new = np.diff(tail, prepend=last_tail) != 0
            heads = np.maximum.accumulate(
                np.where(is_new, rank + np.arange(len(tail)), head)
            )
            by_chain.push(self._n_seeds - 1 - chain, heads, tail)
            rank = rank + len(tail)
            head = heads[-1]
            last_tail = tail[-1]
            n_names += np.count_nonzero(is_new)

        reduced = _iter_in_key_order(by_chain, self._n_seeds, self._size)
        if n_names < self._n_seeds:
            lms_names.release()
            if self._n_seeds > _PAGES_IN_MEMORY * self._scratch.page_size:
                # Each name in the reduced text represents at least two symbols.
                yield from _RecursionLevel(
                    self._scratch, reduced, self._limit // 2
                ).suffixes()
            else:
                names = np.concatenate([heads for heads, _ in reduced])[::-1]
                split_points = range(self._size, len(names), self._size)
                yield from np.split(
                    _sort_suffixes_in_memory(names), split_points, axis=1
                )
        else:
            by_chain.clear()
            yield from ((page[:, 0], 0) for page in lms_names.pages())
            lms_names.release()

    def _named_substrings(self) -> Iterator[np.ndarray]:
        """Yield rows of (chain id, highest rank among equal LMS substrings) in descending order."""
        lms_queue = self._queue()
        comparator = _AdjacentSuffixComparator(self._text, self._scratch.page_size)
        for start in range(0, self._n_seeds, self._size):
            chain = np.arange(start, min(start + self._size, self._n_seeds))
            position = self._starts.take(chain + 1)
            lms_queue.push(
                self._falling_key(self._text.take(position)), position, chain, 0 * chain
            )
        rank = tail = self._n_seeds - 1
        for page in self._induce(lms_queue, carries=False):
            # Each LMS suffix is induced again as the leftmost position of the chain to its right.
            is_lms = (page.chain > 0) & (page.position == self._starts.take(page.chain))
            position = page.position[is_lms]
            chain = page.chain[is_lms]
            if len(chain):
                length = self._starts.take(chain + 1) - position + 1
                is_new = comparator.compare(position, 0, length)[1] < length
                tails = np.minimum.accumulate(
                    np.where(is_new, rank - np.arange(len(chain)), tail)
                )
                rank, tail = rank - len(chain), tails[-1]
                yield np.stack((chain - 1, tails), axis=1, dtype=np.int32)

    def _queue(self) -> SpilledQueue:
        return SpilledQueue(self._scratch, self._size)

    def _falling_key(self, symbols: np.ndarray) -> np.ndarray:
        """Return descending-scan keys: slots counted from the end, or -1 for L-type suffixes."""
        return np.where(symbols < 0, symbols + self._n_places, -1)

    def _induce(self, lms_queue: SpilledQueue, carries: bool) -> Iterator[_Page]:
        """Put LMS suffixes at their bucket tails, run both scans, and yield the second's pages."""
        placed_lms, l_queue, placed_l, s_queue = (self._queue() for _ in range(4))
        for page in self._pages(lms_queue):
            self._turn(page, page.position >= 0, placed_lms)

        last = np.array([len(self._text) - 1])
        l_queue.push(
            self._text.take(last), last, np.array([self._n_seeds]), np.array([0])
        )
        for page in self._pages(l_queue, placed_lms):
            self._sweep(page, l_queue, lambda symbols: symbols, carries)
            is_l_type = self._text.take(np.maximum(page.position, 0)) >= 0
            self._turn(page, is_l_type & (page.position >= 0), placed_l)

        for page in self._pages(s_queue, placed_l):
            self._sweep(page, s_queue, self._falling_key, carries)
            yield page

    def _pages(
        self, queue: SpilledQueue, placed: SpilledQueue | None = None
    ) -> Iterator[_Page]:
        """Yield pages filled from ``placed`` (keyed by slot) and ``queue`` (keyed by bucket)."""
        for page_index in range(self._n_pages):
            page = _Page(page_index * self._size, self._size)
            for slots, *fields in placed.pop(page_index) if placed else ():
                page.fill(slots - page.first, *fields)
            for tuples in queue.pop(page_index):
                slots = page.claim(page.buckets(tuples[0]))
                if not (fits := slots < page.size).all():
                    queue.push(*tuples[:, ~fits])
                    slots, tuples = slots[fits], tuples[:, fits]
                page.fill(slots, *tuples[1:])
            yield page

    def _turn(self, page: _Page, mask: np.ndarray, placed: SpilledQueue) -> None:
        """Enqueue the selected tuples for the next scan, which visits slots in reverse order."""
        slots = np.flatnonzero(mask)[::-1]
        lcp = np.append(page.shared, np.int32(0))[slots + 1]
        reversed_slots = self._n_places - 1 - page.first - slots
        placed.push(reversed_slots, page.position[slots], page.chain[slots], lcp)

    def _sweep(
        self, page: _Page, queue: SpilledQueue, key_fn: Callable, carries: bool
    ) -> None:
        """Induce the left neighbour of each suffix, either within the page or through the queue."""

        def get_left_keys(position: np.ndarray) -> np.ndarray:
            return np.where(
                position > 0, key_fn(self._text.take(np.maximum(position - 1, 0))), -1
            )

        keys = get_left_keys(page.position)
        child = self._induce_within(page, keys, get_left_keys)
        parents = np.flatnonzero(keys >= 0)
        lcp = (
            _induce_lcp(page, keys, parents, child) if carries else np.zeros_like(keys)
        )
        off_page = parents[child[parents] < 0]
        queue.push(
            keys[off_page],
            page.position[off_page] - 1,
            page.chain[off_page],
            lcp[off_page],
        )

    def _induce_within(
        self, page: _Page, keys: np.ndarray, get_left_keys: Callable
    ) -> np.ndarray:
        """Fill the slots induced from within this page, updating ``keys`` in place.

        Returns the slot of each suffix's child, or -1 if it has none on this page.
        """
        end = page.first + page.size
        in_page = (keys >= 0) & (keys < end)
        # Prefetch the chains that continue within the page, so the loop never reads the text.
        roots = np.flatnonzero(in_page)
        lengths = page.position[roots] - self._starts.take(page.chain[roots])
        cursors = np.zeros(page.size, np.int64)
        child = np.full(page.size, -1, np.int32)
        cursors[roots] = np.cumsum(lengths) - lengths
        origins = np.repeat(page.position[roots] - 1 + cursors[roots], lengths)
        next_keys = get_left_keys(origins - np.arange(len(origins)))
        next_in_page = (next_keys >= 0) & (next_keys < end)

        n_done, span = 0, page.size
        while n_done < page.size:
            # All suffixes before the first slot still to be filled can be processed as one batch.
            parents = in_page[n_done : n_done + span].nonzero()[0] + n_done
            buckets = page.buckets(keys[parents])
            batch_end = int(page.free[buckets].min(initial=n_done + span))
            order = stable_argsort(buckets[: parents.searchsorted(batch_end)])
            slots = page.claim(buckets[order])
            n_fitting = slots.searchsorted(page.size)
            parents = parents[order[:n_fitting]]
            slots = slots[:n_fitting]
            page.position[slots] = page.position[parents] - 1
            page.chain[slots], child[parents], idx = (
                page.chain[parents],
                slots,
                cursors[parents],
            )
            keys[slots], in_page[slots], cursors[slots] = (
                next_keys[idx],
                next_in_page[idx],
                idx + 1,
            )
            n_done, span = batch_end, 4 * (batch_end - n_done) + 256
        return child


def _induce_lcp(
    page: _Page, keys: np.ndarray, parents: np.ndarray, child: np.ndarray
) -> np.ndarray:
    """Bound each child's LCP with its predecessor as 1 plus the LCP of their parents.

    In-page children are updated in place. Bounds for the others are returned, indexed by parent.
    """
    by_key = parents[stable_argsort(keys[parents])]
    same_key = np.flatnonzero(np.diff(keys[by_key]) == 0)
    previous = np.full(page.size, -1)
    previous[by_key[same_key + 1]] = by_key[same_key]
    paired = np.flatnonzero(previous >= 0)
    in_page = paired[child[paired] >= 0]
    off_page = paired[child[paired] < 0]
    page.shared[child[in_page]] = 1
    for _ in range(_CARRY_STEPS):
        page.shared[child[in_page]] = 1 + page.shared_between(
            previous[in_page], in_page
        )
    lcp = np.zeros_like(keys)
    lcp[off_page] = 1 + page.shared_between(previous[off_page], off_page)
    return lcp


def _sort_suffixes_in_memory(heads: np.ndarray) -> np.ndarray:
    """Return the positions and LCP lower bounds of a short text's suffixes in descending order.

    The text is given as its symbols' bucket heads. Uses prefix doubling: each step sorts the
    suffixes that are still tied by a prefix twice as long (Larsson and Sadakane, 2007).
    """
    order = stable_argsort(heads)
    rank = np.append(heads.astype(np.int64), -1)
    lcp = np.zeros(len(heads), np.int64)
    tied = np.arange(len(heads))
    depth = 1
    keys = rank[order]
    while (equals_next := np.append(np.diff(keys) == 0, False)).any():
        lcp[tied[equals_next]] = depth
        tied = tied[equals_next | np.roll(equals_next, 1)]
        suffixes = order[tied]
        keys = rank[suffixes] * len(rank) + rank[suffixes + depth]
        by_key = np.argsort(keys)
        order[tied], keys, depth = suffixes[by_key], keys[by_key], 2 * depth
        rank[order[tied]] = np.maximum.accumulate(
            np.where(np.diff(keys, prepend=-2) > 0, tied, 0)
        )
    return np.array([order[::-1], lcp[::-1]])


def _classify_suffix_types(buckets: Iterable[tuple]) -> Iterator[np.ndarray]:
    """Convert pages of (head, tail), in reverse text order, to pages of L/S-encoded symbols."""
    right_head, right_is_s_type = -1, False
    for head, tail in buckets:
        deltas = np.diff(head, prepend=right_head)
        last_change = np.maximum.accumulate(
            np.where(deltas != 0, np.arange(1, len(head) + 1), 0)
        )
        is_s_type = np.append(right_is_s_type, deltas < 0)[last_change]
        right_head = head[-1]
        right_is_s_type = is_s_type[-1]
        yield np.where(is_s_type, ~tail, head)[::-1]


def _iter_chain_starts(text: SpilledArray) -> Iterator[np.ndarray]:
    """Yield the chain boundaries: 0, the LMS positions, and the text length."""
    yield np.zeros(1, np.int32)
    offset, left_is_s_type = 0, False
    for page in text.pages():
        is_s_type = page < 0
        is_lms = is_s_type & ~np.append(left_is_s_type, is_s_type[:-1])
        yield (np.flatnonzero(is_lms) + offset).astype(np.int32)
        offset = offset + len(page)
        left_is_s_type = is_s_type[-1]
    yield np.array([len(text)], np.int32)


def _iter_in_key_order(
    queue: SpilledQueue, n_keys: int, size: int
) -> Iterator[np.ndarray]:
    """Yield pages of the tuples' two value fields, ordered by key from 0 to ``n_keys - 1``."""
    for page_index, start in enumerate(range(0, n_keys, size)):
        fields = np.empty((2, min(size, n_keys - start)), np.int32)
        for tuples in queue.pop(page_index):
            fields[:, tuples[0] - start] = tuples[1:]
        yield fields
