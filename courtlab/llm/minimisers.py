"""Winnowing (Schleimer et al., 2003): a minimiser per window that depends only on its bytes."""

import numpy as np

_WINDOW_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_minimiser_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, ngram_size: int, max_run: int
) -> tuple[np.ndarray, ...]:
    """Group each text's sliding windows of ``width`` bytes into runs with the same minimiser.

    ``offsets`` delimits the texts in ``data``. A window's minimiser is the minimum hash of its
    n-grams of ``ngram_size`` bytes, so equal windows have equal minimisers. Returns each run's text
    index, first window, exclusive end, minimiser, and whether the minimiser's n-gram may occur more
    than once in it. A run has at most ``max_run`` windows.
    """
    n_windows = len(data) - width + 1
    blocks = [
        _find_block_runs(
            data[start : start + _WINDOW_BATCH_SIZE + width - 1],
            width,
            ngram_size,
            start,
        )
        for start in range(0, n_windows, _WINDOW_BATCH_SIZE)
    ]
    starts, minimisers, leftmost, rightmost = _merge_adjacent_runs(
        *map(np.concatenate, zip(*blocks, strict=True))
    )

    stops = np.append(starts[1:], n_windows)
    too_long = stops - starts > max_run
    splits = [
        np.arange(*run, max_run)
        for run in zip(starts[too_long], stops[too_long], strict=True)
    ]
    text_stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([starts, offsets, text_stops, *splits]))
    bounds = bounds[np.diff(bounds, prepend=-1) > 0]
    text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    in_text = bounds[:-1] < text_stops[text_idx]
    text_idx = text_idx[in_text]
    start = bounds[:-1][in_text]
    stop = bounds[1:][in_text]
    run = np.searchsorted(starts, start, side="right") - 1
    may_repeat = leftmost[run] != rightmost[run]
    return (
        text_idx,
        start - offsets[text_idx],
        stop - offsets[text_idx],
        minimisers[run].view(np.int64),
        may_repeat,
    )


def _find_block_runs(
    data: np.ndarray, width: int, ngram_size: int, offset: int
) -> tuple[np.ndarray, ...]:
    """Return the start, minimiser, and first and last minimiser position of each run in a block."""
    hashes, span = data.astype(np.uint64), 1
    while step := min(span, ngram_size - span):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    hashes *= _HASH_MULTIPLIER

    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, width - ngram_size + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    starts = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
    positions = (minima[starts] & _POSITION_MASK).astype(np.int64)
    return _merge_adjacent_runs(
        starts + offset, hashes[positions], positions + offset, positions + offset
    )


def _merge_adjacent_runs(
    starts, minimisers, leftmost, rightmost
) -> tuple[np.ndarray, ...]:
    """Merge adjacent runs that have the same minimiser."""
    changes = np.flatnonzero(minimisers[1:] != minimisers[:-1])
    first = np.append(0, changes + 1)
    last = np.append(changes, len(minimisers) - 1)
    return starts[first], minimisers[first], leftmost[first], rightmost[last]
