"""Test suffix sorting and substring deduplication against brute-force references."""

import random
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from courtlab.llm.induced_sort import sort_suffixes
from courtlab.llm.minimisers import find_minimiser_runs
from courtlab.llm.spilling import Scratch, SpilledArray
from courtlab.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import generate_text, make_documents_df


def suffix_pages(scratch, data, max_lcp):
    chunks = (
        np.frombuffer(data[i : i + 500], np.uint8) for i in range(0, len(data), 500)
    )
    return sort_suffixes(scratch, SpilledArray(scratch, chunks), 256, max_lcp)


@pytest.mark.parametrize("seed", range(24))
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, seed):
    rng = random.Random(seed)
    data = bytes(rng.choices(range(1 + seed % 4), k=rng.randint(1, 70))) * rng.choice(
        [1, 5]
    )
    with Scratch(str(tmp_path), rng.choice([2**12, 2**14, 2**20])) as scratch:
        pages = list(suffix_pages(scratch, data, 60))
    positions, _, lcp_lengths = (
        np.concatenate(field).tolist() for field in zip(*pages, strict=True)
    )

    suffixes = sorted((data[i:] for i in range(len(data))), reverse=True)
    assert positions == [len(data) - len(suffix) for suffix in suffixes]
    assert lcp_lengths == [
        0,
        *(len(commonprefix(pair)[:60]) for pair in pairwise(suffixes)),
    ]


def test_suffix_sort_spills_to_disk_when_over_memory_budget(tmp_path):
    data = (generate_text(0, 20_000) + generate_text(0, 2000)).encode()
    memory_budget = 2**20
    n_sorted, previous_prefix = 0, b"\xff"
    tracemalloc.start()
    with Scratch(str(tmp_path), memory_budget) as scratch:
        for positions, _, _ in suffix_pages(scratch, data, 400):
            for position in positions[::7].tolist():
                assert data[position : position + 50] <= previous_prefix
                previous_prefix = data[position : position + 50]
            n_sorted += len(positions)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert (
        n_sorted == len(data) and peak_bytes < 4 * memory_budget < scratch.spilled_bytes
    )
    assert not list(tmp_path.iterdir())


def test_minimisers_cover_all_windows_and_match_for_equal_windows():
    texts = [
        generate_text(0, 7000).encode(),
        b"short",
        b"a" * 300,
        generate_text(0, 6000)[5:].encode(),
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    runs = find_minimiser_runs(
        np.frombuffer(b"".join(texts), np.uint8), offsets, 40, 13, 100
    )
    minimiser_by_window, n_covered = {}, Counter()
    for text_index, start, stop, minimiser, _ in zip(*runs, strict=True):
        assert start == n_covered[text_index] and stop - start <= 100
        n_covered[text_index] = stop
        for i in range(start, stop):
            assert (
                minimiser_by_window.setdefault(texts[text_index][i : i + 40], minimiser)
                == minimiser
            )
    assert [n_covered[n] for n in range(4)] == [
        max(len(text) - 39, 0) for text in texts
    ]


def reference_substring_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [data[i : i + width] for i in range(len(data) - width + 1)] for data in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), data, doc_windows in zip(rows, texts, windows, strict=True):
        is_removed = np.zeros(len(data), bool)
        for i, window in enumerate(doc_windows):
            is_removed[i : i + width] |= window_counts[window] > 1
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), is_removed.item)
            if removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


@pytest.mark.parametrize(("width", "shard_bytes"), [(400, 2**22), (60, 4000)])
def test_substring_dedup_matches_reference(spark, width, shard_bytes):
    shared_passage = generate_text(1, 120)
    repeated_passage = generate_text(2, 90)
    ascii_text = generate_text(3, 400).encode("ascii", "ignore").decode()
    exact_width = ascii_text[:width]
    too_short = ascii_text[-width + 1 :]
    texts = [
        generate_text(10 + n, 30)
        + shared_passage[n : -n - 1]
        + generate_text(50 + n, n)
        for n in range(30)
    ]
    texts += [generate_text(4, 900).replace(".", "!", n) for n in (0, 20, 45)]
    texts += [
        f"<{exact_width}>",
        f"[{exact_width}]",
        f"<{too_short}>",
        f"[{too_short}]",
        f"{repeated_passage} and {repeated_passage}",
    ]
    texts += [
        None,
        "",
        "q" * width,
        "z" * (width + 1),
        "é🏀" * 2000,
        generate_text(5, 8000) + shared_passage,
    ]
    rows = [
        *enumerate(texts),
        *[(99, generate_text(6, 100))] * 2,
        (None, repeated_passage),
        (0, generate_text(7, 100)),
    ]

    result = remove_duplicate_substrings(
        make_documents_df(spark, rows, "data", "kept"), width, shard_bytes
    ).collect()

    actual = [(row.doc_id, row.n_bytes, tuple(row.removed), row.kept) for row in result]
    assert Counter(actual) == Counter(reference_substring_dedup(rows, width))
