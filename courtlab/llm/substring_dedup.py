"""Exact substring deduplication: remove long repeated substrings using a suffix array per shard.

Texts are sharded so that identical byte windows are always compared:

1. Winnowing assigns each window a minimiser (``mark``). A window whose minimiser occurs only once
   cannot be a duplicate.
2. The remaining windows are grouped by ``family``, the smallest hash of any text containing their
   minimiser. Adjacent windows usually share a family, so a text yields a few long candidate spans.
3. Each task deduplicates its spans and trims them using more selective minimisers. It builds a
   suffix array by external induced sorting and finds duplicate windows from the longest common
   prefix (LCP) lengths.
4. A family too large for one shard is split into pieces. Each is sorted like any shard, then emits
   one 128-bit fingerprint per distinct window to detect duplicates across pieces.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from courtlab.llm.batches import (
    add_columns,
    arrow_schema,
    to_record_batch,
    to_byte_buffer,
    to_bytes_list,
    slice_batch,
)
from courtlab.llm.induced_sort import sort_suffixes
from courtlab.llm.minimisers import find_minimiser_runs
from courtlab.llm.spilling import Scratch, SpilledArray, SpilledQueue
from courtlab.operators.lookup import lookup_join, salted_join
from courtlab.sources.filesystem import FileSystem
from courtlab.workspace import materialize, scratch_dir, get_shared_dir

_ROW_KEY_COLUMNS = ["id_hash", "text_hash"]
_RUNS_SCHEMA = (
    "id_hash long, text_hash long, first int, stop int, mark long, recurs boolean"
)
_CANDIDATE_SPANS_SCHEMA = (
    "id_hash long, text_hash long, first int, family long, piece int, data binary"
)
# Each row holds either a span to remove, or packed window fingerprints and their bucket.
_MATCHES_SCHEMA = (
    "id_hash long, text_hash long, start int, stop int, bucket long, windows binary"
)
_WINDOW_DTYPE = np.dtype(
    [
        ("high", "u8"),
        ("low", "u8"),
        ("id_hash", "i8"),
        ("text_hash", "i8"),
        ("start", "i4"),
    ]
)

_SEPARATOR = 256
_WINDOWS_PER_SPAN = 2**13
_UNSPLIT_FAMILY = -1
_ALREADY_REMOVED = -1
_MAX_PIECE_BYTES = 2**20
_SHARDS_PER_TASK = 4
_WINDOWS_PER_BUCKET = 2**18


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 2**22,
    memory_bytes: int = 2**26,
) -> DataFrame:
    """Remove every duplicated substring of at least ``min_bytes`` bytes from each ``text``.

    All occurrences are removed, within a text or across texts, even if they overlap. Matches do not
    cross text boundaries. Returns each row's ``doc_id``, ``n_bytes``, the ``removed`` spans of
    UTF-8 bytes (maximal, sorted, stop exclusive) and the ``kept`` bytes, which may split a
    multi-byte character.

    Each shard holds about ``shard_bytes`` of text. Its sort keeps ``memory_bytes`` of arrays and
    queues in memory and spills the rest to the shared directory; neither setting affects the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Duplicate
    rows count as occurrences and each produces an output row; ids may be null or duplicated. Empty
    input gives empty output, and other columns are ignored.
    """
    if not (1 <= min_bytes <= 2**20 and 1 <= shard_bytes <= 2**30):
        raise ValueError(
            "a repeat must have 1 byte to 1 MiB, and a shard at most 1 GiB"
        )
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data")
    )
    with scratch_dir(spark, "marks") as minimisers_dir:
        candidate_spans = materialize(
            _find_candidate_spans(texts, min_bytes, minimisers_dir)
        )
    piece_bytes = min(shard_bytes, _MAX_PIECE_BYTES)
    plans, total_bytes, split_bytes = _plan_span_pieces(
        candidate_spans, min_bytes, piece_bytes
    )

    spill_dir = get_shared_dir(spark)
    finder = _DuplicateFinder(
        min_bytes,
        shard_bytes,
        memory_bytes,
        FileSystem(spark, spill_dir).uri(spill_dir),
        split_bytes // _WINDOWS_PER_BUCKET + 1,
        arrow_schema(_MATCHES_SCHEMA),
    )
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_bytes / (shard_bytes * _SHARDS_PER_TASK)),
    )
    duplicate_spans = (
        _join_texts(texts, plans, "inner")
        .select(*_ROW_KEY_COLUMNS, "data", "stretches")
        .mapInArrow(
            partial(
                _extract_span_bytes, min_bytes, arrow_schema(_CANDIDATE_SPANS_SCHEMA)
            ),
            _CANDIDATE_SPANS_SCHEMA,
        )
        .repartition(n_tasks, "family", "piece")
        .sortWithinPartitions("piece", "family")
        .mapInArrow(finder.sort_shards, _MATCHES_SCHEMA)
        .repartition(
            max(n_tasks, finder.n_buckets),
            F.coalesce("bucket", F.xxhash64(*_ROW_KEY_COLUMNS)),
        )
        .mapInArrow(finder.match_pieces, _MATCHES_SCHEMA)
        .groupBy(_ROW_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("removed"))
    )
    added_schema = (
        "n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    )
    joined = _join_texts(texts, duplicate_spans, "left").selectExpr(
        "doc_id", "data AS kept", "removed"
    )
    return add_columns(joined, ["kept", "removed"], added_schema, _remove_spans)


def _row_key() -> list[Column]:
    return [F.xxhash64("doc_id"), F.xxhash64("data")]


def _join_texts(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on the row key with the same plan for ``texts`` each time, so Spark reuses its shuffle."""
    condition = [
        key == F.col(name)
        for key, name in zip(_row_key(), _ROW_KEY_COLUMNS, strict=True)
    ]
    return texts.join(other.hint("shuffle_hash"), condition, how)


def _find_candidate_spans(texts: DataFrame, width: int, temp_dir: str) -> DataFrame:
    """Return the window ranges ``[first, stop)`` that may be duplicated, each with its family."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in slice_batch(batch, "data")
        ):
            row, *fields = find_minimiser_runs(
                *to_byte_buffer(chunk["data"]), width, gram_size, _WINDOWS_PER_SPAN
            )
            keys = [chunk[name].take(row) for name in _ROW_KEY_COLUMNS]
            yield pa.record_batch(keys + fields, schema=schema)

    schema = arrow_schema(_RUNS_SCHEMA)
    gram_size = math.ceil(width / 6)
    long_texts = (
        texts.filter(F.length("data") >= width)
        .select(*_row_key(), "data")
        .toDF(*_ROW_KEY_COLUMNS, "data")
    )
    long_texts.mapInArrow(extract_runs, _RUNS_SCHEMA).write.parquet(f"{temp_dir}/runs")
    runs = texts.sparkSession.read.schema(_RUNS_SCHEMA).parquet(f"{temp_dir}/runs")
    is_repeated = (F.count("*") > 1) | F.bool_or("recurs")
    minimisers = runs.groupBy("mark").agg(
        F.min("text_hash").alias("family"), is_repeated.alias("repeats")
    )
    candidates = salted_join(runs, minimisers.filter("repeats"), ["mark"], "inner")
    candidates = candidates.select(
        *_ROW_KEY_COLUMNS, "family", "first", "stop"
    ).distinct()

    by_text = Window.partitionBy(_ROW_KEY_COLUMNS).orderBy("first", "stop")
    merge_key = F.struct("family", F.floor(F.col("first") / _WINDOWS_PER_SPAN))
    extends_span = (F.lag("stop").over(by_text) == F.col("first")) & (
        F.lag(merge_key).over(by_text) == merge_key
    )
    return (
        candidates.withColumn("opens", ~extends_span.eqNullSafe(True))
        .withColumn("stretch", F.count_if("opens").over(by_text))
        .groupBy(*_ROW_KEY_COLUMNS, "stretch", "family")
        .agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
    )


def _plan_span_pieces(
    spans: DataFrame, width: int, piece_bytes: int
) -> tuple[DataFrame, int, int]:
    """Assign spans to pieces; return the spans per row, total bytes and bytes in split families."""
    size = F.sum(F.col("stop") - F.col("first") + width - 1)
    families = materialize(spans.groupBy("family").agg(size.alias("size")))
    is_split = F.col("size") > piece_bytes
    total_bytes, split_bytes = families.agg(
        F.sum("size"), F.sum(F.when(is_split, F.col("size")))
    ).first()
    n_pieces = F.ceil(F.col("size") / piece_bytes).alias("n_pieces")
    piece = F.pmod(F.xxhash64(*_ROW_KEY_COLUMNS, "first"), "n_pieces").cast("int")
    span = F.struct(
        "first", "stop", "family", F.coalesce(piece, F.lit(_UNSPLIT_FAMILY))
    )
    plans = (
        lookup_join(
            spans, families.filter(is_split).select("family", n_pieces), ["family"]
        )
        .groupBy(_ROW_KEY_COLUMNS)
        .agg(F.collect_list(span).alias("stretches"))
    )
    return plans, total_bytes or 0, split_bytes or 0


def _extract_span_bytes(
    width: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of each planned span from its text."""
    for chunk in (chunk for batch in batches for chunk in slice_batch(batch, "data")):
        span_rows = []
        for row in chunk.to_pylist():
            for first, stop, family, piece in map(dict.values, row["stretches"]):
                data = row["data"][first : stop + width - 1]
                span_rows.append(
                    (row["id_hash"], row["text_hash"], first, family, piece, data)
                )
        yield to_record_batch(span_rows, schema)


class _CandidateSpan(NamedTuple):
    """A slice of a row's text, starting at byte offset ``first``."""

    id_hash: int
    text_hash: int
    first: int
    family: int
    piece: int
    data: bytes


def _batch_spans(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[list[_CandidateSpan]]:
    """Group sorted spans into lists of whole families (about ``target_bytes``) or of one piece."""
    group, group_bytes = [], 0
    for chunk in (chunk for batch in batches for chunk in slice_batch(batch, "data")):
        for span in map(_CandidateSpan, *chunk.to_pydict().values()):
            previous = group[-1] if group else span
            key_changed = (span.family, span.piece) != (previous.family, previous.piece)
            if key_changed and (
                group_bytes >= target_bytes or span.piece != _UNSPLIT_FAMILY
            ):
                yield group
                group, group_bytes = [], 0
            group.append(span)
            group_bytes += len(span.data)
    if group:
        yield group


def _trim_spans(spans: list[_CandidateSpan], width: int) -> Iterator[_CandidateSpan]:
    """Trim whole families' spans to possible duplicates, using minimisers nearly a window long."""
    data, offsets = to_byte_buffer(pa.array([span.data for span in spans]))
    gram_size = width - width // 12
    row, first, stop, minimiser, recurs = find_minimiser_runs(
        data, offsets, width, gram_size, _WINDOWS_PER_SPAN
    )
    _, inverse, counts = np.unique(minimiser, return_inverse=True, return_counts=True)
    row, first, stop = (
        field[recurs | (counts[inverse] > 1)] for field in (row, first, stop)
    )
    # Splitting at a gap of fewer than ``width`` windows would make the shard larger.
    is_start = (np.diff(row, prepend=-1) > 0) | (first - np.roll(stop, 1) >= width)
    ranges = np.array(
        [row[is_start], first[is_start], stop[np.roll(is_start, -1)] + width - 1]
    )
    for span_index, start, end in ranges.T.tolist():
        original = spans[span_index]
        yield original._replace(
            first=original.first + start, data=original.data[start:end]
        )


class _Shard:
    """Concatenated spans, with each span's row key and offset in that row stored in ``origins``."""

    def __init__(self, scratch: Scratch, spans: Iterable[_CandidateSpan]):
        origins, lengths = [], []

        def iter_symbols() -> Iterator[np.ndarray]:
            for span in spans:
                origins.append((span.id_hash, span.text_hash, span.first))
                lengths.append(len(span.data) + 1)
                yield np.append(
                    np.frombuffer(span.data, np.uint8), np.uint16(_SEPARATOR)
                )

        self.scratch = scratch
        self.text = SpilledArray(scratch, iter_symbols())
        self.origins = np.array(origins)
        self.offsets = np.cumsum([0, *lengths])

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map shard positions to row keys and byte offsets within those rows."""
        span_index = np.searchsorted(self.offsets, positions, side="right") - 1
        *row_key, first = self.origins[span_index].T
        return *row_key, first + positions - self.offsets[span_index]

    def windows(self, width: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield pages of windows in text order as ``(positions, is_repeated, is_first)``.

        ``is_first`` flags one occurrence of each distinct window.
        """
        page_size = self.scratch.page_size
        later = SpilledQueue(self.scratch, page_size)
        earlier = SpilledQueue(self.scratch, page_size)
        suffixes = sort_suffixes(self.scratch, self.text, _SEPARATOR + 1, width)
        for positions, prev_positions, lcp in suffixes:
            later.push(positions[lcp >= width])
            earlier.push(prev_positions[lcp >= width])
        for page_index, page_start in enumerate(range(0, len(self.text), page_size)):
            positions = np.arange(
                page_start, min(page_start + page_size, len(self.text))
            )
            matches_prev, matches_next = np.zeros((2, len(positions)), bool)
            for flags, queue in ((matches_prev, later), (matches_next, earlier)):
                for (match_positions,) in queue.pop(page_index):
                    flags[match_positions - page_start] = True
            in_bounds = (
                positions + width
                < self.offsets[self.offsets.searchsorted(positions, "right")]
            )
            yield positions[in_bounds], (matches_prev | matches_next)[
                in_bounds
            ], ~matches_prev[in_bounds]


@dataclass(frozen=True)
class _DuplicateFinder:
    """Executor-side search for duplicates within shards, then across pieces by fingerprint."""

    width: int
    shard_bytes: int
    memory_bytes: int
    spill_uri: str
    n_buckets: int
    schema: pa.Schema

    def sort_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each shard's duplicate spans, plus fingerprints for pieces of split families."""
        matches = []
        for (_, is_piece), members in groupby(
            self._in_shards(batches, matches), itemgetter(0)
        ):
            with Scratch(self.spill_uri, self.memory_bytes) as scratch:
                shard = _Shard(scratch, map(itemgetter(1), members))
                for positions, is_repeated, is_first in shard.windows(self.width):
                    matches += self._spans(shard, positions[is_repeated])
                    if is_piece and is_first.any():
                        distinct = positions[is_first], is_repeated[is_first]
                        matches += self._fingerprints(shard, *distinct)
                    yield to_record_batch(matches, self.schema)
                    matches.clear()
        yield to_record_batch(matches, self.schema)

    def match_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pass spans through, and add a span for each window duplicated across pieces."""
        packed = bytearray()
        for batch in batches:
            packed += to_byte_buffer(batch["windows"])[0].data
            yield batch.filter(batch["windows"].is_null())
        windows = np.frombuffer(packed, _WINDOW_DTYPE)
        order = np.lexsort((windows["low"], windows["high"]))
        is_match = (np.diff(windows["high"][order]) == 0) & (
            np.diff(windows["low"][order]) == 0
        )
        repeated = windows[np.union1d(order[1:][is_match], order[:-1][is_match])]
        repeated = repeated[repeated["start"] != _ALREADY_REMOVED]
        spans = [repeated[name] for name in (*_ROW_KEY_COLUMNS, "start")] + [
            repeated["start"] + self.width
        ]
        null_columns = [
            pa.nulls(len(repeated), dtype) for dtype in self.schema.types[len(spans) :]
        ]
        yield pa.record_batch(
            [*map(np.ascontiguousarray, spans), *null_columns], schema=self.schema
        )

    def _in_shards(
        self, batches: Iterator[pa.RecordBatch], matches: list
    ) -> Iterator[tuple]:
        """Assign distinct spans to shards, and append exact duplicates to ``matches``.

        Unsplit families share shards; each piece of a split family gets its own.
        """
        shard_id, current_bytes = 0, 0
        for group in _batch_spans(batches, min(self.shard_bytes, _MAX_PIECE_BYTES)):
            counts = Counter(span.data for span in group)
            for id_hash, text_hash, first, _, _, data in group:
                if counts[data] > 1:
                    matches.append(
                        (id_hash, text_hash, first, first + len(data), None, None)
                    )
            distinct = list({span.data: span for span in group}.values())
            is_piece = group[0].piece != _UNSPLIT_FAMILY
            if is_piece or current_bytes >= self.shard_bytes:
                shard_id, current_bytes = shard_id + 1, 0
            for span in distinct if is_piece else _trim_spans(distinct, self.width):
                current_bytes += len(span.data)
                yield (shard_id, is_piece), span

    def _spans(self, shard: _Shard, positions: np.ndarray) -> list[tuple]:
        """Merge runs of consecutive duplicate windows into byte spans."""
        run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        *row_key, start = shard.locate(positions[run_starts])
        stop = start + np.diff(run_starts, append=len(positions)) - 1 + self.width
        return [
            (*span, None, None) for span in np.array([*row_key, start, stop]).T.tolist()
        ]

    def _fingerprints(
        self, shard: _Shard, positions: np.ndarray, is_repeated: np.ndarray
    ) -> list:
        """Return each window's fingerprint and the location of one occurrence, packed by bucket."""
        byte_positions = np.arange(positions[0], positions[-1] + self.width)
        data = shard.text.take(byte_positions).astype(np.uint8).tobytes()
        offsets = (positions - positions[0]).tolist()
        digests = b"".join([xxh3_128_digest(data[i : i + self.width]) for i in offsets])

        windows = np.empty(len(positions), _WINDOW_DTYPE)
        windows["high"], windows["low"] = (
            np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        )
        windows["id_hash"], windows["text_hash"], windows["start"] = shard.locate(
            positions
        )
        windows["start"][is_repeated] = _ALREADY_REMOVED
        windows = windows[np.argsort(windows["low"] % self.n_buckets, kind="stable")]
        buckets, bucket_starts = np.unique(
            windows["low"] % self.n_buckets, return_index=True
        )
        groups = zip(
            buckets.tolist(), np.split(windows, bucket_starts[1:]), strict=True
        )
        return [
            (None, None, None, None, bucket, group.tobytes())
            for bucket, group in groups
        ]


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> list:
    """Merge sorted spans that touch or overlap; return text lengths, spans and remaining bytes."""
    rows = []
    for data, spans in zip(to_bytes_list(texts), span_lists.to_pylist(), strict=True):
        removed = []
        for start, stop in map(dict.values, spans or ()):
            if removed and start <= removed[-1][1]:
                removed[-1] = (removed[-1][0], max(removed[-1][1], stop))
            else:
                removed.append((start, stop))
        bounds = [0, *chain.from_iterable(removed), len(data)]
        remaining = b"".join(
            data[start:stop]
            for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
        )
        rows.append((len(data), removed, remaining))
    return list(zip(*rows, strict=True))
