"""Task-local arrays and priority queues that spill to files when over their memory budget."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from courtlab.llm.shared_files import open_location


class Scratch:
    """A store of numeric blocks that keeps up to ``memory_bytes`` in memory and spills the rest.

    The spill directory is created lazily under ``parent_uri`` and deleted on context exit.
    """

    def __init__(self, parent_uri: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        # Processing a page takes about 512 bytes of working memory per item.
        self.page_size = max(4, memory_bytes // 512)
        self.spilled_bytes = 0
        self._files, parent = open_location(parent_uri)
        self._folder = f"{parent}/spill-{uuid.uuid4().hex}"
        self._room = memory_bytes
        self._tickets = count()
        self._held = {}
        self._layouts = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._held.clear()
        if self.spilled_bytes:
            self._files.delete_dir(self._folder)

    def put(self, block: np.ndarray) -> int:
        """Store a block and return its id."""
        block_id = next(self._tickets)
        block = np.ascontiguousarray(block)
        if block.nbytes <= self._room:
            self._room -= block.nbytes
            self._held[block_id] = block
            return block_id
        if not self.spilled_bytes:
            self._files.create_dir(self._folder)
        self.spilled_bytes += block.nbytes
        self._layouts[block_id] = np.dtype((block.dtype, block.shape[1:]))
        with self._files.open_output_stream(f"{self._folder}/{block_id}") as stream:
            stream.write(block.data)
        return block_id

    def read(self, block_id: int, start: int, stop: int) -> np.ndarray:
        """Read rows [``start``, ``stop``) of a block."""
        if block_id in self._held:
            return self._held[block_id][start:stop]
        row_dtype = self._layouts[block_id]
        with self._files.open_input_file(f"{self._folder}/{block_id}") as file:
            data = file.read_at(
                (stop - start) * row_dtype.itemsize, start * row_dtype.itemsize
            )
        return np.frombuffer(data, row_dtype)

    def release(self, block_id: int) -> None:
        """Free a block's memory or delete its spill file."""
        if block_id in self._held:
            self._room += self._held.pop(block_id).nbytes
        else:
            del self._layouts[block_id]
            self._files.delete_file(f"{self._folder}/{block_id}")


class SpilledArray:
    """A write-once array built from ``chunks``, which arrive in reverse order if ``backwards``."""

    def __init__(
        self, scratch: Scratch, chunks: Iterable[np.ndarray], backwards: bool = False
    ):
        self._scratch, self._blocks = scratch, []
        direction = -1 if backwards else 1
        buffer = []
        buffered_bytes = 0
        for chunk in chunks:
            if buffer and buffered_bytes + chunk.nbytes > scratch.memory_bytes // 3:
                self._add(buffer[::direction])
                buffer, buffered_bytes = [], 0
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
        if buffer:
            self._add(buffer[::direction])
        self._blocks = self._blocks[::direction]
        self._length = sum(length for _, length in self._blocks)

    def __len__(self) -> int:
        return self._length

    def pages(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Yield all items one page at a time, in reverse item order if ``backwards``."""
        direction = -1 if backwards else 1
        size = self._scratch.page_size
        for block_id, length in self._blocks[::direction]:
            for start in range(0, length, size)[::direction]:
                yield self._scratch.read(block_id, start, min(start + size, length))[
                    ::direction
                ]

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the items at ``indices``, reading each block at most once."""
        first_block_id = self._blocks[0][0]
        if len(self._blocks) == 1:
            return self._scratch.read(first_block_id, 0, self._length).take(indices)
        result = np.empty(indices.shape, self._scratch.read(first_block_id, 0, 0).dtype)
        start = 0
        for block_id, length in self._blocks:
            if (in_block := (indices >= start) & (indices < start + length)).any():
                result[in_block] = self._scratch.read(block_id, 0, length).take(
                    indices[in_block] - start
                )
            start += length
        return result

    def take_runs(self, indices: np.ndarray, width: int) -> np.ndarray:
        """Return a row of ``width`` items from each index, repeating the last item past the end."""
        result = None
        crosses_boundary = np.ones(len(indices), bool)
        start = 0
        for block_id, length in self._blocks:
            if (
                in_block := (indices >= start) & (indices + width <= start + length)
            ).any():
                windows = sliding_window_view(
                    self._scratch.read(block_id, 0, length), width
                )
                if result is None:
                    result = windows[np.where(in_block, indices - start, 0)]
                else:
                    result[in_block] = windows[indices[in_block] - start]
                crosses_boundary &= ~in_block
            start += length
        boundary_windows = self.take(
            np.minimum(
                indices[crosses_boundary, None] + np.arange(width), self._length - 1
            )
        )
        if result is None:
            return boundary_windows
        result[crosses_boundary] = boundary_windows
        return result

    def release(self) -> None:
        """Free the array's memory and delete its spill files."""
        while self._blocks:
            self._scratch.release(self._blocks.pop()[0])

    def _add(self, chunks: list[np.ndarray]) -> None:
        block = np.concatenate(chunks)
        self._blocks.append((self._scratch.put(block), len(block)))


class SpilledQueue:
    """A monotone priority queue of tuples, keyed by their first field.

    Keys are grouped into pages of ``page_size``, which are popped in ascending order. Each push
    writes one sorted run; a pop reads the page's slice of every run, so equal keys keep their
    insertion order.
    """

    def __init__(self, scratch: Scratch, page_size: int):
        self._scratch = scratch
        self._page_size = page_size
        self._parts = defaultdict(list)
        self._first_open = 0

    def push(self, *fields: np.ndarray) -> None:
        """Add tuples, one array per field. Tuples for an already popped page go to the next one."""
        if not len(fields[0]):
            return
        run = np.stack(fields, axis=1, dtype=np.int32)
        if (fields[0][1:] < fields[0][:-1]).any():
            run = run.take(stable_argsort(fields[0]), axis=0)
        block_id = self._scratch.put(run)
        sizes = np.bincount(np.maximum(fields[0] // self._page_size, self._first_open))
        stops = np.cumsum(sizes).tolist()
        for page in np.flatnonzero(sizes).tolist():
            stop = stops[page]
            self._parts[page].append(
                (block_id, stop - int(sizes[page]), stop, stop == len(run))
            )

    def pop(self, page: int) -> Iterator[np.ndarray]:
        """Remove and yield a page's tuples in columnar form, as one sorted slice per push."""
        self._first_open = page + 1
        for block_id, start, stop, is_last in self._parts.pop(page, ()):
            yield self._scratch.read(block_id, start, stop).T
            if is_last:
                self._scratch.release(block_id)

    def clear(self) -> None:
        """Discard all queued tuples and release their blocks."""
        for block_id in {part[0] for parts in self._parts.values() for part in parts}:
            self._scratch.release(block_id)
        self._parts.clear()


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 31-bit keys, sorting packed (key, index) values for speed."""
    packed = np.left_shift(keys, 32, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= 0xFFFFFFFF
    return packed
