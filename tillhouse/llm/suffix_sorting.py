"""External-memory induced suffix sorting (SA-IS) of one shard, with memory use independent of its size.

The order of the LMS (leftmost S-type) suffixes, which start at local minima of the text, determines
the order of all others: an ascending pass over the sorted suffixes induces the L-type suffixes, and
a descending pass induces the S-type ones. The LMS suffixes are sorted by recursing on a reduced text
of at most half the size (Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix
Array Construction", 2011). Pending suffixes are held in disk-backed priority queues instead of a
suffix array (Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory", 2013).

Each queue entry packs a suffix's position and the length of its longest common prefix (LCP) with the
preceding suffix. LCPs are induced along with the order at every recursion level, and each level's
LCPs are used to derive those of the parent level's LMS suffixes.
"""

import heapq
import os
import tempfile
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm import arrays

# Batches of (positions, LCPs with the preceding suffix), in sorted suffix order.
SortedSuffixBatches = Iterator[tuple[np.ndarray, np.ndarray]]

BUFFER_BYTES = 16 << 20

# Padding bytes required at the end of a text, because comparisons read this many bytes at a time.
PADDING = 32

_PREFIX_BITS = 16
_UNMEASURED = (1 << _PREFIX_BITS) - 1
_MIN_SPLITTERS = 24


def open_spill_file() -> BinaryIO:
    """Open an anonymous temp file in the executor's spill directory, private to the task and deleted with it."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


class MemoryBudget:
    """The memory limit for a single array or queue."""

    def __init__(self, buffer_bytes: int = BUFFER_BYTES):
        self.buffer_bytes = buffer_bytes
        self.chunk = max(buffer_bytes // 64, 1)

    def array(self, size: int, dtype: np.typing.DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, backed by a memory-mapped file if it exceeds the limit."""
        if size * np.dtype(dtype).itemsize <= self.buffer_bytes:
            return np.zeros(size, dtype)
        with open_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def chunks(self, size: int) -> Iterator[slice]:
        """Split `size` items into slices small enough to process in memory."""
        return (
            slice(start, min(start + self.chunk, size))
            for start in range(0, size, self.chunk)
        )


def sorted_suffixes(
    text: np.ndarray, depth: int, memory: MemoryBudget
) -> SortedSuffixBatches:
    """Return all suffixes of a byte array in descending order. The array must end with `PADDING` extra bytes.

    LCPs are exact up to `depth`, and longer ones are capped at `depth`.
    """
    if not 0 < depth < _UNMEASURED:
        raise ValueError(f"depth must be between 1 and {_UNMEASURED - 1}")
    return _RecursionLevel(text, 256, np.arange(256), memory).suffixes(depth)


class _SpillablePriorityQueue:
    """A stable priority queue of packed 64-bit entries that spills to disk."""

    def __init__(self, memory: MemoryBudget):
        self._chunk = memory.chunk
        self._room = memory.buffer_bytes
        self._priorities: list[int] = []
        self._runs: dict[int, deque] = {}
        self._file: BinaryIO | None = None

    def lowest(self) -> int | None:
        return self._priorities[0] if self._priorities else None

    def push(
        self, priorities: np.ndarray, entries: np.ndarray, in_front: bool = False
    ) -> None:
        """Enqueue entries already grouped by priority, marking the first LCP of each run as unknown."""
        starts = np.flatnonzero(arrays.changes(priorities))
        entries[starts] |= _UNMEASURED
        bounds = [*starts.tolist(), len(entries)]
        for priority, start, end in zip(
            priorities[starts].tolist(), bounds, bounds[1:]
        ):
            if priority not in self._runs:
                self._runs[priority] = deque()
                heapq.heappush(self._priorities, priority)
            runs = self._runs[priority]
            runs.insert(0 if in_front else len(runs), self._keep(entries[start:end]))

    def pop(self) -> np.ndarray:
        """Dequeue the next chunk of entries with the lowest priority value."""
        runs = self._runs[self.lowest()]
        loaded_runs = []
        size = 0
        while runs and size < self._chunk:
            loaded_runs.append(self._load(runs.popleft()))
            size += len(loaded_runs[-1])
        if not runs:
            del self._runs[heapq.heappop(self._priorities)]
        return np.concatenate(loaded_runs)

    def close(self) -> None:
        if self._file:
            self._file.close()

    def _keep(self, entries: np.ndarray) -> np.ndarray | tuple[int, int]:
        if entries.nbytes <= self._room:
            self._room -= entries.nbytes
            return entries.copy()
        self._file = self._file or open_spill_file()
        return self._file.seek(0, os.SEEK_END), self._file.write(entries.tobytes())

    def _load(self, run: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(run, np.ndarray):
            self._room += run.nbytes
            return run
        offset, size = run
        self._file.seek(offset)
        return np.frombuffer(self._file.read(size), np.int64)


class _RecursionLevel:
    """Sorts the suffixes of the text at one level of the SA-IS recursion.

    Queues are ordered by symbol group. Each splitter has its own odd-numbered group, which is
    streamed. The symbols between two splitters are rare enough to be sorted in memory.
    Within a group, induced suffixes have an even priority and the seeds of a pass the next odd one.
    """

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        splitters: np.ndarray,
        memory: MemoryBudget,
    ):
        self.text = text
        self.size = len(text) - PADDING
        self.memory = memory
        self.last_group = 2 * len(splitters)
        self.groups = memory.array(
            alphabet_size, np.min_scalar_type(2 * self.last_group + 1)
        )
        for chunk in memory.chunks(alphabet_size):
            symbols = np.arange(chunk.start, chunk.stop)
            self.groups[chunk] = splitters.searchsorted(
                symbols
            ) + splitters.searchsorted(symbols, "right")
        self._windows = sliding_window_view(text, PADDING // text.itemsize)

    def suffixes(self, depth: int) -> SortedSuffixBatches:
        """Yield this level's suffixes in descending order. See `sorted_suffixes`."""
        if self.size:
            for positions, lcps, _ in self._induce(self._sorted_minima(depth), depth):
                yield positions, lcps

    def _minima(self) -> np.ndarray:
        """Return the LMS positions in text order, followed by the end-of-text position."""
        lms_positions = self.memory.array(self.size // 2 + 1, np.int64)
        count = 0
        run_starts = np.zeros(0, np.int64)
        for chunk in self.memory.chunks(self.size - 1):
            differs = self.text[chunk] != self.text[chunk.start + 1 : chunk.stop + 1]
            run_starts = np.concatenate(
                [run_starts[-1:], np.flatnonzero(differs) + chunk.start + 1]
            )
            is_descent = self.text[run_starts] < self.text[run_starts - 1]
            chunk_lms = run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]
            lms_positions[count : count + len(chunk_lms)] = chunk_lms
            count += len(chunk_lms)
        lms_positions[count] = self.size
        return lms_positions[: count + 1]

    def _sorted_minima(self, depth: int) -> SortedSuffixBatches:
        """Yield the LMS suffixes in descending order."""
        memory = self.memory
        lms_positions = self._minima()
        count = len(lms_positions) - 1
        index_dtype = np.min_scalar_type(count)
        reduced_text = memory.array(count + PADDING, index_dtype)
        lms_order = memory.array(count, index_dtype)
        stride = max(min(count // _MIN_SPLITTERS, memory.chunk), 1)
        splitters, last_rank, offset = [], count, 0
        for indices, is_distinct in self._sorted_stretches(lms_positions):
            ranks = last_rank - np.cumsum(is_distinct)
            reduced_text[indices], lms_order[offset : offset + len(indices)] = (
                ranks,
                indices,
            )
            splitters.extend(ranks[-offset % stride :: stride].tolist())
            last_rank = ranks[-1]
            offset = offset + len(indices)
        if last_rank == 0:
            batches = ((lms_order[chunk], 0) for chunk in memory.chunks(count))
        else:
            batches = _RecursionLevel(
                reduced_text, count, np.unique(splitters), memory
            ).suffixes((depth + 1) // 2)

        prev_index = count
        for indices, reduced_lcps in batches:
            # Equal ranks mean equal LMS substrings, so only the symbols after those need comparing.
            left, right = (
                lms_positions[idx + reduced_lcps]
                for idx in (indices, np.append(prev_index, indices[:-1]))
            )
            known_lcps = np.minimum(left - lms_positions[indices], depth)
            yield lms_positions[indices], known_lcps + self._measure(
                left, right, depth - known_lcps
            )
            prev_index = indices[-1]

    def _sorted_stretches(
        self, lms_positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sort the LMS substrings descending, yielding their indices and whether each differs from the previous."""
        text, count = self.text, len(lms_positions) - 1
        index_lookup = self.memory.array(self.size // 2 + 1, np.min_scalar_type(count))
        for chunk in self.memory.chunks(count):
            index_lookup[lms_positions[chunk] // 2] = np.arange(chunk.start, chunk.stop)
        unsorted = (lms_positions[chunk] for chunk in self.memory.chunks(count))
        grouped = (
            batch[np.argsort(self.groups[text[batch]], kind="stable")]
            for batch in unsorted
        )
        seeds = ((batch, np.zeros_like(batch)) for batch in grouped)
        prev_position, prev_length = 0, 0
        for positions, _, is_induced in self._induce(seeds, depth=0):
            positions = positions[is_induced & (positions > 0)]
            positions = positions[text[positions - 1] > text[positions]]
            if len(positions):
                indices = index_lookup[positions // 2].astype(np.int64)
                lengths = lms_positions[indices + 1] - positions + 1
                limits = np.where(
                    lengths == np.append(prev_length, lengths[:-1]), lengths, 0
                )
                lcps = self._measure(
                    positions, np.append(prev_position, positions[:-1]), limits
                )
                yield indices, lcps < lengths
                prev_position = positions[-1]
                prev_length = lengths[-1]

    def _induce(
        self, lms_batches: SortedSuffixBatches, depth: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Induce the descending order of all suffixes from descending `lms_batches`. Depth zero skips LCPs."""
        asc_queue = _SpillablePriorityQueue(self.memory)
        desc_queue = _SpillablePriorityQueue(self.memory)
        for positions, lcps in lms_batches:
            self._seed(asc_queue, True, positions, lcps)
        last_position = np.array([self.size - 1])
        asc_queue.push(
            self._priorities(self.text[last_position], True),
            last_position << _PREFIX_BITS,
        )
        for positions, lcps, is_induced in self._sweep(asc_queue, True, depth):
            self._seed(desc_queue, False, positions[is_induced], lcps[is_induced])
        return self._sweep(desc_queue, False, depth)

    def _seed(
        self,
        queue: _SpillablePriorityQueue,
        ascending: bool,
        positions: np.ndarray,
        lcps: np.ndarray,
    ) -> None:
        """Enqueue seed suffixes, which arrive in the reverse of their processing order."""
        positions = positions[::-1]
        lcps = np.roll(lcps[::-1], 1)
        entries = positions << _PREFIX_BITS | lcps
        queue.push(
            self._priorities(self.text[positions], ascending) + 1,
            entries,
            in_front=True,
        )

    def _priorities(self, symbols: np.ndarray, ascending: bool) -> np.ndarray:
        groups = self.groups.take(symbols)
        return 2 * (groups if ascending else self.last_group - groups)

    def _sweep(
        self, queue: _SpillablePriorityQueue, ascending: bool, depth: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Drain the queue in one induction pass: suffix i enqueues suffix i - 1 if that comes later in the pass.

        Yields batches of positions, LCPs, and a mask that is true for induced suffixes and false for seeds.
        """
        prev_position = self.size
        while (priority := queue.lowest()) is not None:
            group = priority // 2
            if group % 2:
                entries = queue.pop()
                positions = entries >> _PREFIX_BITS
                lcps = entries.astype(np.uint16)
                is_induced = np.full(len(entries), priority % 2 == 0)
                sources, priorities = self._inducing(positions, is_induced, ascending)
            else:
                positions, is_induced = self._settle(queue, group, ascending)
                lcps = np.full(len(positions), _UNMEASURED, np.uint16)
                sources, priorities = self._inducing(positions, is_induced, ascending)
                sources = sources[priorities > priority]
                priorities = priorities[priorities > priority]

            order = np.argsort(priorities, kind="stable")
            sources = sources[order]
            entries = positions[sources] - 1 << _PREFIX_BITS
            if depth:
                unmeasured = np.flatnonzero(lcps == _UNMEASURED)
                predecessors = np.where(
                    unmeasured > 0, positions[unmeasured - 1], prev_position
                )
                lcps[unmeasured] = self._measure(
                    positions[unmeasured], predecessors, depth
                )
                # For two suffixes with the same first symbol, the LCP is that of their inducing suffixes plus one.
                range_minima = np.minimum.reduceat(
                    np.append(lcps, np.uint16(0)), sources + 1
                )
                entries[1:] |= np.minimum(range_minima[:-1] + 1, depth)
            queue.push(priorities[order], entries)
            prev_position = positions[-1]
            yield positions, lcps, is_induced
        queue.close()

    def _inducing(
        self, positions: np.ndarray, is_induced: np.ndarray, ascending: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the suffixes that induce the suffix one position earlier, and the induced priorities."""
        symbols = self.text.take(positions)
        prev_symbols = self.text.take(positions - 1)
        induces = (prev_symbols > symbols if ascending else prev_symbols < symbols) | (
            prev_symbols == symbols
        ) & is_induced
        sources = np.flatnonzero(induces & (positions > 0))
        return sources, self._priorities(prev_symbols[sources], ascending)

    def _settle(
        self, queue: _SpillablePriorityQueue, group: int, ascending: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes of a group of rare symbols in memory, including those induced within the group."""
        pending = {2 * group: [], 2 * group + 1: []}
        while queue.lowest() in pending:
            pending[queue.lowest()].append(queue.pop() >> _PREFIX_BITS)
        positions = np.concatenate([*pending[2 * group], *pending[2 * group + 1]])
        queued_indices = np.arange(len(positions))
        is_induced = queued_indices < sum(map(len, pending[2 * group]))

        rounds = [(positions, is_induced, queued_indices)]
        offset = 0
        while len(positions):
            sources, priorities = self._inducing(positions, is_induced, ascending)
            sources = sources[priorities == 2 * group]
            rounds.append(
                (positions[sources] - 1, np.ones(len(sources), bool), offset + sources)
            )
            offset += len(positions)
            positions, is_induced, _ = rounds[-1]
        positions, is_induced, inducers = (
            np.concatenate(column) for column in zip(*rounds)
        )

        # For each symbol, queued suffixes keep their order and newly induced ones precede the seeds.
        tiebreakers = np.full(len(positions), np.count_nonzero(rounds[0][1]))
        tiebreakers[queued_indices] = queued_indices + ~rounds[0][1]
        symbols = self.text[positions].astype(np.int64)
        keys = (symbols if ascending else -symbols) * (
            len(queued_indices) + 2
        ) + tiebreakers
        order = _sort_by_linked_keys(keys, inducers)
        return positions[order], is_induced[order]

    def _measure(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct comparison, capped at `limits`."""
        limits = np.minimum(limits, self.size - np.maximum(left, right))
        lcps = np.zeros(len(left), np.int64)
        active_pairs = np.flatnonzero(limits)
        width, offset = self._windows.shape[1], 0
        while len(active_pairs):
            differs = (
                self._windows[left[active_pairs] + offset]
                != self._windows[right[active_pairs] + offset]
            )
            first_mismatch = differs.argmax(axis=1)
            is_equal = (first_mismatch == 0) & ~differs[:, 0]
            lcps[active_pairs] = offset + np.where(is_equal, width, first_mismatch)
            offset += width
            active_pairs = active_pairs[is_equal & (limits[active_pairs] > offset)]
        return np.minimum(lcps, limits)


def _sort_by_linked_keys(keys: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Argsort by key, breaking ties by following `links` with pointer doubling until the keys differ."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    unresolved = np.arange(len(keys))
    keys = keys[order]
    while len(unresolved):
        is_run_start = arrays.changes(keys)
        ranks[order[unresolved]] = np.maximum.accumulate(
            np.where(is_run_start, unresolved, 0)
        )
        unresolved = unresolved[~(is_run_start & np.append(is_run_start[1:], True))]
        tied = order[unresolved]
        keys = ranks[tied] * len(ranks) + ranks[links[tied]]
        links[tied] = links[links[tied]]
        tie_order = np.argsort(keys)
        order[unresolved], keys = tied[tie_order], keys[tie_order]
    return order
