"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity", 2020. If no shingle repeats, the similarity reduces to the standard Jaccard index.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm import arrays
from tillhouse.llm.texts import TextBuffer, WordSpans

# Number of hash bits in a shingle id. The remaining high bits of the sort key hold the row index.
_ID_BITS = 44


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, sorted by row and shingle id.

    Raw weights are at least 1 and are normalised by their per-text sum, which is stored in `totals`.
    """

    rows: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "Shingles":
        """Build shingles of `width` whitespace-delimited words, lowercasing ASCII letters.

        A shorter text, even one with no words, yields a single shingle. Weights use sublinear
        (logarithmic) term frequency so that one repeated line cannot dominate a text.
        """
        words = WordSpans(TextBuffer(texts), lower=True)
        n_texts = len(texts)
        padded = np.zeros(len(words.starts) + n_texts * width, np.uint64)
        padded[
            np.arange(len(words.starts))
            + np.repeat(np.arange(n_texts) * width, words.counts)
        ] = words.hashes()
        rows, positions = arrays.expand_groups(np.maximum(words.counts - width + 1, 1))
        hashes = arrays.window_hashes(padded, width)[
            words.first[rows] + rows * width + positions
        ]

        keys, counts = np.unique(
            rows.astype(np.uint64) << _ID_BITS | hashes >> 64 - _ID_BITS,
            return_counts=True,
        )
        rows = (keys >> _ID_BITS).astype(np.int64)
        weights = 1 + np.log(counts)
        offsets = np.searchsorted(rows, np.arange(n_texts + 1))
        totals = np.bincount(rows, weights)
        return cls(
            rows, keys & (1 << _ID_BITS) - 1, weights / totals[rows], offsets, totals
        )

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.ids[row_slice], self.weights[row_slice]


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the sum, over shared shingles i, of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i])."""
    indices = np.minimum(np.searchsorted(right[0], left[0]), len(right[0]) - 1)
    is_shared = right[0][indices] == left[0]
    x = left[1][is_shared]
    y = right[1][indices[is_shared]]
    # After sorting by x / y, the maximum is the y term for j < i and the x term for j >= i.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_mass = 1 - x.cumsum() + x
    y_mass = 1 - y.sum() + y.cumsum() - y
    return float((1 / (x_mass / x + y_mass / y)).sum())


def signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute one signature per text. The per-register collision probability equals the texts' similarity.

    Each shingle is a Poisson process whose rate is its weight, with each arrival assigned to a random
    register. A register keeps the shingle that arrives first. Sampling stops for a shingle once its
    arrival time exceeds the minimum recorded in every register of its text.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    registers = np.zeros(n_texts * n_registers, np.uint64)
    rows = shingles.rows
    seeds = arrays.mix64(shingles.ids)
    weights = shingles.weights
    elapsed, step = np.zeros(len(rows)), 0
    while len(rows):
        n_steps = max(step // 2, 1)
        draws = arrays.mix64(
            seeds
            + np.arange(step, step + n_steps, dtype=np.uint64)[:, None]
            * arrays.GOLDEN_RATIO_64
        )
        times = elapsed + np.cumsum(
            -np.log((draws.astype(np.uint32) + 0.5) / 2**32), axis=0
        )
        arrivals = (times / weights).ravel()
        slots = (
            rows * n_registers
            + ((draws >> 32) * np.uint64(n_registers) >> 32).view(np.int64)
        ).ravel()
        np.minimum.at(min_times, slots, arrivals)
        min_indices = np.flatnonzero(arrivals == min_times[slots])
        registers[slots[min_indices]] = seeds[min_indices % len(seeds)]

        active = (
            times[-1] / weights
            < min_times.reshape(n_texts, n_registers).max(axis=1)[rows]
        )
        rows = rows[active]
        seeds = seeds[active]
        weights = weights[active]
        elapsed = times[-1][active]
        step += n_steps
    return registers.reshape(n_texts, n_registers)
