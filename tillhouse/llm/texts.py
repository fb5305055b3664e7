"""Represent a text column as a contiguous byte buffer, and its words as spans of that buffer."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays

# Spark type for the spans of a text: zero-based, half-open ranges [start, end).
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

# Regex for a word delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

SPACE_BYTE = ord(" ")


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != SPACE_BYTE) & ((data < ord("\t")) | (data > ord("\r")))


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a-z, 0-9 or part of a non-ASCII character."""
    return (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )


class TextBuffer:
    """Concatenated UTF-8 texts, each followed by a space so that no word or span crosses a row boundary."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        values = column.cast(pa.binary()).fill_null(b"")
        self.data, self.offsets = arrays.array_bytes(
            pc.binary_join_element_wise(values, b"", b" ")
        )
        self.count = len(column)
        self.starts, self.ends = self.offsets[:-1], self.offsets[1:] - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Group sorted byte spans into one `SPANS_SCHEMA` value per text."""
        rows = self.rows_at(starts)
        bounds = [starts - self.starts[rows], ends - self.starts[rows]]
        return arrays.group_into_lists(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), rows, self.count
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text's bytes with the given sorted, disjoint spans removed."""
        keep_mask = ~arrays.span_mask(len(self.data), starts, ends)
        keep_mask[self.ends] = False
        num_removed = np.bincount(
            self.rows_at(starts), ends - starts, self.count
        ).astype(np.int64)
        return arrays.binary_array(
            self.data[keep_mask],
            arrays.sizes_to_offsets(self.ends - self.starts - num_removed),
        )


class WordSpans:
    """The words (maximal runs of word bytes) in a text buffer, indexed consecutively across all its texts."""

    def __init__(
        self,
        texts: TextBuffer,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_white_space,
        lower: bool = False,
    ):
        self.texts, self.data = texts, texts.data
        if lower:
            is_upper = self.data - np.uint8(ord("A")) < 26
            self.data = self.data + is_upper * np.uint8(ord("a") - ord("A"))
        self._inside = is_word_byte(self.data)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.first)

    def rows_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index for each word index."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return arrays.span_hashes(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the words that start an n-gram of `width` words within a single text."""
        first_words = self.first[:-1]
        return arrays.span_mask(
            len(self.starts),
            first_words,
            first_words + np.maximum(self.counts - width + 1, 0),
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract word ranges as binary values, with a single space after each word."""
        spaced_data = self.data.copy()
        keep_mask = self._inside.copy()
        spaced_data[self.ends], keep_mask[self.ends] = SPACE_BYTE, True
        offsets = arrays.sizes_to_offsets(self.ends - self.starts + 1)
        return arrays.take_spans(spaced_data[keep_mask], offsets[starts], offsets[ends])

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word ranges to merged byte spans, each extending to the next word or end of text."""
        next_word = np.append(self.starts, len(self.data))[ends]
        text_end = self.texts.ends[self.rows_at(starts)]
        return arrays.merge_spans(self.starts[starts], np.minimum(next_word, text_end))

    def count_within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the words of each text that fall within the given disjoint byte spans."""
        word_counts = np.searchsorted(self.starts, ends) - np.searchsorted(
            self.starts, starts
        )
        return np.bincount(
            self.texts.rows_at(starts), word_counts, self.texts.count
        ).astype(np.int64)
