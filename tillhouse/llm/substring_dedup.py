"""Word-level substring deduplication using super-k-mer partitioning.

A window's minimiser is its lowest-ranked word n-gram under a fixed pseudo-random ordering. Identical
windows have the same minimiser, so they are partitioned into the same bucket. Adjacent windows usually
share a minimiser too and are shuffled as one string, a super-k-mer, so each word is sent about three
times instead of once per window. Frequent n-grams rank last to limit skew: otherwise all the windows
around a line shared by many documents could land in one bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, blocks
from tillhouse.llm.tasks import Columns, carried, prepare_task_input
from tillhouse.llm.texts import SPACE_BYTE, SPANS_SCHEMA, TextBuffer, WordSpans

_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed_spans {SPANS_SCHEMA}, kept_text string"
)

# Maximum windows per super-k-mer, since each reply is a 64-bit mask with one bit per window.
_RUN_WINDOWS = 64

# The frequent n-gram filter only affects partitioning, never which duplicates are found.
_FREQUENT_IN_BLOCK = 4
_FREQUENT_GRAMS = 1 << 17
_FREQUENT_SLOTS = 1 << 21

# Each bucket is processed in sub-partitions (lanes), selected by additional bits of the minimiser.
_LANES = 8
_SORT_BATCH_WINDOWS = 30_000


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    minimiser: int = 6,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    `text` is split on ASCII whitespace and words are compared byte for byte. All occurrences are
    removed, including the first and those within one document, so duplicate rows lose all their
    words. Nothing is removed from null texts or texts shorter than a window.

    Adds `n_words`, `n_removed`, `removed_spans` (byte ranges) and `kept_text`, which preserves the
    original whitespace of the remaining words.
    """
    if not 0 < minimiser <= window:
        raise ValueError("a minimiser has at least one word, and no more than a window")
    task_input, schema = prepare_task_input(docs, _RESULT_SCHEMA, "text")
    corpus = blocks.partition_by_size(task_input, block_bytes)
    buckets = corpus.count
    ngram_filter = docs.sparkSession.sparkContext.broadcast(
        _build_frequent_ngram_filter(corpus, minimiser)
    )

    def build_super_kmers(block: pa.Table) -> _SuperKmers:
        return _SuperKmers(
            WordSpans(TextBuffer(block["text"])),
            window,
            minimiser,
            ngram_filter.value,
            buckets,
        )

    def emit_super_kmers(block: pa.Table) -> tuple[Columns, np.ndarray]:
        super_kmers = build_super_kmers(block)
        return (
            super_kmers.distinct,
            np.bincount(super_kmers.codes) > 1,
            super_kmers.lanes,
        ), super_kmers.buckets

    def remove_duplicates(block: pa.Table, replies: pa.Table) -> Columns:
        super_kmers = build_super_kmers(block)
        words = super_kmers.words
        texts = super_kmers.words.texts
        starts = super_kmers.flagged_windows(
            blocks.align_replies(replies, super_kmers.buckets)["repeats"]
        )
        spans = words.byte_spans(starts, starts + window)
        n_removed = words.count_within(*spans)
        return (
            *carried(block),
            words.counts,
            n_removed,
            texts.span_lists(*spans),
            texts.without(*spans),
        )

    requests = blocks.scatter(
        emit_super_kmers,
        "words binary, repeated boolean, lane tinyint",
        buckets,
        corpus,
    )
    replies = blocks.reply(
        partial(_find_repeated_windows, window),
        "repeats bigint",
        corpus.count,
        requests,
    ).stored()
    return blocks.to_rows(remove_duplicates, schema, corpus, replies)


def _slot_indices(ngram_hashes: np.ndarray) -> np.ndarray:
    return ngram_hashes.view(np.int64) & (_FREQUENT_SLOTS - 1)


def _build_frequent_ngram_filter(corpus: blocks.Blocks, minimiser: int) -> np.ndarray:
    """Build a fixed-size boolean array marking the hash slots of the corpus's most frequent n-grams."""

    def count_frequent_ngrams(block: pa.Table) -> Columns:
        ngrams = arrays.window_hashes(
            WordSpans(TextBuffer(block["text"])).hashes(), minimiser
        )
        ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
        return (
            ngrams[counts >= _FREQUENT_IN_BLOCK],
            counts[counts >= _FREQUENT_IN_BLOCK],
        )

    grouped = blocks.to_rows(
        count_frequent_ngrams, "gram bigint, count bigint", corpus
    ).groupBy("gram")
    top_ngrams = (
        grouped.agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "gram")
        .limit(_FREQUENT_GRAMS)
    )
    ngram_filter = np.zeros(_FREQUENT_SLOTS, bool)
    ngram_filter[_slot_indices(top_ngrams.toArrow()["gram"].to_numpy())] = True
    return ngram_filter


class _SuperKmers:
    """A block's dictionary-encoded super-k-mers, with their start positions and bucket assignments."""

    def __init__(
        self,
        words: WordSpans,
        window: int,
        minimiser: int,
        ngram_filter: np.ndarray,
        buckets: int,
    ):
        ngrams = arrays.window_hashes(words.hashes(), minimiser)
        ranks = (
            ngrams >> 1 | ngram_filter[_slot_indices(ngrams)].astype(np.uint64) << 63
        )
        minimisers = arrays.window_minima(ranks, window - minimiser + 1)
        is_valid = words.window_starts(window)[: len(minimisers)]
        is_run_start = arrays.changes(minimisers) | arrays.changes(is_valid)
        boundaries = np.append(np.flatnonzero(is_run_start), len(minimisers))
        starts = boundaries[:-1][is_valid[is_run_start]]
        ends = boundaries[1:][is_valid[is_run_start]]
        _, self.starts, ends = arrays.split_spans(starts, ends, _RUN_WINDOWS)

        encoded = words.phrases(self.starts, ends + window - 1).dictionary_encode()
        self.words = words
        self.codes = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary
        keys = minimisers[self.starts[arrays.first_occurrence_indices(self.codes)]]
        self.buckets, self.lanes = np.divmod(
            blocks.assign_buckets(arrays.mix64(keys), buckets * _LANES), _LANES
        )

    def flagged_windows(self, bitmasks: np.ndarray) -> np.ndarray:
        """Return the first word index of each flagged window, given one bitmask per distinct super-k-mer."""
        bits = np.unpackbits(bitmasks[self.codes].astype("<i8").view(np.uint8)).reshape(
            -1, _RUN_WINDOWS
        )
        rows, window_offsets = np.nonzero(bits)
        return self.starts[rows] + window_offsets


def _find_repeated_windows(window: int, bucket: pa.Table) -> Columns:
    """Return a bitmask of duplicate windows for each super-k-mer in a bucket."""
    bucket, bitmasks = bucket.combine_chunks(), np.zeros(len(bucket), np.int64)
    for lane in range(_LANES):
        in_lane = bucket["lane"].to_numpy() == lane
        bitmasks[in_lane] = _find_repeats_in_lane(window, bucket.filter(in_lane))
    return [bitmasks]


def _find_repeats_in_lane(window: int, lane: pa.Table) -> np.ndarray:
    data, offsets = arrays.array_bytes(lane["words"])
    word_starts = np.concatenate([[0], np.flatnonzero(data == SPACE_BYTE) + 1])
    first_words = np.searchsorted(word_starts, offsets)
    rows, window_offsets = arrays.expand_groups(np.diff(first_words) - window + 1)
    first_words = first_words[rows] + window_offsets
    is_duplicate = _flag_duplicate_spans(
        data, word_starts[first_words], word_starts[first_words + window]
    )
    is_duplicate |= lane["repeated"].to_numpy()[rows]
    bits = np.zeros((len(lane), _RUN_WINDOWS), bool)
    bits[rows[is_duplicate], window_offsets[is_duplicate]] = True
    return np.packbits(bits).view("<i8")


def _flag_duplicate_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Flag duplicate byte ranges by sorting on a short fingerprint, then comparing all bytes on ties."""
    sizes = ends - starts
    chunks = arrays.sliding_uint64(data)
    keys = np.zeros(len(starts), np.uint64)
    for probe in range(3):
        keys = arrays.mix64(
            keys + chunks[starts + np.maximum(sizes - 8, 0) * probe // 2]
        )
    keys = np.where(sizes >= 8, keys, 0) + sizes.astype(np.uint64)

    order = np.argsort(keys)
    is_run_start = arrays.changes(keys[order])
    candidates = order[~(is_run_start & np.roll(is_run_start, -1))]
    candidate_keys = keys[candidates]
    is_duplicate = np.zeros(len(starts), bool)
    for batch in np.split(
        candidates,
        np.searchsorted(candidate_keys, candidate_keys[::_SORT_BATCH_WINDOWS]),
    ):
        values = arrays.take_spans(data, starts[batch], ends[batch])
        ranks = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)
        is_duplicate[batch] = np.bincount(ranks)[ranks] > 1
    return is_duplicate
