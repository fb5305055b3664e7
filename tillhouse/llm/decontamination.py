"""Detect benchmark contamination in training text using a broadcast set of normalised word n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.tasks import Columns, add_columns, store
from tillhouse.llm.texts import SPANS_SCHEMA, TextBuffer, WordSpans, letter_or_digit
from tillhouse.operators.ordering import number_rows_globally

_CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, hit_spans {SPANS_SCHEMA}, item_ids array<string>, clean_text string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each document's `text` that match an n-gram from a benchmark item.

    `benchmark` has `item_id` and `text`. Texts are tokenised into alphanumeric words, with A-Z
    lowercased. An n-gram is `window` consecutive words of an item, or the whole item if it is shorter.

    Adds `n_words`, `n_hit` (the number of words covered by any match), `hit_spans` (their byte
    ranges), `item_ids` (the distinct matched ids, as sorted strings) and `clean_text` (the text
    with those ranges removed). Texts and items that are null or have no words match nothing. An item
    with a null id still matches but is not listed, and duplicate items count once.

    At most `broadcast_bytes` of benchmark text, plus one item, are broadcast at a time. A larger
    benchmark is processed in chunks, with one corpus scan per chunk. The corpus is never shuffled.
    """
    result_df = docs.withColumns(
        {
            "hit_spans": F.array().cast(SPANS_SCHEMA),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for chunk_index, items in enumerate(_parts(benchmark, broadcast_bytes)):
        # Only the arrays are broadcast, since executors may not have the class.
        ngrams = docs.sparkSession.sparkContext.broadcast(
            vars(_WindowSet.of(items, window))
        )
        input_df = store(result_df.drop("clean_text")) if chunk_index else result_df
        result_df = add_columns(
            input_df,
            partial(_scan, ngrams),
            _CONTAMINATION_SCHEMA,
            "text",
            "hit_spans",
            "item_ids",
        )
    return result_df


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True, **options: int
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, or only the matched spans if `whole_documents` is false.

    The result has exactly the columns of `docs`, and texts without a match are unchanged.
    """
    flagged_df = find_contamination(
        docs.select(F.struct("*").alias("doc"), "text"), benchmark, **options
    )
    is_clean = F.col("n_hit") == 0
    if whole_documents:
        return flagged_df.filter(is_clean).select("doc.*")
    text = F.when(is_clean, F.col("text")).otherwise(F.col("clean_text"))
    return flagged_df.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _parts(benchmark: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    items_df = benchmark.filter(F.col("text") != "").select(
        F.col("item_id").cast("string"), "text"
    )
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items_df.toArrow()
        return
    offsets_df = store(
        number_rows_globally(
            items_df, ["item_id", "text"], "number", {"before": (F.sum, item_bytes)}
        )
    )
    chunk_col = F.floor(F.coalesce("before", F.lit(0)) / chunk_bytes)
    for chunk_index in range(total_bytes // chunk_bytes + 1):
        yield offsets_df.filter(chunk_col == chunk_index).select(
            "item_id", "text"
        ).toArrow()


def _words(texts: pa.ChunkedArray) -> WordSpans:
    return WordSpans(TextBuffer(texts), letter_or_digit, lower=True)


@dataclass(frozen=True)
class _WindowSet:
    """An index of distinct benchmark n-grams, sorted by hash, with the ids of the items containing each.

    `occupied` is a bitmap over the low bits of the hashes that filters out most non-matches in one lookup.
    """

    widths: list[int]
    hashes: np.ndarray
    phrases: pa.Array
    items: pa.Array
    occupied: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_WindowSet":
        words = _words(items["text"])
        widths = np.minimum(words.counts, window)
        item_rows, offsets = arrays.expand_groups(
            np.where(widths > 0, words.counts - widths + 1, 0)
        )
        starts = words.first[item_rows] + offsets
        widths = widths[item_rows]
        hashes = np.zeros(len(starts), np.uint64)
        word_hashes = words.hashes()
        for width in (distinct_widths := np.unique(widths).tolist()):
            hashes[widths == width] = arrays.window_hashes(word_hashes, width)[
                starts[widths == width]
            ]

        encoded = words.phrases(starts, starts + widths).dictionary_encode()
        codes = encoded.indices.to_numpy()
        hashes = hashes[arrays.first_occurrence_indices(codes)]
        by_hash = np.argsort(hashes)
        by_code = np.argsort(codes)
        item_ids = arrays.group_into_lists(
            arrays.combine_chunks(items["item_id"].take(item_rows[by_code])),
            codes[by_code],
            len(hashes),
        )
        occupied = np.zeros(16 << len(hashes).bit_length(), bool)
        occupied[hashes % len(occupied)] = True
        return cls(
            distinct_widths,
            hashes[by_hash],
            encoded.dictionary.take(by_hash),
            item_ids.take(by_hash),
            occupied,
        )

    def occurrences(self, words: WordSpans) -> np.ndarray:
        """Return all matches as a 3 x N array of start word, exclusive end word and n-gram index."""
        matches = [np.zeros((3, 0), np.int64)]
        word_hashes = words.hashes()
        for width in self.widths:
            hashes = arrays.window_hashes(word_hashes, width)
            is_candidate = self.occupied[
                hashes.view(np.int64) & (len(self.occupied) - 1)
            ]
            starts = np.flatnonzero(
                is_candidate & words.window_starts(width)[: len(hashes)]
            )
            lower_bounds = np.searchsorted(self.hashes, hashes[starts])
            hits, offsets = arrays.expand_groups(
                np.searchsorted(self.hashes, hashes[starts], "right") - lower_bounds
            )
            matches.append(
                np.stack(
                    [starts[hits], starts[hits] + width, lower_bounds[hits] + offsets]
                )
            )
        starts, ends, ngram_indices = candidates = np.concatenate(matches, axis=1)
        is_exact_match = pc.equal(
            words.phrases(starts, ends), self.phrases.take(ngram_indices)
        )
        return candidates[:, is_exact_match.to_numpy(zero_copy_only=False)]


def _scan(broadcast: Broadcast, docs: pa.Table) -> Columns:
    """Match documents against one broadcast n-gram set and merge the results with their existing matches."""
    ngrams = _WindowSet(**broadcast.value)
    words = _words(docs["text"])
    texts = words.texts
    start_words, end_words, ngram_indices = ngrams.occurrences(words)

    starts, ends = words.byte_spans(start_words, end_words)
    existing_spans = arrays.combine_chunks(docs["hit_spans"])
    doc_offsets = texts.starts[existing_spans.value_parent_indices().to_numpy()]
    bounds = existing_spans.flatten()
    spans = arrays.merge_spans(
        np.concatenate([starts, doc_offsets + bounds.field("start").to_numpy()]),
        np.concatenate([ends, doc_offsets + bounds.field("end").to_numpy()]),
    )

    item_ids = [set(ids) for ids in docs["item_ids"].to_pylist()]
    rows, ngram_indices = np.unique(
        np.stack([words.rows_at(start_words), ngram_indices]), axis=1
    )
    for row, ids in zip(rows, ngrams.items.take(ngram_indices).to_pylist()):
        item_ids[row].update(ids)
    sorted_ids = [sorted(ids - {None}) for ids in item_ids]
    return (
        words.counts,
        words.count_within(*spans),
        texts.span_lists(*spans),
        sorted_ids,
        texts.without(*spans),
    )
