"""A Katz backoff language model with n-gram counts partitioned across the cluster.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context's total.
The discounted mass is redistributed to the context's unseen words in proportion to their lower-order
probabilities, so each conditional distribution sums to exactly one (Katz, "Estimation of
Probabilities from Sparse Data for the Language Model Component of a Speech Recognizer", 1987).

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. N-grams are never
pruned or replaced by hashes. A higher-order n-gram is keyed by the ids of its prefix and suffix
(n-1)-grams and partitioned by both, so frequent words and contexts do not skew the buckets.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays, blocks
from tillhouse.llm.blocks import Blocks
from tillhouse.llm.tasks import Columns, arrow_schema, carried, prepare_task_input
from tillhouse.sources.records import add_record, read_latest_record
from tillhouse.sources.scratch import temporary_folder

BLOCK_BYTES = 8 << 20

# Boundary tokens added to every text. They contain whitespace, so they cannot collide with a word.
_BEGIN, _END = " begin", " end"

_WORD_KEY = "word string"
_GRAM_KEY = "prefix bigint, suffix bigint"
_BACKOFF_SCHEMA = "total bigint, log_backoff double"
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts for one order. `frequencies[r]` is the number of n-grams seen `r` times.

    Counts at or above the last `r` are not discounted. If the frequencies are too irregular to give
    a discount ratio between zero and one, as in a tiny corpus, an absolute discount of 0.5 is used.
    """

    frequencies: np.ndarray
    tokens: int
    kinds: int

    def freed(self, counts: np.ndarray) -> np.ndarray:
        """Return the amount discounted from each count."""
        cutoff = len(self.frequencies) - 1
        freqs = self.frequencies.astype(float)
        r = np.arange(1, cutoff)
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = cutoff * freqs[cutoff] / freqs[1]
            ratios = ((r + 1) * freqs[r + 1] / (r * freqs[r]) - correction) / (
                1 - correction
            )
        amounts = np.where((ratios > 0) & (ratios < 1), r * (1 - ratios), 0.5)
        return np.concatenate([[0], amounts, [0]])[np.minimum(counts, cutoff)]

    def probabilities(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return the discounted probabilities of observed n-grams, given their context totals."""
        return (counts - self.freed(counts)) / totals

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities. An out-of-vocabulary word gets all the discounted mass."""
        total_discount = self.freed(np.arange(len(self.frequencies))) @ self.frequencies
        total, unseen_mass = _reserve_unseen_mass(self.tokens, total_discount)
        return np.where(counts > 0, self.probabilities(counts, total), unseen_mass)


@dataclass(frozen=True)
class KatzModel:
    """N-gram counts and discounts for each order, plus backoff weights for all but the highest order."""

    counts: list[Blocks]
    discounts: list[Discounts]
    weights: list[Blocks]

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return self.discounts[0].tokens

    def save(self, folder: str) -> None:
        """Write the tables to a new folder. A metadata record, written last, marks the model as complete."""
        for name, tables in (("counts", self.counts), ("weights", self.weights)):
            for order, table in enumerate(tables, 1):
                table.parcels.write.parquet(f"{folder}/{name}-{order}")
        discounts = [
            (d.frequencies.tolist(), d.tokens, d.kinds) for d in self.discounts
        ]
        record = {"number": 1, "buckets": self.counts[0].count, "discounts": discounts}
        add_record(self.counts[0].parcels.sparkSession, folder, record)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a saved model from a folder."""
        record = read_latest_record(spark, folder)
        if record is None:
            raise FileNotFoundError(f"no model has been saved at {folder}")

        def read_table(name: str, order: int, schema: str) -> Blocks:
            return Blocks(
                spark.read.parquet(f"{folder}/{name}-{order}"),
                record["buckets"],
                arrow_schema(schema),
            )

        orders = range(1, len(record["discounts"]) + 1)
        return cls(
            [read_table("counts", order, _count_schema(order)) for order in orders],
            [
                Discounts(np.array(frequencies), *totals)
                for frequencies, *totals in record["discounts"]
            ],
            [read_table("weights", order, _BACKOFF_SCHEMA) for order in orders[:-1]],
        )


def train_katz(
    docs: DataFrame,
    order: int = 2,
    max_discounted_count: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Train a model on the `text` column. Nulls are treated as empty, and duplicate rows are all counted.

    The model's tables stay in the shared checkpoint folder until it is saved. With an empty corpus, all
    tokens are out of vocabulary and have probability one.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    counts, ids = [], []
    with temporary_folder(docs.sparkSession, "tokens") as folder:
        corpus = blocks.partition_by_size(
            docs.select("text"), block_bytes, _tokenize, folder
        )
        for _ in range(order):
            if counts:
                ids.append(
                    _lookup_ngrams(corpus, ids, "id bigint", counts[-1]).stored(folder)
                )
            counts.append(_count_ngrams(corpus, ids).stored())
    discounts = [
        _estimate_discounts(table, max_discounted_count + 1) for table in counts
    ]

    weights = []
    for ngram_counts, discount in zip(counts[1:], discounts[1:]):
        lower_order_probs = _compute_probabilities(
            counts[len(weights)], discounts[len(weights)], weights[-1:]
        )
        weights.append(
            _compute_backoff_weights(
                ngram_counts, discount, lower_order_probs.stored()
            ).stored()
        )
    return KatzModel(counts, discounts, weights)


def score_texts(
    docs: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace `text` with its log10 probability, `score`. Empty or null text scores only the end token.

    Also adds `n_tokens`, `n_known` (the number of in-vocabulary tokens) and a baseline, `base_score`:
    the log10 probability under a unigram model with add-0.5 smoothing.
    """
    without_text = docs.withColumn("score", F.col("text")).drop("text")
    input_df, schema = prepare_task_input(
        without_text, _SCORES_SCHEMA, F.col("score").alias("text")
    )
    corpus = blocks.partition_by_size(input_df, block_bytes, _tokenize)
    *lower_orders, highest_order = model.counts
    ids = []
    for counts in lower_orders:
        ids.append(_lookup_ngrams(corpus, ids, "id bigint", counts).stored())
    found = [_lookup_ngrams(corpus, ids, "count bigint", highest_order).stored()]
    # Fetch weights last to avoid carrying them through the higher-order lookups.
    for order in reversed(range(len(lower_orders))):
        weights = _lookup_ngrams(
            corpus,
            ids[:order],
            f"count bigint, {_BACKOFF_SCHEMA}",
            lower_orders[order],
            model.weights[order],
        )
        found = [weights.stored(), ids[order], *found]
    return blocks.to_rows(
        partial(_score, model.discounts, highest_order.count), schema, corpus, *found
    )


def _tokenize(table: pa.Table) -> pa.Table:
    """Replace `text` with `tokens`, a dictionary-encoded list column with one dictionary per block."""
    splits = pc.ascii_split_whitespace(
        pc.ascii_lower(arrays.combine_chunks(table["text"]).fill_null(""))
    )
    non_empty = pc.not_equal(splits.flatten(), "")
    words = splits.flatten().filter(non_empty).dictionary_encode()
    row_indices = splits.value_parent_indices().filter(non_empty).to_numpy()
    offsets = arrays.sizes_to_offsets(
        np.bincount(row_indices, minlength=len(table)) + 2
    )

    codes = np.zeros(offsets[-1], np.int32)
    codes[offsets[1:] - 1] = 1
    codes[np.arange(len(row_indices)) + 2 * row_indices + 1] = (
        words.indices.to_numpy() + 2
    )
    dictionary = pa.concat_arrays(
        [pa.array([_BEGIN, _END], words.dictionary.type), words.dictionary]
    )
    tokens = pa.ListArray.from_arrays(
        offsets, pa.DictionaryArray.from_arrays(codes, dictionary)
    )
    return table.append_column("tokens", tokens).drop_columns("text").combine_chunks()


class _BlockNgrams:
    """An index of the n-grams ending at each token of a block, built from lower-order lookup results.

    `keys` holds the distinct n-grams of the next order and `buckets` their bucket assignments. `codes` maps
    each token to the key ending there, or -1 if none. Each id table in `found` increases the order by one.
    """

    def __init__(self, buckets: int, block: pa.Table, *found: pa.Table):
        tokens = arrays.combine_chunks(block["tokens"])
        self.offsets = tokens.offsets.to_numpy()
        self.keys = (tokens.values.dictionary,)
        self.codes = tokens.values.indices.to_numpy()
        self.buckets = _assign_ngram_buckets(self.keys, buckets)
        self._orders = []
        for replies in found:
            entries = blocks.align_replies(replies, self.buckets)
            if "id" in entries:
                self._lengthen(entries["id"])
                self.buckets = _assign_ngram_buckets(self.keys, buckets)
            else:
                self._orders.append((entries, self.codes))

    def at_tokens(self, order: int, field: str) -> np.ndarray:
        """Return `field` for the n-gram ending at each token, or zero if it is not in the model."""
        entries, codes = self._orders[order - 1]
        return np.append(entries[field], 0)[codes]

    def _lengthen(self, ids: np.ndarray) -> None:
        unique_ids, ranks = np.unique(np.append(ids, 0), return_inverse=True)
        ranks = ranks[self.codes]
        both_known = (ranks > 0) & (np.roll(ranks, 1) > 0)
        both_known[self.offsets[:-1]] = False
        ends = np.flatnonzero(both_known)
        pairs, codes = np.unique(
            ranks[ends - 1] << 32 | ranks[ends], return_inverse=True
        )
        self.keys = unique_ids[pairs >> 32], unique_ids[pairs & 0xFFFFFFFF]
        self.codes = np.full(len(ranks), -1, np.int32)
        self.codes[ends] = codes


def _get_ngram_keys(table: pa.Table) -> Columns:
    if "word" in table.column_names:
        return (arrays.combine_chunks(table["word"]),)
    return table["prefix"].to_numpy(), table["suffix"].to_numpy()


def _pack_keys(keys: Columns) -> pa.Array:
    if len(keys) == 1:
        return keys[0]
    return pa.Array.from_buffers(
        pa.binary(16), len(keys[0]), [None, pa.py_buffer(np.column_stack(keys))]
    )


def _assign_ngram_buckets(keys: Columns, num_buckets: int) -> np.ndarray:
    if len(keys) == 1:
        data, offsets = arrays.array_bytes(keys[0])
        return blocks.assign_buckets(
            arrays.span_hashes(data, offsets[:-1], offsets[1:]), num_buckets
        )
    prefixes, suffixes = (ids.view(np.uint64) for ids in keys)
    return blocks.assign_buckets(
        arrays.mix64(prefixes * arrays.GOLDEN_RATIO_64 + suffixes), num_buckets
    )


def _count_schema(order: int) -> str:
    return f"{_WORD_KEY if order == 1 else _GRAM_KEY}, count bigint"


def _count_ngrams(corpus: Blocks, found: list[Blocks]) -> Blocks:
    """Count the n-grams of the next order, given the lower-order ids in `found`."""
    schema = _count_schema(len(found) + 1)
    num_buckets = corpus.count

    def count_block(block: pa.Table, *replies: pa.Table) -> tuple[Columns, np.ndarray]:
        ngrams = _BlockNgrams(num_buckets, block, *replies)
        predicted = np.delete(ngrams.codes, ngrams.offsets[:-1])
        return (
            *ngrams.keys,
            np.bincount(predicted[predicted >= 0], minlength=len(ngrams.buckets)),
        ), ngrams.buckets

    def merge_counts(bucket: pa.Table) -> Columns:
        keys = _get_ngram_keys(bucket)
        codes = _pack_keys(keys).dictionary_encode().indices.to_numpy()
        first = arrays.first_occurrence_indices(codes)
        counts = np.bincount(codes, bucket["count"]).astype(np.int64)
        # Sort for better compression: frequent words get small ids, and n-grams are grouped by prefix.
        sort_order = np.argsort(-counts if len(keys) == 1 else keys[0][first])
        return *(key.take(first[sort_order]) for key in keys), counts[sort_order]

    return blocks.transform(
        merge_counts,
        schema,
        blocks.scatter(count_block, schema, num_buckets, corpus, *found),
    )


def _lookup_ngrams(
    corpus: Blocks, found: list[Blocks], fields: str, *tables: Blocks
) -> Blocks:
    """Look up `fields` for each block's distinct n-grams of the next order. Unknown n-grams get zeros.

    An n-gram's `id` is `row_number * num_buckets + bucket`, where `row_number` is 1-based.
    """
    num_buckets = tables[0].count
    names = [field.split()[0] for field in fields.split(",")]

    def build_requests(
        block: pa.Table, *replies: pa.Table
    ) -> tuple[Columns, np.ndarray]:
        ngrams = _BlockNgrams(num_buckets, block, *replies)
        return ngrams.keys, ngrams.buckets

    def build_replies(requests: pa.Table, *local_tables: pa.Table) -> Columns:
        keys = _get_ngram_keys(requests)
        indices = pc.index_in(
            _pack_keys(keys), _pack_keys(_get_ngram_keys(local_tables[0]))
        ).cast(pa.int64())
        columns = {
            name: table[name] for table in local_tables for name in table.column_names
        }
        ids = pc.add(
            pc.multiply(pc.add(indices, 1), num_buckets),
            _assign_ngram_buckets([key[:1] for key in keys], num_buckets)[0],
        )
        return [
            (ids if name == "id" else columns[name].take(indices)).fill_null(0)
            for name in names
        ]

    requests = blocks.scatter(
        build_requests, _GRAM_KEY if found else _WORD_KEY, num_buckets, corpus, *found
    )
    return blocks.reply(build_replies, fields, corpus.count, requests, *tables)


def _fetch_lower_order_field(
    ngrams: Blocks, key_column: str, lower_order: Blocks, field: str
) -> Blocks:
    """Fetch a lower-order `field` for each bucket's distinct ids in `key_column` (`prefix` or `suffix`)."""
    num_buckets = ngrams.count

    def build_requests(bucket: pa.Table) -> tuple[Columns, np.ndarray]:
        ids = np.unique(bucket[key_column].to_numpy())
        return [ids], ids % num_buckets

    def build_replies(requests: pa.Table, local_table: pa.Table) -> Columns:
        return [local_table[field].take(requests["id"].to_numpy() // num_buckets - 1)]

    return blocks.reply(
        build_replies,
        "value double",
        num_buckets,
        blocks.scatter(build_requests, "id bigint", num_buckets, ngrams),
        lower_order,
    )


def _align_fetched_values(
    ids: pa.ChunkedArray, replies: pa.Table, buckets: int
) -> np.ndarray:
    unique_ids, codes = np.unique(ids.to_numpy(), return_inverse=True)
    return blocks.align_replies(replies, unique_ids % buckets)["value"][codes]


def _estimate_discounts(counts: Blocks, cutoff: int) -> Discounts:
    def build_histogram(bucket: pa.Table) -> Columns:
        counts = bucket["count"].to_numpy()
        bins = np.minimum(counts, cutoff + 1)
        frequencies = np.bincount(bins)
        return (
            np.arange(len(frequencies)),
            frequencies,
            np.bincount(bins, counts).astype(np.int64),
        )

    histogram_df = blocks.to_rows(
        build_histogram, "times int, kinds bigint, tokens bigint", counts
    )
    frequencies, token_counts = np.zeros((2, cutoff + 2), np.int64)
    for count, *totals in (
        histogram_df.filter("times > 0")
        .groupBy("times")
        .sum("kinds", "tokens")
        .collect()
    ):
        frequencies[count], token_counts[count] = totals
    return Discounts(frequencies[:-1], int(token_counts.sum()), int(frequencies.sum()))


def _reserve_unseen_mass(
    total_count: np.ndarray, total_discount: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total and unseen-word mass, adding a pseudocount if nothing was discounted."""
    total = total_count + (total_discount == 0)
    return total, np.where(total_discount == 0, 1, total_discount) / total


def _compute_probabilities(
    counts: Blocks, discounts: Discounts, context_weights: list[Blocks]
) -> Blocks:
    """Compute each n-gram's probability. `context_weights` holds the next lower order's weights, if any."""
    num_buckets = counts.count

    def normalise_counts(bucket: pa.Table, totals: pa.Table | None = None) -> Columns:
        ngram_counts = bucket["count"].to_numpy()
        if totals is None:
            return [discounts.word_probabilities(ngram_counts)]
        return [
            discounts.probabilities(
                ngram_counts,
                _align_fetched_values(bucket["prefix"], totals, num_buckets),
            )
        ]

    totals = (
        _fetch_lower_order_field(counts, "prefix", weights, "total")
        for weights in context_weights
    )
    return blocks.transform(normalise_counts, "probability double", counts, *totals)


def _compute_backoff_weights(
    counts: Blocks, discounts: Discounts, lower_order_probs: Blocks
) -> Blocks:
    """Compute each context's total and backoff weight, row-aligned with `lower_order_probs`."""
    num_buckets = counts.count

    def compute_partial_sums(
        bucket: pa.Table, replies: pa.Table
    ) -> tuple[Columns, np.ndarray]:
        contexts, codes = np.unique(bucket["prefix"].to_numpy(), return_inverse=True)
        ngram_counts = bucket["count"].to_numpy()
        terms = (
            ngram_counts,
            discounts.freed(ngram_counts),
            _align_fetched_values(bucket["suffix"], replies, num_buckets),
        )
        return (
            contexts,
            *(np.bincount(codes, term) for term in terms),
        ), contexts % num_buckets

    def compute_weights(contexts: pa.Table, sums: pa.Table) -> Columns:
        indices = sums["context"].to_numpy() // num_buckets - 1
        total_count, total_discount, lower_order_mass = (
            np.bincount(indices, sums[name], len(contexts))
            for name in ("seen", "freed", "covered")
        )
        total, unseen_mass = _reserve_unseen_mass(
            total_count.astype(np.int64), total_discount
        )
        return total, np.log10(unseen_mass / (1 - lower_order_mass))

    suffix_probs = _fetch_lower_order_field(
        counts, "suffix", lower_order_probs, "probability"
    )
    schema = "context bigint, seen double, freed double, covered double"
    sums = blocks.scatter(
        compute_partial_sums, schema, num_buckets, counts, suffix_probs
    )
    return blocks.transform(compute_weights, _BACKOFF_SCHEMA, lower_order_probs, sums)


def _score(
    discounts: list[Discounts], buckets: int, block: pa.Table, *found: pa.Table
) -> Columns:
    ngrams = _BlockNgrams(buckets, block, *found)

    def compute_log_probs(order: int) -> np.ndarray:
        counts = ngrams.at_tokens(order, "count")
        if order == 1:
            return np.log10(discounts[0].word_probabilities(counts))
        log_probs = compute_log_probs(order - 1) + np.roll(
            ngrams.at_tokens(order - 1, "log_backoff"), 1
        )
        observed = np.flatnonzero(counts)
        totals = ngrams.at_tokens(order - 1, "total")[observed - 1]
        log_probs[observed] = np.log10(
            discounts[order - 1].probabilities(counts[observed], totals)
        )
        return log_probs

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[ngrams.offsets[:-1]] = 0
        return np.add.reduceat(values, ngrams.offsets[:-1])

    unigram_stats = discounts[0]
    counts = ngrams.at_tokens(1, "count")
    base_score = sum_per_text(
        np.log10(
            (counts + 0.5) / (unigram_stats.tokens + 0.5 * (unigram_stats.kinds + 1))
        )
    )
    n_known = sum_per_text(np.sign(counts))
    return (
        *carried(block),
        np.diff(ngrams.offsets) - 1,
        n_known,
        base_score,
        sum_per_text(compute_log_probs(len(discounts))),
    )
