"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

Exact duplicates are collapsed first. Texts in the same LSH bucket are verified against a single pivot
instead of pairwise, which resolves every bucket whose texts all end up in one cluster. The remaining
buckets may still contain undetected matches. An exact search with prefix filtering on the rarest
shingles finds these, so bucket sizes need no cap. The search only compares texts from different
clusters that cannot be pruned by similarity bounds. It is slow only for large groups of texts whose
pairwise similarities are all just below the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.prob_minhash import Shingles, probability_jaccard, signatures
from tillhouse.llm.tasks import Columns, map_tables, store
from tillhouse.operators.components import find_connected_components, with_root
from tillhouse.operators.joins import semi_join, anti_join, lookup_join
from tillhouse.operators.ordering import first_per_key, top_per_key
from tillhouse.sources.scratch import temporary_folder

_ROUNDING_TOLERANCE = 1e-9
_SIGNATURE_BATCH_SIZE = 200
_PIVOT_GROWTH = 32
_BOUND_FIELDS = ("slack", "total", "rest", "excess")


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_registers: int = 5,
) -> DataFrame:
    """Cluster documents into connected components, linking texts with similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `class_id` (the cluster's smallest `doc_id`), `class_size`
    (in rows), `text_digest` and `is_representative`, which flags the row with that smallest id, breaking
    ties by smallest digest. Identical rows get the same flag. Null ids sort last, and null, empty and
    wordless texts form a single cluster.

    Every match is verified exactly. With the defaults, banding has a false negative rate of 3 in a
    million for pairs right at the threshold, and far lower for more similar pairs.
    """
    with temporary_folder(docs.sparkSession, "signatures") as folder:
        signatures_df = store(
            _compute_signatures(docs, shingle_words, bands, band_registers), folder
        )
        unique_texts = signatures_df.groupBy("text_digest").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        unique_texts = store(
            unique_texts.withColumn("node", F.monotonically_increasing_id()), folder
        )
        buckets = store(_find_candidate_buckets(unique_texts), folder)
        candidates = semi_join(unique_texts, buckets, ["node"]).selectExpr(
            "first_id AS doc_id", "text_digest", "node"
        )
        texts = lookup_join(
            docs.select("doc_id", _digest(), "text"),
            candidates,
            "doc_id",
            "text_digest",
            how="inner",
        )
        texts = store(
            first_per_key(texts, ["node"], ["node"]).select("node", "text"), folder
        )

        clusterer = _DuplicateClusterer(
            texts, threshold - _ROUNDING_TOLERANCE, shingle_words, folder
        )
        clustered = with_root(
            unique_texts.drop("bands"), clusterer.classes(buckets), "node"
        )
        representative = F.min(
            F.struct(F.isnull("first_id"), "first_id", "text_digest")
        ).alias("first")
        clusters = clustered.groupBy("root").agg(
            representative, F.sum("copies").alias("class_size")
        )
        members = lookup_join(
            signatures_df.drop("bands"),
            lookup_join(clustered, clusters, "root"),
            "text_digest",
        )
        is_representative = F.equal_null("doc_id", "first.first_id") & (
            F.col("text_digest") == F.col("first.text_digest")
        )
        class_id = F.col("first.first_id").alias("class_id")
        return store(
            members.select(
                "doc_id",
                class_id,
                "class_size",
                "text_digest",
                is_representative.alias("is_representative"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Deduplicate documents, keeping one full row per cluster found by `near_duplicate_classes`."""
    keys = ["doc_id", "text_digest"]
    representatives = near_duplicate_classes(docs, **options).filter(
        "is_representative"
    )
    matched_df = semi_join(
        docs.select("doc_id", _digest(), F.struct("*").alias("doc")),
        representatives,
        keys,
    )
    tiebreaker = F.to_json(F.col("doc").dropFields("text"))
    return first_per_key(matched_df, keys, [tiebreaker]).select("doc.*")


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 224)).alias("text_digest")


def _compute_signatures(
    docs: DataFrame, shingle_words: int, bands: int, band_registers: int
) -> DataFrame:
    def hash_bands(table: pa.Table) -> Columns:
        keys = np.tile(np.arange(bands, dtype=np.uint64), (len(table), 1))
        for start in range(0, len(table), _SIGNATURE_BATCH_SIZE):
            batch = slice(start, start + _SIGNATURE_BATCH_SIZE)
            registers = signatures(
                Shingles.of(table["text"][batch], shingle_words), bands * band_registers
            )
            for register in np.split(registers, band_registers, axis=1):
                keys[batch] = arrays.mix64(keys[batch] + register)
        offsets = np.arange(len(table) + 1) * bands
        return (
            table["doc_id"],
            table["text_digest"],
            pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel()),
        )

    schema = "doc_id bigint, text_digest binary, bands array<bigint>"
    return map_tables(docs.select("doc_id", _digest(), "text"), hash_bands, schema)


def _find_candidate_buckets(unique_texts: DataFrame) -> DataFrame:
    """Return (band, node, pivot, size) rows for the LSH buckets that contain more than one text."""
    members = unique_texts.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return lookup_join(members, buckets.filter("size > 1"), "band", how="inner")


class _DuplicateClusterer:
    """Clusters the candidate `texts` (node, text), each of which shares an LSH bucket with another."""

    def __init__(
        self, texts: DataFrame, threshold: float, shingle_words: int, folder: str
    ):
        self._texts = texts
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._folder = folder
        self._most_slack = 1 / threshold - 1

    def classes(self, buckets: DataFrame) -> DataFrame:
        """Return (node, root) for every text. Similar texts in the same bucket always share a root."""
        pivot_pairs = buckets.filter("node != pivot").select("node", "pivot").distinct()
        roots = find_connected_components(
            self._verified(pivot_pairs, "node", "pivot"), "one", "other"
        )
        clusters = store(
            with_root(self._texts.select("node"), roots, "node"), self._folder
        )

        members = lookup_join(buckets.filter("size > 2"), clusters, "node")
        unresolved = (
            members.groupBy("band")
            .agg((F.min("root") != F.max("root")).alias("mixed"))
            .filter("mixed")
        )
        entries = self._rare_shingles(
            semi_join(self._texts, semi_join(buckets, unresolved, ["band"]), ["node"])
        )

        # Start with each shingle's lowest-slack text, the most likely match for the others. Later rounds prefer
        # pivots outside the best cluster, since a shingle is resolved once only one cluster remains in it.
        num_pivots, order_by = 1, ["slack", "node"]
        while not (
            entries := store(self._linkable(entries, clusters), self._folder)
        ).isEmpty():
            pivots = top_per_key(entries, ["shingle"], order_by, num_pivots, "rank")
            pivot_lookup = pivots.select(
                "shingle", F.struct("node", "root", *_BOUND_FIELDS).alias("rival")
            )
            entry = F.struct(*_BOUND_FIELDS)
            pivot = F.col("rival")
            pairs = (
                lookup_join(entries, pivot_lookup, "shingle", how="inner")
                .filter(F.col("root") != pivot.root)
                .filter(
                    _pairwise_slack(entry, pivot) + _pairwise_slack(pivot, entry)
                    <= self._most_slack
                )
                .select(
                    "node",
                    pivot.node.alias("pivot"),
                    "root",
                    pivot.root.alias("pivot_root"),
                )
                .distinct()
            )
            merged = find_connected_components(
                self._verified(pairs, "root", "pivot_root"), "one", "other"
            )
            clusters = store(
                with_root(clusters.toDF("node", "class"), merged, "class").drop(
                    "class"
                ),
                self._folder,
            )
            entries = anti_join(entries, pivots, ["shingle", "node"]).select(
                "node", "shingle", *_BOUND_FIELDS
            )
            num_pivots = num_pivots * _PIVOT_GROWTH
            order_by = ["in_best_class", "slack", "node"]
        return clusters

    def _verified(
        self, pairs: DataFrame, src_column: str, dst_column: str
    ) -> DataFrame:
        """Return the two given columns as edges (one, other) where `node` and `pivot` meet the threshold."""
        threshold = self._threshold
        shingle_words = self._shingle_words

        def verify(table: pa.Table) -> Columns:
            sides = [
                arrays.combine_chunks(table[name]).fill_null("").dictionary_encode()
                for name in ("text", "pivot_text")
            ]
            left, right = (
                Shingles.of(side.dictionary, shingle_words) for side in sides
            )
            codes = zip(*(side.indices.to_pylist() for side in sides))
            matches = table.filter(
                [probability_jaccard(left[a], right[b]) >= threshold for a, b in codes]
            )
            return matches[src_column], matches[dst_column]

        with_pivot = lookup_join(
            pairs, self._texts.toDF("pivot", "pivot_text"), "pivot"
        )
        return map_tables(
            lookup_join(with_pivot, self._texts, "node"),
            verify,
            "one bigint, other bigint",
        )

    def _rare_shingles(self, texts: DataFrame) -> DataFrame:
        """Build a prefix index with an entry for each shingle that could be the rarest a text shares with a match.

        `slack` is the weight of the text's rarer shingles divided by that of the remaining ones. Two texts whose
        rarest shared shingle has slacks a and b have a similarity of at most 1 / (1 + a + b). Entries also hold
        the text's `total` weight, the number of remaining shingles (`rest`) and their weight minus `rest` (`excess`).
        """
        shingle_words = self._shingle_words

        def explode_shingles(table: pa.Table) -> Columns:
            shingles = Shingles.of(table["text"], shingle_words)
            rows = shingles.rows
            return (
                table["node"].take(rows),
                shingles.ids.view(np.int64),
                shingles.weights,
                shingles.totals[rows],
            )

        schema = "node bigint, shingle bigint, weight double, total double"
        shingles = map_tables(store(texts, self._folder), explode_shingles, schema)
        with_doc_freq = lookup_join(
            shingles,
            shingles.groupBy("shingle").agg(F.count("*").alias("holders")),
            "shingle",
        )
        doc_freq_window = Window.partitionBy("node").orderBy(
            F.desc("holders"), "shingle"
        )
        cumulative_weight = F.col("share")
        entries = (
            with_doc_freq.withColumn("share", F.sum("weight").over(doc_freq_window))
            .withColumn("rest", F.row_number().over(doc_freq_window))
            .filter((F.col("holders") > 1) & (cumulative_weight >= self._threshold))
            .withColumns(
                {
                    "slack": 1 / cumulative_weight - 1,
                    "excess": cumulative_weight * F.col("total") - F.col("rest"),
                }
            )
        )
        return store(entries.select("node", "shingle", *_BOUND_FIELDS), self._folder)

    def _linkable(self, entries: DataFrame, clusters: DataFrame) -> DataFrame:
        """Keep the entries whose similarity bounds still allow a match in another cluster with the same shingle."""
        entries = lookup_join(entries, clusters, "node")
        best_bounds = (
            F.min("slack").alias("slack"),
            F.min("total").alias("total"),
            F.max("excess").alias("excess"),
        )
        cluster_bounds = store(
            entries.groupBy("shingle", "root").agg(*best_bounds), self._folder
        )
        top_two = (
            top_per_key(cluster_bounds, ["shingle"], ["slack", "root"], 2, "rank")
            .groupBy("shingle")
            .agg(
                F.min_by("root", "rank").alias("best_root"),
                F.max("slack").alias("second"),
                F.count("*").alias("n"),
            )
            .filter("n = 2")
            .join(
                cluster_bounds.groupBy("shingle").agg(
                    F.struct(*best_bounds).alias("best")
                ),
                "shingle",
            )
        )
        in_best_class = F.col("root") == F.col("best_root")
        other_bounds = F.when(
            in_best_class, F.col("best").withField("slack", F.col("second"))
        ).otherwise(F.col("best"))
        return (
            lookup_join(entries, top_two, "shingle", how="inner")
            .filter(
                F.col("slack") + _pairwise_slack(other_bounds, F.struct(*_BOUND_FIELDS))
                <= self._most_slack
            )
            .select(
                "node",
                "shingle",
                *_BOUND_FIELDS,
                "root",
                in_best_class.alias("in_best_class"),
            )
        )


def _pairwise_slack(entry: Column, other: Column) -> Column:
    """Return the entry's slack, increased if `other` has too few remaining shingles to match all of the entry's."""
    return F.greatest(entry.slack, entry.total / (other.rest + entry.excess) - 1)
