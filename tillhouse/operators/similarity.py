"""Fuzzy text matching that generates candidates with MinHash LSH and scores them by exact Jaccard similarity."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.skew import salted_join
from tillhouse.sources.scratch import materialize


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    false_negative_rate: float = 0.003,
    hashes_per_band: int = 6,
) -> DataFrame:
    """Return (left_text, right_text, similarity) for pairs of `text` values that meet the threshold.

    Similarity is the Jaccard index of the trigram sets. Only texts that share a MinHash band are
    compared. A pair exactly at the threshold is missed with probability `false_negative_rate`, more
    similar pairs less often, and identical texts never. Increasing `hashes_per_band` requires more
    bands but produces fewer false-positive candidates.
    """
    band_match_probability = min(threshold**hashes_per_band, 1 - false_negative_rate)
    num_bands = math.ceil(
        math.log(false_negative_rate) / math.log(1 - band_match_probability)
    )
    texts_df = left.select(F.lit("left").alias("side"), "text").union(
        right.select(F.lit("right"), "text")
    )
    signatures_df = materialize(
        _compute_minhash_signatures(texts_df, num_bands, hashes_per_band)
    )

    def select_side(side: str, *columns: ColumnOrName) -> DataFrame:
        return signatures_df.filter(signatures_df.side == side).select("text", *columns)

    def explode_buckets(side: str) -> DataFrame:
        buckets_df = select_side(side, F.size("trigrams"), F.explode("buckets"))
        return buckets_df.toDF(f"{side}_text", f"{side}_size", "bucket")

    size_cols = "left_size", "right_size"
    candidates_df = (
        salted_join(explode_buckets("left"), explode_buckets("right"), ["bucket"])
        .filter(F.least(*size_cols) / F.greatest(*size_cols) >= threshold)
        .select("left_text", "right_text")
        .distinct()
    )
    for side in ("left", "right"):
        candidates_df = lookup_join(
            candidates_df,
            select_side(side, "trigrams").toDF(f"{side}_text", side),
            f"{side}_text",
        )
    similarity = F.size(F.array_intersect("left", "right")) / F.size(
        F.array_union("left", "right")
    )
    scored_df = candidates_df.select(
        "left_text", "right_text", similarity.alias("similarity")
    )
    return scored_df.filter(scored_df.similarity >= threshold)


def _compute_minhash_signatures(
    texts_df: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Deduplicate rows and add `trigrams` and `buckets` (one per band), dropping texts with no trigrams."""
    trigrams = F.array_distinct(
        F.regexp_extract_all("text", F.lit("(?s)(?=(...))."), 1)
    )

    def hash_band(band: int) -> Column:
        seeds = range(band * hashes_per_band, (band + 1) * hashes_per_band)
        return F.expr(
            f"xxhash64({', '.join(f'min(xxhash64({seed}, code))' for seed in seeds)})"
        )

    # The texts are small but CPU-intensive to hash, so AQE would coalesce them into too few tasks.
    return (
        texts_df.repartition(
            texts_df.sparkSession.sparkContext.defaultParallelism, "text"
        )
        .distinct()
        .withColumn("trigram", F.explode(trigrams))
        .withColumn("code", F.xxhash64("trigram"))
        .groupBy(*texts_df.columns)
        .agg(
            trigrams.alias("trigrams"),
            F.array(*map(hash_band, range(num_bands))).alias("buckets"),
        )
    )
