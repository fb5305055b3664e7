"""Jobs that run the corpus operators on a folder of Parquet tables, using production parameters.

Jobs that rewrite text output a digest per document so that runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.html_extraction import extract_main_text, train_extractor
from tillhouse.llm.language_model import score_texts, train_katz
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import near_duplicate_classes
from tillhouse.llm.page_labels import bootstrap_labels
from tillhouse.llm.quality import (
    classify_quality,
    mine_abusive_terms,
    train_quality_classifier,
)
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_repeated_bytes


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table, such as `documents` or `benchmark`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and report per-document statistics."""
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_bytes(_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus to roughly balance its sources, using its total token count as the budget."""
    return mix_sources(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz model trained with a 20% holdout."""
    held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(1))
    docs = _texts(spark, folder).withColumn("held_out", held_out)
    model = train_katz(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with an extractor trained on labels bootstrapped from the pages."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, train_extractor(bootstrap_labels(pages)))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality and civility, and flag whether to keep it."""
    docs = _texts(spark, folder)
    abusive_terms = mine_abusive_terms(docs, read_table(spark, folder, "labels"))
    quality_score = F.least("prose_score", "variety_score").alias("quality_score")
    scored = classify_quality(docs, train_quality_classifier(docs, abusive_terms))
    return scored.select("doc_id", quality_score, "civility_score", "keep")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items matched."""
    return find_contamination(
        _texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word windows and report per-document statistics."""
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_windows(_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(_texts(spark, folder)).drop("text_digest")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
