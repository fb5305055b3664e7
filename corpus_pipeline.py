"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the corpus
tables. All but the last preserve the `documents` schema, including any extra columns. Empty input
produces empty output; null and duplicate handling is documented per stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.quality import (
    drop_low_quality,
    mine_abusive_terms,
    train_quality_classifier,
)
from tillhouse.llm.queries import read_table
from tillhouse.llm.suffix_dedup import drop_repeated_bytes
from tillhouse.llm.tasks import store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, abusive, null and wordless texts using a classifier trained on `docs`."""
    abusive_terms = mine_abusive_terms(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, train_quality_classifier(docs, abusive_terms))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact or near duplicates. Null IDs sort last."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower ID, and drop documents left blank."""
    return drop_repeated_bytes(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to rebalance sources, using the input token count as the budget. Null is a separate source."""
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
