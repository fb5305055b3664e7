"""Infer product types for families that are no longer in the catalog.

A name usually contains one token that identifies the type, such as 'beanie', among many that do not.
The model is therefore a decision list: one rule per token, with the highest-confidence match applied.
The rule table grows with the vocabulary, so it is joined rather than held in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import first_per_key
from tillhouse.registry import job
from tillhouse.sources.scratch import materialize

# Hold a family out for evaluation if the MD5 digest of its key matches (3 in 16 families).
_HOLDOUT_PATTERN = "^[012]"
# Smoothing pseudocount added to each token's total, so that rare tokens get low confidence.
_DOUBT = 3
# Sentinel added to every name; it cannot collide with a real token. Its rule predicts the most common type.
_ANY_NAME = "*"


def infer_types(families: DataFrame) -> DataFrame:
    """Assign each family a `data_split` and predict its type from its name, using rules fitted on 'train'."""
    data_split = (
        F.when(F.isnull("product_type"), "unlabeled")
        .when(F.md5("product_family_key").rlike(_HOLDOUT_PATTERN), "test")
        .otherwise("train")
    )
    examples = materialize(
        families.select(
            "product_family_key",
            "family_name",
            "product_type",
            data_split.alias("data_split"),
        )
    )
    tokens = examples.withColumn("word", F.explode(_words("family_name")))
    rules = (
        tokens.filter(tokens.data_split == "train")
        .groupBy("word", "product_type")
        .count()
        .groupBy("word")
        .agg(
            F.min(F.struct(-F.col("count"), "product_type")).product_type.alias(
                "predicted_type"
            ),
            (F.max("count") / (F.sum("count") + _DOUBT)).alias("confidence"),
        )
    )
    rule_priority = [F.desc("confidence"), "predicted_type"]
    predictions = first_per_key(
        lookup_join(tokens, rules, "word"), ["product_family_key"], rule_priority
    )
    return predictions.select(*examples.columns, "predicted_type")


def _words(column_name: str) -> Column:
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(column_name, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.array_union(tokens, F.lit([_ANY_NAME]))


@job
def product_type_inference(spark: SparkSession, location: str) -> DataFrame:
    """Learn product types from catalog names and assign them to deleted and name-only families."""
    return infer_types(Warehouse.open(spark, location)["dim_product_families"])
