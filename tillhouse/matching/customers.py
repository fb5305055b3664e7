"""Household matching: link related customer accounts even when their emails differ."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import empty_as_null, normalized
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.components import cluster_members
from tillhouse.registry import job

_PHONE_COLUMNS = ("phone", "default_address_phone")
_ADDRESS_COLUMNS = (
    "default_address_address1",
    "default_address_zip",
    "default_address_country_code",
)

# Require at least seven digits, and reject placeholders made of a single repeated digit.
_VALID_PHONE_PATTERN = r"\A(?!(\d)\1*+\z)\d{7}"


def cluster_households(raw_customers: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email, phone number or street address."""
    contacts = raw_customers.select(
        F.col("customer_id").alias("member"),
        *(
            empty_as_null(normalized(name)).alias(name)
            for name in ("email", *_ADDRESS_COLUMNS)
        ),
        *(F.regexp_replace(name, "[^0-9]+", "").alias(name) for name in _PHONE_COLUMNS),
    )
    match_keys = F.array(
        _build_match_key("email", F.col("email")),
        _build_match_key("address", *map(F.col, _ADDRESS_COLUMNS)),
        *(
            _build_match_key(
                "phone", F.when(F.col(name).rlike(_VALID_PHONE_PATTERN), F.col(name))
            )
            for name in _PHONE_COLUMNS
        ),
    )
    return cluster_members(
        contacts.select("member"),
        contacts.select("member", F.explode(match_keys).alias("trait")).dropna(),
        F.min("member").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
    ).withColumnRenamed("member", "customer_id")


def _build_match_key(key_type: str, *parts: Column) -> Column:
    """Concatenate `key_type` and `parts` into a match key, which is null if any part is null.

    The parts are lowercase, so the uppercase separator cannot collide with their content.
    """
    delimited_parts = (column for part in parts for column in (F.lit("S"), part))
    return F.concat(F.lit(key_type), *delimited_parts)


@job
def customer_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Group accounts into households, since email alone is an imperfect customer key."""
    return cluster_households(Warehouse.open(spark, location)["shopify_customers"])
