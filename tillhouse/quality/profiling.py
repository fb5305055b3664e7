"""Column-level profiling of the raw exports, using a single scan per table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import is_not_blank, trimmed
from tillhouse.models import staging
from tillhouse.models.warehouse import Warehouse
from tillhouse.registry import job

STAGING_FIELDS_BY_TABLE = {
    "shopify_orders": staging.ORDER_LINE_FIELDS,
    "shopify_products": staging.VARIANT_FIELDS,
    "shopify_customers": staging.ACCOUNT_FIELDS,
}


def profile_columns(table: DataFrame) -> DataFrame:
    """Profile each column of an all-string table: nulls, blanks, padding, exact cardinality and max length."""
    frequencies = _unpivot_columns(table).groupBy("column_name", "raw_value").count()
    # Zero-count placeholder rows keep every column in the profile even when the table is empty.
    placeholder_rows = table.sparkSession.range(1).select(
        F.explode(F.lit(table.columns)), F.lit(None), F.lit(0)
    )
    raw_value = F.col("raw_value")
    trimmed_value = F.col("core")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        frequencies.union(placeholder_rows)
        .withColumn("core", trimmed(raw_value))
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(raw_value.isNull()).alias("null_count"),
            count_rows_where(trimmed_value == "").alias("empty_count"),
            count_rows_where(
                (trimmed_value != "") & (trimmed_value != raw_value)
            ).alias("padded_count"),
            F.count(raw_value).alias("distinct_count"),
            F.max(F.length(raw_value)).cast("bigint").alias("max_length"),
        )
    )


def find_unparseable_values(
    table: DataFrame, fields: Sequence[staging.Field]
) -> DataFrame:
    """Find nonblank raw values that typed staging fields parse as null, with their row counts."""
    unparseable_columns = (
        F.when(
            field.read(field.raw_name).isNull() & is_not_blank(field.raw_name),
            F.col(field.raw_name),
        ).alias(field.raw_name)
        for field in fields
        if field.is_typed
    )
    parse_failures = _unpivot_columns(table.select(*unparseable_columns)).filter(
        F.isnotnull("raw_value")
    )
    return parse_failures.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def _unpivot_columns(table: DataFrame) -> DataFrame:
    return table.unpivot([], None, "column_name", "raw_value")


def _union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    tagged_results = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.union, tagged_results)


@job
def raw_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile every column of the three raw exports to find data quality issues before modelling."""
    warehouse = Warehouse.open(spark, location)
    return _union_table_results(
        {name: profile_columns(warehouse[name]) for name in STAGING_FIELDS_BY_TABLE}
    )


@job
def typing_failures(spark: SparkSession, location: str) -> DataFrame:
    """Report raw values that staging silently converts to null."""
    warehouse = Warehouse.open(spark, location)
    return _union_table_results(
        {
            name: find_unparseable_values(warehouse[name], fields)
            for name, fields in STAGING_FIELDS_BY_TABLE.items()
        }
    )
