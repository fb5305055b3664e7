"""The current catalog dimension, deduplicated by SKU and with repaired titles."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.products import size_suffix_pattern
from tillhouse.functions.text import empty_as_null, is_not_blank, trimmed
from tillhouse.functions.vocabulary import CATALOG_SIZES, TITLE_SIZE_PREFIX
from tillhouse.models.staging import VARIANT_FIELDS
from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.shuffles import repartition_and_split_hot_keys

ATTRIBUTE_COLUMNS = tuple(field.name for field in VARIANT_FIELDS if field.name != "sku")

_SIZE_SUFFIX_PATTERN = size_suffix_pattern("-", CATALOG_SIZES)


def deduplicate_variants(variants: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep one row per SKU and `extra_keys`, preferring active rows, then the most complete.

    All remaining columns break ties, so the result does not depend on input order.
    """
    order_by = (
        ~F.lower("status").eqNullSafe("active"),
        ~is_not_blank("title"),
        F.isnull("price"),
        F.isnull("cost_per_item"),
        F.asc_nulls_last("image_position"),
        *ATTRIBUTE_COLUMNS,
    )
    return first_per_key(variants, ["sku", *extra_keys], order_by)


def repair_titles(variants: DataFrame) -> DataFrame:
    """Clean the titles of variants already deduplicated by SKU, keeping the original as `source_title`.

    The export usually has a title only for a style's smallest size. An untitled SKU inherits the title
    of the smallest titled size, unless that size is larger than its own. Each style has one row per size
    and SKU spelling here, so window partitions stay small no matter how often the export repeats a SKU.
    """
    return _fill_titles_from_style(_with_style(variants))


def _with_style(variants: DataFrame) -> DataFrame:
    return variants.withColumn(
        "_style", F.regexp_replace(F.lower("sku"), _SIZE_SUFFIX_PATTERN, "")
    )


def _fill_titles_from_style(variants: DataFrame) -> DataFrame:
    size_rank = F.array_position(
        F.lit(list(CATALOG_SIZES)),
        F.regexp_extract(F.lower("sku"), _SIZE_SUFFIX_PATTERN, 1),
    )
    ranked_variants = variants.withColumns(
        {
            "source_title": F.col("title"),
            "title": F.regexp_replace(
                empty_as_null(trimmed("title")), TITLE_SIZE_PREFIX, ""
            ),
            "_size": F.coalesce(F.nullifzero(size_rank), F.lit(len(CATALOG_SIZES) + 1)),
        }
    )
    title_candidate = F.when(F.isnotnull("title"), F.struct("_size", "sku", "title"))
    inherited_title = F.when(
        F.col("_donor._size") <= F.col("_size"), F.col("_donor.title")
    )
    return (
        ranked_variants.withColumn(
            "_donor", F.min(title_candidate).over(Window.partitionBy("_style"))
        )
        .withColumn("title", F.coalesce("title", inherited_title))
        .drop("_style", "_size", "_donor")
    )


def current_catalog(variants: DataFrame, wide: bool = False) -> DataFrame:
    """Build the catalog dimension from staged variants. SKUs are case-sensitive.

    Set `wide` when every column will be read. All rows of a SKU share a style, so a single shuffle
    by style then serves both deduplication and title repair.
    """
    if wide:
        splits = repartition_and_split_hot_keys(_with_style(variants), ["_style"])
        catalog = reduce(
            DataFrame.union,
            (
                _fill_titles_from_style(deduplicate_variants(df, "_style"))
                for df in splits
            ),
        )
    else:
        catalog = repair_titles(deduplicate_variants(variants))
    return catalog.select("sku", *ATTRIBUTE_COLUMNS)
