"""Column expressions for stable product keys and the family keys that group size variants.

The expressions read the columns `sku`, `product_name` and `product_key`. They are cached because
nearly every job uses them and building one takes hundreds of calls into the JVM.
"""

import re
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_not_blank, normalized, slugify
from tillhouse.functions.vocabulary import (
    GENERIC_NAMES,
    GENERIC_SKUS,
    NAME_SIZES,
    SKU_SIZES,
)

SKU_PREFIX = "SKU|"
NAME_PREFIX = "NAME|"

_GENERIC_SKUS_METADATA_KEY = "generic_skus"


def size_suffix_pattern(separator: str, sizes: Sequence[str]) -> str:
    """Build a regex matching the longest size suffix of a string; group 1 captures the size."""
    return rf"{separator}{_alternation_pattern(sizes)}\z"


def normalize_generic_skus(skus: Sequence[str]) -> tuple[str, ...]:
    """Trim and lowercase generic SKUs for comparison with normalized SKUs."""
    return tuple(sku.strip().lower() for sku in skus)


def product_key(generic_skus: Sequence[str] = GENERIC_SKUS) -> Column:
    """Return 'SKU|<sku>' for a non-blank, non-generic SKU, else 'NAME|<slug>', or null if neither is available."""
    return _product_key(normalize_generic_skus(generic_skus))


def with_generic_skus_metadata(df: DataFrame, generic_skus: Sequence[str]) -> DataFrame:
    """Store the generic SKUs used to build `product_key` in that column's metadata."""
    return df.withMetadata(
        "product_key",
        {_GENERIC_SKUS_METADATA_KEY: list(normalize_generic_skus(generic_skus))},
    )


def get_generic_skus(df: DataFrame) -> tuple[str, ...]:
    """Return the generic SKUs from the `product_key` column metadata, defaulting to `GENERIC_SKUS`."""
    return tuple(
        df.schema["product_key"].metadata.get(_GENERIC_SKUS_METADATA_KEY, GENERIC_SKUS)
    )


@cache
def key_text(prefix: str) -> Column:
    """Strip the prefix from the product key, returning null if the key has a different prefix."""
    key = F.col("product_key")
    return F.when(key.startswith(prefix), F.substr(key, F.lit(len(prefix) + 1)))


@cache
def family_key(generic_skus: tuple[str, ...]) -> Column:
    """Return the family key shared by all size variants of a product.

    Use the SKU without its size suffix, falling back to the name slug without its size suffix.
    If both are generic, the product forms its own family under its normalized product key.
    """
    stem = _sku_stem()
    return F.coalesce(
        F.when(~stem.isin(*generic_skus), stem),
        F.when(
            ~normalized("product_name").isin("", *GENERIC_NAMES),
            _strip_size_suffix(slugify("product_name")),
        ),
        normalized("product_key"),
    )


@cache
def is_vague_key(generic_skus: tuple[str, ...]) -> Column:
    """Check whether the product key is only a generic term, so its family depends on the product name.

    The vocabulary lists allow fewer than 400 such keys, regardless of the number of products.
    """
    sku_pattern = (
        rf"{_alternation_pattern(generic_skus)}(-{_alternation_pattern(SKU_SIZES)})?"
    )
    name_pattern = (
        rf"{_alternation_pattern(name.replace(' ', '_') for name in GENERIC_NAMES)}?"
    )
    return F.col("product_key").rlike(
        rf"\A({re.escape(SKU_PREFIX)}{sku_pattern}|{re.escape(NAME_PREFIX)}{name_pattern})\z"
    )


@cache
def family_in_key() -> Column:
    """Derive `family_key` from the product key alone; only valid where `is_vague_key` is false."""
    return F.coalesce(_sku_stem(), _strip_size_suffix(key_text(NAME_PREFIX)))


@cache
def family_name() -> Column:
    """Return a display name: the first non-blank value of product name, SKU and product key."""
    candidates = (
        F.when(is_not_blank(col_name), F.col(col_name))
        for col_name in ("product_name", "sku")
    )
    return F.coalesce(*candidates, "product_key")


@cache
def _product_key(generic_skus: tuple[str, ...]) -> Column:
    sku = normalized("sku")
    return F.when(
        ~sku.isin("", *generic_skus), F.concat(F.lit(SKU_PREFIX), sku)
    ).otherwise(F.concat(F.lit(NAME_PREFIX), slugify("product_name")))


def _sku_stem() -> Column:
    return F.regexp_replace(
        key_text(SKU_PREFIX), size_suffix_pattern("-", SKU_SIZES), ""
    )


def _strip_size_suffix(name_slug: Column) -> Column:
    return F.regexp_replace(name_slug, size_suffix_pattern("_", NAME_SIZES), "")


def _alternation_pattern(words: Iterable[str]) -> str:
    return f"({'|'.join(map(re.escape, words))})"
