"""Data skipping for selective key lookups on large Parquet tables sorted by that key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join

MAX_RANGES = 32

# Keys are grouped by string prefix. Each level is the number of trailing characters to drop.
_COARSENING_LEVELS = (0, 2, 4, 6, 9, 2**31 - 1)
_PROBED_VALUES = 2_000


def rows_of_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join to `keys_df`, pruning the scan with `filter_by_covering_ranges` on the first key."""
    return semi_join(filter_by_covering_ranges(df, keys_df, keys[0]), keys_df, keys)


def filter_by_covering_ranges(
    df: DataFrame, keys_df: DataFrame, column: str
) -> DataFrame:
    """Filter `column` to ranges that cover its values in `keys_df`, so Parquet can skip files and pages.

    Uses at most `MAX_RANGES` ranges, as narrow as that limit allows. The ranges are computed
    eagerly.
    """
    key = F.col(column)
    prefixes = [
        F.left(key.cast("string"), F.length(key.cast("string")) - suffix_length)
        for suffix_length in _COARSENING_LEVELS
    ]
    # A prefix that yields too many groups on a sample will also do so on the full data, so skip it.
    sample_rows = keys_df.select(*prefixes).take(_PROBED_VALUES)
    candidate_ranges = (
        keys_df.groupBy(prefix)
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .take(MAX_RANGES + 1)
        for index, prefix in enumerate(prefixes)
        if len({row[index] for row in sample_rows}) <= MAX_RANGES
    )
    ranges = next(
        candidate for candidate in candidate_ranges if len(candidate) <= MAX_RANGES
    )
    predicates = [
        F.isnull(key) if bounds.low is None else key.between(bounds.low, bounds.high)
        for bounds in ranges
    ]
    return df.filter(_balanced_or(predicates))


def _balanced_or(predicates: Sequence[Column]) -> Column:
    """Combine predicates into a balanced OR tree; Parquet is very slow to convert a deep one to a string."""
    if len(predicates) < 2:
        return predicates[0] if predicates else F.lit(False)
    return _balanced_or(predicates[: len(predicates) // 2]) | _balanced_or(
        predicates[len(predicates) // 2 :]
    )
