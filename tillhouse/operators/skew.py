"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

TILE_ROWS = 1_000
_SAMPLES_PER_GROUP = 50


def find_hot_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame | None:
    """Return keys with more than about `limit` rows and their `estimated_rows`, or None if there are none.

    Counts are estimated from a sample. They only affect how a group is processed, never whether it
    is included, and are materialized so that every consumer sees the same estimate.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_GROUP / limit)
    hot_keys = materialize(
        df.select(*keys)
        .sample(fraction=sample_fraction, seed=1)
        .groupBy(*keys)
        .agg((F.count("*") / sample_fraction).alias("estimated_rows"))
        .filter(F.col("estimated_rows") > limit)
    )
    return None if hot_keys.isEmpty() else hot_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = TILE_ROWS,
) -> DataFrame:
    """Run a salted inner join on keys that may be skewed on both sides.

    Such a key produces far more output than AQE can infer from its input size. Its right rows are
    therefore hashed into salt buckets of about `rows_per_salt` rows, and its left rows are replicated
    to every bucket. Eagerly scans the right side.
    """
    hot_keys = find_hot_keys(right, keys, rows_per_salt)
    if hot_keys is None:
        return lookup_join(left, right, *keys, how="inner")
    num_salts = F.coalesce(F.ceil(F.col("estimated_rows") / rows_per_salt), F.lit(1))

    def add_salt(df: DataFrame, salt) -> DataFrame:
        return (
            lookup_join(df, hot_keys, *keys)
            .withColumn("_tile", salt)
            .drop("estimated_rows")
        )

    replicated_left = add_salt(left, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted_right = add_salt(right, F.pmod(F.xxhash64(*right.columns), num_salts))
    return lookup_join(replicated_left, salted_right, *keys, "_tile", how="inner").drop(
        "_tile"
    )
