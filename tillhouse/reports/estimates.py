"""Approximate dashboard metrics from mergeable sketches, which avoid shuffling every distinct value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.text import empty_as_null, normalized
from tillhouse.functions.vocabulary import GENERIC_SKUS
from tillhouse.models.families import with_family_key
from tillhouse.models.orders import filter_customer_orders, standing_orders
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.registry import job
from tillhouse.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets are stored exactly and compactly.
HLL_BITS = 14
BUYER_WINDOWS = (30, 365)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000
# This many counters keep the frequent-items sketch error below 0.03% of the row count.
SKU_COUNTERS = 10_000
_SKETCH_MERGE_GROUPS = 64


def estimate_family_reach(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each family's exact line count and approximate distinct order and buyer counts."""

    def estimate_distinct(column: ColumnOrName) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_BITS))

    return (
        with_family_key(sales, products)
        .groupBy("product_family_key")
        .agg(
            F.count("*").alias("line_count"),
            # Hash first, because the sketch ignores the empty string, which is a valid order number.
            estimate_distinct(F.xxhash64("order_number")).alias("approx_orders"),
            estimate_distinct("customer_email").alias("approx_buyers"),
        )
    )


def estimate_rolling_buyers(
    orders: DataFrame, windows: Sequence[int] = BUYER_WINDOWS
) -> DataFrame:
    """Estimate distinct buyers over the trailing n days, per order date and for each n in `windows`.

    Dates are partitioned into blocks of n days. Each window is a prefix of one block plus a suffix
    of the previous block, so two cumulative sketch unions replace n merges per day.
    """
    day = F.col("day")
    window_days = F.col("span")
    is_shifted = F.col("carried")
    daily_sketches = (
        filter_customer_orders(orders)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_email", HLL_BITS).alias("buyers"),
        )
    )
    # Shift a copy of each daily sketch into the next block, to the day it drops out of the window.
    expanded_sketches = (
        daily_sketches.withColumn("span", F.explode(F.lit(list(windows))))
        .withColumn("carried", F.explode(F.lit([True, False])))
        .withColumn(
            "day",
            F.unix_date("order_date") + F.when(is_shifted, window_days).otherwise(0),
        )
    )
    block_window = Window.partitionBy(window_days, F.floor(day / window_days))
    prefix_sketch = F.hll_union_agg(F.when(~is_shifted, F.col("buyers"))).over(
        block_window.orderBy(day)
    )
    suffix_sketch = F.hll_union_agg(F.when(is_shifted, F.col("buyers"))).over(
        block_window.orderBy(day.desc(), is_shifted)
    )
    approx_buyers = F.hll_sketch_estimate(
        F.hll_union(prefix_sketch, suffix_sketch, True)
    )
    return (
        expanded_sketches.withColumn("estimate", approx_buyers)
        .filter(~is_shifted)
        .groupBy("order_date", "order_count")
        .agg(
            *(
                F.max(F.when(window_days == n, F.col("estimate"))).alias(f"buyers_{n}d")
                for n in windows
            )
        )
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the monthly `QUANTILES` of order totals. Each estimate is an actual order's total.

    The sketch uses doubles, which cannot represent every amount exactly. A second pass maps each
    estimate back to its original amount.
    """
    totals = materialize(
        standing_orders(orders)
        .filter(F.isnotnull("order_total"))
        .select(truncate_to_month("order_date").alias("order_month"), "order_total")
    )
    total_as_double = F.col("order_total").cast("double")
    estimates = totals.groupBy("order_month").agg(
        F.percentile_approx(
            total_as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("at")
    )
    return (
        lookup_join(totals, materialize(estimates), "order_month")
        .groupBy("order_month")
        .agg(
            F.count("*").alias("order_count"),
            *(
                F.min(
                    F.when(total_as_double == F.col("at")[n], F.col("order_total"))
                ).alias(name)
                for n, name in enumerate(QUANTILES)
            ),
        )
    )


def estimate_frequent_skus(
    lines: DataFrame,
    generic_skus: Sequence[str] = GENERIC_SKUS,
    min_share: float = 0.0045,
) -> DataFrame:
    """Return the SKUs estimated to appear in at least `min_share` of the staged lines with a SKU.

    Each task builds a sketch of its own partition. The sketches are merged in two stages so that
    no single task receives all of them.
    """
    top_k = math.ceil(1 / min_share)
    sketches = (
        lines.select(empty_as_null(normalized("sku")).alias("sku"))
        .dropna()
        .groupBy((F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger"))
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(sku, {SKU_COUNTERS}) s"),
        )
    )
    # Group by a constant to handle empty input, because combining zero sketches raises an error.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("lines").alias("total_lines"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(s, {SKU_COUNTERS}), {top_k}) top"
        ),
    )
    return (
        merged.select(F.inline("top"), "total_lines")
        .toDF("normalized_sku", "approx_lines", "total_lines")
        .filter(F.col("approx_lines") >= F.col("total_lines") * min_share)
        .withColumn("is_generic", F.col("normalized_sku").isin(*generic_skus))
    )


@job
def approx_family_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each family's distinct orders and buyers over the full history."""
    warehouse = Warehouse.open(spark, location)
    return estimate_family_reach(
        warehouse["sold_lines"], warehouse["dim_products_historical"]
    )


@job
def approx_rolling_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate rolling 30-day and 365-day distinct buyer counts for each order date."""
    return estimate_rolling_buyers(Warehouse.open(spark, location)["fct_orders"])


@job
def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, as wholesale orders skew the mean."""
    return estimate_order_value_quantiles(Warehouse.open(spark, location)["fct_orders"])


@job
def approx_heavy_skus(spark: SparkSession, location: str) -> DataFrame:
    """Find heavy-hitter SKUs in the exported order lines: best sellers or generic placeholders."""
    warehouse = Warehouse.open(spark, location)
    return estimate_frequent_skus(warehouse["stg_order_items"], warehouse.generic_skus)
