"""Forecast monthly unit sales per product family, one quarter ahead.

Sales are too sparse to fit a model for most families, so one global model is used. A family's
order rate is its exponentially smoothed order count, which is robust to a single wholesale order.
The rate is scaled by a shop-wide seasonal factor from the same months of the previous year.
Backtests, one per historical quarter, then calibrate the conversion from order rate to units. They
use the median, which minimises the absolute error.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number
from tillhouse.functions.money import null_to_zero
from tillhouse.models.families import with_family_key
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.registry import job
from tillhouse.sources.scratch import materialize

FORECAST_START = date(2025, 10, 1)
HORIZON = 3
_MONTHS_PER_YEAR = 12
# Slow and fast sellers behave differently, so medians are computed per log2 band of the order rate (`pace`).
# The lowest and highest bands are open-ended.
_SLOWEST_BAND, _FASTEST_BAND = -3, 2


def forecast_demand(
    sales: DataFrame, products: DataFrame, start_date: date = FORECAST_START
) -> DataFrame:
    """Return monthly forecast, baseline (12-month mean) and actual units for families sold in the prior year."""
    monthly_sales = materialize(
        with_family_key(sales, products)
        .withColumn(
            "month", month_number("order_date") - month_number(F.lit(start_date))
        )
        .dropna(subset=["product_family_key", "month"])
        .groupBy("product_family_key", "month")
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.sum("quantity").alias("units"),
        )
    )
    rate_band = F.least(
        F.greatest(F.floor(F.log2("pace")), F.lit(_SLOWEST_BAND)), F.lit(_FASTEST_BAND)
    )
    examples = (
        lookup_join(
            _build_forecast_examples(monthly_sales, "product_family_key"),
            _compute_seasonal_factors(monthly_sales),
            "origin",
            "step",
        )
        .withColumn("pace", F.col("level") * F.coalesce("swing", F.lit(1.0)))
        .withColumn("band", rate_band)
    )

    # Rounding the logs to two decimals leaves a few thousand distinct values, which keeps the exact median cheap.
    log_units_per_order = F.round(
        F.log1p(F.greatest(F.col("units") / F.col("pace"), F.lit(0.0))), 2
    )
    median_units_per_order = F.expm1(F.median(log_units_per_order)).alias(
        "units_per_order"
    )
    calibration = materialize(
        examples.filter("origin < 0")
        .groupBy("band", "step")
        .agg(median_units_per_order)
    )
    return lookup_join(
        examples.filter("origin = 0"), calibration, "band", "step"
    ).select(
        "product_family_key",
        F.add_months(F.lit(start_date), "step").alias("forecast_month"),
        F.col("units").alias("actual_units"),
        "baseline_units",
        (F.col("pace") * F.coalesce("units_per_order", F.lit(1.0))).alias(
            "forecast_units"
        ),
    )


def _build_forecast_examples(monthly_sales: DataFrame, *keys: str) -> DataFrame:
    """Return smoothed prior orders (`level`) and actuals per key, quarterly `origin` and month ahead (`step`).

    Origins are month offsets from the forecast start, so negative origins are backtests.
    """
    quarter_start = F.col("month") - F.pmod("month", F.lit(HORIZON))
    origins = F.sequence(
        quarter_start, quarter_start + _MONTHS_PER_YEAR, F.lit(HORIZON)
    )
    offset = F.col("month") - F.col("origin")

    def sum_if(name: str, condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col(name)))).alias(name)

    actuals = (
        F.struct(sum_if("orders", offset == step), sum_if("units", offset == step))
        for step in range(HORIZON)
    )
    return (
        monthly_sales.withColumn("origin", F.explode(origins))
        .filter("origin <= 0")
        .groupBy(*keys, "origin")
        .agg(
            F.sum(F.when(offset < 0, F.col("orders") * F.pow(2.0, offset))).alias(
                "level"
            ),
            (sum_if("units", offset < 0) / _MONTHS_PER_YEAR).alias("baseline_units"),
            F.array(*actuals).alias("following"),
        )
        .filter(F.isnotnull("level"))
        .select("*", F.posexplode("following").alias("step", "sold"))
        .select(*keys, "origin", "step", "level", "baseline_units", "sold.*")
    )


def _compute_seasonal_factors(monthly_sales: DataFrame) -> DataFrame:
    """Compute the shop-wide ratio of orders to level per origin and step. The forecast reuses last year's."""
    # Add-one smoothing prevents a month with no orders from zeroing every order rate.
    seasonal_factor = ((F.col("orders") + 1) / (F.col("level") + 1)).alias("swing")
    past_factors = materialize(
        _build_forecast_examples(monthly_sales)
        .filter("origin < 0")
        .select("origin", "step", seasonal_factor)
    )
    return past_factors.union(
        past_factors.filter(F.col("origin") == -_MONTHS_PER_YEAR).withColumn(
            "origin", F.lit(0)
        )
    )


@job
def family_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast each family's monthly units for one quarter, alongside actual sales."""
    warehouse = Warehouse.open(spark, location)
    return forecast_demand(
        warehouse["sold_lines"], warehouse["dim_products_historical"]
    )
