"""Exact arithmetic on monetary amounts with nine decimal places.

Spark reduces the scale of a decimal result when its precision would exceed 38 digits. These
helpers cast their operands to a lower precision first to preserve all nine decimal places.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName

MONEY = "decimal(38,9)"
CENTS = "decimal(38,2)"


def times(quantity: ColumnOrName, amount: ColumnOrName) -> Column:
    """Multiply quantity by amount exactly, returning null on null input or overflow."""
    units = _to_column(quantity)
    price = _to_column(amount)
    narrow_result = (
        units.try_cast("decimal(13,0)") * price.try_cast("decimal(24,9)")
    ).cast(MONEY)
    # If an operand overflows the narrower type, multiply as integers with the price scaled by 10^9.
    scaled_result = F.try_multiply(
        units.cast("decimal(38,0)"), _shift_decimal_point(price, 9, "decimal(38,0)")
    )
    return F.coalesce(narrow_result, _shift_decimal_point(scaled_result, -9, MONEY))


def add_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two amounts, returning null on null input or overflow."""
    return _apply_exact(F.try_add, left, right)


def subtract_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract `right` from `left`, returning null on null input or overflow."""
    return _apply_exact(F.try_subtract, left, right)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount half away from zero to two decimal places."""
    return _to_column(amount).cast(CENTS)


def total_in_cents(amount: ColumnOrName) -> Column:
    """Sum a column and round once to two decimal places, returning 0 if it has no non-null values."""
    return round_to_cents(null_to_zero(F.sum(amount)))


def mean_in_cents(total: Column, count: Column) -> Column:
    """Return total / count rounded once to two decimal places, or null if the total is null.

    Decimal division rounds implicitly, and double rounding can cross a half-cent boundary. To avoid
    this, the total is first truncated to a multiple of count * 0.001, which makes the division exact.
    """
    modulus = count.cast("decimal(19,0)") * F.lit("0.001").cast("decimal(3,3)")
    return round_to_cents(F.try_divide(total - F.try_mod(total, modulus), count))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return numerator / denominator as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def _shift_decimal_point(number: Column, places: int, result_type: str) -> Column:
    return F.concat(number.try_cast("string"), F.lit(f"e{places}")).try_cast(
        result_type
    )


def _apply_exact(
    operation: Callable[[Column, Column], Column], *amounts: ColumnOrName
) -> Column:
    narrow_result = operation(
        *(_to_column(amount).try_cast("decimal(37,9)") for amount in amounts)
    )
    scaled_result = operation(
        *(
            _shift_decimal_point(_to_column(amount), 9, "decimal(38,0)")
            for amount in amounts
        )
    )
    return F.coalesce(narrow_result, _shift_decimal_point(scaled_result, -9, MONEY))


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value
