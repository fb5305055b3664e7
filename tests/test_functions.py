"""Test column expressions with table-driven cases."""

import sys
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support.tables import create_df
from tillhouse.functions import dates, money, parsing, products, text
from tillhouse.functions.vocabulary import GENERIC_SKUS


def evaluate(spark, schema, expression, inputs) -> dict:
    """Map each input to the expression's result. Inputs are tuples for multi-column schemas."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = create_df(spark, schema, rows).select(expression).collect()
    return {value: result[0] for value, result in zip(inputs, results, strict=True)}


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == whitespace - set(separators)


def test_trim_removes_only_leading_and_trailing_whitespace(spark):
    cases = {
        "\t a\xa0b\u3000\n": "a\xa0b",
        " \r\n": "",
        "": "",
        None: None,
        "\u200ba": "\u200ba",
    }
    assert evaluate(spark, "x string", text.trimmed("x"), cases) == cases


def test_slugify_keeps_leading_and_trailing_underscores(spark):
    cases = {
        " Cat! Sticker ": "cat_sticker",
        "Foo (XL)": "foo_xl_",
        "月": "_",
        "  ": "",
        None: None,
    }
    assert evaluate(spark, "x string", text.slugify("x"), cases) == cases


def test_parse_integer_accepts_only_optional_sign_and_digits(spark):
    valid_cases = {"12": 12, "\xa0+1 ": 1, "-007": -7, str(2**63 - 1): 2**63 - 1}
    invalid_inputs = [
        "2.0",
        "1e1",
        "'12",
        "0x1A",
        "",
        " ",
        "-",
        "1 2",
        "\x012",
        "١٢",
        str(2**63),
        None,
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, "x string", parsing.parse_integer("x"), cases) == cases


def test_parse_money_rounds_half_away_from_zero_to_nine_decimals(spark):
    valid_cases = {
        " 3.5\n": "3.5",
        "1e2": "100",
        "+.5": "0.5",
        "7.": "7",
        "8.3333333335": "8.333333334",
        "-8.3333333335": "-8.333333334",
        "1e-400": "0",
        "1e00002": "100",
        "0e40": "0",
        "1e-10000": "0",
        "-1e-99999999999999999999": "0",
        "5e-10": "0.000000001",
        "0." + "0" * 20_000 + "7e20001": "7",
    }
    invalid_inputs = [
        "$28.00",
        "1,234.50",
        "1.2.3",
        ".",
        "1e",
        "NaN",
        "١٢",
        "1e29",
        "1e2147483647",
        "",
    ]
    cases = {raw: Decimal(value) for raw, value in valid_cases.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert evaluate(spark, "x string", parsing.parse_money("x"), cases) == cases


def test_parse_time_requires_utc_offset_and_valid_date(spark):
    valid_cases = {
        "1970-01-01 00:00:00 +0000": 0,
        "\t1970-1-2 1:2:3 -0500 ": 86_400 + 6 * 3600 + 123,
        "1970-01-01 00:00:00 +0545": -(5 * 3600 + 45 * 60),
        "1970-01-01 00:00:00 -0030": 1800,
        "1970-01-01 00:00:00 -2300": 23 * 3600,
    }
    invalid_inputs = [
        "2024-02-30 10:00:00 -0500",
        "2024-03-05 24:00:00 -0500",
        "2024-003-05 10:00:00 -0500",
        "0000-01-01 00:00:00 +0000",
        "2024-03-05 10:00:00 -05:00",
        "2024-03-05 10:00:00",
        "3/5/2024 10:00",
        None,
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert (
        evaluate(spark, "x string", F.unix_seconds(parsing.parse_time("x")), cases)
        == cases
    )


def test_dates_are_utc(spark):
    cases = {
        "2024-01-05 21:30:00 -0500": "2024-01-06",
        "1969-12-31 23:59:59 +0000": "1969-12-31",
    }
    date_expr = dates.utc_date(parsing.parse_time("x")).cast("string")
    assert evaluate(spark, "x string", date_expr, cases) == cases


def test_line_arithmetic_preserves_nine_decimal_places(spark):
    net_amount = money.subtract_amounts(
        money.times("quantity", "price"), money.null_to_zero("discount")
    )
    cases = {
        (2, Decimal("0.000000001"), Decimal("0.5")): Decimal("-0.499999998"),
        (10**12 - 1, Decimal("1.000000001"), None): Decimal("1000000000998.999999999"),
        (10**13, Decimal(1), None): Decimal(10**13),
        (-(10**18), Decimal("0.000000001"), None): Decimal(-(10**9)),
        (3, Decimal("1000000000000000000.000000001"), None): Decimal(
            "3000000000000000000.000000003"
        ),
        (0, Decimal(10**28), None): Decimal(0),
        (None, Decimal("10.50"), Decimal(1)): None,
        (2**63 - 1, Decimal(10**28), None): None,
    }
    schema = "quantity bigint, price decimal(38,9), discount decimal(38,9)"
    assert evaluate(spark, schema, net_amount, cases) == cases


def test_add_and_subtract_return_null_only_on_overflow_or_null_input(spark):
    max_amount = Decimal("9" * 29 + "." + "9" * 9)
    epsilon = Decimal("0.000000001")
    below_max = Decimal("9" * 29 + "." + "9" * 8 + "8")
    sums = {
        (max_amount, -epsilon): below_max,
        (max_amount, epsilon): None,
        (epsilon, epsilon): 2 * epsilon,
        (None, epsilon): None,
    }
    differences = {
        (max_amount, epsilon): below_max,
        (max_amount, -epsilon): None,
        (max_amount, max_amount): Decimal(0),
    }
    schema = "a decimal(38,9), b decimal(38,9)"
    assert evaluate(spark, schema, money.add_amounts("a", "b"), sums) == sums
    assert (
        evaluate(spark, schema, money.subtract_amounts("a", "b"), differences)
        == differences
    )


def test_mean_is_rounded_only_once(spark):
    cases = {
        (Decimal("0.25"), 2): Decimal("0.13"),
        (Decimal("-0.25"), 2): Decimal("-0.13"),
        (Decimal("4999999.999999999"), 10**9): Decimal("0.00"),
        (Decimal("5000000"), 10**9): Decimal("0.01"),
        (None, 0): None,
    }
    mean = money.mean_in_cents(F.col("total"), F.col("n"))
    assert evaluate(spark, "total decimal(38,9), n bigint", mean, cases) == cases


def test_product_and_family_keys(spark):
    cases = [
        ("\tTee-M\n", "Tee - M", "SKU|tee-m", "tee"),
        ("tee-3xk", "Tee", "SKU|tee-3xk", "tee"),
        ("tee-s-m", None, "SKU|tee-s-m", "tee-s"),
        ("-xl", "X", "SKU|-xl", ""),
        ("pin-xl", "Pin Big", "SKU|pin-xl", "pin_big"),
        ("pin-xl", "Pin", "SKU|pin-xl", "sku|pin-xl"),
        (" Sticker ", "Cat! Sticker", "NAME|cat_sticker", "cat_sticker"),
        ("Sticker", "Sticker", "NAME|sticker", "name|sticker"),
        (None, "Tote-Bag", "NAME|tote_bag", "tote_bag"),
        ("", "Ringer - XX-Large", "NAME|ringer_xx_large", "ringer"),
        (None, "Tee 5X-Large", "NAME|tee_5x_large", "tee_5x"),
        (None, "Foo (XL)", "NAME|foo_xl_", "foo_xl_"),
        (None, "  ", "NAME|", "name|"),
        ("pin", None, None, None),
    ]
    products_df = create_df(
        spark, "sku string, product_name string", [case[:2] for case in cases]
    )
    keyed_df = products_df.withColumn("product_key", products.product_key())
    assert [
        tuple(row)
        for row in keyed_df.select("*", products.family_key(GENERIC_SKUS)).collect()
    ] == cases


def test_generic_skus_are_configurable(spark):
    cases = {("Sticker", "Cat"): "SKU|sticker", ("MISC", "Cat"): "NAME|cat"}
    schema = "sku string, product_name string"
    assert evaluate(spark, schema, products.product_key(["misc"]), cases) == cases
