"""Parse exported strings into typed columns. Malformed values become null and never fail a job.

Each parser validates its input against a regex before casting. Casts alone are too permissive (they
accept control characters and non-ASCII digits), incur exception overhead on every blank field, and
raise an error on extreme exponents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.functions.money import MONEY
from tillhouse.functions.text import trimmed

_INTEGER = r"[+-]?\d+"
# Matches zero with any exponent, or a number whose negative exponent far exceeds its integer digit count.
_ROUNDS_TO_ZERO = (
    r"[+-]?(?=\.?\d)(?:0*+\.?0*+[eE][+-]?\d+"
    r"|\d{0,9000}+(?:\.\d*+)?[eE]-0*+\d{5,}"
    r"|\d*+(?:\.\d*+)?[eE]-0*+\d{10,})"
)
# Any other number with an exponent of a billion or more overflows.
_DECIMAL = rf"[+-]?(?:[\d.]++|(?!{_ROUNDS_TO_ZERO})[\d.]++[eE][+-]?0*\d{{1,9}})"
_TIME = r"(?!0000)\d{4}-\d+-\d+ \d+:\d+:\d+ [+-]\d{4}"
_PADDING = r"\p{IsWhite_Space}*"


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optional sign and digits as a bigint; values like '2.0' and '1e1' become null."""
    return _trim_if_matches(text, _INTEGER).try_cast("bigint")


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount in plain or scientific notation, rounding half away from zero to nine decimal places."""
    return (
        _trim_if_matches(text, _DECIMAL)
        .when(_matches_pattern(text, _ROUNDS_TO_ZERO), "0")
        .try_cast(MONEY)
    )


def parse_time(text: ColumnOrName) -> Column:
    """The instant written as '2024-01-05 21:30:00 -0500', whatever the session's time zone."""
    value = _trim_if_matches(text, _TIME)
    local_seconds = F.unix_timestamp(
        F.substring_index(value, " ", 2).try_cast("timestamp_ntz")
    )
    hhmm = F.substring(value, -5, 5).cast("int")
    # hhmm is 100 * hours + minutes, so this is 3600 * hours + 60 * minutes, sign included.
    offset_seconds = hhmm * 36 + hhmm % 100 * 24
    return F.timestamp_seconds(local_seconds - offset_seconds)


def _trim_if_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return the trimmed string if it matches the pattern, otherwise null."""
    return F.when(_matches_pattern(text, pattern), trimmed(text))


def _matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    return F.rlike(text, F.lit(rf"\A{_PADDING}{pattern}{_PADDING}\z"))
