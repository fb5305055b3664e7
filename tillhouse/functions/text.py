"""Cleaning functions for exported text, which is padded with tabs, line breaks and non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName

# Code point ranges with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _SPACE_RANGES for code in range(first, last + 1)
)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalized(text: ColumnOrName) -> Column:
    """Trim and lowercase the text. Emails, SKUs and labels are compared in this form."""
    return F.lower(trimmed(text))


def is_not_blank(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character. Null input yields false, not null."""
    return F.coalesce(trimmed(text) != "", F.lit(False))


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def label(text: ColumnOrName) -> Column:
    """Normalise the text into a report category, defaulting to 'unknown' if it is null or blank."""
    return F.coalesce(empty_as_null(normalized(text)), F.lit("unknown"))


def slugify(text: ColumnOrName) -> Column:
    """Normalise the text and replace each run of characters outside a-z and 0-9 with a single '_'."""
    return F.regexp_replace(normalized(text), "[^a-z0-9]+", "_")
