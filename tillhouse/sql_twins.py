"""DuckDB reference queries for jobs with exact results, stored in `sql` folders next to the job code.

The queries favor readability over scalability, and the tests compare job output against them. In a
query, `{{name}}` expands to another query as a subquery, or to one of `_CONSTANTS`.
"""

import re
from collections.abc import Iterable
from pathlib import Path

from tillhouse.functions import vocabulary
from tillhouse.functions.text import WHITE_SPACE


def _sql_string_list(values: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


_CONSTANTS = {
    "white_space": f"decode(unhex('{WHITE_SPACE.encode().hex()}'))",
    "integer_shape": r"'^[+-]?\d+$'",
    "decimal_shape": r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'",
    "time_shape": r"'^\d{4}-[\d-]+ [\d:]+ [+-]\d{4}$'",
    "generic_skus": _sql_string_list(vocabulary.GENERIC_SKUS),
    "generic_names": _sql_string_list(vocabulary.GENERIC_NAMES),
    "catalog_sizes": _sql_string_list(vocabulary.CATALOG_SIZES),
    "sku_sizes": _sql_string_list(vocabulary.SKU_SIZES),
    "name_sizes": _sql_string_list(vocabulary.NAME_SIZES),
    "residual_sizes": _sql_string_list(vocabulary.RESIDUAL_SIZES),
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_query_names() -> list[str]:
    """Return all query names, sorted. A job's reference query has the same name as the job."""
    return sorted(_SQL_FILES)


def render_query(name: str) -> str:
    """Expand a query's placeholders into self-contained SQL over views named after the raw tables."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _CONSTANTS.get(match[1]) or f"(\n{render_query(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
