"""Column expressions for cleaning strings and parsing numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, substring, substring_index

from flightlake.functions.sql_text import identifier, string_literal

_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"
_INTEGER_PATTERN = r"\A-?[0-9]+(?:\.0+)?\z"


def trim_truncate(text: str, length: int) -> Column:
    """Trim leading and trailing Unicode whitespace, then truncate to ``length`` code points."""
    return substring(regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""), 1, length)


def city_name(location: str) -> Column:
    """Extract the text before the first comma of "City, ST", or the whole value if it has none."""
    return substring_index(location, ",", 1)


def parse_integer(text: str, data_type: str = "int") -> Column:
    """Parse an integer such as '742', '0742' or '742.00'. Returns null on bad input or overflow."""
    column = identifier(text)
    return expr(f"""CASE WHEN {column} RLIKE {string_literal(_INTEGER_PATTERN)}
                 THEN try_cast(substring_index({column}, '.', 1) AS {data_type}) END""")
