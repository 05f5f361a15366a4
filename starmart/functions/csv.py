"""Strict parsing of individual CSV lines.

``from_csv`` requires a single schema for all lines and silently repairs stray quotes. Manually created
uploads have varying columns, and lines with malformed quoting must be rejected rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from starmart.functions.columns import ColumnOrName, to_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    line = to_column(line)
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), quoted_fields
    )


def unquote(field: ColumnOrName) -> Column:
    """Unquote and unescape a field returned by :func:`split_fields`."""
    field = to_column(field)
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
