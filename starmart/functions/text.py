"""Normalization of manually entered text. Trimming removes only U+0020, not tabs or non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, trim, upper

from starmart.functions.columns import ColumnOrName


def trim_upper(text: ColumnOrName) -> Column:
    return upper(trim(text))


def trim_lower(text: ColumnOrName) -> Column:
    return lower(trim(text))


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return true if ``text`` is empty or contains only spaces."""
    return trim(text) == ""


def single_line(text: ColumnOrName) -> Column:
    """Replace each line break with a space."""
    return regexp_replace(text, r"\r\n?|\n", " ")
