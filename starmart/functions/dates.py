"""Date parsing and calendar arithmetic, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_sub,
    dayofmonth,
    explode,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    pmod,
    regexp_extract,
    trunc,
    unix_date,
    year,
)

from starmart.functions.columns import ColumnOrName

BLOCK_DAYS = 63
# Days from the Unix epoch (1970-01-01) to the following Monday.
_FIRST_MONDAY = 4

# Group 1 captures the date portion. Year 0000 is rejected because it is not a valid calendar year.
_LOOSE_DATE = (
    r"^\s*+((?!0000)\d{4}(?:-\d\d?-\d\d?(?=[ T]|\s*+\z)|(?:-\d\d?)?(?=\s*+\z)))"
)
_ISO_DATE = r"^((?!0000)\d{4}-\d\d-\d\d)(?:[ T]|\z)"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a manually entered ``yyyy[-M[-d]]`` date. Return null for other formats and invalid dates.

    Surrounding whitespace is ignored, as is any suffix separated from the day by a space or ``T``.
    """
    return regexp_extract(text, _LOOSE_DATE, 1).try_cast("date")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, ignoring any suffix that starts with a space or ``T``."""
    return regexp_extract(text, _ISO_DATE, 1).try_cast("date")


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def day_in_block(day: ColumnOrName) -> Column:
    """Return the offset (0-62) of ``day`` in its nine-week block. Each block fits in a 64-bit bitmask."""
    return pmod(unix_date(day) - _FIRST_MONDAY, lit(BLOCK_DAYS))


def day_block(day: ColumnOrName) -> Column:
    """Return the Monday that starts the block containing ``day``. See :func:`day_in_block`."""
    return date_sub(day, day_in_block(day))


def hour_start(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    parts = (year(instant), month(instant), dayofmonth(instant), hour(instant))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def explode_dates(days: Iterable[date]) -> Column:
    """Explode each input row into one row per date in ``days``."""
    return explode(array(*map(lit, days)))
