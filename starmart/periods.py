"""The reporting calendar. Jobs use these dates as defaults for their keyword arguments."""

from datetime import date, timedelta

RUN_DATE = date(2024, 7, 1)
PREVIOUS_RUN_DATE = date(2024, 6, 1)
# Records of employees who left before this date must no longer be retained.
RETENTION_CUTOFF = date(2024, 1, 1)

# Lookback windows: the number of past days an incremental load reprocesses.
ATTENDANCE_LOOKBACK_DAYS = 35
LEAVE_LOOKBACK_DAYS = 60


def add_months(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_starts(run_date: date, months: int = 12) -> list[date]:
    """Return the start dates of the last ``months`` complete months before ``run_date``, oldest first."""
    return [add_months(run_date, offset) for offset in range(-months, 0)]


def month_ends(run_date: date, months: int = 12) -> list[date]:
    """Return the end dates of the last ``months`` complete months before ``run_date``, oldest first."""
    return [
        add_months(start, 1) - timedelta(days=1)
        for start in month_starts(run_date, months)
    ]
