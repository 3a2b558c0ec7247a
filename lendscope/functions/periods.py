"""Calendar period helpers. Timestamps are timezone-naive, so results don't depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

from lendscope.functions.sql import quoted

# Upper bound on the number of distinct months, given the supported date range.
MAX_MONTHS = 12 * date.max.year


def is_before(timestamp_col: str, day: date) -> Column:
    """Return whether the timestamp is before ``day``, using a predicate that is pushed down to the Parquet scan."""
    return expr(f"{quoted(timestamp_col)} < TIMESTAMP_NTZ '{day.isoformat()}'")


def is_on_or_after(timestamp_col: str, day: date) -> Column:
    """Return whether the timestamp is at or after the start of ``day``."""
    return ~is_before(timestamp_col, day)


def day_of(timestamp_col: str) -> Column:
    """Extract the date from a timestamp."""
    return expr(f"date({quoted(timestamp_col)})")


def start_of(unit: str, timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return trunc(day_of(timestamp_col), unit)


def shift_months(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)
