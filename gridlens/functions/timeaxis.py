"""Time axis of the grid: raw 'days since 2000-01-01' stamps to month starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "2000-01-01"
FIRST_MONTH = "2000-01-01"
LAST_MONTH = "2023-12-01"
N_MONTHS = 288


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def stamp_date(time_raw: Column | str) -> Column:
    """2000-01-01 plus floor(time_raw) days."""
    return F.date_add(F.to_date(F.lit(EPOCH)), F.floor(_c(time_raw)).cast("int"))


def month_start(time_raw: Column | str) -> Column:
    """First day of the calendar month containing the stamp."""
    return F.trunc(stamp_date(time_raw), "month")


def day_offset(time_raw: Column | str) -> Column:
    """Days between the month start and the raw stamp (0 or 14 in delivered files)."""
    return _c(time_raw) - F.datediff(month_start(time_raw), F.to_date(F.lit(EPOCH))).cast("double")


def canonical_months() -> Column:
    """Array of the 288 month starts 2000-01 ... 2023-12."""
    return F.sequence(F.to_date(F.lit(FIRST_MONTH)), F.to_date(F.lit(LAST_MONTH)),
                      F.expr("INTERVAL 1 MONTH"))
