"""Calendar helpers. Event times are epoch milliseconds or 'yyyy-MM-dd HH:mm:ss' UTC text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def utc_day(ts_ms: Column) -> Column:
    """'yyyy-MM-dd' UTC date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ts_ms / MS_PER_DAY).cast("int")).cast("string")


def utc_hour(ts_ms: Column) -> Column:
    """Two-digit UTC hour of epoch milliseconds."""
    return F.lpad(F.floor(F.pmod(ts_ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("string"), 2, "0")


def text_date(create_time: Column) -> Column:
    """Date part of a 'yyyy-MM-dd HH:mm:ss' text: everything before the first space."""
    return F.substring_index(create_time, " ", 1)


def text_hour(create_time: Column) -> Column:
    """The two characters after the first space of a date-time text; no zone conversion."""
    return (F.when(create_time.isNull(), F.lit(None).cast("string"))
            .when(F.instr(create_time, " ") > 0, F.substring(create_time, F.instr(create_time, " ") + 1, 2))
            .otherwise(F.lit("")))


def text_epoch_seconds(create_time: Column) -> Column:
    """Epoch seconds of a 'yyyy-MM-dd HH:mm:ss' UTC text; null when unreadable.

    The text carries no zone, so it is read in the session zone, which the jobs pin to UTC.
    """
    return F.unix_seconds(F.try_to_timestamp(create_time, F.lit("yyyy-MM-dd HH:mm:ss")))


def iso_date(text: Column) -> Column:
    """DATE from 'yyyy-MM-dd' text; null when null or not a valid calendar date."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def completed_years(birthday: Column, as_of: Column) -> Column:
    """Whole years from ``birthday`` to ``as_of``: born 2000-02-29 is 0 on 2001-02-28, 1 on 2001-03-01."""
    before_birthday = (F.month(as_of) < F.month(birthday)) | (
        (F.month(as_of) == F.month(birthday)) & (F.dayofmonth(as_of) < F.dayofmonth(birthday)))
    return (F.year(as_of) - F.year(birthday) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def window_bounds(as_of: str, days: int) -> tuple[str, str]:
    """First and last day of the dashboard window: ``as_of - days`` to ``as_of - 1``, inclusive."""
    if days not in (1, 7, 30):
        raise ValueError(f"days must be 1, 7 or 30, not {days}")
    end = dt.date.fromisoformat(as_of)
    return (end - dt.timedelta(days=days)).isoformat(), (end - dt.timedelta(days=1)).isoformat()


def in_window(day: Column, as_of: str, days: int) -> Column:
    first, last = window_bounds(as_of, days)
    return day.between(F.lit(first), F.lit(last))
