"""Time and month expressions.

Billing records carry epoch seconds (UTC instants).  Reports work in each
site's local wall-clock time, stored as TIMESTAMP_NTZ, so month bounds are
plain local midnights.  Every expression here is independent of the session
time zone: the NTZ epoch literal plus a second offset is an exact UTC
wall-clock value, and ``convert_timezone`` moves it to the site's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch seconds accepted as a time: 2**63 nanoseconds,
# the range of nanosecond timestamps.  Anything beyond is treated as corrupt.
EPOCH_LIMIT_SECONDS = 9_223_372_036



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c) -> Column:
    """Whole epoch seconds as BIGINT from a BIGINT, DOUBLE or numeric text value.

    Values outside the accepted range, NaN and unparsable text become null.
    """
    as_double = _col(c).try_cast("double")
    in_range = F.abs(as_double) <= F.lit(float(EPOCH_LIMIT_SECONDS))
    return F.when(in_range, as_double.try_cast("bigint"))


def epoch_to_local(c, tz) -> Column:
    """Epoch seconds -> wall-clock time in zone ``tz``, as TIMESTAMP_NTZ.

    ``tz`` is a column (or column name) holding IANA zone names; use
    ``F.lit("Europe/Amsterdam")`` for a fixed zone.
    """
    utc_wall = F.timestamp_add("SECOND", epoch_seconds(c), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), _col(tz), utc_wall)


def month_ordinal(ts) -> Column:
    """Months since year 0 of a local timestamp or date: year * 12 + month - 1."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def ordinal_to_month(ordinal) -> Column:
    """Month ordinal -> 'yyyy-MM' text."""
    o = _col(ordinal)
    year, month = F.floor(o / 12), (F.pmod(o, F.lit(12)) + 1).cast("int")
    return F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"))


def ordinal_start(ordinal) -> Column:
    """Local midnight of the 1st of the month with this ordinal (TIMESTAMP_NTZ)."""
    o = _col(ordinal)
    return F.make_timestamp_ntz(F.floor(o / 12).cast("int"), (F.pmod(o, F.lit(12)) + 1).cast("int"),
                                F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def month_text_ordinal(text: str) -> int:
    """'yyyy-MM' -> month ordinal (Python side, for parameters)."""
    year, month = text.strip().split("-")
    return int(year) * 12 + int(month) - 1


def ordinal_text(ordinal: int) -> str:
    return f"{ordinal // 12:04d}-{ordinal % 12 + 1:02d}"


def month_text(year: int, month: int) -> str:
    return f"{int(year):04d}-{int(month):02d}"


def previous_month(year: int, month: int) -> tuple[int, int]:
    """The month before; January wraps to December of the year before."""
    o = int(year) * 12 + int(month) - 1 - 1
    return o // 12, o % 12 + 1


def utc_date_of(ts) -> Column:
    """UTC calendar date of a TIMESTAMP instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def day_before_midnight_epoch(run_date: str) -> int:
    """Epoch seconds of 00:00 UTC on the day before ``run_date`` (yyyy-MM-dd)."""
    import datetime as _dt

    day = _dt.date.fromisoformat(run_date) - _dt.timedelta(days=1)
    return int(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp())
