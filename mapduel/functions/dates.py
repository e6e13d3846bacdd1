"""Date and time expressions for the ISO-like texts of match feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default "now" of recency and completion rules.  Jobs never read the
# clock; callers pass ``as_of`` explicitly.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 12, 0, 0)

_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """``as_of`` as a wall-clock timestamp literal (no time-zone shift)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def parse_day(c: Column) -> Column:
    """Calendar day of an ISO text: the part before the first ``T`` read
    strictly as ``yyyy-MM-dd``; null when it does not read."""
    head = F.substring_index(c, "T", 1)
    return F.when(head.rlike(_DAY_SHAPE), F.try_to_date(head, "yyyy-MM-dd"))


def parse_start(c: Column) -> Column:
    """Start timestamp: the first 19 characters read as
    ``yyyy-MM-ddTHH:mm:ss``, offset ignored; null when that fails."""
    head = F.substring(c, 1, 19)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(head, F.lit("yyyy-MM-dd'T'HH:mm:ss")).cast("timestamp_ntz"),
    )


def midnight(day: Column) -> Column:
    """Midnight of a date as a wall-clock timestamp."""
    return day.cast("timestamp_ntz")


def year_month(day: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(day, "yyyy-MM")


def weekday_name(day: Column) -> Column:
    """English weekday name of a date (``Monday`` .. ``Sunday``)."""
    return F.date_format(day, "EEEE")
