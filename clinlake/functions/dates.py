"""Date and time expressions for FHIR date and dateTime text.

The staging rules keep local wall-clock time: a UTC offset or ``Z`` is
dropped without converting, so ``2019-03-01T23:30:00-07:00`` stays on
1 March.  Text that is not a full date or timestamp becomes NULL rather
than aborting a run; Spark's plain casts would accept partial dates such
as ``2019-03``, so every parse is guarded by a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.functions.json import ColumnOrName, _col

# A full calendar date.
FULL_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# A full date, optionally followed by a time with optional fraction and an
# optional Z or numeric UTC offset.
FULL_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"
# The same, split into the local part (group 1) and the zone part (group 2).
LOCAL_AND_ZONE_PATTERN = r"^(\d{4}-\d{2}-\d{2}(?:T\d{2}:\d{2}:\d{2}(?:\.\d+)?)?)(Z|[+-]\d{2}:\d{2})?$"


def parse_date(c: ColumnOrName) -> Column:
    """ISO ``yyyy-MM-dd`` text to DATE; anything else, or an impossible
    calendar date, gives NULL."""
    s = _col(c)
    return F.when(s.rlike(FULL_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def is_full_date(c: ColumnOrName) -> Column:
    """True when the text is a valid full calendar date."""
    return parse_date(c).isNotNull()


def parse_local_timestamp(c: ColumnOrName) -> Column:
    """ISO date or dateTime text to TIMESTAMP_NTZ in local wall-clock time.

    The offset is dropped without conversion, fractions are kept and a date
    alone means midnight.  Partial or invalid text gives NULL."""
    s = _col(c)
    local = F.regexp_extract(s, LOCAL_AND_ZONE_PATTERN, 1)
    return F.when(s.rlike(FULL_TIMESTAMP_PATTERN), local.try_cast("timestamp_ntz"))


def is_full_timestamp(c: ColumnOrName) -> Column:
    """True when the text is a valid full date or dateTime."""
    return parse_local_timestamp(c).isNotNull()


def utc_offset_minutes(c: ColumnOrName) -> Column:
    """The numeric UTC offset of dateTime text in minutes (``Z`` gives 0);
    NULL when the text carries no zone."""
    zone = F.regexp_extract(_col(c), LOCAL_AND_ZONE_PATTERN, 2)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")
    return F.when(zone == "Z", F.lit(0)).when(zone != "", sign * minutes)


def parse_compact_date(c: ColumnOrName) -> Column:
    """A ``yyyyMMdd`` number or text such as 19700101 to DATE."""
    return F.try_to_date(_col(c).cast("string"), "yyyyMMdd")


def date_of(ts: ColumnOrName) -> Column:
    """The calendar date of a local timestamp."""
    return _col(ts).cast("date")


def time_of_day(ts: ColumnOrName) -> Column:
    """The time of day of a local timestamp as ``HH:mm:ss.SSSSSS`` text."""
    return F.date_format(_col(ts), "HH:mm:ss.SSSSSS")


def split_timestamp(ts: ColumnOrName) -> tuple[Column, Column]:
    """A timestamp as (date, time-of-day text)."""
    return date_of(ts), time_of_day(ts)


def date_parts(d: ColumnOrName) -> tuple[Column, Column, Column]:
    """Year, month and day of a date as integers."""
    c = _col(d)
    return F.year(c), F.month(c), F.dayofmonth(c)


def calendar_age(birth_year: ColumnOrName, as_of: str | None = None) -> Column:
    """Age in calendar years: the year of ``as_of`` (default today) minus the
    birth year.  Birthdays are ignored, as in the reporting marts."""
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return (F.year(ref) - _col(birth_year)).cast("int")
