"""Calendar parsing and calendar keys.

Sale times are wall-clock text with no zone.  They are read as UTC, and the day,
month, hour and weekday keys are derived from the UTC instant arithmetically,
so the results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._cols import ColumnOrName, to_col

# yyyy-MM-dd, a space or T, HH:mm:ss, and an optional fraction of 1 to 6 digits,
# with edge white space allowed.  Hours, minutes and seconds are range-checked
# by the timestamp constructor and the pattern below.
SALE_TIME_PATTERN = (
    "^\\s*(\\d{4})-(\\d{2})-(\\d{2})[ T](\\d{2}):([0-5]\\d):([0-5]\\d(?:\\.\\d{1,6})?)\\s*$"
)

# The edge white space that the patterns allow.
_EDGE_WHITESPACE = " \t\n\u000B\f\r"

# yyyy-MM-dd with edge white space allowed.
CALENDAR_DATE_PATTERN = "^\\s*(\\d{4}-\\d{2}-\\d{2})\\s*$"

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_DAY = 86_400


def parse_sale_time(col: ColumnOrName) -> Column:
    """Read sale time text as a UTC timestamp; unreadable text gives null.

    A valid time is ``yyyy-MM-dd``, a space or ``T``, ``HH:mm:ss`` and an
    optional ``.`` with one to six fraction digits, naming a real day and an
    hour from 0 to 23.  Blank text, ``n/a``, day-first dates, a bare clock time,
    ``2025-02-29`` or hour 25 all give null.

    One pattern match validates the layout; the fields then sit at fixed
    positions of the trimmed text, and the timestamp constructor rejects days
    and hours that do not exist.
    """
    text = to_col(col)
    core = F.trim(text, F.lit(_EDGE_WHITESPACE))

    def field(start: int, length: int) -> Column:
        return F.substring(core, start, length)

    built = F.try_make_timestamp(
        field(1, 4).try_cast("int"),
        field(6, 2).try_cast("int"),
        field(9, 2).try_cast("int"),
        field(12, 2).try_cast("int"),
        field(15, 2).try_cast("int"),
        field(18, 9).try_cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return F.when(text.rlike(SALE_TIME_PATTERN), built)


def parse_calendar_date(col: ColumnOrName) -> Column:
    """Read ``yyyy-MM-dd`` text as a date; anything else, or an impossible day, gives null.

    Edge white space is ignored.  Blank text, ``n/a``, slashes, day-first
    order, eight bare digits and days such as ``2023-02-30`` give null.
    """
    text = to_col(col)
    core = F.regexp_extract(text, CALENDAR_DATE_PATTERN, 1)
    return F.when(text.rlike(CALENDAR_DATE_PATTERN), F.try_to_date(core, "yyyy-MM-dd"))


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar day of a timestamp."""
    micros, day = F.unix_micros(to_col(ts)), F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    """The UTC hour of day (0 to 23) of a timestamp."""
    seconds = F.unix_seconds(to_col(ts))
    return F.floor(F.pmod(seconds, F.lit(_SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def month_key(date: ColumnOrName) -> Column:
    """The ``yyyy-MM`` month key of a date, zero padded (``2025-03``)."""
    return F.date_format(to_col(date), "yyyy-MM")


def iso_weekday(date: ColumnOrName) -> Column:
    """Day of the week of a date, 1 for Monday to 7 for Sunday."""
    return (F.weekday(to_col(date)) + F.lit(1)).cast("int")
