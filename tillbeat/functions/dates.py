"""Date expressions for the source formats: ``yyyy-MM-dd...`` for orders, ``MM/dd/yyyy hh:mm:ss AM`` for crimes.

The ``cut_*`` functions extract a month key by position without validation, so reports built on
them drop no rows. The ``real_*`` functions accept only valid calendar dates and times and return
null otherwise. None of them raises or depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    endswith,
    expr,
    floor,
    lit,
    lpad,
    month,
    pmod,
    regexp_like,
    sequence,
    substring,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

SECONDS_PER_DAY = 24 * 60 * 60

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    r"\A\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)


def cut_order_month(text: Column | str) -> Column:
    """Extract the month key from characters 1-4 and 6-7 of an order date; short input gives a partial key."""
    return concat(substring(text, 1, 4), substring(text, 6, 2))


def cut_crime_month(text: Column | str) -> Column:
    """Extract the month key from characters 7-10 and 1-2 of a crime date; short input gives a partial key."""
    return concat(substring(text, 7, 4), substring(text, 1, 2))


def month_number(key: Column | str) -> Column:
    """Cast a month key to int, returning null unless it is exactly six ASCII digits."""
    return when(regexp_like(key, lit(r"\A\d{6}\z")), substring(key, 1, 6).cast("int"))


def unpadded_month(key: Column | str) -> Column:
    """Strip the month's leading zero from a ``yyyyMM`` key: 202101 becomes 20211."""
    return concat(
        substring(key, 1, 4), substring(key, 5, 2).try_cast("int").cast("string")
    )


def real_day(text: Column | str) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(
        regexp_like(text, lit(_DATE_PATTERN)), substring(text, 1, 10).try_cast("date")
    )


def parse_timestamp_date(text: Column | str) -> Column:
    """Parse the date from ``MM/dd/yyyy hh:mm:ss AM|PM``, returning null unless the whole timestamp is valid."""
    date_parts = substring(text, 7, 4), substring(text, 1, 2), substring(text, 4, 2)
    return when(
        regexp_like(text, lit(_TIMESTAMP_PATTERN)),
        concat_ws("-", *date_parts).try_cast("date"),
    )


def real_time(text: Column | str) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM|PM`` as a ``timestamp_ntz``; 12 AM is midnight."""
    hour, minute, second = (
        substring(text, start, 2).try_cast("int") for start in (12, 15, 18)
    )
    pm_offset = when(endswith(text, lit("PM")), 12).otherwise(0)
    seconds_since_midnight = ((hour % 12 + pm_offset) * 60 + minute) * 60 + second
    return parse_timestamp_date(text).cast(
        "timestamp_ntz"
    ) + seconds_since_midnight.cast("interval second")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_key(day: Column | str) -> Column:
    """Format a date or timestamp as a ``yyyyMM`` key."""
    return lpad((year(day) * 100 + month(day)).cast("string"), 6, "0")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(day) * 12 + month(day) - 1


def month_index_key(index: str) -> Column:
    """Convert a month index column to a ``yyyyMM`` key."""
    year_month = floor(col(index) / 12) * 100 + pmod(index, 12) + 1
    return lpad(year_month.cast("string"), 6, "0")


def ntz_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, ignoring daylight saving time."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return elapsed.cast("interval second").cast("bigint")


def date_range(start_date: Column, end_date: Column) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    return transform(
        sequence(unix_date(start_date), unix_date(end_date)), date_from_unix_date
    )
