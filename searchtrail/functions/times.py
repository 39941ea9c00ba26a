"""Parse and format log timestamps as wall-clock times.

Timestamps are parsed as written: any UTC offset is dropped, never applied. None of these expressions
uses the session time zone, so results are the same in every environment, including for times that
fall in a daylight saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    find_in_set,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substring,
    try_subtract,
    when,
)

SECONDS_PER_DAY = 86_400

# Formats: 01.03.2024_09:00:00, 2024-03-01T09:00[:00] and Fri,_1_Mar_2024_09:00:00, each with an optional offset.
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_DAY_FIRST_PATTERN = r"(\d\d)[./-](\d\d)[./-](\d{4})[_T]"
_YEAR_FIRST_PATTERN = r"(\d{4})[./-](\d\d)[./-](\d\d)[_T]"
_NAMED_MONTH_PATTERN = r"[A-Za-z]++,_(\d\d?)_([A-Za-z]{3})_(\d{4})_"
_UTC_OFFSET_PATTERN = r"(?:Z|_?[+-]\d\d:?\d\d)?"

# Any token whose prefix matches a supported format is treated as a timestamp, even if the rest is invalid.
TIMESTAMP_PATTERN = (
    rf"(?:{_DAY_FIRST_PATTERN}|{_YEAR_FIRST_PATTERN}|[A-Za-z]++,_\d)\S*+"
)


def detect_timestamp_format(stamp: Column) -> Column:
    """Classify a timestamp string as ``day_first``, ``year_first`` or ``named`` based on its prefix."""
    return (
        when(stamp.rlike(r"\A\d\d\D"), "day_first")
        .when(stamp.rlike(r"\A\d"), "year_first")
        .when(stamp.isNotNull(), "named")
    )


def parse_stamp(stamp: Column) -> Column:
    """Parse a timestamp string to ``timestamp_ntz``. Return null if it is invalid or outside years 1 to 9999."""
    day_first = (
        rf"\A{_DAY_FIRST_PATTERN}(?<!0000.)(\d\d:\d\d:\d\d){_UTC_OFFSET_PATTERN}\z"
    )
    year_first = (
        rf"\A(?!0000){_YEAR_FIRST_PATTERN}(\d\d:\d\d(?::\d\d)?){_UTC_OFFSET_PATTERN}\z"
    )
    named = (
        rf"\A{_NAMED_MONTH_PATTERN}(?<!0000.)(\d\d:\d\d:\d\d){_UTC_OFFSET_PATTERN}\z"
    )
    month = find_in_set(regexp_extract(stamp, named, 2), lit(_MONTHS)).cast("string")
    iso_string = (
        when(stamp.rlike(day_first), regexp_replace(stamp, day_first, "$3-$2-$1 $4"))
        .when(stamp.rlike(year_first), regexp_replace(stamp, year_first, "$1-$2-$3 $4"))
        .when(
            stamp.rlike(named),
            regexp_replace(stamp, lit(named), concat(lit("$3-"), month, lit("-$1 $4"))),
        )
    )
    return iso_string.try_cast("timestamp_ntz")


def to_local_date(ts: str) -> Column:
    """Return the date of a wall-clock timestamp."""
    return col(ts).cast("date")


def to_wall_clock_seconds(ts: Column | str) -> Column:
    """Convert a wall-clock timestamp to whole seconds since 0001-01-01 00:00:00.

    The result is never negative. Day and hour boundaries fall on multiples of 86,400 and 3,600 respectively.
    """
    elapsed = try_subtract(ts, expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"))
    return elapsed.cast("long")


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(day.cast("string"), 1, 7)


def format_report_date(day: Column) -> Column:
    """Format a date as ``dd.MM.yyyy`` for the text reports."""
    return array_join(reverse(split(day.cast("string"), "-")), ".")
