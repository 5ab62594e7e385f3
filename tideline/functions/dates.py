"""Parsing of free-text publication dates, and arithmetic on timezone-naive timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.functions.columns import ColumnOrName, as_column

# The whitespace allowed around a publication date, and the year-month-day format of the date itself.
WHITESPACE_PATTERN = r"[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
DATE_PATTERN = rf"\A{WHITESPACE_PATTERN}*([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}){WHITESPACE_PATTERN}*\z"


def matches_date_pattern(date_text: ColumnOrName) -> Column:
    """Check whether a string matches the date format. Values are not validated, so 2025-13-45 passes; null does not."""
    return F.coalesce(as_column(date_text).rlike(DATE_PATTERN), F.lit(False))


def parse_date(date_text: ColumnOrName) -> Column:
    """Parse a string matching `DATE_PATTERN`. Return null unless it is a valid date in years 1 to 9999."""
    date_str = F.regexp_extract(date_text, DATE_PATTERN, 1)
    return F.when(~date_str.startswith("0000"), date_str.try_cast("date"))


def epoch_minutes(timestamp: ColumnOrName) -> Column:
    """Return whole minutes since the Unix epoch, independent of the session time zone."""
    days = F.unix_date(as_column(timestamp).cast("date")).cast("bigint")
    return days * 1440 + F.hour(timestamp) * 60 + F.minute(timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
