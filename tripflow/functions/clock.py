"""Date and time arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Trip and weather timestamps are local wall-clock times, and every day is treated as 24 hours. Spark's
``date_trunc``, ``date_format`` and ``timestamp_diff`` convert such values through the session time zone and
shift them around DST transitions. The expressions here are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    substring_index,
    to_unix_timestamp,
    trunc,
    unix_date,
    weekday,
    when,
)

from tripflow.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600

# All valid timestamps are after this origin, so truncating fractional seconds always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_TO_UNIX_EPOCH = 62_135_596_800
_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp, or a string produced by ``date_text``, to a date."""
    return as_column(time).cast("date")


def hour_of(time: ColumnOrName) -> Column:
    """Return the hour of day, from 0 to 23."""
    return F.hour(time).cast("long")


def day_of_week(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(day_of(time)).cast("long")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than ``format_month``."""
    return trunc(day_of(time), "month")


def date_text(time: ColumnOrName) -> Column:
    """Format the date as ``YYYY-MM-DD``. Formatting is slow, so group by ``day_of`` and format after aggregating."""
    return day_of(time).cast("string")


def format_month(time: ColumnOrName) -> Column:
    """Format the month as ``YYYY-MM``."""
    return substring_index(date_text(time), "-", 2)


def to_epoch_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01 (not the Unix epoch)."""
    time = as_column(time)
    # to_unix_timestamp is very cheap, but it would round fractional seconds up before 1970.
    fast_path = to_unix_timestamp(time) + _SECONDS_TO_UNIX_EPOCH
    return when(time >= expr(UNIX_EPOCH), fast_path).otherwise(
        (time - expr(_ORIGIN)).cast("long")
    )


def from_epoch_seconds(number: ColumnOrName) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp. This is the inverse of ``to_epoch_seconds``."""
    return expr(_ORIGIN) + as_column(number).cast("interval second")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, after truncating both to whole seconds."""
    return to_epoch_seconds(end) - to_epoch_seconds(start)


def hour_number(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Convert a date and hour to the number of hours since the Unix epoch."""
    return unix_date(day_of(day)).cast("long") * 24 + as_column(hour)


def hour_start(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return day_of(day).cast("timestamp_ntz") + as_column(hour).cast("interval hour")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_minute(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``YYYY-MM-DDTHH:MM`` format, returning null for invalid input."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_ISO_DATE}T\d\d:\d\d\z"), text.try_cast("timestamp_ntz")
    )
