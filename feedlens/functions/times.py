"""Parsing and formatting of the service's timestamp strings.

All functions use UTC, regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS = 1_000_000

INVALID_DATE = "Invalid Date"

# English weekday and month names used in the timestamp strings.
_WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]){colon}[0-5]\d|18{colon}00)"
_STORED_TIME_PATTERN = (
    rf"\A(?:{'|'.join(_WEEKDAYS)}) (?:{'|'.join(_SHORT_MONTHS)}) \d\d "
    rf"{_TIME_OF_DAY} {_OFFSET.format(colon=':?')} {_YEAR}\z"
)
_ISO_TIME_PATTERN = rf"\A{_YEAR}-\d\d-\d\dT{_TIME_OF_DAY}(?:\.\d{{1,6}})?(?:Z|{_OFFSET.format(colon=':')})\z"
_JOINED_TIME_PATTERN = (
    rf"\A({'|'.join(_MONTHS)}) \d\d?(?:st|nd|rd|th) (\d{{4}}), \d\d?:\d\d:\d\d [ap]m\z"
)

_FIRST_MONDAY = 4 * DAY


def parse_time(created_at: ColumnOrName) -> Column:
    """Parse a post's timestamp string, returning null unless the entire string is valid.

    The accepted formats are ``Mon Jan 01 00:00:07 +00:00 2024``, the same with ``+0000``, and
    ``2024-01-01T00:00:07Z`` with optional fractional seconds and ``Z`` or an offset. The weekday
    is not validated against the date. Invalid calendar dates return null.
    """
    text = as_column(created_at)
    stored_as_iso = F.concat(
        F.concat_ws(
            "-",
            F.substring(text, -4, 4),
            F.find_in_set(F.substring(text, 5, 3), F.lit(",".join(_SHORT_MONTHS))),
            F.substring(text, 9, 11),
        ),
        F.rtrim(F.substring(text, 21, 6)),
    )
    iso = F.when(text.rlike(_STORED_TIME_PATTERN), stored_as_iso).when(
        text.rlike(_ISO_TIME_PATTERN), text
    )
    return iso.try_cast("timestamp")


def period_number(ts: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def period_start(ts: ColumnOrName, period_seconds: int) -> Column:
    """Truncate ``ts`` to the start of its hour, day or week. Weeks start on Monday."""
    epoch_seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds - _FIRST_MONDAY, F.lit(period_seconds))
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def _to_utc_timestamp_ntz(ts: ColumnOrName) -> Column:
    return F.timestamp_add(
        "SECOND", F.unix_seconds(ts), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def _clock(ts: ColumnOrName) -> Column:
    return F.substring(_to_utc_timestamp_ntz(ts).cast("string"), -8, 8)


def stored_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as stored in new posts: ``Mon Jan 01 00:00:07 +00:00 2024``."""
    date = utc_date(ts)
    return F.concat(
        F.date_format(date, "EEE MMM dd "),
        _clock(ts),
        F.date_format(date, "' +00:00 'yyyy"),
    )


def display_time(ts: ColumnOrName) -> Column:
    """An instant as feeds show it: ``Mon Jan 01 2024 00:00:07 GMT+0000 (UTC)``.

    Null is shown as ``Invalid Date``.
    """
    formatted_date = F.date_format(utc_date(ts), "EEE MMM dd yyyy ")
    return F.coalesce(
        F.concat(formatted_date, _clock(ts), F.lit(" GMT+0000 (UTC)")),
        F.lit(INVALID_DATE),
    )


def format_joined_time(ts: ColumnOrName) -> Column:
    """An instant as accounts store it: ``January 1st 2024, 12:00:07 am``."""
    date = utc_date(ts)
    day_of_month = F.dayofmonth(date)
    hour = F.hour(_to_utc_timestamp_ntz(ts))
    ordinal_suffix = (
        F.when(day_of_month.isin(1, 21, 31), "st")
        .when(day_of_month.isin(2, 22), "nd")
        .when(day_of_month.isin(3, 23), "rd")
        .otherwise("th")
    )
    return F.concat(
        F.date_format(date, "MMMM d"),
        ordinal_suffix,
        F.date_format(date, " yyyy, "),
        ((hour + 11) % 12 + 1).cast("string"),
        F.substring(_clock(ts), 3, 6),
        F.when(hour < 12, " am").otherwise(" pm"),
    )


def parse_joined_month(joined_time: ColumnOrName) -> Column:
    """Extract an account's signup month, such as ``2024-01``, or null if the format is invalid."""
    month = F.find_in_set(
        F.regexp_extract(joined_time, _JOINED_TIME_PATTERN, 1), F.lit(",".join(_MONTHS))
    )
    year = F.regexp_extract(joined_time, _JOINED_TIME_PATTERN, 2)
    return F.when(
        month > 0, F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"))
    )
