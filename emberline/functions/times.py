"""Date and time expressions. All use UTC in any session time zone; invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.columns import ColumnOrName, as_column
from emberline.functions.numbers import round_half_even_exact

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# A no-fire sample is dated 1 to 13 thirty-day months plus 0 to 30 days before its fire.
PAST_MONTHS, PAST_DAYS = 13, 31

_DATE_PATTERN = r"^\d{4}-\d\d?-\d\d?\z"
_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"


def acquisition_day(acq_date: ColumnOrName = "acq_date") -> Column:
    """Parse a yyyy-M-d date string, with or without leading zeros."""
    text = as_column(acq_date)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def minute_of_day(acq_time: ColumnOrName = "acq_time") -> Column:
    """Convert an HHMM integer to minutes since midnight; 5 means 00:05."""
    hhmm = as_column(acq_time)
    minute = hhmm % 100
    return F.when(
        hhmm.between(0, 2359) & (minute < 60), F.floor(hhmm / 100) * 60 + minute
    )


def acquisition_hour(acq_time: ColumnOrName = "acq_time") -> Column:
    """Extract the hour from an HHMM integer without validating the minutes."""
    hhmm = as_column(acq_time)
    return F.when(hhmm.between(0, 2399), (hhmm / 100).cast("int"))


def day_millis(day: ColumnOrName, minute: ColumnOrName) -> Column:
    """Convert a date and minute of the day to epoch milliseconds."""
    return F.unix_date(day).cast("bigint") * DAY_MS + as_column(minute) * MINUTE_MS


def detection_timestamp(
    acq_date: ColumnOrName = "acq_date", acq_time: ColumnOrName = "acq_time"
) -> Column:
    """Build a detection's timestamp from its date string and HHMM integer."""
    return F.timestamp_millis(
        day_millis(acquisition_day(acq_date), minute_of_day(acq_time))
    )


def iso_to_epoch_millis(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss, with optional fractional seconds, to epoch milliseconds."""
    text = as_column(text)
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), F.unix_millis(timestamp))


def epoch_millis_to_iso(millis: ColumnOrName) -> Column:
    """Format epoch milliseconds as yyyy-MM-ddTHH:mm:ss, plus six fractional digits if nonzero."""
    millis = as_column(millis)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    datetime_text = F.timestamp_add("SECOND", F.floor(millis / 1000), epoch).cast(
        "string"
    )
    micros = F.pmod(millis, F.lit(1000)) * 1000
    fraction = F.when(micros > 0, F.lpad(micros.cast("string"), 6, "0"))
    iso_text = F.concat_ws(
        ".", F.replace(datetime_text, F.lit(" "), F.lit("T")), fraction
    )
    return F.when(millis.isNotNull(), iso_text)


def utc_day(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(millis) / DAY_MS).try_cast("int"))


def calendar_parts(millis: ColumnOrName) -> dict[str, Column]:
    """Extract the date (``day``), ``year``, ``month`` and ``hour`` from epoch milliseconds."""
    millis = as_column(millis)
    day = utc_day(millis)
    hour = (F.pmod(millis, F.lit(DAY_MS)) / HOUR_MS).cast("int")
    return {"day": day, "year": F.year(day), "month": F.month(day), "hour": hour}


def period_label(day: ColumnOrName, period: str) -> Column:
    """Format a date at ``year``, ``month`` or ``day`` granularity, such as 2020-09 for a month."""
    return F.substring(
        as_column(day).cast("string"), 1, {"year": 4, "month": 7, "day": 10}[period]
    )


def date_diff_hours(end_ms: ColumnOrName, start_ms: ColumnOrName) -> Column:
    """Return the signed difference ``end_ms - start_ms`` in hours, rounded to two decimals."""
    return round_half_even_exact((as_column(end_ms) - as_column(start_ms)) / HOUR_MS, 2)


def random_past_date(millis: ColumnOrName, row_id: ColumnOrName, seed: int) -> Column:
    """Shift a time back by a random 1 to 13 thirty-day months plus 0 to 30 days.

    The time of day is preserved to the second. Both offsets come from a hash of the seed and row
    id, so they are deterministic across retries and repartitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(row_id).cast("string")))
    months = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % PAST_MONTHS + 1
    days = F.conv(F.substring(digest, 9, 8), 16, 10).cast("bigint") % PAST_DAYS
    return past_date(millis, months, days)


def past_date(millis: ColumnOrName, months: Column, days: Column) -> Column:
    """Floor epoch milliseconds to the second and subtract the given thirty-day months and days."""
    return F.floor(as_column(millis) / 1000) * 1000 - (months * 30 + days) * DAY_MS
