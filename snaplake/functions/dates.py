"""Date and time rules: ISO date text, run stamps and date partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date, optionally followed by 'T', a time and a UTC offset, and nothing else ("$" would
# let a final newline pass).
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?(?![\s\S])"

_MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(text: Column) -> Column:
    """The calendar date written at the start of ISO-8601 text, ignoring time and offset.

    ``1998-04-03T23:30:00-05:00`` gives 1998-04-03: the date is taken as written and never goes
    through a timestamp, which could shift the day. NULL text, text of another shape (``TBA``,
    ``1998``, empty) and impossible dates (``2026-13-45``) give NULL; pair with
    :func:`iso_date_ok` to tell a failure from a NULL input.
    """
    return F.when(
        text.rlike(ISO_DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    )


def iso_date_ok(text: Column) -> Column:
    """True when the text is NULL or a valid date by :func:`parse_iso_date`."""
    return text.isNull() | parse_iso_date(text).isNotNull()


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_wall_clock(ts: Column) -> Column:
    """An instant as UTC wall-clock time without zone (TIMESTAMP_NTZ)."""
    seconds = (F.unix_micros(ts).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of an instant (TIMESTAMP)."""
    return F.unix_millis(ts)


def date_partition_text(day: Column) -> Column:
    """Unpadded ``Y/M/D`` text of a date (2026-04-05 gives ``2026/4/5``)."""
    return F.concat_ws("/", F.year(day), F.month(day), F.dayofmonth(day))


def start_of_day(day: Column) -> Column:
    """Midnight of a date as TIMESTAMP_NTZ."""
    return day.cast("timestamp_ntz")
