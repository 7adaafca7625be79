"""UTC time arithmetic in integer microseconds, so that sums and boundaries are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE = r"\A\d{4}-\d{2}-\d{2}"
_TIME = r"[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"


def min_timestamp() -> Column:
    """Return a sentinel timestamp that represents an unbounded start when sorting."""
    return expr("TIMESTAMP '0000-01-01 00:00:00Z'")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(time: Column | str, period_micros: int) -> Column:
    """Return the index of the period containing ``time``, counted from the Unix epoch."""
    return floor_divide(unix_micros(time), period_micros)


def period_start(time: Column | str, period_micros: int) -> Column:
    """Truncate ``time`` to the start of its period, such as a UTC minute, hour or day."""
    return timestamp_micros(period_index(time, period_micros) * period_micros)


def date_from_epoch_day(epoch_day: Column) -> Column:
    """Return the date ``epoch_day`` days after 1970-01-01."""
    return date_from_unix_date(epoch_day.cast("int"))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return date_from_epoch_day(period_index(time, DAY))


def add_micros(time: Column | str, micros: int) -> Column:
    """Add a fixed number of microseconds to ``time``."""
    return timestamp_micros(unix_micros(time) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / SECOND


def total_seconds(micros: Column) -> Column:
    """Sum ``micros`` and convert to seconds. Decimals avoid 64-bit overflow on large fleets."""
    return F.sum(micros.cast("decimal(20, 0)")).cast("double") / SECOND


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with optional ``T``, fraction and offset (default UTC).

    The seconds or the entire time component may be omitted. Any other format yields null, whereas
    a plain cast would parse ``10:00`` as a time on the current date.
    """
    with_offset = (
        when(text.rlike(rf"{_DATE}{_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE}{_TIME}{_OFFSET}\z"), text)
        .when(text.rlike(rf"{_DATE}\z"), concat(text, lit(" 00:00:00Z")))
    )
    with_seconds = regexp_replace(with_offset, r"\A(.{16})(?!:)", "$1:00")
    return with_seconds.try_cast("timestamp")


def format_timestamp(time: Column | str) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, appending microseconds if nonzero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    formatted = timestamp_add("SECOND", period_index(time, SECOND), epoch).cast(
        "string"
    )
    micros = pmod(unix_micros(time), lit(SECOND))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(formatted, when(micros != 0, fraction).otherwise(""))
