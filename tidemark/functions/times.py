"""Time rules for CDC text times, all computed in UTC whatever the session zone.

Two parsers exist. The strict one accepts exactly ``yyyy-MM-dd HH:mm:ss``
with optional fractional seconds (dropped) and returns NULL for anything
else. The lenient one mirrors a lenient ``SimpleDateFormat``: it skips
leading spaces, ignores trailing text and lets out-of-range fields roll over
into the next unit (month 13 is January of the next year), returning -1 when
the text does not start with a date and time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback of the lenient rules for an unusable time, in epoch milliseconds.
UNUSABLE_MS = -1
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Epoch milliseconds of 0001-01-01 and 10000-01-01 UTC, the range of usable times.
FIRST_MS = -62135596800000
END_MS = 253402300800000

_STRICT_TIME = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
_STRICT_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
_LENIENT_TIME = r"^\s*(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)"
_LENIENT_DATE = r"^\s*(\d+)-(\d+)-(\d+)"


def _int_at(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def strict_timestamp(text: Column) -> Column:
    """TIMESTAMP of a whole ``yyyy-MM-dd HH:mm:ss[.fff]`` text read as UTC; else NULL."""
    return F.when(text.rlike(_STRICT_TIME), F.concat(_whole_seconds(text), F.lit("Z")).try_cast("timestamp_ltz"))


def strict_time_text(text: Column) -> Column:
    """The ``yyyy-MM-dd HH:mm:ss`` part of a text that :func:`strict_timestamp` accepts; else NULL."""
    return F.when(strict_timestamp(text).isNotNull(), _whole_seconds(text))


def _whole_seconds(text: Column) -> Column:
    return F.substring(text, 1, 19)


def strict_date(text: Column) -> Column:
    """DATE of a text whose first ten characters are a valid ``yyyy-MM-dd``; else NULL."""
    head = F.substring(text, 1, 10)
    return F.when(
        head.rlike(_STRICT_DATE) & (_int_at(head, 1, 4) > 0),
        F.try_make_timestamp_ntz(*(_int_at(head, *at) for at in ((1, 4), (6, 2), (9, 2))), *[F.lit(0)] * 3),
    ).cast("date")


def lenient_time_parts(text: Column) -> Column:
    """The numbers of a lenient ``yyyy-MM-dd HH:mm:ss`` prefix as an array, or NULL."""
    prefix = F.regexp_extract(text, _LENIENT_TIME, 0)
    return F.when(prefix != F.lit(""), F.split(F.trim(prefix), "[-: ]"))


def lenient_date_parts(text: Column) -> Column:
    """The numbers of a lenient ``yyyy-MM-dd`` prefix as an array, or NULL."""
    prefix = F.regexp_extract(text, _LENIENT_DATE, 0)
    return F.when(prefix != F.lit(""), F.split(F.trim(prefix), "-"))


def lenient_ms(parts: Column) -> Column:
    """Epoch milliseconds of lenient date or date-time parts, rolling fields over; or -1.

    ``parts`` holds year, month, day and optionally hour, minute, second.
    Out-of-range fields carry into the next unit, as in a lenient calendar:
    month 13 is January of the next year and hour 25 is 1 o'clock the next day.
    """
    def add(a: Column, b: Column) -> Column:
        return F.try_add(a, b)

    def scale(a: Column, b: int) -> Column:
        return F.try_multiply(a, F.lit(b).cast("bigint"))

    year, month, day = (F.element_at(parts, i).try_cast("bigint") for i in (1, 2, 3))
    months = add(scale(year, 12), month - 1)
    # Days and times of day only add time, but for day 0, so later years stay out of range.
    in_reach = (year > 0) & months.between(12, 10_000 * 12 + 11)
    start = F.make_date(F.floor(months / 12).cast("int"), (F.pmod(months, F.lit(12)) + 1).cast("int"), F.lit(1))
    days = F.when(in_reach, add(F.unix_date(start).cast("bigint"), day - 1))
    hour, minute, second = (F.element_at(parts, i).try_cast("bigint") for i in (4, 5, 6))
    seconds = F.when(F.size(parts) >= 6, add(add(scale(hour, 3600), scale(minute, 60)), second)).otherwise(
        F.lit(0).cast("bigint")
    )
    ms = scale(add(scale(days, 86_400), seconds), 1000)
    return F.coalesce(F.when((ms >= F.lit(FIRST_MS)) & (ms < F.lit(END_MS)), ms), F.lit(UNUSABLE_MS).cast("bigint"))


def lenient_timestamp_ms(text: Column) -> Column:
    """Epoch milliseconds of a lenient ``yyyy-MM-dd HH:mm:ss`` prefix, or -1."""
    return lenient_ms(lenient_time_parts(text))


def lenient_date_ms(text: Column) -> Column:
    """Epoch milliseconds of UTC midnight of a lenient ``yyyy-MM-dd`` prefix, or -1."""
    return lenient_ms(lenient_date_parts(text))


def ms_to_text(ms: Column) -> Column:
    """Render epoch milliseconds as UTC ``yyyy-MM-dd HH:mm:ss``, flooring the milliseconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.date_format(F.timestamp_add("MILLISECOND", ms, epoch), TEXT_FORMAT)


def ms_to_timestamp(ms: Column) -> Column:
    """The instant ``ms`` milliseconds after the epoch."""
    return F.timestamp_millis(ms)


def timestamp_to_text(ts: Column) -> Column:
    """Render a TIMESTAMP as UTC ``yyyy-MM-dd HH:mm:ss`` (sub-seconds dropped)."""
    return ms_to_text(F.unix_millis(ts))


def truncate_to(ts: Column, step_micros: int) -> Column:
    """Floor a timestamp to a multiple of ``step_micros`` since the epoch (UTC)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros)))


def hour_of(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    return truncate_to(ts, 3_600_000_000)


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))
