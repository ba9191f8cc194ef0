"""Helpers for timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from habitlens.functions.text import full_match

# Chinese AM and PM markers, which appear between the date and time in shop logs.
AM = "上午"
PM = "下午"


def _encoding_variants(marker: str) -> tuple[str, str]:
    """Return the marker as Unicode text and as its Big5 bytes decoded as Latin-1."""
    return marker, marker.encode("big5").decode("latin-1")


_DATE_PATTERN = "(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"
_MERIDIEM_PATTERN = "|".join([*_encoding_variants(AM), *_encoding_variants(PM)])
_TIME_PATTERN = "[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]"


def parse_meridiem_timestamp(text: Column) -> Column:
    """Parse timestamps like ``2024/3/9 下午 02:41:07``, returning null if malformed or invalid.

    Hours 1 to 12 follow the 12-hour clock. Some point-of-sale systems write 24-hour times with an AM/PM marker,
    so hours 0 and 13 to 23 are left unchanged.
    """
    date_str = F.replace(F.substring_index(text, " ", 1), F.lit("/"), F.lit("-"))
    time_str = F.substring_index(text, " ", -1)
    hour = F.substring_index(time_str, ":", 1).try_cast("int")
    unicode_pm, big5_pm = _encoding_variants(PM)
    is_pm = text.contains(big5_pm) | text.contains(unicode_pm)
    twelve_hours = seconds_interval(12 * 3600)
    correction = F.when(is_pm, F.when(hour.between(1, 11), twelve_hours)).when(
        hour == 12, -twelve_hours
    )
    raw_timestamp = F.concat(date_str, F.lit(" "), time_str).try_cast("timestamp_ntz")
    is_well_formed = full_match(
        text, f"{_DATE_PATTERN} (?:{_MERIDIEM_PATTERN}) {_TIME_PATTERN}"
    )
    return F.when(
        is_well_formed, raw_timestamp + F.coalesce(correction, seconds_interval(0))
    )


def seconds_interval(seconds: int) -> Column:
    """Return a day-time interval of the given number of seconds."""
    return F.make_dt_interval(secs=F.lit(seconds))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the total whole seconds from ``start`` to a later ``end``, including full days."""
    return (end - start).cast("bigint")
