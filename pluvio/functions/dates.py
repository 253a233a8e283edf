"""Strict parsing of the day and time texts found in the raw weather files.

Every parser returns a Column that is null when the text is not one of the accepted forms or does not name a
real calendar day and clock time. Nothing is guessed: `2020-1-2` or a trailing time are rejected. A shape test accepts
each form, which is then written the ISO way, as Spark casts such texts several times faster than it parses them by a
pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around day and time texts: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

_DAY = r"\d{4}-\d{2}-\d{2}"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.trim(text, F.lit(WHITE_SPACE))


def parse_daily_day(text: Column) -> Column:
    """Day of the daily file: `yyyy-MM-dd`, `yyyy/MM/dd` or `yyyy-MM-dd 00:00:00` after trimming, as a DATE."""
    t = strip_space(text)
    return F.when(t.rlike(rf"^{_DAY}( 00:00:00)?$"), t).when(
        t.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.translate(t, "/", "-")).try_cast("date")


def parse_report_time(text: Column) -> Column:
    """Local time of the station file as TIMESTAMP_NTZ.

    Accepted after trimming: `dd.MM.yyyy HH:mm`, `yyyy-MM-dd HH:mm:ss` and `yyyy-MM-dd` (meaning 00:00). The day
    must exist, the hour be 00-23 and minutes and seconds 00-59; anything else gives null.
    """
    t = strip_space(text)
    part = lambda first, n: F.substring(t, first, n)
    iso = F.concat_ws("-", part(7, 4), part(4, 2), F.concat(part(1, 2), part(11, 6)))
    return F.when(t.rlike(r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}\z"), iso).when(
        t.rlike(rf"^{_DAY}( \d{{2}}:\d{{2}}:\d{{2}})?\z"), t).try_cast("timestamp_ntz")


def is_midnight_text(text: Column) -> Column:
    """True when an accepted time text names 00:00 (decided on the text, so no second parse is needed)."""
    t = strip_space(text)
    return t.endswith(" 00:00") | t.endswith(" 00:00:00") | (F.length(t) == 10)


def day_start(day: Column) -> Column:
    """A DATE as TIMESTAMP_NTZ at 00:00."""
    return day.cast("timestamp_ntz")
