"""Time columns: parsing collection times and UTC calendar arithmetic.

Every function here gives the same answer whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_collected_utc(text: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text read as UTC, or NULL when it does not parse strictly."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def collected_date(text: Column | str) -> Column:
    """Calendar date of a collection time text, NULL when the text does not parse."""
    text = _col(text)
    return F.when(parse_collected_utc(text).isNotNull(), F.to_date(F.substring(text, 1, 10)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column | str) -> Column:
    """A timestamp written as ``yyyy-MM-dd HH:mm:ss`` in UTC, also in hours that the session's clock shows twice."""
    second = F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_SECOND)), F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), clock)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded toward zero (negative allowed)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return ((diff - diff % F.lit(_MICROS_PER_SECOND)) / F.lit(_MICROS_PER_SECOND)).cast("long")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    day = _col(day)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))
