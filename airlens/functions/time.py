"""Time conversions that do not depend on the Spark session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_clock(iso_string) -> Column:
    """Clock reading of an ISO-8601 string, its offset dropped.

    ``2026-06-25T01:00:00+05:30`` gives 2026-06-25 01:00:00. NULL when the text
    is not a timestamp.
    """
    return _col(iso_string).try_cast("timestamp_ntz")


def utc_clock(iso_string) -> Column:
    """UTC clock reading of an ISO-8601 instant such as ``2026-01-10T05:15:00Z``.

    Any offset in the text is applied, so the result compares as an instant.
    Text without an offset is read as UTC. NULL when it is not a timestamp.
    """
    s = _col(iso_string)
    zoned = F.when(s.rlike(r"(Z|[T ][0-9:.]+[+-][0-9][0-9](:?[0-9][0-9])?)$"), s).otherwise(F.concat(s, F.lit("Z")))
    return F.timestamp_add("MICROSECOND", F.unix_micros(zoned.try_cast("timestamp")), _ntz_epoch())


def epoch_to_local(seconds, tz: str) -> Column:
    """Wall-clock time in ``tz`` of an epoch-seconds instant, as timestamp_ntz."""
    utc_wall = F.timestamp_add("SECOND", _col(seconds), _ntz_epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def date_label(d) -> Column:
    """Date as two-digit day, English short month and year: ``05 Jan 2024``."""
    return F.date_format(_col(d), "dd MMM yyyy")


def clock_seconds(ts) -> Column:
    """Seconds between 1970-01-01 and a clock reading, to the microsecond, whatever the clocks of a zone skip or repeat."""
    return (_col(ts) - _ntz_epoch()).cast("interval second").cast("decimal(18,6)")


def clock_micros(ts) -> Column:
    """``clock_seconds`` in whole microseconds."""
    return (clock_seconds(ts) * 1_000_000).cast("bigint")


def clock_at(micros) -> Column:
    """The clock reading so many microseconds after 1970-01-01."""
    return F.timestamp_add("MICROSECOND", _col(micros), _ntz_epoch())
