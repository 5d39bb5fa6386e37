"""Rules that read meaning out of names and times: side, collector, day, interval."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerscope.schema import POLL_MINUTES, SIDE_SUFFIXES


def _as_col(c):
    return F.col(c) if isinstance(c, str) else c


def side_of_file(c="source_file") -> Column:
    """'ask' or 'bid' from a history file name; null when the name gives no side."""
    x = _as_col(c)
    return (
        F.when(x.endswith(SIDE_SUFFIXES["ask"]), F.lit("ask"))
        .when(x.endswith(SIDE_SUFFIXES["bid"]), F.lit("bid"))
    )


def collector_of_file(c="source_file") -> Column:
    """The collector name: the text of the file path before its first '/'."""
    return F.substring_index(_as_col(c), "/", 1)


def date_of_file(c="source_file") -> Column:
    """The YYYY-MM-DD day written in a history file name (the collector's local day)."""
    text = F.regexp_extract(_as_col(c), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.to_date(F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit("yyyy-MM-dd")))


def minute_of(c="timestamp") -> Column:
    """The instant floored to the minute."""
    return F.date_trunc("minute", _as_col(c))


def interval_of(c, minutes: int = POLL_MINUTES) -> Column:
    """Start of the UTC interval of ``minutes`` holding the instant (exact integer math)."""
    step = F.lit(int(minutes) * 60_000_000)
    micros = F.unix_micros(_as_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_date(c="timestamp") -> Column:
    """Calendar day of an instant; the session time zone is UTC throughout."""
    return F.to_date(_as_col(c))
