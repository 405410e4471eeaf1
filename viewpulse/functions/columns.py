"""Scalar column expressions: epoch seconds, item numbers and ISO-8601 instants.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never crosses into Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a zone designator: Z or a numeric offset, fraction optional.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)

# A base-10 integer literal with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_second(ts) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (null stays null)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("long")


def second_start(ts) -> Column:
    """The timestamp at the start of the second holding ``ts``."""
    return F.timestamp_seconds(epoch_second(ts))


def period_start(ts, seconds: int) -> Column:
    """The start of the UTC period of ``seconds`` holding ``ts``, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(epoch_second(ts) / seconds) * seconds)


def strip_outer_space(text) -> Column:
    """Text with leading and trailing white space removed (tabs and line breaks too)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def item_number(text) -> Column:
    """The item number an ``item_id`` text stands for.

    Outer white space is removed and the rest must be a base-10 integer that fits
    an INT; anything else (``x``, ``n/a``, ``NaN``, empty, a fraction) gives null.
    """
    t = strip_outer_space(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_instant(text) -> Column:
    """An ISO-8601 date-time with Z or a numeric offset, as a timestamp; otherwise null."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))
