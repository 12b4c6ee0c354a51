"""Parsing transaction time text and deriving calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction times are written as ISO-8601 to the second with a literal UTC marker,
# for example 2026-01-02T01:30:19Z.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

# The trailing X reads the Z as a zero offset, so the instant does not depend on the
# session time zone.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

_SECONDS_PER_DAY = 86400


def parse_event_time(text: Column | str) -> Column:
    """Text to TIMESTAMP, or NULL for anything that is not exactly the pattern.

    The regular expression rejects blanks, fractions, offsets, lower-case T/Z and bare
    dates before parsing (Spark's own matcher ignores case of literals); the parser then
    rejects impossible calendar values such as 30 February or hour 24 by returning NULL
    instead of raising.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(EVENT_TIME_REGEX),
                  F.try_to_timestamp(c, F.lit(EVENT_TIME_PATTERN)))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_seconds(c) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
