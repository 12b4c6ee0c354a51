"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none depends on the session time zone.
"""

from ledgerloom.functions.money import is_non_finite, round_cents, to_float32, valid_amount
from ledgerloom.functions.time import (
    EVENT_TIME_PATTERN,
    EVENT_TIME_REGEX,
    parse_event_time,
    utc_date,
)

__all__ = [
    "EVENT_TIME_PATTERN",
    "EVENT_TIME_REGEX",
    "is_non_finite",
    "parse_event_time",
    "round_cents",
    "to_float32",
    "utc_date",
    "valid_amount",
]
