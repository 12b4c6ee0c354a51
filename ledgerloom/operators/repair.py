"""Mending of raw transactions whose fields have one clear reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import parse_event_time, utc_date
from ledgerloom.operators.sales import code

#: A date and a time to the second, an optional fraction, and the zone: Z or an offset.
_INSTANT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?(Z|[+-](?:0[0-9]|1[0-8]):[0-5][0-9])\z"
_EPOCH_SECONDS = r"^[0-9]{10}\z"


def _event_text(seconds: Column) -> Column:
    """Seconds since 1970 as ``yyyy-MM-ddTHH:mm:ssZ``, whatever the session time zone."""
    day = utc_date(F.timestamp_seconds(seconds)).cast("string")
    clock = F.pmod(seconds, F.lit(86400))
    parts = [F.lpad(F.floor(part).cast("string"), 2, "0") for part in (clock / 3600, clock % 3600 / 60, clock % 60)]
    return F.concat(day, F.lit("T"), F.concat_ws(":", *parts), F.lit("Z"))


def repaired_time(text: Column) -> Column:
    """Text that names an exact instant in the standard form; any other text as it is.

    Understood are a date and time with Z or an offset, where a space may stand for the T and
    fractions of a second are dropped, and ten digits, the seconds since 1970. A bare date
    or a time without a zone has no clear reading.
    """
    trimmed = F.trim(text)
    day, clock, zone = (F.regexp_extract(trimmed, _INSTANT, i) for i in (1, 2, 3))
    local = F.unix_seconds(parse_event_time(F.concat(day, F.lit("T"), clock, F.lit("Z"))))
    minutes = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")
    ahead = F.when(zone == "Z", 0).when(zone.startswith("-"), -minutes).otherwise(minutes)
    seconds = (F.when(trimmed.rlike(_EPOCH_SECONDS), trimmed.try_cast("long"))
               .when(trimmed.rlike(_INSTANT), local - 60 * ahead))
    return F.coalesce(_event_text(seconds), text)


def repair_transactions(view: DataFrame) -> DataFrame:
    """Raw transactions with customer ids free of outer spaces and lower case, and with times
    mended by :func:`repaired_time`. Other columns and the number of rows stay the same."""
    return view.withColumns({"customer_id": code("customer_id"), "timestamp": repaired_time(F.col("timestamp"))})
