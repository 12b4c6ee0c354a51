"""Amount validity, rounding to cents and narrowing to the serving table's float."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def valid_amount(amount: Column | str) -> Column:
    """True for amounts above zero. NULL, zero and negatives fail; NaN passes, as it
    orders above every number."""
    return F.coalesce(_c(amount) > F.lit(0), F.lit(False))


def round_cents(x: Column | str) -> Column:
    """Round one value half away from zero to two places (NaN and infinities pass
    through). Totals are rounded exactly by :mod:`ledgerloom.functions.exact_sum`."""
    return F.round(_c(x), 2)


def to_float32(x: Column | str) -> Column:
    """The 32-bit float nearest to a double; NaN stays NaN."""
    return _c(x).cast("float")


def is_non_finite(x: Column | str) -> Column:
    c = _c(x)
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
