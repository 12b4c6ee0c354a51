"""Exact, order-independent sums of amounts, rounded half away from zero to cents.

A sum of doubles depends on the order of its terms once partial sums grow large (a
customer-day with billions of rows), so totals are summed in fixed point instead. Each
finite amount x, widened to double, is split into its integer part and its fraction in
units of 2^-40; the fraction is split again at 2^20. These parts are summed as 64-bit
integers. Integer parts from 2^24 up, which are rare, are summed as decimals, and those
from 2^63 up as decimals in units of 2^40. All of these sums are associative, so partial
aggregation and any partitioning give the same result. The total is rebuilt per group
and rounded to cents with integer arithmetic; from 10^18 up, where a double holds no
cents, it is the nearest double.

This is exact for 32-bit amounts (fractions are rounded to 2^-40), for fewer than 2^39
rows per group. NULL amounts are ignored (all NULL gives NULL), any NaN or both infinities
give NaN, an infinity gives that infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_FRACTION_BITS = 40
_LOW_BITS = 20
_BIG = float(2 ** 24)
_HUGE = float(2 ** 63)
_HUGE_UNIT = float(2 ** 40)
_CENTS_BELOW = 10 ** 18

PARTS = ["whole", "frac_hi", "frac_lo", "big", "huge", "n", "nan", "pos_inf", "neg_inf"]


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sum_parts(amount: Column | str, prefix: str = "_s_", weight: Column | None = None,
              window: WindowSpec | None = None) -> list[Column]:
    """Aggregate expressions whose results :func:`parts_total` turns into the total.

    ``weight`` (an integer column such as +1/-1) multiplies every term, so retractions
    cancel earlier additions exactly. With ``window`` they are sums over that window.
    """
    x = _c(amount).cast("double")
    w = weight if weight is not None else F.lit(1)
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    small, huge = F.abs(x) < F.lit(_BIG), F.abs(x) >= F.lit(_HUGE)
    whole = x.try_cast("long")
    fraction = F.rint((x - whole.cast("double")) * F.lit(float(2 ** _FRACTION_BITS))).try_cast("long")
    terms = {
        "whole": F.when(small, whole * w),
        "frac_hi": F.when(finite & ~huge, F.shiftright(fraction, _LOW_BITS) * w),
        "frac_lo": F.when(finite & ~huge, fraction.bitwiseAND(F.lit((1 << _LOW_BITS) - 1)) * w),
        "big": F.when(finite & ~small & ~huge, (whole * w).cast("decimal(28,0)")),
        "huge": F.when(finite & huge, (x / F.lit(_HUGE_UNIT) * w).cast("decimal(28,0)")),
        "n": F.when(x.isNotNull(), w),
        "nan": F.when(F.isnan(x), w),
        "pos_inf": F.when(x == F.lit(float("inf")), w),
        "neg_inf": F.when(x == F.lit(float("-inf")), w),
    }
    return [(F.sum(term).over(window) if window is not None else F.sum(term)).alias(prefix + name)
            for name, term in terms.items()]


def parts_total(prefix: str = "_s_") -> Column:
    """The exact total of the summed parts, rounded half away from zero to cents.

    A filter on the total repeats this expression, and the JVM interprets a generated method
    that grows beyond 8000 bytes instead of compiling it. So the fractions are rounded with
    64-bit steps, and only the integer part, which can be larger, is a decimal.
    """
    def part(name: str) -> Column:
        return F.coalesce(F.col(prefix + name), F.lit(0))

    low_mask = F.lit((1 << _LOW_BITS) - 1)
    whole = part("whole") + part("big")
    # The fractions as whole units to carry and a rest of 0 to 1 in units of 2^-40.
    high = part("frac_hi") + F.shiftright(part("frac_lo"), _LOW_BITS)
    rest = F.shiftleft(high.bitwiseAND(low_mask), _LOW_BITS) + part("frac_lo").bitwiseAND(low_mask)
    floor = whole + F.shiftright(high, _FRACTION_BITS - _LOW_BITS)
    # Half a cent goes up from zero on and down below it.
    half = F.lit(2 ** (_FRACTION_BITS - 1)) - (floor < 0).cast("long")
    cents = floor * F.lit(100) + F.shiftright(rest * F.lit(100) + half, _FRACTION_BITS)
    total = (F.when(F.abs(whole) < F.lit(_CENTS_BELOW), cents.cast("double") / F.lit(100.0))
             .otherwise(whole.cast("double"))
             + part("huge").cast("double") * F.lit(_HUGE_UNIT))
    nan, pos, neg = (F.col(prefix + name) > 0 for name in ("nan", "pos_inf", "neg_inf"))
    return F.when(F.col(prefix + "n") > 0,
                  F.when(nan | (pos & neg), F.lit(float("nan")))
                  .when(pos, F.lit(float("inf")))
                  .when(neg, F.lit(float("-inf")))
                  .otherwise(total))
