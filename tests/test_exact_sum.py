"""Exact sums of amounts of any size, in any order and partitioning."""

from __future__ import annotations

import math

import pytest
from builders import raw

from ledgerloom.functions.exact_sum import parts_total, sum_parts

BIG = float(2 ** 53)


@pytest.mark.parametrize("amounts, total", [
    ([0.125, 0.25], 0.38),
    ([1.0, -0.125], 0.88),
    ([-1.0, 0.125], -0.88),
    ([-1.0, -0.125], -1.13),
    ([0.75] * 7, 5.25),
    ([-0.75] * 7, -5.25),
    ([-0.00390625], 0.0),
    ([2.0 ** 58, -0.25], 2.0 ** 58),
    ([2.0 ** 53 + 2.0 ** 31] * 20, 20 * (2.0 ** 53 + 2.0 ** 31)),
    ([BIG * 2, 1.0, -BIG * 2, 0.5], 1.5),
    ([2.0 ** 30 + 128, 0.25], 2.0 ** 30 + 128.25),
    ([2.0 ** 100, 3.0, -(2.0 ** 100)], 3.0),
    ([2.0 ** 127] * 3, 3 * 2.0 ** 127),
    ([2.0 ** 62] * 9, 9 * 2.0 ** 62),
    ([float("inf"), 1.0], math.inf),
    ([None, None], None),
])
def test_total_is_exact_whatever_the_order(spark, amounts, total):
    for order in (amounts, amounts[::-1]):
        rows = raw(spark, [(str(i), "C1", a, None, None) for i, a in enumerate(order)]).repartition(3)
        got = rows.groupBy("customer_id").agg(*sum_parts("amount")).select(parts_total().alias("t")).head().t
        assert got == (None if total is None else pytest.approx(total, rel=1e-15))
