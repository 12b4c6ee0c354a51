"""The generator: reproducible at any partition count, in range, with exact defect counts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerloom.operators import synthetic

UUID4 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")


def test_same_rows_at_any_partition_count(spark):
    a = synthetic.generate_transactions(spark, 5000, seed=7).repartition(3).collect()
    b = synthetic.generate_transactions(spark, 5000, seed=7).repartition(11).collect()
    assert sorted(a) == sorted(b)
    c = synthetic.generate_transactions(spark, 5000, seed=8).collect()
    assert sorted(a) != sorted(c)


def test_fields_are_in_range(spark):
    df = synthetic.generate_transactions(spark, 20000)
    stats = df.agg(F.count_distinct("transaction_id").alias("ids"), F.min("amount").alias("lo"),
                   F.max("amount").alias("hi"), F.min("timestamp").alias("t0"),
                   F.max("timestamp").alias("t1"),
                   F.count_if(F.col("merchant").isNull()).alias("no_merchant")).collect()[0]
    assert stats.ids == 20000 and stats.no_merchant == 0
    assert 0.5 <= stats.lo and stats.hi <= 2000.0
    assert "2026-01-04T02:00:00Z" <= stats.t0 and stats.t1 < "2026-03-05T02:00:00Z"
    rows = df.limit(500).collect()
    assert all(UUID4.fullmatch(r.transaction_id) for r in rows)
    assert all(re.fullmatch(r"C00[0-9]{3}", r.customer_id) and 1 <= int(r.customer_id[1:]) <= 200 for r in rows)
    assert all(r.merchant in synthetic.MERCHANTS for r in rows)
    cents = df.select((F.round(F.col("amount") * 100) - F.col("amount") * 100).alias("d"))
    assert cents.where(F.abs("d") > 0.01).count() == 0


def test_defects_are_exact_copies_and_non_positive_amounts(spark):
    for n in (1100, 100, 20000):
        df = synthetic.inject_defects(spark, n, seed=42)
        total = df.count()
        distinct = df.distinct().count()
        copies = total - distinct
        non_positive = df.where(F.col("amount") <= 0).count()
        assert total == n
        assert 0.04 <= copies / n <= 0.06
        assert 0.02 <= non_positive / n <= 0.04
        assert df.select("transaction_id").distinct().count() == distinct
        assert df.where(F.col("amount") < -200).count() == 0
