"""Reports over cleaned transactions: sales per merchant and suspected double charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.exact_sum import parts_total, sum_parts

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def code(column: str | Column) -> Column:
    """A customer or merchant code without outer spaces, its letters a to z in upper case."""
    return F.translate(F.trim(column), _LOWER, _UPPER)


def double_charges(cleaned: DataFrame, hours: int = 24) -> DataFrame:
    """Transactions that repeat the one before them: same customer, merchant and amount, at
    most ``hours`` later, under another id.

    Rows with a missing value or a NaN amount are left out. ``repeats_id`` is the transaction
    before, ``seconds_apart`` the time between the two.
    """
    series = Window.partitionBy("_customer", "_merchant", "amount").orderBy("timestamp", "transaction_id")
    keyed = (cleaned.dropna().where(~F.isnan("amount"))
             .withColumns({"_customer": code("customer_id"), "_merchant": code("merchant")}))
    before = F.lag(F.struct("transaction_id", "timestamp")).over(series)
    apart = F.unix_seconds("timestamp") - F.unix_seconds("before.timestamp")
    return (keyed.withColumn("before", before).withColumn("seconds_apart", apart)
            .where(F.col("seconds_apart") <= hours * 3600)
            .select("transaction_id", "customer_id", "merchant", "amount", "timestamp",
                    F.col("before.transaction_id").alias("repeats_id"), "seconds_apart"))


def merchant_report(cleaned: DataFrame) -> DataFrame:
    """Transactions, buying customers and sales per merchant and week, per week, per merchant
    and in all, as ``level`` tells.

    A week starts on Monday. A customer counts once in every row, however many merchants or
    weeks it has. Rows without a date or a finite amount are left out; a missing merchant is
    one of its own. Spark aggregates every level inside the input partitions first.
    """
    finite = F.abs("amount") < float("inf")
    sales = cleaned.where(F.col("transaction_date").isNotNull() & finite & ~F.isnan("amount")).select(
        F.trunc("transaction_date", "week").alias("week"), code("merchant").alias("shop"),
        code("customer_id").alias("customer"), "amount")
    no_week, no_shop = F.lit(None).cast("date"), F.lit(None).cast("string")
    levels = [F.struct(F.lit(level).alias("level"), week.alias("week_start"), shop.alias("merchant"))
              for level, week, shop in (("merchant_week", F.col("week"), F.col("shop")), ("week", F.col("week"), no_shop),
                                        ("merchant", no_week, F.col("shop")), ("total", no_week, no_shop))]
    return (sales.select("customer", "amount", F.inline(F.array(*levels)))
            .groupBy("level", "week_start", "merchant")
            .agg(F.count(F.lit(1)).alias("transactions"), F.count_distinct("customer").alias("customers"), *sum_parts("amount"))
            .select("level", "week_start", "merchant", "transactions", "customers", parts_total().alias("sales")))
