"""Which rows belong to customers whose data has to be erased, and the tables without them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(customers: Sequence[str]) -> list[str]:
    names = [c.strip(" ") for c in customers]
    if not names or not all(names):
        raise ValueError("every customer to erase needs an id that is not blank")
    return names


def is_customer(customers: Sequence[str]) -> Column:
    """True where ``customer_id`` is one of ``customers``, whatever its outer spaces and the
    case of its letters a to z; false for NULL."""
    fold = str.maketrans(ascii_uppercase, ascii_lowercase)
    folded = F.translate(F.trim("customer_id"), ascii_uppercase, ascii_lowercase)
    return F.coalesce(folded.isin([n.translate(fold) for n in _names(customers)]), F.lit(False))


def names_customer(customers: Sequence[str]) -> Column:
    """True where ``body`` holds one of the ids in any case, not as part of a longer word or
    number. Bodies need not be valid JSON."""
    ids = "|".join(map(re.escape, _names(customers)))
    return F.coalesce(F.col("body").rlike(f"(?i)(?<![a-z0-9])(?:{ids})(?![a-z0-9])"), F.lit(False))


def split_transactions(rows: DataFrame, customers: Sequence[str],
                       known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The transactions to keep and those of ``customers``, repeats included.

    A row without a customer is theirs when a row of theirs in ``known`` (default: ``rows``)
    has its transaction id. Only rows without a customer take part in that join.
    """
    theirs = is_customer(customers)
    ids = ((rows if known is None else known).where(theirs & F.col("transaction_id").isNotNull())
           .select("transaction_id").distinct())
    unnamed = F.col("customer_id").isNull() & F.col("transaction_id").isNotNull()
    return (rows.where(~theirs & ~unnamed).unionByName(rows.where(unnamed).join(ids, "transaction_id", "left_anti")),
            rows.where(theirs).unionByName(rows.where(unnamed).join(ids, "transaction_id", "left_semi")))
