"""General-ledger (GL) postings as a location-keyed cost fact.

Ledger postings carry either POS system's store code. Costs are posted
negative; the fact flips the sign (never ``abs``) so a credit reduces cost,
and splits cost of goods (5000-5999) from labor (6000-6999).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ACCOUNT_FAMILIES, week_start

_RANGES = {family: (low, high) for family, low, high in ACCOUNT_FAMILIES}


def flip_cost_sign(amount: str = "amount"):
    """Costs read positive: minus the posted amount."""
    return -F.col(amount)


def classify_accounts(gl: DataFrame, account: str = "account_code", amount: str = "amount") -> DataFrame:
    """Add ``cogs_amount`` and ``labor_amount``: the flipped amount in its family, else null."""
    out = gl
    for family, (low, high) in _RANGES.items():
        out = out.withColumn(
            f"{family}_amount", F.when(F.col(account).between(low, high), flip_cost_sign(amount))
        )
    return out


def ledger_fact(gl: DataFrame, lookup: DataFrame) -> DataFrame:
    """Postings resolved to every location holding their code, costs split and flipped.

    ``lookup`` is ``(_code, location_key, brand, region)`` over both POS code
    columns, one row per code and location.
    """
    joined = gl.join(lookup, gl["location_code"] == lookup["_code"], "inner")
    return classify_accounts(joined).select(
        "location_key",
        "posting_date",
        week_start("posting_date").alias("week_start_date"),
        "account_code",
        "amount",
        "cogs_amount",
        "labor_amount",
        "brand",
        "region",
    )


def ledger_orphans(gl: DataFrame, lookup: DataFrame) -> DataFrame:
    """Postings whose code matches no location in any code column (null codes included)."""
    return gl.join(lookup.select("_code"), gl["location_code"] == lookup["_code"], "left_anti")
