"""Table-building steps: surrogate keys and stand-in cost postings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Brand order for key assignment; other brands follow in ascending order, a null brand last.
BRAND_ORDER = ("Ridgeway Grill", "Lantern Noodle", "Marrow Bakehouse")
# POS code prefix per brand: the net-sales POS for Ridgeway Grill, the gross-sales POS for Lantern Noodle.
CODE_PREFIXES = {"Ridgeway Grill": "LOC-", "Lantern Noodle": "STR-B"}

# Stand-in cost accounts: (account code, label, base rate in percent, key multiplier).
# The rate for a location is (base + (multiplier * location_key) mod 7) percent of its daily sales.
COST_ACCOUNTS = (
    (5100, "Food COGS", 28, 1),
    (6000, "Labor - Hourly", 24, 3),
)


def _brand_rank(brand: Column, order: Sequence[str]) -> Column:
    rank = F.when(brand.isNull(), F.lit(len(order) + 1))
    for i, name in enumerate(order):
        rank = rank.when(brand == F.lit(name), F.lit(i))
    return rank.otherwise(F.lit(len(order)))


def assign_location_keys(
    locations: DataFrame,
    order_by: str = "location_key",
    brand_order: Sequence[str] = BRAND_ORDER,
    code_prefixes: Mapping[str, str] = CODE_PREFIXES,
) -> DataFrame:
    """Consecutive keys across brands and per-brand sequence numbers and POS codes.

    ``brand_seq`` numbers a brand's rows by ``order_by`` in a window per brand;
    ``new_key`` adds the number of rows in all earlier brands, computed from
    per-brand counts (one row per brand), so no window ever spans the whole
    list. Codes are the brand prefix and the sequence number with at least two
    digits, never truncated.
    """
    brand = F.col("brand")
    seq = F.row_number().over(Window.partitionBy("brand").orderBy(order_by))
    numbered = locations.select(order_by, "brand", seq.cast("bigint").alias("brand_seq"))
    counts = numbered.groupBy("brand").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_rank", _brand_rank(brand, brand_order)
    )
    ordered = Window.orderBy("_rank", "brand").rowsBetween(Window.unboundedPreceding, -1)
    # One row per brand: the running count over brands is tiny whatever the list size.
    offsets = counts.select(
        F.col("brand").alias("_brand"),
        F.coalesce(F.sum("_n").over(ordered), F.lit(0)).cast("bigint").alias("_offset"),
    )
    prefix = F.lit(None).cast("string")
    for name, code in code_prefixes.items():
        prefix = F.when(brand == F.lit(name), F.lit(code)).otherwise(prefix)
    return (
        numbered.join(F.broadcast(offsets), brand.eqNullSafe(F.col("_brand")))
        .select(
            order_by,
            "brand",
            (F.col("_offset") + F.col("brand_seq")).alias("new_key"),
            "brand_seq",
            F.concat(prefix, F.format_string("%02d", F.col("brand_seq"))).alias("source_code"),
        )
    )


def accrue_costs(daily_sales: DataFrame, accounts: Sequence[tuple[int, str, int, int]] = COST_ACCOUNTS) -> DataFrame:
    """Stand-in ledger postings from daily sales: one per location, day and cost account.

    ``daily_sales`` is ``(location_key, date, net_sales)``. Each posting is
    ``-round(net_sales * rate, 2)`` with halves rounded away from zero, in
    exact decimals; the id joins key, date and account with '-'.
    """
    postings = F.array(
        *[
            F.struct(
                F.lit(code).alias("account_code"),
                F.lit(name).alias("account_name"),
                ((F.lit(base) + F.pmod(F.col("location_key") * F.lit(mult), F.lit(7))).cast("decimal(5,0)") / 100)
                .cast("decimal(5,2)")
                .alias("rate"),
            )
            for code, name, base, mult in accounts
        ]
    )
    rows = daily_sales.select("location_key", "date", "net_sales", F.explode(postings).alias("p"))
    amount = -F.round(F.col("net_sales").cast("decimal(20,2)") * F.col("p.rate"), 2)
    return rows.select(
        F.concat_ws(
            "-", F.col("location_key").cast("string"), F.date_format("date", "yyyy-MM-dd"),
            F.col("p.account_code").cast("string"),
        ).alias("entry_id"),
        "location_key",
        F.col("p.account_code").cast("int").alias("account_code"),
        F.col("p.account_name").alias("account_name"),
        F.col("date").alias("posting_date"),
        amount.cast("decimal(12,2)").alias("amount"),
    )
