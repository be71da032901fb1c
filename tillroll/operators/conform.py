"""Conform the POS feeds into one location-keyed net-sales fact.

Each POS system is described by a :class:`Feed`: which columns hold its id,
store code, business date and money, and which dimension column holds its
code. Adding a POS system is configuration, not code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.schemas import NET_MONEY


@dataclass(frozen=True)
class Feed:
    """Column roles of one POS extract.

    A net feed delivers ``net_column`` already net of discounts; a gross feed
    delivers ``gross_column`` and the net is gross minus ``deduction_column``
    (null when either is null). Conforming needs no ids, guests or, for a net
    feed, deductions; only the reports on those do.
    """

    name: str
    table: str
    code_column: str
    date_column: str
    dim_code: str
    id_column: str | None = None
    deduction_column: str | None = None
    guests_column: str | None = None
    net_column: str | None = None
    gross_column: str | None = None

    def net(self) -> Column:
        if self.net_column is not None:
            return F.col(self.net_column).cast(NET_MONEY)
        return (F.col(self.gross_column) - F.col(self.deduction_column)).cast(NET_MONEY)

    def gross(self) -> Column:
        """Sales before discounts or promotions."""
        if self.gross_column is not None:
            return F.col(self.gross_column).cast(NET_MONEY)
        return (F.col(self.net_column) + F.col(self.deduction_column)).cast(NET_MONEY)

    def deduction(self) -> Column:
        return F.col(self.deduction_column)


TOAST = Feed(
    name="toast",
    table="toast_transactions",
    id_column="transaction_id",
    code_column="location_id",
    date_column="transaction_date",
    dim_code="toast_loc_id",
    deduction_column="discount_amount",
    guests_column="covers",
    net_column="net_sales",
)

QU = Feed(
    name="qu",
    table="qu_transactions",
    id_column="order_id",
    code_column="store_code",
    date_column="order_date",
    dim_code="qu_store_code",
    deduction_column="promo_deductions",
    guests_column="guest_count",
    gross_column="gross_sales",
)

POS_FEEDS = (TOAST, QU)


def normalize_feed(df: DataFrame, feed: Feed, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """``(source_code, transaction_date, net_sales, extra...)`` for one feed.

    The net feed's amount passes through (its discount is not subtracted
    again); the gross feed's net is gross minus deduction.
    """
    extra = dict(extra or {})
    return df.select(
        F.col(feed.code_column).alias("source_code"),
        F.col(feed.date_column).alias("transaction_date"),
        feed.net().alias("net_sales"),
        *[expr.alias(name) for name, expr in extra.items()],
    )


def resolve_location(normalized: DataFrame, lookup: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Join normalized feed rows to the locations holding their code.

    ``lookup`` is ``(_code, location_key, attributes...)``. Equality is exact;
    a null code matches nothing; a code held by two locations yields two rows;
    unmatched rows drop out. The lookup side is the small one: callers pass it
    broadcast when its size is proven.
    """
    joined = normalized.join(lookup, normalized["source_code"] == lookup["_code"], "inner")
    cols = keep if keep is not None else [c for c in joined.columns if c not in ("_code", "source_code")]
    return joined.select(*cols)


def orphan_rows(normalized: DataFrame, lookup: DataFrame) -> DataFrame:
    """Feed rows whose code matches no location (null codes included)."""
    return normalized.join(lookup.select("_code"), normalized["source_code"] == lookup["_code"], "left_anti")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name: repeated rows are separate sales and all survive."""
    return reduce(DataFrame.unionByName, frames)
