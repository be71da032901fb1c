"""Column expressions used across the model.

All of them are Spark built-ins, so they stay inside whole-stage code
generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tillroll.sources.schemas import SUM_MONEY

# Ledger account families used by prime cost: (family, lowest code, highest code).
ACCOUNT_FAMILIES = (("cogs", 5000, 5999), ("labor", 6000, 6999))
# Ledger accounts that carry sales revenue.
REVENUE_ACCOUNTS = (4000, 4999)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(date: str | Column) -> Column:
    """Monday on or before ``date`` (Monday-to-Sunday weeks); null stays null."""
    return F.trunc(_col(date), "week")


def account_family(code: str | Column) -> Column:
    """'cogs' for 5000-5999, 'labor' for 6000-6999, otherwise 'other' (null included)."""
    code = _col(code)
    expr = None
    for family, low, high in ACCOUNT_FAMILIES:
        cond = code.between(low, high)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit("other"))


def sum_money(c: str | Column) -> Column:
    """Exact decimal sum widened to DECIMAL(38,2); null when no value is non-null."""
    return F.sum(_col(c)).cast(SUM_MONEY)


def sum_money_over(c: str | Column, window: WindowSpec) -> Column:
    """:func:`sum_money` over a window."""
    return F.sum(_col(c)).over(window).cast(SUM_MONEY)


def blank_add(*cols: str | Column) -> Column:
    """Add values treating null as absent: null only when every input is null."""
    cols = [_col(c) for c in cols]
    if len(cols) == 1:
        return cols[0]
    any_present = F.greatest(*[c.isNotNull() for c in cols])
    return F.when(any_present, sum_filled(cols))


def sum_filled(cols: list[Column]) -> Column:
    """Sum of the non-null inputs, zero-filling the missing ones."""
    total = F.coalesce(cols[0], F.lit(0))
    for c in cols[1:]:
        total = total + F.coalesce(c, F.lit(0))
    return total


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; null when either is null or the denominator is zero.

    Both sides are exact decimal sums until this point; they are divided once.
    """
    num = _col(numerator)
    den = _col(denominator)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def fold_code(code: str | Column) -> Column:
    """A code with surrounding U+0020 spaces removed and letters upper-cased."""
    return F.upper(F.btrim(_col(code), F.lit(" ")))
