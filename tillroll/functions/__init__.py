"""Column expressions shared by the operators; all are Spark built-ins."""

from tillroll.functions.columns import (
    account_family,
    blank_add,
    fold_code,
    ratio,
    sum_money,
    week_start,
)

__all__ = ["account_family", "blank_add", "fold_code", "ratio", "sum_money", "week_start"]
