"""Small helpers shared by the report jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_date(value: str | dt.date | None) -> dt.date | None:
    """Accept ``YYYY-MM-DD`` text or a date."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def one_row(parts: Sequence[DataFrame]) -> DataFrame:
    """Fold single-row aggregates with disjoint columns into one row.

    The parts are stacked (each column non-null in at most one part) and
    collapsed by one global aggregate, so no cross join is needed.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
