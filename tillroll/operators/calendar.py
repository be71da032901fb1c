"""Calendar: a gap-free date dimension with Monday week starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import week_start


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with its Monday week.

    Days are generated by a distributed range, so a long span is never built
    on the driver.
    """
    days = (end - start).days + 1
    if days <= 0:
        return spark.range(0).select(F.lit(start).alias("date"), F.lit(start).alias("week_start_date"))
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")).select(
        "date", week_start("date").alias("week_start_date")
    )


def anchor_week(start: dt.date, end: dt.date, as_of: dt.date | None) -> dt.date | None:
    """Monday of the latest calendar day on or before ``as_of`` (default the calendar end)."""
    as_of = end if as_of is None else as_of
    if as_of < start:
        return None
    last = min(as_of, end)
    return last - dt.timedelta(days=last.weekday())


def rolling_range(start: dt.date, end: dt.date, anchor: dt.date | None, days: int = 28) -> tuple[dt.date, dt.date] | None:
    """The ``days``-day range ending at ``anchor``, clipped to the calendar."""
    anchor = end if anchor is None else anchor
    low = max(anchor - dt.timedelta(days=days - 1), start)
    high = min(anchor, end)
    if low > high:
        return None
    return low, high
