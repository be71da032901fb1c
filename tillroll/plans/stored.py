"""Reports that are answered from the stored reporting model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import new_run_folder
from tillroll.functions.columns import week_start
from tillroll.operators.measures import pnl, weekly_rolling_average
from tillroll.plans.common import as_date
from tillroll.plans.model import StoredModel
from tillroll.plans.tables import refresh_pnl_model

#: Days of sales in a rolling average.
ROLLING_DAYS = 28


def stored_trend(
    spark: SparkSession, model_dir: str, start: str | dt.date, end: str | dt.date, brand: str | None = None,
    region: str | None = None, location_key: int | None = None,
) -> DataFrame:
    """P&L measures and rolling average sales per region and week, over the rows that pass the filters.

    Weeks at the ends of the range are clipped to it. The rolling average may
    reach back before ``start`` and ends with the calendar at the latest.
    """
    start, end = as_date(start), as_date(end)
    model = StoredModel(spark, model_dir)
    span = model.calendar_span()
    until = min(end, span[1]) if span else end

    def chosen(rows: DataFrame) -> DataFrame:
        for column, value in (("brand", brand), ("region", region), ("location_key", location_key)):
            rows = rows if value is None else rows.where(F.col(column) == F.lit(value))
        return rows

    def sales(since: dt.date) -> DataFrame:
        rows = model.conformed(("brand", "region"), dates=(since, until))
        return chosen(rows).withColumn("week_start_date", week_start("transaction_date"))

    by_week = pnl(sales(start), chosen(model.ledger_fact((start, until))), ["region", "week_start_date"])
    rolling = weekly_rolling_average(sales(start - dt.timedelta(days=ROLLING_DAYS + 6)), ["region"], until, ROLLING_DAYS)
    rolling = rolling.toDF("_region", "_week", "avg_weekly_sales")
    same = F.col("region").eqNullSafe(F.col("_region")) & (F.col("week_start_date") == F.col("_week"))
    return by_week.join(rolling, same, "left").drop("_region", "_week")


def stored_model_trend(
    spark: SparkSession, source_dir: str, brand: str | None = "Ridgeway Grill", region: str | None = None, location_key: int | None = None,
    start: str | dt.date = "2025-07-01", end: str | dt.date = "2025-09-30", target: str | None = None,
) -> DataFrame:
    """Refresh the stored model from a delivery and answer the trend from its tables."""
    model_dir = target or new_run_folder(spark, "pnl_model")
    refresh_pnl_model(spark, source_dir, model_dir)
    return stored_trend(spark, model_dir, start, end, brand, region, location_key)
