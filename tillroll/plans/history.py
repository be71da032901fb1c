"""Reports by the place that a location had in the group on the day of each sale."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.config import broadcast_max_rows, fits_broadcast, maybe_broadcast, new_run_folder
from tillroll.operators.measures import pnl
from tillroll.plans.model import PnlModel
from tillroll.plans.tables import write_table


def validity_periods(snapshots: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Periods in which the attributes of a key stayed the same: key, attributes, valid_from, valid_until.

    ``snapshots`` has one row per key and ``snapshot_date``. A snapshot holds
    until the day before the next one; the first also holds for all earlier
    days and the last for all later ones, which are null ends. Snapshots that
    change nothing about a key add no period to it. A key missing from a
    snapshot has no period while that one holds. Periods of a key never overlap.
    """
    dates = snapshots.select("snapshot_date").distinct()
    # Snapshots are few: they are dated by people or by a calendar.
    order = Window.orderBy("snapshot_date")
    spans = dates.select(
        "snapshot_date", F.row_number().over(order).alias("_n"), F.date_sub(F.lead("snapshot_date").over(order), 1).alias("_until")
    )
    own = Window.partitionBy(key).orderBy("_n")
    same = reduce(lambda a, b: a & b, (F.col(a).eqNullSafe(F.lag(a).over(own)) for a in attributes))
    goes_on = F.coalesce(same & (F.lag("_n").over(own) == F.col("_n") - 1), F.lit(False))
    rows = snapshots.join(F.broadcast(spans), "snapshot_date").withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    periods = rows.withColumn("_period", F.sum("_starts").over(own)).groupBy(key, *attributes, "_period").agg(
        F.min("_n").alias("_first"), F.min("snapshot_date").alias("_from"), F.max_by("_until", "_n").alias("valid_until")
    )
    return periods.select(key, *attributes, F.when(F.col("_first") > 1, F.col("_from")).alias("valid_from"), "valid_until")


def valid_on(date: Column) -> Column:
    """Whether a period covers ``date``; null ends are open."""
    return F.coalesce(F.col("valid_from") <= date, F.lit(True)) & F.coalesce(date <= F.col("valid_until"), F.lit(True))


def region_pnl_with_location_history(spark: SparkSession, source_dir: str, snapshots: DataFrame, target: str | None = None) -> DataFrame:
    """Weekly P&L per region, each sale and cost counted for the region that its location had that day.

    ``snapshots`` are dated states of the location dimension (location_key,
    region, snapshot_date). Their validity periods are written first. A move
    within a week splits that week.
    """
    path = target or new_run_folder(spark, "location_history")
    history = write_table(validity_periods(snapshots, "location_key", ["region"]), path)
    regions = maybe_broadcast(history.withColumnRenamed("location_key", "_key"), fits_broadcast(history, broadcast_max_rows(spark)))
    model = PnlModel.from_folder(spark, source_dir)

    def placed(rows: DataFrame, date: str) -> DataFrame:
        rows = rows.where(F.col(date).isNotNull()).drop("region")
        found = rows.join(regions, (F.col("location_key") == F.col("_key")) & valid_on(F.col(date)), "left")
        return found.withColumn("week_start_date", F.trunc(date, "week"))

    return pnl(placed(model.conformed(), "transaction_date"), placed(model.ledger_fact(), "posting_date"), ["region", "week_start_date"])
