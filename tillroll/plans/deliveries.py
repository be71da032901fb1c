"""Sales by the delivery they came in: stored sales kept current, earlier versions, re-sent checks; and CSV deliveries."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.config import new_run_folder
from tillroll.functions.columns import blank_add, sum_money, sum_money_over, week_start
from tillroll.operators.conform import POS_FEEDS
from tillroll.operators.quality import control_figures
from tillroll.plans.common import as_date
from tillroll.plans.model import PnlModel
from tillroll.sources.extracts import Extracts, read_csv_extract, read_deliveries, replace_table
from tillroll.sources.schemas import EXTRACTS, SUM_MONEY

STORED_SALES = "location_key bigint, transaction_date date, net_sales decimal(13,2), received_date date"
STORED_VERSIONS = "location_key bigint, week_start_date date, rows_added bigint, net_added decimal(38,2), received_date date"


def store_deliveries(sales: DataFrame, path: str) -> None:
    """Store conformed ``sales`` by the day they were received.

    A day's rows replace those stored for the same day, so storing a delivery
    again changes nothing, and rows of other days are not touched or read.
    """
    (
        sales.hint("rebalance", "received_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("received_date").parquet(path)
    )


def delivered_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed sales of both feeds' deliveries, each row with its received_date."""
    rows = {feed.name: read_deliveries(spark, source_dir, feed.name) for feed in POS_FEEDS}
    model = PnlModel(spark, Extracts.read(spark, source_dir), feed_rows=rows)
    return model.conformed(extra=lambda feed: {"received_date": F.col("received_date")})


def restated_weeks(stored: DataFrame, cutoff: dt.date) -> DataFrame:
    """Weeks that deliveries received from ``cutoff`` on add sales to, with their net sales before and after.

    The new deliveries are read first. Of the earlier ones only rows within the
    dates that they touch are read, and only those of touched weeks are summed.
    """
    received, date = F.col("received_date"), F.col("transaction_date")
    by = ["location_key", "week_start_date"]
    weekly = lambda rows: rows.where(date.isNotNull()).groupBy("location_key", week_start(date).alias("week_start_date"))
    new = weekly(stored.where(received >= F.lit(cutoff))).agg(F.count("*").alias("rows_added"), sum_money("net_sales").alias("added"))
    first, last = new.agg(F.min("week_start_date"), F.max("week_start_date")).first()
    if first is None:
        reached = F.lit(False)
    else:
        reached = date.between(F.lit(first), F.lit(last + dt.timedelta(days=6)))
    old = weekly(stored.where((received < F.lit(cutoff)) & reached)).agg(sum_money("net_sales").alias("net_sales_before"))
    return new.join(old, by, "left").select(
        *by, "rows_added", "net_sales_before", blank_add("net_sales_before", "added").cast(SUM_MONEY).alias("net_sales_after")
    )


def apply_new_deliveries(
    spark: SparkSession, source_dir: str, cutoff: str | dt.date = "2025-12-01", target: str | None = None
) -> DataFrame:
    """Add the deliveries received from ``cutoff`` on to the stored sales; report how they restate each week.

    Sales received before are stored first, so that a new target starts complete.
    """
    path = target or new_run_folder(spark, "sales_by_delivery")
    sales = delivered_sales(spark, source_dir)
    new = F.col("received_date") >= F.lit(as_date(cutoff))
    for part in (sales.where(~new), sales.where(new)):
        store_deliveries(part, path)
    return restated_weeks(spark.read.schema(STORED_SALES).parquet(path), as_date(cutoff))


def store_versions(sales: DataFrame, path: str) -> None:
    """Store one row for each version of a location's week: what the delivery of that day added to it.

    A delivery only writes its own day, so versions known before never change,
    and a delivery stored again replaces itself.
    """
    versions = (
        sales.where("transaction_date is not null")
        .groupBy("location_key", week_start("transaction_date").alias("week_start_date"), "received_date")
        .agg(F.count("*").alias("rows_added"), sum_money("net_sales").alias("net_added"))
    )
    (
        versions.hint("rebalance", "received_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("received_date").parquet(path)
    )


def read_versions(stored: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Every version of each location's weekly sales, or those valid on ``day``.

    A version sums up all that was received until its first day, ``known_from``,
    and holds until the day before the next one.
    """
    week = Window.partitionBy("location_key", "week_start_date").orderBy("received_date")
    so_far = week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = stored.select(
        "location_key", "week_start_date", F.col("received_date").alias("known_from"),
        F.date_sub(F.lead("received_date").over(week), 1).alias("known_until"),
        F.sum("rows_added").over(so_far).alias("transactions"), sum_money_over("net_added", so_far).alias("net_sales"),
    )
    if day is None:
        return versions
    return versions.where((F.col("known_from") <= F.lit(day)) & (F.col("known_until").isNull() | (F.col("known_until") >= F.lit(day))))


def weekly_sales_versions(
    spark: SparkSession, source_dir: str, day: str | dt.date | None = None, target: str | None = None
) -> DataFrame:
    """Store the versions that deliveries made of each location's weekly sales; return them, or those valid on ``day``."""
    path = target or new_run_folder(spark, "sales_versions")
    store_versions(delivered_sales(spark, source_dir), path)
    return read_versions(spark.read.schema(STORED_VERSIONS).parquet(path), as_date(day))


def mark_latest(rows: DataFrame, id_column: str) -> DataFrame:
    """``rows`` without repeats, with their number as ``copies`` and whether they are the latest of their check.

    A check is all rows with one id; the latest are those received last, which
    may be several that differ. Repeats are folded before rows move, and the
    latest are found by id and day together, so a placeholder id spreads over its days.
    """
    once = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    last = rows.groupBy(F.col(id_column).alias("_id")).agg(F.max("received_date").alias("_last"))
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("received_date") == F.col("_last"))
    return once.join(last, same, "left").withColumn("latest", F.col("_last").isNotNull()).drop("_id", "_last")


def sales_without_resent_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly sales with every delivered check counted once, and what re-sent rows would add.

    The latest delivery of a check wins before its store is looked up, so a
    check that moved to another store leaves the first one.
    """
    rows = {feed.name: mark_latest(read_deliveries(spark, source_dir, feed.name), feed.id_column) for feed in POS_FEEDS}
    model = PnlModel(spark, Extracts.read(spark, source_dir), feed_rows=rows)
    sales = model.conformed(extra=lambda feed: {"copies": F.col("copies"), "latest": F.col("latest")})
    counted = sum_money(F.when(F.col("latest"), F.col("net_sales")))
    everything = F.coalesce(F.sum(F.col("net_sales") * F.col("copies")), F.lit(0))
    return (
        sales.where("transaction_date is not null")
        .groupBy("location_key", week_start("transaction_date").alias("week_start_date"))
        .agg(
            F.count_if("latest").alias("transactions"), counted.alias("net_sales"),
            (F.sum("copies") - F.count_if("latest")).alias("resent_rows"),
            (everything - F.coalesce(counted, F.lit(0))).cast(SUM_MONEY).alias("overstatement"),
        )
    )


def load_csv_delivery(
    spark: SparkSession, folder: str, target: str | None = None, namespace: str = "tillroll_csv"
) -> DataFrame:
    """Load the extracts in ``folder`` (<name>.csv, a file or a folder of files) into typed tables; report control figures.

    All five are read, checked and written beside the tables in use, which are
    replaced only then: a delivery with a fault changes nothing.
    """
    root = f"{target.rstrip('/')}/{uuid.uuid4().hex}" if target else new_run_folder(spark, "csv_delivery")
    for name, schema in EXTRACTS.items():
        read_csv_extract(spark, f"{folder.rstrip('/')}/{name}.csv", schema).write.parquet(f"{root}/{name}")
    for name, schema in EXTRACTS.items():
        replace_table(spark, f"{namespace}.{name}", f"{root}/{name}", schema)
    return control_figures({name: spark.table(f"{namespace}.{name}") for name in EXTRACTS})
