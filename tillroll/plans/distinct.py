"""Distinct check counts at any grain from sketches stored per location and week.

Distinct counts can't be added up: a check that was sent again in another week
would count twice. Sketches can be merged, so one pass over the sales serves
every later question, which then reads a few kilobytes per location and week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import new_run_folder
from tillroll.functions.columns import week_start
from tillroll.plans.model import PnlModel

#: Sketches have two to this power of buckets; estimates are then mostly within 3 percent.
LOG2_BUCKETS = 12


def store_check_sketches(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Write one sketch of the check ids per location and Monday week to the new folder ``target`` and return the table.

    Ids are unique within a POS feed only, so the feed is part of what is
    counted. Sales without a date belong to no week and are left out. Files
    hold ranges of weeks, so that a filter on ``week_start_date`` skips the others.
    """
    rows = PnlModel.from_folder(spark, source_dir).conformed(
        ("brand", "region"), extra=lambda feed: {"check_id": F.concat(F.lit(f"{feed.name}:"), F.col(feed.id_column))}
    )
    sketches = (
        rows.where(F.col("transaction_date").isNotNull())
        .groupBy("brand", "region", "location_key", week_start("transaction_date").alias("week_start_date"))
        .agg(F.count("*").alias("exact_rows"), F.hll_sketch_agg("check_id", LOG2_BUCKETS).alias("checks"))
    )
    sketches.repartitionByRange("week_start_date", "location_key").write.parquet(target)
    return spark.read.schema(sketches.schema).parquet(target)


def distinct_checks(sketches: DataFrame, *by: str | Column) -> DataFrame:
    """Rows and approximate distinct checks of the stored ``sketches`` per group of ``by``; filter them first for a part."""
    return sketches.groupBy(*by).agg(
        F.sum("exact_rows").alias("exact_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("checks")).cast("double").alias("approx_distinct_ids"),
    )


def approx_distinct_checks_by_brand_quarter(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Approximate distinct checks per brand and calendar quarter, merged from stored weeks.

    A week counts for the quarter that its Monday falls in.
    """
    sketches = store_check_sketches(spark, source_dir, target or new_run_folder(spark, "check_sketches"))
    quarter = F.trunc("week_start_date", "quarter").alias("quarter_start_date")
    return distinct_checks(sketches, "brand", quarter)
