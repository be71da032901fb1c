"""Jobs that write the reporting model's tables, export extracts and load raw data.

Stored facts are Parquet folders partitioned by ``week_start_date``, so any
report filtered to a date range reads only the weeks it needs. Each job
replaces its target, so a rerun never duplicates rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import maybe_broadcast, new_run_folder
from tillroll.functions.columns import fold_code, sum_money
from tillroll.operators.calendar import date_dimension
from tillroll.operators.conform import union_all
from tillroll.operators.dimension import code_lookup, crosswalk_conflicts
from tillroll.operators.keys import accrue_costs, assign_location_keys
from tillroll.operators.measures import pnl
from tillroll.plans.common import as_date
from tillroll.plans.conformance import DIMENSION_COLUMNS, conformed_sales_validation_of
from tillroll.plans.model import PnlModel
from tillroll.sources.extracts import Extracts, load_tables, read_extract, read_table, require_columns, reset_tables, write_extract
from tillroll.sources.schemas import CONFORMED_SALES, EXTRACTS

SALES_FACT_COLUMNS = ["location_key", "transaction_date", "week_start_date", "net_sales", "location_name", "brand", "region"]
LEDGER_FACT_COLUMNS = [
    "location_key", "posting_date", "week_start_date", "account_code", "amount", "cogs_amount", "labor_amount",
    "brand", "region",
]
WEEKLY_PNL_COLUMNS = ["brand", "location_key", "week_start_date", "net_sales", "cogs", "labor", "prime_cost_pct"]


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Replace the whole Parquet table at ``path`` with ``df`` and read it back.

    The schema is that of ``df``, so a table without rows reads back too. Rows
    are brought together by partition before the write, large partitions in
    several tasks, so that a task writes a file for few of them.
    """
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _target(spark: SparkSession, target: str | None, job: str) -> str:
    return target.rstrip("/") if target else new_run_folder(spark, job)


def build_sales_fact(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the sales fact (conformed sales with location attributes and week) and read it back."""
    path = _target(spark, target, "fct_sales")
    return write_table(PnlModel.from_folder(spark, source_dir).sales_fact(), path, "week_start_date").select(SALES_FACT_COLUMNS)


def recover_orphan_sales(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write conformed sales with recovered orphan rows, and report per feed what was recovered and what stays lost.

    An orphan row is recovered when its code differs only in letter case or
    outer spaces from the codes of exactly one location. Rows still lost are
    reported under a null location.
    """
    model = PnlModel.from_folder(spark, source_dir)
    sales, reports = [model.conformed()], []
    for feed in model.feeds:
        owners = (
            code_lookup(model.dimension, [feed.dim_code]).groupBy(fold_code("_code").alias("_fold"))
            .agg(F.min("location_key").alias("location_key"), F.max("location_key").alias("_last"))
            .where((F.col("location_key") == F.col("_last")) & (F.col("_fold") != "")).drop("_last")
        )
        owners = maybe_broadcast(owners, model.small_dimension)
        orphans = model.orphans(feed)
        match = fold_code("source_code") == F.col("_fold")
        sales.append(orphans.join(owners, match).select("location_key", "transaction_date", "net_sales"))
        # One row per code before the join, so that no code is hot in it.
        codes = orphans.groupBy("source_code").agg(F.count(F.lit(1)).alias("n"), sum_money("net_sales").alias("net"))
        reports.append(codes.join(owners, match, "left").select(F.lit(feed.name).alias("feed"), "location_key", "n", "net"))
    write_table(union_all(sales), _target(spark, target, "recovered_sales"))
    return union_all(reports).groupBy("feed", "location_key").agg(
        F.sum("n").alias("orphan_rows"), sum_money("net").alias("net_sales")
    )


def build_ledger_fact(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the ledger fact (resolved postings, costs positive and split) and read it back."""
    path = _target(spark, target, "fct_gl")
    return write_table(PnlModel.from_folder(spark, source_dir).ledger_fact(), path, "week_start_date").select(LEDGER_FACT_COLUMNS)


def build_date_dimension(
    spark: SparkSession, source_dir: str, start: str | dt.date | None = None, end: str | dt.date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the gap-free calendar over the reporting span and read it back."""
    model = PnlModel.from_folder(spark, source_dir)
    path = _target(spark, target, "dim_date")
    return write_table(model.calendar(as_date(start), as_date(end)), path).select(["date", "week_start_date"])


def export_conformed_sales(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Export conformed sales as a CSV folder with a header, then read the folder back."""
    path = _target(spark, target, "conformed_sales_csv")
    conformed = PnlModel.from_folder(spark, source_dir).conformed()
    write_extract(conformed, path, CONFORMED_SALES.fieldNames())
    return read_extract(spark, path, CONFORMED_SALES)


def repair_location_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the location dimension with store codes backfilled from the crosswalk, and read it back.

    A crosswalk that gives one location two codes fails the write, whatever the reader asks for.
    """
    dimension = PnlModel.from_folder(spark, source_dir).dimension.select(*DIMENSION_COLUMNS)
    return write_table(dimension, _target(spark, target, "repaired_dimension"))


def load_extracts(
    spark: SparkSession, source_dir: str, target: str | None = None, namespace: str = "tillroll_raw"
) -> DataFrame:
    """Load the five raw extracts into typed tables; report rows loaded per table.

    The typed tables are dropped and recreated before the load, and rows are
    appended by column name, so loading again replaces rather than doubles. An
    extract that lacks a declared column fails the job before any table goes.
    """
    location = target.rstrip("/") if target else f"{new_run_folder(spark, 'raw')}"
    for name in EXTRACTS:
        require_columns(spark, source_dir, name)
    reset_tables(spark, namespace, EXTRACTS, location)
    frames = Extracts.read(spark, source_dir).as_dict()
    return load_tables(spark, frames, namespace)


def assign_location_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive surrogate keys and per-brand POS codes for the dimension's locations."""
    return assign_location_keys(read_table(spark, source_dir, "dim_locations"))


def accrue_costs_from_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stand-in ledger postings accrued from daily conformed sales at fixed per-location rates."""
    model = PnlModel.from_folder(spark, source_dir)
    daily = (
        model.conformed()
        .where(F.col("transaction_date").isNotNull())
        .groupBy("location_key", F.col("transaction_date").alias("date"))
        .agg(F.sum("net_sales").alias("net_sales"))
        .where(F.col("net_sales").isNotNull())
    )
    return accrue_costs(daily)


def refresh_pnl_model(spark: SparkSession, source_dir: str, target: str | None = None, facts_by: str = "week_start_date") -> DataFrame:
    """End-to-end refresh from the raw extracts in a folder to the reporting model; see :func:`refresh_model`."""
    return refresh_model(spark, Extracts.read(spark, source_dir), _target(spark, target, "pnl_model"), facts_by)


def refuse_conflicts(crosswalk: DataFrame) -> None:
    """Fail if the crosswalk gives a location more than one code."""
    conflicts = crosswalk_conflicts(crosswalk).limit(1).collect()
    if conflicts:
        raise ValueError(f"crosswalk maps location_key {conflicts[0]['location_key']} to more than one code")


def calendar_of(spark: SparkSession, sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Every day between the first and last date of the facts."""
    dates = sales.select(F.col("transaction_date").alias("d")).unionByName(costs.select(F.col("posting_date").alias("d")))
    low, high = dates.agg(F.min("d"), F.max("d")).first()
    return spark.createDataFrame([], "date date, week_start_date date") if low is None else date_dimension(spark, low, high)


def weekly_pnl_of_facts(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """The stored weekly P&L from the stored facts."""
    dated = (sales.where(F.col("transaction_date").isNotNull()), costs.where(F.col("posting_date").isNotNull()))
    return pnl(*dated, ["brand", "location_key", "week_start_date"]).select(*WEEKLY_PNL_COLUMNS)


def refresh_model(spark: SparkSession, extracts: Extracts, root: str, facts_by: str = "week_start_date") -> DataFrame:
    """Write every table of the reporting model under ``root``; report their rows.

    ``facts_by`` is the column whose values are the facts' folders: the week,
    for reports that read few weeks, or ``location_key``, for a model in which
    the mapping of single locations is to be corrected.

    Steps: read the extracts with declared schemas; refuse a conflicting
    crosswalk before any table is touched; write the repaired dimension;
    conform both POS feeds against the stored dimension and write the
    validation report; write the sales and ledger facts; write the calendar
    over the stored facts' span; write the weekly P&L from the stored facts.

    Every later step reads the tables written before it, so lineage is cut at
    each table and a lost executor only recomputes from the last write. Each
    table is replaced whole, so a rerun, also after a stop part-way, leaves
    the same tables with nothing missing or repeated.
    """
    refuse_conflicts(extracts.qu_location_crosswalk)
    dimension = write_table(PnlModel(spark, extracts).dimension.select(*DIMENSION_COLUMNS), f"{root}/repaired_dimension")
    model = PnlModel(spark, extracts, dimension=dimension)

    validation = write_table(conformed_sales_validation_of(model), f"{root}/validation")
    sales = write_table(model.sales_fact(), f"{root}/fct_sales", facts_by).select(SALES_FACT_COLUMNS)
    costs = write_table(model.ledger_fact(), f"{root}/fct_gl", facts_by).select(LEDGER_FACT_COLUMNS)

    calendar = write_table(calendar_of(spark, sales, costs), f"{root}/dim_date")
    weekly = write_table(weekly_pnl_of_facts(sales, costs), f"{root}/weekly_pnl")

    # The tables as they were read back: opening the facts again would list all their folders again.
    tables = {
        "repaired_dimension": dimension, "validation": validation, "fct_sales": sales, "fct_gl": costs, "dim_date": calendar,
        "weekly_pnl": weekly,
    }
    counts = [
        table.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").cast("bigint").alias("row_count"))
        for name, table in tables.items()
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


__all__ = [
    "accrue_costs_from_sales",
    "assign_location_keys_job",
    "build_date_dimension",
    "build_ledger_fact",
    "build_sales_fact",
    "export_conformed_sales",
    "load_extracts",
    "recover_orphan_sales",
    "refresh_pnl_model",
]
