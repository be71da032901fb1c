"""Structured Streaming versions of the conform, weekly and orphan jobs.

POS and ledger files land in per-extract folders (or match a glob); each job
reads them as file streams with the declared schemas, resolves codes against
the repaired location dimension (a static, broadcast lookup), and writes with
exactly-once bookkeeping: the Parquet file sink's commit log for appends, and a
folder per micro-batch (:mod:`tillroll.streaming.merge`) for keyed tables. Checkpoints and tables live under a state folder on shared storage,
so a stopped job restarts where it left off.

Jobs run with ``availableNow``: they consume everything that has landed, in
as many micro-batches as ``max_files_per_trigger`` asks for, then stop. Run
them on a schedule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.config import new_run_folder
from tillroll.functions.columns import sum_money, week_start
from tillroll.operators.conform import POS_FEEDS, Feed, normalize_feed, resolve_location, union_all
from tillroll.operators.dimension import CODE_COLUMNS
from tillroll.operators.ledger import classify_accounts
from tillroll.operators.measures import prime_cost_pct
from tillroll.plans.conformance import DIMENSION_COLUMNS
from tillroll.plans.model import PnlModel
from tillroll.sources.extracts import Extracts, delivery_schema, landing_pattern
from tillroll.sources.schemas import EXTRACTS, NET_MONEY
from tillroll.streaming.merge import KeyedTable, merge_batches


@dataclass(frozen=True)
class StreamRun:
    """Where one streaming job reads and keeps its state."""

    landing_dir: str
    state_dir: str
    max_files_per_trigger: int | None = None

    def source(self, spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
        reader = spark.readStream.schema(schema or EXTRACTS[table])
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(landing_pattern(self.landing_dir, table))

    def checkpoint(self, name: str) -> str:
        return f"{self.state_dir}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.state_dir}/tables/{name}"

    def run(self, writer) -> StreamingQuery:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query


def _run(spark: SparkSession, landing_dir: str | None, source_dir: str, state_dir: str | None,
         max_files_per_trigger: int | None, job: str) -> StreamRun:
    return StreamRun(
        landing_dir=landing_dir or source_dir,
        state_dir=(state_dir or new_run_folder(spark, job)).rstrip("/"),
        max_files_per_trigger=max_files_per_trigger,
    )


def _stored_model(spark: SparkSession, source_dir: str, run: StreamRun) -> PnlModel:
    """The model with its repaired dimension written once under the job's state folder.

    The dimension is the static side of every stream-static join, and Spark
    evaluates a static side again in each micro-batch. Reading a stored copy
    keeps the crosswalk repair out of the per-batch work.
    """
    extracts = Extracts.read(spark, source_dir)
    path = run.table("dimension")
    PnlModel(spark, extracts).dimension.select(*DIMENSION_COLUMNS).write.mode("overwrite").parquet(path)
    return PnlModel(spark, extracts, dimension=spark.read.parquet(path))


def _resolved_stream(model: PnlModel, run: StreamRun, feed: Feed, attributes: Sequence[str] = ()) -> DataFrame:
    """One POS stream joined to the (static) dimension lookup by its code."""
    rows = normalize_feed(run.source(model.spark, feed.table), feed)
    lookup = model.lookup([feed.dim_code], attributes)
    return rows.join(lookup, F.col("source_code") == F.col("_code"), "inner").select(
        "location_key", "transaction_date", "net_sales", *attributes
    )


def _conformed_stream(model: PnlModel, run: StreamRun, attributes: Sequence[str] = ()) -> DataFrame:
    parts = [_resolved_stream(model, run, feed, attributes) for feed in POS_FEEDS]
    return parts[0].unionByName(parts[1])


def _ledger_stream(model: PnlModel, run: StreamRun) -> DataFrame:
    gl = run.source(model.spark, "r365_gl_entries")
    lookup = model.lookup(CODE_COLUMNS)
    joined = gl.join(lookup, gl["location_code"] == lookup["_code"], "inner")
    return classify_accounts(joined).select(
        "location_key", "posting_date", "account_code", "amount", "cogs_amount", "labor_amount"
    )


# -- jobs ------------------------------------------------------------------------------


def streaming_conformed_sales(spark: SparkSession, source_dir: str, landing_dir: str | None = None,
                              state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Conform both POS streams continuously, appending resolved rows to a Parquet sink.

    The file sink commits each micro-batch's files in its metadata log, so a
    restart from the checkpoint neither loses nor repeats rows. Late rows
    are ordinary appends: nothing is dropped.
    """
    run = _run(spark, landing_dir, source_dir, state_dir, max_files_per_trigger, "streaming_conformed_sales")
    model = _stored_model(spark, source_dir, run)
    sink = run.table("conformed_sales")
    writer = (
        _conformed_stream(model, run)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", run.checkpoint("conformed_sales"))
        .outputMode("append")
    )
    run.run(writer)
    return spark.read.parquet(sink).select("location_key", "transaction_date", "net_sales")


def weekly_sales_table(path: str) -> KeyedTable:
    schema = "location_key bigint, week_start_date date, transactions bigint, net_sales decimal(38,2)"
    return KeyedTable(path, schema, ("location_key", "week_start_date"), ("transactions", "net_sales"))


def streaming_weekly_sales_upsert(spark: SparkSession, source_dir: str, landing_dir: str | None = None,
                                  state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a stored location-week sales table current by merging each POS micro-batch into it."""
    run = _run(spark, landing_dir, source_dir, state_dir, max_files_per_trigger, "streaming_weekly_sales")
    model = _stored_model(spark, source_dir, run)
    table = weekly_sales_table(run.table("weekly_sales"))

    def totals(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("transaction_date").isNotNull())
            .groupBy("location_key", week_start("transaction_date").alias("week_start_date"))
            .agg(F.count(F.lit(1)).alias("transactions"), sum_money("net_sales").alias("net_sales"))
        )

    writer = (
        _conformed_stream(model, run)
        .writeStream.foreachBatch(merge_batches(table, totals))
        .option("checkpointLocation", run.checkpoint("weekly_sales"))
    )
    run.run(writer)
    return table.current(spark)


def weekly_costs_table(path: str) -> KeyedTable:
    schema = "location_key bigint, week_start_date date, postings bigint, cogs decimal(38,2), labor decimal(38,2)"
    return KeyedTable(path, schema, ("location_key", "week_start_date"), ("postings", "cogs", "labor"))


def streaming_ledger_costs_by_week(spark: SparkSession, source_dir: str, landing_dir: str | None = None,
                                   state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep weekly COGS and labor per location current by merging each ledger micro-batch."""
    run = _run(spark, landing_dir, source_dir, state_dir, max_files_per_trigger, "streaming_ledger_costs")
    model = _stored_model(spark, source_dir, run)
    table = weekly_costs_table(run.table("weekly_costs"))

    def totals(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("posting_date").isNotNull())
            .groupBy("location_key", week_start("posting_date").alias("week_start_date"))
            .agg(
                F.count(F.lit(1)).alias("postings"),
                sum_money("cogs_amount").alias("cogs"),
                sum_money("labor_amount").alias("labor"),
            )
        )

    writer = (
        _ledger_stream(model, run)
        .writeStream.foreachBatch(merge_batches(table, totals))
        .option("checkpointLocation", run.checkpoint("weekly_costs"))
    )
    run.run(writer)
    return table.current(spark)


def weekly_pnl_table(path: str) -> KeyedTable:
    return KeyedTable(
        path,
        "location_key bigint, week_start_date date, net_sales decimal(38,2), cogs decimal(38,2), labor decimal(38,2), "
        "prime_cost_pct double",
        ("location_key", "week_start_date"),
        ("net_sales", "cogs", "labor"),
        derived=(("prime_cost_pct", prime_cost_pct),),
    )


def streaming_weekly_pnl(spark: SparkSession, source_dir: str, landing_dir: str | None = None,
                         state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the weekly P&L current from both POS streams and the ledger stream.

    The three streams are stacked into one (sales rows carry net sales, ledger
    rows carry costs) and each micro-batch's sums are merged into the stored
    table; prime cost % is recomputed from the merged sums on every write. The
    brand is looked up on reading, so a location that changes brand keeps one row a week.
    """
    run = _run(spark, landing_dir, source_dir, state_dir, max_files_per_trigger, "streaming_weekly_pnl")
    model = _stored_model(spark, source_dir, run)
    table = weekly_pnl_table(run.table("weekly_pnl"))
    sales = _conformed_stream(model, run).select(
        "location_key", F.col("transaction_date").alias("date"), "net_sales",
        F.lit(None).cast("decimal(12,2)").alias("cogs_amount"), F.lit(None).cast("decimal(12,2)").alias("labor_amount"),
    )
    costs = _ledger_stream(model, run).select(
        "location_key", F.col("posting_date").alias("date"), F.lit(None).cast(NET_MONEY).alias("net_sales"),
        "cogs_amount", "labor_amount",
    )

    def totals(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("date").isNotNull())
            .groupBy("location_key", week_start("date").alias("week_start_date"))
            .agg(
                sum_money("net_sales").alias("net_sales"),
                sum_money("cogs_amount").alias("cogs"),
                sum_money("labor_amount").alias("labor"),
            )
        )

    writer = (
        sales.unionByName(costs)
        .writeStream.foreachBatch(merge_batches(table, totals))
        .option("checkpointLocation", run.checkpoint("weekly_pnl"))
    )
    run.run(writer)
    brands = model.dimension.groupBy("location_key").agg(F.min("brand").alias("brand"))
    return table.current(spark).join(brands, "location_key", "left").select(
        "brand", "location_key", "week_start_date", "net_sales", "cogs", "labor", "prime_cost_pct"
    )


def orphan_totals_table(path: str) -> KeyedTable:
    schema = "feed string, source_code string, orphan_rows bigint, orphan_net_sales decimal(38,2)"
    return KeyedTable(path, schema, ("feed", "source_code"), ("orphan_rows", "orphan_net_sales"))


def streaming_orphan_monitor(spark: SparkSession, source_dir: str, landing_dir: str | None = None,
                             state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantine POS rows that resolve to no location and keep orphan totals per feed and code.

    Each feed runs as its own stream (the quarantine keeps each feed's rows
    unchanged, in its own schema). A micro-batch writes its orphan rows to
    the quarantine partition named by its batch id, replacing any earlier
    attempt of the same batch, then merges its totals into the totals table.
    """
    run = _run(spark, landing_dir, source_dir, state_dir, max_files_per_trigger, "streaming_orphan_monitor")
    model = _stored_model(spark, source_dir, run)
    table = orphan_totals_table(run.table("orphan_totals"))
    for feed in POS_FEEDS:
        raw = run.source(spark, feed.table)
        codes = model.lookup([feed.dim_code]).select("_code").distinct()
        orphans = raw.join(codes, raw[feed.code_column] == codes["_code"], "left_anti")
        quarantine = run.table(f"quarantine/{feed.table}")

        def handle(batch: DataFrame, batch_id: int, feed: Feed = feed, quarantine: str = quarantine) -> None:
            batch = batch.persist()
            try:
                (
                    batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(quarantine)
                )
                rows = normalize_feed(batch, feed)
                totals = rows.groupBy(F.lit(feed.name).alias("feed"), "source_code").agg(
                    F.count(F.lit(1)).alias("orphan_rows"), sum_money("net_sales").alias("orphan_net_sales")
                )
                table.merge(totals, batch_id, feed.name)
            finally:
                batch.unpersist()

        writer = orphans.writeStream.foreachBatch(handle).option("checkpointLocation", run.checkpoint(f"orphans_{feed.name}"))
        run.run(writer)
    return table.current(spark)


def quarantined_rows(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """The quarantined rows of one feed, unchanged, without the batch bookkeeping."""
    return spark.read.schema(EXTRACTS[table]).parquet(f"{state_dir.rstrip('/')}/tables/quarantine/{table}").select(
        *EXTRACTS[table].fieldNames()
    )


def delivered_weeks_table(path: str) -> KeyedTable:
    schema = (
        "location_key bigint, week_start_date date, received_date date, transactions bigint, net_sales decimal(38,2), latest_date date"
    )
    return KeyedTable(path, schema, ("location_key", "week_start_date", "received_date", "latest_date"), ("transactions", "net_sales"))


def closed_weeks(delivered: DataFrame, lateness_days: int) -> DataFrame:
    """Weeks that have closed, with the sales that came in time.

    ``delivered`` has totals per location, week and delivery (``received_date``)
    with the ``latest_date`` among them. A week closes with the delivery that
    brings the latest business date so far to ``lateness_days`` after its end;
    what later deliveries bring for it is dropped. Deliveries count in the
    order of their dates, however the stream's batches cut them.
    """
    by_day = delivered.groupBy("received_date").agg(F.max("latest_date").alias("latest"))
    # One row per delivery; a range of rows is the calendar's length at most.
    order = Window.orderBy("received_date")
    seen = by_day.select(
        "received_date", F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("seen_before"),
        F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("seen"),
    )
    closes = F.date_add("week_start_date", 7 + lateness_days)
    in_time = F.coalesce(F.col("seen_before") < closes, F.lit(True))
    return (
        delivered.join(seen, "received_date").where((F.col("seen") >= closes) & in_time)
        .groupBy("location_key", "week_start_date")
        .agg(F.sum("transactions").alias("transactions"), sum_money("net_sales").alias("net_sales"))
    )


def streaming_weekly_sales_with_watermark(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None, state_dir: str | None = None,
    max_files_per_trigger: int | None = None, lateness_days: int = 7,
) -> DataFrame:
    """Weekly location sales from POS rows as they are delivered, closing each week after a lateness allowance.

    Both delivery tables are read as streams. Each micro-batch is reduced to
    totals per location, week and delivery, which are stored; closed weeks are
    read off these, and weeks still open are left out. Rows without a location
    or a business date neither count nor close a week.
    """
    run = _run(spark, landing_dir, source_dir, state_dir, max_files_per_trigger, "streaming_weekly_watermark")
    model = _stored_model(spark, source_dir, run)
    table = delivered_weeks_table(run.table("weekly_sales_by_delivery"))

    def totals(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("transaction_date").isNotNull())
            .groupBy("location_key", week_start("transaction_date").alias("week_start_date"), "received_date")
            .agg(F.count(F.lit(1)).alias("transactions"), sum_money("net_sales").alias("net_sales"), F.max("transaction_date").alias("latest_date"))
        )

    received = {"received_date": F.col("received_date")}
    streams = []
    for feed in POS_FEEDS:
        rows = normalize_feed(run.source(spark, f"{feed.name}_deliveries", delivery_schema(feed.name)), feed, received)
        streams.append(resolve_location(rows, model.lookup([feed.dim_code])))
    writer = (
        union_all(streams).writeStream.foreachBatch(merge_batches(table, totals))
        .option("checkpointLocation", run.checkpoint("weekly_sales_by_delivery"))
    )
    run.run(writer)
    return closed_weeks(table.current(spark), lateness_days)
