"""Jobs that repair the dimension, conform the POS feeds and prove nothing was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import maybe_broadcast
from tillroll.functions.columns import sum_money, week_start
from tillroll.operators.conform import QU, TOAST, union_all
from tillroll.operators.dimension import add_source_key, code_bridge, code_lookup
from tillroll.operators.measures import sales_by
from tillroll.plans.common import one_row
from tillroll.plans.model import PnlModel
from tillroll.sources.extracts import read_table

DIMENSION_COLUMNS = ["location_key", "location_name", "brand", "region", "toast_loc_id", "qu_store_code"]


def add_source_key_column(spark: SparkSession, source_dir: str, name: str = "qu_store_code") -> DataFrame:
    """The raw dimension plus an all-null code column for a new POS system (idempotent)."""
    return add_source_key(read_table(spark, source_dir, "dim_locations"), name)


def conform_net_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One net-sales row per POS row and matching location, across both POS feeds."""
    return PnlModel.from_folder(spark, source_dir).conformed()


def sales_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed transactions and net sales per brand, ordered by brand (null last)."""
    model = PnlModel.from_folder(spark, source_dir)
    return sales_by(model.conformed(("brand",)), ["brand"]).orderBy(F.asc_nulls_last("brand"))


def sales_by_feed_and_brand(model: PnlModel) -> DataFrame:
    """Conformed transactions and net sales per feed and brand, for whatever feeds the model is configured with."""
    parts = [model.resolved(feed, ("brand",)).select(F.lit(feed.name).alias("feed"), "brand", "net_sales") for feed in model.feeds]
    return sales_by(union_all(parts), ["feed", "brand"])


def conformed_sales_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row conservation, orphan counts and an amount reconciliation computed without the join.

    Each feed is read against a ``code -> number of locations`` map for its row
    and orphan counts, and by itself for its net total, so that a fault in the
    join can't hide in both sides of the comparison; the conformed side is aggregated from the conformed sales
    themselves. The one-row results are stacked and folded, not cross-joined.
    """
    return conformed_sales_validation_of(PnlModel.from_folder(spark, source_dir))


def conformed_sales_validation_of(model: PnlModel) -> DataFrame:
    """The one-row validation report for a model (see :func:`conformed_sales_validation`)."""
    parts = []
    for feed in (TOAST, QU):
        counts = code_lookup(model.dimension, [feed.dim_code]).groupBy("_code").agg(F.count(F.lit(1)).alias("_m"))
        rows = model.normalized(feed).join(
            maybe_broadcast(counts, model.small_dimension), F.col("source_code") == F.col("_code"), "left"
        )
        parts.append(
            rows.agg(
                F.count(F.lit(1)).alias(f"{feed.name}_rows"),
                F.count(F.when(F.col("_m").isNull(), 1)).alias(f"{feed.name}_orphans"),
            )
        )
        parts.append(model.normalized(feed).agg(sum_money("net_sales").alias(f"{feed.name}_net")))
    parts.append(
        model.conformed().agg(
            F.count(F.lit(1)).alias("conformed_rows"), sum_money("net_sales").alias("conformed_net")
        )
    )
    row = one_row(parts)
    zero = F.lit(0).cast("decimal(38,2)")
    difference = (
        F.coalesce("toast_net", zero) + F.coalesce("qu_net", zero) - F.coalesce("conformed_net", zero)
    ).cast("decimal(38,2)")
    return row.select(
        "toast_rows",
        "qu_rows",
        "conformed_rows",
        "toast_orphans",
        "qu_orphans",
        "toast_net",
        "qu_net",
        "conformed_net",
        difference.alias("difference"),
        (F.col("conformed_rows") == F.col("toast_rows") + F.col("qu_rows")).alias("rows_balanced"),
        (difference == 0).alias("amounts_balanced"),
    )


def brand_revenue_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross-feed revenue by brand before and after the dimension repair.

    'before' joins against the dimension with an all-null store code column,
    so every row lands under a null brand: revenue no roll-up reaches.
    """
    model = PnlModel.from_folder(spark, source_dir)
    raw = model.extracts.dim_locations.withColumn("qu_store_code", F.lit(None).cast("string"))
    phases = {"before": raw, "after": model.dimension}
    out = None
    for phase, dim in phases.items():
        lookup = maybe_broadcast(code_lookup(dim, [QU.dim_code], ["brand"]), model.small_dimension)
        joined = model.normalized(QU).join(lookup, F.col("source_code") == F.col("_code"), "left")
        part = sales_by(joined, ["brand"]).select(F.lit(phase).alias("phase"), "brand", "transactions", "net_sales")
        out = part if out is None else out.unionByName(part)
    return out


def ledger_code_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every POS code in the repaired dimension with its location and how many locations share it."""
    return code_bridge(PnlModel.from_folder(spark, source_dir).dimension)


def daily_sales_by_source_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rows and net sales per feed and raw code, before location resolution."""
    model = PnlModel.from_folder(spark, source_dir)
    parts = [
        model.normalized(feed).select(F.lit(feed.name).alias("feed"), "source_code", "transaction_date", "net_sales")
        for feed in (TOAST, QU)
    ]
    return sales_by(parts[0].unionByName(parts[1]), ["feed", "source_code", "transaction_date"])


def week_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each net-feed transaction tagged with its Monday-to-Sunday week."""
    toast = read_table(spark, source_dir, "toast_transactions")
    return toast.select("transaction_id", "transaction_date", week_start("transaction_date").alias("week_start_date"))


def locations_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension rows per brand, closed sites included."""
    dim = read_table(spark, source_dir, "dim_locations")
    return dim.groupBy("brand").agg(F.count(F.lit(1)).alias("locations"))


def brand_dimension_slice(spark: SparkSession, source_dir: str, brand: str = "Lantern Noodle") -> DataFrame:
    """One brand's locations before and after the crosswalk repair, ordered by phase and key."""
    model = PnlModel.from_folder(spark, source_dir)
    cols = ["location_key", "location_name", "brand", "toast_loc_id", "qu_store_code"]
    before = model.extracts.dim_locations.withColumn("qu_store_code", F.lit(None).cast("string"))
    parts = [
        frame.where(F.col("brand") == F.lit(brand)).select(F.lit(phase).alias("phase"), *cols)
        for phase, frame in (("before", before), ("after", model.dimension))
    ]
    return parts[0].unionByName(parts[1]).orderBy(F.col("phase").desc(), "location_key")
