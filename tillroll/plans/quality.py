"""Data-quality reports on the extracts and the location mapping.

They find what makes the conformed model wrong or incomplete: codes that
resolve to no location, codes that fan out to several, dirty crosswalk rows,
null money, repeated ids and label variants. Each reports only; nothing is
removed from any other output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import maybe_broadcast
from tillroll.functions.columns import account_family, fold_code, ratio, sum_money
from tillroll.operators.conform import POS_FEEDS, QU, TOAST
from tillroll.operators.dimension import CODE_COLUMNS, code_lookup
from tillroll.operators.quality import constraint_violations as _constraint_violations
from tillroll.operators.quality import duplicate_ids
from tillroll.plans.model import PnlModel
from tillroll.sources.extracts import read_table
from tillroll.sources.schemas import DIMENSION_WIDTHS


def mapping_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per brand and POS code column: locations, how many carry a code, how many still miss one."""
    dim = PnlModel.from_folder(spark, source_dir).dimension
    pairs = dim.select("brand", *CODE_COLUMNS).unpivot("brand", list(CODE_COLUMNS), "code_column", "code")
    return (
        pairs.groupBy("brand", "code_column")
        .agg(F.count(F.lit(1)).alias("locations"), F.count("code").alias("mapped"))
        .withColumn("still_missing", F.col("locations") - F.col("mapped"))
    )


def _gl_codes(model: PnlModel) -> DataFrame:
    return model.extracts.r365_gl_entries.select(F.col("location_code").alias("source_code"))


def orphan_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct source codes per feed that resolve to no location, null included."""
    model = PnlModel.from_folder(spark, source_dir)
    parts = [model.orphans(f).select(F.lit(f.name).alias("feed"), "source_code") for f in POS_FEEDS]
    parts.append(model.ledger_orphans().select(F.lit("gl").alias("feed"), F.col("location_code").alias("source_code")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repaired dimension checked against its key and declared column widths."""
    dim = PnlModel.from_folder(spark, source_dir).dimension
    return _constraint_violations(dim, "location_key", DIMENSION_WIDTHS, not_null=["brand"])


def duplicate_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids on more than one row per feed, telling re-sent copies from reused ids."""
    feeds = {
        "toast": ("toast_transactions", "transaction_id"),
        "qu": ("qu_transactions", "order_id"),
        "gl": ("r365_gl_entries", "entry_id"),
    }
    out = None
    for feed, (table, id_column) in feeds.items():
        part = duplicate_ids(read_table(spark, source_dir, table), id_column).select(F.lit(feed).alias("feed"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def null_amount_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and raw code with a null money value: all rows and the null ones."""
    model = PnlModel.from_folder(spark, source_dir)
    parts = [
        model.normalized(f).select(F.lit(f.name).alias("feed"), "source_code", F.col("net_sales").alias("amount"))
        for f in POS_FEEDS
    ]
    gl = model.extracts.r365_gl_entries
    parts.append(gl.select(F.lit("gl").alias("feed"), F.col("location_code").alias("source_code"), "amount"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select("feed", "source_code", F.col("amount").cast("decimal(13,2)").alias("amount")))
    return (
        out.groupBy("feed", "source_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("amount").isNull(), 1)).alias("null_rows"))
        .where(F.col("null_rows") > 0)
    )


def duplicate_dimension_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """POS codes held by two or more locations, with the feed rows they multiply."""
    model = PnlModel.from_folder(spark, source_dir)
    pairs = (
        model.dimension.select("location_key", *CODE_COLUMNS)
        .unpivot("location_key", list(CODE_COLUMNS), "code_column", "code")
        .where(F.col("code").isNotNull())
    )
    dups = pairs.groupBy("code_column", "code").agg(F.count(F.lit(1)).alias("locations")).where(
        F.col("locations") >= 2
    )
    small = model.small_dimension
    pos_rows = None
    for feed in (TOAST, QU):
        codes = dups.where(F.col("code_column") == F.lit(feed.dim_code)).select("code")
        part = (
            model.normalized(feed)
            .join(maybe_broadcast(codes, small), F.col("source_code") == F.col("code"), "left_semi")
            .groupBy(F.lit(feed.dim_code).alias("code_column"), F.col("source_code").alias("code"))
            .agg(F.count(F.lit(1)).alias("feed_rows"))
        )
        pos_rows = part if pos_rows is None else pos_rows.unionByName(part)
    gl_rows = (
        _gl_codes(model)
        .join(maybe_broadcast(dups.select("code").distinct(), small), F.col("source_code") == F.col("code"), "left_semi")
        .groupBy(F.col("source_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("gl_rows"))
    )
    return (
        dups.join(pos_rows, ["code_column", "code"], "left")
        .join(gl_rows, "code", "left")
        .select(
            "code_column",
            "code",
            "locations",
            F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"),
            (F.coalesce("feed_rows", F.lit(0)) * (F.col("locations") - 1)).alias("extra_rows"),
            F.coalesce("gl_rows", F.lit(0)).alias("gl_rows"),
        )
    )


def crosswalk_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crosswalk keys that are repeated, conflicting, unknown, unmapped or share a code."""
    xw = read_table(spark, source_dir, "qu_location_crosswalk")
    dim_keys = read_table(spark, source_dir, "dim_locations").select(
        "location_key", F.lit(True).alias("_in_dim")
    ).distinct()
    per_code = (
        xw.where(F.col("qu_store_code").isNotNull())
        .groupBy("qu_store_code")
        .agg((F.count_distinct("location_key") + F.max(F.col("location_key").isNull().cast("int"))).alias("_keys"))
    )
    rows = xw.join(per_code, "qu_store_code", "left")
    per_key = rows.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("qu_store_code") + F.max(F.col("qu_store_code").isNull().cast("int"))).alias(
            "distinct_codes"
        ),
        F.max(F.col("qu_store_code").isNull()).alias("has_null_code"),
        F.coalesce(F.max(F.col("_keys") > 1), F.lit(False)).alias("code_shared"),
    )
    out = per_key.join(dim_keys, "location_key", "left").select(
        "location_key",
        "rows",
        F.col("distinct_codes").cast("bigint").alias("distinct_codes"),
        F.coalesce("_in_dim", F.lit(False)).alias("in_dimension"),
        "has_null_code",
        "code_shared",
    )
    return out.where(
        (F.col("rows") > 1)
        | (F.col("distinct_codes") > 1)
        | ~F.col("in_dimension")
        | F.col("has_null_code")
        | F.col("code_shared")
    )


def account_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger accounts whose label is spelled more than one way."""
    gl = read_table(spark, source_dir, "r365_gl_entries")
    return (
        gl.groupBy("account_code")
        .agg(
            (F.count_distinct("account_name") + F.max(F.col("account_name").isNull().cast("int"))).cast("bigint").alias(
                "name_count"
            ),
            F.array_sort(F.collect_set("account_name")).alias("variants"),
            F.count(F.lit(1)).alias("postings"),
        )
        .where(F.col("name_count") >= 2)
    )


def unmapped_revenue_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """POS revenue that reaches no location, by feed and raw code, with its share of the feed.

    One pass per feed: rows are marked against a broadcast code map and
    summed per code; the feed total is the sum of those per-code sums.
    """
    model = PnlModel.from_folder(spark, source_dir)
    out = None
    for feed in POS_FEEDS:
        codes = code_lookup(model.dimension, [feed.dim_code]).select("_code").distinct().withColumn("_hit", F.lit(True))
        rows = model.normalized(feed).join(
            maybe_broadcast(codes, model.small_dimension), F.col("source_code") == F.col("_code"), "left"
        )
        orphan = F.col("_hit").isNull()
        per_code = rows.groupBy("source_code").agg(
            F.count(F.when(orphan, 1)).alias("orphan_rows"),
            sum_money(F.when(orphan, F.col("net_sales"))).alias("orphan_net_sales"),
            F.min(F.when(orphan, F.col("transaction_date"))).alias("first_date"),
            F.max(F.when(orphan, F.col("transaction_date"))).alias("last_date"),
            F.sum("net_sales").alias("_code_net"),
        )
        part = per_code.select(F.lit(feed.name).alias("feed"), "*")
        out = part if out is None else out.unionByName(part)
    # At most one row per feed, so the totals are broadcast by construction.
    totals = out.groupBy("feed").agg(F.sum("_code_net").alias("_feed_net"))
    return out.where(F.col("orphan_rows") > 0).join(F.broadcast(totals), "feed").select(
        "feed",
        "source_code",
        "orphan_rows",
        "orphan_net_sales",
        "first_date",
        "last_date",
        ratio("orphan_net_sales", "_feed_net").alias("share"),
    )


def ledger_orphan_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger postings that resolve to no location, with the cost kept out of prime cost."""
    orphans = PnlModel.from_folder(spark, source_dir).ledger_orphans()
    return orphans.groupBy("location_code", account_family("account_code").alias("family")).agg(
        F.count(F.lit(1)).alias("postings"), (-F.sum("amount")).cast("decimal(38,2)").alias("cost")
    )


def near_match_orphan_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggested locations for orphan codes that differ from a dimension code only in case or spaces."""
    model = PnlModel.from_folder(spark, source_dir)
    orphan_counts = [
        (f.name, [f.dim_code], model.orphans(f).groupBy("source_code").agg(F.count(F.lit(1)).alias("rows")))
        for f in POS_FEEDS
    ]
    gl_orphans = model.ledger_orphans().groupBy(F.col("location_code").alias("source_code")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    orphan_counts.append(("gl", list(CODE_COLUMNS), gl_orphans))
    out = None
    for feed, columns, counts in orphan_counts:
        candidates = (
            code_lookup(model.dimension, columns)
            .select(F.col("_code").alias("candidate_code"), "location_key")
            .withColumn("_fold", fold_code("candidate_code"))
            .where(F.col("_fold") != "")
        )
        part = (
            counts.where(F.col("source_code").isNotNull() & (F.col("source_code") != ""))
            .join(maybe_broadcast(candidates, model.small_dimension), fold_code("source_code") == F.col("_fold"))
            .select(F.lit(feed).alias("feed"), "source_code", "location_key", "candidate_code", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


__all__ = [
    "account_name_variants",
    "constraint_violations",
    "crosswalk_validation",
    "duplicate_dimension_codes",
    "duplicate_transaction_ids",
    "ledger_orphan_costs",
    "mapping_coverage",
    "near_match_orphan_codes",
    "null_amount_rows",
    "orphan_codes",
    "unmapped_revenue_by_code",
]
