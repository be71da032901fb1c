"""P&L measure reports: weekly and daily sums, prime cost %, time measures and trends.

Every job reads a folder of raw extracts, builds the model lazily and
returns a DataFrame. Sales and costs are brought to one grain by stacking
the two facts and aggregating once, never by joining fact to fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import REVENUE_ACCOUNTS, blank_add, ratio, sum_money, week_start
from tillroll.operators.calendar import anchor_week, rolling_range
from tillroll.operators.measures import (
    current_week,
    daily_totals,
    drill_across,
    pnl,
    prime_cost_pct,
    rolling_average,
    rolling_trend,
    sales_by,
    weekly_rolling_average,
    week_measures,
)
from tillroll.plans.common import as_date
from tillroll.plans.model import Dates, PnlModel

Date = str | dt.date | None


def _dated_sales(model: PnlModel, attributes: Sequence[str] = ()) -> DataFrame:
    return (
        model.conformed(attributes)
        .where(F.col("transaction_date").isNotNull())
        .withColumn("week_start_date", week_start("transaction_date"))
    )


def _dated_costs(model: PnlModel) -> DataFrame:
    return model.ledger_fact().where(F.col("posting_date").isNotNull())


# -- plain sums ------------------------------------------------------------------------


def net_sales_by_location_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily transactions and net sales per resolved location."""
    model = PnlModel.from_folder(spark, source_dir)
    rows = model.conformed().where(F.col("transaction_date").isNotNull())
    return sales_by(rows, ["location_key", "transaction_date"])


def net_sales_by_location_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Net Sales measure per location and Monday week."""
    return sales_by(_dated_sales(PnlModel.from_folder(spark, source_dir)), ["location_key", "week_start_date"])


def _family_by_location_week(spark: SparkSession, source_dir: str, family: str, low: int, high: int) -> DataFrame:
    costs = _dated_costs(PnlModel.from_folder(spark, source_dir)).where(F.col("account_code").between(low, high))
    return costs.groupBy("location_key", "week_start_date").agg(
        F.count(F.lit(1)).alias("postings"), sum_money(f"{family}_amount").alias(family)
    )


def cogs_by_location_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """The COGS measure per location and Monday week; credits reduce it."""
    return _family_by_location_week(spark, source_dir, "cogs", 5000, 5999)


def labor_by_location_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Labor measure per location and Monday week; credits reduce it."""
    return _family_by_location_week(spark, source_dir, "labor", 6000, 6999)


def drill_across_location_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and costs per location and day, one-sided days kept, no fan-out."""
    model = PnlModel.from_folder(spark, source_dir)
    sales = model.conformed().where(F.col("transaction_date").isNotNull()).withColumnRenamed("transaction_date", "date")
    costs = _dated_costs(model).withColumnRenamed("posting_date", "date")
    return drill_across(sales, costs, ["location_key", "date"])


# -- P&L --------------------------------------------------------------------------------


def weekly_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales, COGS, labor and prime cost % per brand, location and Monday week."""
    model = PnlModel.from_folder(spark, source_dir)
    return weekly_pnl_of(model)


def weekly_pnl_of(model: PnlModel) -> DataFrame:
    by = ["brand", "location_key", "week_start_date"]
    return pnl(_dated_sales(model, ("brand",)), _dated_costs(model), by).select(
        *by, "net_sales", "cogs", "labor", "prime_cost_pct"
    )


def weekly_pnl_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly P&L per operating region, the ratio recomputed from the region's sums."""
    model = PnlModel.from_folder(spark, source_dir)
    by = ["region", "week_start_date"]
    return pnl(_dated_sales(model, ("region",)), _dated_costs(model), by)


def prime_cost_pct_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prime cost % per location over all of its rows, null-dated ones included."""
    model = PnlModel.from_folder(spark, source_dir)
    by = ["location_key", "brand"]
    return pnl(model.conformed(("brand",)), model.ledger_fact(), by)


def _pnl_rollup(sales: DataFrame, costs: DataFrame, levels: Sequence[str]) -> DataFrame:
    """P&L sums at every prefix of ``levels`` (a rollup), each from its own rows.

    ``_gid`` is the grouping id: 0 for the finest level, all bits set for the total.
    """
    s = sales.select(*levels, F.col("net_sales"), F.lit(None).cast("decimal(12,2)").alias("cogs_amount"),
                     F.lit(None).cast("decimal(12,2)").alias("labor_amount"))
    c = costs.select(*levels, F.lit(None).cast("decimal(13,2)").alias("net_sales"), "cogs_amount", "labor_amount")
    return (
        s.unionByName(c)
        .rollup(*levels)
        .agg(
            F.grouping_id().alias("_gid"),
            sum_money("net_sales").alias("net_sales"),
            sum_money("cogs_amount").alias("cogs"),
            sum_money("labor_amount").alias("labor"),
        )
        .withColumn("prime_cost_pct", prime_cost_pct())
    )


def prime_cost_pct_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prime cost % in total and per brand, each level from its own rows."""
    model = PnlModel.from_folder(spark, source_dir)
    out = _pnl_rollup(model.conformed(("brand",)), model.ledger_fact(), ["brand"])
    return out.select(
        F.when(F.col("_gid") == 1, F.lit("total")).otherwise(F.lit("brand")).alias("level"),
        "brand",
        "net_sales",
        "cogs",
        "labor",
        "prime_cost_pct",
    )


def cost_ratios_by_location_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """COGS %, labor % and prime cost % of POS net sales per location and week."""
    out = weekly_pnl(spark, source_dir)
    return out.select(
        "location_key",
        "week_start_date",
        ratio("cogs", "net_sales").alias("cogs_pct"),
        ratio("labor", "net_sales").alias("labor_pct"),
        "prime_cost_pct",
    )


def one_sided_location_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location-weeks with sales but no cost, or cost but no sales."""
    out = weekly_pnl(spark, source_dir)
    has_cost = F.col("cogs").isNotNull() | F.col("labor").isNotNull()
    side = (
        F.when(F.col("net_sales").isNotNull() & ~has_cost, F.lit("sales_only"))
        .when(F.col("net_sales").isNull() & has_cost, F.lit("costs_only"))
    )
    return (
        out.withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select("location_key", "week_start_date", "side", "net_sales", blank_add("cogs", "labor").alias("cost"))
    )


def pos_vs_ledger_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """POS net sales beside ledger revenue postings per location and week."""
    model = PnlModel.from_folder(spark, source_dir)
    low, high = REVENUE_ACCOUNTS
    sales = _dated_sales(model).select(
        "location_key", "week_start_date", "net_sales", F.lit(None).cast("decimal(12,2)").alias("revenue")
    )
    revenue = (
        _dated_costs(model)
        .where(F.col("account_code").between(low, high))
        .select("location_key", "week_start_date", F.lit(None).cast("decimal(13,2)").alias("net_sales"),
                F.col("amount").alias("revenue"))
    )
    return (
        sales.unionByName(revenue)
        .groupBy("location_key", "week_start_date")
        .agg(sum_money("net_sales").alias("pos_net"), sum_money("revenue").alias("ledger_revenue"))
        .withColumn("gap", (F.col("pos_net") - F.col("ledger_revenue")).cast("decimal(38,2)"))
    )


def _fiscal_start(model: PnlModel, given: Date) -> dt.date:
    """First day of fiscal year 1: the day given, else the Monday on or before the calendar's first day."""
    if given is not None:
        return as_date(given)
    span = model.calendar_span()
    first = span[0] if span else dt.date(2000, 1, 3)
    return first - dt.timedelta(days=first.weekday())


def fiscal_period_pnl(spark: SparkSession, source_dir: str, fiscal_year_start: Date = None) -> DataFrame:
    """P&L per location and fiscal period of a 4-4-5 calendar.

    The fiscal year starts on ``fiscal_year_start`` (default the Monday on or
    before the calendar's first day) and has 52 weeks: four quarters of 13
    weeks, each split into periods of 4, 4 and 5 weeks. Periods are numbered 1
    to 12 within a fiscal year; fiscal years are numbered from 1, and
    earlier ones 0, -1 and so on. Sums and the ratio are recomputed per period,
    as in the weekly P&L.
    """
    model = PnlModel.from_folder(spark, source_dir)
    start = _fiscal_start(model, fiscal_year_start)
    week_index = F.floor(F.datediff("week_start_date", F.lit(start)) / 7).cast("int")
    year_index = F.floor(week_index / 52).cast("int")
    week_in_year = week_index - year_index * 52
    quarter = F.floor(week_in_year / 13).cast("int")
    week_in_quarter = week_in_year - quarter * 13
    period_in_quarter = F.when(week_in_quarter < 4, 0).when(week_in_quarter < 8, 1).otherwise(2)
    first_week = year_index * 52 + quarter * 13 + F.when(period_in_quarter == 0, 0).when(period_in_quarter == 1, 4).otherwise(8)
    weeks_long = F.when(period_in_quarter == 2, 5).otherwise(4)

    def tag(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            (year_index + 1).alias("fiscal_year"),
            (quarter * 3 + period_in_quarter + 1).alias("fiscal_period"),
            F.date_add(F.lit(start), first_week * 7).alias("period_start_date"),
            F.date_add(F.lit(start), (first_week + weeks_long) * 7 - 1).alias("period_end_date"),
        )

    by = ["brand", "location_key", "fiscal_year", "fiscal_period", "period_start_date", "period_end_date"]
    return pnl(tag(_dated_sales(model, ("brand",))), tag(_dated_costs(model)), by)


def comparable_store_sales(spark: SparkSession, source_dir: str, fiscal_year_start: Date = None) -> DataFrame:
    """Quarterly sales growth per brand over comparable locations, so that openings and closures don't distort it.

    Quarters are the 13-week quarters of the fiscal calendar of
    :func:`fiscal_period_pnl`. A location is comparable in a quarter when it has
    sales rows in every week of that quarter and of the one before. Growth is
    computed from the brand's sums.
    """
    model = PnlModel.from_folder(spark, source_dir)
    start = _fiscal_start(model, fiscal_year_start)
    weeks = _dated_sales(model, ("brand",)).groupBy("brand", "location_key", "week_start_date").agg(sum_money("net_sales").alias("net"))
    full = (
        weeks.groupBy("brand", "location_key", F.floor(F.datediff("week_start_date", F.lit(start)) / 91).cast("int").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("weeks"), sum_money("net").alias("net")).where("weeks = 13")
    )
    before = Window.partitionBy("location_key").orderBy("quarter")
    comparable = full.select(
        "*", F.lag("quarter").over(before).alias("prior_quarter"), F.lag("net").over(before).alias("prior_net")
    ).where("prior_quarter = quarter - 1")
    sums = comparable.groupBy("brand", "quarter").agg(
        F.count(F.lit(1)).alias("comparable_locations"), sum_money("net").alias("net_sales"), sum_money("prior_net").alias("prior_net_sales")
    )
    change = (F.col("net_sales") - F.col("prior_net_sales")).cast("decimal(38,2)")
    return sums.select(
        "brand", (F.floor(F.col("quarter") / 4) + 1).cast("int").alias("fiscal_year"),
        (F.pmod("quarter", F.lit(4)) + 1).cast("int").alias("fiscal_quarter"),
        "comparable_locations", "net_sales", "prior_net_sales", ratio(change, "prior_net_sales").alias("growth"),
    )


# -- sales trends -----------------------------------------------------------------------


def brand_share_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each brand's share of the group's weekly net sales."""
    model = PnlModel.from_folder(spark, source_dir)
    per_brand = _dated_sales(model, ("brand",)).groupBy("week_start_date", "brand").agg(
        sum_money("net_sales").alias("brand_net")
    )
    total = F.sum("brand_net").over(Window.partitionBy("week_start_date")).cast("decimal(38,2)")
    return per_brand.withColumn("total_net", total).withColumn("share", ratio("brand_net", "total_net"))


def week_over_week_sales_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly net sales beside the previous calendar week's, with the change."""
    weekly = net_sales_by_location_week(spark, source_dir)
    w = Window.partitionBy("location_key").orderBy("week_start_date")
    prev_is_adjacent = F.lag("week_start_date").over(w) == F.date_sub("week_start_date", 7)
    prev = F.when(prev_is_adjacent, F.lag("net_sales").over(w))
    return (
        weekly.select("location_key", "week_start_date", "net_sales", prev.alias("prev_week_sales"))
        .withColumn("change", (F.col("net_sales") - F.col("prev_week_sales")).cast("decimal(38,2)"))
        .withColumn("change_pct", ratio("change", "prev_week_sales"))
    )


def brand_weekly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly transactions, net sales and selling locations per brand."""
    rows = _dated_sales(PnlModel.from_folder(spark, source_dir), ("brand",))
    return rows.groupBy("brand", "week_start_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        sum_money("net_sales").alias("net_sales"),
        F.count_distinct("location_key").alias("selling_locations"),
    )


def top_locations_by_net_sales(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` locations by total net sales within each brand (a top-k report).

    Ties go to the smaller key. The rank filter lets Spark keep only the
    leading rows of each brand before the shuffle.
    """
    model = PnlModel.from_folder(spark, source_dir)
    totals = (
        model.conformed(("brand",))
        .groupBy("brand", "location_key")
        .agg(sum_money("net_sales").alias("net_sales"))
        .where(F.col("net_sales").isNotNull())
    )
    w = Window.partitionBy("brand").orderBy(F.col("net_sales").desc(), F.col("location_key").asc())
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "brand", "location_key", "rank", "net_sales"
    )


def average_check_by_location_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks, guests, average check and net sales per guest per location and week."""
    model = PnlModel.from_folder(spark, source_dir)
    rows = model.conformed(extra=lambda f: {"guests": F.col(f.guests_column)})
    rows = rows.where(F.col("transaction_date").isNotNull())
    return (
        rows.groupBy("location_key", week_start("transaction_date").alias("week_start_date"))
        .agg(
            F.count("net_sales").alias("checks"),
            sum_money("net_sales").alias("net_sales"),
            F.sum("guests").cast("bigint").alias("guests"),
        )
        .withColumn("avg_check", ratio("net_sales", "checks"))
        .withColumn("net_per_guest", ratio("net_sales", "guests"))
    )


def discount_rate_by_brand_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of pre-discount sales given away as discounts or promotions, per brand and week."""
    model = PnlModel.from_folder(spark, source_dir)
    rows = model.conformed(("brand",), extra=lambda f: {"gross": f.gross(), "deduction": f.deduction()})
    rows = rows.where(
        F.col("transaction_date").isNotNull() & F.col("gross").isNotNull() & F.col("deduction").isNotNull()
    )
    return (
        rows.groupBy("brand", week_start("transaction_date").alias("week_start_date"))
        .agg(sum_money("gross").alias("gross"), sum_money("deduction").alias("deductions"))
        .withColumn("discount_rate", ratio("deductions", "gross"))
    )


def approx_distinct_checks_by_location_week(spark: SparkSession, source_dir: str, log2_buckets: int = 12) -> DataFrame:
    """Approximate distinct check ids per location and week (HyperLogLog sketch, exact for small groups), beside the row count."""
    model = PnlModel.from_folder(spark, source_dir)
    rows = model.conformed(extra=lambda f: {"check_id": F.col(f.id_column)})
    return (
        rows.where(F.col("transaction_date").isNotNull())
        .groupBy("location_key", week_start("transaction_date").alias("week_start_date"))
        .agg(
            F.count(F.lit(1)).alias("exact_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("check_id", log2_buckets)).cast("double").alias("approx_distinct_ids"),
        )
    )


def approx_ticket_quantiles_by_location_week(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile check size per location and week."""
    model = PnlModel.from_folder(spark, source_dir)
    rows = model.conformed().where(F.col("transaction_date").isNotNull() & F.col("net_sales").isNotNull())
    q = F.percentile_approx("net_sales", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("location_key", week_start("transaction_date").alias("week_start_date"))
        .agg(F.count(F.lit(1)).alias("checks"), q.alias("_q"))
        .select(
            "location_key",
            "week_start_date",
            "checks",
            F.col("_q")[0].cast("decimal(13,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(13,2)").alias("p90"),
        )
    )


def location_week_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks without any conformed row between a location's first and last selling week.

    Selling weeks are reduced to one row per location and week; a window over
    each location's weeks finds the next selling week, and the missing weeks
    in between are generated from that pair.
    """
    weeks = _dated_sales(PnlModel.from_folder(spark, source_dir)).select("location_key", "week_start_date").distinct()
    w = Window.partitionBy("location_key").orderBy("week_start_date")
    nxt = F.lead("week_start_date").over(w)
    gaps = weeks.select("location_key", "week_start_date", nxt.alias("_next")).where(
        F.datediff("_next", "week_start_date") > 7
    )
    return gaps.select(
        "location_key",
        F.explode(
            F.sequence(F.date_add("week_start_date", 7), F.date_sub("_next", 7), F.expr("INTERVAL 7 DAYS"))
        ).alias("week_start_date"),
    )


# -- ledger summaries -------------------------------------------------------------------


def gl_account_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings, null amounts, total and credits per ledger account, with its family."""
    from tillroll.functions.columns import account_family
    from tillroll.sources.extracts import read_table

    gl = read_table(spark, source_dir, "r365_gl_entries")
    return gl.groupBy("account_code").agg(
        F.first(account_family("account_code")).alias("family"),
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("null_amounts"),
        sum_money("amount").alias("total_amount"),
        F.count(F.when(F.col("amount") > 0, 1)).alias("credits"),
    )


def ledger_daily_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ledger cost per raw location code and account family, before resolution."""
    from tillroll.functions.columns import account_family
    from tillroll.sources.extracts import read_table

    gl = read_table(spark, source_dir, "r365_gl_entries")
    return gl.groupBy("location_code", "posting_date", account_family("account_code").alias("family")).agg(
        F.count(F.lit(1)).alias("postings"), (-F.sum("amount")).cast("decimal(38,2)").alias("cost")
    )


def cost_credits_by_location_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits (positive postings) to COGS and labor accounts per location and week."""
    from tillroll.functions.columns import account_family

    credits = _dated_costs(PnlModel.from_folder(spark, source_dir)).where(
        F.col("account_code").between(5000, 6999) & (F.col("amount") > 0)
    )
    return credits.groupBy(
        "location_key", "week_start_date", account_family("account_code").alias("family")
    ).agg(F.count(F.lit(1)).alias("credit_postings"), sum_money("amount").alias("credit_amount"))


# -- time measures ----------------------------------------------------------------------


def _filtered_sales(model: PnlModel, attributes: Sequence[str], brand: str | None, region: str | None,
                    location_key: int | None = None, dates: Dates | None = None) -> DataFrame:
    rows = model.conformed(tuple(dict.fromkeys([*attributes, "brand", "region"])), dates=dates)
    if brand is not None:
        rows = rows.where(F.col("brand") == F.lit(brand))
    if region is not None:
        rows = rows.where(F.col("region") == F.lit(region))
    if location_key is not None:
        rows = rows.where(F.col("location_key") == F.lit(location_key))
    return rows


def _span(model: PnlModel, start: Date, end: Date):
    return model.calendar_span(as_date(start), as_date(end))


def _week_of(span: tuple[dt.date, dt.date], as_of: Date) -> tuple[dt.date, dt.date] | None:
    """The days of the current week that the calendar has."""
    week = anchor_week(*span, as_date(as_of))
    return (max(week, span[0]), min(week + dt.timedelta(days=6), span[1])) if week else None


#: Any one day: the calendar of a delivery without dated facts, whose measures have no rows.
NO_FACTS = (dt.date(2000, 1, 3), dt.date(2000, 1, 3))


def current_week_sales(spark: SparkSession, source_dir: str, as_of: Date = None, start: Date = None,
                       end: Date = None) -> DataFrame:
    """Net sales per location for the whole calendar week of the latest date in context."""
    model = PnlModel.from_folder(spark, source_dir)
    span = _span(model, start, end) or NO_FACTS
    rows = model.conformed(dates=_week_of(span, as_of))
    return current_week(rows, ["location_key"], span, as_of=as_date(as_of))


def current_week_sales_by_brand(spark: SparkSession, source_dir: str, as_of: Date = None, brand: str | None = None,
                                region: str | None = None, start: Date = None, end: Date = None) -> DataFrame:
    """Current-week net sales per brand; brand and region filters never move the anchor."""
    model = PnlModel.from_folder(spark, source_dir)
    span = _span(model, start, end) or NO_FACTS
    rows = _filtered_sales(model, ("brand",), brand, region, dates=_week_of(span, as_of))
    return current_week(rows, ["brand"], span, as_of=as_date(as_of))


def rolling_4wk_avg_by_location(spark: SparkSession, source_dir: str, anchor: Date = None, start: Date = None,
                                end: Date = None) -> DataFrame:
    """Average weekly net sales per location over the 28 days ending at the anchor."""
    model = PnlModel.from_folder(spark, source_dir)
    span = _span(model, start, end) or NO_FACTS
    rows = model.conformed(dates=rolling_range(*span, as_date(anchor)))
    return rolling_average(rows, ["location_key"], span, as_date(anchor)).select(
        "location_key", "sales_in_range", "weeks", "avg_weekly_sales"
    )


def rolling_4wk_avg_by_brand(spark: SparkSession, source_dir: str, anchor: Date = None, start: Date = None,
                             end: Date = None) -> DataFrame:
    """Rolling four-week average per brand, weeks counted at brand level."""
    model = PnlModel.from_folder(spark, source_dir)
    span = _span(model, start, end) or NO_FACTS
    rows = model.conformed(("brand",), dates=rolling_range(*span, as_date(anchor)))
    return rolling_average(rows, ["brand"], span, as_date(anchor)).select(
        "brand", "sales_in_range", "weeks", "avg_weekly_sales"
    )


def rolling_avg_trend_daily(spark: SparkSession, source_dir: str, start: Date = None, end: Date = None) -> DataFrame:
    """The rolling four-week average per location with every calendar day as the anchor."""
    model = PnlModel.from_folder(spark, source_dir)
    span = _span(model, start, end) or NO_FACTS
    rows = model.conformed(dates=span)
    return rolling_trend(rows, ["location_key"], span)


def rolling_avg_trend_weekly(spark: SparkSession, source_dir: str, start: Date = None, end: Date = None) -> DataFrame:
    """The rolling four-week average per location anchored at each week's last calendar day."""
    model = PnlModel.from_folder(spark, source_dir)
    span = _span(model, start, end) or NO_FACTS
    rows = model.conformed(dates=span)
    return weekly_rolling_average(rows, ["location_key"], span[1])


def current_week_vs_rolling_avg(spark: SparkSession, source_dir: str, as_of: Date = None, start: Date = None,
                                end: Date = None) -> DataFrame:
    """Dashboard card: current-week sales beside the rolling average at the same date, per location.

    Both measures come from one pass: sales are reduced to location-day sums
    over the days either measure needs, then to location-week sums that keep
    the anchor week and the rolling range apart.
    """
    model = PnlModel.from_folder(spark, source_dir)
    span = _span(model, start, end)
    if span is None:
        out = model.conformed().where(F.lit(False)).select(
            "location_key", F.col("net_sales").cast("decimal(38,2)").alias("current_week_sales"),
            F.lit(None).cast("double").alias("avg_weekly_sales"),
        )
        return out.withColumn("ratio", ratio("current_week_sales", "avg_weekly_sales"))
    anchor = as_date(as_of) or span[1]
    current, reach = _week_of(span, anchor), rolling_range(*span, anchor)
    timed = [r for r in (current, reach) if r is not None]
    if timed:
        rows = model.conformed(dates=(min(r[0] for r in timed), max(r[1] for r in timed)))
    else:
        rows = model.conformed().where(F.lit(False))
    out = week_measures(daily_totals(rows, ["location_key"]), ["location_key"], current, reach)
    return (
        out.where((F.col("_current_rows") > 0) | (F.col("weeks") > 0))
        .select(
            "location_key",
            "current_week_sales",
            F.when(F.col("weeks") > 0, ratio("sales_in_range", "weeks")).alias("avg_weekly_sales"),
        )
        .withColumn("ratio", ratio("current_week_sales", "avg_weekly_sales"))
    )


def pnl_report(spark: SparkSession, source_dir: str, brand: str | None = None, region: str | None = None,
               location_key: int | None = None, start: Date = None, end: Date = None) -> DataFrame:
    """Sliceable P&L at total, brand and location level, each level from its own rows.

    Filters on brand, region and location restrict the locations; the date
    range restricts the sums, and its last day (default the calendar end)
    anchors the current-week and rolling-average measures.

    Each fact is read once. Sales are reduced to one row per location and
    day, then to one row per level group and Monday week, where conditional
    sums keep the in-range total, the anchor week and the rolling range
    apart; a last aggregate per level group finishes every sales measure.
    Costs are rolled up per level group from one ledger pass, and the two
    sides are stacked and folded per group, never joined.
    """
    model = PnlModel.from_folder(spark, source_dir)
    start, end = as_date(start), as_date(end)
    costs = model.ledger_fact((start, end))
    if brand is not None:
        costs = costs.where(F.col("brand") == F.lit(brand))
    if region is not None:
        costs = costs.where(F.col("region") == F.lit(region))
    if location_key is not None:
        costs = costs.where(F.col("location_key") == F.lit(location_key))

    if end is not None and model.holds_day(end):
        # The anchor is known, and no fact lies outside the calendar: its ends needn't be looked for.
        span = (end - dt.timedelta(days=27), end + dt.timedelta(days=6))
    else:
        span = model.calendar_span()
    anchor = (end or span[1]) if span else None
    current, reach = (_week_of(span, anchor), rolling_range(*span, anchor)) if span else (None, None)

    # Read every sales day any measure needs, and no other.
    timed = [r for r in (current, reach) if r is not None]
    low = None if start is None else min([start, *(r[0] for r in timed)])
    high = None if end is None else max([end, *(r[1] for r in timed)])
    sales = _filtered_sales(model, ("brand",), brand, region, location_key, (low, high))
    daily = daily_totals(sales, ["brand", "location_key"]).withColumnsRenamed({"net_sales": "_s", "rows": "_n"})
    return _level_pnl(daily, costs, start, end, current, reach)


def _between(date: str, low: dt.date | None, high: dt.date | None) -> Column | None:
    """``low <= date <= high`` with open ends; None when both ends are open."""
    cond = None
    if low is not None:
        cond = F.col(date) >= F.lit(low)
    if high is not None:
        upper = F.col(date) <= F.lit(high)
        cond = upper if cond is None else cond & upper
    return cond


def _in(date: str, bounds: tuple[dt.date, dt.date] | None) -> Column:
    return F.col(date).between(F.lit(bounds[0]), F.lit(bounds[1])) if bounds else F.lit(False)


def _level() -> Column:
    return (
        F.when(F.grouping("brand") == 1, F.lit("total"))
        .when(F.grouping("location_key") == 1, F.lit("brand"))
        .otherwise(F.lit("location"))
    )


def _level_pnl(daily: DataFrame, costs: DataFrame, start: dt.date | None, end: dt.date | None,
               current: tuple[dt.date, dt.date] | None, reach: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Fold daily sales and cost rows into the P&L rows of every level group.

    ``daily`` has ``brand, location_key, transaction_date, _s, _n`` (day sum
    and row count); ``costs`` holds the ledger rows already limited to the
    range. A group is reported when any sales row or posting falls in range.
    """
    date = "transaction_date"
    summed = _between(date, start, end)
    summed = F.lit(True) if summed is None else summed
    weekly = daily.groupingSets(
        [["_week"], ["brand", "_week"], ["brand", "location_key", "_week"]],
        "brand", "location_key", week_start(date).alias("_week"),
    ).agg(
        _level().alias("level"),
        F.sum(F.when(summed, F.col("_s"))).alias("_in_s"),
        F.sum(F.when(summed, F.col("_n"))).alias("_in_n"),
        F.sum(F.when(_in(date, current), F.col("_s"))).alias("_cw_s"),
        F.sum(F.when(_in(date, current), F.col("_n"))).alias("_cw_n"),
        F.sum(F.when(_in(date, reach), F.col("_s"))).alias("_r_s"),
    )
    sales = weekly.groupBy("level", "brand", "location_key").agg(
        sum_money("_in_s").alias("net_sales"),
        F.sum("_in_n").alias("_rows"),
        F.when(F.sum("_cw_n") > 0, sum_money("_cw_s")).alias("current_week_sales"),
        sum_money("_r_s").alias("_range_s"),
        F.count("_r_s").alias("_weeks"),
    )
    cost_levels = costs.rollup("brand", "location_key").agg(
        _level().alias("level"),
        sum_money("cogs_amount").alias("cogs"),
        sum_money("labor_amount").alias("labor"),
        F.count(F.lit(1)).alias("_rows"),
    )
    stacked = sales.unionByName(cost_levels, allowMissingColumns=True)
    keys = ["level", "brand", "location_key"]
    out = stacked.groupBy(*keys).agg(
        sum_money("net_sales").alias("net_sales"),
        sum_money("cogs").alias("cogs"),
        sum_money("labor").alias("labor"),
        sum_money("current_week_sales").alias("current_week_sales"),
        F.sum("_range_s").alias("_range_s"),
        F.sum("_weeks").alias("_weeks"),
        F.sum("_rows").alias("_rows"),
    )
    return out.where(F.col("_rows") > 0).select(
        *keys, "net_sales", "cogs", "labor", prime_cost_pct().alias("prime_cost_pct"), "current_week_sales",
        F.when(F.col("_weeks") > 0, ratio("_range_s", "_weeks")).alias("avg_weekly_sales"),
    )
