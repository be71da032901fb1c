"""Measures: net sales, COGS, labor, prime cost %, current week and rolling averages.

Each measure is a function of fact rows and a grouping grain ``by``; a measure
at a coarser grain is recomputed from that grain's own rows (ratios and
averages are never summed or averaged from finer rows).

Time measures follow two rules of the reporting model:

* The current week comes from the calendar, not the facts: it is the whole
  Monday-to-Sunday week of the latest calendar day in context.
* The rolling four-week average is the sales in the 28 days ending at the
  anchor divided by the number of Monday weeks in that range that have a
  non-null sum. A mid-week anchor touches five weeks, two of them clipped;
  weeks without sales are skipped and a week summing to zero counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import blank_add, ratio, sum_money, week_start
from tillroll.operators.calendar import anchor_week, rolling_range
from tillroll.sources.schemas import MONEY, NET_MONEY


def sales_by(rows: DataFrame, by: Sequence[str], amount: str = "net_sales") -> DataFrame:
    """``transactions`` (rows, repeats included) and ``net_sales`` (exact sum) per group."""
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("transactions"), sum_money(amount).alias("net_sales")
    )


def drill_across(sales: DataFrame, costs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sales and costs side by side at grain ``by`` without fan-out.

    ``sales`` carries ``net_sales`` and ``costs`` carries ``cogs_amount`` and
    ``labor_amount``. The two facts are stacked, not joined, and summed per
    group in one aggregation, so neither side is repeated by the other and
    one-sided groups survive. Each sum is null when no non-null value feeds it.
    """
    s = sales.select(
        *by,
        F.col("net_sales").cast(NET_MONEY).alias("net_sales"),
        F.lit(None).cast(MONEY).alias("cogs_amount"),
        F.lit(None).cast(MONEY).alias("labor_amount"),
    )
    c = costs.select(
        *by,
        F.lit(None).cast(NET_MONEY).alias("net_sales"),
        F.col("cogs_amount").cast(MONEY),
        F.col("labor_amount").cast(MONEY),
    )
    return s.unionByName(c).groupBy(*by).agg(
        sum_money("net_sales").alias("net_sales"),
        sum_money("cogs_amount").alias("cogs"),
        sum_money("labor_amount").alias("labor"),
    )


def prime_cost_pct(cogs: str | Column = "cogs", labor: str | Column = "labor", net: str | Column = "net_sales") -> Column:
    """(COGS + labor) / net sales as a fraction.

    A missing side counts as absent, so the numerator is null only when both
    are; the result is null on a null numerator or a null or zero denominator.
    """
    return ratio(blank_add(cogs, labor), net)


def pnl(sales: DataFrame, costs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Net sales, COGS, labor and prime cost % per group of ``by``."""
    return drill_across(sales, costs, by).withColumn("prime_cost_pct", prime_cost_pct())


# -- time measures ----------------------------------------------------------------


def current_week(
    rows: DataFrame,
    by: Sequence[str],
    span: tuple[dt.date, dt.date],
    as_of: dt.date | None = None,
    date: str = "transaction_date",
) -> DataFrame:
    """Net sales of the whole calendar week containing the latest calendar day on or before ``as_of``.

    Days after ``as_of`` in that week count; a group without rows that week
    has no row. The week bounds are literals, so the date filter reaches the
    scans.
    """
    start, end = span
    week = anchor_week(start, end, as_of)
    if week is None:
        return rows.where(F.lit(False)).groupBy(*by).agg(sum_money("net_sales").alias("net_sales")).select(
            *by, F.lit(None).cast("date").alias("week_start_date"), "net_sales"
        )
    low = max(week, start)
    high = min(week + dt.timedelta(days=6), end)
    return (
        rows.where(F.col(date).between(F.lit(low), F.lit(high)))
        .groupBy(*by)
        .agg(sum_money("net_sales").alias("net_sales"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select(*by, F.lit(week).alias("week_start_date"), "net_sales")
    )


def rolling_average(
    rows: DataFrame,
    by: Sequence[str],
    span: tuple[dt.date, dt.date],
    anchor: dt.date | None = None,
    days: int = 28,
    date: str = "transaction_date",
) -> DataFrame:
    """Rolling average of weekly sales at one anchor.

    ``sales_in_range`` sums the rows in the ``days`` days ending at ``anchor``
    (within the calendar), ``weeks`` counts the Monday weeks of that range with
    a non-null sum and ``avg_weekly_sales`` divides the two.
    """
    start, end = span
    window = rolling_range(start, end, anchor, days)
    if window is None:
        rows = rows.where(F.lit(False))
        window = (start, start)
    low, high = window
    weekly = (
        rows.where(F.col(date).between(F.lit(low), F.lit(high)))
        .groupBy(*by, week_start(date).alias("_week"))
        .agg(F.sum("net_sales").alias("_s"))
        .where(F.col("_s").isNotNull())
    )
    return (
        weekly.groupBy(*by)
        .agg(sum_money("_s").alias("sales_in_range"), F.count(F.lit(1)).alias("weeks"))
        .where(F.col("weeks") > 0)
        .withColumn("avg_weekly_sales", ratio("sales_in_range", "weeks"))
    )


def rolling_trend(
    rows: DataFrame,
    by: Sequence[str],
    span: tuple[dt.date, dt.date],
    days: int = 28,
    date: str = "transaction_date",
) -> DataFrame:
    """The rolling average with every calendar day as its anchor: ``(by..., date, avg_weekly_sales)``.

    Rows are first reduced to daily sums per group, so the windows only see
    one row per group and day. A window per group pairs each sales day with
    the next one; the day then stands for itself and the following days up
    to the next sales day, ``days - 1`` days later or the calendar end,
    whichever comes first (any later day has no sale in range). A second
    window over the same partitioning slides a ``days``-day range frame: the
    frame sum is the sales in range and the number of distinct weeks among
    days with a non-null sum is the divisor. Both windows are partitioned by
    the group, never global, and share one shuffle.
    """
    start, end = span
    daily = (
        rows.where(F.col(date).between(F.lit(start), F.lit(end)))
        .groupBy(*by, F.col(date).alias("_day"))
        .agg(F.sum("net_sales").alias("_s"))
        .where(F.col("_s").isNotNull())
    )
    following = F.lead("_day").over(Window.partitionBy(*by).orderBy("_day"))
    last = F.least(F.coalesce(F.date_sub("_next", 1), F.lit(end)), F.date_add("_day", days - 1), F.lit(end))
    spine = (
        daily.withColumn("_next", following)
        .select(*by, "_day", "_s", F.explode(F.sequence("_day", last)).alias("date"))
        .select(*by, "date", F.when(F.col("date") == F.col("_day"), F.col("_s")).alias("_s"))
    )
    frame = Window.partitionBy(*by).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    weeks = F.size(F.collect_set(F.when(F.col("_s").isNotNull(), week_start("date"))).over(frame))
    return (
        spine.select(*by, "date", F.sum("_s").over(frame).alias("_total"), weeks.alias("_weeks"))
        .where(F.col("_weeks") > 0)
        .select(*by, "date", ratio("_total", "_weeks").alias("avg_weekly_sales"))
    )


def daily_totals(
    rows: DataFrame, by: Sequence[str], low: dt.date | None = None, high: dt.date | None = None,
    date: str = "transaction_date",
) -> DataFrame:
    """Rows reduced to one ``net_sales`` sum and ``rows`` count per group and day.

    ``low`` and ``high`` bound the days when given. A day's sum is null only
    when all its amounts are null, so every time measure gives the same
    answer on these sums as on the raw rows.
    """
    if low is not None and high is not None:
        rows = rows.where(F.col(date).between(F.lit(low), F.lit(high)))
    return rows.groupBy(*by, F.col(date).alias(date)).agg(
        F.sum("net_sales").alias("net_sales"), F.count(F.lit(1)).alias("rows")
    )


def week_measures(
    daily: DataFrame,
    by: Sequence[str],
    current: tuple[dt.date, dt.date] | None,
    reach: tuple[dt.date, dt.date] | None,
    date: str = "transaction_date",
) -> DataFrame:
    """Current-week sales and the rolling range's sums per group, from day sums in one pass.

    ``daily`` holds ``net_sales`` and ``rows`` per group and day (see
    :func:`daily_totals`). ``current`` is the anchor week's days and
    ``reach`` the rolling range, both already clipped to the calendar. Day
    sums become group-week sums with the two ranges kept apart by
    conditional sums, then one row per group:

    * ``current_week_sales``: the anchor week's sum; null when the group has
      no row that week (``_current_rows`` is 0) or only null amounts;
    * ``sales_in_range`` and ``weeks``: the total and number of weeks whose
      in-range sum is non-null, the two terms of the rolling average.
    """
    def within(bounds: tuple[dt.date, dt.date] | None) -> Column:
        return F.col(date).between(F.lit(bounds[0]), F.lit(bounds[1])) if bounds else F.lit(False)

    weekly = daily.groupBy(*by, week_start(date).alias("_week")).agg(
        F.sum(F.when(within(current), F.col("net_sales"))).alias("_cw_s"),
        F.sum(F.when(within(current), F.col("rows"))).alias("_cw_n"),
        F.sum(F.when(within(reach), F.col("net_sales"))).alias("_r_s"),
    )
    return weekly.groupBy(*by).agg(
        F.when(F.sum("_cw_n") > 0, sum_money("_cw_s")).alias("current_week_sales"),
        F.coalesce(F.sum("_cw_n"), F.lit(0)).alias("_current_rows"),
        sum_money("_r_s").alias("sales_in_range"),
        F.count("_r_s").alias("weeks"),
    )


def weekly_rolling_average(
    rows: DataFrame, by: Sequence[str], end: dt.date, days: int = 28, date: str = "transaction_date"
) -> DataFrame:
    """The rolling average anchored at each week's last calendar day: ``(by..., week_start_date, avg_weekly_sales)``.

    ``end`` is the calendar's last day and the anchor of the week that holds
    it; ``rows`` has no later days. Day sums are added to each of the few weeks
    whose range they fall into, so only one anchor a week is computed and no
    window runs over all days of a group. Weeks without sales in range have no row.
    """
    anchor = F.least(F.date_add("week_start_date", 6), F.lit(end))
    reached = F.array(*(F.date_add(week_start(date), 7 * k) for k in range(days // 7 + 1)))
    weekly = (
        daily_totals(rows, by, date=date).select(*by, date, "net_sales", F.explode(reached).alias("week_start_date"))
        .where((F.col("week_start_date") <= F.lit(end)) & (F.col(date) > F.date_sub(anchor, days)))
        .groupBy(*by, "week_start_date", week_start(date).alias("_week")).agg(F.sum("net_sales").alias("_s"))
    )
    average = weekly.groupBy(*by, "week_start_date").agg(ratio(F.sum("_s"), F.count("_s")).alias("avg_weekly_sales"))
    return average.where("avg_weekly_sales is not null")
