"""Reports for the review before the P&L is published: unusual weeks, and profit after rent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import sum_money, week_start
from tillroll.plans.measures import weekly_pnl_of
from tillroll.plans.model import PnlModel
from tillroll.sources.schemas import SUM_MONEY

#: Days around a week whose other weeks are its neighbours, how many of these it takes, and how far out is unusual.
NEIGHBOUR_DAYS = 56
LEAST_NEIGHBOURS = 8
SPREADS = 8
RENT_ACCOUNT = 7100


def _median(values: Column) -> Column:
    """Exact median of an array of decimals; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) * F.lit(0.5).cast("decimal(1,1)")


def unusual_weeks(weekly: DataFrame, measures: list[str]) -> DataFrame:
    """Weeks in which a location's measure stands far out from the weeks around it.

    ``weekly`` has one row per location_key and week_start_date. A week is
    compared with the median of its neighbours, and its distance with theirs
    (their median), so one outlier doesn't hide another. Weeks without a value
    are neither judged nor neighbours. One window per location and measure
    holds a few weeks at a time.
    """
    by = ["location_key", "week_start_date"]
    values = weekly.select(*by, *(F.col(m).cast("decimal(30,2)").alias(m) for m in measures)).unpivot(by, measures, "measure", "value")
    near = Window.partitionBy("location_key", "measure").orderBy(F.unix_date("week_start_date"))
    before = F.collect_list("value").over(near.rangeBetween(-NEIGHBOUR_DAYS, -1))
    after = F.collect_list("value").over(near.rangeBetween(1, NEIGHBOUR_DAYS))
    judged = values.where("value is not null").withColumn("_near", F.concat(before, after)).where(F.size("_near") >= LEAST_NEIGHBOURS)
    judged = judged.withColumn("baseline", _median(F.col("_near")))
    judged = judged.withColumn("spread", _median(F.transform("_near", lambda v: F.abs(v - F.col("baseline")))))
    return judged.where(F.abs(F.col("value") - F.col("baseline")) > SPREADS * F.col("spread")).select(
        *by, "measure", F.col("value").cast(SUM_MONEY), F.col("baseline").cast("decimal(38,3)"), F.col("spread").cast("decimal(38,4)")
    )


def unusual_location_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location-weeks whose net sales, COGS or labor stand far out."""
    return unusual_weeks(weekly_pnl_of(PnlModel.from_folder(spark, source_dir)), ["net_sales", "cogs", "labor"])


def spread_over_days(amounts: DataFrame, daily: DataFrame) -> DataFrame:
    """Each location's monthly amount split over the month's days: location_key, date, share.

    ``amounts`` has location_key, month (its first day) and cents; ``daily`` has
    location_key, date and weight, a positive number of cents. Days share in
    proportion to their weights, or equally if the month has none. Shares are
    whole cents, rounded down; the cents left over go to the days that lost most
    by it, earlier days first, so the shares add up to the amount.
    """
    weights = daily.withColumn("month", F.trunc("date", "month").cast("date"))
    month = Window.partitionBy("location_key", "month")
    days = F.when(F.col("date").isNotNull(), F.array("date")).otherwise(F.sequence("month", F.last_day("month")))
    due = (
        amounts.join(weights, ["location_key", "month"], "left")
        .select("location_key", "month", F.col("cents").cast("decimal(19,0)").alias("cents"), F.coalesce("weight", F.lit(1)).cast("decimal(18,0)").alias("weight"), F.explode(days).alias("date"))
        .withColumn("_all", F.sum("weight").over(month))
        .withColumn("_lost", F.pmod(F.col("cents") * F.col("weight"), F.col("_all")))
        .withColumn("_whole", ((F.col("cents") * F.col("weight") - F.col("_lost")) / F.col("_all")).cast("decimal(19,0)"))
    )
    place = F.row_number().over(month.orderBy(F.desc("_lost"), "date"))
    extra = F.when(place <= F.col("cents") - F.sum("_whole").over(month), 1).otherwise(0)
    return due.select("location_key", "date", ((F.col("_whole") + extra) * F.lit("0.01").cast("decimal(3,2)")).cast(SUM_MONEY).alias("share"))


def weekly_store_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly profit per location after rent, each month's rent spread over its days by sales."""
    model = PnlModel.from_folder(spark, source_dir)
    by = ["location_key", "week_start_date"]
    cents = lambda amount: (F.sum(amount) * 100).cast("decimal(38,0)")
    rent = (
        model.ledger_fact().where((F.col("account_code") == RENT_ACCOUNT) & F.col("posting_date").isNotNull())
        .groupBy("location_key", F.trunc("posting_date", "month").cast("date").alias("month")).agg((-cents("amount")).alias("cents"))
        .where("cents != 0")
    )
    sales = (
        model.conformed().where("transaction_date is not null")
        .groupBy("location_key", F.col("transaction_date").alias("date")).agg(cents("net_sales").alias("weight")).where("weight > 0")
    )
    shares = spread_over_days(rent, sales).groupBy("location_key", week_start("date").alias("week_start_date")).agg(
        sum_money("share").alias("rent"), F.count_if(F.col("share") != 0).alias("_shares")
    )
    weekly = weekly_pnl_of(model).select(*by, "net_sales", "cogs", "labor", F.lit(1).alias("_rows"))
    found = weekly.unionByName(shares.where("_shares > 0").drop("_shares"), allowMissingColumns=True).groupBy(*by).agg(
        *(sum_money(m).alias(m) for m in ("net_sales", "cogs", "labor")), F.coalesce(sum_money("rent"), F.lit(0).cast(SUM_MONEY)).alias("rent")
    )
    known = {m: F.coalesce(m, F.lit(0)) for m in ("net_sales", "cogs", "labor")}
    return found.withColumn("profit", (known["net_sales"] - known["cogs"] - known["labor"] - F.col("rent")).cast(SUM_MONEY))
