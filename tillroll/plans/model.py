"""The P&L model over one delivery of extracts.

:class:`PnlModel` holds the raw extracts and the repaired location dimension
and hands out the derived frames every report starts from: conformed sales,
the sales and ledger facts, orphans and the calendar. Everything is a lazy
DataFrame; the only eager work is a bounded size check on the dimension (to
decide whether it may be broadcast) and, when a report needs it, one
aggregate that finds the calendar's first and last day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import broadcast_max_rows, fits_broadcast, folder_exists, maybe_broadcast
from tillroll.functions.columns import week_start
from tillroll.operators.calendar import date_dimension
from tillroll.operators.conform import POS_FEEDS, Feed, normalize_feed, orphan_rows, resolve_location, union_all
from tillroll.operators.dimension import CODE_COLUMNS, code_lookup, repair_dimension
from tillroll.operators.ledger import ledger_fact, ledger_orphans
from tillroll.sources.extracts import Extracts

Extra = Callable[[Feed], Mapping[str, Column]]
#: First and last day of a range; an open end is null.
Dates = tuple[dt.date | None, dt.date | None]

#: Stored facts, calendar and dimension as written, for readers that open them later.
STORED = {
    "fct_sales": "location_key bigint, transaction_date date, net_sales decimal(13,2), location_name string, brand string, "
    "region string, week_start_date date",
    "fct_gl": "location_key bigint, posting_date date, account_code int, amount decimal(12,2), cogs_amount decimal(12,2), "
    "labor_amount decimal(12,2), brand string, region string, week_start_date date",
    "dim_date": "date date, week_start_date date",
    "repaired_dimension": "location_key bigint, location_name string, brand string, region string, toast_loc_id string, qu_store_code string",
    "weekly_pnl": "brand string, location_key bigint, week_start_date date, net_sales decimal(38,2), cogs decimal(38,2), labor decimal(38,2), "
    "prime_cost_pct double",
}


def within(rows: DataFrame, date: str, dates: Dates | None) -> DataFrame:
    """``rows`` whose ``date`` lies in the range; all of them without one."""
    low, high = dates or (None, None)
    rows = rows if low is None else rows.where(F.col(date) >= F.lit(low))
    return rows if high is None else rows.where(F.col(date) <= F.lit(high))


def read_stored(spark: SparkSession, model_dir: str, name: str) -> DataFrame:
    """A table written by ``refresh_pnl_model``; one without rows reads too."""
    return spark.read.schema(STORED[name]).parquet(f"{model_dir.rstrip('/')}/{name}")


class PnlModel:
    """Raw extracts plus the derived, location-keyed frames built from them."""

    def __init__(
        self,
        spark: SparkSession,
        extracts: Extracts,
        feeds: Sequence[Feed] = POS_FEEDS,
        dimension: DataFrame | None = None,
        feed_rows: Mapping[str, DataFrame] | None = None,
    ):
        """``dimension`` replaces the repaired dimension, e.g. with a stored copy of it.

        ``feed_rows`` holds the rows of feeds, by feed name, that don't come from the extract of their table.
        """
        self.spark = spark
        self.extracts = extracts
        self.feeds = tuple(feeds)
        if dimension is None:
            dimension = repair_dimension(extracts.dim_locations, extracts.qu_location_crosswalk)
        self.dimension = dimension
        self.feed_rows = dict(feed_rows or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "PnlModel":
        """The model over the extracts in a folder, or the stored one if ``refresh_pnl_model`` wrote the folder."""
        if folder_exists(spark, f"{source_dir.rstrip('/')}/dim_date"):
            return StoredModel(spark, source_dir)
        return cls(spark, Extracts.read(spark, source_dir))

    # -- dimension -----------------------------------------------------------------

    @cached_property
    def small_dimension(self) -> bool:
        """Whether the dimension is proven small enough to broadcast to the fact scans."""
        return fits_broadcast(self.extracts.dim_locations, broadcast_max_rows(self.spark))

    def lookup(self, code_columns: Sequence[str], attributes: Sequence[str] = ()) -> DataFrame:
        """Code -> location lookup over ``code_columns``, broadcast when proven small."""
        return maybe_broadcast(code_lookup(self.dimension, code_columns, attributes), self.small_dimension)

    # -- POS feeds ------------------------------------------------------------------

    def feed_frame(self, feed: Feed) -> DataFrame:
        return self.feed_rows[feed.name] if feed.name in self.feed_rows else getattr(self.extracts, feed.table)

    def normalized(self, feed: Feed, extra: Extra | None = None) -> DataFrame:
        return normalize_feed(self.feed_frame(feed), feed, extra(feed) if extra else None)

    def resolved(self, feed: Feed, attributes: Sequence[str] = (), extra: Extra | None = None) -> DataFrame:
        """One feed's rows joined to the locations holding their code."""
        lookup = self.lookup([feed.dim_code], attributes)
        return resolve_location(self.normalized(feed, extra), lookup)

    def conformed(self, attributes: Sequence[str] = (), extra: Extra | None = None, dates: Dates | None = None) -> DataFrame:
        """Conformed net sales: every POS row once per matching location, all feeds.

        Columns ``location_key, transaction_date, net_sales``, then the requested
        dimension ``attributes`` and ``extra`` feed columns. ``dates`` keeps only
        a range of business days, ends included.
        """
        extra_names = list(extra(self.feeds[0]).keys()) if extra else []
        cols = ["location_key", "transaction_date", "net_sales", *attributes, *extra_names]
        return within(union_all([self.resolved(f, attributes, extra).select(*cols) for f in self.feeds]), "transaction_date", dates)

    def orphans(self, feed: Feed, extra: Extra | None = None) -> DataFrame:
        """One feed's normalized rows that match no location (null codes included)."""
        return orphan_rows(self.normalized(feed, extra), self.lookup([feed.dim_code]))

    def sales_fact(self) -> DataFrame:
        """Conformed sales with the location's name, brand, region and Monday week."""
        return self.conformed(("location_name", "brand", "region")).select(
            "location_key",
            "transaction_date",
            week_start("transaction_date").alias("week_start_date"),
            "net_sales",
            "location_name",
            "brand",
            "region",
        )

    # -- ledger -----------------------------------------------------------------------

    def ledger_fact(self, dates: Dates | None = None) -> DataFrame:
        """Postings resolved through either POS code, costs positive and split; of a range of days if ``dates`` is given."""
        return within(ledger_fact(self.extracts.r365_gl_entries, self.lookup(CODE_COLUMNS, ("brand", "region"))), "posting_date", dates)

    def ledger_orphans(self) -> DataFrame:
        return ledger_orphans(self.extracts.r365_gl_entries, self.lookup(CODE_COLUMNS))

    # -- calendar ----------------------------------------------------------------------

    def fact_dates(self) -> DataFrame:
        """Business dates of every conformed sale and matched posting (one column ``d``)."""
        parts = [
            self.normalized(f)
            .join(self.lookup([f.dim_code]), F.col("source_code") == F.col("_code"), "left_semi")
            .select(F.col("transaction_date").alias("d"))
            for f in self.feeds
        ]
        gl = self.extracts.r365_gl_entries
        parts.append(
            gl.join(self.lookup(CODE_COLUMNS), gl["location_code"] == F.col("_code"), "left_semi").select(
                F.col("posting_date").alias("d")
            )
        )
        return union_all(parts)

    @cached_property
    def calendar_bounds(self) -> tuple[dt.date, dt.date] | None:
        """Earliest and latest non-null date among conformed sales and matched postings.

        One aggregate whose one-row result comes back to the driver, so that
        later date filters are literals the Parquet scans can push down.
        """
        row = self.fact_dates().agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
        if row is None or row["lo"] is None:
            return None
        return row["lo"], row["hi"]

    def holds_day(self, day: dt.date) -> bool:
        """Whether the calendar has ``day``; facts are read only until one is found on either side of it."""
        facts = self.fact_dates()
        return not any(facts.where(side).isEmpty() for side in (F.col("d") >= F.lit(day), F.col("d") <= F.lit(day)))

    def calendar_span(self, start: dt.date | None = None, end: dt.date | None = None) -> tuple[dt.date, dt.date] | None:
        """The reporting span: explicit ends where given, else the facts' own bounds."""
        if start is not None and end is not None:
            return start, end
        bounds = self.calendar_bounds
        if bounds is None:
            return None
        return (start or bounds[0], end or bounds[1])

    def calendar(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        span = self.calendar_span(start, end)
        if span is None:
            return self.spark.createDataFrame([], "date date, week_start_date date")
        return date_dimension(self.spark, *span)


class StoredModel(PnlModel):
    """The model read from the tables of ``refresh_pnl_model``.

    It serves the reports on conformed sales, costs and the calendar, which
    then read the weeks that they need and no raw extract.
    """

    def __init__(self, spark: SparkSession, model_dir: str):
        self.spark, self.model_dir = spark, model_dir

    @cached_property
    def dimension(self) -> DataFrame:
        return read_stored(self.spark, self.model_dir, "repaired_dimension")

    def _weeks(self, name: str, date: str, dates: Dates | None) -> DataFrame:
        """A fact's rows of a range of days. The weeks are named too, as they are the folders that get read."""
        low, high = dates or (None, None)
        monday = low and low - dt.timedelta(days=low.weekday())
        return within(within(read_stored(self.spark, self.model_dir, name), "week_start_date", (monday, high)), date, dates)

    def conformed(self, attributes: Sequence[str] = (), extra: Extra | None = None, dates: Dates | None = None) -> DataFrame:
        if extra:
            raise ValueError("the stored model has no further columns of the feeds; give the folder of the extracts")
        return self._weeks("fct_sales", "transaction_date", dates).select("location_key", "transaction_date", "net_sales", *attributes)

    def ledger_fact(self, dates: Dates | None = None) -> DataFrame:
        return self._weeks("fct_gl", "posting_date", dates)

    def fact_dates(self) -> DataFrame:
        """The stored calendar has every day between the facts' first and last."""
        return read_stored(self.spark, self.model_dir, "dim_date").select(F.col("date").alias("d"))
