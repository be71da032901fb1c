"""Reports read from the stored model equal those on raw extracts, and read only the weeks that they need."""

from __future__ import annotations

import re

import pytest

from tillroll.plans import measures, tables

CALENDAR_REPORTS = [
    (measures.current_week_sales, {}), (measures.current_week_sales_by_brand, {"region": "West"}), (measures.rolling_4wk_avg_by_location, {}),
    (measures.rolling_4wk_avg_by_brand, {"anchor": "2024-04-20"}), (measures.rolling_avg_trend_daily, {}), (measures.rolling_avg_trend_weekly, {}),
    (measures.current_week_vs_rolling_avg, {}), (measures.pnl_report, {}), (measures.fiscal_period_pnl, {}), (measures.comparable_store_sales, {}),
    (measures.weekly_pnl, {}),
]
RANGES = [("2025-03-05", "2025-04-10"), (None, "2025-04-10"), ("2025-12-20", "2027-01-01"), ("2024-01-01", "2024-02-01")]


@pytest.fixture(scope="module", params=["smallest", "edge"])
def both(request, spark, scratch):
    folder = request.getfixturevalue(request.param)
    path = f"{scratch}/stored_{request.param}"
    tables.refresh_pnl_model(spark, folder, path)
    return folder, path


def rows_of(df) -> list[str]:
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("report, options", CALENDAR_REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_stored_model_gives_the_same_report(spark, both, report, options):
    raw, stored = both
    assert rows_of(report(spark, stored, **options)) == rows_of(report(spark, raw, **options))


@pytest.mark.parametrize("start, end", RANGES)
def test_a_dated_report_is_the_same_with_and_without_a_look_at_the_calendar(spark, both, start, end, monkeypatch):
    raw, stored = both
    found = rows_of(measures.pnl_report(spark, raw, start=start, end=end))
    assert rows_of(measures.pnl_report(spark, stored, start=start, end=end)) == found
    monkeypatch.setattr(measures.PnlModel, "holds_day", lambda self, day: False)
    assert rows_of(measures.pnl_report(spark, raw, start=start, end=end)) == found


def test_a_one_week_report_reads_only_its_weeks(spark, both):
    _, stored = both
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    for report in (measures.current_week_sales, measures.rolling_4wk_avg_by_location, measures.pnl_report):
        options = {"start": "2025-04-07", "end": "2025-04-13"} if report is measures.pnl_report else {}
        plan = report(spark, stored, **options)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line and "fct_" in line]
        assert scans
        for scan in scans:
            assert re.search(r"PartitionFilters: \[.*week_start_date#\d+ >= .*week_start_date#\d+ <= ", scan), scan


def test_a_dated_report_on_extracts_does_not_look_for_the_ends_of_the_calendar(spark, smallest, monkeypatch):
    monkeypatch.setattr(measures.PnlModel, "calendar_bounds", property(lambda self: pytest.fail("all facts were read for the calendar")))
    assert measures.pnl_report(spark, smallest, start="2025-04-07", end="2025-04-13").count() > 0
