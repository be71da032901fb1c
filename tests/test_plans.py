"""Plan shape: the reports stay JVM-side, never pair rows, and push work to the scans."""

from __future__ import annotations

import pytest

from tillroll.plans import conformance, measures, quality

REPORTS = [
    conformance.conform_net_sales,
    conformance.sales_by_brand,
    conformance.conformed_sales_validation,
    measures.weekly_pnl,
    measures.prime_cost_pct_by_brand,
    measures.pnl_report,
    measures.current_week_vs_rolling_avg,
    measures.rolling_avg_trend_daily,
    measures.fiscal_period_pnl,
    quality.unmapped_revenue_by_code,
    quality.duplicate_transaction_ids,
    quality.near_match_orphan_codes,
]

ROW_AT_A_TIME = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_and_no_pairing(spark, smallest, report):
    plan = plan_text(report(spark, smallest))
    for node in ROW_AT_A_TIME + PAIRING:
        assert node not in plan, node


# Nodes that may feed a single-partition exchange: each sends at most a few
# rows per task (a partial global aggregate or a per-task top-k).
BOUNDED_FEEDS = ("HashAggregate(keys=[]", "ObjectHashAggregate(keys=[]", "TakeOrderedAndProject", "LocalLimit")


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_only_bounded_rows_reach_one_task(spark, smallest, report):
    """A window or sort without a partition key would pull a whole fact into one task."""
    lines = plan_text(report(spark, smallest)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert any(node in child for node in BOUNDED_FEEDS), child


def test_scans_read_only_needed_columns(spark, smallest):
    plan = plan_text(conformance.sales_by_brand(spark, smallest))
    # Sales by brand needs only the net-sales feed's code and amount, not its date or ids.
    assert "ReadSchema: struct<location_id:string,net_sales:decimal(12,2)>" in plan
    assert "ReadSchema: struct<store_code:string,gross_sales:decimal(12,2),promo_deductions:decimal(12,2)>" in plan


def test_date_range_reaches_the_scan(spark, smallest):
    plan = plan_text(measures.pnl_report(spark, smallest, start="1998-01-05", end="1998-03-29"))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan
    assert "GreaterThanOrEqual(posting_date" in plan


def test_brand_filter_reaches_the_dimension_scan(spark, smallest):
    plan = plan_text(measures.pnl_report(spark, smallest, brand="Lantern Noodle"))
    assert "EqualTo(brand,Lantern Noodle)" in plan
