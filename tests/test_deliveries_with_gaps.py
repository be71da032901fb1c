"""Deliveries that are partly empty, smaller than before or lack a column. All rows are made up."""

from __future__ import annotations

import pytest

from tests.conftest import EDGE_ROWS, write_delivery
from tillroll.plans import measures, tables
from tillroll.sources.schemas import EXTRACTS


@pytest.fixture(scope="module")
def no_facts(spark, scratch):
    return write_delivery(spark, f"{scratch}/no_facts", {k: EDGE_ROWS[k] for k in ("dim_locations", "qu_location_crosswalk")})


@pytest.mark.parametrize("job", [
    "current_week_sales", "current_week_sales_by_brand", "rolling_4wk_avg_by_location", "rolling_4wk_avg_by_brand",
    "rolling_avg_trend_daily", "rolling_avg_trend_weekly",
])
def test_time_measures_without_facts_have_no_rows(spark, no_facts, edge, job):
    found = getattr(measures, job)(spark, no_facts)
    assert found.columns == getattr(measures, job)(spark, edge).columns and found.count() == 0


def test_facts_without_rows_read_back(spark, no_facts):
    assert tables.build_sales_fact(spark, no_facts).count() == tables.build_ledger_fact(spark, no_facts).count() == 0


def test_smaller_delivery_replaces_every_week(spark, edge, scratch):
    target = f"{scratch}/replaced_fact"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        tables.build_sales_fact(spark, edge, target)
        few = write_delivery(spark, f"{scratch}/few", {**EDGE_ROWS, "toast_transactions": EDGE_ROWS["toast_transactions"][:1], "qu_transactions": []})
        assert tables.build_sales_fact(spark, few, target).count() == 1
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_later_fiscal_start_keeps_earlier_sales(spark, edge):
    total = lambda **k: measures.fiscal_period_pnl(spark, edge, **k).groupBy().sum("net_sales").first()[0]
    assert total(fiscal_year_start="2024-04-29") == total()


def test_conflicting_crosswalk_fails_the_repair(spark, scratch):
    rows = {**EDGE_ROWS, "qu_location_crosswalk": [(3, "Loc 3", "STR-B01"), (3, "Loc 3", "STR-B09")]}
    with pytest.raises(Exception, match="(?i)crosswalk|conflict|code"):
        tables.repair_location_dimension(spark, write_delivery(spark, f"{scratch}/conflict", rows)).count()


def test_missing_column_fails_before_tables_go(spark, edge, scratch):
    tables.load_extracts(spark, edge, namespace="gaps")
    before = spark.table("gaps.toast_transactions").count()
    folder = write_delivery(spark, f"{scratch}/narrow", EDGE_ROWS)
    spark.createDataFrame([], EXTRACTS["toast_transactions"]).drop("net_sales").write.mode("overwrite").parquet(f"{folder}/toast_transactions.parquet")
    with pytest.raises(ValueError, match="net_sales"):
        tables.load_extracts(spark, folder, namespace="gaps")
    assert spark.table("gaps.toast_transactions").count() == before
