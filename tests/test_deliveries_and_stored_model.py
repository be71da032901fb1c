"""Deliveries applied to stored sales, CSV deliveries, a further feed and reports on the stored model. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import EDGE_ROWS, D, day, write_delivery
from tillroll.operators.conform import POS_FEEDS, Feed
from tillroll.plans import conformance, deliveries, measures, stored, tables
from tillroll.plans.model import PnlModel
from tillroll.sources.extracts import Extracts
from tillroll.sources.schemas import EXTRACTS


def rows_of(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_a_delivery_applied_twice_counts_once(spark, scratch):
    folder = write_delivery(spark, f"{scratch}/arrivals", EDGE_ROWS)
    sale = lambda code, date, net, received: ("t", code, date and day(date), net, D("0.00"), 1, day(received))
    toast = [
        sale("LOC-01", "2024-04-01", D("10.00"), "2024-04-02"), sale("LOC-01", "2024-04-08", D("7.00"), "2024-04-09"),
        sale("LOC-01", "2024-04-03", D("5.00"), "2024-05-01"), sale("LOC-01", "2024-04-03", D("5.00"), "2024-05-01"),
        sale("LOC-02", "2024-04-30", None, "2024-05-02"), sale("LOC-01", None, D("1.00"), "2024-05-02"), sale("LOC-99", "2024-04-01", D("1.00"), "2024-05-01"),
    ]
    for name, rows in (("toast", toast), ("qu", [])):
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXTRACTS[f"{name}_transactions"])
        spark.createDataFrame(rows, f"{fields}, received_date date").write.parquet(f"{folder}/{name}_deliveries.parquet")
    expected = {(1, day("2024-04-01"), 2, D("10.00"), D("20.00")), (2, day("2024-04-29"), 1, None, None)}
    for _ in range(2):
        assert rows_of(deliveries.apply_new_deliveries(spark, folder, "2024-05-01", f"{scratch}/by_delivery")) == expected
        assert spark.read.parquet(f"{scratch}/by_delivery").count() == 6


def csv_delivery(folder, **changed: str) -> str:
    files = {
        "dim_locations": 'brand,location_key,location_name,region,toast_loc_id\n"A, ""B""",1," two\r\nlines ",NA,\n,2,Łódź,"",x\\\n',
        "qu_location_crosswalk": "location_key,location_name,qu_store_code\n",
        "toast_transactions": "transaction_id,location_id,transaction_date,net_sales,discount_amount,covers\nt,x,2024-04-01,-1.5,,2\nt,x,2024-04-01,2,,2\n",
        "qu_transactions": "order_id,store_code,order_date,gross_sales,promo_deductions,guest_count\n",
        "r365_gl_entries": "entry_id,location_code,account_code,account_name,posting_date,amount\n",
    }
    folder.mkdir()
    for name, text in {**files, **changed}.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def test_csv_values_survive_and_faults_change_nothing(spark, tmp_path):
    found = rows_of(deliveries.load_csv_delivery(spark, csv_delivery(tmp_path / "good")))
    assert ("toast_transactions", "net_sales", 2, 2, 2, D("0.50")) in found
    assert ("toast_transactions", "covers", 2, 2, 1, D("4.00")) in found
    assert ("toast_transactions", "discount_amount", 2, 0, 0, None) in found
    assert ("qu_transactions", "order_id", 0, 0, 0, None) in found
    assert len(found) == sum(len(s) for s in EXTRACTS.values())
    table = spark.table("tillroll_csv.dim_locations")
    loaded = {(1, " two\r\nlines ", 'A, "B"', "NA", None), (2, "Łódź", None, None, "x\\")}
    assert rows_of(table) == loaded
    head = "location_key,location_name,qu_store_code"
    for i, fault in enumerate((f"{head},more\n", "location_key,location_name\n", f"{head}\nx,a,b\n")):
        with pytest.raises(Exception, match="columns|can't be"):
            deliveries.load_csv_delivery(spark, csv_delivery(tmp_path / str(i), qu_location_crosswalk=fault))
    for i, value in enumerate(("2024-4-01,1.00", "2024-04-31,1.00", "2024-04-01,1.005", "2024-04-01,99999999999.00")):
        text = f"transaction_id,location_id,transaction_date,net_sales,discount_amount,covers\nt,x,{value},,\n"
        with pytest.raises(Exception, match="can't be"):
            deliveries.load_csv_delivery(spark, csv_delivery(tmp_path / f"v{i}", toast_transactions=text))
    assert rows_of(spark.table("tillroll_csv.dim_locations")) == loaded


def test_a_third_feed_needs_only_a_description(spark, edge):
    extracts = Extracts.read(spark, edge)
    third = Feed(name="third", table="none", code_column="shop", date_column="on", dim_code="third_code", net_column="amount")
    sales = spark.createDataFrame([("s", day("2024-04-01"), D("3.00")), ("?", None, D("9.00"))], "shop string, on date, amount decimal(12,2)")
    dimension = PnlModel(spark, extracts).dimension.selectExpr("*", "if(location_key = 4, 's', null) third_code")
    found = conformance.sales_by_feed_and_brand(PnlModel(spark, extracts, (*POS_FEEDS, third), dimension, {"third": sales}))
    assert rows_of(found) == {("toast", "Brand A", 8, D("1210.00")), ("qu", "Brand B", 3, D("180.00")), ("third", "Brand B", 1, D("3.00"))}


def test_stored_trend_equals_the_reports_on_raw_extracts(spark, smallest, scratch):
    tables.refresh_pnl_model(spark, smallest, f"{scratch}/stored_model")
    start, end = dt.date(2025, 3, 5), dt.date(2025, 4, 10)
    trend = stored.stored_trend(spark, f"{scratch}/stored_model", start, end, brand="Ridgeway Grill")
    found = {(r["region"], r["week_start_date"]): r for r in trend.collect()}
    model = PnlModel.from_folder(spark, smallest)
    sales = [r for r in model.sales_fact().where("brand = 'Ridgeway Grill' and transaction_date is not null").collect()]
    costs = [r for r in model.ledger_fact().where("brand = 'Ridgeway Grill' and posting_date is not null").collect()]
    keys = {(r["region"], r["week_start_date"]) for r in sales if start <= r["transaction_date"] <= end}
    assert set(found) == keys | {(r["region"], r["week_start_date"]) for r in costs if start <= r["posting_date"] <= end}
    for (region, week), row in found.items():
        own = [r for r in sales if r["region"] == region and r["net_sales"] is not None]
        in_week = [r["net_sales"] for r in own if r["week_start_date"] == week and start <= r["transaction_date"] <= end]
        assert row["net_sales"] == (sum(in_week) if in_week else None)
        anchor = min(week + dt.timedelta(days=6), end)
        reach = [r for r in own if anchor - dt.timedelta(days=28) < r["transaction_date"] <= anchor]
        weeks = {r["week_start_date"] for r in reach}
        average = float(sum(r["net_sales"] for r in reach)) / len(weeks) if weeks else None
        assert row["avg_weekly_sales"] == (average if average is None else pytest.approx(average))


def test_stored_trend_reads_only_its_weeks(spark, edge, scratch):
    # The calendar ends on May 3rd: 1010.00 over five weeks, of which one sums to zero.
    trend = stored.stored_model_trend(spark, edge, None, start="2024-04-29", end="2024-05-05", target=f"{scratch}/edge_model")
    assert rows_of(trend.select("region", "net_sales", "avg_weekly_sales")) == {("East", D("460.00"), 202.0), ("West", D("80.00"), 80.0)}
    plan = trend._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(week_start_date" in plan
