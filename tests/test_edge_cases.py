"""Exact results on the hand-made edge delivery (see ``conftest.EDGE_ROWS``)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import D, day
from tillroll.operators.dimension import repair_dimension
from tillroll.plans import conformance, measures, quality
from tillroll.sources.schemas import DIM_LOCATIONS, QU_LOCATION_CROSSWALK


def rows_of(tuples):
    return sorted(tuples, key=str)


def rows(df, *cols):
    return rows_of(tuple(r[c] for c in cols) for r in df.collect())


def test_sales_by_brand_after_repair(spark, edge):
    got = rows(conformance.sales_by_brand(spark, edge), "brand", "transactions", "net_sales")
    assert got == [("Brand A", 8, D("1210.00")), ("Brand B", 3, D("180.00"))]


def test_mapping_coverage_counts_missing_codes(spark, edge):
    got = rows(quality.mapping_coverage(spark, edge).where("brand = 'Brand B' AND code_column = 'qu_store_code'"),
               "locations", "mapped", "still_missing")
    assert got == [(2, 1, 1)]


def test_orphan_codes_include_unmapped_and_null(spark, edge):
    got = rows(quality.orphan_codes(spark, edge).where("feed = 'qu'"), "source_code")
    assert got == rows_of([(None,), ("STR-B02",)])


def test_validation_balances_rows_and_amounts(spark, edge):
    r = conformance.conformed_sales_validation(spark, edge).first()
    assert (r.toast_rows, r.qu_rows, r.conformed_rows) == (9, 5, 11)
    assert (r.toast_orphans, r.qu_orphans) == (1, 2)
    assert (r.toast_net, r.qu_net, r.conformed_net, r.difference) == (D("1280.00"), D("270.00"), D("1390.00"), D("160.00"))


def test_revenue_before_and_after_repair(spark, edge):
    got = rows(conformance.brand_revenue_before_after(spark, edge), "phase", "brand", "transactions", "net_sales")
    assert got == rows_of([
        ("after", "Brand B", 3, D("180.00")),
        ("after", None, 2, D("90.00")),
        ("before", None, 5, D("270.00")),
    ])


def test_weekly_pnl(spark, edge):
    got = rows(measures.weekly_pnl(spark, edge),
               "location_key", "week_start_date", "net_sales", "cogs", "labor", "prime_cost_pct")
    assert got == rows_of([
        (1, day("2024-04-01"), D("250.00"), D("50.00"), D("50.00"), 0.40),
        (1, day("2024-04-08"), D("200.00"), D("70.00"), None, 0.35),
        (1, day("2024-04-22"), D("300.00"), None, None, None),
        (1, day("2024-04-29"), D("460.00"), None, None, None),
        (2, day("2024-04-15"), D("0.00"), None, D("30.00"), None),
        (3, day("2024-04-01"), D("100.00"), D("31.00"), D("27.00"), 0.58),
        (3, day("2024-04-15"), None, None, D("15.00"), None),
        (3, day("2024-04-29"), D("80.00"), None, None, None),
    ])


def test_prime_cost_by_brand_is_recomputed_per_level(spark, edge):
    got = {r.brand: (r.cogs + r.labor, r.net_sales)
           for r in measures.prime_cost_pct_by_brand(spark, edge).collect()}
    assert got == {"Brand A": (D("200.00"), D("1210.00")), "Brand B": (D("73.00"), D("180.00")),
                   None: (D("273.00"), D("1390.00"))}


def test_current_week_is_the_anchor_week(spark, edge):
    got = rows(measures.current_week_sales(spark, edge), "location_key", "week_start_date", "net_sales")
    assert got == [(1, day("2024-04-29"), D("460.00")), (3, day("2024-04-29"), D("80.00"))]
    # A mid-week as-of date still reports the whole week, days after it included.
    got = rows(measures.current_week_sales(spark, edge, as_of="2024-04-02"), "location_key", "net_sales")
    assert got == [(1, D("250.00")), (3, D("100.00"))]


@pytest.mark.parametrize("anchor, expected", [
    ("2024-04-07", (D("250.00"), 1, 250.0)),
    ("2024-04-28", (D("750.00"), 3, 250.0)),
    ("2024-05-01", (D("950.00"), 4, 237.5)),
    ("2024-05-05", (D("960.00"), 3, 320.0)),
])
def test_rolling_average_per_location(spark, edge, anchor, expected):
    got = {r.location_key: (r.sales_in_range, r.weeks, r.avg_weekly_sales)
           for r in measures.rolling_4wk_avg_by_location(spark, edge, anchor=anchor).collect()}
    assert got[1] == expected
    assert 4 not in got


def test_rolling_average_zero_week_counts_and_null_is_ignored(spark, edge):
    got = {r.location_key: (r.sales_in_range, r.weeks)
           for r in measures.rolling_4wk_avg_by_location(spark, edge, anchor="2024-04-28").collect()}
    assert got[2] == (D("0.00"), 1)
    got = {r.location_key: (r.sales_in_range, r.weeks)
           for r in measures.rolling_4wk_avg_by_location(spark, edge, anchor="2024-05-01").collect()}
    assert got[3] == (D("80.00"), 1)


def test_brand_average_counts_brand_weeks(spark, edge):
    got = {r.brand: (r.sales_in_range, r.weeks, r.avg_weekly_sales)
           for r in measures.rolling_4wk_avg_by_brand(spark, edge, anchor="2024-05-01").collect()}
    assert got["Brand A"] == (D("950.00"), 5, 190.0)


def _dimension(spark):
    return spark.createDataFrame([(3, "Loc 3", "Brand B", "West", None), (5, "Loc 5", "Brand B", "West", None)],
                                 DIM_LOCATIONS)


def test_repair_is_idempotent_and_keeps_rows(spark):
    crosswalk = spark.createDataFrame([(3, "Loc 3", "STR-B01"), (3, "Loc 3", "STR-B01")], QU_LOCATION_CROSSWALK)
    once = repair_dimension(_dimension(spark), crosswalk)
    twice = repair_dimension(once.drop("qu_store_code").join(once.select("location_key", "qu_store_code"),
                                                            "location_key"), crosswalk)
    assert rows(once, "location_key", "qu_store_code") == [(3, "STR-B01"), (5, None)]
    assert rows(twice, "location_key", "qu_store_code") == rows(once, "location_key", "qu_store_code")


def test_null_crosswalk_code_overwrites(spark):
    dim = _dimension(spark).withColumn("qu_store_code", F.lit("OLD"))
    crosswalk = spark.createDataFrame([(3, "Loc 3", None)], QU_LOCATION_CROSSWALK)
    assert rows(repair_dimension(dim, crosswalk), "location_key", "qu_store_code") == [(3, None), (5, "OLD")]


def test_conflicting_crosswalk_fails(spark):
    crosswalk = spark.createDataFrame([(3, "Loc 3", "STR-B01"), (3, "Loc 3", "STR-B09")], QU_LOCATION_CROSSWALK)
    with pytest.raises(PySparkException, match="more than one code"):
        repair_dimension(_dimension(spark), crosswalk).collect()


def test_money_stays_decimal(spark, edge):
    df = conformance.conform_net_sales(spark, edge)
    assert str(df.schema["net_sales"].dataType) == "DecimalType(13,2)"
    assert isinstance(df.first().net_sales, Decimal)
