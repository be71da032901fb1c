"""Reports with no reference SQL, checked against reports that have it, brute force or error bounds."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tillroll.plans import conformance, measures, tables


@pytest.fixture(scope="module", params=["smallest", "odd", "edge"])
def delivery(request):
    return request.getfixturevalue(request.param)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


def _by(df, keys, cols):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in cols) for r in df.collect()}


def _same_maps(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for k in want:
        assert all(_close(x, y) for x, y in zip(got[k], want[k])), (k, got[k], want[k])


def test_pnl_report_levels_agree_with_their_reports(spark, delivery):
    report = measures.pnl_report(spark, delivery)
    cols = ["net_sales", "cogs", "labor", "prime_cost_pct"]
    locations = report.where("level = 'location'")
    _same_maps(_by(locations, ["location_key"], cols),
               _by(measures.prime_cost_pct_by_location(spark, delivery), ["location_key"], cols))
    brands = report.where("level <> 'location'")
    _same_maps(_by(brands, ["level", "brand"], cols),
               _by(measures.prime_cost_pct_by_brand(spark, delivery), ["level", "brand"], cols))

    current = _by(measures.current_week_sales(spark, delivery), ["location_key"], ["net_sales"])
    rolling = _by(measures.rolling_4wk_avg_by_location(spark, delivery), ["location_key"], ["avg_weekly_sales"])
    for r in locations.collect():
        assert _close(r.current_week_sales, current.get((r.location_key,), (None,))[0])
        assert _close(r.avg_weekly_sales, rolling.get((r.location_key,), (None,))[0])
    current = _by(measures.current_week_sales_by_brand(spark, delivery), ["brand"], ["net_sales"])
    rolling = _by(measures.rolling_4wk_avg_by_brand(spark, delivery), ["brand"], ["avg_weekly_sales"])
    for r in report.where("level = 'brand'").collect():
        assert _close(r.current_week_sales, current.get((r.brand,), (None,))[0])
        assert _close(r.avg_weekly_sales, rolling.get((r.brand,), (None,))[0])


def test_pnl_report_brand_filter_keeps_that_brands_locations(spark, smallest):
    whole = measures.pnl_report(spark, smallest).where("level = 'location'")
    brand = whole.select("brand").where(F.col("brand").isNotNull()).first().brand
    sliced = measures.pnl_report(spark, smallest, brand=brand)
    cols = ["net_sales", "cogs", "labor", "prime_cost_pct", "current_week_sales", "avg_weekly_sales"]
    _same_maps(_by(sliced.where("level = 'location'"), ["location_key"], cols),
               _by(whole.where(F.col("brand") == brand), ["location_key"], cols))
    assert {r.level for r in sliced.collect()} == {"total", "brand", "location"}


def _fiscal(day: dt.date, start: dt.date):
    """Fiscal year, period and period bounds of a 4-4-5 calendar of 52-week years."""
    week = (day - start).days // 7
    year, in_year = divmod(week, 52)
    quarter, in_quarter = divmod(in_year, 13)
    period = 0 if in_quarter < 4 else 1 if in_quarter < 8 else 2
    first = year * 52 + quarter * 13 + (0, 4, 8)[period]
    length = 5 if period == 2 else 4
    return (year + 1, quarter * 3 + period + 1, start + dt.timedelta(weeks=first),
            start + dt.timedelta(weeks=first + length) - dt.timedelta(days=1))


def test_fiscal_periods_match_brute_force(spark, delivery):
    daily = measures.drill_across_location_day(spark, delivery).collect()
    if not daily:
        return
    first = min(r.date for r in daily)
    start = first - dt.timedelta(days=first.weekday())
    want = defaultdict(lambda: [None, None, None])
    for r in daily:
        acc = want[(r.location_key, *_fiscal(r.date, start))]
        for i, v in enumerate((r.net_sales, r.cogs, r.labor)):
            if v is not None:
                acc[i] = v if acc[i] is None else acc[i] + v
    got = _by(measures.fiscal_period_pnl(spark, delivery),
              ["location_key", "fiscal_year", "fiscal_period", "period_start_date", "period_end_date"],
              ["net_sales", "cogs", "labor"])
    _same_maps(got, {k: tuple(v) for k, v in want.items()})


def test_approx_distinct_ids_within_ten_percent(spark, delivery):
    exact = duck(delivery).sql("""
        WITH xw AS (SELECT location_key, max(qu_store_code) AS code FROM qu_location_crosswalk
                    WHERE location_key IS NOT NULL GROUP BY location_key),
        rows AS (
            SELECT d.location_key, t.transaction_date AS day, t.transaction_id AS id
            FROM toast_transactions t JOIN dim_locations d ON d.toast_loc_id = t.location_id
            UNION ALL
            SELECT d.location_key, q.order_date, q.order_id
            FROM qu_transactions q JOIN xw x ON x.code = q.store_code
            JOIN dim_locations d ON d.location_key = x.location_key
        )
        SELECT location_key, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS n, count(DISTINCT id) AS ids
        FROM rows WHERE day IS NOT NULL GROUP BY ALL
    """).fetchall()
    want = {(k, w): (n, ids) for k, w, n, ids in exact}
    got = _by(measures.approx_distinct_checks_by_location_week(spark, delivery),
              ["location_key", "week_start_date"], ["exact_rows", "approx_distinct_ids"])
    assert got.keys() == want.keys()
    for key, (n, ids) in want.items():
        assert got[key][0] == n
        assert abs(got[key][1] - ids) <= 0.1 * ids, (key, got[key], ids)


def test_approx_quantiles_within_rank_bounds(spark, delivery):
    rows = conformance.conform_net_sales(spark, delivery).where(
        F.col("transaction_date").isNotNull() & F.col("net_sales").isNotNull()
    ).collect()
    groups = defaultdict(list)
    for r in rows:
        monday = r.transaction_date - dt.timedelta(days=r.transaction_date.weekday())
        groups[(r.location_key, monday)].append(r.net_sales)
    got = _by(measures.approx_ticket_quantiles_by_location_week(spark, delivery),
              ["location_key", "week_start_date"], ["checks", "p50", "p90"])
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key][0] == n
        for q, value in ((0.5, got[key][1]), (0.9, got[key][2])):
            low = max(1, math.floor(q * n - 0.01 * n))
            high = min(n, math.ceil(q * n + 0.01 * n))
            assert values[low - 1] <= value <= values[high - 1], (key, q, value)


def test_refresh_writes_the_same_tables_as_the_reports(spark, smallest, scratch):
    target = f"{scratch}/model-refresh"
    counts = {r.table_name: r.row_count for r in tables.refresh_pnl_model(spark, smallest, target=target).collect()}
    expected = {
        "repaired_dimension": tables.repair_location_dimension(spark, smallest),
        "validation": conformance.conformed_sales_validation(spark, smallest),
        "fct_sales": tables.build_sales_fact(spark, smallest, target=f"{scratch}/model-sales"),
        "fct_gl": tables.build_ledger_fact(spark, smallest, target=f"{scratch}/model-gl"),
        "weekly_pnl": measures.weekly_pnl(spark, smallest),
    }
    for name, report in expected.items():
        stored = spark.read.parquet(f"{target}/{name}").select(*report.columns)
        assert stored.exceptAll(report).count() == 0 and report.exceptAll(stored).count() == 0, name
        assert counts[name] == report.count()
    calendar = spark.read.parquet(f"{target}/dim_date")
    assert calendar.count() == counts["dim_date"] == calendar.select("date").distinct().count()

    again = {r.table_name: r.row_count for r in tables.refresh_pnl_model(spark, smallest, target=target).collect()}
    assert again == counts


def test_money_sums_are_exact(spark, smallest):
    total = measures.pnl_report(spark, smallest).where("level = 'total'").first().net_sales
    assert isinstance(total, Decimal)
