"""Versions of weekly sales, re-sent checks, location history, unusual weeks and store profit against plain Python."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import median

import pytest

from tests.conftest import D, day
from tillroll.operators.conform import POS_FEEDS
from tillroll.plans import deliveries, history, measures, review
from tillroll.plans.model import PnlModel
from tillroll.sources.extracts import read_deliveries


def monday(date: dt.date) -> dt.date:
    return date - dt.timedelta(days=date.weekday())


def total(values) -> Decimal | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


@pytest.fixture(scope="module", params=["smallest", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_versions_show_the_sales_known_on_any_day(spark, folder, scratch):
    by_week = defaultdict(list)
    for r in deliveries.delivered_sales(spark, folder).collect():
        if r["transaction_date"]:
            by_week[r["location_key"], monday(r["transaction_date"])].append((r["received_date"], r["net_sales"]))
    want = {}
    for key, rows in by_week.items():
        days = sorted({received for received, _ in rows})
        for known_from, following in zip(days, [*days[1:], None], strict=True):
            known = [net for received, net in rows if received <= known_from]
            want[*key, known_from, following and following - dt.timedelta(days=1)] = (len(known), total(known))
    path = f"{scratch}/versions_{uuid.uuid4().hex}"
    found = {tuple(r)[:4]: tuple(r)[4:] for r in deliveries.weekly_sales_versions(spark, folder, target=path).collect()}
    assert found == want
    on = dt.date(2025, 6, 17)
    valid = {k: v for k, v in want.items() if k[2] <= on and (k[3] is None or k[3] >= on)}
    assert valid and {tuple(r)[:4]: tuple(r)[4:] for r in deliveries.weekly_sales_versions(spark, folder, on, path).collect()} == valid


def test_every_check_counts_once(spark, folder):
    dimension = PnlModel.from_folder(spark, folder).dimension.collect()
    everything, counted = defaultdict(list), defaultdict(list)
    for feed in POS_FEEDS:
        checks = defaultdict(list)
        for r in read_deliveries(spark, folder, feed.name).collect():
            checks[r[feed.id_column]].append(r)
        for rows in checks.values():
            last = max(r["received_date"] for r in rows)
            latest = {tuple(r): r for r in rows if r["received_date"] == last}.values()
            for kept, into in ((rows, everything), (latest, counted)):
                for r in kept:
                    if feed.net_column:
                        net = r["net_sales"]
                    else:
                        net = None if None in (r["gross_sales"], r["promo_deductions"]) else r["gross_sales"] - r["promo_deductions"]
                    for place in dimension:
                        if r[feed.code_column] is not None and r[feed.code_column] == place[feed.dim_code] and r[feed.date_column]:
                            into[place["location_key"], monday(r[feed.date_column])].append(net)
    want = {
        (*key, len(counted[key]), total(counted[key]), len(nets) - len(counted[key]), (total(nets) or 0) - (total(counted[key]) or 0))
        for key, nets in everything.items()
    }
    assert {tuple(r) for r in deliveries.sales_without_resent_checks(spark, folder).collect()} == want
    assert any(row[4] for row in want)


def test_periods_never_overlap_and_skip_snapshots_without_changes(spark):
    dated = lambda key, region, date: (key, region, day(date))
    rows = [dated(1, r, d) for r, d in (("a", "2025-01-01"), ("a", "2025-02-01"), ("b", "2025-03-01"), ("a", "2025-04-01"))]
    rows += [dated(2, None, "2025-01-01"), dated(2, None, "2025-02-01"), dated(2, None, "2025-04-01"), dated(3, "c", "2025-04-01")]
    snapshots = spark.createDataFrame(rows, "location_key long, region string, snapshot_date date")
    found = {tuple(r) for r in history.validity_periods(snapshots, "location_key", ["region"]).collect()}
    assert found == {
        (1, "a", None, day("2025-02-28")), (1, "b", day("2025-03-01"), day("2025-03-31")), (1, "a", day("2025-04-01"), None),
        (2, None, None, day("2025-02-28")), (2, None, day("2025-04-01"), None), (3, "c", day("2025-04-01"), None),
    }


def test_sales_count_for_the_region_of_their_day(spark, folder):
    dimension = PnlModel.from_folder(spark, folder).dimension.select("location_key", "region").distinct()
    moved = dimension.selectExpr("location_key", "if(location_key % 2 = 0, 'New', region) region", "date'2025-05-07' snapshot_date")
    snapshots = dimension.selectExpr("*", "date'2025-01-01' snapshot_date").unionByName(moved)
    found = {(r["region"], r["week_start_date"]): r for r in history.region_pnl_with_location_history(spark, folder, snapshots).collect()}
    model, regions = PnlModel.from_folder(spark, folder), {r["location_key"]: r["region"] for r in dimension.collect()}
    amounts = defaultdict(lambda: ([], [], []))
    region = lambda key, date: "New" if date >= dt.date(2025, 5, 7) and key % 2 == 0 else regions[key]
    for r in model.conformed().where("transaction_date is not null").collect():
        amounts[region(r["location_key"], r["transaction_date"]), monday(r["transaction_date"])][0].append(r["net_sales"])
    for r in model.ledger_fact().where("posting_date is not null").collect():
        own = amounts[region(r["location_key"], r["posting_date"]), monday(r["posting_date"])]
        own[1].append(r["cogs_amount"])
        own[2].append(r["labor_amount"])
    assert {k: (r["net_sales"], r["cogs"], r["labor"]) for k, r in found.items()} == {k: tuple(map(total, v)) for k, v in amounts.items()}


def test_unusual_weeks_match_plain_medians(spark, folder):
    values = defaultdict(dict)
    for r in measures.weekly_pnl(spark, folder).collect():
        for m in ("net_sales", "cogs", "labor"):
            if r[m] is not None:
                values[r["location_key"], m][r["week_start_date"]] = r[m]
    want = set()
    for (key, m), weeks in values.items():
        for week, value in weeks.items():
            near = [v for w, v in weeks.items() if w != week and abs((w - week).days) <= 56]
            if len(near) >= 8:
                baseline = median(near)
                spread = median(abs(v - baseline) for v in near)
                if abs(value - baseline) > 8 * spread:
                    want.add((key, week, m, value, baseline, spread))
    assert {tuple(r) for r in review.unusual_location_weeks(spark, folder).collect()} == want


def test_one_outlier_does_not_hide_another(spark):
    start = dt.date(2025, 1, 6)
    amounts = [D("100.00")] * 12 + [D("900.00"), D("950.00")] + [D("100.01")] * 12
    rows = [(1, start + dt.timedelta(days=7 * i), amount, None) for i, amount in enumerate(amounts)]
    weekly = spark.createDataFrame(rows, "location_key long, week_start_date date, net_sales decimal(38,2), cogs decimal(38,2)")
    found = {r["week_start_date"]: r for r in review.unusual_weeks(weekly, ["net_sales", "cogs"]).collect()}
    assert {start + dt.timedelta(days=7 * i) for i in (12, 13)} <= set(found)


def test_shares_add_up_to_the_cent(spark):
    month = day("2025-02-01")
    amounts = spark.createDataFrame([(1, month, 1000), (2, month, -3), (3, month, 7)], "location_key long, month date, cents long")
    daily = [(1, day(f"2025-02-{d:02}"), w) for d, w in ((3, 1), (4, 1), (9, 1))] + [(3, day("2025-02-05"), 5), (3, day("2025-03-05"), 5)]
    found = defaultdict(dict)
    for r in review.spread_over_days(amounts, spark.createDataFrame(daily, "location_key long, date date, weight long")).collect():
        found[r["location_key"]][r["date"].day] = r["share"]
    assert found[1] == {3: D("3.34"), 4: D("3.33"), 9: D("3.33")}
    assert found[3] == {5: D("0.07")}
    assert found[2] == {d: D("0.00") if d <= 25 else D("-0.01") for d in range(1, 29)}


def test_profit_after_rent(spark, folder):
    model = PnlModel.from_folder(spark, folder)
    rent, sales = defaultdict(Decimal), defaultdict(lambda: defaultdict(Decimal))
    for r in model.ledger_fact().where("account_code = 7100 and posting_date is not null and amount is not null").collect():
        rent[r["location_key"], r["posting_date"].replace(day=1)] -= r["amount"]
    for r in model.conformed().where("transaction_date is not null and net_sales is not null").collect():
        sales[r["location_key"], r["transaction_date"].replace(day=1)][r["transaction_date"]] += r["net_sales"]
    shares = defaultdict(list)
    for (key, month), amount in rent.items():
        weights = {d: w for d, w in sales[key, month].items() if w > 0}
        if not weights:
            days = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - month
            weights = {month + dt.timedelta(days=i): 1 for i in range(days.days)}
        exact = {d: Fraction(amount) * 100 * Fraction(w) / Fraction(sum(weights.values())) for d, w in weights.items()}
        cents = {d: x.numerator // x.denominator for d, x in exact.items()}
        left = int(amount * 100) - sum(cents.values())
        for d in sorted(exact, key=lambda d: (cents[d] - exact[d], d))[:left]:
            cents[d] += 1
        for d, c in cents.items():
            if c:
                shares[key, monday(d)].append(Decimal(c) / 100)
    pnl = {(r["location_key"], r["week_start_date"]): (r["net_sales"], r["cogs"], r["labor"]) for r in measures.weekly_pnl(spark, folder).collect()}
    want = {}
    for key in set(pnl) | set(shares):
        net, cogs, labor = pnl.get(key, (None,) * 3)
        due = sum(shares.get(key, []), Decimal(0))
        want[key] = (net, cogs, labor, due, (net or 0) - (cogs or 0) - (labor or 0) - due)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in review.weekly_store_profit(spark, folder).collect()} == want
