"""Stored streaming tables after stops, replays and restarts. All rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tests.conftest import EDGE_ROWS, D, write_delivery
from tillroll.operators.conform import POS_FEEDS
from tillroll.plans import measures
from tillroll.plans.model import PnlModel
from tillroll.sources.extracts import read_deliveries
from tillroll.sources.schemas import EXTRACTS
from tillroll.streaming import jobs


@pytest.fixture
def clean(spark, scratch):
    """A delivery with one sale, of a known location."""
    rows = {**EDGE_ROWS, "toast_transactions": EDGE_ROWS["toast_transactions"][:1], "qu_transactions": []}
    return write_delivery(spark, f"{scratch}/clean_{uuid.uuid4().hex}", rows)


def test_a_replayed_batch_replaces_its_first_attempt(spark, scratch):
    table = jobs.orphan_totals_table(f"{scratch}/orphans_{uuid.uuid4().hex}")
    totals = lambda *rows: spark.createDataFrame(rows, table.schema)
    stored = lambda: sorted(tuple(r) for r in table.current(spark).collect())
    assert stored() == []
    table.merge(totals(("a", "x", 1, None), ("b", "x", 5, None)), 0)
    table.merge(totals(("a", "x", 9, D("9.00"))), 1)
    for _ in range(2):
        table.merge(totals(("a", "x", 2, D("3.00")), ("a", "y", 1, D("1.00"))), 1)
        assert stored() == [("a", "x", 3, 3), ("a", "y", 1, 1), ("b", "x", 5, None)]
    table.merge(totals(("a", "x", 1, None)), 1, stream="other")
    assert stored()[0] == ("a", "x", 4, 3)


def test_weekly_sales_add_up_over_several_arrivals(spark, edge, scratch):
    state, landing = (f"{scratch}/{name}_{uuid.uuid4().hex}" for name in ("state", "landing"))
    rows = lambda df: sorted(map(repr, df.select("location_key", "week_start_date", "transactions", "net_sales").collect()))
    for at in range(3):
        for name in ("toast_transactions", "qu_transactions"):
            part = [r for i, r in enumerate(EDGE_ROWS[name]) if i % 3 == at]
            spark.createDataFrame(part, EXTRACTS[name]).coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")
        found = jobs.streaming_weekly_sales_upsert(spark, edge, landing_dir=landing, state_dir=state, max_files_per_trigger=1)
    assert rows(found) == rows(measures.net_sales_by_location_week(spark, edge))


def test_weeks_close_once_later_sales_have_been_seen(spark, smallest, scratch):
    """The stream over deliveries against a plain run, one delivery after the other."""
    dimension = PnlModel.from_folder(spark, smallest).dimension.collect()
    deliveries = {}
    for feed in POS_FEEDS:
        for r in read_deliveries(spark, smallest, feed.name).collect():
            for place in dimension:
                if r[feed.code_column] is not None and r[feed.code_column] == place[feed.dim_code] and r[feed.date_column]:
                    net = r["net_sales"] if feed.net_column else None
                    if feed.gross_column and r["gross_sales"] is not None and r["promo_deductions"] is not None:
                        net = r["gross_sales"] - r["promo_deductions"]
                    deliveries.setdefault(r["received_date"], []).append((place["location_key"], r[feed.date_column], net))
    counted, latest, dropped = {}, dt.date.min, 0
    for received in sorted(deliveries):
        for key, date, net in deliveries[received]:
            week = date - dt.timedelta(days=date.weekday())
            if latest >= week + dt.timedelta(days=14):
                dropped += 1
            else:
                counted.setdefault((key, week), []).append(net)
        latest = max(latest, *(date for _, date, _ in deliveries[received]))
    want = {
        (*key, len(nets), sum(known) if (known := [n for n in nets if n is not None]) else None)
        for key, nets in counted.items() if latest >= key[1] + dt.timedelta(days=14)
    }
    assert dropped and want
    state = f"{scratch}/state_{uuid.uuid4().hex}"
    for _ in range(2):
        found = jobs.streaming_weekly_sales_with_watermark(spark, smallest, state_dir=state)
        assert {tuple(r) for r in found.collect()} == want


def test_feeds_without_orphans_give_no_rows(spark, clean, scratch):
    state = f"{scratch}/state_{uuid.uuid4().hex}"
    assert jobs.streaming_orphan_monitor(spark, clean, state_dir=state).collect() == []
    assert jobs.quarantined_rows(spark, state, "toast_transactions").count() == 0


def test_orphans_are_quarantined_once(spark, edge, scratch):
    state = f"{scratch}/state_{uuid.uuid4().hex}"
    for _ in range(2):
        found = {}
        for r in jobs.streaming_orphan_monitor(spark, edge, state_dir=state).collect():
            found[r["feed"]] = found.get(r["feed"], 0) + r["orphan_rows"]
        kept = {f: jobs.quarantined_rows(spark, state, f"{f}_transactions").count() for f in found}
        assert found and found == kept


def test_weekly_pnl_matches_the_batch_report_after_a_change_of_brand(spark, edge, scratch):
    state = f"{scratch}/state_{uuid.uuid4().hex}"
    rows = lambda df: sorted(map(repr, df.select("brand", "location_key", "week_start_date", "net_sales", "cogs", "labor", "prime_cost_pct").collect()))
    assert rows(jobs.streaming_weekly_pnl(spark, edge, state_dir=state)) == rows(measures.weekly_pnl(spark, edge))

    at = EXTRACTS["dim_locations"].fieldNames().index("brand")
    renamed = [(*r[:at], "New name", *r[at + 1 :]) for r in EDGE_ROWS["dim_locations"]]
    moved = write_delivery(spark, f"{scratch}/renamed_{uuid.uuid4().hex}", {**EDGE_ROWS, "dim_locations": renamed})
    again = jobs.streaming_weekly_pnl(spark, moved, landing_dir=edge, state_dir=state)
    assert rows(again) == rows(measures.weekly_pnl(spark, moved))
