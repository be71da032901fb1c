"""Recovered orphan sales and growth of comparable locations. All rows are made up."""

from __future__ import annotations

import datetime as dt

from tests.conftest import EDGE_ROWS, D, day, write_delivery
from tillroll.plans import measures, tables


def test_orphans_of_one_owner_are_recovered(spark, scratch):
    sale = lambda code, net: ("t", code, day("2024-04-01"), net, D("0.00"), 1)
    rows = {
        "dim_locations": [*EDGE_ROWS["dim_locations"], (5, "Loc 5", None, None, "dup-1"), (6, "Loc 6", None, None, "Dup-1")],
        "qu_location_crosswalk": EDGE_ROWS["qu_location_crosswalk"],
        "toast_transactions": [
            sale("LOC-01", D("1.00")), sale(" loc-01", D("2.00")), sale("Loc-01 ", None), sale("DUP-1", D("4.00")), sale(None, D("8.00")), sale(" ", None),
        ],
        "qu_transactions": [("q", "str-b01", day("2024-04-01"), D("9.00"), D("1.00"), 1)],
    }
    folder = write_delivery(spark, f"{scratch}/recovery", rows)
    found = tables.recover_orphan_sales(spark, folder, f"{scratch}/recovered")
    assert {tuple(r) for r in found.collect()} == {
        ("toast", 1, 2, D("2.00")), ("toast", None, 3, D("12.00")), ("qu", 3, 1, D("8.00")),
    }
    stored = spark.read.parquet(f"{scratch}/recovered").collect()
    assert sorted((r["location_key"], str(r["net_sales"])) for r in stored) == [(1, "1.00"), (1, "2.00"), (1, "None"), (3, "8.00")]


def test_growth_leaves_out_locations_without_a_full_quarter(spark, scratch):
    monday = dt.date(2024, 1, 1)
    sale = lambda code, week, net: ("t", code, monday + dt.timedelta(weeks=week), D(net), D("0.00"), 1)
    old = [sale("LOC-01", w, "10.00" if w < 13 else "15.00") for w in range(26)]
    new = [sale("LOC-02", w, "99.00") for w in range(1, 26)]
    folder = write_delivery(spark, f"{scratch}/growth", {"dim_locations": EDGE_ROWS["dim_locations"], "toast_transactions": old + new})
    assert [tuple(r) for r in measures.comparable_store_sales(spark, folder).collect()] == [
        ("Brand A", 1, 2, 1, D("195.00"), D("130.00"), 0.5)
    ]
