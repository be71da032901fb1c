"""Property tests: conformed sales agree with a brute-force Python count on random small deliveries."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import write_delivery
from tillroll.plans import conformance

# Made-up locations: two brands, codes in both POS systems, one location
# without any code.
DIMENSION = [
    (1, "Loc 1", "Brand A", "East", "LOC-01"),
    (2, "Loc 2", "Brand A", "East", "LOC-02"),
    (3, "Loc 3", "Brand B", "West", None),
    (4, "Loc 4", "Brand B", "West", None),
]
CROSSWALK = [(3, "Loc 3", "STR-B01"), (4, "Loc 4", "STR-B02")]
BRAND_OF_CODE = {"LOC-01": "Brand A", "LOC-02": "Brand A", "STR-B01": "Brand B", "STR-B02": "Brand B"}

money = st.one_of(st.none(), st.decimals(min_value=-500, max_value=500, places=2).map(lambda d: d.quantize(Decimal("0.01"))))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 3, 31)))
toast = st.lists(st.tuples(st.sampled_from(["LOC-01", "LOC-02", "LOC-77", None]), dates, money), max_size=25)
qu = st.lists(st.tuples(st.sampled_from(["STR-B01", "STR-B02", "STR-B99", None]), dates, money, money), max_size=25)


def brute_force(toast_rows, qu_rows):
    out = defaultdict(lambda: [0, None])
    for code, _, net in toast_rows:
        if code in BRAND_OF_CODE:
            acc = out[BRAND_OF_CODE[code]]
            acc[0] += 1
            if net is not None:
                acc[1] = net if acc[1] is None else acc[1] + net
    for code, _, gross, deduction in qu_rows:
        if code in BRAND_OF_CODE:
            acc = out[BRAND_OF_CODE[code]]
            acc[0] += 1
            if gross is not None and deduction is not None:
                acc[1] = gross - deduction if acc[1] is None else acc[1] + gross - deduction
    return {brand: (n, total) for brand, (n, total) in out.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(toast_rows=toast, qu_rows=qu)
def test_sales_by_brand_matches_brute_force(spark, scratch, toast_rows, qu_rows):
    rows = {
        "dim_locations": DIMENSION,
        "qu_location_crosswalk": CROSSWALK,
        "toast_transactions": [(f"t{i}", c, d, n, None, 1) for i, (c, d, n) in enumerate(toast_rows)],
        "qu_transactions": [(f"q{i}", c, d, g, p, 1) for i, (c, d, g, p) in enumerate(qu_rows)],
    }
    folder = write_delivery(spark, f"{scratch}/prop-{uuid.uuid4().hex}", rows)
    got = {r.brand: (r.transactions, r.net_sales) for r in conformance.sales_by_brand(spark, folder).collect()}
    assert got == brute_force(toast_rows, qu_rows)

    v = conformance.conformed_sales_validation(spark, folder).first()
    matched = sum(n for n, _ in got.values())
    assert v.conformed_rows == matched
    assert v.toast_rows + v.qu_rows == matched + v.toast_orphans + v.qu_orphans
