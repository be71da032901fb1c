"""Shared fixtures: one local Spark session, the delivered test tables and a hand-made edge delivery.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` deliveries (and the ``odd`` one with nulls and repeated rows).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tillroll.sources.schemas import EXTRACTS

DATA_DIR = os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tillroll-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def smallest() -> str:
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_DIR}/odd"


def D(text: str) -> Decimal:
    return Decimal(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# A small delivery that exercises the edge cases one row at a time: a
# repeated identical row, an orphan code, a null code, a null deduction, a
# zero sale, a credit against cost, account-range bounds and a week with no
# sales. All names and codes are made up for the test.
EDGE_ROWS = {
    "dim_locations": [
        (1, "Loc 1", "Brand A", "East", "LOC-01"),
        (2, "Loc 2", "Brand A", "East", "LOC-02"),
        (3, "Loc 3", "Brand B", "West", None),
        (4, "Loc 4", "Brand B", "West", None),
    ],
    "qu_location_crosswalk": [(3, "Loc 3", "STR-B01")],
    "toast_transactions": [
        ("t1", "LOC-01", day("2024-04-01"), D("100.00"), D("0.00"), 2),
        ("t1", "LOC-01", day("2024-04-01"), D("100.00"), D("0.00"), 2),
        ("t2", "LOC-01", day("2024-04-07"), D("50.00"), D("0.00"), 1),
        ("t3", "LOC-01", day("2024-04-08"), D("200.00"), D("0.00"), 4),
        ("t4", "LOC-01", day("2024-04-22"), D("300.00"), D("0.00"), 5),
        ("t5", "LOC-01", day("2024-04-29"), D("400.00"), D("0.00"), 6),
        ("t6", "LOC-01", day("2024-05-03"), D("60.00"), D("0.00"), 1),
        ("t7", "LOC-02", day("2024-04-15"), D("0.00"), D("0.00"), 0),
        ("t8", "LOC-99", day("2024-04-02"), D("70.00"), D("0.00"), 1),
    ],
    "qu_transactions": [
        ("q1", "STR-B01", day("2024-04-03"), D("120.00"), D("20.00"), 2),
        ("q2", "STR-B01", day("2024-04-30"), D("80.00"), D("0.00"), 1),
        ("q3", "STR-B01", day("2024-04-30"), D("40.00"), None, 1),
        ("q4", "STR-B02", day("2024-04-10"), D("90.00"), D("10.00"), 1),
        ("q5", None, day("2024-04-11"), D("10.00"), D("0.00"), 1),
    ],
    "r365_gl_entries": [
        ("g1", "LOC-01", 5100, "Food Cost", day("2024-04-01"), D("-60.00")),
        ("g2", "LOC-01", 5100, "Food Cost", day("2024-04-01"), D("10.00")),
        ("g3", "LOC-01", 6000, "Hourly Labor", day("2024-04-01"), D("-50.00")),
        ("g4", "LOC-01", 5999, "Other COGS", day("2024-04-08"), D("-70.00")),
        ("g5", "LOC-01", 7000, "Rent", day("2024-04-08"), D("-999.00")),
        ("g6", "LOC-02", 6000, "Hourly Labor", day("2024-04-15"), D("-30.00")),
        ("g7", "STR-B01", 5100, "Food Cost", day("2024-04-03"), D("-31.00")),
        ("g8", "STR-B01", 6999, "Other Labor", day("2024-04-03"), D("-27.00")),
        ("g9", "STR-B01", 6000, "Hourly Labor", day("2024-04-17"), D("-15.00")),
        ("g10", "LOC-99", 5000, "Food Cost", day("2024-04-02"), D("-5.00")),
    ],
}


def write_delivery(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write one Parquet extract per table under ``folder`` with the declared schemas."""
    for name, schema in EXTRACTS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


@pytest.fixture(scope="session")
def edge(spark: SparkSession, scratch: str) -> str:
    return write_delivery(spark, f"{scratch}/edge", EDGE_ROWS)
