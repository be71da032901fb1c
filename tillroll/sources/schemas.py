"""Declared schemas of the five raw extracts and the derived tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(12, 2)
# Subtracting two DECIMAL(12,2) values widens to DECIMAL(13,2).
NET_MONEY = DecimalType(13, 2)
# Every reported sum is widened to the largest decimal so it never overflows.
SUM_MONEY = DecimalType(38, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


DIM_LOCATIONS = _schema(
    ("location_key", LongType(), False),
    ("location_name", StringType(), True),
    ("brand", StringType(), True),
    ("region", StringType(), True),
    ("toast_loc_id", StringType(), True),
)

QU_LOCATION_CROSSWALK = _schema(
    ("location_key", LongType(), True),
    ("location_name", StringType(), True),
    ("qu_store_code", StringType(), True),
)

TOAST_TRANSACTIONS = _schema(
    ("transaction_id", StringType(), True),
    ("location_id", StringType(), True),
    ("transaction_date", DateType(), True),
    ("net_sales", MONEY, True),
    ("discount_amount", MONEY, True),
    ("covers", IntegerType(), True),
)

QU_TRANSACTIONS = _schema(
    ("order_id", StringType(), True),
    ("store_code", StringType(), True),
    ("order_date", DateType(), True),
    ("gross_sales", MONEY, True),
    ("promo_deductions", MONEY, True),
    ("guest_count", IntegerType(), True),
)

R365_GL_ENTRIES = _schema(
    ("entry_id", StringType(), True),
    ("location_code", StringType(), True),
    ("account_code", IntegerType(), True),
    ("account_name", StringType(), True),
    ("posting_date", DateType(), True),
    ("amount", MONEY, True),
)

# Raw extract name -> declared schema, in load order.
EXTRACTS: dict[str, StructType] = {
    "dim_locations": DIM_LOCATIONS,
    "qu_location_crosswalk": QU_LOCATION_CROSSWALK,
    "toast_transactions": TOAST_TRANSACTIONS,
    "qu_transactions": QU_TRANSACTIONS,
    "r365_gl_entries": R365_GL_ENTRIES,
}

# Declared string widths of the repaired location dimension, in characters.
# The gross-sales store code is 20 wide, as in its source tables.
DIMENSION_WIDTHS: dict[str, int] = {
    "location_name": 100,
    "brand": 50,
    "region": 50,
    "toast_loc_id": 20,
    "qu_store_code": 20,
}

CONFORMED_SALES = _schema(
    ("location_key", LongType(), True),
    ("transaction_date", DateType(), True),
    ("net_sales", NET_MONEY, True),
)
