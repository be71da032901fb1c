"""Location dimension repair: add a source-system code column and backfill it.

The point-of-sale (POS) systems share no location key. The dimension holds the
net-sales POS code (``toast_loc_id``); the gross-sales POS code
(``qu_store_code``) arrives through a separate crosswalk and is copied onto the
dimension by location key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "location_key"
CODE_COLUMNS = ("toast_loc_id", "qu_store_code")


def add_source_key(dim: DataFrame, name: str = "qu_store_code") -> DataFrame:
    """Add a nullable string code column, null on every row.

    Idempotent: an existing column keeps its values and nothing is added.
    """
    if name in dim.columns:
        return dim
    return dim.withColumn(name, F.lit(None).cast("string"))


def _conflict_error(key: Column) -> Column:
    return F.raise_error(
        F.concat(F.lit("crosswalk maps location_key "), key.cast("string"), F.lit(" to more than one code"))
    )


def _code_summary(crosswalk: DataFrame, key: str, code: str) -> DataFrame:
    """Per non-null key: smallest and largest code and whether a null code occurs.

    Two different codes show as ``_lo != _hi``; no distinct count is needed,
    so the summary is one aggregate with map-side partial results.
    """
    return (
        crosswalk.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min(code).alias("_lo"),
            F.max(code).alias("_hi"),
            F.max(F.col(code).isNull().cast("int")).alias("_null_code"),
        )
    )


def _conflict() -> Column:
    """More than one code for a key, a null code counting as a code."""
    two_codes = F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False))
    null_and_code = (F.col("_null_code") == 1) & F.col("_hi").isNotNull()
    return two_codes | null_and_code


def crosswalk_codes(crosswalk: DataFrame, key: str = KEY, code: str = "qu_store_code") -> DataFrame:
    """One row per crosswalk key with its single code.

    Exact repeats collapse. A key with two different codes (a null code counts
    as a code) makes any job that reads the result fail; the check travels
    with the plan, so it costs no extra pass. Rows with a null key can never
    match a location and are left out.
    """
    return _code_summary(crosswalk, key, code).select(
        key, F.when(_conflict(), _conflict_error(F.col(key))).otherwise(F.col("_hi")).alias(code)
    )


def crosswalk_conflicts(crosswalk: DataFrame, key: str = KEY, code: str = "qu_store_code") -> DataFrame:
    """Crosswalk keys that map to more than one code (null counting as a code)."""
    return _code_summary(crosswalk, key, code).where(_conflict()).select(key)


def backfill_dimension(dim: DataFrame, codes: DataFrame, key: str = KEY, column: str = "qu_store_code") -> DataFrame:
    """Copy ``column`` from ``codes`` onto matching dimension rows (an update-join).

    A matched row takes the crosswalk value, even a null one; an unmatched row
    keeps its own value. No row is added or removed, and running the step on
    its own output gives the same table.
    """
    dim = add_source_key(dim, column)
    updates = codes.select(key, F.col(column).alias("_new"), F.lit(True).alias("_matched"))
    joined = dim.join(updates, key, "left")
    return joined.select(
        *[
            F.when(F.col("_matched"), F.col("_new")).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
            for c in dim.columns
        ]
    )


def repair_dimension(dim: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The location dimension with ``qu_store_code`` backfilled from the crosswalk."""
    return backfill_dimension(dim, crosswalk_codes(crosswalk))


def code_bridge(dim: DataFrame, code_columns: Sequence[str] = CODE_COLUMNS) -> DataFrame:
    """One row per non-null code, the column holding it and the location holding it.

    ``code_locations`` counts the distinct locations holding the same code in
    any of the columns; above one the code fans out in every join on it.
    """
    pairs = (
        dim.select(KEY, *code_columns)
        .unpivot(KEY, list(code_columns), "source_column", "code")
        .where(F.col("code").isNotNull())
    )
    fan_out = pairs.groupBy("code").agg(F.count_distinct(KEY).alias("code_locations"))
    return pairs.join(fan_out, "code").select("code", "source_column", KEY, "code_locations")


def code_lookup(dim: DataFrame, code_columns: Sequence[str], attributes: Sequence[str] = ()) -> DataFrame:
    """``(_code, location_key, attributes...)`` for resolving a raw code to locations.

    With several code columns a location that holds the same code in two of
    them appears once for that code.
    """
    parts = [
        dim.where(F.col(c).isNotNull()).select(F.col(c).alias("_code"), KEY, *attributes) for c in code_columns
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct() if len(parts) > 1 else out
