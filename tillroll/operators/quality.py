"""Generic data-quality checks on DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.sources.schemas import SUM_MONEY


def constraint_violations(
    df: DataFrame, key: str, max_lengths: Mapping[str, int], not_null: Sequence[str] = ()
) -> DataFrame:
    """One row per rule and column with its violation count, zero counts included.

    Rules: ``not_null`` for ``key`` and each ``not_null`` column; ``unique`` for
    ``key`` (rows whose key occurs on more than one row); ``max_length`` for
    each width-limited column (characters, not bytes; nulls never violate).
    """
    checks = [("not_null", key, F.count(F.when(F.col(key).isNull(), 1)))]
    checks += [("max_length", c, F.count(F.when(F.length(c) > n, 1))) for c, n in max_lengths.items()]
    checks += [("not_null", c, F.count(F.when(F.col(c).isNull(), 1))) for c in not_null]
    named = [expr.alias(f"_{i}") for i, (_, _, expr) in enumerate(checks)]
    repeats = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).agg(F.sum("_n").alias("_u"))
    )
    row = df.agg(*named).unionByName(repeats, allowMissingColumns=True)
    row = row.agg(*[F.max(c).alias(c) for c in row.columns])
    entries = [F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(f"_{i}").alias("violations"))
               for i, (r, c, _) in enumerate(checks)]
    entries.append(
        F.struct(F.lit("unique").alias("rule"), F.lit(key).alias("column_name"),
                 F.coalesce(F.col("_u"), F.lit(0)).cast("bigint").alias("violations"))
    )
    return row.select(F.explode(F.array(*entries)).alias("v")).select("v.*")


def duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Ids on two or more rows: ``(id, rows, distinct_rows, exact_repeat)``.

    A first pass over the ids alone finds those that repeat. Only their rows
    are read whole and grouped (nulls equal to nulls), then grouped by id. All
    steps aggregate partially before their shuffle, so an id repeated on a
    large share of the rows is collapsed map-side instead of landing whole
    in one task.
    """
    again = df.groupBy(F.col(id_column).alias("_id")).count().where("count > 1").select("_id")
    whole = df.join(again, F.col(id_column).eqNullSafe(F.col("_id")), "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        whole.groupBy(id_column)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(
            F.col(id_column).cast("string").alias("id"),
            F.col("rows").cast("bigint").alias("rows"),
            "distinct_rows",
            (F.col("distinct_rows") == 1).alias("exact_repeat"),
        )
    )


def control_figures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, filled values, distinct values and exact total per table and column; the total is null for text and dates.

    Each column is read and folded to its distinct values by itself, so a task
    holds the values of one column at a time and nothing else of its rows. A
    value on most rows, or null, is combined in every task first.
    """
    parts = []
    for name, df in tables.items():
        for field in df.schema:
            counts = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            number = F.col("value") if isinstance(field.dataType, NumericType) else F.lit(None)
            figures = counts.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
                F.count("value").alias("distinct_values"), F.sum(number.cast(SUM_MONEY) * F.col("n")).cast(SUM_MONEY).alias("total"),
            )
            parts.append(figures.select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
