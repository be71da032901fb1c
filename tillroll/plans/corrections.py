"""Corrections of the store mapping, applied to the stored model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import folder_exists, new_run_folder
from tillroll.operators.dimension import KEY, repair_dimension
from tillroll.plans.conformance import DIMENSION_COLUMNS, conformed_sales_validation_of
from tillroll.plans.model import PnlModel, StoredModel, read_stored
from tillroll.plans.tables import calendar_of, refuse_conflicts, weekly_pnl_of_facts, write_table
from tillroll.sources.extracts import Extracts

MEASURES = ("net_sales", "cogs", "labor")
#: Locations that lose all their rows are emptied by a small job each, so many at a time.
EMPTIED_AT_ONCE = 8


def _replace_locations(fact: DataFrame, path: str, touched: list[int]) -> None:
    """Let ``fact`` replace what is stored of the ``touched`` locations; folders of others are neither read, listed nor written."""
    (
        fact.hint("rebalance", KEY).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(KEY).parquet(path)
    )
    spark = fact.sparkSession
    without_rows = set(touched) - {r[0] for r in fact.select(KEY).distinct().collect()}
    nothing = spark.createDataFrame([], fact.drop(KEY).schema)

    def empty(folder: str) -> None:
        if folder_exists(spark, folder):
            nothing.write.mode("overwrite").parquet(folder)

    with ThreadPoolExecutor(EMPTIED_AT_ONCE) as pool:
        list(pool.map(empty, [f"{path}/{KEY}={key}" for key in sorted(without_rows)]))


def restated(before: DataFrame, after: DataFrame) -> DataFrame:
    """Location-weeks whose row appears, disappears or changes, with both values of every measure; null differs from zero."""
    by = [KEY, "week_start_date"]
    sides = [
        side.select(*by, *(F.col(m).alias(f"{m}_{name}") for m in MEASURES), F.lit(1).alias(f"_{name}"))
        for name, side in (("before", before), ("after", after))
    ]
    both = sides[0].join(sides[1], by, "full")
    same = F.col("_before").eqNullSafe(F.col("_after"))
    for m in MEASURES:
        same = same & F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
    return both.where(~same).select(*by, *(f"{m}_{name}" for m in MEASURES for name in ("before", "after")))


def correct_mapping(spark: SparkSession, extracts: Extracts, model_dir: str) -> DataFrame:
    """Apply the crosswalk of ``extracts`` to a stored model; report every week that it restates.

    The model holds its facts by location. Only locations whose code changes
    are resolved anew and replaced; a conflicting crosswalk changes nothing. The
    dimension is written last: a run that stops before starts over, and one on a
    corrected model finds no change.
    """
    refuse_conflicts(extracts.qu_location_crosswalk)
    stored = StoredModel(spark, model_dir)
    repaired = repair_dimension(extracts.dim_locations, extracts.qu_location_crosswalk).select(*DIMENSION_COLUMNS)
    dimension = write_table(repaired, new_run_folder(spark, "corrected_dimension"))
    old = stored.dimension.select(KEY, F.col("qu_store_code").alias("_old"))
    changed = dimension.join(old, KEY).where(~F.col("_old").eqNullSafe(F.col("qu_store_code"))).select(*DIMENSION_COLUMNS)
    # Keys of the locations that a correction touches: a part of the dimension, never of the facts.
    touched = [r[0] for r in changed.select(KEY).distinct().collect()]
    before = write_table(read_stored(spark, model_dir, "weekly_pnl"), new_run_folder(spark, "weekly_pnl_before"))
    if not touched:
        return restated(before.limit(0), before.limit(0))
    own = F.expr(f"{KEY} in ({', '.join(map(str, touched))})")

    model = PnlModel(spark, extracts, dimension=dimension.where(own))
    for name, fact in (("fct_sales", model.sales_fact()), ("fct_gl", model.ledger_fact())):
        fact = write_table(fact, new_run_folder(spark, f"corrected_{name}"))
        _replace_locations(fact, f"{model_dir}/{name}", touched)
    facts = StoredModel(spark, model_dir)
    sales, costs = read_stored(spark, model_dir, "fct_sales"), facts.ledger_fact()
    write_table(calendar_of(spark, sales, costs), f"{model_dir}/dim_date")
    write_table(conformed_sales_validation_of(PnlModel(spark, extracts, dimension=dimension)), f"{model_dir}/validation")
    after = write_table(weekly_pnl_of_facts(sales.where(own), costs.where(own)), new_run_folder(spark, "weekly_pnl_after"))
    write_table(before.where(~own).unionByName(after), f"{model_dir}/weekly_pnl")
    write_table(dimension, f"{model_dir}/repaired_dimension")
    return restated(before.where(own), after)
