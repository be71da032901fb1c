"""Distinct checks merged from stored sketches against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.functions.columns import week_start
from tillroll.plans import distinct
from tillroll.plans.model import PnlModel


@pytest.mark.parametrize("delivery", ["smallest", "edge", "odd"])
def test_merged_sketches_are_close_to_exact_counts(request, spark, scratch, delivery):
    folder = request.getfixturevalue(delivery)
    path = f"{scratch}/sketches_{delivery}"
    quarters = distinct.approx_distinct_checks_by_brand_quarter(spark, folder, path)
    stored = spark.read.parquet(path)
    ids = lambda feed: {"feed": F.lit(feed.name), "id": F.col(feed.id_column)}
    sales = PnlModel.from_folder(spark, folder).conformed(("brand", "region"), ids).where("transaction_date is not null")
    sales = sales.withColumn("week_start_date", week_start("transaction_date")).cache()
    quarter = F.trunc("week_start_date", "quarter").alias("quarter_start_date")
    for by, found in ((["brand", quarter], quarters), (["region"], distinct.distinct_checks(stored, "region")), ([], distinct.distinct_checks(stored))):
        exact = sales.groupBy(*by).agg(F.count("*"), F.count_distinct("feed", "id")).collect()
        want = {tuple(r[:-2]): tuple(r[-2:]) for r in exact}
        got = {tuple(r[:-2]): tuple(r[-2:]) for r in found.collect()}
        assert got.keys() == want.keys() and got
        for key, (rows, checks) in want.items():
            assert got[key] == (rows, pytest.approx(checks, rel=0.1))
    sales.unpersist()


def test_a_check_sent_again_in_another_week_counts_once(spark, edge, scratch):
    sketches = distinct.store_check_sketches(spark, edge, f"{scratch}/sketches_again")
    twice = sketches.unionByName(sketches.withColumn("week_start_date", F.date_add("week_start_date", 7)))
    once, again = (distinct.distinct_checks(s).first() for s in (sketches, twice))
    assert again["exact_rows"] == 2 * once["exact_rows"]
    assert again["approx_distinct_ids"] == once["approx_distinct_ids"]
