"""Corrections of the store mapping. All rows are made up."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tillroll.plans.corrections import correct_mapping
from tillroll.plans.tables import refresh_model
from tillroll.sources.extracts import Extracts


def test_a_correction_applies_once_and_a_conflict_changes_nothing(spark, edge, scratch):
    extracts, path = Extracts.read(spark, edge), f"{scratch}/correctable"
    crosswalk = extracts.qu_location_crosswalk
    refresh_model(spark, replace(extracts, qu_location_crosswalk=crosswalk.limit(0)), path, "location_key")
    stored = lambda: sorted(map(repr, spark.read.parquet(f"{path}/weekly_pnl").collect()))
    before = stored()
    conflict = crosswalk.unionByName(crosswalk.withColumn("qu_store_code", crosswalk["location_key"].cast("string")))
    with pytest.raises(ValueError, match="more than one code"):
        correct_mapping(spark, replace(extracts, qu_location_crosswalk=conflict), path)
    assert stored() == before
    found = correct_mapping(spark, extracts, path).collect()
    assert found and all(r["net_sales_before"] is None for r in found)
    refresh_model(spark, extracts, f"{scratch}/right")
    assert stored() == sorted(map(repr, spark.read.parquet(f"{scratch}/right/weekly_pnl").collect())) != before
    assert correct_mapping(spark, extracts, path).collect() == []


def test_facts_by_location_are_listed_once_for_a_refresh_and_once_for_a_correction(spark, edge, scratch, monkeypatch):
    extracts, path, opened = Extracts.read(spark, edge), f"{scratch}/listed", []
    reader = type(spark.read)
    read = reader.parquet
    monkeypatch.setattr(reader, "parquet", lambda self, *paths, **options: opened.extend(paths) or read(self, *paths, **options))
    for job in (
        lambda: refresh_model(spark, replace(extracts, qu_location_crosswalk=extracts.qu_location_crosswalk.limit(0)), path, "location_key"),
        lambda: correct_mapping(spark, extracts, path),
    ):
        opened.clear()
        job()
        assert [opened.count(f"{path}/{fact}") for fact in ("fct_sales", "fct_gl")] == [1, 1]
