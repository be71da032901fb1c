"""Control figures of loaded tables. All rows are made up."""

from __future__ import annotations

from decimal import Decimal as D

from tillroll.operators.quality import control_figures


def test_figures_of_each_column_are_counted_apart(spark):
    rows = spark.createDataFrame([("a", 1, D("1.10")), ("a", None, D("1.10")), (None, 1, None), ("A ", 2, D("-3.00"))], "t string, i int, m decimal(12,2)")
    found = control_figures({"full": rows, "empty": rows.limit(0)})
    assert {tuple(r) for r in found.collect()} == {
        ("full", "t", 4, 3, 2, None), ("full", "i", 4, 3, 2, D("4.00")), ("full", "m", 4, 3, 2, D("-0.80")),
        ("empty", "t", 0, 0, 0, None), ("empty", "i", 0, 0, 0, None), ("empty", "m", 0, 0, 0, None),
    }
    # Cells of all columns in one aggregate would fill a task's memory with every column's values at once.
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
