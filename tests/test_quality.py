"""Reports on repeated rows."""

from __future__ import annotations

from shelfwise.operators.quality import repeated_rows


def test_rows_that_occur_once_are_set_aside_before_rows_are_compared(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, "a", 0.5), (None, "b", None), (None, "b", None),
            (None, "b", None), (2, None, 1.0), (None, None, None)]
    found = repeated_rows(spark.createDataFrame(rows, "n int, text string, x double"))
    assert sorted((r.text, r.copies) for r in found.collect()) == [("a", 2), ("b", 3)]
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
