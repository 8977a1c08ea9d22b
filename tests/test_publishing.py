"""Stored tables, published predictions and the dashboard that reports on them."""

import json

import pytest
from matchcast.sources.tables import store_table, stored_table


def test_missing_tables_fail_or_are_empty(spark, scratch):
    for name in ("results", "fixtures"):
        with pytest.raises(FileNotFoundError):
            stored_table(spark, scratch, name)
    for name in ("predictions", "standings"):
        empty = stored_table(spark, scratch, name)
        assert empty.count() == 0 and "league" in empty.columns


def test_stored_values_come_back_as_saved(spark, scratch):
    names = ["line\nbreak", "", " x ", None, '"quoted", too']
    rows = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "match_id bigint, home_team string").selectExpr(
        "*", "string(null) league", "2026 season_start", "timestamp(null) datetime", "'y' away_team", "1 home_goals",
        "if(match_id = 4, null, 0) away_goals", "double(null) home_xg", "1.5D away_xg")
    found = store_table(rows, scratch, "fixtures").orderBy("match_id").collect()
    assert [r.home_team for r in found] == names and "home_goals" not in found[0]
    assert store_table(rows, scratch, "results").count() == 4
    assert store_table(rows.limit(0), scratch, "fixtures").columns == stored_table(spark, scratch, "fixtures").columns
