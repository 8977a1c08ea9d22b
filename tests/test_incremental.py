"""Streaming jobs and the daily merge end where the batch reports do."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from matchcast.plans import merge
from matchcast.settings import RunSettings
from matchcast.sources.schemas import SCHEDULE_RAW
from matchcast.sources.tables import read_schedule
from tests.compare import assert_same
from tests.conftest import data_dir


def land_by_month(folder: str, landing: str) -> list[str]:
    """Write the feed's rows as one file per fetch month, oldest first; returns the file paths."""
    table = pq.read_table(f"{data_dir(folder)}/schedule_raw.parquet")
    months = pc.strftime(table["fetched_at"], format="%Y-%m")
    paths = []
    for month in sorted(set(months.to_pylist())):
        part = table.filter(pc.equal(months, month))
        paths.append(os.path.join(landing, f"feed-{month}.parquet"))
        pq.write_table(part, paths[-1])
    return paths


def staged(paths, source, landing, first_n):
    """Move nothing: hard-link the first n files into the landing folder."""
    for p in paths[:first_n]:
        os.link(p, os.path.join(landing, os.path.basename(p)))


def test_daily_merge_matches_latest_versions_and_reruns_harmlessly(spark, scratch):
    s = RunSettings()
    raw = read_schedule(spark, data_dir("odd"))
    table = os.path.join(scratch, "matches")
    half = raw.select(F.percentile_approx(F.unix_seconds("fetched_at"), 0.5)).first()[0] // 86400 * 86400
    assert merge.merge_days(spark, raw.filter(F.unix_seconds("fetched_at") < half), table, s) > 1
    assert merge.merge_days(spark, raw, table, s) > 1
    got = merge.read_match_table(spark, table)
    from matchcast.operators.matches import current_matches
    expected = current_matches(raw, s, ("notes", "fetched_at")).select(*merge.MERGED_COLUMNS)
    cols = list(merge.MERGED_COLUMNS)
    assert_same(got.toPandas(), expected.toPandas(), cols)
    assert merge.merge_days(spark, raw, table, s) == 0
    first_day = raw.select(F.min(F.to_date("fetched_at"))).first()[0]
    merge.write_days(raw.filter(F.to_date("fetched_at") == F.lit(first_day)), table, s)
    assert_same(merge.read_match_table(spark, table).toPandas(), expected.toPandas(), cols)


def made_up_feed(spark, *rows):
    """Feed rows made up for the test: match_id, league, score, fetch time."""
    found = spark.createDataFrame(rows, "match_id bigint, league string, score string, fetched string").selectExpr(
        "*", "2627 season", "'2026-09-01' date", "concat(league, ' home') home_team", "concat(league, ' away') away_team",
        "timestamp(fetched) fetched_at")
    return found.selectExpr(*[f"{f.name if f.name in found.columns else 'null'} :: {f.dataType.simpleString()} {f.name}"
                              for f in SCHEDULE_RAW])


def test_rows_that_land_late_on_the_last_day_are_merged(spark, scratch):
    table, s = f"{scratch}/merged", RunSettings()
    morning = made_up_feed(spark, (1, "A", None, "2026-09-02 08:00:00"), (2, "A", "0–0", "2026-09-02 08:00:00"))
    evening = morning.union(made_up_feed(spark, (1, "A", "2–1", "2026-09-02 20:00:00"), (3, "A", None, "2026-09-02 20:00:00")))
    night = evening.union(made_up_feed(spark, (2, "A", "1–1", "2026-09-03 01:00:00"), (1, "A", "9–9", "2026-09-02 09:00:00")))
    for raw, merged, goals in ((morning, 1, {1: None, 2: 0}), (evening, 1, {1: 2, 2: 0, 3: None}), (evening, 0, {1: 2, 2: 0, 3: None}),
                               (night, 1, {1: 2, 2: 1, 3: None}), (night, 0, {1: 2, 2: 1, 3: None})):
        assert merge.merge_days(spark, raw, table, s, compact_after=3) == merged
        assert {r.match_id: r.home_goals for r in merge.read_match_table(spark, table).collect()} == goals
    # The third merge compacted the table: one stored row for each match.
    stored = f"{table}/{merge.progress(spark, table).generation}"
    assert spark.read.parquet(stored).count() == 3
