"""Work and storage that must not outgrow the feed: what is shuffled, stored and trained on."""

import glob

import pytest

from matchcast import entrypoints
from matchcast.operators import tuning
from matchcast.operators.matches import current_matches, results_of
from matchcast.settings import RunSettings
from matchcast.sources.tables import read_schedule
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_history_repeats_totals_after_the_last_exchange(spark):
    plan = plan_of(entrypoints.table_history(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan[:plan.index("Generate explode(filter")]


def test_lateness_is_not_found_again_for_totals_and_median(spark):
    plan = plan_of(entrypoints.late_result_audit(spark, data_dir("sf0.001")))
    assert "lateness_days" in plan and "fetched_at" not in plan


@pytest.mark.parametrize("job", ["form_history", "pre_match_estimates"])
def test_past_forms_repeat_no_result(spark, job):
    plan = plan_of(getattr(entrypoints, job)(spark, data_dir("sf0.001")))
    assert "Join" not in plan and "sequence(" not in plan and "ExistingRDD" not in plan


def test_tuning_brings_together_only_results_with_xg(spark):
    current = current_matches(read_schedule(spark, data_dir("sf0.001")), RunSettings())
    plan = plan_of(tuning.estimate_errors(current, RunSettings()))
    sent = plan[plan.index("Exchange hashpartitioning(match_id"):].split("Window")[0]
    assert "isnotnull(xg_for" in sent and "home_xg" not in sent


def test_tuning_sorts_no_history_from_before_the_first_xg(spark):
    current = current_matches(read_schedule(spark, data_dir("sf0.001")), RunSettings())
    plan = plan_of(tuning.estimate_errors(current, RunSettings()))
    sorted_rows = plan[plan.index("Exchange hashpartitioning(league"):]
    assert ">= Subquery" in sorted_rows and "max_by" not in sorted_rows


def test_ratings_bring_meetings_together_once(spark):
    plan = plan_of(entrypoints.team_ratings(spark, data_dir("sf0.001")))
    assert plan.count("FlatMapGroupsInPandas") == 1


@pytest.mark.parametrize("job, batch", [("results_stream", "results"), ("recent_form_stream", "recent_form")])
def test_streams_read_a_table_of_several_files(spark, scratch, job, batch):
    feed = read_schedule(spark, data_dir("sf0.001"))
    feed.repartition(3).write.parquet(f"{scratch}/schedule_raw.parquet")
    found = getattr(entrypoints, job)(spark, scratch)
    if batch == "results":
        assert found.count() == results_of(current_matches(feed, RunSettings())).count()
    else:
        assert found.exceptAll(entrypoints.recent_form(spark, scratch)).isEmpty() and not found.isEmpty()


def test_team_counts_keep_few_columns(spark):
    plan = plan_of(entrypoints.approx_team_counts(spark, data_dir("sf0.001")))
    merged = plan[plan.index("max_by("):].split("\n")[0]
    assert "score" not in merged and "home_xg" not in merged
