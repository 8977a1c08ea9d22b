"""Every report with a DuckDB reference statement returns the same rows as it."""

import pytest

from matchcast import entrypoints
from matchcast.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_dir

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    result = getattr(entrypoints, name)(spark, base)
    columns = result.columns
    expected = duck(base, REFERENCE_SQL[name])
    assert list(expected.columns) == columns
    assert_same(result.toPandas(), expected, columns)


# Reports ranked by a distributed sort, checked where the sort samples its
# bounds instead of reading every row.
SAMPLED_SORT_REPORTS = ("form_history", "prediction_drift", "late_result_audit")


@pytest.mark.parametrize("name", SAMPLED_SORT_REPORTS)
def test_ranked_report_matches_reference_sql_at_larger_scale(spark, name):
    base = data_dir("sf0.01")
    result = getattr(entrypoints, name)(spark, base)
    expected = duck(base, REFERENCE_SQL[name])
    assert_same(result.toPandas(), expected, result.columns)
