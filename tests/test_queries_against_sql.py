"""Check that each query with a reference SQL statement returns the same rows as that SQL."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsewatch.queries.catalog import all_queries, get_reference_sql
from tests.support import assert_matches_sql, plan_of

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
JOB_QUERY_NAMES = [name for name in QUERIES_WITH_SQL if name.endswith("_job")]
# These queries build their output from values collected to the driver or a fixed list of rows.
FIXED_SHAPE_QUERIES = [
    "budget_limited_campaigns",
    "churn_window_sensitivity",
    "late_line_restatement",
    "roc_auc_by_scorer",
    "rule_lift_at_k",
    "snapshot_percentiles",
    "stage_schema_report",
]


@pytest.fixture(scope="module")
def empty_shop(awkward_shop, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_shop).iterdir():
        pq.write_table(pq.read_table(path).slice(0, 0), data_dir / path.name)
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_shop, name):
    result = QUERIES_WITH_SQL[name](spark, awkward_shop)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(result))
    assert_matches_sql(result, get_reference_sql(QUERIES_WITH_SQL[name]), awkward_shop)


@pytest.mark.parametrize("name", JOB_QUERY_NAMES)
def test_matches_sql_on_realistic_data(spark, sample_shop, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, sample_shop), get_reference_sql(query), sample_shop)


@pytest.mark.parametrize("name", FIXED_SHAPE_QUERIES)
def test_matches_sql_on_empty_input(spark, empty_shop, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, empty_shop), get_reference_sql(query), empty_shop)
