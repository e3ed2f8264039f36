"""Compare deterministic queries with their reference SQL on recorded, edge-case and empty tables."""

import re
from pathlib import Path

import pytest

import doorward
from doorward.jobs import all_queries
from tests.compare import assert_results_equal, run_reference_query

QUERIES = all_queries()
SQL_QUERY_NAMES = sorted(
    QUERIES.keys()
    & {path.stem for path in Path(doorward.__file__).parent.rglob("*.sql")}
)
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


@pytest.mark.parametrize(
    "name", ["dashboard_refresh", "daily_top_offenders", "rollup_counts_hourly"]
)
def test_result_does_not_depend_on_the_session_time_zone(spark, awkward_dir, name):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_results_equal(
        QUERIES[name](non_utc_session, awkward_dir),
        run_reference_query(name, awkward_dir),
    )
