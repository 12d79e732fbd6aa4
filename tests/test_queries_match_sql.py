"""Tests that each exact-result query matches its reference SQL and has scalable physical plans."""

import pytest

from cashcycle.catalog import all_queries
from cashcycle.runtime import run_concurrently
from cashcycle.sql import load_sql, statement_files
from tests.support import (
    assert_same_records,
    get_physical_plan,
    records,
    fetch_sql_records,
)

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name in statement_files()]
)
def test_query_matches_reference_sql(
    spark, small_dir, awkward_dir, written_plans, name
):
    def check_query(input_dir):
        result_df = all_queries()[name](spark, input_dir)
        assert_same_records(
            records(result_df), fetch_sql_records(input_dir, load_sql(name))
        )
        return get_physical_plan(result_df)

    plans = run_concurrently(
        spark, lambda: check_query(small_dir), lambda: check_query(awkward_dir)
    )
    assert not [
        op for op in UNSCALABLE_OPERATORS if op in "".join(plans + written_plans)
    ]
