"""Check that every query with DuckDB reference SQL returns the same rows and has a scalable physical plan."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartrank.catalog import Query, all_queries
from tests.compare import assert_same_rows, run_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def _statement(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize(
    "query",
    list(filter(_statement, all_queries().values())),
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    expected = run_sql(odd_dir, _statement(query))
    assert expected.num_rows
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("name", "lines"),
    [
        ("class_balance", 20),
        ("scoring_grid_features", 3),
    ],
)
def test_query_matches_reference_sql_on_minimal_input(
    spark, odd_dir, tmp_path, name, lines
):
    table = pq.read_table(f"{odd_dir}/invoice_lines.parquet")
    pq.write_table(
        table.take(np.arange(lines) * 240), tmp_path / "invoice_lines.parquet"
    )
    query = all_queries()[name]
    assert_same_rows(
        query(spark, str(tmp_path)), run_sql(str(tmp_path), _statement(query))
    )
