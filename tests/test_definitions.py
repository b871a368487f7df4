"""Test every exact query against its SQL definition. Streaming edge cases are covered in `test_streaming`."""

import pytest

from tests.support import DEFINITIONS, diff_tables, run_sql
from tillbook.catalog import QUERIES, STREAMS

QUERIES_WITH_SQL = [name for name in QUERIES if name in DEFINITIONS]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    expected = run_sql(DEFINITIONS[name], data_dir)
    assert len(expected) > 0
    assert not diff_tables(QUERIES[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in STREAMS]
)
def test_query_matches_sql_definition_on_edge_cases_and_skewed_data(
    spark, awkward_dir, as_if_large, name
):
    expected = run_sql(DEFINITIONS[name], awkward_dir)
    assert len(expected) > 0
    assert not diff_tables(QUERIES[name](spark, awkward_dir).toArrow(), expected)
