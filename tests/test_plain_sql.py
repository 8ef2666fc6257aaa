"""Every query with a plain SQL equivalent must match it on typical, edge-case and empty tables."""

import pytest

from flagfall.cli import all_queries
from flagfall.plain_sql import has_plain_sql
from tests.compare import assert_matches_plain_sql

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if has_plain_sql(query)]
)
def test_query_matches_plain_sql(spark, every_dir, name):
    assert_matches_plain_sql(spark, QUERIES[name], *every_dir)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not has_plain_sql(query)]
)
def test_query_without_plain_sql_handles_empty_tables(spark, empty_dir, name):
    expected = [(None, 0, 0, 0)] if name == "approx_distinct_trips" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected
