"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest
from compare import compare
from registry import FUNCTIONS

from tradefloor.plans.oracle import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, sf001, name):
    problems = compare(FUNCTIONS[name](spark, sf001), sf001, ORACLES[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb_on_odd_rows(spark, odd_tables, name):
    problems = compare(FUNCTIONS[name](spark, odd_tables), odd_tables, ORACLES[name])
    assert not problems, "\n".join(problems)
