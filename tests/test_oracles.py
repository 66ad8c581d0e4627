"""Each query with a SQL statement returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

import storewright.queries as Q
from storewright.oracles import oracle_queries

from compare import differences, duckdb_rows, same_rows, spark_rows

ORACLES = oracle_queries()

# Columns holding JSON text that is compared as a JSON value, not as text.
JSON_COLUMNS = {"bronze_app_details": ("data",)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    json_columns = JSON_COLUMNS.get(name, ())
    columns, actual = spark_rows(getattr(Q, name)(spark, root), json_columns)
    expected_columns, expected = duckdb_rows(root, ORACLES[name], json_columns)
    assert columns == expected_columns
    assert same_rows(expected, actual), differences(expected, actual)
