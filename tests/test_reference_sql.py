"""Every named query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from orderpay import catalog
from tests.compare import duckdb_rows, same_multiset, spark_rows

NAMES = catalog.reference_sql_names()


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    df = getattr(catalog, name)(spark, tables)
    cols, expected = duckdb_rows(tables, catalog.reference_sql(name))
    assert df.columns == cols
    ok, diff = same_multiset(spark_rows(df), expected)
    assert ok, diff


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    """The small table copy with NULLs, repeated rows and repeated keys."""
    tables = f"{data_dir}/odd"
    df = getattr(catalog, name)(spark, tables)
    cols, expected = duckdb_rows(tables, catalog.reference_sql(name))
    ok, diff = same_multiset(spark_rows(df), expected)
    assert ok, diff


ORDERED = [
    "declined_legitimate_orders",
    "payment_status_profile",
    "status_profile_counts",
    "top_customers",
    "top_customers_declined_legitimate",
]


@pytest.mark.parametrize("name", ORDERED)
def test_query_order_matches_reference_sql(spark, data_dir, name):
    tables = f"{data_dir}/sf0.01"
    df = getattr(catalog, name)(spark, tables)
    _, expected = duckdb_rows(tables, catalog.reference_sql(name))
    assert spark_rows(df) == expected
