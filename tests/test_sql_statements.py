"""Each batch query equals its independent SQL statement, run by DuckDB on the same tables.

Run on the smallest generated tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

import pytest

import compare
from conftest import data_dir
from emporium.plans import queries, statements

QUERIES = [n for n in statements.names() if hasattr(queries, n)]
JSON_COLUMNS = {"cdc_routing": ("payload",)}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(spark, dataset, name):
    source = data_dir(dataset)
    df = getattr(queries, name)(spark, source)
    json_cols = JSON_COLUMNS.get(name, ())
    got = compare.spark_rows(df, json_cols)
    want = compare.duck_rows(compare.duck(source), statements.statement(name), df.columns, json_cols)
    assert compare.same(got, want), compare.diff(got, want)
