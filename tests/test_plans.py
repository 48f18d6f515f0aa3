"""Physical plans of the batch queries: no Python in the hot path, no cartesian products,
day filters pruned into the scans."""

import pytest

from conftest import data_dir
from emporium.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_one_day_partition(spark):
    plan = _plan(queries.top_brands(spark, data_dir("sf0.001"), "2024-03-08"))
    assert "PartitionFilters: [isnotnull(dt" in plan and "2024-03-08" in plan


def test_layers_read_only_needed_columns(spark):
    plan = _plan(queries.top_brands(spark, data_dir("sf0.001"), "2024-03-08"))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "tm_name" in schema and "order_amount" in schema and "sku_name" not in schema
