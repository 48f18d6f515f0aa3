"""Reports from daily summaries against exact values, and recommendations against later orders."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from emporium.functions.time import local_day_from_millis
from emporium.operators import recommendations
from emporium.plans import layers, queries


def test_later_orders_are_among_the_recommendations(spark):
    source, count = data_dir("sf0.1"), 10
    found = queries.sku_recommendations(spark, source, count=count)
    lists = defaultdict(list)
    for r in found.orderBy("user_id", "rank").collect():
        lists[r.user_id].append((r.sku_id, r.score))
    interest = layers.product_interest(queries.warehouse(spark, source)).where("user_id IS NOT NULL")
    skus = {r.id for r in spark.read.parquet(f"{source}/dim_sku.parquet").collect()}
    split = F.col("time") < F.lit(queries.LEARNED_UNTIL)
    assert set(lists) == {r.user_id for r in interest.where(split & F.col("sku_id").isin(skus)).select("user_id").distinct().collect()}
    for items in lists.values():
        assert len({sku for sku, _ in items}) == count and {sku for sku, _ in items} <= skus
        assert [s for _, s in items] == sorted((s for _, s in items), reverse=True)
    later = {(r.user_id, r.sku_id) for r in interest.where(~split & (F.col("kind") == "order")).collect() if r.user_id in lists}
    hits = sum(sku in {s for s, _ in lists[user]} for user, sku in later)
    assert len(later) >= 100 and hits / len(later) >= 4 * count / len(skus)
    assert len({tuple(s for s, _ in items) for items in lists.values()}) > 100


def test_no_behaviour_gives_no_lists(spark):
    none = spark.createDataFrame([(None, 1, "view"), (1, 99, "view")], "user_id long, sku_id long, kind string")
    assert recommendations.sku_recommendations(none, spark.createDataFrame([(1,)], "id long")).collect() == []
