"""Approximate distinct counts with mergeable HyperLogLog sketches.

Spark's `hll_sketch_agg` keeps an exact coupon list while a group is small and switches
to a fixed-size sketch as it grows, so small groups come out exact and large ones within
a bounded relative error, with state that does not grow with the data. Sketches are
mergeable, so daily results can be rolled up without re-reading events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import local_day, local_day_from_millis

# log2 of the number of sketch buckets; 14 gives about 0.8% standard error.
LG_CONFIG_K = 14


def distinct_estimate(col: str, lg_k: int = LG_CONFIG_K):
    # A sketch skips empty text, which is a value like any other here.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), lg_k)).cast("double")


def approx_daily_devices(pages: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    days = pages.where(F.col("ts").isNotNull()).withColumn("dt", local_day_from_millis(F.col("ts")))
    return days.groupBy("dt", "ch").agg(distinct_estimate("mid", lg_k).alias("devices"))


def approx_sku_daily_orders(wide: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    days = wide.where(F.col("create_time").isNotNull()).withColumn("dt", local_day(F.col("create_time")))
    return days.groupBy("dt", "sku_id").agg(
        distinct_estimate("order_id", lg_k).alias("orders"),
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast("decimal(38,2)").alias("order_amount"),
    )
