"""Recompute the four summary tables for a range of days and replace only those days.

Summaries are recomputed from the raw inputs through the batch layers (late rows count in
full), then written with dynamic partition overwrite: every `dt` partition of the range is
replaced, also by an empty one, every other day is left as it was, and a rerun after a failure
simply rewrites the same partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import as_date
from ..sources.warehouse import Warehouse
from . import layers

SUMMARIES = ["visitor_stats", "product_stats", "province_stats", "keyword_stats"]
FIRST_DAY = _dt.date(2024, 3, 4)
LAST_DAY = _dt.date(2024, 3, 10)


def _sources(wh: Warehouse) -> dict[str, tuple[DataFrame, str]]:
    return {
        "visitor_stats": (layers.visitor_stats(wh), "pv_ct"),
        "product_stats": (layers.product_stats(wh), "order_amount"),
        "province_stats": (layers.province_stats(wh), "order_amount"),
        "keyword_stats": (layers.keyword_stats_all(wh), "ct"),
    }


def replace_days(df: DataFrame, path: str, first: _dt.date, last: _dt.date) -> None:
    """Overwrite the dt partitions of [first, last] under `path`, leaving other days alone."""
    rows = df.where((F.col("dt") >= F.lit(first)) & (F.col("dt") <= F.lit(last)))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )
    filled = {r.dt for r in rows.select("dt").distinct().collect()}  # at most one row for each day
    for day in (first + _dt.timedelta(days=i) for i in range((last - first).days + 1)):
        if day not in filled:
            df.where("false").drop("dt").coalesce(1).write.mode("overwrite").parquet(f"{path}/dt={day}")


def summaries_backfill(wh: Warehouse, first_day=FIRST_DAY, last_day=LAST_DAY, serving_root: str | None = None) -> DataFrame:
    first, last = as_date(first_day), as_date(last_day)
    root = serving_root or wh.path("serving")
    spark: SparkSession = wh.spark
    counts = None
    for name, (summary, measure) in _sources(wh).items():
        replace_days(summary, f"{root}/{name}", first, last)
        stored = spark.read.schema(summary.schema).parquet(f"{root}/{name}").where(
            (F.col("dt") >= F.lit(first)) & (F.col("dt") <= F.lit(last))
        )
        c = stored.groupBy("dt").agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(measure), F.lit(0)).cast("decimal(38,2)").alias("amount"),
        ).withColumn("summary", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    grid = spark.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("dt"),
        F.explode(F.array(*[F.lit(n) for n in SUMMARIES])).alias("summary"),
    )
    out = grid.join(counts, ["summary", "dt"], "left")
    return out.select(
        "summary", "dt",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )
