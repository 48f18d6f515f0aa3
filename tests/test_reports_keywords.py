"""Reports, keyword rows and sketches on small made-up summaries."""

import datetime as dt
import decimal

from pyspark.sql import functions as F
from emporium.operators import reports, sketches

D = decimal.Decimal


def test_visitor_comparison_rounding(spark):
    flags = spark.createDataFrame(
        [("1", 1, 5, 2, 1, 2099), ("0", 1, 0, 0, 0, 0), (None, 0, 0, 0, 0, 0)],
        "is_new string, uv_ct bigint, pv_ct bigint, sv_ct bigint, uj_ct bigint, dur_sum bigint",
    )
    got = {r["type"]: (r["new_value"], r["old_value"]) for r in reports.visitor_comparison(flags).collect()}
    assert got["bounce_rate"] == (D("50.00"), D("0.00"))
    assert got["pages_per_session"] == (D("2.50"), D("0.00"))
    assert got["secs_per_session"] == (D("1.10"), D("0.00"))  # rounding once would give 1.0
    assert got["uv"] == (D("1.00"), D("1.00"))


def test_empty_day(spark):
    schema = "stt timestamp, is_new string, uv_ct bigint, pv_ct bigint, sv_ct bigint, uj_ct bigint, dur_sum bigint, order_amount decimal(38,2)"
    empty = spark.createDataFrame([], schema)
    assert reports.daily_gmv(empty, "2024-03-05").collect()[0]["gmv"] == D("0.00")
    series = reports.hourly_series(spark, reports.visitors_by_hour(empty, "2024-03-05")).collect()
    assert [r["hr"] for r in series] == [f"{h:02d}" for h in range(24)]
    assert all(r["uv"] == 0 and r["pv"] == 0 and r["new_uv"] == 0 for r in series)


def test_hours_are_business_hours(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2024, 3, 4, 16, 0, 0), "1", 2, 3, 0, 0, 0), (dt.datetime(2024, 3, 5, 15, 59, 50), "0", 1, 1, 1, 1, 0)],
        "stt timestamp, is_new string, uv_ct bigint, pv_ct bigint, sv_ct bigint, uj_ct bigint, dur_sum bigint",
    )
    got = [tuple(r) for r in reports.visitors_by_hour(rows, "2024-03-05").collect()]
    assert got == [(0, 2, 3, 0, 2), (23, 1, 1, 1, 0)]


def test_top_keywords_rank_by_raw_count(spark):
    ks = spark.createDataFrame(
        [("a", 5, "CLICK", dt.datetime(2024, 3, 5, 1)), ("b", 1, "SEARCH", dt.datetime(2024, 3, 5, 1))],
        "keyword string, ct bigint, source string, stt timestamp",
    )
    got = [tuple(r) for r in reports.top_keywords(ks, "2024-03-05", 1).collect()]
    assert got == [(1, "a", 5, 5)]


def test_top_brands_ties_and_positive_only(spark):
    ps = spark.createDataFrame(
        [(1, "x", D("5.00")), (None, None, D("5.00")), (2, "y", D("5.00")), (3, "z", D("0.00"))],
        "tm_id bigint, tm_name string, order_amount decimal(38,2)",
    ).withColumn("stt", F.lit(dt.datetime(2024, 3, 5, 1)))
    got = [(r["rank"], r["tm_id"]) for r in reports.top_brands(ps, "2024-03-05").collect()]
    assert got == [(1, 1), (2, 2), (3, None)]


def test_sketch_counts_are_close_and_small_groups_exact(spark):
    n_big = 20_000
    rows = spark.range(n_big).select(
        F.lit(1709600000000).cast("bigint").alias("ts"), F.lit("big").alias("ch"), F.concat(F.lit("m"), F.col("id").cast("string")).alias("mid")
    ).unionByName(
        spark.range(100).select(F.lit(1709600000000).cast("bigint").alias("ts"), F.lit("small").alias("ch"),
                                F.concat(F.lit("d"), (F.col("id") % 97).cast("string")).alias("mid"))
    )
    got = {r["ch"]: r["devices"] for r in sketches.approx_daily_devices(rows).collect()}
    assert got["small"] == 97.0
    assert abs(got["big"] - n_big) / n_big < 0.05
