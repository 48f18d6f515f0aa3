"""Runs over newly arrived input against full computations from all input seen so far."""

import datetime as dt
import json
import os
import shutil

from pyspark.sql import functions as F

import compare
from conftest import data_dir
from emporium.plans import incremental, layers, queries
from emporium.sources import tables
from emporium.sources.warehouse import Warehouse

SUMMARIES = {
    "visitor_stats": layers.visitor_stats, "product_stats": layers.product_stats,
    "province_stats": layers.province_stats, "keyword_stats": layers.keyword_stats_all,
}


def as_of(spark, source, folder, until):
    """A copy of the tables with only what had arrived before some time."""
    for name in tables.WAREHOUSE_TABLES:
        arrival = {tables.APP_LOG: "received_at", tables.DB_BINLOG: "captured_at"}.get(name)
        rows = tables.read_table(spark, source, name)
        rows = rows.where(F.col(arrival) < F.lit(until)) if arrival and until else rows
        rows.write.parquet(tables.table_path(folder, name))
    return folder


def assert_equal_to_full(spark, store, folder):
    wh = Warehouse(spark, folder, root=f"{folder}/layers")
    for name, build in SUMMARIES.items():
        full = build(wh)
        columns = [c for c in full.columns if c != "ts"]
        got, want = (compare.spark_rows(df.select(*columns)) for df in (store.rows(name), full))
        assert compare.same(got, want), (name, compare.diff(got, want))


def test_each_run_equals_a_full_computation(spark, tmp_path):
    source, root = data_dir("odd"), str(tmp_path / "store")
    for number, until in enumerate([dt.datetime(2024, 3, 6, 9), dt.datetime(2024, 3, 8, 16, 0, 3), None]):
        store = incremental.take_in(spark, source, root, until)
        assert store.number == number + 1
        if number:
            assert_equal_to_full(spark, store, as_of(spark, source, str(tmp_path / f"as-of-{number}"), until))
    assert incremental.take_in(spark, source, root).number == number + 1  # nothing new: no commit


# Made-up lines of one device: times are UTC milliseconds of 2024-03-05 and the days after it at UTC+8.
MIDNIGHT = 1_709_568_000_000


def line(ts, last="", flag="1", page="home"):
    common = {"mid": "m1", "ch": "c", "vc": "v", "ar": "a", "is_new": flag}
    return json.dumps({"common": common, "page": {"page_id": page, "last_page_id": last, "during_time": 5}, "ts": ts})


def test_late_lines_change_earlier_days(spark, tmp_path):
    source, root = tmp_path / "source", str(tmp_path / "store")
    day = 86_400_000
    arrivals = [
        [line(MIDNIGHT + day - 4_000), line(MIDNIGHT + 3 * day)],
        # A follower after midnight cancels the bounce of the day before, and an earlier first day turns flags.
        [line(MIDNIGHT + day + 1_000, last="home", flag="0")],
        [line(MIDNIGHT - day)],
    ]
    for name in tables.DIMENSIONS + (tables.ROUTING_RULES, tables.WORD_DICT, tables.DB_BINLOG):
        shutil.copytree(p, source / f"{name}.parquet") if os.path.isdir(p := tables.table_path(data_dir("odd"), name)) else (
            source.mkdir(exist_ok=True), shutil.copy(p, source / f"{name}.parquet"))
    start = dt.datetime(2024, 3, 1)
    rows = [(10 * i + j, start + dt.timedelta(days=i), text) for i, texts in enumerate(arrivals) for j, text in enumerate(texts)]
    spark.createDataFrame(rows, "log_id bigint, received_at timestamp, line string").write.parquet(str(source / "app_log.parquet"))

    seen = []
    for i in range(3):
        store = incremental.take_in(spark, str(source), root, start + dt.timedelta(days=i, hours=1))
        found = store.rows("visitor_stats").orderBy("stt").collect()
        seen.append([(r.dt.day, r.is_new, r.pv_ct, r.uj_ct) for r in found])
    assert seen[0] == [(5, "1", 1, 1), (8, "0", 1, 1)]
    assert seen[1] == [(5, "1", 1, 0), (6, "0", 1, 0), (8, "0", 1, 1)]
    assert seen[2] == [(4, "1", 1, 1), (5, "0", 1, 0), (6, "0", 1, 0), (8, "0", 1, 1)]


def test_query_has_both_runs(spark):
    rows = queries.summaries_incremental(spark, data_dir("sf0.001")).collect()
    full = {(r.summary, r.dt): (r.row_count, r.amount) for r in queries.summaries_backfill(spark, data_dir("sf0.001"), "2024-03-01", "2024-03-20").collect() if r.row_count}
    assert {(r.summary, r.dt): (r.rows_after, r.amount_after) for r in rows} == full
    assert not any(r.rows_before for r in rows if r.dt >= dt.date(2024, 3, 11))
