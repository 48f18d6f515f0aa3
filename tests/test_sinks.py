"""What the jobs write: the text archive, fact topics, provisioned dimensions, the backfill."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir
from emporium.plans import backfill, layers
from emporium.sources.sinks import read_text_archive, write_text_archive
from emporium.sources.tables import PARTS_PER_SCAN, spread_by_key
from emporium.sources.warehouse import Warehouse


def _wh(spark, dataset):
    return Warehouse(spark, data_dir(dataset), root=tempfile.mkdtemp(prefix="wh-test-"))


def test_text_archive_reads_back_per_day(spark):
    wh = _wh(spark, "odd")
    rows = layers.raw_log_archive(wh)
    written = spark.read.text(wh.complete_path("raw_log_archive"))
    got = Counter((str(r["ingest_date"]), r["value"]) for r in written.collect())
    want = Counter((str(r["ingest_date"]), r["line"]) for r in rows.collect())
    assert got == want


def test_archived_lines_read_back_as_they_were(spark, tmp_path):
    lines = ["a\nb", "\r\n", "plain", "", "\x1b", "\x1bn", "\x1be\n", '{"a":"\\n"}', "n\x1b\x1b\rr"]  # made-up lines
    rows = spark.createDataFrame([("2024-03-05", text) for text in lines], "ingest_date string, line string")
    write_text_archive(rows, str(tmp_path / "archive"))
    assert Counter(r.line for r in read_text_archive(spark, str(tmp_path / "archive")).collect()) == Counter(lines)


def test_fact_topics_and_dimension_tables(spark):
    wh = _wh(spark, "odd")
    routed = layers.routed(wh)
    topics = spark.read.text(wh.complete_path("_topics/facts"))
    want = {r["sink_table"]: r["count"] for r in routed.where("sink_type = 'kafka'").groupBy("sink_table").count().collect()}
    got = {r["sink_table"]: r["count"] for r in topics.groupBy("sink_table").count().collect()}
    assert got == want
    plan = layers.dim_provision(wh).collect()
    for row in plan:
        cols = spark.read.parquet(wh.complete_path(f"dimensions/{row['sink_table']}")).columns
        assert row["pk"] in cols


def test_backfill_replaces_only_its_days_and_reruns_cleanly(spark):
    wh = _wh(spark, "sf0.001")
    serving = tempfile.mkdtemp(prefix="serving-test-")
    first = backfill.summaries_backfill(wh, "2024-03-05", "2024-03-06", serving).collect()
    outside_before = spark.read.parquet(f"{serving}/visitor_stats").where(F.col("dt") < "2024-03-05").count()
    assert outside_before == 0
    backfill.summaries_backfill(wh, "2024-03-07", "2024-03-07", serving)
    again = backfill.summaries_backfill(wh, "2024-03-05", "2024-03-06", serving).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    days = {str(r["dt"]) for r in spark.read.parquet(f"{serving}/visitor_stats").select("dt").distinct().collect()}
    assert days == {"2024-03-05", "2024-03-06", "2024-03-07"}


def test_topics_are_stored_compressed(spark, tmp_path):
    """Made-up rows whose JSON repeats the same names in every line."""
    from emporium.sources.sinks import publish_json

    publish_json(spark.range(5000).selectExpr("id AS a_long_name", "'x' AS another_long_name").coalesce(1), str(tmp_path / "topic"))
    size = sum(f.stat().st_size for f in (tmp_path / "topic").glob("part-*"))
    assert size < 5000 * 10
    lines = spark.read.text(str(tmp_path / "topic")).collect()
    assert len(lines) == 5000 and lines[0].value.startswith('{"a_long_name":')


def test_log_events_are_written_in_even_parts(spark):
    """A task that writes its own rows as they come would give each kind a file of its own."""
    wh = _wh(spark, "odd")
    wh._cache["log_parsed"] = layers.log_parsed(wh).repartition(5)
    layers.log_events(wh)
    pages = spark.read.parquet(f"{wh.complete_path('log_events')}/kind=page")
    assert len(pages.inputFiles()) == 1


def test_large_inputs_are_parsed_in_many_small_parts(spark):
    scanned = 2 * spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, scanned).withColumn("line", F.lit("x"))
    spread = spread_by_key(rows, "id").distinct()
    assert spread.rdd.getNumPartitions() == PARTS_PER_SCAN * scanned
    assert spread.count() == 1000
