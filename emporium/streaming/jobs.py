"""Streaming jobs. Each `run_*` function starts one or more streaming queries that read
folders of arriving files and write under `root`, each with its own checkpoint.

`trigger` is "available_now" (drain what has arrived, then stop: a restartable catch-up)
or a processing-time interval such as "5 seconds" for a continuously running job. Jobs
that other jobs read from write through exactly-once file sinks, so the next job can
start from their output folder as a stream.
"""

from __future__ import annotations

import datetime as _dt
import threading
import time
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import BUSINESS_OFFSET_MS, MS_PER_DAY, local_day, local_day_from_millis, local_hour
from ..operators import cdc, clickstream, dimensions, keywords, orders, stats
from ..operators.lateness import DELAYS
from ..sources.sinks import archived_line
from ..sources.warehouse import path_exists
from . import state as state_fns

# Ship these functions to Python workers by value, so executors need no copy of the
# package installed to run them.
cloudpickle.register_pickle_by_value(state_fns)

AVAILABLE_NOW = "available_now"

APP_LOG_SCHEMA = "log_id bigint, received_at timestamp, line string"
DB_BINLOG_SCHEMA = "binlog_pos bigint, captured_at timestamp, message string"

EVENT_COLUMNS = (
    "log_id bigint, received_at timestamp, kind string, reason string, mid string, uid string,"
    " ar string, ch string, vc string, is_new string, entry string, page_id string,"
    " last_page_id string, item string, item_type string, during_time bigint,"
    " displays_json string, ts bigint, is_entry boolean, line string"
)
EVENT_NAMES = [c.split()[0] for c in EVENT_COLUMNS.split(", ")]
#: The event layer has a folder for each batch.
EVENT_LAYER = f"{EVENT_COLUMNS}, batch_id bigint"

#: After this many batches, the first days of all devices are put into one folder.
BATCHES_TOGETHER = 50

#: Summary rows of so many hours of a day are written to one file in each batch.
HOURS_TOGETHER = 3
#: Tasks among which these are dealt, so that those of one week hardly share any. They hold no state.
TASKS_OF_HOURS = 64

SHUFFLE_PARTS = "spark.sql.shuffle.partitions"
PARTS_PER_CORE = 2
_STARTING = threading.Lock()


class StreamPaths:
    """Output folders and checkpoints of the streaming jobs under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _finish(queries: list[StreamingQuery], trigger: str) -> list[StreamingQuery]:
    if trigger == AVAILABLE_NOW:
        for q in queries:
            q.awaitTermination()
    return queries


def state_parts(spark: SparkSession) -> int:
    """Into how many parts a new job deals its state: a few for each core, and no more than the session's shuffles have.

    Each part costs some files and a report to the driver in every batch and for every operator with state, however few rows
    it holds. A job that goes on from a checkpoint keeps the parts that it has.
    """
    return min(int(spark.conf.get(SHUFFLE_PARTS)), PARTS_PER_CORE * spark.sparkContext.defaultParallelism)


def _start(spark: SparkSession, writer, trigger: str) -> StreamingQuery:
    timed = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    with _STARTING:  # a job takes the session's settings as they are when it starts
        usual = spark.conf.get(SHUFFLE_PARTS)
        spark.conf.set(SHUFFLE_PARTS, str(state_parts(spark)))
        try:
            return timed.start()
        finally:
            spark.conf.set(SHUFFLE_PARTS, usual)


def _file_sink(df: DataFrame, paths: StreamPaths, name: str, trigger: str, partition_by=None, fmt="parquet"):
    w = df.writeStream.format(fmt).outputMode("append").option("path", paths.out(name)).option(
        "checkpointLocation", paths.checkpoint(name)
    ).queryName(f"{name}_{int(time.time() * 1000)}")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _start(df.sparkSession, w, trigger)


def read_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """A folder of arriving Parquet files as a stream; `max_files` caps files per batch.
    The folder is created when missing, so a job can start before its input's producer."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        fs.mkdirs(p)
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def output_schema(spark: SparkSession, folder: str, timeout_s: float = 600.0):
    """Schema of another job's output folder, waiting until its first batch is committed
    (a file sink's `_spark_metadata/0`, or any Parquet file for a per-batch sink)."""
    deadline = time.time() + timeout_s
    while True:
        if path_exists(spark, f"{folder}/_spark_metadata/0") or _has_parquet(spark, folder):
            return spark.read.parquet(folder).schema
        if time.time() > deadline:
            raise TimeoutError(f"no output in {folder} after {timeout_s} s")
        time.sleep(2)


def _has_parquet(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def read_output_stream(spark: SparkSession, paths: "StreamPaths", name: str) -> DataFrame:
    """Another job's output folder as a stream, all new files per micro-batch."""
    folder = paths.out(name)
    return read_stream(spark, folder, output_schema(spark, folder))


def read_arrivals(spark: SparkSession, source: str | DataFrame, schema, max_files: int | None = None) -> DataFrame:
    """Raw arriving rows: a folder of files, or a stream with the same columns, such as a topic."""
    return read_stream(spark, source, schema, max_files) if isinstance(source, str) else source


def each_once(rows: DataFrame, keys: list[str], repeats_within: str) -> DataFrame:
    """The stream without rows that it has seen before, within this time.

    The time counts from when the stream reads a row, not from the row's own clock: a row is
    never too late, however old it is when it arrives.
    """
    seen = rows.withColumn("seen_at", F.current_timestamp()).withWatermark("seen_at", repeats_within)
    return seen.dropDuplicatesWithinWatermark(keys).drop("seen_at")


def read_output(spark: SparkSession, paths: StreamPaths, name: str) -> DataFrame:
    return spark.read.parquet(paths.out(name))


# ---------------------------------------------------------------- behaviour log

def run_raw_log_archive(spark, app_log: str | DataFrame, paths: StreamPaths, trigger: str = AVAILABLE_NOW,
                        repeats_within: str = "2 days", max_files: int | None = None):
    """Archive arriving lines verbatim as text by arrival day, and forward them."""
    src = read_arrivals(spark, app_log, APP_LOG_SCHEMA, max_files)
    rows = each_once(src, ["log_id", "received_at"], repeats_within).select(
        "log_id", local_day(F.col("received_at")).alias("ingest_date"), "line"
    )
    q1 = _file_sink(rows.select("ingest_date", archived_line(F.col("line")).alias("line")), paths, "raw_log_archive", trigger, ["ingest_date"], "text")
    q2 = _file_sink(rows, paths, "raw_log_forward", trigger, ["ingest_date"])
    return _finish([q1, q2], trigger)


def _add_first_days(spark, paths: StreamPaths, batch: DataFrame, batch_id: int) -> DataFrame:
    """Each device's first day (mid, first_day) as known after this batch: that of its first arriving event flagged '1', for ever.

    A batch's folder holds the devices that it adds, and every `BATCHES_TOGETHER`th one holds all devices.
    """
    folder = paths.out("first_days")
    since = max(0, batch_id - 1) // BATCHES_TOGETHER * BATCHES_TOGETHER
    earlier = [f"{folder}/batch_id={i}" for i in range(since, batch_id)]
    known = spark.read.schema("mid string, first_day date").parquet(*earlier) if earlier else None
    day = local_day_from_millis(F.col("ts"))
    flagged = batch.where((F.col("kind") != clickstream.KIND_REJECT) & (F.col("is_new") == "1") & day.isNotNull())
    days = flagged.groupBy("mid").agg(F.min_by(day, F.struct("received_at", "log_id")).alias("first_day"))
    new = days.join(known, "mid", "left_anti") if earlier else days
    together = bool(earlier) and batch_id % BATCHES_TOGETHER == 0
    target = f"{folder}/batch_id={batch_id}"
    (known.unionByName(new) if together else new).write.mode("overwrite").parquet(target)
    return spark.read.schema("mid string, first_day date").parquet(*([] if together else earlier), target)


def _put_in_place(spark, rows: DataFrame, paths: StreamPaths, folder: str) -> None:
    """Write rows elsewhere and move the finished folder, so that streams that read it see all of its files or none."""
    made = f"{paths.root}/_unfinished/{uuid.uuid4().hex}"
    rows.write.parquet(made)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = path(folder)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    if not fs.rename(path(made), target):
        raise OSError(f"{made} can't be moved to {folder}")


def run_log_split(spark, app_log: str | DataFrame, paths: StreamPaths, trigger: str = AVAILABLE_NOW,
                  repeats_within: str = "2 days", max_files: int | None = None):
    """Parse, de-duplicate, repair the new flag in arrival order and write the event layer
    (kind start, page or reject on every row), then the impression layer from it."""
    src = read_arrivals(spark, app_log, APP_LOG_SCHEMA, max_files)
    parsed = clickstream.parse_log(src).withColumn("displays_json", F.to_json("displays")).drop("displays")
    distinct = each_once(parsed, ["log_id", "received_at"], repeats_within)

    def repair_batch(batch: DataFrame, batch_id: int) -> None:
        done = f"{paths.out('log_events')}/batch_id={batch_id}"
        if path_exists(spark, done):
            # a replay of a finished batch: run it for the de-duplication state, write nothing
            batch.write.format("noop").mode("overwrite").save()
            return
        batch.persist()
        first_days = _add_first_days(spark, paths, batch, batch_id)
        _put_in_place(spark, clickstream.repair_new_flag(batch, first_days).select(*EVENT_NAMES), paths, done)
        batch.unpersist()

    # `kind` stays a column (not a folder level), so readers that start before the first
    # batch see the same schema as those that start after it.
    w = distinct.writeStream.foreachBatch(repair_batch).option("checkpointLocation", paths.checkpoint("log_events"))
    q = _start(spark, w, trigger)
    _finish([q], trigger)
    pages = read_stream(spark, paths.out("log_events"), EVENT_LAYER)
    pages = pages.where(F.col("kind") == clickstream.KIND_PAGE).withColumn(
        "displays", F.from_json("displays_json", clickstream.DISPLAY_TYPE)
    )
    q2 = _file_sink(clickstream.display_log(pages), paths, "display_log", trigger)
    return _finish([q, q2], trigger)


def events_stream(spark, paths: StreamPaths, kind: str) -> DataFrame:
    return read_stream(spark, paths.out("log_events"), EVENT_LAYER).where(F.col("kind") == kind)


def pages_with_arrival(spark, paths: StreamPaths) -> DataFrame:
    e = events_stream(spark, paths, clickstream.KIND_PAGE)
    return e.select(
        "log_id", "received_at", "mid", "uid", "ar", "ch", "vc", "is_new", "page_id", "last_page_id",
        "item", "item_type", "during_time", "ts", F.timestamp_millis(F.col("ts")).alias("event_time"),
        "is_entry",
    )


UV_COLUMNS = "mid string, visit_date date, log_id bigint, ts bigint, ar string, ch string, vc string, is_new string"


def run_unique_visits(spark, paths: StreamPaths, trigger: str = AVAILABLE_NOW, lateness: str = "2 days"):
    """Emit each device's first arriving session entry per UTC+8 day, once.

    Tasks first cut a batch down to one entry per device and day. The state is the pairs that have
    been emitted, each until event time has passed the end of its day by `lateness`.
    """
    entries = pages_with_arrival(spark, paths).where(F.col("is_entry"))
    day = local_day_from_millis(F.col("ts"))
    rows = entries.select("mid", day.alias("visit_date"), "log_id", "ts", "ar", "ch", "vc", "is_new", "received_at")
    # Cut down before the shuffle too, so that a device with very many entries is not all in one task.
    near = rows.mapInArrow(state_fns.first_arrivals, rows.schema)
    firsts = near.repartition("mid").mapInArrow(state_fns.first_arrivals, rows.schema)
    day_end = F.timestamp_millis((F.unix_date("visit_date") + 1).cast("bigint") * F.lit(MS_PER_DAY) - F.lit(BUSINESS_OFFSET_MS))
    ends = firsts.withColumn("day_end", day_end).withWatermark("day_end", lateness)
    out = ends.dropDuplicates(["mid", "visit_date", "day_end"]).drop("received_at", "day_end")
    return _finish([_file_sink(out, paths, "unique_visits", trigger)], trigger)


def run_bounces(spark, paths: StreamPaths, trigger: str = AVAILABLE_NOW, timeout_ms: int = 10_000,
                lateness: str = "2 days"):
    """Bounced entries, emitted once event time has passed them by the timeout and lateness.

    Page events of a device form gap sessions (events less than the timeout apart belong
    together); the last event of each session has no follower within the timeout, so a
    session whose last event is an entry yields exactly one bounce. State is one small
    aggregate per open session, however much history the device has.
    """
    pages = pages_with_arrival(spark, paths).withWatermark("event_time", lateness)
    gap = f"{timeout_ms - 1} milliseconds"
    last = F.max(F.struct("ts", "log_id", "is_entry", "ar", "ch", "vc", "is_new", "page_id")).alias("last")
    sessions = pages.groupBy("mid", F.session_window("event_time", gap)).agg(last)
    out = sessions.where(F.col("last.is_entry")).select(
        "last.log_id", "mid", "last.ts", "last.ar", "last.ch", "last.vc", "last.is_new", "last.page_id"
    )
    return _finish([_file_sink(out, paths, "bounces", trigger)], trigger)


# ---------------------------------------------------------------- change log

def change_stream(spark, binlog: str | DataFrame, repeats_within: str = "2 days", max_files: int | None = None) -> DataFrame:
    """Arriving changes parsed and checked, each binlog position once.

    They are parsed before repeats are dropped. Otherwise the filters that follow would parse each message several times.
    """
    src = read_arrivals(spark, binlog, DB_BINLOG_SCHEMA, max_files)
    return each_once(cdc.parse_messages(src), ["binlog_pos", "captured_at"], repeats_within)


def run_cdc_routing(spark, binlog: str | DataFrame, rules_path: str, paths: StreamPaths, trigger: str = AVAILABLE_NOW,
                    repeats_within: str = "2 days", max_files: int | None = None):
    """Route clean changes with the rules current at each micro-batch.

    Each batch re-reads the routing table (so rule edits apply from the next batch without
    a restart) and writes all clean changes, its routed rows and its fact payloads under its own
    batch id. A replayed batch whose output is complete writes nothing; an incomplete one is
    rewritten in place, so downstream file streams see each batch's files once.
    """
    if spark.read.parquet(rules_path).limit(1).count() == 0:
        raise ValueError(f"routing rules at {rules_path} are empty")
    clean = cdc.clean_changes(change_stream(spark, binlog, repeats_within, max_files))

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        folders = {name: f"{paths.out(name)}/batch_id={batch_id}" for name in ("changes", "routed", "fact_topics")}
        missing = {name for name, folder in folders.items() if not path_exists(spark, f"{folder}/_SUCCESS")}
        if not missing:
            # A replay of a batch whose output is complete writes nothing; the batch is
            # still run so the de-duplication state commits its version for this batch.
            batch.write.format("noop").mode("overwrite").save()
            return
        batch.persist()
        routed = cdc.route_changes(batch, cdc.current_rules(spark.read.parquet(rules_path)))
        if "changes" in missing:
            batch.write.mode("overwrite").parquet(folders["changes"])
        if "routed" in missing:
            routed.write.mode("overwrite").parquet(folders["routed"])
        if "fact_topics" in missing:
            facts = routed.where(F.col("sink_type") == cdc.SINK_FACT).select("sink_table", F.to_json("payload_map").alias("value"))
            facts.write.mode("overwrite").partitionBy("sink_table").text(folders["fact_topics"], compression="gzip")
        batch.unpersist()

    w = clean.writeStream.foreachBatch(route_batch).option("checkpointLocation", paths.checkpoint("cdc_routing"))
    return _finish([_start(spark, w, trigger)], trigger)


CHANGES_SCHEMA = (
    "binlog_pos bigint, captured_at timestamp, table string, op string, ts bigint, data map<string,variant>, batch_id bigint"
)

ROUTED_SCHEMA = (
    "binlog_pos bigint, captured_at timestamp, source_table string, operate_type string,"
    " sink_type string, sink_table string, sink_pk string, payload_map map<string,variant>, batch_id bigint"
)


def latest_snapshot(spark, folder: str) -> str | None:
    """Path of the newest complete snapshot (highest batch id with a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return f"{folder}/batch={max(ids)}" if ids else None


def read_dimension(spark, folder: str) -> DataFrame:
    """Readers see the newest complete snapshot only, without bookkeeping columns."""
    path = latest_snapshot(spark, folder)
    snap = spark.read.parquet(path)
    return snap.where(F.col("_alive")).select(*[c for c in snap.columns if not c.startswith("_")])


def run_dim_upsert(spark, paths: StreamPaths, sink_table: str, base_snapshot: DataFrame,
                   columns: dict[str, str], name: str, trigger: str = AVAILABLE_NOW, key: str = "id"):
    """Keep one dimension current from the routed stream, one complete snapshot per batch.

    A batch whose snapshot already exists is skipped (a replay after a restart); otherwise
    the previous snapshot, with its per-column write positions, absorbs the batch's
    changes and the result is written under the batch id.
    """
    folder = paths.out(name)
    changes = read_stream(spark, paths.out("routed"), ROUTED_SCHEMA).where(F.col("sink_table") == sink_table)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/batch={batch_id}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        prev = latest_snapshot(spark, folder)
        snapshot = spark.read.parquet(prev) if prev else base_snapshot
        merged = dimensions.apply_changes(
            snapshot, batch.select("binlog_pos", "operate_type", "payload_map"), columns, key=key, keep_meta=True
        )
        merged.write.mode("overwrite").parquet(target)

    w = changes.writeStream.foreachBatch(upsert).option("checkpointLocation", paths.checkpoint(name))
    return _finish([_start(spark, w, trigger)], trigger)


# ---------------------------------------------------------------- wide tables

def changes_stream(spark, paths: StreamPaths) -> DataFrame:
    """All clean changes, whether or not a rule routes them."""
    return read_stream(spark, paths.out("changes"), CHANGES_SCHEMA).drop("batch_id")


def run_order_wide(spark, paths: StreamPaths, dims: dict[str, DataFrame],
                   trigger: str = AVAILABLE_NOW, lateness: str = "2 hours",
                   as_of: _dt.date = orders.DEFAULT_AS_OF):
    """Interval-join arriving order lines to their orders, then look up the dimensions.

    Each side is watermarked on its create_time; a change delivered twice is dropped
    within the same watermark, and join state is dropped once event time passes a row's
    create_time + 5 ms + lateness.
    """
    o = (
        cdc.orders_typed(changes_stream(spark, paths))
        .withWatermark("create_time", lateness)
        .dropDuplicatesWithinWatermark(["binlog_pos"])
    )
    line = (
        cdc.order_lines_typed(changes_stream(spark, paths))
        .withWatermark("create_time", lateness)
        .dropDuplicatesWithinWatermark(["binlog_pos"])
    )
    wide = orders.order_wide(o, line, dims["province"], dims["user"], dims["product"], as_of)
    return _finish([_file_sink(wide, paths, "order_wide", trigger)], trigger)


def order_wide_stream(spark, paths: StreamPaths) -> DataFrame:
    return read_output_stream(spark, paths, "order_wide")


def run_payment_wide(spark, paths: StreamPaths, trigger: str = AVAILABLE_NOW, lateness: str = "2 hours"):
    """Join arriving payments to order-wide lines created up to 30 minutes before the callback."""
    pays = (
        cdc.payments_typed(changes_stream(spark, paths))
        .withWatermark("callback_time", lateness)
        .dropDuplicatesWithinWatermark(["binlog_pos"])
    )
    wide = order_wide_stream(spark, paths).withWatermark("create_time", lateness)
    out = orders.payment_wide(pays, wide)
    return _finish([_file_sink(out, paths, "payment_wide", trigger)], trigger)


def run_unmatched_payments(spark, paths: StreamPaths, trigger: str = AVAILABLE_NOW, lateness: str = "2 hours"):
    """Payments without an order line from the half hour before their callback, once none can arrive any more.

    Waiting payments are kept in the join's state until event time has passed their callback by
    `lateness`. Payments without an order id or a callback can never match and are given at once.
    """
    columns = ["binlog_pos", F.col("id").alias("payment_id"), "order_id", "user_id", "total_amount", "create_time", "callback_time"]
    never = F.col("order_id").isNull() | F.col("callback_time").isNull()
    payments = cdc.payments_typed(changes_stream(spark, paths)).select(*columns)
    waiting = payments.where(~never).withWatermark("callback_time", lateness).dropDuplicatesWithinWatermark(["binlog_pos"])
    lines = order_wide_stream(spark, paths).select(F.col("order_id").alias("line_order"), F.col("create_time").alias("line_time"))
    lines = lines.withWatermark("line_time", lateness)
    matches = (F.col("order_id") == F.col("line_order")) & F.expr("line_time BETWEEN callback_time - INTERVAL 1800 SECONDS AND callback_time")
    unmatched = waiting.join(lines, matches, "left_outer").where("line_order IS NULL").drop("line_order", "line_time")
    sinks = [_file_sink(unmatched, paths, "unmatched_payments", trigger), _file_sink(payments.where(never), paths, "unmatchable_payments", trigger)]
    return _finish(sinks, trigger)


# ---------------------------------------------------------------- summaries

def _report_late_rows(spark, queries: list[StreamingQuery], paths: StreamPaths, name: str) -> None:
    """Record how many rows each summary dropped as late, from the queries' progress."""
    dropped = 0
    for q in queries:
        for p in q.recentProgress:
            for op in p.get("stateOperators", []):
                dropped += int(op.get("numRowsDroppedByWatermark", 0))
    if queries:
        spark.createDataFrame([(name, dropped)], "summary string, rows_dropped_by_watermark bigint").write.mode(
            "append"
        ).parquet(paths.out("_late_rows"))


def _hours_together(summary: DataFrame) -> DataFrame:
    """The rows with the UTC+8 day of the window start (`dt`), those of a few hours of one day in one task each.

    Otherwise every task that holds state would write a small file for each day.
    """
    return summary.withColumn("dt", local_day(F.col("stt"))).repartition(TASKS_OF_HOURS, "dt", F.floor(local_hour(F.col("stt")) / HOURS_TOGETHER))


def _summary_sink(df: DataFrame, paths: StreamPaths, name: str, trigger: str):
    """Closed windows appended by UTC+8 day of the window start, stamped with the emission
    time (`ts`, epoch ms of the micro-batch) in the sink only."""
    out = _hours_together(df.withColumn("ts", F.unix_millis(F.current_timestamp())))
    return _file_sink(out, paths, name, trigger, ["dt"])


def run_visitor_stats(spark, paths: StreamPaths, trigger: str = AVAILABLE_NOW, lateness: str = DELAYS["visitor_stats"]):
    """Union pages, unique visits and bounces, one watermark after the union, 10 s windows."""
    pages = pages_with_arrival(spark, paths)
    visits = read_stream(spark, paths.out("unique_visits"), UV_COLUMNS)
    bounced = read_output_stream(spark, paths, "bounces")
    measures = stats.visitor_measures(pages, visits, bounced).withWatermark("t", lateness)
    qs = _finish([_summary_sink(stats.visitor_stats(measures), paths, "visitor_stats", trigger)], trigger)
    if trigger == AVAILABLE_NOW:
        _report_late_rows(spark, qs, paths, "visitor_stats")
    return qs


def run_keyword_search_stats(spark, paths: StreamPaths, trigger: str = AVAILABLE_NOW, lateness: str = DELAYS["keyword_search_stats"]):
    # The watermark is set on every page event (not only list pages), so event time keeps
    # moving even while no search arrives.
    pages = pages_with_arrival(spark, paths).withColumn(
        "t_s", F.timestamp_seconds(F.floor(F.col("ts") / 1000))
    ).withWatermark("t_s", lateness)
    toks = keywords.search_tokens(pages, time_col="t_s")
    return _finish([_summary_sink(keywords.keyword_search_stats(toks), paths, "keyword_search_stats", trigger)], trigger)


def run_province_stats(spark, paths: StreamPaths, trigger: str = AVAILABLE_NOW, lateness: str = DELAYS["province_stats"]):
    wide = order_wide_stream(spark, paths).withWatermark("create_time", lateness)
    return _finish([_summary_sink(stats.province_stats(wide), paths, "province_stats", trigger)], trigger)


def run_product_stats(spark, products: DataFrame, paths: StreamPaths,
                      trigger: str = AVAILABLE_NOW, lateness: str = DELAYS["product_stats"]):
    """Seven measure streams, one watermark after the union; closed windows are enriched
    and written per batch id (and published as JSON), so replays overwrite themselves."""
    pages = pages_with_arrival(spark, paths)
    shown = read_output_stream(spark, paths, "display_log")
    wide = order_wide_stream(spark, paths)
    pay = read_output_stream(spark, paths, "payment_wide")
    activity = cdc.product_activity(changes_stream(spark, paths))
    measures = stats.product_measures(pages, shown, wide, pay, activity).withWatermark("t", lateness)
    core = stats.product_stats_core(measures)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table_dir = f"{paths.out('product_stats')}/batch_id={batch_id}"
        topic_dir = f"{paths.out('product_stats_topic')}/batch_id={batch_id}"
        if path_exists(spark, f"{table_dir}/_SUCCESS") and path_exists(spark, f"{topic_dir}/_SUCCESS"):
            # replay of a completed batch: run it for the aggregation state, write nothing
            batch.write.format("noop").mode("overwrite").save()
            return
        named = stats.enrich_products(batch, products).withColumn("ts", F.unix_millis(F.current_timestamp()))
        enriched = _hours_together(named).persist()
        if not path_exists(spark, f"{table_dir}/_SUCCESS"):
            enriched.write.mode("overwrite").partitionBy("dt").parquet(table_dir)
        if not path_exists(spark, f"{topic_dir}/_SUCCESS"):
            enriched.drop("dt").select(F.to_json(F.struct("*")).alias("value")).write.mode("overwrite").text(topic_dir, compression="gzip")
        enriched.unpersist()

    w = core.writeStream.outputMode("append").foreachBatch(write_batch).option(
        "checkpointLocation", paths.checkpoint("product_stats")
    )
    return _finish([_start(spark, w, trigger)], trigger)


def run_keyword_product_stats(spark, paths: StreamPaths, trigger: str = AVAILABLE_NOW):
    """Stateless: each arriving product summary row becomes its keyword rows at once."""
    rows = read_output_stream(spark, paths, "product_stats")
    out = keywords.keyword_product_stats(rows)
    return _finish([_summary_sink(out, paths, "keyword_product_stats", trigger)], trigger)


def run_dimension_upserts(spark, rules_path: str, paths: StreamPaths, trigger: str = AVAILABLE_NOW):
    """One upsert job per dimension table that the rules provision, each starting from an
    empty text-column table and keeping its own snapshots under `dimensions/<table>`."""
    plan = dimensions.dim_provision(spark.read.parquet(rules_path)).collect()  # configuration rows
    started = []
    for row in plan:
        table, pk = row["sink_table"], row["pk"]
        cols = {c: "string" for c in dict.fromkeys(row["columns"]) if c and c != pk}
        schema = ", ".join(f"`{c}` string" for c in [pk, *cols])
        base = spark.createDataFrame([], schema)
        started += run_dim_upsert(spark, paths, table, base, cols, f"dimensions/{table}", trigger, key=pk)
    return started
