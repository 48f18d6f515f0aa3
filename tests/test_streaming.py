"""Streaming jobs on small made-up inputs that arrive as several files: arrival-order state,
restarts from the checkpoint, and rules reloaded between batches."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from emporium.streaming import jobs

DAY1 = 1709568000000  # 2024-03-05 00:00 at UTC+8
DAY = 86_400_000
FAR = 4102444800000  # an event far in the future closes every open window


def page(mid, ts, is_new="0", last=None):
    p = {"page_id": "home"}
    if last:
        p["last_page_id"] = last
    return json.dumps({"common": {"mid": mid, "is_new": is_new, "ar": "a", "ch": "c", "vc": "v"}, "page": p, "ts": ts})


def arrive(spark, folder, rows):
    """Append one file of (log_id, received_at, line) rows to the input folder."""
    spark.createDataFrame(rows, "log_id bigint, received_at timestamp, line string").coalesce(1).write.mode(
        "append"
    ).parquet(folder)


def test_log_split_follows_arrival_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/out")
    t0 = dt.datetime(2024, 3, 6, 12)
    # the device's day-2 '1' arrives before its day-1 '1'; log_id 2 is delivered twice
    arrive(spark, src, [(1, t0, page("a", DAY1 + DAY, "1")), (2, t0, page("b", DAY1))])
    arrive(spark, src, [(3, t0 + dt.timedelta(minutes=1), page("a", DAY1, "1")), (2, t0, page("b", DAY1))])
    jobs.run_log_split(spark, src, paths)
    first = jobs.read_output(spark, paths, "log_events").count()
    assert first == 3
    # restart: a new file arrives, old files are not read again
    arrive(spark, src, [(4, t0 + dt.timedelta(minutes=2), page("a", DAY1 + 2 * DAY, "1"))])
    jobs.run_log_split(spark, src, paths)
    got = {r["log_id"]: r["is_new"] for r in jobs.read_output(spark, paths, "log_events").collect()}
    assert got == {1: "1", 2: "0", 3: "0", 4: "0"}


def test_lines_that_arrive_hours_late_are_kept(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/out")
    t0 = dt.datetime(2024, 3, 6, 12)
    late = t0 - dt.timedelta(hours=3)
    arrive(spark, src, [(1, t0, page("a", DAY1))])
    arrive(spark, src, [(2, t0 + dt.timedelta(hours=1), page("b", DAY1))])
    for job in (jobs.run_raw_log_archive, jobs.run_log_split):
        job(spark, src, paths, max_files=1)
    # both jobs start again; the late line comes twice, and line 1 once more
    arrive(spark, src, [(3, late, page("c", DAY1)), (1, t0, page("a", DAY1))])
    arrive(spark, src, [(3, late, page("c", DAY1))])
    for job in (jobs.run_raw_log_archive, jobs.run_log_split):
        job(spark, src, paths, max_files=1)
    for name in ("raw_log_forward", "log_events"):
        assert sorted(r["log_id"] for r in jobs.read_output(spark, paths, name).collect()) == [1, 2, 3]


def test_jobs_take_a_stream_in_place_of_a_folder(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/out")
    arrive(spark, src, [(1, dt.datetime(2024, 3, 6, 12), page("a", DAY1))])
    jobs.run_log_split(spark, jobs.read_stream(spark, src, jobs.APP_LOG_SCHEMA), paths)
    assert [r["log_id"] for r in jobs.read_output(spark, paths, "log_events").collect()] == [1]


def test_bounce_stream_equals_definition(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/out")
    t0 = dt.datetime(2024, 3, 6, 12)
    arrive(spark, src, [(1, t0, page("a", DAY1)), (2, t0, page("a", DAY1 + 9_999, last="home")),
                        (3, t0, page("b", DAY1)), (4, t0, page("b", DAY1 + 10_000, last="home"))])
    arrive(spark, src, [(5, t0, page("c", DAY1)), (6, t0, page("c", DAY1 + 2_000))])
    arrive(spark, src, [(9, t0 + dt.timedelta(days=30), page("z", FAR, last="home"))])
    jobs.run_log_split(spark, src, paths)
    jobs.run_bounces(spark, paths)
    got = sorted(r["log_id"] for r in jobs.read_output(spark, paths, "bounces").collect())
    assert got == [3, 6]


def test_rules_reload_between_batches(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, rules, paths = f"{root}/in", f"{root}/rules", jobs.StreamPaths(f"{root}/out")
    schema = "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string"
    spark.createDataFrame([("t", "insert", "kafka", "dwd_t", None, "id", None)], schema).write.mode("overwrite").parquet(rules)

    def change(pos, ident):
        return (pos, dt.datetime(2024, 3, 6, 12, 0, pos), json.dumps({"table": "t", "type": "insert", "data": {"id": ident}}))

    def arrive_change(rows):
        spark.createDataFrame(rows, "binlog_pos bigint, captured_at timestamp, message string").coalesce(1).write.mode(
            "append").parquet(src)

    arrive_change([change(1, 10)])
    jobs.run_cdc_routing(spark, src, rules, paths)
    spark.createDataFrame([("t", "update", "kafka", "dwd_t", None, "id", None)], schema).write.mode("overwrite").parquet(rules)
    arrive_change([change(2, 20), change(1, 10)])
    jobs.run_cdc_routing(spark, src, rules, paths)
    routed = jobs.read_output(spark, paths, "routed")
    assert sorted(r["binlog_pos"] for r in routed.collect()) == [1]
    facts = spark.read.text(paths.out("fact_topics")).where(F.col("sink_table") == "dwd_t")
    assert [json.loads(r["value"]) for r in facts.collect()] == [{"id": 10}]


def test_empty_rules_fail_at_start(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    rules = f"{root}/rules"
    spark.createDataFrame([], "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string").write.parquet(rules)
    try:
        jobs.run_cdc_routing(spark, f"{root}/in", rules, jobs.StreamPaths(f"{root}/out"))
    except ValueError:
        return
    raise AssertionError("an empty rule set must be an error")


def test_unique_visit_stream_emits_each_day_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/out")
    t0 = dt.datetime(2024, 3, 6, 12)
    arrive(spark, src, [(1, t0, page("a", DAY1 + 500)), (2, t0 + dt.timedelta(seconds=1), page("a", DAY1 + 100))])
    arrive(spark, src, [(3, t0 + dt.timedelta(minutes=1), page("a", DAY1 + 50)), (4, t0 + dt.timedelta(minutes=1), page("a", DAY1 + DAY))])
    jobs.run_log_split(spark, src, paths)
    jobs.run_unique_visits(spark, paths)
    got = sorted((str(r["visit_date"]), r["log_id"]) for r in jobs.read_output(spark, paths, "unique_visits").collect())
    assert got == [("2024-03-05", 1), ("2024-03-06", 4)]


def test_replayed_batch_writes_nothing_twice(spark):
    import os

    root = tempfile.mkdtemp(prefix="stream-test-")
    src, rules, paths = f"{root}/in", f"{root}/rules", jobs.StreamPaths(f"{root}/out")
    schema = "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string"
    spark.createDataFrame([("t", "insert", "kafka", "dwd_t", None, "id", None)], schema).write.parquet(rules)
    rows = [(i, dt.datetime(2024, 3, 6, 12, 0, i), json.dumps({"table": "t", "type": "insert", "data": {"id": i}})) for i in range(1, 4)]
    spark.createDataFrame(rows, "binlog_pos bigint, captured_at timestamp, message string").coalesce(1).write.parquet(src)
    jobs.run_cdc_routing(spark, src, rules, paths)

    def files():
        out = set()
        for folder, _dirs, names in os.walk(f"{root}/out"):
            if "_checkpoints" not in folder:
                out |= {os.path.join(folder, n) for n in names if not n.startswith(".")}
        return out

    before = files()
    commits = f"{root}/out/_checkpoints/cdc_routing/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # this test's own checkpoint: forget that the last batch finished, so it runs again
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    jobs.run_cdc_routing(spark, src, rules, paths)
    assert files() == before
    assert sorted(r["binlog_pos"] for r in jobs.read_output(spark, paths, "routed").collect()) == [1, 2, 3]


def test_continuous_trigger_picks_up_new_files(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/out")
    t0 = dt.datetime(2024, 3, 6, 12)
    queries = jobs.run_log_split(spark, src, paths, trigger="1 second")
    try:
        arrive(spark, src, [(1, t0, page("a", DAY1))])
        for q in queries:
            q.processAllAvailable()
        arrive(spark, src, [(2, t0, page("a", DAY1 + 1, last="home"))])
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert sorted(r["log_id"] for r in jobs.read_output(spark, paths, "log_events").collect()) == [1, 2]


def test_topic_records_become_job_inputs(spark):
    from emporium.streaming import kafka

    recs = spark.createDataFrame(
        [("{}", dt.datetime(2024, 3, 6, 12), 2, 5)], "value string, timestamp timestamp, partition int, offset bigint"
    )
    row = kafka.app_log_from_topic(recs).collect()[0]
    assert row["log_id"] == 2 * (1 << 40) + 5 and row["line"] == "{}"
    if not kafka.connector_available(spark):
        try:
            kafka.read_topic(spark, "localhost:1", "t")
        except RuntimeError:
            return
        raise AssertionError("a missing connector must be reported")


def test_visitor_summary_drops_and_reports_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/out")
    t0 = dt.datetime(2024, 3, 6, 12)
    arrivals = [
        [(1, t0, page("a", DAY1 + 1_000, last="home"))],
        [(2, t0 + dt.timedelta(minutes=1), page("a", DAY1 + 60_000, last="home"))],
        [(3, t0 + dt.timedelta(minutes=2), page("b", DAY1 + 2_000, last="home"))],  # late
        [(9, t0 + dt.timedelta(days=30), page("z", FAR, last="home"))],
    ]
    for rows in arrivals:  # the whole chain catches up after each arrival
        arrive(spark, src, rows)
        jobs.run_log_split(spark, src, paths)
        jobs.run_unique_visits(spark, paths)
        jobs.run_bounces(spark, paths)
        jobs.run_visitor_stats(spark, paths, lateness="1 second")
    rows = {r["stt"]: r["pv_ct"] for r in jobs.read_output(spark, paths, "visitor_stats").collect()}
    first_window = dt.datetime(2024, 3, 4, 16, 0, 0)  # UTC start of the window holding DAY1 + 1 s
    assert rows[first_window] == 1  # the late page of device b was dropped
    dropped = spark.read.parquet(paths.out("_late_rows")).collect()
    assert sum(r["rows_dropped_by_watermark"] for r in dropped) >= 1


def test_product_stream_writes_few_files_however_many_tasks_hold_state(spark, tmp_path):
    paths = jobs.StreamPaths(str(tmp_path))
    shown = spark.range(200).selectExpr("'sku_id' AS item_type", "string(id) AS item", f"{DAY1} + id * 10000 AS ts")
    last = spark.range(1).selectExpr("'sku_id' AS item_type", "'999' AS item", f"{FAR} AS ts")
    shown.unionByName(last).coalesce(1).write.parquet(paths.out("display_log"))
    amounts = "sku_id bigint, sku_num bigint, split_total_amount decimal(16,2), order_id bigint"
    spark.createDataFrame([], f"create_time timestamp, {amounts}").write.parquet(paths.out("order_wide"))
    spark.createDataFrame([], f"payment_create_time timestamp, {amounts}").write.parquet(paths.out("payment_wide"))
    products = spark.createDataFrame([], (
        "sku_id bigint, sku_name string, price decimal(16,2), spu_id bigint, spu_name string,"
        " tm_id bigint, tm_name string, category3_id bigint, category3_name string"
    ))
    jobs.run_product_stats(spark, products, paths)
    found = jobs.read_output(spark, paths, "product_stats").where("sku_id < 999")
    assert {r["sku_id"]: r["display_ct"] for r in found.collect()} == {i: 1 for i in range(200)}
    assert len([f for f in found.inputFiles() if "dt=2024-03-05" in f]) == 1  # all windows lie in the first hour of the day


def test_unmatched_payments_survive_a_restart(spark, tmp_path):
    """Made-up changes: a payment whose line comes later, one that never gets a line, and one without an order."""
    paths, source, rules = jobs.StreamPaths(str(tmp_path / "out")), str(tmp_path / "in"), str(tmp_path / "rules")
    columns = "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, sink_pk string"
    spark.createDataFrame([("other", "insert", "kafka", "other", None, None)], columns).write.parquet(rules)
    dims = {
        "province": spark.createDataFrame([], "id long, name string, area_code string, iso_code string, iso_3166_2 string"),
        "user": spark.createDataFrame([], "id long, birthday date, gender string"),
        "product": spark.createDataFrame([], "sku_id long, sku_name string, spu_id long, tm_id long, category3_id long, spu_name string, tm_name string, category3_name string"),
    }
    position = iter(range(100))

    def changes(*rows):
        messages = [(next(position), dt.datetime(2024, 3, 5), json.dumps({"table": t, "type": "insert", "data": data})) for t, data in rows]
        spark.createDataFrame(messages, "binlog_pos long, captured_at timestamp, message string").coalesce(1).write.mode("append").parquet(source)
        jobs.run_cdc_routing(spark, source, rules, paths)
        jobs.run_order_wide(spark, paths, dims)
        jobs.run_unmatched_payments(spark, paths)
        return sorted(r.payment_id for name in ("unmatched_payments", "unmatchable_payments") for r in jobs.read_output(spark, paths, name).collect())

    def order(i, time):
        return [("order_info", {"id": i, "create_time": time}), ("order_detail", {"id": i, "order_id": i, "create_time": time})]

    def payment(i, order_id, time):
        return ("payment_info", {"id": i, "order_id": order_id, "create_time": time, "callback_time": time})

    first = changes(*order(9, "2024-03-05 08:00:00"), payment(1, 1, "2024-03-05 09:00:00"), payment(2, 2, "2024-03-05 09:00:00"), payment(3, None, "2024-03-05 09:00:00"))
    assert first == [3]
    assert changes(*order(1, "2024-03-05 08:40:00")) == [3]
    later = [*order(8, "2024-03-06 08:00:00"), payment(8, 8, "2024-03-06 08:10:00")]
    assert changes(*later) == [2, 3]
    assert changes(*order(7, "2024-03-06 09:00:00")) == [2, 3]


def test_log_streams_call_nothing_for_each_device(spark, tmp_path):
    """Made-up log lines. The state is that of built-in operators, so its cost doesn't follow the number of devices."""
    src, paths = str(tmp_path / "in"), jobs.StreamPaths(str(tmp_path / "out"))
    arrive(spark, src, [(i, dt.datetime(2024, 3, 6, 12), page(f"m{i}", DAY1 + i, "1")) for i in range(20)])
    queries = jobs.run_log_split(spark, src, paths)[:1] + jobs.run_unique_visits(spark, paths)
    assert {o["operatorName"] for q in queries for o in q.lastProgress["stateOperators"]} == {"dedupeWithinWatermark", "dedupe"}
    assert jobs.read_output(spark, paths, "unique_visits").count() == 20


def test_first_days_are_known_over_many_batches(spark, tmp_path, monkeypatch):
    """Made-up log lines: devices first seen in different batches, some of which put all first days together."""
    monkeypatch.setattr(jobs, "BATCHES_TOGETHER", 2)
    src, paths = str(tmp_path / "in"), jobs.StreamPaths(str(tmp_path / "out"))
    for i in range(6):
        at = dt.datetime(2024, 3, 6, 12, i)
        again = [(100 * i + j, at, page(f"m{j}", DAY1 + i * DAY, "1")) for j in range(i)]
        arrive(spark, src, [(100 * i + 99, at, page(f"m{i}", DAY1 + i * DAY, "1")), *again])
    jobs.run_log_split(spark, src, paths, max_files=1)
    rows = jobs.read_output(spark, paths, "log_events").collect()
    assert len(rows) == 21
    assert all((r["is_new"] == "1") == (r["log_id"] % 100 == 99) for r in rows)


def test_first_arrivals_of_many_arrow_batches(monkeypatch):
    import pyarrow as pa

    from emporium.streaming import state

    monkeypatch.setattr(state, "GATHERED", 3)
    rows = [{"mid": m, "visit_date": d, "received_at": 100 - i, "log_id": i} for i, (m, d) in enumerate([("a", 1), ("b", 1), (None, 1), ("a", 2)] * 5)]
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 2]) for i in range(0, 20, 2)]
    found = [r for b in state.first_arrivals(iter(batches)) for r in b.to_pylist()]
    assert sorted(r["log_id"] for r in found) == [16, 17, 18, 19]
    assert list(state.first_arrivals(iter([]))) == []


def test_state_is_dealt_by_cores_and_not_by_the_session_s_shuffles(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/out")
    arrive(spark, src, [(i, dt.datetime(2024, 3, 6, 12), page("a", DAY1)) for i in range(20)])
    usual = spark.conf.get(jobs.SHUFFLE_PARTS)
    spark.conf.set(jobs.SHUFFLE_PARTS, "40")
    try:
        jobs.run_raw_log_archive(spark, src, paths)
        assert spark.conf.get(jobs.SHUFFLE_PARTS) == "40"
    finally:
        spark.conf.set(jobs.SHUFFLE_PARTS, usual)
    state = f"{paths.checkpoint('raw_log_forward')}/state/0"
    parts = [name for name in os.listdir(state) if name.isdigit()]
    assert len(parts) == jobs.PARTS_PER_CORE * spark.sparkContext.defaultParallelism < 40
    assert jobs.read_output(spark, paths, "raw_log_forward").count() == 20
