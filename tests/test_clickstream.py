"""Behaviour-log operators on small hand-made logs (all lines below are made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from emporium.operators import clickstream

DAY1 = 1709568000000  # 2024-03-05 00:00 at UTC+8
DAY = 86_400_000


def line(mid, ts, page=None, start=None, is_new="0", displays=None, **common):
    doc = {"common": {"mid": mid, "is_new": is_new, "ar": "a", "ch": "c", "vc": "v", **common}, "ts": ts}
    if page is not None:
        doc["page"] = page
    if start is not None:
        doc["start"] = start
    if displays is not None:
        doc["displays"] = displays
    return json.dumps(doc)


def app_log(spark, lines):
    rows = [(i + 1, dt.datetime(2024, 3, 5, 0, 0, i), text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "log_id bigint, received_at timestamp, line string")


def test_rejects_and_kinds(spark):
    lines = [
        '{"common":{"mid":"m1"},"page":{"page_id":"home"',  # truncated
        json.dumps({"page": {"page_id": "home"}, "ts": 1}),  # no common
        json.dumps({"common": {"ar": "1"}, "ts": 1}),  # common without mid
        "[1, 2]",  # not an object
        json.dumps({"common": "x", "ts": 1}),  # common is not an object
        json.dumps({"common": {"mid": "m9"}, "page": {"page_id": "p"}, "displays": [1, {"item": "3"}], "ts": 5}),
        line("m1", DAY1, page={"page_id": "home"}, start={}, displays=[{"item": "1", "item_type": "sku_id"}, {"item": 2, "item_type": "sku_id"}]),
        line("m1", DAY1 + 1, start={"entry": "icon"}, displays=[{"item": "1"}]),
    ]
    events = clickstream.split_log(app_log(spark, lines))
    got = {r["log_id"]: (r["kind"], r["reason"]) for r in events.collect()}
    assert got == {
        1: ("reject", "malformed"), 2: ("reject", "no_common"), 3: ("reject", "no_common"),
        4: ("reject", "malformed"), 5: ("reject", "no_common"), 6: ("page", None), 7: ("page", None), 8: ("start", None),
    }
    shown = clickstream.display_log(events.where("log_id = 7")).orderBy("position").collect()
    assert [(r["position"], r["item"]) for r in shown] == [(1, "1"), (2, "2")]
    split = {r["log_id"]: r["display_ct"] for r in clickstream.log_split_rows(events).collect()}
    assert split[6] == 2 and split[7] == 2 and split[8] == 0


def test_repeated_log_id_counts_once(spark):
    text = line("m1", DAY1, page={"page_id": "home"})
    df = spark.createDataFrame(
        [(7, dt.datetime(2024, 3, 5), text), (7, dt.datetime(2024, 3, 5), text), (8, dt.datetime(2024, 3, 5), text)],
        "log_id bigint, received_at timestamp, line string",
    )
    assert clickstream.split_log(df).count() == 2


def test_new_flag_repair(spark):
    lines = [
        line("a", DAY1, page={"page_id": "home"}, is_new="1"),
        line("a", DAY1 + 5, page={"page_id": "home"}, is_new="1"),
        line("a", DAY1 + DAY, page={"page_id": "home"}, is_new="1"),
        line("b", DAY1, page={"page_id": "home"}, is_new="0"),
        line("b", DAY1 + DAY, page={"page_id": "home"}, is_new="1"),
    ]
    events = clickstream.split_log(app_log(spark, lines))
    got = [r["is_new"] for r in events.orderBy("log_id").collect()]
    assert got == ["1", "1", "0", "0", "1"]


def _pages(spark, rows):
    """rows: (log_id, mid, ts, is_entry)."""
    return spark.createDataFrame(
        [(i, m, t, e, "a", "c", "v", "0", "home") for i, m, t, e in rows],
        "log_id bigint, mid string, ts bigint, is_entry boolean, ar string, ch string, vc string, is_new string, page_id string",
    )


def test_bounce_boundaries(spark):
    pages = _pages(spark, [
        (1, "a", 0, True), (2, "a", 9_999, False),        # follower inside the timeout: no bounce
        (3, "b", 0, True), (4, "b", 10_000, False),       # follower exactly at the timeout: bounce
        (5, "c", 0, True), (6, "c", 2_000, True),         # two entries, nothing after: only the second
        (7, "d", 50_000, True), (8, "d", 50_000, False),  # same ts, later log_id follows
    ])
    got = sorted(r["log_id"] for r in clickstream.bounces(pages).collect())
    assert got == [3, 6]


def test_bounces_match_direct_definition(spark):
    import random

    rnd = random.Random(7)
    rows, lid = [], 0
    for mid in ["a", "b", "c"]:
        t = 0
        for _ in range(200):
            t += rnd.choice([1, 500, 9_998, 9_999, 10_000, 10_001, 30_000])
            lid += 1
            rows.append((lid, mid, t, rnd.random() < 0.5))
    got = sorted(r["log_id"] for r in clickstream.bounces(_pages(spark, rows), 10_000).collect())
    want = []
    by_mid = {}
    for r in rows:
        by_mid.setdefault(r[1], []).append(r)
    for evs in by_mid.values():
        evs.sort(key=lambda r: (r[2], r[0]))
        for i, r in enumerate(evs):
            nxt = evs[i + 1] if i + 1 < len(evs) else None
            if r[3] and (nxt is None or nxt[2] >= r[2] + 10_000):
                want.append(r[0])
    assert got == sorted(want)


def test_unique_visits_one_per_day_whatever_the_order(spark):
    rows = [(1, "a", DAY1 + DAY + 5, True), (2, "a", DAY1 + 3, True), (3, "a", DAY1 + 1, True), (4, "a", DAY1 + 2 * DAY, False)]
    visits = clickstream.unique_visits(_pages(spark, rows)).orderBy("visit_date").collect()
    assert [(str(r["visit_date"]), r["log_id"]) for r in visits] == [("2024-03-05", 3), ("2024-03-06", 1)]


def test_raw_archive_keeps_lines_verbatim(spark):
    odd = '  {"x": "ü\\u0000 trailing"   '  # made-up malformed line
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 4, 17, 0), odd), (2, dt.datetime(2024, 3, 4, 15, 59), odd)],
        "log_id bigint, received_at timestamp, line string",
    )
    rows = {r["log_id"]: r for r in clickstream.raw_archive_rows(df).collect()}
    assert rows[1]["line"] == odd and str(rows[1]["ingest_date"]) == "2024-03-05"
    assert str(rows[2]["ingest_date"]) == "2024-03-04"


def test_large_inputs_are_parsed_in_parts_of_even_size(spark):
    """Made-up lines. Tasks that parse what they read would combine all their parsed rows before the shuffle."""
    lines = spark.range(0, 64, 1, 64).selectExpr("id AS log_id", "timestamp_seconds(id) AS received_at", "'{}' AS line")
    plan = clickstream.parse_distinct(lines)._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("HashAggregate") < plan.index("RepartitionByExpression" if "RepartitionByExpression" in plan else "Exchange")
    assert clickstream.parse_distinct(lines).count() == 64


def test_entry_of_a_start_event_is_its_text_in_any_form(spark):
    # Made-up values, some of a form that the log shouldn't have.
    texts = {'"icon"': "icon", "7": "7", "1.50": "1.5", "true": "true", "null": None, '{"a":[1,"b"]}': '{"a":[1,"b"]}'}
    lines = [(i, f'{{"common":{{"mid":"m"}},"start":{{"entry":{value},"other":1}},"ts":1}}') for i, value in enumerate(texts)]
    raw = spark.createDataFrame(lines, "log_id bigint, line string").withColumn("received_at", F.current_timestamp())
    rows = clickstream.parse_log(raw).orderBy("log_id").collect()
    assert [(r.kind, r.entry) for r in rows] == [("start", text) for text in texts.values()]
