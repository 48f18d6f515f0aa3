"""Attribution, funnel and click-through against plain Python over the same stored layers."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from emporium.operators import attribution, sessions
from emporium.plans import layers, queries

EPOCH = dt.datetime(1970, 1, 1)


def at(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


def touches(orders, pages, lookback_s):
    by_user = defaultdict(list)
    for p in pages:
        if p["uid"] and p["uid"].isascii() and p["uid"].isdigit() and p["event_time"]:
            by_user[int(p["uid"])].append((p["event_time"], p["log_id"], p["mid"], p["ch"]))
    found = Counter()
    for o in orders:
        touch = None
        if o["create_time"] is not None:
            near = [p for p in by_user[o["user_id"]] if o["create_time"] - dt.timedelta(seconds=lookback_s) <= p[0] <= o["create_time"]]
            touch = max(near, key=lambda p: p[:2], default=None)
        time, log_id, mid, ch = touch or (None,) * 4
        found[(o["binlog_pos"], o["id"], o["user_id"], o["create_time"], o["total_amount"], log_id, mid, ch, time)] += 1
    return found


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_attribution_on_the_tables(spark, dataset):
    wh = queries.warehouse(spark, data_dir(dataset))
    orders, pages = layers.orders_typed(wh), layers.page_log(wh)
    want = touches(orders.collect(), pages.collect(), 86_400)
    assert Counter(map(tuple, queries.order_attribution(spark, data_dir(dataset)).collect())) == want
    assert any(row[5] for row in want)


def test_attribution_with_ties_and_a_hot_user(spark):
    draw = random.Random(1)
    pages = [(i, draw.choice(["1", "1", "2", "x", None]), f"m{i % 3}", "c", at(draw.randrange(0, 400_000, 500))) for i in range(800)]
    orders = [(i, i, draw.choice([1, 1, 2, 3, None]), None, None if i % 9 == 0 else at(draw.randrange(0, 600_000, 500))) for i in range(200)]
    p = spark.createDataFrame(pages, "log_id long, uid string, mid string, ch string, event_time timestamp")
    o = spark.createDataFrame(orders, "binlog_pos long, id long, user_id long, total_amount decimal(16,2), create_time timestamp")
    got = Counter(map(tuple, attribution.order_attribution(o, p, lookback_s=90, span_s=7).collect()))
    assert got == touches([r.asDict() for r in o.collect()], [r.asDict() for r in p.collect()], 90)


def sessions_of(pages):
    """Each device's events in order, cut at session entries."""
    by_mid = defaultdict(list)
    for p in pages:
        by_mid[p.mid].append(p)
    for events in by_mid.values():
        events.sort(key=lambda p: (p.ts is not None, p.ts or 0, p.log_id))
        session = []
        for p in events:
            if p.is_entry and session:
                yield session
                session = []
            session.append(p)
        yield session


def day(ms):
    return None if ms is None else (at(ms) + dt.timedelta(hours=8)).date()


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("span_ms", [5_000, sessions.SPAN_MS])
def test_funnel_and_click_through_on_the_tables(spark, dataset, span_ms):
    wh = queries.warehouse(spark, data_dir(dataset))
    pages, displays = layers.page_log(wh), layers.display_log(wh)
    shown = defaultdict(list)
    for d in displays.collect():
        if d.item_type == "sku_id" and d.item and d.item.isascii() and d.item.isdigit():
            shown[d.log_id].append(d)
    reached, seen, clicked = Counter(), Counter(), Counter()
    for session in sessions_of(pages.collect()):
        done = 0
        for p in session:
            done += done < 4 and p.page_id == sessions.STAGES[done]
        for stage in range(5):
            reached[(day(session[0].ts), session[0].ch, stage)] += done >= stage
        last = {int(p.item): i for i, p in enumerate(session) if p.page_id == "good_detail" and p.item and p.item.isascii() and p.item.isdigit()}
        for i, p in enumerate(session):
            for d in shown[p.log_id]:
                key = (day(p.ts), p.page_id, d.display_type, d.pos_id)
                seen[key] += 1
                clicked[key] += last.get(int(d.item), -1) > i
    funnel = sessions.shopping_funnel(pages, span_ms=span_ms).collect()
    assert {(r.dt, r.ch, r.stage): r.sessions for r in funnel} == dict(reached) and len(funnel) == len(reached)
    assert all(r.rate == r.sessions / reached[(r.dt, r.ch, 0)] and r.page_id == (None, *sessions.STAGES)[r.stage] for r in funnel)
    through = sessions.impression_click_through(pages, displays, span_ms).collect()
    assert {(r.dt, r.page_id, r.display_type, r.pos_id): (r.impressions, r.clicked) for r in through} == {k: (n, clicked[k]) for k, n in seen.items()}
    assert sum(clicked.values()) > 0 or dataset == "odd"


def test_stages_need_their_order(spark):
    def reached(*names):
        rows = [(i, "m", "c", 1_000 * i, name, i == 0) for i, name in enumerate(names)]
        pages = spark.createDataFrame(rows, "log_id long, mid string, ch string, ts long, page_id string, is_entry boolean")
        return [r.sessions for r in sessions.shopping_funnel(pages, span_ms=2_000).orderBy("stage").collect()]

    assert reached("cart", "good_detail", "home", "cart") == [1, 1, 1, 0, 0]
    assert reached("payment", "trade", "good_detail", "good_detail", "cart", "trade", "payment") == [1, 1, 1, 1, 1]
