"""Late rows against a real stream and a replay in arrival order (made-up arrivals)."""

import datetime as dt
import random

import pytest
from emporium.operators.running import greatest_before
from emporium.plans import queries

START = dt.datetime(2024, 3, 5)


def test_greatest_before(spark):
    draw = random.Random(2)
    rows = [(draw.randrange(-9_000_000, 40_000_000), i, draw.choice([None, draw.randrange(1000)])) for i in range(3000)]
    got = {r.i: r.before for r in greatest_before(spark.createDataFrame(rows, "t long, i int, v int"), "t", ["t", "i"], "v").collect()}
    top = None
    for _, i, v in sorted(rows, key=lambda r: r[:2]):
        assert got[i] == top
        top = v if top is None else max(top, v or 0)


def late_windows(pages, tolerated_ms):
    windows, top = set(), None
    for p in sorted(pages, key=lambda p: (p.received_at, p.log_id)):
        end = (p.ts // 10_000 + 1) * 10_000
        if top is not None and top >= end + tolerated_ms:
            windows.add(end - 10_000)
        top = p.ts if top is None else max(top, p.ts)
    return windows
