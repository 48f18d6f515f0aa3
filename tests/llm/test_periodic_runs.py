"""Periodic runs against a search of all periods."""

import random

import numpy as np

from emporium.llm.periodic_runs import find_runs, periodic_runs, strongest_run


def all_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            smaller = (all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= max(shortest, 3 * period) and not any(smaller):
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(draw: random.Random, size: int) -> list[int]:
    words: list[int] = []
    while len(words) < size:
        if words and draw.random() < 0.5:
            back = draw.randint(1, min(len(words), 40))
            words += [words[-back + i % back] for i in range(draw.randint(1, 150))]
        else:
            words += [draw.randrange(draw.choice([1, 2, 5])) for _ in range(draw.randint(1, 10))]
    return words[:size]


def test_runs_are_those_of_all_periods():
    draw = random.Random(3)
    for _ in range(600):
        words = repetitive(draw, draw.choice([0, 1, 5, 30, 100, 200]))
        shortest = draw.choice([4, 10, 24])
        assert find_runs(np.array(words, np.uint64), shortest) == all_runs(words, shortest)


def test_long_repetitions():
    words = np.concatenate([np.ones(300_000), [2], np.ones(300_000)]).astype(np.uint64)
    assert find_runs(words) == [(0, 300_000, 1), (300_001, 300_000, 1)]
    unit = np.random.default_rng(1).integers(0, 1 << 60, 50_000).astype(np.uint64)
    assert find_runs(np.tile(unit, 4)[:-3]) == [(0, 199_997, 50_000)]


def test_texts(spark):
    draw = random.Random(4)
    texts = [" ".join(f"w{w}" for w in repetitive(draw, 150)) for _ in range(40)]
    texts += [None, "", " \n", "a b " * 30, "é\x0b" * 24, "a " * 23, texts[0], texts[0]]
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in enumerate(texts)], "text string, doc_id int, runs string, start int")
    rows = {r.doc_id: r for r in periodic_runs(docs).withColumn("best", strongest_run("runs")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = all_runs(words, 24)
        assert [tuple(r) for r in rows[i].runs] == runs
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert rows[i].collapsed.encode() == b" ".join(w for n, w in enumerate(words) if n not in dropped)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert rows[i].best == best
    assert periodic_runs(docs.where("false")).collect() == []
