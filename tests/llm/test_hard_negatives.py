"""Hard negatives against all inner products."""

import math

import numpy as np
from pyspark.sql import functions as F

from emporium.llm import hard_negatives
from emporium.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, codes int"


def by_all_products(rows: list[tuple], step: int) -> list[tuple]:
    sound = {}
    for vec_id, label, vector, *_ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        sound[vec_id] = min(sound.get(vec_id, (label, vector)), (label, vector))
    values = {i: np.floor(256 * np.float32(v).astype(float)) for i, (_, v) in sound.items()}
    found = []
    for anchor in (i for i in sound if i % step == 0):
        score = {i: int(values[i] @ values[anchor]) for i in sound}
        ranked = sorted(sound, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if i != anchor and sound[i][0] == sound[anchor][0]][:5]:
            most = score[positive]
            near = [i for i in ranked if sound[i][0] != sound[anchor][0] and 80 * most <= 100 * score[i] <= 100 * most]
            found += [(anchor, positive, rank, i, most, score[i]) for rank, i in enumerate(near[:5], 1)]
    return sorted(found)


def test_equal_to_all_products(spark):
    draw = np.random.default_rng(2)
    centers = draw.standard_normal((4, 20))
    rows = []
    for i in range(600):
        vector = centers[draw.integers(4)] + draw.standard_normal(20) * 0.7
        rows.append((i, int(draw.integers(3)), [float(np.float32(x)) for x in vector], "x", 1))
    same = rows[7][2]
    rows += [(1000 + i, i % 3, same, None, None) for i in range(200)]
    rows += [(2000, None, same, None, None), (None, 1, same, None, None), (2100, 1, None, None, None)]
    rows += [(2200, 1, [math.nan] * 20, None, None), (2300, 1, [None] * 20, None, None), (2400, 1, [math.inf] * 20, None, None)]
    rows += [rows[5], rows[10], rows[10]]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_all_products(rows, 10)
    assert mine_hard_negatives(vectors.where("false"), F.lit(True)).collect() == []


def test_intervals_hold_every_score_and_leave_out_most_rows(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((3000, 100))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = [(i, 0, v.tolist()) for i, v in enumerate(vectors)]
    coded = hard_negatives.add_codes(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"), 100, 256)
    block = hard_negatives.Block(coded.toArrow(), 100, 256)
    every = np.arange(3000)
    for anchor in block.values[:40]:
        low, high = block.intervals(anchor, every)
        scores = block.scores(anchor, every)
        assert (low <= scores).all() and (scores <= high).all()
        assert (high >= np.sort(scores)[-10]).mean() < 0.25
