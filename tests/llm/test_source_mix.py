"""Source mixes against plain Python."""

import random

import pytest

from emporium.llm import source_mix

SCHEMA = "doc_id long, text string, source string, size string, place int, target double"


def shared_by_weight(sizes: dict, weights: dict, share: float, most: int) -> dict:
    """Targets by sharing out again and again what sources can't give."""
    targets = dict.fromkeys(sizes, 0.0)
    rest, open_ = share * sum(sizes.values()), {s for s in sizes if weights[s] > 0}
    while rest > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += rest * weights[s] / total
        rest = sum(max(0.0, targets[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if targets[s] >= most * sizes[s]:
                targets[s] = most * sizes[s]
                open_.discard(s)
    return targets


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(5)
    names = ["b", "a", None, "é", "", "Z"]
    rows = []
    for i in range(900):
        source = "a" if draw.random() < 0.4 else draw.choice(names)
        words = draw.choice([0, 1, 3, 20, 60 if source == "b" else 9])
        rows.append((i, None if i % 50 == 7 else "\t ".join(["w"] * words) + " " * (i % 2), source, "x", None, 1.0))
    rows += [rows[3], rows[3], (None, "no id", "a", None, 0, None)]
    return rows


def size(row) -> int:
    return len((row[1] or "").split())


def test_targets_and_words_taken(spark, documents):
    docs = spark.createDataFrame(documents, SCHEMA)
    schedules = source_mix.repeated_schedules(docs, [[4, 2], [1], [1, 3]])
    rows = source_mix.mix_sources(docs, schedules, keep=("doc_id", "source")).collect()
    assert len(rows) == len(documents)
    sizes: dict = {}
    for row in documents:
        sizes[row[2]] = sizes.get(row[2], 0) + size(row)
    order = sorted((s for s in sizes if s is not None)) + [None]
    expected = shared_by_weight(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    taken = dict.fromkeys(sizes, 0)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        assert row.taken <= 2 * row.size and row.taken == sum(c.words for c in row.copies)
        taken[row.source] += row.taken
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 1
    again = source_mix.mix_sources(docs.repartition(5), schedules, keep=("doc_id", "source")).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mix_follows_the_schedules_over_time(spark):
    docs = spark.createDataFrame([(i, "one word", "ab"[i % 2]) for i in range(4000)], "doc_id long, text string, source string")
    schedules = spark.createDataFrame([("a", [2.0, 0.0, 0.0]), ("b", [0.0, 1.0, 0.0])], "source string, weights array<double>")
    mixed = source_mix.mix_sources(docs, schedules, share=0.5, keep=("doc_id", "source"))
    order = source_mix.training_order(mixed).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    early = [r for r in order if r.position < 0.25]
    # Area of `a` until then: 0.375 of 0.5. Area of `b`: 0.125 * 0.5 of 0.5.
    assert sum(r.source == "a" for r in early) == pytest.approx(1000 * 0.75, abs=2)
    assert sum(r.source == "b" for r in early) == pytest.approx(1000 * 0.125, abs=2)
    assert not [r for r in order if r.source == "a" and r.position > 0.51]


def test_nothing_to_mix(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert source_mix.mix_sources(none, source_mix.repeated_schedules(none, [[1]])).collect() == []
    blank = spark.createDataFrame([(1, None, "a", None, None, None), (2, " \n", None, None, None, None)], SCHEMA)
    rows = source_mix.mix_sources(blank, source_mix.repeated_schedules(blank, [[1]])).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0.0, 0)] * 2
    unknown = spark.createDataFrame([(1, "a b c", "new", None, None, None)], SCHEMA)
    other = spark.createDataFrame([("old", [1.0])], "source string, weights array<double>")
    assert source_mix.mix_sources(unknown, other).first().taken == 0


def test_rows_are_mixed_without_python(spark, documents):
    docs = spark.createDataFrame(documents, SCHEMA)
    plan = source_mix.mix_sources(docs, source_mix.repeated_schedules(docs, [[1]]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
