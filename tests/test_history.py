"""User history against a replay in plain Python."""

import json
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from emporium.operators import history
from emporium.plans import queries

COLUMNS = list(history.USER_COLUMNS)


def replay(snapshot, changes):
    """All versions of each id, from (pos, op, ts, payload) in any order."""
    running = {i: dict(row) for i, row in snapshot.items()}
    versions = {i: [[dict(row), None, None, True]] for i, row in snapshot.items()}
    for _, op, ts, payload in sorted(changes):
        i = payload["id"]
        if op == "delete":
            if running.pop(i, None) is not None:
                versions[i][-1][2:] = [ts, False]
            continue
        new = running.get(i, dict.fromkeys(COLUMNS)) | {c: v for c, v in payload.items() if c in COLUMNS}
        if new == running.get(i):
            continue
        if i in running:
            versions[i][-1][2:] = [ts, False]
        running[i] = new
        versions.setdefault(i, []).append([new, ts, None, True])
    return {(i, n, *[row[c] for c in COLUMNS], start, end, now) for i, found in versions.items() for n, (row, start, end, now) in enumerate(found, 1)}


@pytest.mark.parametrize("span", [3, 1 << 20])
def test_versions_equal_a_replay(spark, span):
    draw = random.Random(span)
    snapshot = {i: {c: None if c == "birthday" else f"{c}{i}" for c in COLUMNS} for i in range(5)}
    changes = []
    for pos in range(400):
        payload = {c: draw.choice([None, "x", "y"]) for c in COLUMNS if c != "birthday" and draw.random() < 0.3}
        i = 1 if draw.random() < 0.5 else draw.randrange(12)
        changes.append((pos, draw.choice(["insert", "update", "update", "delete"]), 1_700_000_000 + pos // 2, payload | {"id": i}))
    rows = [(p, op, ts, json.dumps(payload)) for p, op, ts, payload in changes]
    frame = spark.createDataFrame(rows, "binlog_pos long, operate_type string, ts long, text string")
    frame = frame.withColumn("payload_map", F.expr("try_variant_get(parse_json(text), '$', 'map<string,variant>')"))
    users = spark.createDataFrame([(i, *[row[c] for c in COLUMNS if c != "birthday"], None) for i, row in snapshot.items()],
                                  "id long, login_name string, name string, user_level string, gender string, birthday date")
    found = history.dimension_history(users, frame, history.USER_COLUMNS, span)
    seconds = [F.unix_seconds(c).alias(c) for c in ("valid_from", "valid_to")]
    got = [tuple(r) for r in found.select("id", "version", *COLUMNS, *seconds, "is_current").collect()]
    assert len(got) == len(set(got)) and set(got) == replay(snapshot, changes)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_current_versions_are_the_current_dimension(spark, dataset):
    found = queries.dim_user_history(spark, data_dir(dataset))
    current = queries.dim_user_current(spark, data_dir(dataset))
    rows = [tuple(r) for r in found.where("is_current").select(*current.columns).collect()]
    assert sorted(rows, key=str) == sorted(map(tuple, current.collect()), key=str)
    assert found.where("valid_from > valid_to OR (is_current AND valid_to IS NOT NULL)").count() == 0
    assert found.where("version > 1").count() > 0
