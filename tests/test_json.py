import datetime

import pytest
from pyspark.sql import functions as F

from emporium.functions.json import json_object, typed_value
from emporium.operators import cdc, clickstream, sketches
from emporium.plans import backfill
from emporium.sources.warehouse import Warehouse

GOOD = '{"common":{"mid":"m1","mid":"m1"},"page":{"page_id":"home","item":12345678901234567890.25},"ts":1}'


@pytest.mark.parametrize(
    ("line", "complete"),
    [(GOOD, True), (f" {GOOD} ", True), (f"{GOOD} xx", False), (GOOD + GOOD, False), (GOOD + "}", False), (GOOD[:-2], False),
     ("{'common':{'mid':'m1'}}", False), ('{},"x":{}', False), (GOOD + ',"v":{"b":2}', False), (GOOD + ',"end_of_line":3', False), ("[1]", False), ("", False), (None, False)],
)  # made-up lines, some broken on purpose
def test_only_one_complete_object_is_accepted(spark, line, complete):
    rows = spark.createDataFrame([(1, datetime.datetime(2024, 3, 4), line)], "log_id long, received_at timestamp, line string")
    row = clickstream.parse_log(rows).first()
    assert (row.kind == "page") == complete
    if complete:
        assert (row.mid, row["item"]) == ("m1", "12345678901234567890.25")
    changes = rows.selectExpr("log_id binlog_pos", "received_at captured_at", "line message")
    assert (cdc.parse_messages(changes).first().reason == "malformed") == (not complete)


def test_values_of_another_form_become_null(spark):
    data = spark.sql("""select parse_json('{"a":true,"b":12.7,"c":"12","d":13}') v""")
    values = data.select(*[typed_value(F.variant_get("v", f"$.{k}", "variant"), "bigint").alias(k) for k in "abcd"]).first()
    assert tuple(values) == (None, None, 12, 13)
    assert data.select(json_object(F.lit(None).cast("string"))).first()[0] is None


def test_empty_text_counts_as_a_device(spark):
    rows = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "mid string")
    assert rows.agg(sketches.distinct_estimate("mid")).first()[0] == 2


def test_layers_follow_their_input(spark, tmp_path):
    for n in (1, 2):
        spark.range(n).write.mode("append").parquet(str(tmp_path / "app_log.parquet"))
        rows = Warehouse(spark, str(tmp_path)).layer("copy", lambda: spark.read.parquet(str(tmp_path / "app_log.parquet")))
        assert rows.count() == (1 if n == 1 else 3)


def test_a_day_that_became_empty_loses_its_rows(spark, tmp_path):
    day, path = datetime.date(2024, 3, 4), str(tmp_path / "summary")
    rows = spark.createDataFrame([(1, day), (2, day + datetime.timedelta(1))], "n long, dt date")
    backfill.replace_days(rows, path, day, day + datetime.timedelta(1))
    backfill.replace_days(rows.where("n = 2"), path, day, day)
    assert [r.n for r in spark.read.parquet(path).collect()] == [2]
