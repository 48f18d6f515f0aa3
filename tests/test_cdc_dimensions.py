"""Change-log cleaning, routing, dimension upserts and wide-table joins on made-up changes."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from emporium.operators import cdc, dimensions, orders

RULES = "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string"


def binlog(spark, messages):
    rows = [(i + 1, dt.datetime(2024, 3, 5), m) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, "binlog_pos bigint, captured_at timestamp, message string")


def msg(table, typ, data):
    return json.dumps({"table": table, "type": typ, "data": data})


def test_rejects_and_routing(spark):
    messages = [
        '{"table":"t","type":"insert","data":{"id":1',  # truncated
        json.dumps({"table": None, "type": "insert", "data": {"id": 1}}),
        json.dumps({"table": "t", "type": "insert", "data": None}),
        json.dumps({"table": "t", "type": "insert", "data": {}}),
        json.dumps({"table": "t", "type": "bootstrap-start", "data": {}}),
        '{"table":"t","type":"bootstrap-insert","data":{"id":1,"a":12345678901234567.89,"b":"y"}}',
        msg("nobody", "insert", {"id": 2}),
        msg("coupon_use", "insert", {"id": 3}),
        msg("u", "insert", {"id": 4, " a": 1, "a": 2}),
    ]
    rules = spark.createDataFrame([
        ("t", "insert", "kafka", "dwd_t", "id,a", "id", None),
        ("coupon_use", "insert", "clickhouse", "dws_c", None, "id", None),
        ("u", "insert", "hbase", "dim_u", "id, a", None, ""),
    ], RULES)
    parsed = cdc.parse_changes(binlog(spark, messages))
    reasons = {r["binlog_pos"]: r["reason"] for r in cdc.change_rejects(parsed).collect()}
    assert reasons == {1: "malformed", 2: "no_table", 3: "no_data", 4: "no_data", 5: "no_data"}
    routed = cdc.routed_output(cdc.route_changes(cdc.clean_changes(parsed), cdc.current_rules(rules)))
    got = {r["binlog_pos"]: (r["operate_type"], r["sink_table"], r["payload"]) for r in routed.collect()}
    assert set(got) == {6, 9}
    op, sink, payload = got[6]
    assert (op, sink) == ("insert", "dwd_t")
    assert json.loads(payload, parse_float=decimal.Decimal) == {"id": 1, "a": decimal.Decimal("12345678901234567.89")}
    assert json.loads(got[9][2]) == {"id": 4, " a": 1}


def test_dimension_upsert_sequence(spark):
    snap = spark.createDataFrame([(9, "p", "q")], "id bigint, a string, b string")
    ch = spark.createDataFrame(
        [
            (1, "insert", json.dumps({"id": 1, "a": "x", "b": "y"})),
            (2, "update", json.dumps({"id": 1, "a": None})),
            (5, "insert", json.dumps({"id": 2, "a": "k"})),
            (6, "delete", json.dumps({"id": 2})),
            (7, "insert", json.dumps({"id": 2, "b": "late"})),
        ],
        "binlog_pos bigint, operate_type string, payload string",
    ).select("binlog_pos", "operate_type", F.try_variant_get(F.parse_json("payload"), "$", "map<string,variant>").alias("payload_map"))
    cols = {"a": "string", "b": "string"}

    def run(changes, base=snap):
        return {r["id"]: (r["a"], r["b"]) for r in dimensions.apply_changes(base, changes, cols).collect()}

    assert run(ch) == {9: ("p", "q"), 1: (None, "y"), 2: (None, "late")}
    assert run(ch.unionByName(ch)) == run(ch)  # replaying changes changes nothing
    # applying in two batches through the bookkeeping snapshot gives the same result
    first = dimensions.apply_changes(snap, ch.where("binlog_pos >= 5"), cols, keep_meta=True)
    second = dimensions.apply_changes(first, ch.where("binlog_pos < 5"), cols, keep_meta=True)
    assert {r["id"]: (r["a"], r["b"]) for r in second.where("_alive").collect()} == run(ch)
    # a delete removes the key
    dele = ch.where("binlog_pos <= 2").unionByName(
        spark.createDataFrame([(3, "delete", '{"id": 1}')], "binlog_pos bigint, operate_type string, payload string").select(
            "binlog_pos", "operate_type", F.try_variant_get(F.parse_json("payload"), "$", "map<string,variant>").alias("payload_map"))
    )
    assert 1 not in run(dele)


def test_dim_provision(spark):
    rules = spark.createDataFrame([
        ("b_src", "insert", "hbase", "dim_x", "id, a", "", None),
        ("a_src", "insert", "hbase", "dim_x", "id,a,b", None, None),
        ("c", "insert", "hbase", "dim_y", None, "k", " SALT"),
        ("c", "update", "hbase", "dim_z", "id", "id", None),
        ("d", "insert", "kafka", "dwd_d", "id", "id", None),
    ], RULES)
    got = {r["sink_table"]: (list(r["columns"]), r["pk"]) for r in dimensions.dim_provision(rules).collect()}
    assert got == {"dim_x": (["id", "a", "b"], "id"), "dim_y": ([], "k")}


def test_dimension_upserts_by_the_rules_key(spark, tmp_path):
    """A made-up code table keyed by text: one code changed, one deleted, one new."""
    from emporium.plans import layers
    from emporium.sources.warehouse import Warehouse
    from emporium.streaming import jobs

    def change(pos, op, data):
        return pos, dt.datetime(2024, 3, 5, 1), json.dumps({"table": "base_dic", "type": op, "data": data})

    changes = [
        change(1, "insert", {"dic_code": "1201", "dic_name": "good"}), change(2, "insert", {"dic_code": "012", "dic_name": "kept"}),
        change(3, "update", {"dic_code": "1201", "dic_name": "best"}), change(4, "insert", {"dic_code": "1202", "dic_name": "gone"}),
        change(5, "delete", {"dic_code": "1202"}),
    ]
    rules = [("base_dic", op, "hbase", "dim_base_dic", "dic_code,dic_name", "dic_code", None) for op in ("insert", "update", "delete")]
    spark.createDataFrame(changes, "binlog_pos bigint, captured_at timestamp, message string").write.parquet(f"{tmp_path}/in/db_binlog.parquet")
    spark.createDataFrame(rules, RULES).write.parquet(f"{tmp_path}/in/routing_rules.parquet")
    expected = {("1201", "best"), ("012", "kept")}
    snapshot = layers.upsert_dimensions(Warehouse(spark, f"{tmp_path}/in", f"{tmp_path}/layers"))["dim_base_dic"]
    assert {(r.dic_code, r.dic_name) for r in snapshot.collect()} == expected

    paths, rules_path = jobs.StreamPaths(f"{tmp_path}/streams"), f"{tmp_path}/in/routing_rules.parquet"
    jobs.run_cdc_routing(spark, f"{tmp_path}/in/db_binlog.parquet", rules_path, paths)
    jobs.run_dimension_upserts(spark, rules_path, paths)
    current = jobs.read_dimension(spark, paths.out("dimensions/dim_base_dic"))
    assert {(r.dic_code, r.dic_name) for r in current.collect()} == expected


def _orders(spark, rows):
    return spark.createDataFrame(rows, "id bigint, province_id bigint, user_id bigint, create_time timestamp").select(
        "id", "province_id", "user_id", F.lit("1001").alias("order_status"),
        *[F.lit(decimal.Decimal("100.00")).cast("decimal(16,2)").alias(c) for c in
          ["total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount", "feight_fee"]],
        F.col("create_time").alias("expire_time"), "create_time", F.col("create_time").alias("operate_time"),
    )


def _lines(spark, rows):
    return spark.createDataFrame(rows, "id bigint, order_id bigint, sku_id bigint, create_time timestamp").select(
        "id", "order_id", "sku_id", F.lit(1).cast("bigint").alias("sku_num"), F.lit("line name").alias("sku_name"),
        *[F.lit(decimal.Decimal("10.00")).cast("decimal(16,2)").alias(c) for c in
          ["order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount"]],
        "create_time",
    )


def test_order_wide_bounds_and_lookups(spark):
    t = dt.datetime(2024, 3, 5, 1, 0, 0)
    o = _orders(spark, [(1, 1, 7, t)])
    lines = _lines(spark, [
        (11, 1, 5, t - dt.timedelta(seconds=1)), (12, 1, 5, t), (13, 1, 999, t),
        (14, 1, 5, t + dt.timedelta(seconds=1)), (15, 1, 5, t + dt.timedelta(milliseconds=5)),
        (16, 1, 5, t + dt.timedelta(milliseconds=6)),
    ])
    prov = spark.createDataFrame([(1, "P", "ac", "iso", "iso2")], "id bigint, name string, area_code string, iso_code string, iso_3166_2 string")
    users = spark.createDataFrame([(7, dt.date(1991, 5, 10), "F")], "id bigint, birthday date, gender string")
    prods = spark.createDataFrame([(5, "dim name", decimal.Decimal("1.00"), 50, "spu", 60, "tm", 70, "cat")],
                                  "sku_id bigint, sku_name string, price decimal(16,2), spu_id bigint, spu_name string, tm_id bigint, tm_name string, category3_id bigint, category3_name string")
    wide = orders.order_wide(o, lines, prov, users, prods, as_of=dt.date(2021, 5, 4))
    rows = {r["detail_id"]: r for r in wide.collect()}
    assert set(rows) == {12, 13, 15}
    assert rows[12]["sku_name"] == "dim name" and rows[12]["spu_name"] == "spu"
    assert rows[13]["sku_name"] == "line name" and rows[13]["spu_id"] is None
    assert rows[12]["user_age"] == 30 and rows[12]["province_name"] == "P"
    assert rows[12]["create_date"] == "2024-03-05" and rows[12]["create_hour"] == "09"
    assert wide.columns == orders.ORDER_WIDE_COLUMNS


def test_payment_window(spark):
    t = dt.datetime(2024, 3, 5, 1, 0, 0)
    o = _orders(spark, [(1, 1, 7, t)])
    lines = _lines(spark, [(11, 1, 5, t)])
    empty = spark.createDataFrame([], "id bigint, name string, area_code string, iso_code string, iso_3166_2 string")
    users = spark.createDataFrame([], "id bigint, birthday date, gender string")
    prods = spark.createDataFrame([], "sku_id bigint, sku_name string, price decimal(16,2), spu_id bigint, spu_name string, tm_id bigint, tm_name string, category3_id bigint, category3_name string")
    wide = orders.order_wide(o, lines, empty, users, prods)
    pays = spark.createDataFrame(
        [(100 + s if s is not None else 199, 1, 99, decimal.Decimal("90.00"), t + dt.timedelta(seconds=s) if s is not None else None)
         for s in [-1, 0, 1800, 1801, None]],
        "id bigint, order_id bigint, user_id bigint, total_amount decimal(16,2), callback_time timestamp",
    ).select("id", "order_id", "user_id", "total_amount", F.lit("s").alias("subject"), F.lit("p").alias("payment_type"),
             F.col("callback_time").alias("create_time"), "callback_time")
    pw = orders.payment_wide(pays, wide)
    rows = {r["payment_id"]: r for r in pw.collect()}
    assert set(rows) == {100, 1900}
    assert rows[100]["total_amount"] == decimal.Decimal("90.00") and rows[100]["user_id"] == 99
    assert pw.columns == orders.PAYMENT_WIDE_COLUMNS
