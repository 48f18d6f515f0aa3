"""Queries without a SQL statement, checked against plain-Python versions on the small tables."""

import datetime as dt
import decimal
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from emporium.plans import queries


def _changes(source):
    con = duckdb.connect()
    msgs = dict(con.execute(f"SELECT binlog_pos, message FROM '{source}/db_binlog.parquet'").fetchall())
    rules = con.execute(f"SELECT DISTINCT source_table, operate_type, sink_type, sink_table, sink_columns FROM '{source}/routing_rules.parquet'").fetchall()
    out = []
    for pos in sorted(msgs):
        try:
            doc = json.loads(msgs[pos], parse_float=decimal.Decimal)
        except ValueError:
            continue
        if not isinstance(doc, dict) or doc.get("table") is None or not isinstance(doc.get("data"), dict) or not doc["data"]:
            continue
        op = "insert" if doc.get("type") == "bootstrap-insert" else doc.get("type")
        for st, ot, sink_type, sink_table, cols in rules:
            if st == doc["table"] and ot == op and sink_type in ("kafka", "hbase"):
                keep = doc["data"] if not cols else {k: v for k, v in doc["data"].items() if k in cols.split(",")}
                out.append((pos, op, sink_table, keep))
    return out


def _apply(snapshot, changes, sink_table, columns, convert):
    dim = {k: dict(v) for k, v in snapshot.items()}
    for _pos, op, sink, payload in changes:
        if sink != sink_table:
            continue
        try:
            key = int(payload.get("id"))
        except (TypeError, ValueError):
            continue
        if op == "delete":
            dim.pop(key, None)
            continue
        row = dim.setdefault(key, {c: None for c in columns})
        for c in columns:
            if c in payload:
                row[c] = convert(c, payload[c])
    return dim


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_dim_user_current(spark, dataset):
    source = data_dir(dataset)
    cols = ["login_name", "name", "user_level", "birthday", "gender"]
    snap = {r[0]: dict(zip(cols, r[1:])) for r in duckdb.connect().execute(
        f"SELECT id, login_name, name, user_level, birthday, gender FROM '{source}/dim_user.parquet'").fetchall()}

    def convert(c, v):
        if v is None:
            return None
        if c == "birthday":
            try:
                return dt.date.fromisoformat(str(v))
            except ValueError:
                return None
        return str(v)

    want = _apply(snap, _changes(source), "dim_user_info", cols, convert)
    got = {r["id"]: {c: r[c] for c in cols} for r in queries.dim_user_current(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_dim_sku_current(spark, dataset):
    source = data_dir(dataset)
    cols = ["spu_id", "price", "sku_name", "tm_id", "category3_id"]
    snap = {r[0]: dict(zip(cols, r[1:])) for r in duckdb.connect().execute(
        f"SELECT id, spu_id, price, sku_name, tm_id, category3_id FROM '{source}/dim_sku.parquet'").fetchall()}

    def convert(c, v):
        if v is None:
            return None
        if c == "price":
            return decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"))
        if c == "sku_name":
            return str(v)
        return int(v)

    want = _apply(snap, _changes(source), "dim_sku_info", cols, convert)
    got = {r["id"]: {c: r[c] for c in cols} for r in queries.dim_sku_current(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approximate_counts_against_exact(spark, dataset):
    source = data_dir(dataset)
    pages = queries.page_log(spark, source)
    exact = {
        (r["dt"], r["ch"]): r["n"]
        for r in pages.selectExpr(
            "date_from_unix_date(CAST(floor((ts + 28800000) / 86400000) AS INT)) AS dt", "ch", "mid"
        ).groupBy("dt", "ch").agg(F.count_distinct("mid").alias("n")).collect()
    }
    approx = {(r["dt"], r["ch"]): r["devices"] for r in queries.approx_daily_devices(spark, source).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n

    wide = queries.order_wide(spark, source)
    exact_o = {
        (r[0], r[1]): (r[2], r[3]) for r in wide.selectExpr(
            "date_from_unix_date(CAST(floor((unix_millis(create_time) + 28800000) / 86400000) AS INT)) AS dt",
            "sku_id", "order_id", "split_total_amount",
        ).groupBy("dt", "sku_id").agg(F.count_distinct("order_id"), F.sum("split_total_amount")).collect()
    }
    got = {(r["dt"], r["sku_id"]): (r["orders"], r["order_amount"]) for r in queries.approx_sku_daily_orders(spark, source).collect()}
    assert set(got) == set(exact_o)
    for k, (n, amount) in exact_o.items():
        assert got[k][1] == amount
        assert got[k][0] == n if n <= 100 else abs(got[k][0] - n) <= 0.05 * n
