"""Comparing a Spark DataFrame with the rows of a DuckDB statement as multisets."""

from __future__ import annotations

import calendar
import datetime as dt
import decimal
import json
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "app_log", "db_binlog", "routing_rules", "dim_province", "dim_trademark", "dim_category3",
    "dim_spu", "dim_sku", "dim_user",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, json_cols: bool = False):
    if v is None:
        return None
    if json_cols and isinstance(v, str):
        doc = json.loads(v, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
        return json.dumps(doc, sort_keys=True, default=lambda d: str(d.normalize()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return int(round(v.timestamp() * 1000))
        return calendar.timegm(v.timetuple()) * 1000 + v.microsecond // 1000
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (decimal.Decimal, float)) and not isinstance(v, bool):
        return str(decimal.Decimal(v).quantize(decimal.Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame, json_columns: tuple[str, ...] = ()) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_millis(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    names = df.columns
    for r in df.select(*cols).collect():
        out.append(tuple(
            _norm(v, names[i] in json_columns) if names[i] in json_columns else _norm(v)
            for i, v in enumerate(r)
        ))
    return out


def duck_rows(con, sql: str, columns: list[str], json_columns: tuple[str, ...] = ()) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [
        tuple(_norm(v, columns[i] in json_columns) for i, v in enumerate(r)) for r in rel.fetchall()
    ]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only sql: {only_b}"


def same(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(a) == Counter(b)
