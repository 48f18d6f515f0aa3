"""Dimensions: provisioning from the routing rules, upserts from routed changes, the
pre-joined product dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

def dim_provision(routing_rules: DataFrame) -> DataFrame:
    """Dimension tables to create: one row per sink_table of an hbase insert rule.

    columns is the comma list as written (no trimming), empty for a null or empty list;
    pk defaults to 'id'. When two rules name one table, the smaller source_table wins.
    """
    rules = routing_rules.where((F.col("sink_type") == "hbase") & (F.col("operate_type") == "insert"))
    cols = F.when(
        F.col("sink_columns").isNull() | (F.col("sink_columns") == ""), F.array().cast("array<string>")
    ).otherwise(F.split(F.col("sink_columns"), ","))
    pk = F.when(F.col("sink_pk").isNull() | (F.col("sink_pk") == ""), F.lit("id")).otherwise(F.col("sink_pk"))
    chosen = rules.groupBy("sink_table").agg(
        F.min(F.struct(F.col("source_table"), cols.alias("columns"), pk.alias("pk"))).alias("r")
    )
    return chosen.select("sink_table", "r.columns", "r.pk")


NEVER = -(2**62)


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    columns: dict[str, str],
    key: str = "id",
    keep_meta: bool = False,
) -> DataFrame:
    """Upsert routed changes into a dimension snapshot, column by column.

    `changes` has binlog_pos, operate_type and payload_map (map<string,variant>).
    For each key, a change's present payload keys set their columns (JSON null sets
    null), absent columns keep their value, the last write by binlog_pos wins, a delete
    removes the key and a later insert or update starts it again from all-null columns.
    Plain snapshot rows act as writes that precede every change. The key is text where the
    snapshot's is, and a bigint otherwise.

    Written as one grouped aggregation of `max(struct(seq, value))` per column, so it is
    idempotent (replaying a change changes nothing) and needs one shuffle by key. With
    `keep_meta`, the result also carries each column's write position, the last delete
    and write positions and deleted keys (`_alive` false), so applying batches one after
    another gives the same result as applying them all at once, in any arrival order.
    """
    m = F.col("payload_map")
    key_type = "string" if snapshot.schema[key].dataType == StringType() else "bigint"
    change_rows = changes.select(
        F.try_variant_get(m[key], "$", key_type).alias(key),
        F.when(F.col("operate_type") == "delete", F.col("binlog_pos")).alias("_del"),
        F.when(F.col("operate_type") != "delete", F.col("binlog_pos")).alias("_wr"),
        *[
            F.when((F.col("operate_type") != "delete") & F.map_contains_key(m, c), F.col("binlog_pos")).alias(f"_seq_{c}")
            for c in columns
        ],
        *[F.try_variant_get(m[c], "$", t).alias(c) for c, t in columns.items()],
    ).where(F.col(key).isNotNull())

    def meta(name: str, default: Column) -> Column:
        return F.col(name) if name in snapshot.columns else default

    alive = meta("_alive", F.lit(True))
    snap_rows = snapshot.select(
        F.col(key).cast(key_type).alias(key),
        meta("_last_delete", F.lit(None).cast("bigint")).alias("_del"),
        F.when(alive, meta("_last_write", F.lit(NEVER).cast("bigint"))).alias("_wr"),
        *[F.when(alive, meta(f"_seq_{c}", F.lit(NEVER).cast("bigint"))).alias(f"_seq_{c}") for c in columns],
        *[F.col(c).cast(t).alias(c) for c, t in columns.items()],
    )
    rows = snap_rows.unionByName(change_rows)
    per_col = [
        F.max(F.when(F.col(f"_seq_{c}").isNotNull(), F.struct(F.col(f"_seq_{c}").alias("seq"), F.col(c).alias("v")))).alias(f"w_{c}")
        for c in columns
    ]
    agg = rows.groupBy(key).agg(
        F.max("_del").alias("_last_delete"), F.max("_wr").alias("_last_write"), *per_col
    )
    is_alive = F.col("_last_write").isNotNull() & (
        F.col("_last_delete").isNull() | (F.col("_last_write") > F.col("_last_delete"))
    )

    def current(c: str) -> Column:
        w = F.col(f"w_{c}")
        return F.when(F.col("_last_delete").isNull() | (w["seq"] > F.col("_last_delete")), w)

    if keep_meta:
        return agg.select(
            key,
            *[current(c)["v"].alias(c) for c in columns],
            *[current(c)["seq"].alias(f"_seq_{c}") for c in columns],
            "_last_delete", "_last_write", is_alive.alias("_alive"),
        )
    return agg.where(is_alive).select(key, *[current(c)["v"].alias(c) for c in columns])


def product_dimension(
    dim_sku: DataFrame, dim_spu: DataFrame, dim_trademark: DataFrame, dim_category3: DataFrame
) -> DataFrame:
    """Each SKU with its price and ids, plus family, brand and category names (null on a miss).

    The SKU catalogue is the driving side, so no SKU is dropped.
    """
    sku = dim_sku.select(
        F.col("id").alias("sku_id"), "sku_name", "price", "spu_id", "tm_id", "category3_id"
    )
    spu = dim_spu.select(F.col("id").alias("spu_id"), "spu_name")
    tm = dim_trademark.select(F.col("id").alias("tm_id"), "tm_name")
    c3 = dim_category3.select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name"))
    return (
        sku.join(spu, "spu_id", "left")
        .join(tm, "tm_id", "left")
        .join(c3, "category3_id", "left")
        .select(
            "sku_id", "sku_name", "price", "spu_id", "spu_name", "tm_id", "tm_name",
            "category3_id", "category3_name",
        )
    )


USER_COLUMNS = {
    "login_name": "string",
    "name": "string",
    "user_level": "string",
    "birthday": "string",
    "gender": "string",
}

SKU_COLUMNS = {
    "spu_id": "bigint",
    "price": "decimal(16,2)",
    "sku_name": "string",
    "tm_id": "bigint",
    "category3_id": "bigint",
}


def user_snapshot_text(dim_user: DataFrame) -> DataFrame:
    """The stored user snapshot with birthday as 'yyyy-MM-dd' text, as changes carry it."""
    return dim_user.select(
        "id", "login_name", "name", "user_level",
        F.date_format(F.col("birthday"), "yyyy-MM-dd").alias("birthday"), "gender",
    )


def user_dimension_typed(users: DataFrame) -> DataFrame:
    """Birthday text becomes a date; unparseable text becomes null."""
    return users.select(
        "id", "login_name", "name", "user_level",
        F.try_to_date(F.col("birthday"), "yyyy-MM-dd").alias("birthday"), "gender",
    )


def user_dimension_current(dim_user: DataFrame, user_changes: DataFrame) -> DataFrame:
    """The user dimension after routed user changes."""
    return user_dimension_typed(apply_changes(user_snapshot_text(dim_user), user_changes, USER_COLUMNS))


def sku_dimension_current(dim_sku: DataFrame, sku_changes: DataFrame) -> DataFrame:
    snap = dim_sku.select("id", *SKU_COLUMNS)
    return apply_changes(snap, sku_changes, SKU_COLUMNS).select("id", *SKU_COLUMNS)
