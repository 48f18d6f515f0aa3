"""Database change log: cleaning, routing by rules, column projection and typed facts.

Change payloads are parsed into Spark's VARIANT type, which keeps every digit of a JSON
number and distinguishes a JSON null from an absent key; payloads written back out as
JSON therefore compare equal, as values, to what the database sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import allow_repeated_keys, json_object, typed_value
from ..functions.time import parse_wall_time
from ..sources.tables import spread_by_key

SINK_FACT = "kafka"
SINK_DIMENSION = "hbase"
ROUTED_SINK_TYPES = (SINK_FACT, SINK_DIMENSION)


def parse_changes(db_binlog: DataFrame) -> DataFrame:
    """One row per distinct binlog_pos: table, type, normalised op, data and the first failed check.

    Repeated positions are copies of one change and count once.

    reason is 'malformed' (not a complete JSON object), 'no_table' (table absent or
    null) or 'no_data' (data absent, null, not an object, or empty); null when clean.
    """
    raw = spread_by_key(db_binlog.select("binlog_pos", "captured_at", "message"), "binlog_pos")
    distinct = raw.distinct()
    return parse_messages(distinct)


def parse_messages(changes: DataFrame) -> DataFrame:
    """Parse and check each change message (no de-duplication; usable on streams)."""
    v = allow_repeated_keys(changes).select(
        "binlog_pos", "captured_at", "message", json_object(F.col("message")).alias("v")
    )
    is_object = F.col("v").isNotNull()
    table = F.try_variant_get(F.col("v"), "$.table", "string")
    data = F.try_variant_get(F.col("v"), "$.data", "map<string,variant>")
    typ = F.try_variant_get(F.col("v"), "$.type", "string")
    ts = typed_value(F.try_variant_get(F.col("v"), "$.ts", "variant"), "bigint")
    step = v.select(
        "binlog_pos", "captured_at", "message", is_object.alias("is_object"),
        table.alias("table"), typ.alias("type"), ts.alias("ts"), data.alias("data"),
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(F.col("table").isNull(), F.lit("no_table"))
        .when(F.coalesce(F.size(F.col("data")), F.lit(0)) <= 0, F.lit("no_data"))
    )
    op = F.when(F.col("type") == "bootstrap-insert", F.lit("insert")).otherwise(F.col("type"))
    return step.select(
        "binlog_pos", "captured_at", "message", reason.alias("reason"),
        "table", "type", op.alias("op"), "ts", "data",
    )


def clean_changes(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "binlog_pos", "captured_at", "table", "op", "ts", "data"
    )


def change_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("binlog_pos", "reason", "message")


def current_rules(routing_rules: DataFrame) -> DataFrame:
    """The routing table without repeated rows, limited to the sink types that are routed."""
    return routing_rules.dropDuplicates(["source_table", "operate_type"]).where(
        F.col("sink_type").isin(*ROUTED_SINK_TYPES)
    )


def keep_listed_columns(data: Column, sink_columns: Column) -> Column:
    """Keep the keys named in a comma list, exact text without trimming; null or '' keeps all."""
    names = F.split(sink_columns, ",")
    keep_all = sink_columns.isNull() | (sink_columns == "")
    return F.when(keep_all, data).otherwise(
        F.map_filter(data, lambda k, _v: F.array_contains(names, k))
    )


def route_changes(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each clean change to the rule for (table, op) and project its payload.

    The rule table is a small configuration table, which the planner sends to all tasks, so the
    changes aren't shuffled for routing.
    """
    r = rules.select(
        F.col("source_table"), F.col("operate_type"), "sink_type", "sink_table",
        "sink_columns", "sink_pk",
    )
    joined = clean.join(
        r, (clean["table"] == r["source_table"]) & (clean["op"] == r["operate_type"]), "inner"
    )
    return joined.select(
        "binlog_pos", "captured_at", "ts", "source_table", "operate_type", "sink_type", "sink_table",
        "sink_pk", keep_listed_columns(F.col("data"), F.col("sink_columns")).alias("payload_map"),
    )


def routed_output(routed: DataFrame) -> DataFrame:
    return routed.select(
        "binlog_pos", "source_table", "operate_type", "sink_type", "sink_table",
        F.to_json(F.col("payload_map")).alias("payload"),
    )


def get(data: Column, key: str, spark_type: str) -> Column:
    """Typed value of one key of a change's data; absent, null or ill-typed gives null."""
    return typed_value(data[key], spark_type)


def money(data: Column, key: str) -> Column:
    return get(data, key, "decimal(16,2)")


def wall_time(data: Column, key: str) -> Column:
    return parse_wall_time(get(data, key, "string"))


def inserts_of(clean: DataFrame, table: str) -> DataFrame:
    return clean.where((F.col("table") == table) & (F.col("op") == "insert"))


def orders_typed(clean: DataFrame) -> DataFrame:
    from ..functions.time import local_day, local_hour

    d = F.col("data")
    typed = inserts_of(clean, "order_info").select(
        "binlog_pos",
        get(d, "id", "bigint").alias("id"),
        get(d, "province_id", "bigint").alias("province_id"),
        get(d, "user_id", "bigint").alias("user_id"),
        get(d, "order_status", "string").alias("order_status"),
        money(d, "total_amount").alias("total_amount"),
        money(d, "activity_reduce_amount").alias("activity_reduce_amount"),
        money(d, "coupon_reduce_amount").alias("coupon_reduce_amount"),
        money(d, "original_total_amount").alias("original_total_amount"),
        money(d, "feight_fee").alias("feight_fee"),
        wall_time(d, "expire_time").alias("expire_time"),
        wall_time(d, "create_time").alias("create_time"),
        wall_time(d, "operate_time").alias("operate_time"),
    )
    return typed.withColumn("create_date", local_day(F.col("create_time"))).withColumn(
        "create_hour", local_hour(F.col("create_time"))
    )


def order_lines_typed(clean: DataFrame) -> DataFrame:
    d = F.col("data")
    return inserts_of(clean, "order_detail").select(
        "binlog_pos",
        get(d, "id", "bigint").alias("id"),
        get(d, "order_id", "bigint").alias("order_id"),
        get(d, "sku_id", "bigint").alias("sku_id"),
        get(d, "sku_num", "bigint").alias("sku_num"),
        get(d, "sku_name", "string").alias("sku_name"),
        money(d, "order_price").alias("order_price"),
        money(d, "split_total_amount").alias("split_total_amount"),
        money(d, "split_activity_amount").alias("split_activity_amount"),
        money(d, "split_coupon_amount").alias("split_coupon_amount"),
        wall_time(d, "create_time").alias("create_time"),
    )


def payments_typed(clean: DataFrame) -> DataFrame:
    d = F.col("data")
    return inserts_of(clean, "payment_info").select(
        "binlog_pos",
        get(d, "id", "bigint").alias("id"),
        get(d, "order_id", "bigint").alias("order_id"),
        get(d, "user_id", "bigint").alias("user_id"),
        get(d, "payment_type", "string").alias("payment_type"),
        get(d, "subject", "string").alias("subject"),
        money(d, "total_amount").alias("total_amount"),
        wall_time(d, "create_time").alias("create_time"),
        wall_time(d, "callback_time").alias("callback_time"),
    )


#: Changes that the product summary counts besides orders and payments.
ACTIVITY_TABLES = ["favor_info", "cart_info", "order_refund_info", "comment_info"]


def event_times(clean: DataFrame, tables: list[str]) -> DataFrame:
    """Rows (binlog_pos, table, event_time, captured_at): when what was inserted into these tables happened, and when it was captured."""
    inserts = clean.where(F.col("table").isin(*tables) & (F.col("op") == "insert"))
    return inserts.select("binlog_pos", "table", wall_time(F.col("data"), "create_time").alias("event_time"), "captured_at")


def product_activity(clean: DataFrame) -> DataFrame:
    """Favourite, cart, refund and comment inserts reduced to product measures at create_time.

    One narrow table (kind, sku_id, order_id, refund_amount, appraise, event_time) so the
    product summary reads the change layer once for all four kinds.
    """
    d = F.col("data")
    return clean.where(F.col("table").isin(*ACTIVITY_TABLES) & (F.col("op") == "insert")).select(
        "binlog_pos",
        F.col("table").alias("kind"),
        get(d, "sku_id", "bigint").alias("sku_id"),
        get(d, "order_id", "bigint").alias("order_id"),
        money(d, "refund_amount").alias("refund_amount"),
        get(d, "appraise", "string").alias("appraise"),
        wall_time(d, "create_time").alias("event_time"),
    )


def marked_products(clean: DataFrame) -> DataFrame:
    """Rows (user_id, sku_id, kind, time) of products that users marked as favourites or put into their cart."""
    d = F.col("data")
    marked = clean.where(F.col("table").isin("favor_info", "cart_info") & (F.col("op") == "insert"))
    return marked.select(
        get(d, "user_id", "bigint").alias("user_id"), get(d, "sku_id", "bigint").alias("sku_id"), F.col("table").alias("kind"), wall_time(d, "create_time").alias("time")
    )
