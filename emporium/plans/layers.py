"""The batch pipeline as a set of layers, each built from raw inputs or earlier layers.

Every layer is written once to the warehouse and read back by the layers after it, as the
streaming jobs hand data to each other through topics. This keeps lineages short (a lost
executor recomputes one stage, not the pipeline) and lets Catalyst prune columns and
partitions on every read.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import local_day
from ..operators import cdc, clickstream, dimensions, history, keywords, orders, stats
from ..sources import tables
from ..sources.sinks import publish_json, write_text_archive
from ..sources.warehouse import Warehouse


# ---------------------------------------------------------------- behaviour log

def log_parsed(wh: Warehouse) -> DataFrame:
    """Every distinct log line parsed once (the expensive step), flags as sent."""
    return wh.layer("log_parsed", lambda: clickstream.parse_distinct(wh.table(tables.APP_LOG)))


def log_events(wh: Warehouse) -> DataFrame:
    """Every distinct log line, classified start/page/reject, with the repaired new flag,
    partitioned by kind. The per-device first days are read from the parsed layer's
    columns, so the JSON is parsed only once."""
    def build() -> DataFrame:
        parsed = log_parsed(wh)
        # One row per device; adaptive execution sends a small table to all tasks, and else
        # splits the partitions of hot devices.
        return clickstream.repair_new_flag(parsed, clickstream.first_new_days(parsed))

    # Rows are sorted by kind as they are written; rebalanced, no task sorts more than a part of even size.
    return wh.layer("log_events", build, partition_by=["kind"], rebalance=True)


def pages_with_displays(wh: Warehouse) -> DataFrame:
    return log_events(wh).where(F.col("kind") == clickstream.KIND_PAGE)


def page_log(wh: Warehouse) -> DataFrame:
    return clickstream.page_log(log_events(wh))


def start_log(wh: Warehouse) -> DataFrame:
    return clickstream.start_log(log_events(wh))


def log_rejects(wh: Warehouse) -> DataFrame:
    return clickstream.log_rejects(log_events(wh))


def display_log(wh: Warehouse) -> DataFrame:
    return wh.layer("display_log", lambda: clickstream.display_log(pages_with_displays(wh)))


def unique_visits(wh: Warehouse) -> DataFrame:
    return wh.layer("unique_visits", lambda: clickstream.unique_visits(page_log(wh)))


def bounces(wh: Warehouse, timeout_ms: int = 10_000) -> DataFrame:
    name = "bounces" if timeout_ms == 10_000 else f"bounces_{timeout_ms}"
    return wh.layer(name, lambda: clickstream.bounces(page_log(wh), timeout_ms))


def raw_log_archive(wh: Warehouse) -> DataFrame:
    """Archive lines as text by arrival day, and return the archived rows."""
    rows = clickstream.raw_archive_rows(wh.table(tables.APP_LOG))
    wh.write_once("raw_log_archive", lambda folder: write_text_archive(rows, folder))
    # the lines go on unchanged to the raw log topic
    wh.write_once("_topics/ods_base_log", lambda folder: rows.select("line").write.text(folder))
    return rows


# ---------------------------------------------------------------- change log

def changes(wh: Warehouse) -> DataFrame:
    """Every distinct change, parsed once, with the first failed check (null when clean)."""
    def build() -> DataFrame:
        p = cdc.parse_changes(wh.table(tables.DB_BINLOG))
        return p.withColumn("message", F.when(F.col("reason").isNotNull(), F.col("message")))

    return wh.layer("changes", build, partition_by=["table"], rebalance=True)


def clean_changes(wh: Warehouse) -> DataFrame:
    return cdc.clean_changes(changes(wh))


def cdc_rejects(wh: Warehouse) -> DataFrame:
    return cdc.change_rejects(changes(wh))


def routing_rules(wh: Warehouse) -> DataFrame:
    return cdc.current_rules(wh.table(tables.ROUTING_RULES))


def routed(wh: Warehouse) -> DataFrame:
    """Routed changes with their projected payload map, plus fact topics per sink_table."""
    def build() -> DataFrame:
        return cdc.route_changes(clean_changes(wh), routing_rules(wh))

    r = wh.layer("routed", build, partition_by=["sink_table"], rebalance=True)
    facts = r.where(F.col("sink_type") == cdc.SINK_FACT).select(
        "sink_table", F.to_json("payload_map").alias("value")
    )
    wh.write_once("_topics/facts", lambda folder: facts.write.partitionBy("sink_table").text(folder, compression="gzip"))
    return r


def cdc_routing(wh: Warehouse) -> DataFrame:
    return cdc.routed_output(routed(wh))


def dim_provision(wh: Warehouse) -> DataFrame:
    """The dimension tables the rules need; missing ones are created empty, never altered."""
    plan = dimensions.dim_provision(wh.table(tables.ROUTING_RULES))
    rows = plan.collect()  # a handful of configuration rows

    def create(row) -> None:
        cols = [c for c in dict.fromkeys([row["pk"], *row["columns"]]) if c]
        schema = ", ".join(f"`{c}` string" for c in cols)
        wh.write_once(
            f"dimensions/{row['sink_table']}",
            lambda folder: wh.spark.createDataFrame([], schema).write.parquet(folder),
        )

    _each(create, rows)
    return plan


def _each(fn, items) -> list:
    """Run small independent Spark jobs from a few threads, so they share the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(items)))) as pool:
        return list(pool.map(fn, items))


def upsert_dimensions(wh: Warehouse) -> dict[str, DataFrame]:
    """Apply routed dimension changes to every provisioned dimension table.

    Provisioned tables hold text columns, their keys included, as the dimension store does; each gets a new
    complete snapshot with the changes routed to it (last write per column, deletes
    remove). The tables are independent, so their jobs run side by side. Returns the
    snapshots by table name.
    """
    plan = dim_provision(wh).collect()
    routed(wh)

    def upsert(row):
        table, pk = row["sink_table"], row["pk"]
        cols = {c: "string" for c in dict.fromkeys(row["columns"]) if c and c != pk}
        base = wh.spark.read.parquet(wh.complete_path(f"dimensions/{table}"))
        snap = wh.layer(
            f"dimension_snapshots/{table}",
            lambda: dimensions.apply_changes(base, routed_to(wh, table), cols, key=pk),
        )
        return table, snap

    return dict(_each(upsert, plan))


def routed_to(wh: Warehouse, sink_table: str) -> DataFrame:
    return routed(wh).where(F.col("sink_table") == sink_table).select(
        "binlog_pos", "operate_type", "payload_map"
    )


def dim_user_current(wh: Warehouse) -> DataFrame:
    return wh.layer(
        "dim_user_current",
        lambda: dimensions.user_dimension_current(wh.table(tables.DIM_USER), routed_to(wh, "dim_user_info")),
    )


def dim_user_history(wh: Warehouse) -> DataFrame:
    changes = routed(wh).where(F.col("sink_table") == "dim_user_info")
    return wh.layer("dim_user_history", lambda: history.user_history(wh.table(tables.DIM_USER), changes))


def dim_sku_current(wh: Warehouse) -> DataFrame:
    return wh.layer(
        "dim_sku_current",
        lambda: dimensions.sku_dimension_current(wh.table(tables.DIM_SKU), routed_to(wh, "dim_sku_info")),
    )


def orders_typed(wh: Warehouse) -> DataFrame:
    return wh.layer("orders_typed", lambda: cdc.orders_typed(clean_changes(wh)))


def order_lines_typed(wh: Warehouse) -> DataFrame:
    return wh.layer("order_lines_typed", lambda: cdc.order_lines_typed(clean_changes(wh)))


def payments_typed(wh: Warehouse) -> DataFrame:
    return wh.layer("payments_typed", lambda: cdc.payments_typed(clean_changes(wh)))


def product_activity(wh: Warehouse) -> DataFrame:
    return wh.layer("product_activity", lambda: cdc.product_activity(clean_changes(wh)))


def product_interest(wh: Warehouse) -> DataFrame:
    """Rows (user_id, sku_id, kind, time): product pages viewed, and products marked, carted or ordered by each user."""
    number = stats.integer_text
    views = page_log(wh).where((F.col("page_id") == "good_detail") & number(F.col("item")).isNotNull()).select(
        number(F.col("uid")).alias("user_id"), number(F.col("item")).alias("sku_id"), F.lit("view").alias("kind"), F.col("event_time").alias("time")
    )
    buyers = orders_typed(wh).select(F.col("id").alias("order_id"), "user_id")
    ordered = order_lines_typed(wh).join(buyers, "order_id").select("user_id", "sku_id", F.lit("order").alias("kind"), F.col("create_time").alias("time"))
    return views.unionByName(ordered).unionByName(cdc.marked_products(clean_changes(wh)))


# ---------------------------------------------------------------- dimensions and wide tables

def product_dimension(wh: Warehouse) -> DataFrame:
    return wh.layer(
        "product_dimension",
        lambda: dimensions.product_dimension(
            wh.table(tables.DIM_SKU), wh.table(tables.DIM_SPU),
            wh.table(tables.DIM_TRADEMARK), wh.table(tables.DIM_CATEGORY3),
        ),
    )


def order_wide(wh: Warehouse, as_of: _dt.date = orders.DEFAULT_AS_OF) -> DataFrame:
    def build() -> DataFrame:
        return orders.order_wide(
            orders_typed(wh), order_lines_typed(wh), wh.table(tables.DIM_PROVINCE),
            wh.table(tables.DIM_USER), product_dimension(wh), as_of,
        )

    name = "order_wide" if as_of == orders.DEFAULT_AS_OF else f"order_wide_{as_of:%Y%m%d}"
    w = wh.layer(name, build)
    if name == "order_wide":
        wh.write_once("_topics/dwm_order_wide", lambda folder: publish_json(w, folder))
    return w


def payment_wide(wh: Warehouse) -> DataFrame:
    w = wh.layer("payment_wide", lambda: orders.payment_wide(payments_typed(wh), order_wide(wh)))
    wh.write_once("_topics/dwm_payment_wide", lambda folder: publish_json(w, folder))
    return w


# ---------------------------------------------------------------- summaries

def _summary(wh: Warehouse, name: str, build) -> DataFrame:
    """Summaries are stored partitioned by dt, the UTC+8 day of the window start, with `ts`,
    the emission time in epoch milliseconds, stamped in the stored table only."""
    return wh.layer(
        name,
        lambda: build()
        .withColumn("ts", F.unix_millis(F.current_timestamp()))
        .withColumn("dt", local_day(F.col("stt"))),
        partition_by=["dt"], rebalance=True,
    )


def visitor_stats(wh: Warehouse) -> DataFrame:
    return _summary(
        wh, "visitor_stats",
        lambda: stats.visitor_stats(stats.visitor_measures(page_log(wh), unique_visits(wh), bounces(wh))),
    )


def product_stats(wh: Warehouse) -> DataFrame:
    def build() -> DataFrame:
        measures = stats.product_measures(
            page_log(wh), display_log(wh), order_wide(wh), payment_wide(wh), product_activity(wh)
        )
        return stats.enrich_products(stats.product_stats_core(measures), product_dimension(wh))

    s = _summary(wh, "product_stats", build)
    wh.write_once("_topics/dws_product_stats", lambda folder: publish_json(s.drop("dt"), folder))
    return s


def province_stats(wh: Warehouse) -> DataFrame:
    return _summary(wh, "province_stats", lambda: stats.province_stats(order_wide(wh)))


def keyword_search_stats(wh: Warehouse) -> DataFrame:
    return _summary(
        wh, "keyword_search_stats",
        lambda: keywords.keyword_search_stats(keywords.search_tokens(page_log(wh))),
    )


def keyword_product_stats(wh: Warehouse) -> DataFrame:
    return _summary(
        wh, "keyword_product_stats", lambda: keywords.keyword_product_stats(product_stats(wh))
    )


def keyword_stats_all(wh: Warehouse) -> DataFrame:
    cols = keywords.KEYWORD_COLUMNS + ["dt"]
    return keyword_search_stats(wh).select(*cols).unionByName(keyword_product_stats(wh).select(*cols))
