"""The four summary tables kept current: each run takes in what has arrived since the last one.

Parsed events and facts are stored by day. Facts are only ever added, and so are the rows of their joins: a
run joins new orders, lines and payments with each other and with stored ones near them in time. An event,
though, can change what earlier ones count for:

* a late first "new visitor" line turns the flags of the day that was the device's first until now;
* a page within the timeout after a session entry, also across midnight, cancels a bounce;
* a late session entry can be the earliest of its day.

Each run works out which days its rows can change that way, computes the summaries of these days from
the stored rows, and replaces those that differ. Older input isn't read again, nor are other days.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MS_PER_DAY, BUSINESS_OFFSET_MS, local_day, local_day_from_millis
from ..operators import cdc, clickstream, dimensions, keywords, orders, stats
from ..sources import tables
from ..sources.day_store import Days, DayStore
from ..sources.warehouse import input_fingerprint

#: The summaries, each with the measure that is added up to compare them.
AMOUNTS = {"visitor_stats": "pv_ct", "product_stats": "order_amount", "province_stats": "order_amount", "keyword_stats": "ct"}
BOUNCE_MS = 10_000
LINE_BOUND, PAYMENT_SPAN = "INTERVAL 0.005 SECONDS", "INTERVAL 1800 SECONDS"


def _arrived(rows: DataFrame, arrival: str, since: int | None, until: dt.datetime | None) -> tuple[DataFrame, int | None]:
    """The rows that arrived from `since` (epoch microseconds) to before `until`, and the time from which the next run must read; None without rows."""
    if since is not None:
        rows = rows.where(F.col(arrival) >= F.timestamp_micros(F.lit(since)))
    if until is not None:
        rows = rows.where(F.col(arrival) < F.lit(until))
    last = rows.agg(F.unix_micros(F.max(arrival))).first()[0]
    return rows, None if last is None else last + 1


def _days_of(rows: DataFrame, *times: Column) -> Days:
    """The days on which these times lie in any row: a few values, however many rows there are."""
    found = rows.select(F.explode(F.array(*[local_day(t) for t in times])).alias("day")).distinct()
    return {r.day for r in found.collect() if r.day is not None}


def _union(*parts: DataFrame | None) -> DataFrame:
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])


def _first_days(store: DayStore) -> DataFrame:
    return store.rows("first_days").groupBy("mid").agg(F.min("dt").alias("first_day"))


def _take_in_log(store: DayStore, raw: DataFrame) -> tuple[Days, Days]:
    """Store new events. Returns the days that they lie on, and all days on which visitors can count differently now."""
    parsed = clickstream.parse_distinct(raw).where(F.col("kind") != clickstream.KIND_REJECT)
    known = _first_days(store) if store.days("first_days") else None
    new = store.add("events", parsed.drop("received_at", "reason", "line", "entry").withColumn("dt", local_day_from_millis(F.col("ts"))))
    own = {r.dt for r in new.select("dt").distinct().collect()}

    first = clickstream.first_new_days(new).where(F.col("first_day").isNotNull())
    replaced = F.lit(None).cast("date")
    if known is not None:
        first = first.join(known.withColumnRenamed("first_day", "known"), "mid", "left").where("known IS NULL OR first_day < known")
        replaced = F.col("known")
    first = store.add("first_days", first.select("mid", replaced.alias("replaced"), F.col("first_day").alias("dt")))
    turned = {r.replaced for r in first.where("replaced IS NOT NULL").select("replaced").distinct().collect()}

    early = (F.col("ts") + BUSINESS_OFFSET_MS) % MS_PER_DAY < BOUNCE_MS
    before = {r.dt - dt.timedelta(days=1) for r in new.where(early).select("dt").distinct().collect()}
    return own, own | turned | before


def _take_in_changes(store: DayStore, raw: DataFrame, dims: dict[str, DataFrame]) -> tuple[Days, Days]:
    """Store new facts and the joined rows that they complete. Returns the days with new order lines, and with any new fact of a product."""
    before = store.snapshot()
    clean = store.add("changes", cdc.clean_changes(cdc.parse_changes(raw)).withColumn("dt", local_day(F.col("captured_at")))).drop("dt")
    new_orders = store.add("orders", cdc.orders_typed(clean).withColumn("dt", F.col("create_date")))
    new_lines = store.add("lines", cdc.order_lines_typed(clean).withColumn("dt", local_day(F.col("create_time"))))
    new_payments = store.add("payments", cdc.payments_typed(clean).withColumn("dt", local_day(F.col("callback_time"))))
    activity = store.add("activity", cdc.product_activity(clean).withColumn("dt", local_day(F.col("event_time"))))

    def wide(headers: DataFrame, lines: DataFrame) -> DataFrame:
        return orders.order_wide(headers.drop("dt"), lines.drop("dt"), dims[tables.DIM_PROVINCE], dims[tables.DIM_USER], dims["products"])

    created = F.col("create_time")
    bound, span = F.expr(LINE_BOUND), F.expr(PAYMENT_SPAN)
    around = lambda rows: _days_of(rows, created - bound, created + bound)
    parts = [wide(new_orders, store.rows("lines", around(new_orders)))]
    if before.days("orders"):
        parts.append(wide(before.rows("orders", around(new_lines)), new_lines))
    new_wide = store.add("order_wide", _union(*parts).withColumn("dt", local_day(created)))

    callback = F.col("callback_time")
    lines_before = store.rows("order_wide", _days_of(new_payments, callback - span, callback))
    parts = [orders.payment_wide(new_payments.drop("dt"), lines_before.drop("dt"))]
    if before.days("payments"):
        waiting = before.rows("payments", _days_of(new_wide, created, created + span))
        parts.append(orders.payment_wide(waiting.drop("dt"), new_wide.drop("dt")))
    paid = store.add("payment_wide", _union(*parts).withColumn("dt", local_day(F.col("payment_create_time"))))

    ordered = {r.dt for r in new_wide.select("dt").distinct().collect()}
    other = {r.dt for r in _union(paid.select("dt"), activity.select("dt")).distinct().collect()}
    return ordered, ordered | other


def _visitor_days(store: DayStore, days: Days) -> DataFrame:
    """The visitor summary of these days. Bounces also need the first seconds of the day after."""
    after = {day + dt.timedelta(days=1) for day in days}
    within = lambda rows: rows.where(local_day_from_millis(F.col("ts")).isin(days))
    events = store.rows("events", days | after).where(F.col("kind") == clickstream.KIND_PAGE)
    events = events.where(local_day_from_millis(F.col("ts") - BOUNCE_MS).isin(days) | F.col("dt").isin(days)).drop("dt")
    first = _first_days(store) if store.days("first_days") else events.select("mid", F.lit(None).cast("date").alias("first_day")).limit(0)
    pages = clickstream.page_log(clickstream.repair_new_flag(events, first))
    own = within(pages)
    measures = stats.visitor_measures(own, clickstream.unique_visits(own), within(clickstream.bounces(pages, BOUNCE_MS)))
    return stats.visitor_stats(measures)


def _product_days(store: DayStore, days: Days, dims: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The product summary of these days, and the search keywords."""
    spark = store.spark
    empty = lambda columns: spark.createDataFrame([], columns)
    events = store.rows("events", days)
    if events is None:
        events = clickstream.parse_log(empty("log_id bigint, received_at timestamp, line string"))
    events = events.where(F.col("kind") == clickstream.KIND_PAGE)
    pages = clickstream.page_log(events)
    wide, paid, activity = (store.rows(name, days) for name in ("order_wide", "payment_wide", "activity"))
    if wide is None:
        wide = empty("create_time timestamp, sku_id bigint, sku_num bigint, split_total_amount decimal(16,2), order_id bigint")
        paid = empty("payment_create_time timestamp, sku_id bigint, split_total_amount decimal(16,2), order_id bigint")
        activity = empty("binlog_pos bigint, kind string, sku_id bigint, order_id bigint, refund_amount decimal(16,2), appraise string, event_time timestamp")
    measures = stats.product_measures(pages, clickstream.display_log(events), wide, paid, activity)
    products = stats.enrich_products(stats.product_stats_core(measures), dims["products"])
    return products, keywords.keyword_search_stats(keywords.search_tokens(pages))


def take_in(spark: SparkSession, source_dir: str, root: str, until: dt.datetime | None = None) -> DayStore:
    """Bring the summaries under `root` up to date with the log lines and changes that arrived before `until`, or at all.

    Each run goes on where the last one ended. Without new input it changes nothing. A run that
    fails changes nothing either, and is simply started again. When a dimension table has changed, all
    input is used anew. Repeated rows are whole copies, so they arrive in the same run.
    """
    store = DayStore(spark, root)
    version = input_fingerprint(spark, source_dir, tables.DIMENSIONS)
    if store.notes.get("dimensions") != version:
        store.forget()
    read = lambda name: tables.read_table(spark, source_dir, name)
    log, log_until = _arrived(read(tables.APP_LOG), "received_at", store.notes.get(tables.APP_LOG), until)
    changes, changes_until = _arrived(read(tables.DB_BINLOG), "captured_at", store.notes.get(tables.DB_BINLOG), until)
    if log_until is None and changes_until is None:
        return store
    dims = {name: read(name) for name in tables.DIMENSIONS}
    dims["products"] = dimensions.product_dimension(*[dims[n] for n in (tables.DIM_SKU, tables.DIM_SPU, tables.DIM_TRADEMARK, tables.DIM_CATEGORY3)])

    viewed, visited = _take_in_log(store, log) if log_until else (set(), set())
    ordered, sold = _take_in_changes(store, changes, dims) if changes_until else (set(), set())

    def put(name: str, rows: DataFrame, days: Days) -> None:
        stamped = rows.withColumn("ts", F.unix_millis(F.current_timestamp())).withColumn("dt", local_day(F.col("stt")))
        store.replace(name, stamped, days, stamp="ts")

    if visited:
        put("visitor_stats", _visitor_days(store, visited), visited)
    if viewed | sold:
        products, searches = _product_days(store, viewed | sold, dims)
        put("product_stats", products, viewed | sold)
        stored = store.rows("product_stats", viewed | sold)
        put("keyword_stats", keywords.keyword_stats_all(searches, keywords.keyword_product_stats(stored)), viewed | sold)
    if ordered:
        put("province_stats", stats.province_stats(store.rows("order_wide", ordered)), ordered)
    store.notes = {
        "dimensions": version,
        tables.APP_LOG: log_until or store.notes.get(tables.APP_LOG),
        tables.DB_BINLOG: changes_until or store.notes.get(tables.DB_BINLOG),
    }
    store.commit()
    return store


def stored_amounts(store: DayStore, rows: str, amount: str) -> DataFrame:
    """Rows (summary, dt) with the number of stored rows and their summed measure, under the given names."""
    parts = [store.spark.createDataFrame([], f"summary string, dt date, {rows} bigint, {amount} decimal(38,2)")]
    for name, measure in AMOUNTS.items():
        if (table := store.rows(name)) is not None:
            counts = table.groupBy("dt").agg(F.count("*").alias(rows), F.coalesce(F.sum(measure), F.lit(0)).cast("decimal(38,2)").alias(amount))
            parts.append(counts.select(F.lit(name).alias("summary"), "*"))
    return _union(*parts)


def compare_stores(before: DayStore, after: DayStore) -> DataFrame:
    """Each stored day of each summary, before and after a run; 0 where there are no rows."""
    both = stored_amounts(before, "rows_before", "amount_before").join(
        stored_amounts(after, "rows_after", "amount_after"), ["summary", "dt"], "full"
    )
    names = ["rows_before", "amount_before", "rows_after", "amount_after"]
    return both.select("summary", "dt", *[F.coalesce(c, F.lit(0)).cast(both.schema[c].dataType).alias(c) for c in names])
