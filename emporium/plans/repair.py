"""Putting a stored streaming summary right where rows came too late for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import local_day
from ..operators import clickstream, lateness, stats
from ..sources.day_store import DayStore
from ..sources.warehouse import Warehouse
from . import layers


def replace_windows(store: DayStore, table: str, rows: DataFrame) -> None:
    """Put rows in the place of all stored rows of their windows (`stt`). Other windows stay, and so do days without a change."""
    rows = rows.withColumn("dt", local_day(F.col("stt")))
    days = {r.dt for r in rows.select("dt").distinct().collect()}
    others = store.rows(table, days)
    if others is not None:
        rows = rows.select(*others.columns).unionByName(others.join(rows.select("stt").distinct(), "stt", "left_anti"))
    if store.replace(table, rows, days):
        store.commit()


def visitor_stats_late(wh: Warehouse, tolerated_s: int = 60) -> DataFrame:
    """Repair the visitor summary as a stream that drops late page events has it, and return the repaired windows.

    The stored summary begins as what the punctual events give. Its repaired windows hold all events and equal the
    full summary.
    """
    pages = layers.log_events(wh).where(F.col("kind") == clickstream.KIND_PAGE)
    late = wh.layer(f"late_events_{tolerated_s}", lambda: lateness.late_events(pages.select("log_id", "received_at", "ts"), tolerated_s))
    store = DayStore(wh.spark, wh.scratch(f"visitor_stats_live_{tolerated_s}"))
    if not store.number:
        punctual = layers.page_log(wh).join(late.select("log_id"), "log_id", "left_anti")
        measures = stats.visitor_measures(punctual, clickstream.unique_visits(punctual), clickstream.bounces(punctual))
        store.add("visitor_stats", stats.visitor_stats(measures).withColumn("dt", local_day(F.col("stt"))))
        store.commit()
    windows = late.select(F.window(F.timestamp_millis("ts"), stats.WINDOW)["start"].alias("stt")).distinct()
    replace_windows(store, "visitor_stats", layers.visitor_stats(wh).select(*stats.VISITOR_COLUMNS).join(windows, "stt", "left_semi"))
    return store.rows("visitor_stats").join(windows, "stt", "left_semi")
