"""Query entry points: each takes a SparkSession and the folder of raw input tables and
returns the query's result as a DataFrame.

Layers are built on first use under the warehouse root (in the folder named by
`spark.checkpoint.dir`) and reused by later queries over the same inputs.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import BUSINESS_ZONE
from ..operators import attribution, cdc, clickstream, recommendations, orders, reports, retention, segmentation, sessions, sketches, stats
from ..sources import tables
from ..sources.warehouse import Warehouse
from . import layers

DEFAULT_DAY = reports.DEFAULT_DAY


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


# ---------------------------------------------------------------- behaviour log

def raw_log_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.raw_log_archive(warehouse(spark, source_dir))


def log_split(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    layers.display_log(wh)  # the impression layer is written with the split
    return clickstream.log_split_rows(layers.log_events(wh))


def log_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.log_rejects(warehouse(spark, source_dir))


def start_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.start_log(warehouse(spark, source_dir))


def page_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.page_log(warehouse(spark, source_dir))


def display_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.display_log(warehouse(spark, source_dir))


def unique_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.unique_visits(warehouse(spark, source_dir))


def bounces(spark: SparkSession, source_dir: str, timeout_ms: int = 10_000) -> DataFrame:
    return layers.bounces(warehouse(spark, source_dir), timeout_ms)


# ---------------------------------------------------------------- change log and dimensions

def cdc_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    layers.upsert_dimensions(wh)
    return layers.cdc_routing(wh)


def cdc_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.cdc_rejects(warehouse(spark, source_dir))


def dim_provision(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.dim_provision(warehouse(spark, source_dir))


def dim_user_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.dim_user_current(warehouse(spark, source_dir))


def dim_user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.dim_user_history(warehouse(spark, source_dir))


def dim_sku_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.dim_sku_current(warehouse(spark, source_dir))


def orders_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.orders_typed(warehouse(spark, source_dir))


def order_lines_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.order_lines_typed(warehouse(spark, source_dir))


def payments_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.payments_typed(warehouse(spark, source_dir))


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.product_dimension(warehouse(spark, source_dir))


def order_wide(spark: SparkSession, source_dir: str, as_of: _dt.date = orders.DEFAULT_AS_OF) -> DataFrame:
    return layers.order_wide(warehouse(spark, source_dir), as_of)


def payment_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.payment_wide(warehouse(spark, source_dir))


# ---------------------------------------------------------------- summaries

def device_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.device_retention(layers.log_events(warehouse(spark, source_dir)))


def visitor_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.visitor_stats(warehouse(spark, source_dir)).select(*stats.VISITOR_COLUMNS)


def product_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.product_stats(warehouse(spark, source_dir)).select(*stats.PRODUCT_COLUMNS)


def province_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.province_stats(warehouse(spark, source_dir)).select(*stats.PROVINCE_COLUMNS)


def approx_daily_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_daily_devices(layers.page_log(warehouse(spark, source_dir)))


def approx_sku_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_sku_daily_orders(layers.order_wide(warehouse(spark, source_dir)))


# ---------------------------------------------------------------- daily reports

def daily_gmv(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    return reports.daily_gmv(layers.product_stats(warehouse(spark, source_dir)), day)


def province_sales(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    return reports.province_sales(layers.province_stats(warehouse(spark, source_dir)), day)


def visitors_by_flag(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    return reports.visitors_by_flag(layers.visitor_stats(warehouse(spark, source_dir)), day)


def visitor_comparison(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    return reports.visitor_comparison(visitors_by_flag(spark, source_dir, day))


def visitors_by_hour(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    return reports.visitors_by_hour(layers.visitor_stats(warehouse(spark, source_dir)), day)


def hourly_series(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    return reports.hourly_series(spark, visitors_by_hour(spark, source_dir, day))


def top_brands(spark: SparkSession, source_dir: str, day=DEFAULT_DAY, limit: int = 10) -> DataFrame:
    return reports.top_brands(layers.product_stats(warehouse(spark, source_dir)), day, limit)


def top_categories(spark: SparkSession, source_dir: str, day=DEFAULT_DAY, limit: int = 10) -> DataFrame:
    return reports.top_categories(layers.product_stats(warehouse(spark, source_dir)), day, limit)


def top_spus(spark: SparkSession, source_dir: str, day=DEFAULT_DAY, limit: int = 10) -> DataFrame:
    return reports.top_spus(layers.product_stats(warehouse(spark, source_dir)), day, limit)


def top_keywords(spark: SparkSession, source_dir: str, day=DEFAULT_DAY, limit: int = 20) -> DataFrame:
    return reports.top_keywords(layers.keyword_stats_all(warehouse(spark, source_dir)), day, limit)


def daily_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.daily_reconciliation(
        layers.product_stats(wh), layers.province_stats(wh), layers.visitor_stats(wh)
    )


def summaries_backfill(spark: SparkSession, source_dir: str, first_day=None, last_day=None) -> DataFrame:
    from . import backfill

    return backfill.summaries_backfill(
        warehouse(spark, source_dir), first_day or backfill.FIRST_DAY, last_day or backfill.LAST_DAY
    )


def visitor_stats_late(spark: SparkSession, source_dir: str, tolerated_s: int = 60) -> DataFrame:
    """The visitor summary of all windows that got late rows, after these windows were put right in the stored summary."""
    from . import repair

    wh = warehouse(spark, source_dir)
    return repair.visitor_stats_late(wh, tolerated_s).select(*stats.VISITOR_COLUMNS)


def keyword_tokens_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search phrases and product-family names cut into the words of a dictionary."""
    wh = warehouse(spark, source_dir)
    return segmentation.segment_keywords(layers.page_log(wh), wh.table(tables.DIM_SPU), wh.table(tables.WORD_DICT))


# ---------------------------------------------------------------- learned from behaviour

LEARNED_UNTIL = _dt.datetime(2024, 3, 10, tzinfo=BUSINESS_ZONE)


def sku_recommendations(spark: SparkSession, source_dir: str, until: _dt.datetime = LEARNED_UNTIL, count: int = 10) -> DataFrame:
    """Products for each user, learned from behaviour before `until` only."""
    wh = warehouse(spark, source_dir)
    before = wh.layer(
        f"product_interest_{int(until.timestamp())}",
        lambda: layers.product_interest(wh).where(F.col("time") < F.lit(until)).select("user_id", "sku_id", "kind"),
    )
    return recommendations.sku_recommendations(before, wh.table(tables.DIM_SKU), count)


# ---------------------------------------------------------------- paths to an order

def order_attribution(spark: SparkSession, source_dir: str, lookback_s: int = 86_400) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return attribution.order_attribution(layers.orders_typed(wh), layers.page_log(wh), lookback_s)


def shopping_funnel(spark: SparkSession, source_dir: str, stages: tuple[str, ...] = sessions.STAGES) -> DataFrame:
    return sessions.shopping_funnel(layers.page_log(warehouse(spark, source_dir)), stages)


def impression_click_through(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return sessions.impression_click_through(layers.page_log(wh), layers.display_log(wh))


# ---------------------------------------------------------------- incremental runs

DEFAULT_SINCE = _dt.datetime(2024, 3, 10, tzinfo=BUSINESS_ZONE)


def summaries_incremental(spark: SparkSession, source_dir: str, since: _dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """The stored summaries after a run over the input that arrived before `since`, and after a run over the rest."""
    from . import incremental

    root = warehouse(spark, source_dir).scratch(f"incremental-{uuid.uuid4().hex}")
    before = incremental.take_in(spark, source_dir, root, until=since)
    return incremental.compare_stores(before, incremental.take_in(spark, source_dir, root))
