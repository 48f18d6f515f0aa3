"""Ten-second summaries of visitors, products and provinces.

Each summary is a union of narrow measure rows followed by one windowed aggregation.
Partial aggregation runs before the shuffle, so hot SKUs or devices are combined inside
each task; exact distinct order counts group on (window, key, order id) first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = "10 seconds"

VISITOR_COLUMNS = ["stt", "edt", "vc", "ch", "ar", "is_new", "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]

PRODUCT_COLUMNS = [
    "stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
    "category3_id", "category3_name", "display_ct", "click_ct", "favor_ct", "cart_ct",
    "order_sku_num", "order_amount", "order_ct", "payment_amount", "paid_order_ct",
    "refund_order_ct", "refund_amount", "comment_ct", "good_comment_ct",
]

PROVINCE_COLUMNS = [
    "stt", "edt", "province_id", "province_name", "area_code", "iso_code", "iso_3166_2",
    "order_amount", "order_count",
]

MONEY_SUM = "decimal(38,2)"


def _zero(c: str, t: str = "bigint") -> Column:
    return F.lit(0).cast(t).alias(c)


def _null(c: str, t: str) -> Column:
    return F.lit(None).cast(t).alias(c)


def visitor_measures(pages: DataFrame, visits: DataFrame, bounced: DataFrame) -> DataFrame:
    """Page views (with time on page and session starts), unique visits and bounces as one
    stream of measure rows keyed by event time and (vc, ch, ar, is_new)."""
    keys = ["vc", "ch", "ar", "is_new"]
    page_rows = pages.select(
        F.timestamp_millis(F.col("ts")).alias("t"), *keys,
        _zero("uv_ct"), F.lit(1).cast("bigint").alias("pv_ct"),
        F.when(F.col("is_entry"), 1).otherwise(0).cast("bigint").alias("sv_ct"),
        _zero("uj_ct"), F.coalesce(F.col("during_time"), F.lit(0)).cast("bigint").alias("dur_sum"),
    )
    visit_rows = visits.select(
        F.timestamp_millis(F.col("ts")).alias("t"), *keys,
        F.lit(1).cast("bigint").alias("uv_ct"), _zero("pv_ct"), _zero("sv_ct"), _zero("uj_ct"), _zero("dur_sum"),
    )
    bounce_rows = bounced.select(
        F.timestamp_millis(F.col("ts")).alias("t"), *keys,
        _zero("uv_ct"), _zero("pv_ct"), _zero("sv_ct"), F.lit(1).cast("bigint").alias("uj_ct"), _zero("dur_sum"),
    )
    return page_rows.unionByName(visit_rows).unionByName(bounce_rows).where(F.col("t").isNotNull())


def visitor_stats(measures: DataFrame, window: str = WINDOW) -> DataFrame:
    agg = measures.groupBy(F.window("t", window).alias("w"), "vc", "ch", "ar", "is_new").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]]
    )
    return agg.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), *VISITOR_COLUMNS[2:])


_MEASURES = {
    "display_ct": "bigint", "click_ct": "bigint", "favor_ct": "bigint", "cart_ct": "bigint",
    "order_sku_num": "bigint", "order_amount": "decimal(16,2)", "order_oid": "bigint",
    "payment_amount": "decimal(16,2)", "paid_oid": "bigint", "refund_oid": "bigint",
    "refund_amount": "decimal(16,2)", "comment_ct": "bigint", "good_comment_ct": "bigint",
    "act_pos": "bigint",
}


def _measure_rows(df: DataFrame, t: Column, sku: Column, **given: Column) -> DataFrame:
    cols = [t.alias("t"), sku.cast("bigint").alias("sku_id")]
    for name, typ in _MEASURES.items():
        cols.append(given[name].cast(typ).alias(name) if name in given else _null(name, typ))
    return df.select(*cols)


def integer_text(c: Column) -> Column:
    """The integer value of text made only of ASCII digits, else null."""
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def product_measures(
    pages: DataFrame,
    displays: DataFrame,
    wide: DataFrame,
    pay_wide: DataFrame,
    activity: DataFrame,
) -> DataFrame:
    """Clicks, impressions, orders, payments and favourite/cart/refund/comment inserts as
    one stream of (event time, sku_id, measures) rows."""
    one = F.lit(1)
    clicks = pages.where((F.col("page_id") == "good_detail") & integer_text(F.col("item")).isNotNull())
    click_rows = _measure_rows(
        clicks, F.timestamp_millis(F.col("ts")), integer_text(F.col("item")), click_ct=one
    )
    shown = displays.where((F.col("item_type") == "sku_id") & integer_text(F.col("item")).isNotNull())
    display_rows = _measure_rows(
        shown, F.timestamp_millis(F.col("ts")), integer_text(F.col("item")), display_ct=one
    )
    order_rows = _measure_rows(
        wide, F.col("create_time"), F.col("sku_id"),
        order_sku_num=F.col("sku_num"), order_amount=F.col("split_total_amount"), order_oid=F.col("order_id"),
    )
    pay_rows = _measure_rows(
        pay_wide, F.col("payment_create_time"), F.col("sku_id"),
        payment_amount=F.col("split_total_amount"), paid_oid=F.col("order_id"),
    )
    kind = F.col("kind")
    act_rows = _measure_rows(
        activity, F.col("event_time"), F.col("sku_id"),
        favor_ct=F.when(kind == "favor_info", 1),
        cart_ct=F.when(kind == "cart_info", 1),
        refund_oid=F.when(kind == "order_refund_info", F.col("order_id")),
        refund_amount=F.when(kind == "order_refund_info", F.col("refund_amount")),
        comment_ct=F.when(kind == "comment_info", 1),
        good_comment_ct=F.when((kind == "comment_info") & (F.col("appraise") == "1201"), 1),
        act_pos=F.col("binlog_pos"),
    )
    return (
        click_rows.unionByName(display_rows)
        .unionByName(order_rows)
        .unionByName(pay_rows)
        .unionByName(act_rows)
        .where(F.col("t").isNotNull())
    )


def exact_distinct(c: str, streaming: bool) -> Column:
    """Exact distinct count; streams keep the set of values per key and window instead,
    as they cannot rewrite a distinct aggregate."""
    if streaming:
        return F.size(F.collect_set(c)).cast("bigint")
    return F.count_distinct(c).cast("bigint")


def product_stats_core(measures: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per 10 s window and SKU: sums, and exact distinct order, paid-order and refund counts.

    On a stream, the favourite, cart, refund and comment measures are counted once per
    change position (`act_pos`), so a change delivered twice by an upstream replay still
    counts once; in batch each change is already a single row and plain sums are used.
    """
    streaming = measures.isStreaming

    def total(c: str, t: str = "bigint") -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c)

    def once_per_change(c: str) -> Column:
        if not streaming:
            return total(c)
        return F.size(F.collect_set(F.when(F.col(c) == 1, F.col("act_pos")))).cast("bigint").alias(c)

    def refund_total() -> Column:
        if not streaming:
            return total("refund_amount", MONEY_SUM)
        entries = F.collect_set(
            F.when(F.col("refund_oid").isNotNull() | F.col("refund_amount").isNotNull(),
                   F.struct(F.col("act_pos").alias("pos"), F.col("refund_amount").alias("amount")))
        )
        summed = F.aggregate(
            entries, F.lit(0).cast(MONEY_SUM), lambda acc, x: acc + F.coalesce(x["amount"], F.lit(0)).cast(MONEY_SUM)
        )
        return summed.cast(MONEY_SUM).alias("refund_amount")

    if not streaming:
        # Each row has one order id at most. Sums for each id first leave one row for each, which plain counts then count.
        ids = ["order_oid", "paid_oid", "refund_oid"]
        sums = [c for c in _MEASURES if c not in (*ids, "act_pos")]
        measures = measures.groupBy(F.window("t", window).alias("w"), "sku_id", *ids).agg(*[F.sum(c).alias(c) for c in sums])
    distinct = (lambda c: exact_distinct(c, True)) if streaming else F.count
    agg = measures.groupBy(F.window("t", window).alias("w") if streaming else "w", "sku_id").agg(
        total("display_ct"), total("click_ct"), once_per_change("favor_ct"), once_per_change("cart_ct"),
        total("order_sku_num"), total("order_amount", MONEY_SUM),
        distinct("order_oid").alias("order_ct"),
        total("payment_amount", MONEY_SUM),
        distinct("paid_oid").alias("paid_order_ct"),
        distinct("refund_oid").alias("refund_order_ct"),
        refund_total(), once_per_change("comment_ct"), once_per_change("good_comment_ct"),
    )
    return agg.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), *agg.columns[1:])


def enrich_products(core: DataFrame, products: DataFrame) -> DataFrame:
    """Add names, price and ids after aggregation: one lookup per summary row, not per event."""
    p = products.select(
        F.col("sku_id").alias("p_sku_id"), "sku_name", F.col("price").alias("sku_price"), "spu_id",
        "spu_name", "tm_id", "tm_name", "category3_id", "category3_name",
    )
    return core.join(p, core["sku_id"] == p["p_sku_id"], "left").select(*PRODUCT_COLUMNS)


def province_stats(wide: DataFrame, window: str = WINDOW) -> DataFrame:
    agg = (
        wide.where(F.col("create_time").isNotNull())
        .groupBy(F.window("create_time", window).alias("w"), "province_id")
        .agg(
            F.max("province_name").alias("province_name"),
            F.max("province_area_code").alias("area_code"),
            F.max("province_iso_code").alias("iso_code"),
            F.max("province_3166_2_code").alias("iso_3166_2"),
            F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(MONEY_SUM).alias("order_amount"),
            exact_distinct("order_id", wide.isStreaming).alias("order_count"),
        )
    )
    return agg.select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), *PROVINCE_COLUMNS[2:])
