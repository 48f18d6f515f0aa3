"""Order-line and payment wide tables: interval joins on the order id, then dimension lookups."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import local_day, local_hour

ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id",
    "order_status", "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "split_feight_fee", "split_activity_amount",
    "split_coupon_amount", "split_total_amount", "expire_time", "create_time", "operate_time",
    "create_date", "create_hour", "province_name", "province_area_code", "province_iso_code",
    "province_3166_2_code", "user_age", "user_gender", "spu_id", "tm_id", "category3_id",
    "spu_name", "tm_name", "category3_name",
]

PAYMENT_WIDE_COLUMNS = [
    "payment_id", "subject", "payment_type", "payment_create_time", "callback_time",
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id",
    "order_status", "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "split_feight_fee", "split_activity_amount",
    "split_coupon_amount", "split_total_amount", "order_create_time", "province_name",
    "province_area_code", "province_iso_code", "province_3166_2_code", "user_age", "user_gender",
    "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
]

DEFAULT_AS_OF = _dt.date(2024, 3, 11)


def join_lines_to_orders(orders: DataFrame, lines: DataFrame, bound_ms: int = 5) -> DataFrame:
    """Order lines paired with their order header when the line time is within ±bound_ms.

    An equi-join on the order id plus a range filter; the join key is unique per order,
    so no key is hot. Works unchanged on two watermarked streams.
    """
    o = orders.select(
        F.col("id").alias("o_id"), "province_id", "order_status", "user_id", "total_amount",
        "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount", "feight_fee",
        "expire_time", F.col("create_time").alias("o_create_time"), "operate_time",
    )
    line = lines.select(
        F.col("id").alias("detail_id"), "order_id", "sku_id", "order_price", "sku_num",
        F.col("sku_name").alias("line_sku_name"), "split_activity_amount", "split_coupon_amount",
        "split_total_amount", F.col("create_time").alias("l_create_time"),
    )
    bound = F.expr(f"INTERVAL {bound_ms / 1000:.3f} SECONDS")
    cond = (line["order_id"] == o["o_id"]) & (
        line["l_create_time"].between(o["o_create_time"] - bound, o["o_create_time"] + bound)
    )
    return line.join(o, cond, "inner")


def enrich_order_lines(
    pairs: DataFrame,
    dim_province: DataFrame,
    dim_user: DataFrame,
    products: DataFrame,
    as_of: _dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Left lookups of province, user and product attributes; a miss leaves nulls.

    The planner picks a broadcast or a shuffle for each from measured sizes; adaptive
    execution splits skewed ids.
    """
    prov = dim_province.select(
        F.col("id").alias("p_id"), F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"), F.col("iso_code").alias("province_iso_code"),
        F.col("iso_3166_2").alias("province_3166_2_code"),
    )
    users = dim_user.select(F.col("id").alias("u_id"), "birthday", F.col("gender").alias("user_gender"))
    prod = products.select(
        F.col("sku_id").alias("d_sku_id"), F.col("sku_name").alias("d_sku_name"), "spu_id",
        "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
    )
    j = (
        pairs.join(prov, pairs["province_id"] == prov["p_id"], "left")
        .join(users, pairs["user_id"] == users["u_id"], "left")
        .join(prod, pairs["sku_id"] == prod["d_sku_id"], "left")
    )
    age = F.floor(F.datediff(F.lit(as_of), F.col("birthday")) / 365).cast("int")
    sku_name = F.when(F.col("d_sku_id").isNotNull(), F.col("d_sku_name")).otherwise(F.col("line_sku_name"))
    return j.select(
        "detail_id",
        "order_id",
        "sku_id",
        "order_price",
        "sku_num",
        sku_name.alias("sku_name"),
        "province_id",
        "order_status",
        "user_id",
        "total_amount",
        "activity_reduce_amount",
        "coupon_reduce_amount",
        "original_total_amount",
        "feight_fee",
        F.lit(None).cast("decimal(16,2)").alias("split_feight_fee"),
        "split_activity_amount",
        "split_coupon_amount",
        "split_total_amount",
        "expire_time",
        F.col("o_create_time").alias("create_time"),
        "operate_time",
        F.date_format(local_day(F.col("o_create_time")), "yyyy-MM-dd").alias("create_date"),
        F.lpad(local_hour(F.col("o_create_time")).cast("string"), 2, "0").alias("create_hour"),
        "province_name",
        "province_area_code",
        "province_iso_code",
        "province_3166_2_code",
        age.alias("user_age"),
        "user_gender",
        "spu_id",
        "tm_id",
        "category3_id",
        "spu_name",
        "tm_name",
        "category3_name",
    )


def order_wide(
    orders: DataFrame,
    lines: DataFrame,
    dim_province: DataFrame,
    dim_user: DataFrame,
    products: DataFrame,
    as_of: _dt.date = DEFAULT_AS_OF,
    bound_ms: int = 5,
) -> DataFrame:
    pairs = join_lines_to_orders(orders, lines, bound_ms)
    return enrich_order_lines(pairs, dim_province, dim_user, products, as_of)


def payment_wide(payments: DataFrame, wide: DataFrame, window_s: int = 1800) -> DataFrame:
    """Each payment joined to the order-wide lines of its order created in
    [callback_time - window_s, callback_time]; the payment's user_id and total_amount win.
    """
    p = payments.select(
        F.col("id").alias("payment_id"), F.col("order_id").alias("p_order_id"),
        F.col("user_id").alias("p_user_id"), F.col("total_amount").alias("p_total_amount"),
        "subject", "payment_type", F.col("create_time").alias("payment_create_time"), "callback_time",
    ).where(F.col("callback_time").isNotNull())
    w = wide.withColumnRenamed("create_time", "order_create_time")
    span = F.expr(f"INTERVAL {window_s} SECONDS")
    cond = (w["order_id"] == p["p_order_id"]) & w["order_create_time"].between(
        p["callback_time"] - span, p["callback_time"]
    )
    j = p.join(w, cond, "inner")
    out = []
    for c in PAYMENT_WIDE_COLUMNS:
        if c == "user_id":
            out.append(F.col("p_user_id").alias("user_id"))
        elif c == "total_amount":
            out.append(F.col("p_total_amount").alias("total_amount"))
        else:
            out.append(F.col(c))
    return j.select(*out)
