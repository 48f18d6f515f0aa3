"""Which page view led to an order: the buyer's last one before it.

Page views and orders are put in one table, cut into short spans of time, and sorted within each user and span. An
order takes the last page view above it, or else the last one of the user's earlier spans, which has
been found for each span beforehand. So there is never a row for each pair of an order and a page view, and a user with
very many events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stats import integer_text

TOUCH = ["event_time", "log_id", "mid", "ch"]


def order_attribution(orders: DataFrame, pages: DataFrame, lookback_s: int = 86_400, span_s: int = 60) -> DataFrame:
    """One row per order with log_id, mid, ch and event_time of its touch.

    That is its user's latest page view from create_time - lookback_s to create_time, both included; the larger
    log_id wins a tie. Page views belong to the user whose id is their `uid`, if that is a whole number. Orders without
    a user, a time or a touch have nulls.
    """
    keys = ["binlog_pos", "order_id", "user_id", "create_time", "total_amount"]
    headers = orders.select(*keys[:1], F.col("id").alias("order_id"), *keys[2:])
    span = F.floor(F.unix_seconds("time") / span_s).alias("span")
    viewed = pages.where(F.col("event_time").isNotNull()).select(
        integer_text(F.col("uid")).alias("user_id"), F.col("event_time").alias("time"), F.struct(*TOUCH).alias("touch"), F.lit(None).cast("bigint").alias("binlog_pos"),
    )
    ordered = headers.select("user_id", F.col("create_time").alias("time"), F.lit(None).cast(viewed.schema["touch"].dataType).alias("touch"), "binlog_pos")
    events = viewed.unionByName(ordered).where("user_id IS NOT NULL AND time IS NOT NULL").select("*", span)

    earlier = Window.partitionBy("user_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = events.groupBy("user_id", "span").agg(F.max("touch").alias("latest"), F.count_if(F.col("touch").isNull()).alias("orders"))
    carried = spans.withColumn("carried", F.last("latest", ignorenulls=True).over(earlier)).where("orders > 0").select("user_id", "span", "carried")

    # Page views come before orders of the same time.
    order = Window.partitionBy("user_id", "span").orderBy("time", F.col("touch").isNull(), "touch.log_id")
    found = events.withColumn("near", F.last("touch", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.where("touch IS NULL").join(carried, ["user_id", "span"]).select(
        "binlog_pos", F.coalesce("near", "carried").alias("found"), F.col("time").alias("ordered_at"),
    )
    recent = F.col("found.event_time") >= F.col("ordered_at") - F.make_dt_interval(secs=F.lit(lookback_s))
    touches = found.where(recent).select("binlog_pos", "found")
    return headers.join(touches, "binlog_pos", "left").select(*keys, *[F.col(f"found.{c}").alias(c) for c in ("log_id", "mid", "ch", "event_time")])
