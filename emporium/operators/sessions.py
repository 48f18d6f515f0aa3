"""What happens within sessions: how far they get through a funnel, and whether shown products are opened.

A session begins with a session entry and ends before the device's next one. A device can have very many
events, so no task gets all of them: time is cut into spans, each span is summed up into a state, and states
are put together in the order of time. A session's state is small, as only the places of its stages matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import local_day_from_millis
from .stats import integer_text

SPAN_MS = 600_000
STAGES = ("good_detail", "cart", "trade", "payment")


def with_sessions(pages: DataFrame, span_ms: int = SPAN_MS) -> DataFrame:
    """Adds span and session, the (ts, log_id) of the session's entry; null for events before a device's first entry.

    Events without a time come first of all.
    """
    entry = F.when(F.col("is_entry"), F.struct("ts", "log_id"))
    events = pages.withColumn("span", F.coalesce(F.floor(F.col("ts") / span_ms), F.lit(-(2**62)))).withColumn("entry", entry)
    earlier = Window.partitionBy("mid").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = events.groupBy("mid", "span").agg(F.max("entry").alias("latest"))
    carried = spans.select("mid", "span", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    order = Window.partitionBy("mid", "span").orderBy("ts", "log_id").rowsBetween(Window.unboundedPreceding, 0)
    own = events.withColumn("own", F.last("entry", ignorenulls=True).over(order))
    return own.join(carried, ["mid", "span"]).withColumn("session", F.coalesce("own", "carried")).drop("own", "carried", "entry")


def _reached(stages: Column, done: Column) -> Column:
    """How many stages are done after these pages, the numbers of their stages in order, if `done` are done before."""
    return F.aggregate(stages, done, lambda k, stage: F.when(stage == k + 1, stage).otherwise(k))


def shopping_funnel(pages: DataFrame, stages: tuple[str, ...] = STAGES, span_ms: int = SPAN_MS) -> DataFrame:
    """Rows (dt, ch, stage, page_id, sessions, rate): the sessions that reach each stage, by day and channel of their first event.

    A session reaches a stage if it has pages of all stages up to it in that order, with any pages between.
    Stage 0 counts all sessions. Stages are different pages.
    """
    number = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("page_id")), F.lit(0)).cast("int")
    events = with_sessions(pages, span_ms).withColumn("stage", number)
    # For each part of a session within a span: how many stages are done after it, for each number done before.
    steps = F.transform(F.array_sort(F.collect_list(F.when(F.col("stage") > 0, F.struct("ts", "log_id", "stage")))), lambda e: e["stage"])
    parts = events.groupBy("mid", "session", "span").agg(F.min(F.struct("ts", "log_id", "ch")).alias("first"), steps.alias("steps"))
    after = F.transform(F.sequence(F.lit(0), F.lit(len(stages))), lambda done: _reached(F.col("steps"), done))
    parts = parts.select("mid", "session", "first", F.struct("span", after.alias("after")).alias("part"))
    sessions = parts.groupBy("mid", "session").agg(F.min("first").alias("first"), F.array_sort(F.collect_list("part")).alias("parts"))
    reached = F.aggregate("parts", F.lit(0), lambda done, part: F.get(part["after"], done))
    by_day = sessions.groupBy(local_day_from_millis(F.col("first.ts")).alias("dt"), F.col("first.ch").alias("ch"), reached.alias("reached")).count()
    each = by_day.select("dt", "ch", "reached", "count", F.explode(F.sequence(F.lit(0), F.lit(len(stages)))).alias("stage"))
    counts = each.groupBy("dt", "ch", "stage").agg(
        F.sum(F.when(F.col("reached") >= F.col("stage"), F.col("count")).otherwise(0)).alias("sessions"), F.sum("count").alias("all")
    )
    page = F.get(F.array(F.lit(None).cast("string"), *[F.lit(s) for s in stages]), F.col("stage"))
    return counts.select("dt", "ch", "stage", page.alias("page_id"), "sessions", (F.col("sessions") / F.col("all")).alias("rate"))


def impression_click_through(pages: DataFrame, displays: DataFrame, span_ms: int = SPAN_MS) -> DataFrame:
    """Rows (dt, page_id, display_type, pos_id, impressions, clicked, rate) of shown products.

    An impression is clicked if a later page view of its session opens the same product. The last
    opening of each product in a session decides, so nothing is compared in pairs.
    """
    events = with_sessions(pages, span_ms)
    sku = integer_text(F.col("item"))
    opened = events.where((F.col("page_id") == "good_detail") & sku.isNotNull()).groupBy("mid", "session", sku.alias("sku")).agg(
        F.max(F.struct("ts", "log_id")).alias("opened")
    )
    shown = displays.where((F.col("item_type") == "sku_id") & sku.isNotNull()).select("log_id", sku.alias("sku"), "display_type", "pos_id")
    shown = shown.join(events.select("log_id", "mid", "session", "page_id", "ts"), "log_id")
    # Equal texts of both sides, as a session can be null.
    key = F.to_json(F.struct("mid", "session")).alias("key")
    opened, shown = opened.select(key, "sku", "opened"), shown.select("*", key)
    clicked = F.coalesce(F.col("opened") > F.struct("ts", "log_id"), F.lit(False))
    counts = shown.join(opened, ["key", "sku"], "left").groupBy(
        local_day_from_millis(F.col("ts")).alias("dt"), "page_id", "display_type", "pos_id"
    ).agg(F.count("*").alias("impressions"), F.count_if(clicked).alias("clicked"))
    return counts.withColumn("rate", F.col("clicked") / F.col("impressions"))
