"""Behaviour log: parsing, the new-visitor repair, the start/page/impression split,
unique visits and bounces.

All operators are built-in DataFrame expressions. Per-device logic is written as
aggregations and bounded windows rather than one window over a whole device, so a
device that sends a third of all lines still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import local_day_from_millis
from ..functions.json import allow_repeated_keys, json_object
from ..sources.tables import spread_by_key

# Declared schema of one behaviour event. Leaf values are read as text so that a number
# where text is expected (or the reverse) never fails the whole line; they are typed after.
EVENT_FIELDS = (
    "common struct<mid string, uid string, ar string, ch string, vc string, is_new string>,"
    " start map<string,variant>,"
    " page struct<page_id string, last_page_id string, item string, item_type string,"
    " during_time string>,"
    " displays array<struct<item_type string, item string, display_type string,"
    " `order` string, pos_id string>>,"
    " ts string"
)
EVENT_TYPE = f"struct<{EVENT_FIELDS}>"

KIND_START = "start"
KIND_PAGE = "page"
KIND_REJECT = "reject"

DISPLAY_TYPE = (
    "array<struct<item_type string, item string, display_type string, `order` string, pos_id string>>"
)


def parse_log(raw: DataFrame) -> DataFrame:
    """Parse `line` with the declared schema and classify each row as start, page or reject.

    Input columns: log_id, received_at, line. Output: one row per input row with
    log_id, received_at, kind, reason, the typed event fields, and `line` kept only for
    rejects (so the multi-kilobyte payloads of good lines are not carried further).
    """
    # Values are read one by one from the VARIANT form: one that does not fit becomes null.
    parsed = allow_repeated_keys(raw).select("log_id", "received_at", "line", json_object(F.col("line")).alias("v")).select(
        "log_id", "received_at", "line",
        F.try_variant_get("v", "$", EVENT_TYPE).alias("e"), F.col("v").isNotNull().alias("is_object"),
    )
    has_common = F.col("e.common").isNotNull() & F.col("e.common.mid").isNotNull()
    reason = F.when(~F.col("is_object"), F.lit("malformed")).when(~has_common, F.lit("no_common"))
    start_size = F.coalesce(F.size(F.col("e.start")), F.lit(0))
    kind = (
        F.when(reason.isNotNull(), F.lit(KIND_REJECT))
        .when(start_size > 0, F.lit(KIND_START))
        .otherwise(F.lit(KIND_PAGE))
    )
    ok = reason.isNull()

    def field(c: str) -> Column:
        return F.when(ok, F.col(c))

    ts = F.when(ok, F.col("e.ts").try_cast("bigint"))
    last_page = F.col("e.page.last_page_id")
    return parsed.select(
        "log_id",
        "received_at",
        kind.alias("kind"),
        reason.alias("reason"),
        field("e.common.mid").alias("mid"),
        field("e.common.uid").alias("uid"),
        field("e.common.ar").alias("ar"),
        field("e.common.ch").alias("ch"),
        field("e.common.vc").alias("vc"),
        field("e.common.is_new").alias("is_new"),
        F.when(ok & (start_size > 0), F.try_variant_get(F.col("e.start")["entry"], "$", "string")).alias("entry"),
        field("e.page.page_id").alias("page_id"),
        field("e.page.last_page_id").alias("last_page_id"),
        field("e.page.item").alias("item"),
        field("e.page.item_type").alias("item_type"),
        F.when(ok, F.col("e.page.during_time").try_cast("bigint")).alias("during_time"),
        F.when(ok, F.col("e.displays")).alias("displays"),
        ts.alias("ts"),
        F.when(ok, F.coalesce(last_page, F.lit("")) == F.lit("")).alias("is_entry"),
        F.when(~ok, F.col("line")).alias("line"),
    )


def first_new_days(events: DataFrame) -> DataFrame:
    """Per device, the earliest UTC+8 day on which it sent an event flagged is_new '1'.

    A plain aggregation: partial aggregates are combined before the shuffle, so a hot
    device costs one row per task, not one task for all its rows.
    """
    flagged = (F.col("kind") != KIND_REJECT) & (F.col("is_new") == "1")
    # The condition sits inside the aggregate rather than in a filter before it, so the
    # plan reads exactly the rows the caller already shuffled and the shuffle is reused.
    return events.groupBy("mid").agg(
        F.min(F.when(flagged, local_day_from_millis(F.col("ts")))).alias("first_day")
    )


def repair_new_flag(events: DataFrame, first_days: DataFrame) -> DataFrame:
    """A '1' flag on any day other than the device's first '1' day becomes '0'.

    Other flag values, null included, are kept; '0' never becomes '1'. The join to the
    per-device table is left to the planner: broadcast when the measured side is small,
    otherwise a sort-merge join whose hot keys adaptive execution splits.
    """
    joined = events.join(first_days, on="mid", how="left")
    day = local_day_from_millis(F.col("ts"))
    fixed = F.when(
        (F.col("is_new") == "1") & F.col("first_day").isNotNull() & (day != F.col("first_day")),
        F.lit("0"),
    ).otherwise(F.col("is_new"))
    return joined.withColumn("is_new", fixed).drop("first_day")


def parse_distinct(app_log: DataFrame) -> DataFrame:
    """Parsed events, one row per distinct log_id, flags not yet repaired.

    Rows repeated under one log_id are whole copies, so whole parsed rows are
    de-duplicated with a hash aggregation on the row itself.
    """
    raw = spread_by_key(app_log.select("log_id", "received_at", "line"), "log_id")
    return parse_log(raw).distinct()


def split_log(app_log: DataFrame) -> DataFrame:
    """One row per distinct log_id: parsed, classified and with the repaired new flag.

    Catalyst plans the per-device aggregate straight from the raw lines (de-duplication
    does not change a minimum), which parses the log twice; the batch pipeline therefore
    writes `parse_distinct` once and repairs from the stored rows.
    """
    distinct = parse_distinct(app_log)
    return repair_new_flag(distinct, first_new_days(distinct))


def display_count(displays: Column, kind: Column) -> Column:
    return F.when(kind == KIND_PAGE, F.coalesce(F.size(displays), F.lit(0))).otherwise(F.lit(0)).cast("int")


def log_split_rows(events: DataFrame) -> DataFrame:
    """The classification report: kind, device, time and flag per log_id."""
    return events.select(
        "log_id",
        "kind",
        "mid",
        "ts",
        "is_new",
        display_count(F.col("displays"), F.col("kind")).alias("display_ct"),
    )


def start_log(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind") == KIND_START).select(
        "log_id", "mid", "uid", "ar", "ch", "vc", "is_new", "entry", "ts",
        F.timestamp_millis(F.col("ts")).alias("event_time"),
    )


def page_log(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind") == KIND_PAGE).select(
        "log_id", "mid", "uid", "ar", "ch", "vc", "is_new", "page_id", "last_page_id",
        "item", "item_type", "during_time", "ts",
        F.timestamp_millis(F.col("ts")).alias("event_time"),
        "is_entry",
    )


def log_rejects(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind") == KIND_REJECT).select(
        "log_id", "received_at", F.col("reason"), "line"
    )


def display_log(pages_with_displays: DataFrame) -> DataFrame:
    """One row per impression of a page event, 1-based position, stamped with mid, page and ts."""
    exploded = pages_with_displays.select(
        "log_id", "mid", "page_id", "ts", F.posexplode("displays").alias("pos", "d")
    )
    return exploded.select(
        "log_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "mid",
        "page_id",
        "ts",
        F.col("d.item_type").alias("item_type"),
        F.col("d.item").alias("item"),
        F.col("d.display_type").alias("display_type"),
        F.col("d.pos_id").try_cast("int").alias("pos_id"),
    )


def unique_visits(pages: DataFrame) -> DataFrame:
    """First session entry of each device on each UTC+8 day (smallest ts, then log_id)."""
    entries = pages.where(F.col("is_entry")).withColumn(
        "visit_date", local_day_from_millis(F.col("ts"))
    )
    first = F.min(F.struct("ts", "log_id", "ar", "ch", "vc", "is_new")).alias("f")
    return entries.groupBy("mid", "visit_date").agg(first).select(
        "mid", "visit_date", "f.log_id", "f.ts", "f.ar", "f.ch", "f.vc", "f.is_new"
    )


def bounces(pages: DataFrame, timeout_ms: int = 10_000) -> DataFrame:
    """Session entries whose next page event of the same device is absent or >= timeout later.

    Events are cut into buckets of `timeout_ms`; a follower inside the timeout lies in the
    entry's bucket or the next one. Each event is therefore also copied into the bucket
    before its own, and `lead` runs over (mid, bucket) windows of bounded size, so a
    device with a huge history is spread over many small windows instead of one.
    """
    base = pages.select(
        "log_id", "mid", "ts", "ar", "ch", "vc", "is_new", "page_id", "is_entry"
    ).where(F.col("ts").isNotNull())
    bucket = F.floor(F.col("ts") / F.lit(timeout_ms))
    own = base.withColumn("bucket", bucket).withColumn("copy", F.lit(False))
    followers = base.select(
        "log_id", "mid", "ts",
        F.lit(None).cast("string").alias("ar"), F.lit(None).cast("string").alias("ch"),
        F.lit(None).cast("string").alias("vc"), F.lit(None).cast("string").alias("is_new"),
        F.lit(None).cast("string").alias("page_id"), F.lit(False).alias("is_entry"),
        (bucket - 1).alias("bucket"), F.lit(True).alias("copy"),
    )
    w = Window.partitionBy("mid", "bucket").orderBy("ts", "log_id")
    both = own.unionByName(followers).withColumn("next_ts", F.lead("ts").over(w))
    bounced = both.where(
        ~F.col("copy")
        & F.col("is_entry")
        & (F.col("next_ts").isNull() | (F.col("next_ts") >= F.col("ts") + F.lit(timeout_ms)))
    )
    return bounced.select("log_id", "mid", "ts", "ar", "ch", "vc", "is_new", "page_id")


def raw_archive_rows(app_log: DataFrame) -> DataFrame:
    """One row per distinct log_id with its UTC+8 arrival date and the verbatim line."""
    from ..functions.time import local_day

    # Rows repeated under one log_id are whole copies.
    return app_log.select("log_id", "received_at", "line").distinct().select(
        "log_id", local_day(F.col("received_at")).alias("ingest_date"), "line"
    )
