"""Dimension history: every version of each row, replayed from a snapshot and its partial changes.

A change sets some columns, so a version's values come from several changes. The last value of each column
is carried along in the order of the change log. A key with very many changes isn't replayed in one
task: the log is cut into ranges, the last values of each range are found first, and each range then starts
from what the ranges before it left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Positions of the change log that are replayed together for one key.
RANGE = 1 << 20
BEFORE_ALL = -(2**62)

USER_COLUMNS = {"login_name": "string", "name": "string", "user_level": "string", "birthday": "date", "gender": "string"}


def _value(payload: Column, name: str, kind: str) -> Column:
    if kind == "date":
        return F.try_to_date(F.try_variant_get(payload[name], "$", "string"), "yyyy-MM-dd")
    return F.try_variant_get(payload[name], "$", kind)


def dimension_history(snapshot: DataFrame, changes: DataFrame, columns: dict[str, str], span: int = RANGE) -> DataFrame:
    """Rows (id, version, *columns, valid_from, valid_to, is_current).

    `snapshot` has id and the columns; `changes` has binlog_pos, operate_type, ts (epoch seconds) and payload_map. A
    snapshot row is its id's first version, valid from null. An insert or update that alters a column ends the
    running version and starts the next; for an id that isn't there it starts one with the columns that it has. A
    delete ends the running version. Changes that alter nothing, and those without an integer id, don't
    count. Each change must be there once.
    """
    payload, gone = F.col("payload_map"), F.col("operate_type") == "delete"
    parts = {"alive": "boolean", **columns}
    written = {"alive": F.struct((~gone).alias("v"))} | {
        c: F.when(gone | F.map_contains_key(payload, c), F.struct(F.when(~gone, _value(payload, c, t)).alias("v"))) for c, t in columns.items()
    }
    rows = changes.select(
        F.try_variant_get(payload["id"], "$", "bigint").alias("id"), F.col("binlog_pos").alias("pos"), F.timestamp_seconds("ts").alias("at"),
        F.floor(F.col("binlog_pos") / span).alias("part"), *[written[c].alias(c) for c in parts],
    ).where(F.col("id").isNotNull())
    stored = snapshot.select(
        F.col("id").cast("bigint"), F.lit(BEFORE_ALL).cast("bigint").alias("pos"), F.lit(None).cast("timestamp").alias("at"),
        F.lit(BEFORE_ALL).cast("bigint").alias("part"), F.struct(F.lit(True).alias("v")).alias("alive"),
        *[F.struct(F.col(c).cast(t).alias("v")).alias(c) for c, t in columns.items()],
    )
    rows = stored.unionByName(rows)

    # What each range leaves, and what all ranges before it left.
    ends = rows.groupBy("id", "part").agg(*[F.max(F.when(F.col(c).isNotNull(), F.struct("pos", c)))[c].alias(c) for c in parts])
    earlier = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("id", "part", *[F.last(c, ignorenulls=True).over(earlier).alias(f"{c}_carried") for c in parts])

    order = Window.partitionBy("id", "part").orderBy("pos")
    until, including = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    replayed = rows.select(
        "id", "part", "pos", "at",
        *[F.last(c, ignorenulls=True).over(until).alias(f"{c}_before") for c in parts],
        *[F.last(c, ignorenulls=True).over(including).alias(c) for c in parts],
    ).join(carried, ["id", "part"])
    before = {c: F.coalesce(f"{c}_before", f"{c}_carried")["v"] for c in parts}
    after = {c: F.coalesce(c, f"{c}_carried")["v"] for c in parts}
    was, same = F.coalesce(before["alive"], F.lit(False)), F.lit(True)
    for c in columns:
        same = same & before[c].eqNullSafe(after[c])
    bounds = replayed.select(
        "id", "part", "pos", "at", (after["alive"] & ~(was & same)).alias("starts"), (was & ~after["alive"]).alias("ends"),
        *[after[c].alias(c) for c in columns],
    ).where("starts OR ends")

    # Versions are counted, and their ends found, within each range and then across ranges.
    ranges = bounds.groupBy("id", "part").agg(F.count_if("starts").alias("count"), F.min(F.struct("pos", "at")).alias("first"))
    by_id = Window.partitionBy("id").orderBy("part")
    ranges = ranges.select(
        "id", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("versions_before"), F.lead("first").over(by_id).alias("first_after"),
    )
    following = F.coalesce(F.lead(F.struct("pos", "at")).over(order), F.col("first_after"))
    return (
        bounds.join(ranges, ["id", "part"])
        .withColumn("version", (F.col("versions_before") + F.count_if("starts").over(including)).cast("int"))
        .withColumn("following", following).where("starts")
        .select("id", "version", *columns, F.col("at").alias("valid_from"), F.col("following.at").alias("valid_to"), F.col("following").isNull().alias("is_current"))
    )


def user_history(dim_user: DataFrame, user_changes: DataFrame) -> DataFrame:
    return dimension_history(dim_user, user_changes, USER_COLUMNS)
