"""Daily dashboard reports over the stored summaries.

Summaries are stored partitioned by `dt`, the UTC+8 day of the window start, so every
report's day filter prunes to one partition before anything is read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import as_date, local_day, local_hour
from .keywords import SOURCE_WEIGHTS

MONEY_SUM = "decimal(38,2)"
DEFAULT_DAY = _dt.date(2024, 3, 8)


def on_day(summary: DataFrame, day) -> DataFrame:
    """Rows of a summary whose window starts on the given UTC+8 day."""
    d = as_date(day)
    if "dt" in summary.columns:
        return summary.where(F.col("dt") == F.lit(d))
    return summary.where(local_day(F.col("stt")) == F.lit(d))


def with_dt(summary: DataFrame) -> DataFrame:
    return summary.withColumn("dt", local_day(F.col("stt")))


def daily_gmv(product_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """One row: the day's summed order amount; 0 on a day without rows."""
    total = on_day(product_stats, day).agg(F.sum("order_amount").alias("s"))
    return total.select(
        F.lit(as_date(day)).alias("dt"), F.coalesce(F.col("s"), F.lit(0)).cast(MONEY_SUM).alias("gmv")
    )


def province_sales(province_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    return on_day(province_stats, day).groupBy("province_id", "province_name").agg(
        F.sum("order_amount").cast(MONEY_SUM).alias("order_amount")
    )


VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]


def visitors_by_flag(visitor_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    return on_day(visitor_stats, day).groupBy("is_new").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in VISITOR_MEASURES]
    )


def _ratio_sql(num: str, den: str, scale: int) -> str:
    """SQL for num / den rounded half up to `scale` decimals, exact in integer arithmetic."""
    f = 10**scale
    return f"CAST(CAST((({num}) * {2 * f} + ({den})) div (2 * ({den})) AS DECIMAL(38,0)) / {f} AS {MONEY_SUM})"


def visitor_comparison(by_flag: DataFrame) -> DataFrame:
    """New against returning visitors: uv, pv and three per-session ratios, five rows.

    The new side sums rows flagged '1'; every other flag, null included, is returning.
    A ratio is 0 when sessions or visits are 0.
    """
    new = F.col("is_new") == "1"
    old = new.isNull() | ~new

    def side(c: str, cond: Column, prefix: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("bigint").alias(f"{prefix}_{c}")

    sums = by_flag.agg(
        *[side(c, new, "n") for c in VISITOR_MEASURES], *[side(c, old, "o") for c in VISITOR_MEASURES]
    )

    def ratios(p: str) -> dict[str, Column]:
        uv, pv, sv, uj, dur = (f"{p}_{c}" for c in VISITOR_MEASURES)
        usable = f"({sv} != 0 AND {uv} != 0)"
        secs_whole = f"((({dur}) * 2 + {sv}) div (2 * {sv}))"

        def guarded(expr: str) -> Column:
            return F.expr(f"CASE WHEN {usable} THEN {expr} ELSE CAST(0 AS {MONEY_SUM}) END")

        return {
            "uv": F.col(uv).cast(MONEY_SUM),
            "pv": F.col(pv).cast(MONEY_SUM),
            "bounce_rate": guarded(_ratio_sql(f"{uj} * 100", sv, 2)),
            "secs_per_session": guarded(_ratio_sql(secs_whole, "1000", 1)),
            "pages_per_session": guarded(_ratio_sql(pv, sv, 2)),
        }

    n, o = ratios("n"), ratios("o")
    rows = F.array(*[
        F.struct(F.lit(k).alias("type"), n[k].alias("new_value"), o[k].alias("old_value")) for k in n
    ])
    return sums.select(F.explode(rows).alias("r")).select("r.type", "r.new_value", "r.old_value")


def visitors_by_hour(visitor_stats: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    rows = on_day(visitor_stats, day).withColumn("hr", local_hour(F.col("stt")))
    return (
        rows.groupBy("hr")
        .agg(
            F.sum("uv_ct").cast("bigint").alias("uv_ct"),
            F.sum("pv_ct").cast("bigint").alias("pv_ct"),
            F.sum("uj_ct").cast("bigint").alias("uj_ct"),
            F.coalesce(F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct"))), F.lit(0)).cast("bigint").alias("new_uv"),
        )
        .orderBy("hr")
    )


def hourly_series(spark: SparkSession, by_hour: DataFrame) -> DataFrame:
    """Exactly 24 rows '00'..'23', missing hours as zeros."""
    hours = spark.range(24).select(F.col("id").cast("int").alias("hr"))
    j = hours.join(F.broadcast(by_hour), "hr", "left")
    return j.select(
        F.lpad(F.col("hr").cast("string"), 2, "0").alias("hr"),
        F.coalesce(F.col("uv_ct"), F.lit(0)).cast("bigint").alias("uv"),
        F.coalesce(F.col("pv_ct"), F.lit(0)).cast("bigint").alias("pv"),
        F.coalesce(F.col("new_uv"), F.lit(0)).cast("bigint").alias("new_uv"),
    ).orderBy("hr")


def _top(summary: DataFrame, day, id_col: str, name_col: str, limit: int, extra: list[Column] | None = None) -> DataFrame:
    grouped = on_day(summary, day).groupBy(id_col, name_col).agg(
        F.sum("order_amount").cast(MONEY_SUM).alias("order_amount"), *(extra or [])
    )
    order = [F.col("order_amount").desc(), F.col(id_col).asc_nulls_last(), F.col(name_col).asc_nulls_last()]
    top = grouped.where(F.col("order_amount") > 0).orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    cols = ["rank", id_col, name_col, "order_amount"] + [c for c in grouped.columns if c not in (id_col, name_col, "order_amount")]
    return ranked.select(*cols).orderBy("rank")


def top_brands(product_stats: DataFrame, day=DEFAULT_DAY, limit: int = 10) -> DataFrame:
    return _top(product_stats, day, "tm_id", "tm_name", limit)


def top_categories(product_stats: DataFrame, day=DEFAULT_DAY, limit: int = 10) -> DataFrame:
    return _top(product_stats, day, "category3_id", "category3_name", limit)


def top_spus(product_stats: DataFrame, day=DEFAULT_DAY, limit: int = 10) -> DataFrame:
    return _top(product_stats, day, "spu_id", "spu_name", limit, [F.sum("order_ct").cast("bigint").alias("order_ct")])


def top_keywords(keyword_stats: DataFrame, day=DEFAULT_DAY, limit: int = 20) -> DataFrame:
    weight = F.lit(0)
    for source, w in SOURCE_WEIGHTS.items():
        weight = F.when(F.col("source") == source, F.lit(w)).otherwise(weight)
    grouped = on_day(keyword_stats, day).groupBy("keyword").agg(
        F.sum("ct").cast("bigint").alias("ct"), F.sum(F.col("ct") * weight).cast("bigint").alias("score")
    )
    order = [F.col("ct").desc(), F.col("keyword").asc()]
    top = grouped.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "keyword", "ct", "score"
    ).orderBy("rank")


def daily_reconciliation(product_stats: DataFrame, province_stats: DataFrame, visitor_stats: DataFrame) -> DataFrame:
    """Per day: product vs province order amounts, and uv <= sv <= pv for visitors."""
    zero = F.lit(0).cast(MONEY_SUM)
    prod = with_dt_if_missing(product_stats).groupBy("dt").agg(F.sum("order_amount").cast(MONEY_SUM).alias("gmv"))
    prov = with_dt_if_missing(province_stats).groupBy("dt").agg(
        F.sum("order_amount").cast(MONEY_SUM).alias("province_total")
    )
    vis = with_dt_if_missing(visitor_stats).groupBy("dt").agg(
        *[F.sum(c).cast("bigint").alias(c.replace("_ct", "")) for c in ["uv_ct", "sv_ct", "pv_ct"]]
    )
    j = prod.join(prov, "dt", "full").join(vis, "dt", "full")
    gmv = F.coalesce(F.col("gmv"), zero)
    prov_total = F.coalesce(F.col("province_total"), zero)
    uv, sv, pv = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ["uv", "sv", "pv"])
    return j.select(
        "dt", gmv.alias("gmv"), prov_total.alias("province_total"), (gmv - prov_total).cast(MONEY_SUM).alias("diff"),
        uv.alias("uv"), sv.alias("sv"), pv.alias("pv"), ((uv <= sv) & (sv <= pv)).alias("visitors_ok"),
    )


def with_dt_if_missing(summary: DataFrame) -> DataFrame:
    return summary if "dt" in summary.columns else with_dt(summary)
