"""Running values over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that one task goes through when it carries values from range to range.
RANGES = 4096


def greatest_before(rows: DataFrame, number: str, order: list[str], value: str, span: int = 1000) -> DataFrame:
    """Adds `before`, the greatest `value` of all rows that come earlier in the order; null if there is none.

    `number` is a whole number, such as a time in milliseconds, by which the order begins. Rows are cut into
    ranges of it. The greatest value of each range is found first, then what all earlier ranges have, and
    last the running value within each range. Ranges are few compared with rows, and blocks of `RANGES`
    ranges so few that the driver adds them up.
    """
    cut = rows.withColumn("_range", F.floor(F.col(number) / span)).withColumn("_block", F.floor(F.col("_range") / RANGES))
    ranges = cut.groupBy("_block", "_range").agg(F.max(value).alias("_top"))
    carried, so_far = [], None
    for block, top in sorted(ranges.where("_top IS NOT NULL").groupBy("_block").agg(F.max("_top")).collect()):
        carried.append((block, so_far))
        so_far = top if so_far is None else max(so_far, top)
    kind = rows.schema[value].dataType.simpleString()
    blocks = rows.sparkSession.createDataFrame(carried, f"_block bigint, _earlier_blocks {kind}")
    until = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max("_top").over(until(Window.partitionBy("_block").orderBy("_range")))
    ranges = ranges.withColumn("_earlier", earlier).join(blocks, "_block", "left").select("_range", "_earlier", "_earlier_blocks")
    own = F.max(value).over(until(Window.partitionBy("_range").orderBy(*order)))
    # Rows may look few by their files' size; ranges are never more than rows, so both are sorted.
    found = cut.drop("_block").withColumn("_own", own).hint("merge").join(ranges, "_range")
    return found.withColumn("before", F.greatest("_own", "_earlier", "_earlier_blocks")).drop("_range", "_own", "_earlier", "_earlier_blocks")
