"""How many devices of each first day come back on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import local_day_from_millis
from .clickstream import KIND_REJECT, first_new_days


def device_retention(events: DataFrame) -> DataFrame:
    """Rows (cohort_day, day_n, devices, active) from start and page events.

    A device's cohort is the first day on which it was new; devices that never were are left out.
    It is active on every day with an event, whatever its flag. One row per device and day is all
    that is joined, so a device with very many events counts like any other.
    """
    cohorts = first_new_days(events).where("first_day IS NOT NULL").withColumnRenamed("first_day", "cohort_day")
    days = (
        events.where((F.col("kind") != KIND_REJECT) & F.col("ts").isNotNull())
        .select("mid", local_day_from_millis(F.col("ts")).alias("day"))
        .distinct()
    )
    active = (
        days.join(cohorts, "mid")
        .where("day >= cohort_day")
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_n"))
        .agg(F.count("*").alias("active"))
    )
    devices = cohorts.groupBy("cohort_day").agg(F.count("*").alias("devices"))
    return active.join(devices, "cohort_day").select("cohort_day", "day_n", "devices", "active")
