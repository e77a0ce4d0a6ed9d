"""Daily summaries that merge: stored once, they answer any period without the log.

A day's distinct visitors are a HyperLogLog sketch and its load times a KLL quantile sketch. Sketches of several days
merge into one with the same error, so a report reads a few kilobytes per day and not the visits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import is_visit
from usagelens.sources.tables import current_log

#: Logarithm of a visitor sketch's size; the standard error of its count is 0.8 %.
VISITOR_BITS = 14
#: Values kept in a sketch of load times; the error of a rank is about 0.4 percentage points.
LOAD_VALUES = 800
#: Days of the periods for which visitors are reported.
PERIODS = {"visitors_7d": 7, "visitors_28d": 28}


def daily_visitors(current: DataFrame) -> DataFrame:
    """One row per tenant and day with visits: a sketch of the distinct users; visits without user or time don't count."""
    seen = current.where(F.col("user_id").isNotNull() & F.col("dttm").isNotNull())
    day = F.col("dttm").cast("date").alias("activity_date")
    return seen.groupBy("org", day).agg(F.hll_sketch_agg("user_id", VISITOR_BITS).alias("visitors"))


def rolling_visitors(daily: DataFrame, periods: Mapping[str, int] = PERIODS) -> DataFrame:
    """Estimated distinct users of the days up to each day, for each named number of days.

    A tenant has a row for every day on which the longest period holds a visit, up to its last day with one. Each daily
    sketch is sent to the days that it counts for, and sketches are merged before they are shuffled.
    """
    last = F.max("activity_date").over(Window.partitionBy("org"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(periods.values()) - 1))).alias("_age")
    days = daily.select("org", "activity_date").distinct().withColumn("_last", last)
    days = days.select("org", F.col("activity_date").alias("_day"), "_last", ages)
    days = days.withColumn("activity_date", F.date_add("_day", F.col("_age"))).where("activity_date <= _last")
    reached = days.join(daily.withColumnRenamed("activity_date", "_day"), ["org", "_day"])
    merged = [F.hll_union_agg(F.when(F.col("_age") < n, F.col("visitors"))).alias(name) for name, n in periods.items()]
    counts = [F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("double").alias(name) for name in periods]
    return reached.groupBy("org", "activity_date").agg(*merged).select("org", "activity_date", *counts)


def daily_load_times(logs: DataFrame) -> DataFrame:
    """One row per dashboard and day: the number of timed visits and a sketch of their durations.

    ``logs`` is the raw log. The current version of each row counts, by anyone and to any dashboard.
    """
    narrow = logs.select("org", "id", "dttm", "synced_at", "action", "user_id", "dashboard_id", "slice_id", "duration_ms")
    timed = current_log(narrow).where(is_visit("action")).dropna(subset=["dttm", "dashboard_id", "duration_ms"])
    return timed.groupBy("org", "dashboard_id", F.col("dttm").cast("date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("loads"), F.kll_sketch_agg_bigint("duration_ms", LOAD_VALUES).alias("durations")
    )


def load_times(daily: DataFrame, period: Column, name: str) -> DataFrame:
    """Loads, median and 95th percentile per dashboard and ``period``, a function of ``load_date``."""
    merged = daily.groupBy("org", "dashboard_id", period.alias(name)).agg(
        F.sum("loads").alias("loads"), F.kll_merge_agg_bigint("durations", LOAD_VALUES).alias("_durations")
    )
    at = lambda rank: F.kll_sketch_get_quantile_bigint("_durations", F.lit(rank).cast("double")).cast("double")
    return merged.select("org", "dashboard_id", name, "loads", at(0.5).alias("median_ms"), at(0.95).alias("p95_ms"))
