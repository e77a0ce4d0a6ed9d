"""Users by the month in which they first came, and how many of them still come later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import month_start


def user_retention(current: DataFrame, visible: DataFrame, members: DataFrame) -> DataFrame:
    """Users of each cohort, and how many of them visited in each month.

    Visits count as in the model ``actions``: to visible dashboards, by members, with a time. They are first reduced to the
    months in which a user saw a dashboard, so a busy user is a few rows in the joins. Each
    user's set of months then gives the cohort and all later activity at once. Months without any visitor of a
    cohort have no row.
    """
    seen = current.where(F.col("user_id").isNotNull() & F.col("dttm").isNotNull())
    seen = seen.select("org", "user_id", "dashboard_id", month_start("dttm").alias("month_start_date")).distinct()
    seen = seen.join(visible.select("org", F.col("id").alias("dashboard_id")), ["org", "dashboard_id"], "left_semi")
    seen = seen.join(members.select("org", "user_id"), ["org", "user_id"], "left_semi")
    users = seen.groupBy("org", "user_id").agg(F.collect_set("month_start_date").alias("_months"))
    active = (
        users.select("org", F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("month_start_date"))
        .groupBy("org", "cohort_month", "month_start_date")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    own = F.when(F.col("month_start_date") == F.col("cohort_month"), F.col("active_users"))
    cohort = F.max(own).over(Window.partitionBy("org", "cohort_month"))
    return active.withColumn("cohort_users", cohort).select(
        "org", "cohort_month", "month_start_date", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )
