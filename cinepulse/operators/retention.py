"""First-view cohorts and day 0..7 retention.

All retention work starts from the user-day table: one row per (user, active
date) with a flag for "started a view that day". It is built with a partially
aggregated group-by, so a user holding a large share of all rows shrinks to at
most one row per day per input split before the shuffle. Cohorts are then
attached with a window partitioned by user, which needs no join and holds at
most one row per active day of a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.functions.dates import date_lit, date_spine, timestamp_lit

MAX_DAY = 7


def user_days(settled: DataFrame) -> DataFrame:
    """``(user_id, active_date, started)`` for every user and day with any event."""
    return settled.groupBy("user_id", F.col("event_date").alias("active_date")).agg(
        F.max((F.col("event_type") == F.lit("VIEW_STARTED")).cast("int")).alias("started")
    )


def user_activity_days(settled: DataFrame) -> DataFrame:
    """Distinct ``(user_id, active_date)`` pairs, any event type."""
    return settled.select("user_id", F.col("event_date").alias("active_date")).distinct()


def first_view_cohorts(settled: DataFrame) -> DataFrame:
    """Each user's earliest ``VIEW_STARTED`` date over all history."""
    return (
        settled.where(F.col("event_type") == F.lit("VIEW_STARTED"))
        .groupBy("user_id")
        .agg(F.min("event_date").alias("cohort_date"))
    )


def cohort_activity(days: DataFrame) -> DataFrame:
    """User-days tagged with the user's cohort date and day number 0..7."""
    per_user = Window.partitionBy("user_id")
    first_start = F.min(F.when(F.col("started") == 1, F.col("active_date"))).over(per_user)
    return (
        days.withColumn("cohort_date", first_start)
        .where(F.col("cohort_date").isNotNull())
        .withColumn("day_number", F.datediff("active_date", "cohort_date"))
        .where(F.col("day_number").between(0, MAX_DAY))
    )


def activity_of(days: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Like :func:`cohort_activity`, with the users' cohort dates from a table: ``days`` need no earlier history."""
    return (
        days.join(cohorts.select("user_id", "cohort_date"), "user_id")
        .withColumn("day_number", F.datediff("active_date", "cohort_date"))
        .where(F.col("day_number").between(0, MAX_DAY))
    )


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    return cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))


def curve_of(activity: DataFrame, start, end, computed_at=None) -> DataFrame:
    """Sparse day 0..7 curve of the cohorts dated in ``[start, end]``.

    Day 0 counts every member (each started on its cohort date), so it is the
    cohort size; a day with no returners has no row.
    """
    counts = (
        activity
        .where(F.col("cohort_date").between(date_lit(start), date_lit(end)))
        .groupBy("cohort_date", "day_number")
        .agg(F.count(F.lit(1)).cast("bigint").alias("users_returned"))
    )
    size = F.max(F.when(F.col("day_number") == 0, F.col("users_returned"))).over(
        Window.partitionBy("cohort_date"))
    curve = counts.withColumn("cohort_size", size.cast("bigint")).select(
        "cohort_date",
        F.col("day_number").cast("int").alias("day_number"),
        "users_returned",
        "cohort_size",
        (F.col("users_returned") / F.col("cohort_size")).cast("double").alias("retention_rate"),
    )
    if computed_at is not None:
        curve = curve.withColumn("computed_at", timestamp_lit(computed_at))
    return curve


def retention_curve(settled: DataFrame, start, end, computed_at=None) -> DataFrame:
    """Curve from settled events: cohorts need all earlier starts, activity up to ``end + 7``."""
    bounded = settled.where(F.col("event_date") <= F.date_add(date_lit(end), MAX_DAY))
    return curve_of(cohort_activity(user_days(bounded)), start, end, computed_at)


def retention_at(curve: DataFrame, day_number: int, start, end) -> DataFrame:
    """Share of each cohort active exactly ``day_number`` days later; 0.0 without a row."""
    spark = curve.sparkSession
    day = curve.where(F.col("day_number") == day_number).select(
        F.col("cohort_date").alias("metric_date"), F.col("retention_rate").alias("value"))
    spine = date_spine(spark, start, end, "metric_date")
    # The spine is one row per day of a caller-given range.
    return F.broadcast(spine).join(day, "metric_date", "left").select(
        "metric_date", F.coalesce("value", F.lit(0.0)).cast("double").alias("value"))


def retention_heatmap(curve: DataFrame, as_of, lookback_days: int = 30) -> DataFrame:
    """One row per cohort on or after ``as_of - lookback_days``; day columns in percent.

    Percentages round to one decimal with halves to even (``bround``); a day
    without a curve row, including days not reached yet, is 0.0.
    """
    recent = curve.where(F.col("cohort_date") >= F.date_sub(date_lit(as_of), lookback_days))
    cols = [
        F.coalesce(
            F.max(F.when(F.col("day_number") == n, F.bround(F.col("retention_rate") * 100.0, 1))),
            F.lit(0.0),
        ).cast("double").alias(f"day_{n}")
        for n in range(MAX_DAY + 1)
    ]
    return recent.groupBy("cohort_date").agg(*cols)
