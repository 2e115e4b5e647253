"""Daily product metrics over settled events.

Every function computes all dates of a range in one pass: per-date results are
joined to a date spine so that a date without events still gets its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.functions.dates import date_lit, date_spine


def _started():
    return F.col("event_type") == F.lit("VIEW_STARTED")


def _finished():
    return F.col("event_type") == F.lit("VIEW_FINISHED")


def in_range(df: DataFrame, start, end, column: str = "event_date") -> DataFrame:
    """Inclusive date filter; on the partition column it prunes whole folders."""
    return df.where(F.col(column).between(date_lit(start), date_lit(end)))


def _on_spine(per_date: DataFrame, start, end, date_col: str = "event_date") -> DataFrame:
    spark = per_date.sparkSession
    spine = date_spine(spark, start, end, "metric_date")
    # The spine holds one row per day of a caller-given range: a proven bound.
    return F.broadcast(spine).join(
        per_date.withColumnRenamed(date_col, "metric_date"), "metric_date", "left"
    )


def daily_event_count(raw: DataFrame, start, end) -> DataFrame:
    """Stored rows per event date, before de-duplication; 0 for empty dates."""
    counts = in_range(raw, start, end).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
    return (
        _on_spine(counts, start, end)
        .select(F.col("metric_date").alias("event_date"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )


def daily_summary(events: DataFrame, start, end) -> DataFrame:
    """One row per date with active users, starts, finishes and finish progress.

    A single grouped aggregate feeds DAU, average progress and conversion, so
    the events are scanned and shuffled once for all three. The range is
    applied by the date spine rather than a filter, so that a caller feeding
    the same settled frame to the retention curve gets one shared settling
    shuffle instead of two.
    """
    per_date = (
        events
        .groupBy("event_date")
        .agg(
            F.count_distinct("user_id").alias("dau"),
            F.count_if(_started()).alias("starts"),
            F.count_if(_finished()).alias("finishes"),
            F.sum(F.when(_finished(), F.col("progress_seconds").cast("bigint"))).alias("finish_progress"),
        )
    )
    return _on_spine(per_date, start, end).select(
        "metric_date",
        F.coalesce("dau", F.lit(0)).cast("double").alias("dau"),
        F.coalesce("starts", F.lit(0)).cast("bigint").alias("starts"),
        F.coalesce("finishes", F.lit(0)).cast("bigint").alias("finishes"),
        F.coalesce("finish_progress", F.lit(0)).cast("bigint").alias("finish_progress"),
    )


def summary_values(summary: DataFrame) -> DataFrame:
    """Derive the three same-day metrics from :func:`daily_summary`."""
    avg = F.when(F.col("finishes") > 0, F.col("finish_progress") / F.col("finishes")).otherwise(F.lit(0.0))
    conv = F.when(F.col("starts") > 0, F.col("finishes") / F.col("starts")).otherwise(F.lit(0.0))
    return summary.select(
        "metric_date",
        F.col("dau"),
        avg.cast("double").alias("avg_finish_progress"),
        conv.cast("double").alias("view_conversion"),
    )


def dau(events: DataFrame, start, end) -> DataFrame:
    """Exact distinct users per date (``value`` as a double, 0.0 when empty).

    The event key contains the user and the date, so de-duplication never
    changes the set of (date, user) pairs: this reads the stored rows as they
    are and saves the settling shuffle.
    """
    per_date = in_range(events, start, end).groupBy("event_date").agg(
        F.count_distinct("user_id").alias("value"))
    return _on_spine(per_date, start, end).select(
        "metric_date", F.coalesce("value", F.lit(0)).cast("double").alias("value"))


def approx_dau(events: DataFrame, start, end, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of daily active users (relative std. error ``rsd``).

    The sketch merges map-side, so no per-user state crosses the shuffle.
    """
    per_date = in_range(events, start, end).groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).alias("value"))
    return _on_spine(per_date, start, end).select(
        "metric_date", F.coalesce("value", F.lit(0)).cast("double").alias("value"))


def avg_finish_progress(settled: DataFrame, start, end) -> DataFrame:
    per_date = in_range(settled, start, end).where(_finished()).groupBy("event_date").agg(
        F.avg(F.col("progress_seconds").cast("double")).alias("value"))
    return _on_spine(per_date, start, end).select(
        "metric_date", F.coalesce("value", F.lit(0.0)).cast("double").alias("value"))


def view_conversion(settled: DataFrame, start, end) -> DataFrame:
    per_date = in_range(settled, start, end).groupBy("event_date").agg(
        F.count_if(_started()).alias("starts"), F.count_if(_finished()).alias("finishes"))
    value = F.when(F.col("starts") > 0, F.col("finishes") / F.col("starts")).otherwise(F.lit(0.0))
    return _on_spine(per_date, start, end).select(
        "metric_date", F.coalesce(value, F.lit(0.0)).cast("double").alias("value"))


def movie_views(settled: DataFrame, start, end) -> DataFrame:
    """Started views per (date, movie) for every non-empty movie seen that day.

    The type is not filtered before grouping, so a movie with only pauses or
    likes appears with 0 views. Partial aggregation absorbs popular movies.
    """
    return (
        in_range(settled, start, end)
        .where(F.col("movie_id") != F.lit(""))
        .groupBy("event_date", "movie_id")
        .agg(F.count_if(_started()).cast("bigint").alias("views"))
        .withColumnRenamed("event_date", "metric_date")
    )


def top_movies(views: DataFrame, limit: int = 10) -> DataFrame:
    """First ``limit`` movies per date by views descending, then movie id (binary order).

    ``row_number`` followed by a rank filter is planned with a per-partition
    group limit before the shuffle, so only ``limit`` rows per date and input
    split cross the network.
    """
    order = Window.partitionBy("metric_date").orderBy(F.desc("views"), F.asc("movie_id"))
    return (
        views.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= limit)
        .select("metric_date", F.col("rank").cast("int").alias("rank"), "movie_id", "views")
    )
