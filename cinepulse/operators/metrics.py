"""The five headline daily metrics as one long table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinepulse.functions.dates import timestamp_lit
from cinepulse.operators import daily, retention


def daily_metrics_from(summary: DataFrame, curve: DataFrame, start, end, computed_at) -> DataFrame:
    """Five rows per date: DAU, average progress, conversion, day-1 and day-7 retention.

    ``summary`` is :func:`daily.daily_summary`, ``curve`` the retention curve of
    the same range. The wide per-date row is unpivoted, so every date of the
    range has all five rows even when it had no events.
    """
    values = daily.summary_values(summary)
    days = curve.where(F.col("day_number").isin(1, 7)).groupBy(F.col("cohort_date").alias("metric_date")).agg(
        F.max(F.when(F.col("day_number") == 1, F.col("retention_rate"))).alias("retention_d1"),
        F.max(F.when(F.col("day_number") == 7, F.col("retention_rate"))).alias("retention_d7"))
    wide = values.join(days, "metric_date", "left").select(
        "metric_date", "dau", "avg_finish_progress", "view_conversion",
        F.coalesce("retention_d1", F.lit(0.0)).alias("retention_d1"),
        F.coalesce("retention_d7", F.lit(0.0)).alias("retention_d7"))
    long = wide.unpivot(
        "metric_date",
        [F.col("dau").alias("DAU"),
         F.col("avg_finish_progress").alias("AVG_FINISH_PROGRESS"),
         F.col("view_conversion").alias("VIEW_CONVERSION"),
         F.col("retention_d1").alias("RETENTION_D1"),
         F.col("retention_d7").alias("RETENTION_D7")],
        "metric_name", "value",
    )
    return long.select(
        "metric_date",
        "metric_name",
        F.lit("scope").alias("dimension_key"),
        F.lit("all").alias("dimension_value"),
        F.col("value").cast("double").alias("value"),
        timestamp_lit(computed_at).alias("computed_at"),
    )


def daily_metrics(settled: DataFrame, start, end, computed_at) -> DataFrame:
    """Both halves read the same settled rows, bounded at ``end + 7`` days."""
    from cinepulse.functions.dates import date_lit
    bounded = settled.where(F.col("event_date") <= F.date_add(date_lit(end), retention.MAX_DAY))
    summary = daily.daily_summary(bounded, start, end)
    curve = retention.retention_curve(bounded, start, end)
    return daily_metrics_from(summary, curve, start, end, computed_at)

