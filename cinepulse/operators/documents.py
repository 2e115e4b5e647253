"""The daily JSON document: one date's metrics, ranking and cohort rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinepulse.functions.dates import date_spine, iso_date, iso_timestamp


def _sorted_rows(df: DataFrame, date_col: str, sort_col: str, fields) -> DataFrame:
    """Per date, the rows as an array of structs sorted by ``sort_col``.

    A date holds at most a handful of rows per table (five metrics, the ranks
    of one ranking, eight cohort days), so each collected array is small.
    """
    entry = F.struct(F.col(sort_col).alias("_k"), F.struct(*fields).alias("_v"))
    return df.groupBy(date_col).agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["_v"]).alias("rows")
    ).withColumnRenamed(date_col, "metric_date")


def daily_documents(metrics: DataFrame, top: DataFrame, cohorts: DataFrame, start, end,
                    exported_at=None) -> DataFrame:
    """One row per date of ``[start, end]`` with the three arrays of that date.

    ``metrics`` carries ``value_numeric``. Dates render as ``YYYY-MM-DD`` and
    times as ISO-8601 with ``+00:00``. A date with no rows gets empty arrays.
    ``exported_at`` (default: now) becomes the outer ``computed_at``.
    """
    spark = metrics.sparkSession
    m = _sorted_rows(metrics, "metric_date", "metric_name", [
        iso_date(F.col("metric_date")).alias("metric_date"),
        F.col("metric_name"), F.col("dimension_key"), F.col("dimension_value"),
        F.col("value_numeric").cast("double").alias("value_numeric"),
        iso_timestamp(F.col("computed_at")).alias("computed_at"),
    ]).withColumnRenamed("rows", "metrics")
    t = _sorted_rows(top, "metric_date", "rank", [
        iso_date(F.col("metric_date")).alias("metric_date"),
        F.col("rank").cast("int").alias("rank"), F.col("movie_id"),
        F.col("views").cast("bigint").alias("views"),
        iso_timestamp(F.col("computed_at")).alias("computed_at"),
    ]).withColumnRenamed("rows", "top_movies")
    c = _sorted_rows(cohorts, "cohort_date", "day_number", [
        iso_date(F.col("cohort_date")).alias("cohort_date"),
        F.col("day_number").cast("int").alias("day_number"),
        F.col("users_returned").cast("bigint").alias("users_returned"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("retention_rate").cast("double").alias("retention_rate"),
        iso_timestamp(F.col("computed_at")).alias("computed_at"),
    ]).withColumnRenamed("rows", "retention_cohort")
    spine = date_spine(spark, start, end, "metric_date")
    stamp = F.current_timestamp() if exported_at is None else F.lit(exported_at).cast("timestamp")
    # The spine is one row per day of the requested range.
    doc = F.broadcast(spine).join(m, "metric_date", "left").join(t, "metric_date", "left") \
        .join(c, "metric_date", "left")
    return doc.select(
        iso_date(F.col("metric_date")).alias("date"),
        iso_timestamp(stamp).alias("computed_at"),
        F.coalesce("metrics", F.array().cast(m.schema["metrics"].dataType)).alias("metrics"),
        F.coalesce("top_movies", F.array().cast(t.schema["top_movies"].dataType)).alias("top_movies"),
        F.coalesce("retention_cohort", F.array().cast(c.schema["retention_cohort"].dataType)).alias("retention_cohort"),
    )


def document_json(documents: DataFrame) -> DataFrame:
    """``(date, json)`` with each document as one UTF-8 JSON text (non-ASCII kept)."""
    body = F.to_json(F.struct("date", "computed_at", "metrics", "top_movies", "retention_cohort"),
                     {"ignoreNullFields": "false"})
    return documents.select("date", body.alias("json"))
