"""Versioned aggregate rows: latest version per key and keyed upserts.

Every recompute appends rows stamped with its ``computed_at``; readers want
the newest version of each key. Picking it is a grouped ``max`` over a struct
that leads with ``computed_at`` and continues with the tie-breakers, which
aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: list[str], tie_breakers: list[str]) -> DataFrame:
    """Row with the greatest ``computed_at`` per key; ties by greatest ``tie_breakers``."""
    rest = [c for c in df.columns if c not in key and c not in ("computed_at", *tie_breakers)]
    ordered = ["computed_at", *tie_breakers, *rest]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    picked = df.groupBy(*key).agg(best)
    return picked.select(*key, *[F.col(f"_best.{c}").alias(c) for c in ordered]).select(*df.columns)


def latest_daily_metrics(df: DataFrame) -> DataFrame:
    return latest_by_key(df, ["metric_date", "metric_name", "dimension_key", "dimension_value"], ["value"])


def latest_top_movies(df: DataFrame) -> DataFrame:
    return latest_by_key(df, ["metric_date", "rank", "movie_id"], ["views"])


def latest_retention_cohorts(df: DataFrame) -> DataFrame:
    return latest_by_key(df, ["cohort_date", "day_number"], ["users_returned", "cohort_size", "retention_rate"])


def newest_run(df: DataFrame, date_col: str) -> DataFrame:
    """Rows of each date's newest run (greatest ``computed_at`` of that date); repeated rows count once."""
    newest = F.max("computed_at").over(Window.partitionBy(date_col))
    return df.withColumn("_newest", newest).where(F.col("computed_at") == F.col("_newest")).drop("_newest").distinct()


def upsert_winners(versions: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Result of applying every version as a keyed upsert, oldest first.

    A later upsert of a key overwrites the earlier one and nothing is deleted,
    so the final row of a key is its newest version; ``order`` breaks ties
    within one ``computed_at``. Keys are serving keys (a date and a small
    number), so each window partition holds the versions of one key only.
    """
    w = Window.partitionBy(*key).orderBy(F.desc("computed_at"), *order)
    return versions.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def serving_top_movies(versions: DataFrame) -> DataFrame:
    """Top-movie serving rows keyed by (date, rank): newest, then most views, then least movie."""
    return upsert_winners(versions, ["metric_date", "rank"], [F.desc("views"), F.asc("movie_id")])


def serving_metrics(versions: DataFrame) -> DataFrame:
    return upsert_winners(versions, ["metric_date", "metric_name", "dimension_key", "dimension_value"],
                          [F.desc("value")])


def serving_cohorts(versions: DataFrame) -> DataFrame:
    return upsert_winners(versions, ["cohort_date", "day_number"],
                          [F.desc("users_returned"), F.desc("cohort_size"), F.desc("retention_rate")])
