"""Viewings: all events of one user, session and movie, if the movie was started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VIEWING = ["user_id", "session_id", "movie_id"]


def viewing_sessions(settled: DataFrame) -> DataFrame:
    """One row per viewing: when it began and last changed, its starts, pauses and finishes, its furthest progress, and
    whether it was finished or liked. Events without a movie belong to none."""
    of = lambda kind: F.col("event_type") == F.lit(kind)
    return settled.where(F.col("movie_id") != F.lit("")).groupBy(*VIEWING).agg(
        F.min(F.when(of("VIEW_STARTED"), F.col("timestamp"))).alias("started_at"), F.max("timestamp").alias("last_event_at"),
        F.count_if(of("VIEW_STARTED")).alias("starts"), F.count_if(of("VIEW_PAUSED")).alias("pauses"), F.count_if(of("VIEW_FINISHED")).alias("finishes"),
        F.max("progress_seconds").alias("progress_seconds"), F.bool_or(of("VIEW_FINISHED")).alias("finished"), F.bool_or(of("LIKED")).alias("liked"),
    ).where("starts > 0")


def audience_dropoff(viewings: DataFrame) -> DataFrame:
    """For each movie and minute in which viewings stop: how many do, how many of them are finished, and how many got at
    least that far. A movie has as many rows as minutes at most, so its window is small however many viewers it has."""
    minutes = viewings.groupBy("movie_id", F.floor(F.col("progress_seconds") / 60).cast("int").alias("minute")).agg(
        F.count(F.lit(1)).alias("stopped"), F.count_if(F.col("finished")).alias("finished"))
    movie = Window.partitionBy("movie_id")
    later = movie.orderBy("minute").rowsBetween(0, Window.unboundedFollowing)
    reached = minutes.withColumn("reached", F.sum("stopped").over(later))
    return reached.withColumn("share", F.col("reached") / F.sum("stopped").over(movie))
