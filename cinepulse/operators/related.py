"""Which movies share the most viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.operators import store

#: A viewer's movies are paired in cells of about so many, so that one very active viewer is many small pieces of work.
CELL_MOVIES = 64


def viewers_of(settled: DataFrame) -> DataFrame:
    """Distinct ``user_id`` and ``movie_id`` of started views."""
    started = settled.where((F.col("event_type") == F.lit("VIEW_STARTED")) & (F.col("movie_id") != F.lit("")))
    return started.select("user_id", "movie_id").distinct()


def common_viewers(viewers: DataFrame) -> DataFrame:
    """For each pair of movies with common viewers, how many: ``movie_id, related_movie_id, viewers``, both ways round.

    Each viewer's movies are dealt into cells by a hash, more for those with more movies. Two cells of one viewer meet
    in one row, so a viewer of very many movies is spread over many tasks. Pairs are counted within tasks first; their
    number is bounded by the catalogue, not by the viewers.
    """
    sizes = viewers.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / CELL_MOVIES).cast("int").alias("cells"))
    dealt = viewers.join(sizes, "user_id").withColumn("cell", F.pmod(F.xxhash64("movie_id"), F.col("cells")).cast("int"))
    cells = store.materialise(dealt.groupBy("user_id", "cells", "cell").agg(F.collect_list("movie_id").alias("movies")))
    meets = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    other = cells.select("user_id", F.col("cell").alias("other"), F.col("movies").alias("others"))
    pairs = meets.join(other, ["user_id", "other"]).select(F.explode("movies").alias("movie_id"), "others") \
        .select("movie_id", F.explode("others").alias("related_movie_id")).where("movie_id < related_movie_id")
    counted = pairs.groupBy("movie_id", "related_movie_id").agg(F.count(F.lit(1)).cast("bigint").alias("viewers"))
    way = lambda a, b: F.struct(F.col(a).alias("movie_id"), F.col(b).alias("related_movie_id"))
    both = F.explode(F.array(way("movie_id", "related_movie_id"), way("related_movie_id", "movie_id"))).alias("pair")
    return counted.select(both, "viewers").select("pair.*", "viewers")


def related_movies(settled: DataFrame, limit: int = 10) -> DataFrame:
    """Each movie's ``limit`` related movies with the most common viewers; ties by movie id in binary order."""
    order = Window.partitionBy("movie_id").orderBy(F.desc("viewers"), "related_movie_id")
    ranked = common_viewers(viewers_of(settled)).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= limit).select("movie_id", "rank", "related_movie_id", "viewers")
