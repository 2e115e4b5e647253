"""A stored table of every user's first start, so that one day's cohorts don't need all history.

The table has a row per user and is partitioned by ``cohort_date``. Events change it through the user-days that they
belong to: only on those days can a start appear or go. A user whose first start went is looked up in all history;
for everyone else, the earlier of the stored date and the new one holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from cinepulse import schemas
from cinepulse.operators import events, retention, store

FIRST_STARTS = StructType([StructField("user_id", StringType()), StructField("cohort_date", DateType())])

#: The events of up to so many users are picked out before they are settled; for more, everyone's are.
FEW_USERS = 100_000

#: Events settled in one task, however many there are in all.
EVENTS_PER_TASK = 200_000


def read_first_starts(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id`` and ``cohort_date`` of everyone who ever started a movie."""
    return store.read_or_empty(spark, folder, FIRST_STARTS)


def find_first_starts(raw: DataFrame) -> DataFrame:
    """Each user's first start among the events, which are dealt to as many tasks as their number needs."""
    dealt = raw.repartition(raw.count() // EVENTS_PER_TASK + 1, *schemas.EVENT_KEY)
    return retention.first_view_cohorts(events.dedupe_events(dealt))


def build_first_starts(raw: DataFrame, folder: str) -> None:
    """Write the table anew from all events."""
    store.append(find_first_starts(raw), folder, "cohort_date", ["user_id"])


def user_days(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", "event_date").distinct()


def find_moves(raw: DataFrame, changed: DataFrame, folder: str) -> DataFrame:
    """Users whose first start is no longer the stored one, as ``user_id, old_cohort_date, cohort_date``.

    ``raw`` has all events, of which rows were added to or removed from the ``changed`` user-days. Either date is null
    if there is none. A user left with two dates by a failure is looked up again.
    """
    spark = raw.sparkSession
    changed = store.materialise(user_days(changed))
    days = [r[0] for r in changed.select("event_date").distinct().collect()]
    if not days:
        return spark.createDataFrame([], StructType([FIRST_STARTS["user_id"], StructField("old_cohort_date", DateType()), FIRST_STARTS["cohort_date"], StructField("twice", BooleanType())]))
    here = raw.where(F.col("event_date").isin(days)).join(changed, ["user_id", "event_date"], "left_semi")
    starts = retention.first_view_cohorts(events.dedupe_events(here)).withColumnRenamed("cohort_date", "new_start")
    users = changed.select("user_id").distinct()
    stored = read_first_starts(spark, folder).join(users, "user_id", "left_semi")
    went = stored.join(changed.withColumnRenamed("event_date", "cohort_date"), ["user_id", "cohort_date"], "left_semi")
    before = stored.groupBy("user_id").agg(F.min("cohort_date").alias("old_cohort_date"), F.count(F.lit(1)).alias("dates"))
    known = (
        users.join(before, "user_id", "left").join(starts, "user_id", "left")
        .join(went.select("user_id", F.lit(True).alias("went")).distinct(), "user_id", "left")
        .withColumn("lost", F.coalesce((F.col("went") & (F.col("new_start").isNull() | (F.col("new_start") > F.col("old_cohort_date")))) | (F.col("dates") > 1), F.lit(False)))
    )
    known = store.materialise(known)
    lost = known.where("lost").select("user_id")
    losers = lost.limit(FEW_USERS + 1).count()
    if not losers:
        found = known.withColumn("cohort_date", F.least("old_cohort_date", "new_start"))
    else:
        # Events are never dealt by user: one user can have a large share of them.
        theirs = raw.join(F.broadcast(lost), "user_id", "left_semi") if losers <= FEW_USERS else raw
        found = known.join(find_first_starts(theirs), "user_id", "left").withColumn(
            "cohort_date", F.when(F.col("lost"), F.col("cohort_date")).otherwise(F.least("old_cohort_date", "new_start")))
    twice = F.coalesce(F.col("dates") > 1, F.lit(False))
    moved = found.withColumn("twice", twice).where(F.col("twice") | ~F.col("cohort_date").eqNullSafe(F.col("old_cohort_date")))
    return store.materialise(moved.select("user_id", "old_cohort_date", "cohort_date", "twice"))


def apply_moves(moves: DataFrame, folder: str) -> None:
    """Store what :func:`find_moves` found: first write users to their new dates, then take them from the old ones."""
    spark = moves.sparkSession
    held = store.materialise(read_first_starts(spark, folder).join(moves.select("user_id"), "user_id", "left_semi"))
    arrived = moves.where("cohort_date is not null").select(*FIRST_STARTS.fieldNames())
    dates = lambda rows: [r[0] for r in rows.select("cohort_date").distinct().collect()]
    stored = lambda days: read_first_starts(spark, folder).where(F.col("cohort_date").isin(days))
    if gained := dates(arrived):
        store.replace_dates(spark, stored(gained).unionByName(arrived).distinct(), folder, "cohort_date", gained, ["user_id"])
    if left := dates(held):
        gone = held.join(arrived, ["user_id", "cohort_date"], "left_anti")
        store.replace_dates(spark, stored(left).join(gone, ["user_id", "cohort_date"], "left_anti"), folder, "cohort_date", left, ["user_id"])
