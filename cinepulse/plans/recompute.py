"""Recomputing stored daily aggregates: full ranges, late data, and purges.

A recompute settles the events once, derives the three aggregate tables from
that one settled frame, stages every result with a reliable checkpoint, and
only then replaces the requested dates of the stored tables. A failure before
the swap leaves the old rows in place; a rerun with the same inputs stores the
same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse import config, schemas
from cinepulse.functions.dates import as_date, date_lit, timestamp_lit
from cinepulse.operators import daily, events, first_starts, metrics, retention, store
from cinepulse.plans import published
from cinepulse.session import run_folder
from cinepulse.sources.tables import raw_events

TABLES = ("agg_daily_metrics", "agg_top_movies_daily", "agg_retention_cohort_daily")
SORT = {
    "agg_daily_metrics": ["metric_date", "metric_name"],
    "agg_top_movies_daily": ["metric_date", "rank"],
    "agg_retention_cohort_daily": ["cohort_date", "day_number"],
}


def compute_aggregates(raw: DataFrame, dates: list[dt.date], computed_at, cohorts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Metrics, ranking and cohort curve of the listed dates under one ``computed_at``.

    Events matter up to seven days after a date (cohort returns). With ``cohorts``, every user's first start, only the
    dates and those days are read; without, all earlier history is, to find the first starts.
    """
    start, end = min(dates), max(dates)
    if cohorts is None:
        bounded = raw.where(F.col("event_date") <= F.date_add(date_lit(end), retention.MAX_DAY))
    else:
        bounded = raw.where(F.col("event_date").isin(sorted({d + dt.timedelta(days=k) for d in dates for k in range(retention.MAX_DAY + 1)})))
    settled = store.materialise(events.dedupe_events(bounded))
    same_day = settled.where(F.col("event_date").isin(dates))
    summary = daily.daily_summary(same_day, start, end)
    days = retention.user_days(settled)
    activity = retention.cohort_activity(days) if cohorts is None else retention.activity_of(days, cohorts.where(F.col("cohort_date").isin(dates)))
    curve = retention.curve_of(activity, start, end)
    stamp = timestamp_lit(computed_at)
    return {
        "agg_daily_metrics": metrics.daily_metrics_from(summary, curve, start, end, computed_at),
        "agg_top_movies_daily": daily.top_movies(daily.movie_views(same_day, start, end))
        .withColumn("computed_at", stamp),
        "agg_retention_cohort_daily": curve.withColumn("computed_at", stamp),
    }


def store_aggregates(spark: SparkSession, results: dict[str, DataFrame], store_dir: str, dates) -> dict[str, DataFrame]:
    """Stage all three results, then replace the listed dates of each stored table."""
    staged = {name: store.materialise(df.select(*schemas.TABLES[name].fieldNames()))
              for name, df in results.items()}
    for name, df in staged.items():
        store.replace_dates(spark, df, f"{store_dir}/{name}", schemas.AGGREGATE_DATE_COLUMN[name],
                            dates, SORT[name])
    return staged


def publish(spark: SparkSession, staged: dict[str, DataFrame], serving_dir: str) -> None:
    """Upsert a run's rows into the serving tables by serving key."""
    state = {
        "metrics_daily": staged["agg_daily_metrics"].withColumnRenamed("value", "value_numeric"),
        "top_movies_daily": staged["agg_top_movies_daily"],
        "retention_cohort_daily": staged["agg_retention_cohort_daily"],
    }
    published.write_serving(spark, state, serving_dir)


def date_list(start, end) -> list[dt.date]:
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def recompute_dates(spark: SparkSession, raw: DataFrame, dates, computed_at, store_dir: str,
                    serving_dir: str | None = None, first_starts_dir: str | None = None) -> DataFrame:
    """Recompute and store the listed dates; return one summary row per date.

    ``first_starts_dir`` names a table kept by :func:`refresh_first_starts`. It must be up to date with ``raw``.
    """
    listed = sorted({as_date(d) for d in dates})
    if not listed:
        return spark.createDataFrame([], "metric_date date, processed_rows bigint, metrics_rows bigint, "
                                         "top_movies_rows bigint, cohort_rows bigint")
    start, end = listed[0], listed[-1]
    cohorts = first_starts.read_first_starts(spark, first_starts_dir) if first_starts_dir else None
    results = compute_aggregates(raw, listed, computed_at, cohorts)
    keep = [d.isoformat() for d in listed]
    results = {name: df.where(F.col(schemas.AGGREGATE_DATE_COLUMN[name]).isin(keep))
               for name, df in results.items()}
    staged = store_aggregates(spark, results, store_dir, listed)
    if serving_dir:
        publish(spark, staged, serving_dir)
    counts = daily.daily_event_count(raw, start, end).withColumnRenamed("event_date", "metric_date")

    def per_date(df, date_col, alias):
        return df.groupBy(F.col(date_col).alias("metric_date")).agg(F.count(F.lit(1)).alias(alias))

    summary = (
        counts.where(F.col("metric_date").isin(keep))
        .join(per_date(staged["agg_daily_metrics"], "metric_date", "metrics_rows"), "metric_date", "left")
        .join(per_date(staged["agg_top_movies_daily"], "metric_date", "top_movies_rows"), "metric_date", "left")
        .join(per_date(staged["agg_retention_cohort_daily"], "cohort_date", "cohort_rows"), "metric_date", "left")
    )
    return summary.select(
        "metric_date",
        F.col("rows").cast("bigint").alias("processed_rows"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("metrics_rows", "top_movies_rows", "cohort_rows")],
    )


def recompute_daily_aggregates(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                               end=config.DEFAULT_END, computed_at=config.DEFAULT_COMPUTED_AT,
                               store_dir: str | None = None, serving_dir: str | None = None,
                               first_starts_dir: str | None = None) -> DataFrame:
    """Recompute a date range into ``store_dir`` and publish it to ``serving_dir``.

    With ``first_starts_dir`` (see :func:`recompute_dates`), one day takes the events of eight days only.
    """
    store_dir = store_dir or run_folder(spark, "aggregates")
    serving_dir = serving_dir or f"{store_dir}/_serving"
    return recompute_dates(spark, raw_events(spark, tables_dir), date_list(start, end), computed_at,
                           store_dir, serving_dir, first_starts_dir)


def read_stored(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    return {name: store.read_or_empty(spark, f"{store_dir}/{name}", schemas.TABLES[name]) for name in TABLES}


# ---------------------------------------------------------------------------
# Late data

def affected_by(new_rows: DataFrame, cohorts: DataFrame, moves: DataFrame, known: DataFrame) -> DataFrame:
    """Dates whose aggregates ``new_rows`` change, with the first reason that applies.

    * ``event_date``: the event dates of the new rows;
    * ``cohort``: cohort dates up to seven days before a new row's date that contain that row's user, from
      ``cohorts`` (``user_id, cohort_date``);
    * ``cohort_move``: the dates in ``moves`` (``old_cohort_date, cohort_date``) of users whose first start moved.

    Dates that ``known`` (``metric_date``) lacks are dropped. Everything is joins and group-bys keyed by user or date.
    """
    new_days = first_starts.user_days(new_rows)
    by_event = new_days.select(F.col("event_date").alias("metric_date"), F.lit(1).alias("prio"))
    by_cohort = (
        new_days.join(cohorts, "user_id")
        .where(F.col("cohort_date").between(F.date_sub("event_date", retention.MAX_DAY), F.col("event_date")))
        .select(F.col("cohort_date").alias("metric_date"), F.lit(2).alias("prio"))
    )
    by_move = moves.select(F.explode(F.array("cohort_date", "old_cohort_date")).alias("metric_date")) \
        .where(F.col("metric_date").isNotNull()).select("metric_date", F.lit(3).alias("prio"))
    reasons = F.array(F.lit("event_date"), F.lit("cohort"), F.lit("cohort_move"))
    return (
        by_event.unionByName(by_cohort).unionByName(by_move)
        .groupBy("metric_date").agg(F.min("prio").alias("prio"))
        .join(known, "metric_date", "left_semi")
        .select("metric_date", F.element_at(reasons, F.col("prio")).alias("reason"))
    )


def known_dates(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("event_date").alias("metric_date")).distinct()


def affected_between(new_rows: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Dates whose aggregates change when ``new_rows`` turn ``before`` into ``after`` (see :func:`affected_by`)."""
    now = retention.first_view_cohorts(events.dedupe_events(after))
    old = retention.first_view_cohorts(events.dedupe_events(before)).withColumnRenamed("cohort_date", "old_cohort_date")
    moved = now.join(old, "user_id", "full").where(~F.col("cohort_date").eqNullSafe(F.col("old_cohort_date")))
    return affected_by(new_rows, now, moved, known_dates(after))


def affected_dates(raw: DataFrame, since) -> DataFrame:
    """Dates that rows ingested at or after ``since`` can change (see :func:`affected_between`)."""
    cutoff = timestamp_lit(since)
    return affected_between(raw.where(F.col("ingested_at") >= cutoff),
                            raw.where(F.col("ingested_at") < cutoff), raw)


def late_event_backfill(spark: SparkSession, tables_dir: str, since, computed_at=config.DEFAULT_COMPUTED_AT,
                        store_dir: str | None = None, serving_dir: str | None = None) -> DataFrame:
    """Find the dates late rows affect; recompute and publish exactly those dates.

    The affected dates are few (bounded by the calendar), so they are
    collected to drive the date replacement.
    """
    raw = raw_events(spark, tables_dir)
    affected = store.materialise(affected_dates(raw, since))
    dates = [r[0] for r in affected.select("metric_date").collect()]
    store_dir = store_dir or run_folder(spark, "backfill")
    recompute_dates(spark, raw, dates, computed_at, store_dir, serving_dir or f"{store_dir}/_serving")
    return affected


def refresh_first_starts(spark: SparkSession, tables_dir: str, since, user_id: str | None = None, date=None,
                         first_starts_dir: str | None = None) -> DataFrame:
    """Keep the stored first starts current: take in rows ingested from ``since`` on, and a purge of one user's day.

    A table that isn't there yet is first built from the rows before ``since``. Returns the users whose cohort moved,
    as ``user_id, old_cohort_date, cohort_date``. A repeated run changes nothing and returns no one.
    """
    folder = first_starts_dir or run_folder(spark, "first-starts")
    raw = raw_events(spark, tables_dir)
    if not store.table_exists(spark, folder):
        first_starts.build_first_starts(raw.where(F.col("ingested_at") < timestamp_lit(since)), folder)
    changed = first_starts.user_days(raw.where(F.col("ingested_at") >= timestamp_lit(since)))
    if user_id is not None:
        purged = (F.col("user_id") == F.lit(user_id)) & (F.col("event_date") == date_lit(date))
        changed = changed.unionByName(first_starts.user_days(raw.where(purged)))
        raw = raw.where(~purged)
    moves = first_starts.find_moves(raw, changed, folder)
    first_starts.apply_moves(moves, folder)
    return moves.where(~F.col("cohort_date").eqNullSafe(F.col("old_cohort_date"))).drop("twice")


# ---------------------------------------------------------------------------
# Purge

def purge_user_events(spark: SparkSession, tables_dir: str, user_id: str, date,
                      computed_at=config.DEFAULT_COMPUTED_AT, fact_dir: str | None = None,
                      store_dir: str | None = None, serving_dir: str | None = None) -> DataFrame:
    """Delete one user's events on one date; recompute and publish what that changes.

    The fact table is kept partitioned by ``event_date`` under ``fact_dir``
    (loaded from ``tables_dir`` on first use); only the purged date's
    partition is rewritten. Recomputed: that date, cohorts up to seven days
    earlier (their returns may drop) and the user's old and new cohort dates.
    Returns the fact table after the purge.
    """
    day = as_date(date)
    base = run_folder(spark, "purge")
    fact_dir = fact_dir or f"{base}/movie_events_raw"
    store_dir = store_dir or f"{base}/aggregates"
    if not store.table_exists(spark, fact_dir):
        store.append(raw_events(spark, tables_dir), fact_dir, "event_date", schemas.EVENT_KEY)
    fact = store.read_or_empty(spark, fact_dir, schemas.RAW_EVENT)
    before = fact.where((F.col("user_id") == F.lit(user_id)) & (F.col("event_type") == F.lit("VIEW_STARTED")))
    old_cohort = before.agg(F.min("event_date")).first()[0]
    remaining = fact.where(F.col("event_date") == date_lit(day)).where(F.col("user_id") != F.lit(user_id))
    store.replace_dates(spark, remaining, fact_dir, "event_date", [day], schemas.EVENT_KEY)
    fact = store.read_or_empty(spark, fact_dir, schemas.RAW_EVENT)
    after = fact.where((F.col("user_id") == F.lit(user_id)) & (F.col("event_type") == F.lit("VIEW_STARTED")))
    new_cohort = after.agg(F.min("event_date")).first()[0]
    dates = {day - dt.timedelta(days=i) for i in range(retention.MAX_DAY + 1)}
    dates |= {d for d in (old_cohort, new_cohort) if d is not None}
    recompute_dates(spark, fact, sorted(dates), computed_at, store_dir, serving_dir or f"{store_dir}/_serving")
    return fact


# ---------------------------------------------------------------------------
# Dashboard

def movie_analytics_dashboard(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_END,
                              start=config.DEFAULT_START, computed_at=config.DEFAULT_COMPUTED_AT) -> DataFrame:
    """The viewing dashboard's four panels in one job, as ``(panel, date, label, value)``.

    Panels: ``dau`` and ``conversion_percent`` per date, ``top_movies`` of
    ``as_of`` (label ``<rank>:<movie>``, value views) and ``retention_heatmap``
    (label ``day_<n>``, value percent) of cohorts from ``as_of - 30`` on. The
    events are settled once and shared by all panels.
    """
    raw = raw_events(spark, tables_dir)
    settled = store.materialise(events.dedupe_events(raw))
    summary = daily.summary_values(daily.daily_summary(settled, start, as_of))
    dau = summary.select(F.lit("dau").alias("panel"), F.col("metric_date").alias("date"),
                         F.lit("DAU").alias("label"), F.col("dau").alias("value"))
    conv = summary.select(F.lit("conversion_percent").alias("panel"), F.col("metric_date").alias("date"),
                          F.lit("VIEW_CONVERSION").alias("label"), (F.col("view_conversion") * 100.0).alias("value"))
    top = daily.top_movies(daily.movie_views(settled, as_of, as_of)).select(
        F.lit("top_movies").alias("panel"), F.col("metric_date").alias("date"),
        F.format_string("%d:%s", F.col("rank"), F.col("movie_id")).alias("label"),
        F.col("views").cast("double").alias("value"))
    lookback = F.date_sub(date_lit(as_of), 30)
    days = retention.user_days(settled)
    curve = retention.cohort_activity(days).where(F.col("cohort_date") >= lookback) \
        .groupBy("cohort_date", "day_number").agg(F.count(F.lit(1)).alias("users_returned"))
    sizes = curve.where(F.col("day_number") == 0).select("cohort_date", F.col("users_returned").alias("cohort_size"))
    curve = curve.join(sizes, "cohort_date").withColumn("retention_rate", F.col("users_returned") / F.col("cohort_size"))
    heat = retention.retention_heatmap(curve, as_of).unpivot(
        "cohort_date", [f"day_{n}" for n in range(8)], "label", "value").select(
        F.lit("retention_heatmap").alias("panel"), F.col("cohort_date").alias("date"), "label", "value")
    return dau.unionByName(conv).unionByName(top).unionByName(heat)

