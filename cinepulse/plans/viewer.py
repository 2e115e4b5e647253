"""Viewer-metric jobs over the stored fact table.

Each job takes the session and the folder holding the tables, plus keyword
parameters with defaults from :mod:`cinepulse.config`, and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their names; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse import config
from cinepulse.operators import daily, events, metrics, related, retention, viewings
from cinepulse.sources.tables import raw_events

S, E = config.DEFAULT_START.isoformat(), config.DEFAULT_END.isoformat()
DEFAULT_AS_OF = config.DEFAULT_END


def settled_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.dedupe_events(raw_events(spark, tables_dir))


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settled fact table: one row per event key, the newest ingestion."""
    return settled_events(spark, tables_dir)


def daily_event_count(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                      end=config.DEFAULT_END) -> DataFrame:
    return daily.daily_event_count(raw_events(spark, tables_dir), start, end)


def dau(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
        end=config.DEFAULT_END) -> DataFrame:
    return daily.dau(raw_events(spark, tables_dir), start, end)


def approx_daily_active_users(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                              end=config.DEFAULT_END, rsd: float = 0.01) -> DataFrame:
    """Sketch-based DAU; ``rsd`` 0.01 keeps estimates well inside 5% of exact."""
    return daily.approx_dau(raw_events(spark, tables_dir), start, end, rsd)


def avg_finish_progress(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                        end=config.DEFAULT_END) -> DataFrame:
    raw = daily.in_range(raw_events(spark, tables_dir), start, end)
    return daily.avg_finish_progress(events.dedupe_events(raw), start, end)


def view_conversion(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                    end=config.DEFAULT_END) -> DataFrame:
    raw = daily.in_range(raw_events(spark, tables_dir), start, end)
    return daily.view_conversion(events.dedupe_events(raw), start, end)


def movie_views(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                end=config.DEFAULT_END) -> DataFrame:
    raw = daily.in_range(raw_events(spark, tables_dir), start, end)
    return daily.movie_views(events.dedupe_events(raw), start, end)


def top_movies(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
               end=config.DEFAULT_END, limit: int = 10) -> DataFrame:
    return daily.top_movies(movie_views(spark, tables_dir, start, end), limit)


def daily_metrics(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                  end=config.DEFAULT_END, computed_at=config.DEFAULT_COMPUTED_AT) -> DataFrame:
    settled = settled_events(spark, tables_dir)
    return metrics.daily_metrics(settled, start, end, computed_at)


def lookup_event(spark: SparkSession, tables_dir: str, event_ids: Iterable[str] | DataFrame) -> DataFrame:
    """Settled rows of the given event ids (a list, or a DataFrame with ``event_id``)."""
    settled = settled_events(spark, tables_dir)
    if isinstance(event_ids, DataFrame):
        return events.lookup_events_by_table(settled, event_ids)
    return events.lookup_events(settled, event_ids)


def first_view_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.first_view_cohorts(settled_events(spark, tables_dir))


def user_activity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user-days; read as stored since the event key holds user and date."""
    return retention.user_activity_days(raw_events(spark, tables_dir))


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_sizes(first_view_cohorts(spark, tables_dir))


def retention_curve(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                    end=config.DEFAULT_END, computed_at=config.DEFAULT_COMPUTED_AT) -> DataFrame:
    return retention.retention_curve(settled_events(spark, tables_dir), start, end, computed_at)


def retention_d1(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                 end=config.DEFAULT_END) -> DataFrame:
    curve = retention.retention_curve(settled_events(spark, tables_dir), start, end)
    return retention.retention_at(curve, 1, start, end)


def retention_d7(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                 end=config.DEFAULT_END) -> DataFrame:
    curve = retention.retention_curve(settled_events(spark, tables_dir), start, end)
    return retention.retention_at(curve, 7, start, end)


def retention_heatmap(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      lookback_days: int = 30) -> DataFrame:
    """Heatmap of cohorts from ``as_of - lookback_days`` on, with no upper bound."""
    settled = settled_events(spark, tables_dir)
    days = retention.user_days(settled)
    start = F.date_sub(F.lit(str(as_of)).cast("date"), lookback_days)
    curve = (
        retention.cohort_activity(days)
        .where(F.col("cohort_date") >= start)
        .groupBy("cohort_date", "day_number")
        .agg(F.count(F.lit(1)).alias("users_returned"))
    )
    sizes = curve.where(F.col("day_number") == 0).select("cohort_date", F.col("users_returned").alias("cohort_size"))
    curve = curve.join(sizes, "cohort_date").withColumn(
        "retention_rate", F.col("users_returned") / F.col("cohort_size"))
    return retention.retention_heatmap(curve, as_of, lookback_days)


def related_movies(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """For every movie, the other movies that most of its viewers also started."""
    return related.related_movies(settled_events(spark, tables_dir), limit)


def viewing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every viewing, rebuilt from its events."""
    return viewings.viewing_sessions(settled_events(spark, tables_dir))


def audience_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where viewers stop watching each movie."""
    return viewings.audience_dropoff(viewing_sessions(spark, tables_dir))


# ---------------------------------------------------------------------------
# The same results in SQL over tables registered under their names.

SETTLED_SQL = """
SELECT event_date, event_id, user_id, movie_id, event_type, "timestamp", device_type,
       session_id, progress_seconds, search_query, ingested_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY event_date, user_id, session_id, "timestamp", event_id
      ORDER BY ingested_at DESC, movie_id DESC, event_type DESC, device_type DESC,
               progress_seconds DESC, search_query DESC NULLS LAST) AS rn
  FROM movie_events_raw) t
WHERE rn = 1
"""

_SPINE = f"""(SELECT CAST(d AS DATE) AS metric_date
  FROM unnest(generate_series(DATE '{S}', DATE '{E}', INTERVAL 1 DAY)) AS g(d))"""

DEDUPE_EVENTS_SQL = SETTLED_SQL

DAILY_EVENT_COUNT_SQL = f"""
SELECT s.metric_date AS event_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS "rows"
FROM {_SPINE} s LEFT JOIN (SELECT event_date, count(*) AS n FROM movie_events_raw GROUP BY 1) c
  ON c.event_date = s.metric_date
"""

DAU_SQL = f"""
SELECT s.metric_date, CAST(COALESCE(c.n, 0) AS DOUBLE) AS value
FROM {_SPINE} s LEFT JOIN (
  SELECT event_date, count(DISTINCT user_id) AS n FROM movie_events_raw GROUP BY 1) c
  ON c.event_date = s.metric_date
"""

AVG_FINISH_PROGRESS_SQL = f"""
WITH settled AS ({SETTLED_SQL})
SELECT s.metric_date, CAST(COALESCE(c.v, 0.0) AS DOUBLE) AS value
FROM {_SPINE} s LEFT JOIN (
  SELECT event_date, avg(progress_seconds) AS v FROM settled
  WHERE event_type = 'VIEW_FINISHED' GROUP BY 1) c ON c.event_date = s.metric_date
"""

VIEW_CONVERSION_SQL = f"""
WITH settled AS ({SETTLED_SQL}),
c AS (SELECT event_date,
             count(*) FILTER (WHERE event_type = 'VIEW_STARTED') AS starts,
             count(*) FILTER (WHERE event_type = 'VIEW_FINISHED') AS finishes
      FROM settled GROUP BY 1)
SELECT s.metric_date,
       CAST(CASE WHEN COALESCE(c.starts, 0) = 0 THEN 0.0 ELSE c.finishes / c.starts END AS DOUBLE) AS value
FROM {_SPINE} s LEFT JOIN c ON c.event_date = s.metric_date
"""

MOVIE_VIEWS_SQL = f"""
WITH settled AS ({SETTLED_SQL})
SELECT event_date AS metric_date, movie_id,
       CAST(count(*) FILTER (WHERE event_type = 'VIEW_STARTED') AS BIGINT) AS views
FROM settled
WHERE movie_id <> '' AND event_date BETWEEN DATE '{S}' AND DATE '{E}'
GROUP BY 1, 2
"""

TOP_MOVIES_SQL = f"""
WITH mv AS ({MOVIE_VIEWS_SQL})
SELECT metric_date, CAST(rk AS INTEGER) AS rank, movie_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY metric_date ORDER BY views DESC, movie_id ASC) AS rk
  FROM mv) t
WHERE rk <= 10
"""

VIEWING_SESSIONS_SQL = f"""
SELECT user_id, session_id, movie_id, min("timestamp") FILTER (event_type = 'VIEW_STARTED') AS started_at, max("timestamp") AS last_event_at,
       count(*) FILTER (event_type = 'VIEW_STARTED') AS starts, count(*) FILTER (event_type = 'VIEW_PAUSED') AS pauses,
       count(*) FILTER (event_type = 'VIEW_FINISHED') AS finishes, max(progress_seconds) AS progress_seconds,
       bool_or(event_type = 'VIEW_FINISHED') AS finished, bool_or(event_type = 'LIKED') AS liked
FROM ({SETTLED_SQL}) s WHERE movie_id <> '' GROUP BY 1, 2, 3 HAVING count(*) FILTER (event_type = 'VIEW_STARTED') > 0
"""

AUDIENCE_DROPOFF_SQL = f"""
WITH v AS ({VIEWING_SESSIONS_SQL}), m AS (SELECT DISTINCT movie_id, progress_seconds // 60 AS minute FROM v)
SELECT m.movie_id, CAST(m.minute AS INTEGER) AS minute, count(*) FILTER (v.progress_seconds // 60 = m.minute) AS stopped,
       count(*) FILTER (v.progress_seconds // 60 = m.minute AND v.finished) AS finished,
       count(*) FILTER (v.progress_seconds // 60 >= m.minute) AS reached,
       count(*) FILTER (v.progress_seconds // 60 >= m.minute) / count(*) AS share
FROM m JOIN v ON v.movie_id = m.movie_id GROUP BY 1, 2
"""

RELATED_MOVIES_SQL = f"""
WITH settled AS ({SETTLED_SQL}),
v AS (SELECT DISTINCT user_id, movie_id FROM settled WHERE event_type = 'VIEW_STARTED' AND movie_id <> ''),
c AS (SELECT a.movie_id, b.movie_id AS related_movie_id, count(*) AS viewers
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY viewers DESC, related_movie_id) AS rank FROM c)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, related_movie_id, CAST(viewers AS BIGINT) AS viewers FROM r WHERE rank <= 10
"""

FIRST_VIEW_COHORTS_SQL = f"""
WITH settled AS ({SETTLED_SQL})
SELECT user_id, min(event_date) AS cohort_date FROM settled
WHERE event_type = 'VIEW_STARTED' GROUP BY 1
"""

USER_ACTIVITY_DAYS_SQL = """
SELECT DISTINCT user_id, event_date AS active_date FROM movie_events_raw
"""

COHORT_SIZES_SQL = f"""
WITH c AS ({FIRST_VIEW_COHORTS_SQL})
SELECT cohort_date, CAST(count(*) AS BIGINT) AS cohort_size FROM c GROUP BY 1
"""

_CURVE_CTE = f"""
settled AS ({SETTLED_SQL}),
cohorts AS (SELECT user_id, min(event_date) AS cohort_date FROM settled
            WHERE event_type = 'VIEW_STARTED' GROUP BY 1),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY 1),
activity AS (SELECT DISTINCT user_id, event_date AS active_date FROM settled),
returns AS (
  SELECT c.cohort_date, CAST(date_diff('day', c.cohort_date, a.active_date) AS INTEGER) AS day_number,
         count(*) AS users_returned
  FROM cohorts c JOIN activity a ON a.user_id = c.user_id
  WHERE date_diff('day', c.cohort_date, a.active_date) BETWEEN 0 AND 7
  GROUP BY 1, 2),
curve AS (
  SELECT r.cohort_date, r.day_number, CAST(r.users_returned AS BIGINT) AS users_returned,
         CAST(s.cohort_size AS BIGINT) AS cohort_size,
         CAST(r.users_returned AS DOUBLE) / s.cohort_size AS retention_rate
  FROM returns r JOIN sizes s USING (cohort_date))
"""

RETENTION_CURVE_SQL = f"""
WITH {_CURVE_CTE}
SELECT cohort_date, day_number, users_returned, cohort_size, retention_rate,
       TIMESTAMP '{config.DEFAULT_COMPUTED_AT.isoformat(sep=' ')}' AS computed_at
FROM curve WHERE cohort_date BETWEEN DATE '{S}' AND DATE '{E}'
"""


def _retention_day_sql(n: int) -> str:
    return f"""
WITH {_CURVE_CTE}
SELECT s.metric_date, CAST(COALESCE(c.retention_rate, 0.0) AS DOUBLE) AS value
FROM {_SPINE} s LEFT JOIN curve c ON c.cohort_date = s.metric_date AND c.day_number = {n}
"""


RETENTION_D1_SQL = _retention_day_sql(1)
RETENTION_D7_SQL = _retention_day_sql(7)

RETENTION_HEATMAP_SQL = f"""
WITH {_CURVE_CTE}
SELECT cohort_date,
""" + ",\n".join(
    f"  CAST(COALESCE(max(CASE WHEN day_number = {n} THEN round_even(retention_rate * 100, 1) END), 0.0) AS DOUBLE) AS day_{n}"
    for n in range(8)
) + f"""
FROM curve WHERE cohort_date >= DATE '{DEFAULT_AS_OF.isoformat()}' - INTERVAL 30 DAY
GROUP BY cohort_date
"""

DAILY_METRICS_SQL = f"""
WITH {_CURVE_CTE},
summary AS (
  SELECT event_date, count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE event_type = 'VIEW_STARTED') AS starts,
         count(*) FILTER (WHERE event_type = 'VIEW_FINISHED') AS finishes,
         avg(progress_seconds) FILTER (WHERE event_type = 'VIEW_FINISHED') AS avg_progress
  FROM settled GROUP BY 1),
wide AS (
  SELECT s.metric_date,
         CAST(COALESCE(m.dau, 0) AS DOUBLE) AS "DAU",
         CAST(COALESCE(m.avg_progress, 0.0) AS DOUBLE) AS "AVG_FINISH_PROGRESS",
         CAST(CASE WHEN COALESCE(m.starts, 0) = 0 THEN 0.0 ELSE m.finishes / m.starts END AS DOUBLE) AS "VIEW_CONVERSION",
         CAST(COALESCE(d1.retention_rate, 0.0) AS DOUBLE) AS "RETENTION_D1",
         CAST(COALESCE(d7.retention_rate, 0.0) AS DOUBLE) AS "RETENTION_D7"
  FROM {_SPINE} s
  LEFT JOIN summary m ON m.event_date = s.metric_date
  LEFT JOIN curve d1 ON d1.cohort_date = s.metric_date AND d1.day_number = 1
  LEFT JOIN curve d7 ON d7.cohort_date = s.metric_date AND d7.day_number = 7)
SELECT metric_date, metric_name, 'scope' AS dimension_key, 'all' AS dimension_value, value,
       TIMESTAMP '{config.DEFAULT_COMPUTED_AT.isoformat(sep=' ')}' AS computed_at
FROM wide UNPIVOT (value FOR metric_name IN ("DAU", "AVG_FINISH_PROGRESS", "VIEW_CONVERSION",
                                              "RETENTION_D1", "RETENTION_D7"))
"""
