"""Declared schemas of every table the jobs read or write.

Schemas are fixed and passed to every reader; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, DateType, DoubleType, IntegerType,
    LongType, MapType, StringType, StructField, StructType, TimestampType,
)

# Event types and device types in the order of the event record's enums.
EVENT_TYPES = ["VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED", "LIKED", "SEARCHED"]
DEVICE_TYPES = ["MOBILE", "DESKTOP", "TV", "TABLET"]
VIEW_TYPES = ["VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED"]

# The nine fields of an event, in record order.
EVENT_FIELDS = [
    "event_id", "user_id", "movie_id", "event_type", "timestamp",
    "device_type", "session_id", "progress_seconds", "search_query",
]

# Key that identifies one stored event; a redelivered copy shares it.
EVENT_KEY = ["event_date", "user_id", "session_id", "timestamp", "event_id"]

METRIC_NAMES = ["DAU", "AVG_FINISH_PROGRESS", "VIEW_CONVERSION", "RETENTION_D1", "RETENTION_D7"]

EVENT = StructType([
    StructField("event_id", StringType()),
    StructField("user_id", StringType()),
    StructField("movie_id", StringType()),
    StructField("event_type", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("device_type", StringType()),
    StructField("session_id", StringType()),
    StructField("progress_seconds", IntegerType()),
    StructField("search_query", StringType()),
])

RAW_EVENT = StructType(
    [StructField("event_date", DateType())]
    + list(EVENT.fields)
    + [StructField("ingested_at", TimestampType())]
)
RAW_EVENT_COLUMNS = [f.name for f in RAW_EVENT.fields]

# A fact row as ingest stores it, with the post or topic record it came from.
STORED_EVENT = StructType([*RAW_EVENT.fields, StructField("source_id", StringType())])

EVENT_MESSAGE = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("topic", StringType()),
    StructField("msg_timestamp", TimestampType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

EVENT_POST = StructType([
    StructField("post_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])

REQUEST_LOG = StructType([
    StructField("request_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("job", StringType()),
    StructField("instance", StringType()),
    StructField("method", StringType()),
    StructField("endpoint", StringType()),
    StructField("status", IntegerType()),
    StructField("exception_type", StringType()),
    StructField("duration_seconds", DoubleType()),
])

METRIC_SAMPLE = StructType([
    StructField("metric", StringType()),
    StructField("labels", MapType(StringType(), StringType())),
    StructField("ts", TimestampType()),
    StructField("value", DoubleType()),
])

DAILY_METRICS = StructType([
    StructField("metric_date", DateType()),
    StructField("metric_name", StringType()),
    StructField("dimension_key", StringType()),
    StructField("dimension_value", StringType()),
    StructField("value", DoubleType()),
    StructField("computed_at", TimestampType()),
])

TOP_MOVIES = StructType([
    StructField("metric_date", DateType()),
    StructField("rank", IntegerType()),
    StructField("movie_id", StringType()),
    StructField("views", LongType()),
    StructField("computed_at", TimestampType()),
])

RETENTION_COHORT = StructType([
    StructField("cohort_date", DateType()),
    StructField("day_number", IntegerType()),
    StructField("users_returned", LongType()),
    StructField("cohort_size", LongType()),
    StructField("retention_rate", DoubleType()),
    StructField("computed_at", TimestampType()),
])

QUARANTINE = StructType([
    StructField("source", StringType()),
    StructField("record_id", StringType()),
    StructField("payload", StringType()),
    StructField("reason", StringType()),
    StructField("received_at", TimestampType()),
])

# Schemas of the stored tables by name.
TABLES = {
    "movie_events_raw": RAW_EVENT,
    "event_messages": EVENT_MESSAGE,
    "event_posts": EVENT_POST,
    "request_log": REQUEST_LOG,
    "metric_samples": METRIC_SAMPLE,
    "agg_daily_metrics": DAILY_METRICS,
    "agg_top_movies_daily": TOP_MOVIES,
    "agg_retention_cohort_daily": RETENTION_COHORT,
}

# Analytic (version) keys of the three aggregate tables and their date column.
AGGREGATE_KEYS = {
    "agg_daily_metrics": ["metric_date", "metric_name", "dimension_key", "dimension_value"],
    "agg_top_movies_daily": ["metric_date", "rank", "movie_id"],
    "agg_retention_cohort_daily": ["cohort_date", "day_number"],
}
AGGREGATE_DATE_COLUMN = {
    "agg_daily_metrics": "metric_date",
    "agg_top_movies_daily": "metric_date",
    "agg_retention_cohort_daily": "cohort_date",
}

# Serving keys: the top-movie serving table is keyed by rank only.
SERVING_KEYS = {
    "metrics_daily": ["metric_date", "metric_name", "dimension_key", "dimension_value"],
    "top_movies_daily": ["metric_date", "rank"],
    "retention_cohort_daily": ["cohort_date", "day_number"],
}

DOCUMENT_METRIC = StructType([
    StructField("metric_date", StringType()),
    StructField("metric_name", StringType()),
    StructField("dimension_key", StringType()),
    StructField("dimension_value", StringType()),
    StructField("value_numeric", DoubleType()),
    StructField("computed_at", StringType()),
])
DOCUMENT_TOP_MOVIE = StructType([
    StructField("metric_date", StringType()),
    StructField("rank", IntegerType()),
    StructField("movie_id", StringType()),
    StructField("views", LongType()),
    StructField("computed_at", StringType()),
])
DOCUMENT_COHORT = StructType([
    StructField("cohort_date", StringType()),
    StructField("day_number", IntegerType()),
    StructField("users_returned", LongType()),
    StructField("cohort_size", LongType()),
    StructField("retention_rate", DoubleType()),
    StructField("computed_at", StringType()),
])
DAILY_DOCUMENT = StructType([
    StructField("date", StringType()),
    StructField("computed_at", StringType()),
    StructField("metrics", ArrayType(DOCUMENT_METRIC)),
    StructField("top_movies", ArrayType(DOCUMENT_TOP_MOVIE)),
    StructField("retention_cohort", ArrayType(DOCUMENT_COHORT)),
])
