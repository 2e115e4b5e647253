"""Rebuild all tables and documents from the event topic, in steps that a rerun does not repeat."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse import config, schemas
from cinepulse.functions.dates import as_date, timestamp_lit
from cinepulse.operators import documents, store
from cinepulse.plans import ingest, published, recompute
from cinepulse.session import run_folder
from cinepulse.sources.tables import event_messages
from cinepulse.sources.topics import Topic, read_topic


def once(spark: SparkSession, out_dir: str, name: str, step: Callable[[], object]) -> None:
    """Run a step unless an earlier run completed it, which a small table under ``<out_dir>/_steps`` records."""
    done = f"{out_dir}/_steps/{name}"
    if not store.table_exists(spark, f"{done}/_SUCCESS"):
        step()
        spark.range(1).select(F.current_timestamp().alias("completed_at")).write.mode("overwrite").parquet(done)


def rebuild_from_topic(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START, end=config.DEFAULT_END,
                       computed_at=config.DEFAULT_COMPUTED_AT, out_dir: str | None = None, topic: Topic | None = None) -> DataFrame:
    """Fact table, daily aggregates, serving tables and a document for each date, all from the topic's records.

    ``out_dir`` is empty at first. After a failure, call again with the same ``out_dir``: completed steps are left
    out, and the others store nothing twice. The topic is that of ``tables_dir``, or any ``topic``. Retried sends of
    one event count once. Returns each date's document as read back from its file.
    """
    base = out_dir or run_folder(spark, "rebuild")
    fact, serving, prefix = f"{base}/movie_events_raw", f"{base}/serving", "daily"
    dates = recompute.date_list(as_date(start), as_date(end))

    def store_events() -> None:
        records = event_messages(spark, tables_dir) if topic is None else read_topic(spark, topic)
        ingest.ingest_messages(spark, records, fact, f"{base}/quarantine")

    def store_aggregates() -> None:
        events = store.read_or_empty(spark, fact, schemas.RAW_EVENT).withColumn("ingested_at", timestamp_lit(computed_at))
        recompute.recompute_dates(spark, events, dates, computed_at, f"{base}/aggregates", serving)

    def write_documents() -> None:
        state = published.read_serving_tables(spark, serving)
        docs = documents.daily_documents(state["metrics_daily"], state["top_movies_daily"], state["retention_cohort_daily"], start, end, computed_at)
        published.write_documents(spark, docs, base, prefix)

    once(spark, base, "events", store_events)
    once(spark, base, "aggregates", store_aggregates)
    once(spark, base, "documents", write_documents)
    written = spark.read.schema(schemas.DAILY_DOCUMENT).json(f"{base}/{prefix}/*/aggregates.json")
    key = F.concat(F.lit(f"{prefix}/"), F.col("date"), F.lit("/aggregates.json"))
    return written.where(F.col("date").isin([d.isoformat() for d in dates])).select("date", key.alias("key"), "metrics", "top_movies", "retention_cohort")
