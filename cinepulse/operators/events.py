"""Settling the fact table: de-duplication and look-ups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinepulse import schemas

_PAYLOAD = ["movie_id", "event_type", "device_type", "progress_seconds", "search_query"]


def dedupe_events(raw: DataFrame) -> DataFrame:
    """Keep one row per event key: the one ingested last.

    The key is ``(event_date, user_id, session_id, timestamp, event_id)``. Among
    rows with the same key and the same newest ``ingested_at`` the greatest
    payload wins (a null search query sorts lowest), so the result does not
    depend on input order and running it twice changes nothing.

    Planned as one grouped ``max`` over a struct, which aggregates partially
    before the shuffle: redelivered copies that land in the same input split
    collapse map-side, and no single key can be hot because the key contains
    the event id.
    """
    winner = F.max(F.struct(
        F.col("ingested_at"), *[F.col(c) for c in _PAYLOAD]
    )).alias("_w")
    return (
        raw.groupBy(*schemas.EVENT_KEY)
        .agg(winner)
        .select(
            "event_date", "event_id", "user_id",
            F.col("_w.movie_id").alias("movie_id"),
            F.col("_w.event_type").alias("event_type"),
            "timestamp",
            F.col("_w.device_type").alias("device_type"),
            "session_id",
            F.col("_w.progress_seconds").alias("progress_seconds"),
            F.col("_w.search_query").alias("search_query"),
            F.col("_w.ingested_at").alias("ingested_at"),
        )
    )


def lookup_events(settled: DataFrame, event_ids: Iterable[str]) -> DataFrame:
    """Rows whose ``event_id`` is one of ``event_ids`` (exact text).

    The id list is a caller-given literal set, pushed to the scan as an ``IN``
    filter; a repeated id matches its rows once.
    """
    ids = sorted(set(event_ids))
    return settled.where(F.col("event_id").isin(ids))


def lookup_events_by_table(settled: DataFrame, ids: DataFrame) -> DataFrame:
    """Like :func:`lookup_events` for an id list too large to inline: a semi join."""
    return settled.join(ids.select("event_id").distinct(), "event_id", "left_semi").select(*settled.columns)
