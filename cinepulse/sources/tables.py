"""Readers for the stored tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet`` read with its
declared schema, so projections and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cinepulse import schemas
from cinepulse.session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    ``tables_dir`` is a folder, or a mapping from table name to a DataFrame
    (how the streaming jobs hand a landed table to the batch jobs).
    """
    ensure_utc(spark)
    if isinstance(tables_dir, Mapping):
        return tables_dir[name]
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_events_raw")


def event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_messages")


def event_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_posts")


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


def metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")
