"""Date and time column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def timestamp_lit(value) -> Column:
    """A UTC timestamp literal (the session time zone is UTC)."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp")


def date_spine(spark: SparkSession, start, end, name: str = "metric_date") -> DataFrame:
    """One row per calendar date in ``[start, end]``.

    Its size is the number of days in the range, a caller-given bound, so it
    is safe to broadcast into joins with per-date aggregates.
    """
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias(name)
    )


def time_grid(spark: SparkSession, start, end, step_seconds: int, name: str = "ts") -> DataFrame:
    """Evaluation steps ``start + k*step <= end``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(timestamp_lit(start), timestamp_lit(end),
                       F.expr(f"make_dt_interval(0, 0, 0, {int(step_seconds)})"))
        ).alias(name)
    )


def iso_date(col: Column) -> Column:
    """``YYYY-MM-DD``."""
    return F.date_format(col, "yyyy-MM-dd")


def iso_timestamp(col: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS+00:00``, with six fraction digits only when non-zero."""
    micros = F.pmod(F.unix_micros(col), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(
        col.isNotNull(),
        F.concat(F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")),
    )


def epoch_seconds(col: Column) -> Column:
    """Seconds since the epoch as a double, keeping microseconds."""
    return F.unix_micros(col) / F.lit(1_000_000.0)
