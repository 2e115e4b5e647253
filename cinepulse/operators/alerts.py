"""Alert states on a step grid: pending while a condition holds, firing once
it has held for the hold time, reset by a false or missing step.

Runs of consecutive true steps are found with the gaps-and-islands pattern:
within a series, step index minus row number is constant along a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.functions.dates import timestamp_lit

MICROS = 1_000_000


def states(true_steps: DataFrame, keys: list[str], start, step_seconds: int, hold_seconds) -> DataFrame:
    """``true_steps`` holds ``(keys..., ts)`` for every step where the condition is true.

    Adds ``state`` and ``active_since``; other columns pass through. ``hold_seconds`` is a number or a column.
    """
    s0 = F.unix_micros(timestamp_lit(start))
    k = ((F.unix_micros("ts") - s0) / F.lit(step_seconds * MICROS)).cast("bigint")
    w = Window.partitionBy(*keys).orderBy("_k")
    runs = true_steps.withColumn("_k", k).withColumn("_run", F.col("_k") - F.row_number().over(w))
    since = F.min("ts").over(Window.partitionBy(*keys, "_run"))
    held = F.unix_micros("ts") - F.unix_micros("active_since") >= F.lit(hold_seconds) * MICROS
    return runs.withColumn("active_since", since).select(
        *true_steps.columns, F.when(held, F.lit("firing")).otherwise(F.lit("pending")).alias("state"), "active_since")


def true_where(values: DataFrame, condition) -> DataFrame:
    """Steps where ``condition`` holds; NaN and null are false."""
    v = F.col("value")
    return values.where(v.isNotNull() & ~F.isnan(v) & condition(v))


def transitions(alert_states: DataFrame, start, end, step_seconds: int) -> DataFrame:
    """Steps where an alert's state differs from the previous step's.

    ``alert_states`` holds ``(alertname, alert_key, ts, state)`` for its
    active steps; a step without a row is ``inactive``. The grid is bounded,
    so the step after a last active row is emitted as ``inactive`` when it is
    still on the grid.
    """
    step = F.lit(step_seconds * MICROS)
    s0 = F.unix_micros(timestamp_lit(start))
    e0 = F.unix_micros(timestamp_lit(end))
    w = Window.partitionBy("alertname", "alert_key").orderBy("ts")
    t = F.unix_micros("ts")
    prev_t = F.lag(t).over(w)
    prev_state = F.lag("state").over(w)
    next_t = F.lead(t).over(w)
    annotated = alert_states.select(
        "alertname", "alert_key", "ts", "state",
        F.when(prev_t == t - step, prev_state).otherwise(F.lit("inactive")).alias("_prev"),
        ((next_t.isNull() | (next_t != t + step)) & (t + step <= e0) & (t >= s0)).alias("_ends"),
    )
    changed = annotated.where(F.col("state") != F.col("_prev")).select("alertname", "alert_key", "ts", "state")
    ended = annotated.where("_ends").select(
        "alertname", "alert_key", F.timestamp_micros(F.unix_micros("ts") + step).alias("ts"),
        F.lit("inactive").alias("state"))
    return changed.unionByName(ended)
