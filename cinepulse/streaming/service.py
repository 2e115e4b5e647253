"""Streams over service telemetry whose results can be read after every batch.

* Request windows: Spark's stream state counts each request once, per job and slide. After a batch, the windows over
  the slides that changed are stored anew.
* Panels and alerts: samples are stored as they arrive. After a batch, the steps that its samples can change are
  evaluated again, which takes in late samples too, and replace the stored ones. Alerts are stored as runs of steps
  at which a rule's condition held, so an alert keeps its start across batches and restarts.

A batch that is replayed after a failure stores the same rows again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from cinepulse import schemas
from cinepulse.functions.dates import as_timestamp, timestamp_lit
from cinepulse.operators import requests, store
from cinepulse.plans import telemetry
from cinepulse.session import run_folder
from cinepulse.streaming.jobs import read_stream, run_stream

SLIDES = StructType([
    StructField("slide_date", DateType()), StructField("job", StringType()), StructField("slide", LongType()), StructField("requests", LongType()),
    StructField("errors", LongType()), StructField("raised", LongType()), StructField("slow", LongType()),
])
WINDOWS = StructType([
    StructField("window_date", DateType()), StructField("job", StringType()), StructField("window_seconds", IntegerType()), StructField("window_start", TimestampType()),
    StructField("requests", LongType()), StructField("errors", LongType()), StructField("raised", LongType()), StructField("slow", LongType()),
])


def stream_service_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           trigger: dict | None = None, source: DataFrame | None = None) -> DataFrame:
    """Exact request counts per job in sliding windows, stored under ``<out_dir>/windows`` after every batch.

    No watermark drops late requests, so the state holds the id of every request. For long streams, keep it on disk
    with ``spark.sql.streaming.stateStore.providerClass`` set to Spark's RocksDB provider.
    """
    base = out_dir or run_folder(spark, "stream-windows")
    log = source or read_stream(spark, tables_dir, "request_log")
    counts = log.dropDuplicates(["request_id"]).groupBy("job", requests.slide_of(F.col("ts")).alias("slide")).agg(*requests.slide_counts())

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        day = F.to_date(F.timestamp_seconds(F.col("slide") * requests.SLIDE_SECONDS))
        changed = store.materialise(batch.withColumn("slide_date", day).select(*SLIDES.fieldNames()))
        store.upsert(session, changed, f"{base}/slides", ["job", "slide"], "slide_date", SLIDES)
        days = [r[0] for r in changed.select("slide_date").distinct().collect()]
        near = sorted({(d + dt.timedelta(days=k)).isoformat() for d in days for k in (-1, 0, 1)})
        slides = store.read_or_empty(session, f"{base}/slides", SLIDES).where(F.col("slide_date").isin(near))
        windows = requests.windows_of(slides, changed).withColumn("window_date", F.to_date("window_start"))
        store.upsert(session, windows, f"{base}/windows", ["job", "window_seconds", "window_start"], "window_date", WINDOWS)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{base}/_checkpoint")
    writer.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
    return store.read_or_empty(spark, f"{base}/windows", WINDOWS).drop("window_date")


# --- samples ----------------------------------------------------------------

LANDED = StructType([*schemas.METRIC_SAMPLE.fields, StructField("sample_date", DateType()), StructField("batch_id", LongType())])

#: Steps are evaluated and replaced in blocks of this length.
BLOCK_SECONDS = 600

#: No step looks further back than this.
REACH_SECONDS = 600

EPOCH = dt.datetime(1970, 1, 1)


def seconds_of(moment) -> float:
    return (as_timestamp(moment) - EPOCH).total_seconds()


def spans(blocks: set[int], start, end, step: int, until: float) -> list[tuple[dt.datetime, dt.datetime]]:
    """First and last step of each row of adjacent blocks, up to ``until`` and within the grid."""
    first, last = seconds_of(start), min(seconds_of(end), until)
    found = []
    for block in sorted(b for b in blocks if b - 1 not in blocks):
        stop = block
        while stop in blocks:
            stop += 1
        a, b = -((first - block * BLOCK_SECONDS) // step), (min(last, stop * BLOCK_SECONDS - 1e-6) - first) // step
        if max(a, 0) <= b:
            found.append(tuple(as_timestamp(start) + dt.timedelta(seconds=k * step) for k in (max(a, 0), b)))
    return found


def newest(samples: DataFrame) -> float | None:
    """Time of the newest sample, in seconds."""
    latest = samples.agg(F.max(F.unix_micros("ts"))).first()[0]
    return None if latest is None else latest / 1e6


def follow_samples(stream: DataFrame, base: str, start, end, step: int, trigger: dict | None,
                   evaluate: Callable[[DataFrame, dt.datetime, dt.datetime], None]) -> None:
    """Store samples as they arrive, and call ``evaluate(samples, first, last)`` for all steps that they can change.

    During the stream, steps up to the newest sample are evaluated. When it stops, the steps that follow are too, as
    they would be if no more samples came.
    """
    folder = f"{base}/metric_samples"

    def evaluate_blocks(session: SparkSession, blocks: set[int], until: float) -> None:
        for first, last in spans(blocks, start, end, step, until):
            since = first - dt.timedelta(seconds=REACH_SECONDS)
            seen = store.read_or_empty(session, folder, LANDED).where(
                F.col("sample_date").between(F.lit(since.date()), F.lit(last.date())) & F.col("ts").between(timestamp_lit(since), timestamp_lit(last)))
            evaluate(seen.drop("sample_date", "batch_id"), first, last)

    def reached(moment: float) -> set[int]:
        """Blocks with steps that a sample of this time can change."""
        return set(range(int(moment // BLOCK_SECONDS), int((moment + REACH_SECONDS) // BLOCK_SECONDS) + 1))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn("sample_date", F.to_date("ts")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sample_date", "batch_id").parquet(folder)
        landed = store.read_or_empty(session, folder, LANDED)
        new, before = landed.where(F.col("batch_id") == batch_id), newest(landed.where(F.col("batch_id") < batch_id))
        near = new.where(F.col("ts").between(timestamp_lit(start) - F.make_dt_interval(secs=F.lit(REACH_SECONDS)), timestamp_lit(end)))
        touched = near.select(F.floor(F.unix_seconds("ts") / BLOCK_SECONDS)).distinct().collect()  # bounded by the grid's length
        blocks = {b for (block,) in touched for b in (block, *reached((block + 1) * BLOCK_SECONDS - 1e-6))}
        evaluate_blocks(session, blocks | (reached(before) if before is not None else set()), max(newest(new) or 0, before or 0))

    run_stream(stream, handle, f"{base}/_checkpoint", trigger)
    latest = newest(store.read_or_empty(stream.sparkSession, folder, LANDED))
    if latest is not None:
        evaluate_blocks(stream.sparkSession, reached(latest), seconds_of(end))


PANELS = StructType([
    StructField("block", LongType()), StructField("panel", StringType()), StructField("job", StringType()), StructField("label", StringType()),
    StructField("ts", TimestampType()), StructField("value", DoubleType()),
])


def stream_service_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             start=telemetry.START, end=telemetry.END, step: int = telemetry.STEP,
                             trigger: dict | None = None, source: DataFrame | None = None) -> DataFrame:
    """Keep the panels of :func:`telemetry.service_dashboard` current while samples arrive.

    They are stored under ``<out_dir>/panels`` after every batch; ``source`` is any stream of samples.
    """
    base = out_dir or run_folder(spark, "stream-dashboard")

    def evaluate(samples: DataFrame, first: dt.datetime, last: dt.datetime) -> None:
        panels = telemetry.service_dashboard(samples.sparkSession, {"metric_samples": samples}, first, last, step)
        rows = panels.withColumn("block", F.floor(F.unix_seconds("ts") / BLOCK_SECONDS)).select(*PANELS.fieldNames())
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block").parquet(f"{base}/panels")

    follow_samples(source or read_stream(spark, tables_dir, "metric_samples"), base, start, end, step, trigger, evaluate)
    return store.read_or_empty(spark, f"{base}/panels", PANELS).drop("block")


RUNS = StructType([
    StructField("run_date", DateType()), StructField("alertname", StringType()), StructField("alert_key", StringType()), StructField("since", TimestampType()),
    StructField("until", TimestampType()),
])


def stored_runs(spark: SparkSession, folder: str, step: int) -> DataFrame:
    """Runs of steps at which each alert's condition held. They are stored by date and block, and joined here."""
    parts = store.read_or_empty(spark, folder, RUNS)
    order = Window.partitionBy("alertname", "alert_key").orderBy("since")
    follows = F.coalesce(F.unix_micros("since") - F.unix_micros(F.lag("until").over(order)) == step * 1_000_000, F.lit(False))
    runs = parts.withColumn("follows", follows).withColumn("run", F.count_if(~F.col("follows")).over(order))
    return runs.groupBy("alertname", "alert_key", "run").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("run")


def transitions(runs: DataFrame, end, step: int) -> DataFrame:
    """Steps at which an alert becomes pending, firing or inactive."""
    length = F.make_dt_interval(secs=F.lit(step))
    held = F.ceil(telemetry.hold_seconds() / step) * step
    fires = F.col("since") + F.make_dt_interval(secs=held)
    change = lambda ts, state: F.struct(ts.alias("ts"), F.lit(state).alias("state"))
    changes = F.array(
        F.when(fires > F.col("since"), change(F.col("since"), "pending")), F.when(fires <= F.col("until"), change(fires, "firing")),
        F.when(F.col("until") + length <= timestamp_lit(end), change(F.col("until") + length, "inactive")))
    return runs.select("alertname", "alert_key", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c")).select("alertname", "alert_key", "c.ts", "c.state")


def stream_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  start=telemetry.START, end=telemetry.END, step: int = telemetry.STEP,
                  trigger: dict | None = None, source: DataFrame | None = None) -> DataFrame:
    """Evaluate the alert rules while samples arrive; returns the changes of state.

    After every batch, ``<out_dir>/runs`` holds since when and until when each alert's condition held, which
    :func:`stored_runs` reads. An alert whose last step is the newest one is active. Silence ends it: the next step
    without its condition, as other samples move time on.
    """
    base = out_dir or run_folder(spark, "stream-alerts")
    folder = f"{base}/runs"

    def evaluate(samples: DataFrame, first: dt.datetime, last: dt.datetime) -> None:
        session = samples.sparkSession
        keys = ["run_date", "alertname", "alert_key"]
        held = telemetry.true_alert_steps(session, {"metric_samples": samples}, first, last, step).withColumn("run_date", F.to_date("ts"))
        place = F.unix_seconds("ts") - step * F.row_number().over(Window.partitionBy(*keys).orderBy("ts"))
        new = held.withColumn("place", place).groupBy(*keys, "place").agg(F.min("ts").alias("since"), F.max("ts").alias("until"))
        days = [first.date() + dt.timedelta(days=k) for k in range((last.date() - first.date()).days + 1)]
        old = store.read_or_empty(session, folder, RUNS).where(F.col("run_date").isin(days))
        length = F.make_dt_interval(secs=F.lit(step))
        before = old.where(F.col("since") < timestamp_lit(first)).withColumn("until", F.least("until", timestamp_lit(first) - length))
        after = old.where(F.col("until") > timestamp_lit(last)).withColumn("since", F.greatest("since", timestamp_lit(last) + length))
        runs = new.select(*RUNS.fieldNames()).unionByName(before).unionByName(after)
        store.replace_dates(session, runs, folder, "run_date", days, ["alertname", "alert_key", "since"])

    follow_samples(source or read_stream(spark, tables_dir, "metric_samples"), base, start, end, step, trigger, evaluate)
    return transitions(stored_runs(spark, folder, step), end, step)
