"""Telemetry streams: after every batch, what is stored equals the batch job over all rows read so far."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cinepulse.operators import requests
from cinepulse.plans import telemetry
from cinepulse.sources.tables import read_table
from cinepulse.streaming import service
from tests.helpers import spark_rows

GRID = {"start": dt.datetime(2025, 3, 30, 10, 35), "end": dt.datetime(2025, 3, 30, 11, 25), "step": 30}


def arriving(spark, data_dir, name, folder):
    """Write the table in three parts, one at a time: two early halves in turns, then late rows from all over."""
    rows = read_table(spark, os.path.join(data_dir, "sf0.001"), name)
    late = F.pmod(F.xxhash64("ts"), F.lit(10)) == 0
    early = F.col("ts") < F.lit("2025-03-30 11:02:07").cast("timestamp")
    for part in (early & ~late, ~early & ~late, late | (F.col("ts") < F.lit("2025-03-30 10:20:00").cast("timestamp"))):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        yield read_table(spark, folder, name)


class Interrupted(Exception):
    """Stands for a lost driver."""


def fail_once(monkeypatch, module, name):
    """Let a function fail at its first call, after the batch's rows have been stored."""
    whole, calls = getattr(module, name), []

    def first_fails(*args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            raise Interrupted
        return whole(*args, **kwargs)

    monkeypatch.setattr(module, name, first_fails)


def test_panels_are_current_after_every_batch_and_survive_a_failure(spark, data_dir, scratch, monkeypatch):
    for k, seen in enumerate(arriving(spark, data_dir, "metric_samples", scratch)):
        if k == 1:
            fail_once(monkeypatch, telemetry, "service_dashboard")
            with pytest.raises(Exception, match="Interrupted"):
                service.stream_service_dashboard(spark, scratch, f"{scratch}/out", **GRID)
        stored = service.stream_service_dashboard(spark, scratch, f"{scratch}/out", **GRID)
        expected = telemetry.service_dashboard(spark, {"metric_samples": seen}, *GRID.values())
        rounded = lambda rows: spark_rows(rows.withColumn("value", F.round("value", 9)))
        assert rounded(stored) == rounded(expected) != []


def test_alerts_keep_their_start_across_batches_and_a_failure(spark, data_dir, scratch, monkeypatch):
    for k, seen in enumerate(arriving(spark, data_dir, "metric_samples", scratch)):
        if k == 1:
            fail_once(monkeypatch, telemetry, "true_alert_steps")
            with pytest.raises(Exception, match="Interrupted"):
                service.stream_alerts(spark, scratch, f"{scratch}/out", **GRID)
        changes = service.stream_alerts(spark, scratch, f"{scratch}/out", **GRID)
        assert spark_rows(changes) == spark_rows(telemetry.evaluate_alert_rules(spark, {"metric_samples": seen}, *GRID.values())) != []
        runs = service.stored_runs(spark, f"{scratch}/out/runs", GRID["step"])
        states = telemetry.all_alert_states(spark, {"metric_samples": seen}, *GRID.values())
        assert spark_rows(runs.select("alertname", "alert_key", "since")) == spark_rows(states.select("alertname", "alert_key", "active_since").distinct())


def test_steps_wait_for_the_newest_sample_while_the_stream_runs(spark, data_dir, scratch, monkeypatch):
    first = next(arriving(spark, data_dir, "metric_samples", scratch))
    ends = []
    monkeypatch.setattr(telemetry, "true_alert_steps", lambda s, t, a, b, step: ends.append(b) or first.limit(0).selectExpr(
        "metric alertname", "metric job", "metric instance", "metric alert_key", "ts", "value"))
    service.stream_alerts(spark, scratch, f"{scratch}/out", **GRID)
    assert ends == [dt.datetime(2025, 3, 30, 11, 2), dt.datetime(2025, 3, 30, 11, 19, 30)]


def test_request_windows_are_current_after_every_batch(spark, data_dir, scratch, monkeypatch):
    for k, seen in enumerate(arriving(spark, data_dir, "request_log", scratch)):
        if k == 1:
            fail_once(monkeypatch, requests, "windows_of")
            with pytest.raises(Exception, match="Interrupted"):
                service.stream_service_windows(spark, scratch, f"{scratch}/out")
        windows = service.stream_service_windows(spark, scratch, f"{scratch}/out")
        assert spark_rows(windows) == spark_rows(requests.service_windows(seen)) != []


def test_windows_equal_a_plain_count(spark):
    start, draw = dt.datetime(2025, 1, 1, 0, 58), [7 * k * k % 9000 for k in range(150)]
    rows = [(k, start + dt.timedelta(seconds=s), "a", 500 if s % 3 == 0 else 200, "Error" if s % 9 == 0 else None, s % 4 / 2) for k, s in enumerate(draw)]
    log = spark.createDataFrame(rows + rows[:5], "request_id long, ts timestamp, job string, status int, exception_type string, duration_seconds double")
    expected = {}
    for size in requests.WINDOW_SECONDS:
        for begin in range(-size, 9000, 5):
            inside = [r for r, s in zip(rows, draw, strict=True) if begin <= s < begin + size]
            if inside:
                expected[size, start + dt.timedelta(seconds=begin)] = (
                    len(inside), sum(r[3] >= 400 for r in inside), sum(r[4] is not None for r in inside), sum(r[5] > 1 for r in inside))
    found = {(r["window_seconds"], r["window_start"]): tuple(r[c] for c in requests.WINDOW_COUNTS) for r in requests.service_windows(log).collect()}
    assert found == expected
