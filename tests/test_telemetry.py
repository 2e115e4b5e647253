import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cinepulse import schemas
from cinepulse.operators import alerts, requests, timeseries as tsq
from cinepulse.plans import telemetry
from tests.helpers import duck
from tests.plain_metrics import Samples, made_up_samples, quantile

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def _samples(spark, metric, labels, points):
    rows = [(metric, labels, T0 + dt.timedelta(seconds=s), float(v)) for s, v in points]
    return spark.createDataFrame(rows, schemas.METRIC_SAMPLE)


def test_counter_increase_with_reset(spark):
    pts = [(0, 10), (5, 20), (10, 5), (15, 25 - 10), (20, 25)]
    # A duplicate sample with the same labels in another key order counts once.
    df = _samples(spark, "c", {"a": "1", "b": "2"}, pts).unionByName(
        _samples(spark, "c", {"b": "2", "a": "1"}, [(20, 25)]))
    keyed = tsq.series(df)
    at = T0 + dt.timedelta(seconds=20)
    inc20 = tsq.increase(keyed, at, at, 5, 20).collect()
    inc60 = tsq.increase(keyed, at, at, 5, 60).collect()
    assert len(inc20) == 1 and inc20[0]["value"] == pytest.approx(35)
    assert inc60[0]["value"] == pytest.approx(39.375)
    assert tsq.rate(keyed, at, at, 5, 60).collect()[0]["value"] == pytest.approx(0.65625)


def test_increases_do_not_read_the_whole_range_again_for_each_step(spark, capsys):
    keyed = tsq.series(_samples(spark, "c", {"a": "1"}, [(0, 10), (5, 20)]))
    tsq.increase(keyed, T0, T0 + dt.timedelta(seconds=20), 5, 20).explain()
    plan = capsys.readouterr().out
    assert "RowFrame" in plan and "RangeFrame" not in plan


def test_histogram_quantiles(spark):
    counts = [0, 0, 0, 10, 40, 70, 90, 96, 98, 98, 98, 100]
    les = ["0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1.0", "2.5", "5.0", "10.0", "+Inf"]
    rows = [("producer", T0, le, float(c)) for le, c in zip(les, counts)]
    rows += [("idle", T0, le, 0.0) for le in les]
    df = spark.createDataFrame(rows, "job string, ts timestamp, le string, value double")
    got = {(r["job"], r["quantile"]): r["value"] for r in tsq.histogram_quantiles(df, ["job"], [0.5, 0.95, 0.99]).collect()}
    assert got[("producer", 0.5)] == pytest.approx(0.15)
    assert got[("producer", 0.95)] == pytest.approx(0.916667, rel=1e-5)
    assert got[("producer", 0.99)] == pytest.approx(10)
    assert math.isnan(got[("idle", 0.5)])


def test_alert_states_and_transitions(spark):
    steps = [(s,) for s in range(10, 50, 5)]
    df = spark.createDataFrame([("a", T0 + dt.timedelta(seconds=s)) for (s,) in steps], "job string, ts timestamp")
    st = {int((r["ts"] - T0).total_seconds()): r["state"]
          for r in alerts.states(df, ["job"], T0, 5, 30).collect()}
    assert [st[s] for s in range(10, 40, 5)] == ["pending"] * 6
    assert st[40] == "firing" and st[45] == "firing" and 50 not in st
    tr = alerts.states(df, ["job"], T0, 5, 30).select(
        F.lit("X").alias("alertname"), F.col("job").alias("alert_key"), "ts", "state")
    got = sorted((int((r["ts"] - T0).total_seconds()), r["state"])
                 for r in alerts.transitions(tr, T0, T0 + dt.timedelta(seconds=60), 5).collect())
    assert got == [(10, "pending"), (40, "firing"), (50, "inactive")]


def test_raised_request_counts_twice(spark):
    rows = [(1, T0, "producer", "i", "POST", "/events", 500, "RuntimeError", 0.1)]
    log = spark.createDataFrame(rows, schemas.REQUEST_LOG)
    reqs = requests.request_counters(log, T0, T0, 5).collect()
    errs = requests.error_counters(log, T0, T0, 5).collect()
    assert [r["value"] for r in reqs] == [1.0]
    assert sorted(r["error_type"] for r in errs) == ["RuntimeError", "http_500"]


@pytest.mark.parametrize("few", [100_000, 3])
@pytest.mark.parametrize("name", ["request_counters", "error_counters", "exact_latency_percentiles"])
def test_log_jobs_match_sql(spark, data_dir, name, few, monkeypatch):
    monkeypatch.setattr(requests, "SORTED_DURATIONS", few)
    from tests.helpers import assert_same
    tables = os.path.join(data_dir, "sf0.001")
    sql = getattr(telemetry, name.upper() + "_SQL")
    assert_same(getattr(telemetry, name)(spark, tables), duck(tables), sql)


def test_approx_percentiles_within_rank_error(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    exact = {(r["job"], r["block_start"], r["quantile"]): r for r in
             telemetry.exact_latency_percentiles(spark, tables).collect()}
    approx = telemetry.approx_latency_percentiles(spark, tables).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert r["requests"] == exact[(r["job"], r["block_start"], r["quantile"])]["requests"]


# --- every job against the same queries in plain Python ---------------------

SECONDS, STEP, SERVICES = 900, 30, ("producer", "aggregation-service", "export-service")
STEPS = range(0, SECONDS + 1, STEP)


@pytest.fixture(scope="module")
def plain():
    return Samples(made_up_samples(SECONDS))


@pytest.fixture(scope="module")
def run(spark):
    rows = [(m, labels, T0 + dt.timedelta(seconds=at), v) for m, labels, at, v in made_up_samples(SECONDS)]
    samples = spark.createDataFrame(rows + rows[::7], schemas.METRIC_SAMPLE).cache()

    def result(job, *columns, **options):
        """Rows of a job as a dictionary from ``columns`` to the value that follows; times as seconds."""
        frame = getattr(telemetry, job)(spark, {"metric_samples": samples}, start=T0, end=T0 + dt.timedelta(seconds=SECONDS), step=STEP, **options)
        plain_value = lambda v: int((v - T0).total_seconds()) if isinstance(v, dt.datetime) else v
        found = [tuple(plain_value(v) for v in r) for r in frame.select(*columns).collect()]
        assert len({r[:-1] for r in found}) == len(found)
        return {r[:-1]: r[-1] for r in found}

    return result


def close(found, expected):
    """Same keys, and values equal but for rounding."""
    assert expected
    assert found == {k: pytest.approx(v, nan_ok=True) if isinstance(v, float) else v for k, v in expected.items()}


def ratios(plain, t, length, by):
    """Requests, requests answered without a 5xx status, and errors, per second and group."""
    services = lambda labels: labels["job"] in SERVICES
    good = lambda labels: services(labels) and labels["status"] != "503"
    return (plain.rates("http_requests_total", t, length, by, services), plain.rates("http_requests_total", t, length, by, good),
            plain.rates("http_request_errors_total", t, length, by, services))


def latencies(plain, t, length, q, jobs=SERVICES):
    rates = plain.rates("http_request_duration_seconds_bucket", t, length, ["job", "le"])
    every = {job: [rates.get((job, le)) for le in ("0.1", "1.0", "5.0", "+Inf")] for job in jobs}
    return {job: quantile(q, r) for job, r in every.items() if None not in r}


def test_request_rates_and_ratios(plain, run):
    close(run("throughput", "job", "ts", "value"), {(*k, t): v for t in STEPS for k, v in plain.rates("http_requests_total", t, 60, ["job"]).items()})
    errors, available = {}, {}
    for t in STEPS:
        total, _, failed = ratios(plain, t, 300, ["job"])
        errors |= {(*k, t): v / max(total[k], 0.001) for k, v in failed.items()}
        total, good, _ = ratios(plain, t, 120, ["job"])
        available |= {(*k, t): v / max(total[k], 0.001) for k, v in good.items()}
    close(run("error_ratio", "job", "ts", "value"), errors)
    close(run("availability", "job", "ts", "value"), available)
    served = {(*k, t): v * 600 for t in STEPS for k, v in plain.rates("http_requests_total", t, 600, ["endpoint", "status"]).items()}
    close(run("requests_by_endpoint_status", "endpoint", "status", "ts", "value"), served)


def test_latency_quantiles_of_every_service(plain, run):
    expected = {(job, t, q): v for t in STEPS for q in (0.5, 0.95, 0.99) for job, v in latencies(plain, t, 300, q).items()}
    close(run("latency_quantiles", "job", "ts", "quantile", "value"), expected)


def test_infrastructure(plain, run):
    lag, connections, hits, commits, status = {}, {}, {}, {}, {}
    for t in STEPS:
        for labels, v in plain.latest("kafka_consumergroup_lag", t):
            if labels["consumergroup"] == "clickhouse-movie-events":
                lag[labels["topic"], t] = lag.get((labels["topic"], t), 0.0) + v
        for labels, v in plain.latest("pg_stat_activity_count", t):
            connections[labels["state"], t] = connections.get((labels["state"], t), 0.0) + v
        hit, read = ({labels["datname"]: v for labels, v in plain.latest(f"pg_stat_database_blks_{kind}", t)} for kind in ("hit", "read"))
        hits |= {(name, t): hit[name] / max(hit[name] + read[name], 1) for name in hit.keys() & read.keys()}
        done, undone = (plain.rates(f"pg_stat_database_xact_{kind}", t, 60, ["datname"]) for kind in ("commit", "rollback"))
        commits |= {(*k, t): done[k] + undone[k] for k in done.keys() & undone.keys()}
        status |= {(m, labels.get("job"), labels.get("instance"), t): v for m in ("up", "kafka_brokers") for labels, v in plain.latest(m, t)}
    close(run("consumer_lag", "topic", "ts", "lag"), lag)
    close(run("connections_by_state", "state", "ts", "count"), connections)
    close(run("cache_hit_ratio", "datname", "ts", "value"), hits)
    close(run("transaction_rate", "datname", "ts", "value"), commits)
    close(run("gauge_status", "metric", F.col("labels")["job"], F.col("labels")["instance"], "ts", "value"), status)


def fired(true_steps, hold):
    """Since when each alert that fires has been active, from the steps at which its condition is true."""
    since, firing = {}, {}
    for t in STEPS:
        since = {k: since.get(k, t) for k in true_steps(t)}
        firing |= {(*k, t): s for k, s in since.items() if t - s >= hold}
    return firing


def test_alerts_fire_once_their_condition_has_held(plain, run):
    def error_rate(t):
        total, _, failed = ratios(plain, t, 300, [])
        return {()} if failed and failed[()] / max(total[()], 0.001) > 0.05 else set()

    def consumer_lag(t):
        seen = [v for labels, v in plain.latest("kafka_consumergroup_lag", t) if labels["consumergroup"] == "clickhouse-movie-events"]
        return {()} if sum(seen) > 100 else set()

    down = lambda t: {(labels["job"], labels["instance"]) for labels, v in plain.latest("up", t) if v == 0}
    slow = lambda t: {(job,) for job, v in latencies(plain, t, 300, 0.95).items() if v > 1}
    close(run("alert_service_down", "job", "instance", "ts", "active_since"), fired(down, 30))
    close(run("alert_error_rate", "ts", "active_since"), fired(error_rate, 60))
    close(run("alert_latency", "job", "ts", "active_since"), fired(slow, 60))
    assert run("alert_consumer_lag", "ts", "active_since") == fired(consumer_lag, 60)
    groups = {("ServiceDown", job, t): ([instance], 1) for job, instance, t in fired(down, 30)} | {("HighErrorRate", None, t): ([], 1) for (t,) in fired(error_rate, 60)}
    groups |= {("HighLatency", job, t): ([], 1) for job, t in fired(slow, 60)} | {("KafkaConsumerLag", None, t): ([], 1) for (t,) in fired(consumer_lag, 60)}
    assert run("alert_groups", "alertname", "job", "ts", F.struct("instances", "alerts")) == groups


def test_indicators_pass_or_fail_by_their_thresholds(plain, run):
    expected = {}
    for t in STEPS:
        total, good, failed = (r.get((), 0.0) for r in ratios(plain, t, 120, []))
        values = {"api_availability": good / max(total, 0.001), "api_error_rate": failed / max(total, 0.001),
                  "producer_p95_latency_seconds": latencies(plain, t, 120, 0.95, ["producer"]).get("producer", 0.0)}
        passed = {"api_availability": values["api_availability"] >= 0.95, "api_error_rate": values["api_error_rate"] <= 0.05,
                  "producer_p95_latency_seconds": values["producer_p95_latency_seconds"] <= 3}
        expected |= {(t, name, passed[name]): v for name, v in values.items()}
    close(run("sli_report", "ts", "name", "passed", "value"), expected)


def test_long_series_give_the_same_in_short_blocks(run, monkeypatch):
    whole = [run("throughput", "job", "ts", "value"), run("consumer_lag", "topic", "ts", "lag")]
    monkeypatch.setattr(tsq, "BLOCK_SECONDS", 60)
    for found, expected in zip([run("throughput", "job", "ts", "value"), run("consumer_lag", "topic", "ts", "lag")], whole, strict=True):
        close(found, expected)


def test_histogram_counts_requests_up_to_each_bound(spark):
    draw = [(k, T0 + dt.timedelta(seconds=k * 7 % 60), "a", "i", "GET", "/x", 200, None, k % 13 / 2) for k in range(50)]
    log = spark.createDataFrame(draw + draw[:9], schemas.REQUEST_LOG)
    found = {(r["le"], int((r["ts"] - T0).total_seconds())): r["value"] for r in requests.latency_histogram(log, T0, T0 + dt.timedelta(seconds=60), 20).collect()}
    assert found == {(le, t): float(sum(r[1] <= T0 + dt.timedelta(seconds=t) and r[-1] <= float(le.replace("+Inf", "inf")) for r in draw))
                     for le in requests.LATENCY_BUCKETS for t in range(0, 61, 20)}
