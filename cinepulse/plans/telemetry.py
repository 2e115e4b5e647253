"""Service-level jobs: counters from the request log, rates, ratios, quantiles,
infrastructure panels, alerts and the SLI verdict from metric samples.

Every job evaluates a step grid ``start + k*step <= end``; the defaults are in
:mod:`cinepulse.config`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse import config
from cinepulse.functions.dates import time_grid
from cinepulse.operators import alerts, requests, timeseries as tsq
from cinepulse.session import run_folder
from cinepulse.sources.tables import metric_samples, request_log

START, END, STEP = config.TELEMETRY_START, config.TELEMETRY_END, config.TELEMETRY_STEP_SECONDS
JOBS = config.SERVICE_JOBS
QUANTILES = [0.5, 0.95, 0.99]


# --- from the request log -------------------------------------------------

def request_counters(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    return requests.request_counters(request_log(spark, tables_dir), start, end, step)


def error_counters(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    return requests.error_counters(request_log(spark, tables_dir), start, end, step)


def latency_histogram(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    return requests.latency_histogram(request_log(spark, tables_dir), start, end, step)


def exact_latency_percentiles(spark: SparkSession, tables_dir: str, block_seconds: int = 300) -> DataFrame:
    return requests.exact_latency_percentiles(request_log(spark, tables_dir), block_seconds)


def approx_latency_percentiles(spark: SparkSession, tables_dir: str, block_seconds: int = 300) -> DataFrame:
    return requests.approx_latency_percentiles(request_log(spark, tables_dir), block_seconds)


# --- from metric samples --------------------------------------------------

def _keyed(spark, tables_dir, metrics, jobs=None):
    """Series of the metrics, of the jobs only if any are given; both filters come before the grouping."""
    samples = metric_samples(spark, tables_dir)
    return tsq.series(samples if jobs is None else samples.where(tsq.label("job").isin(jobs)), metrics)


def _out(df):
    return df.select("metric", "labels", "ts", "value")


def sample_as_of(spark: SparkSession, tables_dir: str, metric: str = "up", start=START, end=END,
                 step=STEP, lookback: int = config.LOOKBACK_SECONDS) -> DataFrame:
    return _out(tsq.as_of(_keyed(spark, tables_dir, [metric]), start, end, step, lookback))


def counter_increase(spark: SparkSession, tables_dir: str, metric: str = "http_requests_total",
                     range_seconds: int = 300, start=START, end=END, step=STEP) -> DataFrame:
    return _out(tsq.increase(_keyed(spark, tables_dir, [metric]), start, end, step, range_seconds))


def counter_rate(spark: SparkSession, tables_dir: str, metric: str = "http_requests_total",
                 range_seconds: int = 300, start=START, end=END, step=STEP) -> DataFrame:
    return _out(tsq.rate(_keyed(spark, tables_dir, [metric]), start, end, step, range_seconds))


def _rates(spark, tables_dir, metric, range_seconds, start, end, step, jobs=None):
    return tsq.rate(_keyed(spark, tables_dir, [metric], jobs), start, end, step, range_seconds)


def throughput(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    r = _rates(spark, tables_dir, "http_requests_total", 60, start, end, step)
    return tsq.sum_by(r, ["job"]).select("job", "ts", "value")


def _request_shares(spark, tables_dir, range_seconds, start, end, step, groups: list[str]) -> DataFrame:
    """Per step and group: ``availability``, and ``error_ratio`` where any error series has a rate."""
    requests_ = _rates(spark, tables_dir, "http_requests_total", range_seconds, start, end, step, JOBS)
    errors = _rates(spark, tables_dir, "http_request_errors_total", range_seconds, start, end, step, JOBS)
    answered = F.when(~tsq.label("status").rlike("^5..$"), F.col("value"))
    total = requests_.groupBy("ts", *[tsq.label(n).alias(n) for n in groups]).agg(
        F.greatest(F.sum("value"), F.lit(0.001)).alias("total"), F.coalesce(F.sum(answered), F.lit(0.0)).alias("answered"))
    failed = tsq.sum_by(errors, groups).withColumnRenamed("value", "errors")
    return total.join(failed, ["ts", *groups], "left").select(
        *groups, "ts", (F.col("answered") / F.col("total")).alias("availability"), (F.col("errors") / F.col("total")).alias("error_ratio"))


def _error_ratio(spark, tables_dir, range_seconds, start, end, step, groups: list[str]) -> DataFrame:
    shares = _request_shares(spark, tables_dir, range_seconds, start, end, step, groups)
    return shares.where("error_ratio is not null").select(*groups, "ts", F.col("error_ratio").alias("value"))


def error_ratio(spark: SparkSession, tables_dir: str, range_seconds: int = 300, start=START, end=END,
                step=STEP) -> DataFrame:
    """Error rate over request rate per job; absent where no error series has a rate."""
    return _error_ratio(spark, tables_dir, range_seconds, start, end, step, ["job"])


def availability(spark: SparkSession, tables_dir: str, range_seconds: int = 120, start=START, end=END,
                 step=STEP) -> DataFrame:
    """Share of requests not answered with a 5xx status per job; absent where only 5xx series have a rate."""
    requests_ = _rates(spark, tables_dir, "http_requests_total", range_seconds, start, end, step, JOBS)
    answered = F.sum(F.when(~tsq.label("status").rlike("^5..$"), F.col("value")))
    shares = requests_.groupBy(tsq.label("job").alias("job"), "ts").agg((answered / F.greatest(F.sum("value"), F.lit(0.001))).alias("value"))
    return shares.where("value is not null")


def _latency(spark, tables_dir, range_seconds, start, end, step, jobs, quantiles):
    r = _rates(spark, tables_dir, "http_request_duration_seconds_bucket", range_seconds, start, end, step, jobs)
    buckets = tsq.sum_by(r, ["job", "le"])
    return tsq.histogram_quantiles(buckets, ["job"], quantiles)


def latency_quantiles(spark: SparkSession, tables_dir: str, range_seconds: int = 300, start=START, end=END,
                      step=STEP) -> DataFrame:
    return _latency(spark, tables_dir, range_seconds, start, end, step, JOBS, QUANTILES)


def requests_by_endpoint_status(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    inc = tsq.increase(_keyed(spark, tables_dir, ["http_requests_total"]), start, end, step, 600)
    return tsq.sum_by(inc, ["endpoint", "status"]).select("endpoint", "status", "ts", "value")


def gauge_status(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    return _out(tsq.as_of(_keyed(spark, tables_dir, ["up", "kafka_brokers"]), start, end, step,
                          config.LOOKBACK_SECONDS))


def _consumer_lag(spark, tables_dir, start, end, step):
    lag = tsq.as_of(_keyed(spark, tables_dir, ["kafka_consumergroup_lag"]), start, end, step,
                    config.LOOKBACK_SECONDS)
    return lag.where(tsq.label("consumergroup") == F.lit(config.EVENT_CONSUMER_GROUP))


def consumer_lag(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    return tsq.sum_by(_consumer_lag(spark, tables_dir, start, end, step), ["topic"]) \
        .select("topic", "ts", F.col("value").alias("lag"))


def connections_by_state(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    conns = tsq.as_of(_keyed(spark, tables_dir, ["pg_stat_activity_count"]), start, end, step,
                      config.LOOKBACK_SECONDS)
    return tsq.sum_by(conns, ["state"]).select("state", "ts", F.col("value").alias("count"))


def _pair(a: DataFrame, b: DataFrame) -> DataFrame:
    """Match two metrics' series with identical labels at each step."""
    left = a.select(F.col("labels"), tsq.series_key(F.col("labels")).alias("_lk"), "ts", F.col("value").alias("a"))
    right = b.select(tsq.series_key(F.col("labels")).alias("_lk"), "ts", F.col("value").alias("b"))
    return left.join(right, ["_lk", "ts"])


def transaction_rate(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    commits = _rates(spark, tables_dir, "pg_stat_database_xact_commit", 60, start, end, step)
    rollbacks = _rates(spark, tables_dir, "pg_stat_database_xact_rollback", 60, start, end, step)
    return _pair(commits, rollbacks).select(tsq.label("datname").alias("datname"), "ts",
                                            (F.col("a") + F.col("b")).alias("value"))


def cache_hit_ratio(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    keyed = _keyed(spark, tables_dir, ["pg_stat_database_blks_hit", "pg_stat_database_blks_read"])
    looked = tsq.as_of(keyed, start, end, step, config.LOOKBACK_SECONDS)
    hit = looked.where(F.col("metric") == "pg_stat_database_blks_hit")
    read = looked.where(F.col("metric") == "pg_stat_database_blks_read")
    return _pair(hit, read).select(
        tsq.label("datname").alias("datname"), "ts",
        (F.col("a") / F.greatest(F.col("a") + F.col("b"), F.lit(1.0))).alias("value"))


# --- alerts ---------------------------------------------------------------

def _up_down(spark, tables_dir, start, end, step, jobs=None):
    up = tsq.as_of(_keyed(spark, tables_dir, ["up"]), start, end, step, config.LOOKBACK_SECONDS)
    up = up.select(tsq.label("job").alias("job"), tsq.label("instance").alias("instance"), "ts", "value")
    if jobs is not None:
        up = up.where(F.col("job").isin(jobs))
    return alerts.true_where(up, lambda v: v == 0).select("job", "instance", "ts")


def alert_states(spark: SparkSession, tables_dir: str, hold_seconds: int = 30, start=START, end=END,
                 step=STEP) -> DataFrame:
    down = _up_down(spark, tables_dir, start, end, step)
    return alerts.states(down, ["job", "instance"], start, step, hold_seconds)


def _steps(true_steps: DataFrame, alertname: str, keys: list[str]) -> DataFrame:
    """True steps of a rule in the form that all rules share."""
    column = lambda name: F.col(name) if name in keys else F.lit(None).cast("string").alias(name)
    key = F.concat_ws(",", *[F.concat(F.lit(f"{k}="), F.col(k)) for k in keys])
    return true_steps.select(F.lit(alertname).alias("alertname"), column("job"), column("instance"), key.alias("alert_key"), "ts", "value")


def _service_down(spark, tables_dir, start, end, step):
    down = _up_down(spark, tables_dir, start, end, step, JOBS).withColumn("value", F.lit(0.0))
    return _steps(down, "ServiceDown", ["job", "instance"])


def _high_error_rate(spark, tables_dir, start, end, step):
    ratio = _error_ratio(spark, tables_dir, 300, start, end, step, [])
    return _steps(alerts.true_where(ratio, lambda v: v > 0.05), "HighErrorRate", [])


def _high_latency(spark, tables_dir, start, end, step):
    p95 = _latency(spark, tables_dir, 300, start, end, step, JOBS, [0.95])
    return _steps(alerts.true_where(p95, lambda v: v > 1), "HighLatency", ["job"])


def _high_consumer_lag(spark, tables_dir, start, end, step):
    total = tsq.sum_by(_consumer_lag(spark, tables_dir, start, end, step), [])
    return _steps(alerts.true_where(total, lambda v: v > 100), "KafkaConsumerLag", [])


RULES = (_service_down, _high_error_rate, _high_latency, _high_consumer_lag)

#: How long each rule's condition must hold before its alert fires, in seconds.
HOLD_SECONDS = {"ServiceDown": 30, "HighErrorRate": 60, "HighLatency": 60, "KafkaConsumerLag": 60}


def hold_seconds():
    return F.element_at(F.create_map(*[F.lit(x) for pair in HOLD_SECONDS.items() for x in pair]), F.col("alertname"))


def true_alert_steps(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    """Every step at which a rule's condition is true: ``(alertname, job, instance, alert_key, ts, value)``."""
    return reduce(DataFrame.unionByName, (rule(spark, tables_dir, start, end, step) for rule in RULES))


def _alert_states(true_steps: DataFrame, start, step) -> DataFrame:
    return alerts.states(true_steps, ["alertname", "alert_key"], start, step, hold_seconds())


def _firing(rule, spark, tables_dir, start, end, step) -> DataFrame:
    return _alert_states(rule(spark, tables_dir, start, end, step), start, step).where(F.col("state") == "firing")


def alert_service_down(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    return _firing(_service_down, spark, tables_dir, start, end, step).select(
        "alertname", "job", "instance", "ts", F.lit("critical").alias("severity"),
        F.concat(F.col("job"), F.lit(" is unavailable")).alias("summary"), "active_since")


def alert_error_rate(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    return _firing(_high_error_rate, spark, tables_dir, start, end, step).select(
        "alertname", "ts", F.lit("warning").alias("severity"), "value", "active_since")


def alert_latency(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    return _firing(_high_latency, spark, tables_dir, start, end, step).select(
        "alertname", "job", "ts", F.lit("warning").alias("severity"),
        F.concat(F.col("job"), F.lit(" p95 latency is high")).alias("summary"), "value", "active_since")


def alert_consumer_lag(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    return _firing(_high_consumer_lag, spark, tables_dir, start, end, step).select(
        "alertname", "ts", F.lit("warning").alias("severity"), "value", "active_since")


def all_alert_states(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    """Pending and firing rows of the four rules: ``(alertname, job, instance, alert_key, ts, state, active_since)``."""
    return _alert_states(true_alert_steps(spark, tables_dir, start, end, step), start, step).drop("value")


def group_alerts(states: DataFrame) -> DataFrame:
    """Firing alerts rolled up by ``(alertname, job, ts)`` with their sorted instances."""
    firing = states.where(F.col("state") == "firing")
    return firing.groupBy("alertname", "job", "ts").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
        F.sort_array(F.collect_set("instance")).alias("instances"))


def alert_groups(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    return group_alerts(all_alert_states(spark, tables_dir, start, end, step))


def evaluate_alert_rules(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP,
                         out_dir: str | None = None) -> DataFrame:
    """All four rules over the grid: writes the states and groups tables, returns transitions."""
    out_dir = out_dir or run_folder(spark, "alerts")
    states = all_alert_states(spark, tables_dir, start, end, step)
    states.write.parquet(f"{out_dir}/alert_states")
    stored = spark.read.parquet(f"{out_dir}/alert_states")
    group_alerts(stored).write.parquet(f"{out_dir}/alert_groups")
    return alerts.transitions(stored.select("alertname", "alert_key", "ts", "state"), start, end, step)


# --- SLI ------------------------------------------------------------------

SLI_SPECS = [
    # name, SLO, failure threshold, comparison
    ("api_availability", 0.99, 0.95, ">="),
    ("api_error_rate", 0.01, 0.05, "<="),
    ("producer_p95_latency_seconds", 2.0, 3.0, "<="),
]


def sli_report(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    """Three verdicts per step; a missing value is 0.0 and NaN fails; the SLO never gates."""
    shares = _request_shares(spark, tables_dir, 120, start, end, step, []).unpivot(
        "ts", [F.col("availability").alias("api_availability"), F.col("error_ratio").alias("api_error_rate")], "name", "value")
    p95 = _latency(spark, tables_dir, 120, start, end, step, ["producer"], [0.95]) \
        .select("ts", F.lit("producer_p95_latency_seconds").alias("name"), "value")
    values = shares.unionByName(p95)
    specs = F.array(*[
        F.struct(F.lit(n).alias("name"), F.lit(s).alias("slo"), F.lit(t).alias("failure_threshold"),
                 F.lit(c).alias("comparison"))
        for n, s, t, c in SLI_SPECS
    ])
    cells = time_grid(spark, start, end, step).select("ts", F.explode(specs).alias("_s")).select("ts", "_s.*")
    joined = cells.join(values, ["ts", "name"], "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
    v, thr = F.col("value"), F.col("failure_threshold")
    passed = F.when(F.isnan(v), F.lit(False)).when(F.col("comparison") == ">=", v >= thr).otherwise(v <= thr)
    return joined.select("ts", "name", "value", "slo", "failure_threshold", "comparison", passed.alias("passed"))


def sli_verdict(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    """Overall verdict per step: passed only if every indicator is, with the names of those that are not."""
    failed = F.collect_set(F.when(~F.col("passed"), F.col("name")))
    names = F.array(*[F.lit(name) for name, *_ in SLI_SPECS])
    steps = sli_report(spark, tables_dir, start, end, step).groupBy("ts").agg(failed.alias("failed"))
    return steps.select("ts", (F.size("failed") == 0).alias("passed"), F.array_intersect(names, "failed").alias("failures"))


# --- dashboards -----------------------------------------------------------

def service_dashboard(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    """Per-service panels as ``(panel, job, label, ts, value)``."""
    def panel(df, name, job, lab):
        return df.select(F.lit(name).alias("panel"), job.alias("job"), lab.alias("label"), "ts", "value")

    thr = throughput(spark, tables_dir, start, end, step)
    err = error_ratio(spark, tables_dir, 300, start, end, step)
    lat = latency_quantiles(spark, tables_dir, 300, start, end, step)
    av = availability(spark, tables_dir, 120, start, end, step)
    rbes = requests_by_endpoint_status(spark, tables_dir, start, end, step)
    up = sample_as_of(spark, tables_dir, "up", start, end, step)
    return (
        panel(thr, "throughput", F.col("job"), F.lit(""))
        .unionByName(panel(err, "error_ratio", F.col("job"), F.lit("")))
        .unionByName(panel(lat, "latency", F.col("job"), F.format_string("p%s", (F.col("quantile") * 100).cast("int"))))
        .unionByName(panel(av, "availability", F.col("job"), F.lit("")))
        .unionByName(panel(rbes, "requests_by_endpoint_status", F.lit(""),
                           F.concat_ws(" ", F.col("endpoint"), F.col("status"))))
        .unionByName(panel(up, "up", tsq.label("job"), tsq.label("instance")))
    )


def infrastructure_dashboard(spark: SparkSession, tables_dir: str, start=START, end=END, step=STEP) -> DataFrame:
    """Infrastructure panels as ``(panel, label, ts, value)``."""
    brokers = tsq.as_of(_keyed(spark, tables_dir, ["kafka_brokers"]), start, end, step, config.LOOKBACK_SECONDS)
    return (
        brokers.select(F.lit("brokers").alias("panel"), F.lit("").alias("label"), "ts", "value")
        .unionByName(consumer_lag(spark, tables_dir, start, end, step)
                     .select(F.lit("consumer_lag").alias("panel"), F.col("topic").alias("label"), "ts",
                             F.col("lag").alias("value")))
        .unionByName(connections_by_state(spark, tables_dir, start, end, step)
                     .select(F.lit("connections").alias("panel"), F.col("state").alias("label"), "ts",
                             F.col("count").alias("value")))
        .unionByName(transaction_rate(spark, tables_dir, start, end, step)
                     .select(F.lit("transaction_rate").alias("panel"), F.col("datname").alias("label"), "ts", "value"))
        .unionByName(cache_hit_ratio(spark, tables_dir, start, end, step)
                     .select(F.lit("cache_hit_ratio").alias("panel"), F.col("datname").alias("label"), "ts", "value"))
    )


# ---------------------------------------------------------------------------
# The same results in SQL over tables registered under their names.

_GRID_BOUNDS = (f"TIMESTAMPTZ '{START.isoformat(sep=' ')}+00'", f"TIMESTAMPTZ '{END.isoformat(sep=' ')}+00'")


def _cumulative_sql(series_cols: str, source: str) -> str:
    s, e = _GRID_BOUNDS
    return f"""
WITH r AS (SELECT * FROM ({source}) x WHERE ts BETWEEN {s} AND {e}),
s AS (SELECT {series_cols}, min(ts) AS first_ts FROM r GROUP BY ALL),
grid AS (SELECT unnest(generate_series({s}, {e}, INTERVAL {STEP} SECOND)) AS t)
SELECT {', '.join('s.' + c.strip() for c in series_cols.split(','))}, g.t AS ts, CAST(count(r.ts) AS DOUBLE) AS value
FROM s JOIN grid g ON g.t >= s.first_ts
LEFT JOIN r ON {' AND '.join(f'r.{c.strip()} = s.{c.strip()}' for c in series_cols.split(','))} AND r.ts <= g.t
GROUP BY ALL
"""


REQUEST_COUNTERS_SQL = _cumulative_sql(
    "job, instance, method, endpoint, status",
    "SELECT DISTINCT request_id, ts, job, instance, method, endpoint, CAST(status AS VARCHAR) AS status "
    "FROM request_log")

ERROR_COUNTERS_SQL = _cumulative_sql(
    "job, instance, method, endpoint, error_type",
    "SELECT request_id, ts, job, instance, method, endpoint, 'http_' || CAST(status AS VARCHAR) AS error_type "
    "FROM (SELECT DISTINCT * FROM request_log) d WHERE status BETWEEN 400 AND 599 "
    "UNION ALL SELECT request_id, ts, job, instance, method, endpoint, exception_type "
    "FROM (SELECT DISTINCT * FROM request_log) d WHERE exception_type IS NOT NULL")

EXACT_LATENCY_PERCENTILES_SQL = """
WITH r AS (SELECT DISTINCT request_id, job, ts, duration_seconds FROM request_log),
b AS (SELECT job, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS block_start, duration_seconds,
             row_number() OVER (PARTITION BY job, floor(epoch_us(ts) / 300000000)
                                ORDER BY duration_seconds, request_id) AS rk,
             count(*) OVER (PARTITION BY job, floor(epoch_us(ts) / 300000000)) AS n
      FROM r),
q AS (SELECT unnest([0.5::DOUBLE, 0.95::DOUBLE, 0.99::DOUBLE]) AS quantile)
SELECT job, block_start, quantile, duration_seconds AS value, CAST(n AS BIGINT) AS requests
FROM b JOIN q ON b.rk = CAST(ceil(q.quantile * b.n) AS BIGINT)
"""
