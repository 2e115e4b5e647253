"""Range queries over scraped metric samples.

A series is a metric plus its label map compared as a set of pairs, keyed
here by the JSON text of the sorted pairs. All work is windows partitioned by
that key and a block of time, so that a long series is spread over many tasks.
Samples that the steps of the next block can see are copied there, and nothing
is copied per evaluation step:

* instant look-ups ("latest sample at or before t, at most 5 minutes old")
  give each sample the grid steps between it and the next sample;
* increases give each sample the grid steps whose trailing range it begins or
  ends, after a running, reset-adjusted total has turned the counter into a
  monotone series. What lies between the two is not read again for each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.functions.dates import timestamp_lit

MICROS = 1_000_000

#: Steps are evaluated in blocks of this length at least, in seconds.
BLOCK_SECONDS = 3600


def series_key(labels: Column) -> Column:
    return F.to_json(F.array_sort(F.map_entries(labels)))


def label(name: str) -> Column:
    """A label's value; a missing label reads as the empty string."""
    return F.coalesce(F.element_at(F.col("labels"), F.lit(name)), F.lit(""))


def series(samples: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Samples keyed by series, exact duplicates removed.

    Two samples of one series at the same time keep the greatest value.
    """
    df = samples if metrics is None else samples.where(F.col("metric").isin(metrics))
    keyed = df.withColumn("series_key", F.concat_ws("|", F.col("metric"), series_key(F.col("labels"))))
    return keyed.groupBy("series_key", "ts").agg(
        F.first("metric").alias("metric"),
        F.first(F.map_from_entries(F.array_sort(F.map_entries("labels")))).alias("labels"),
        F.max("value").alias("value"),
    )


def _visible(keyed: DataFrame, start, end, seconds: int) -> DataFrame:
    """Samples that some step of the grid can see; the bounds reach the scan."""
    since = timestamp_lit(start) - F.expr(f"INTERVAL '{int(seconds)}' SECOND")
    return keyed.where((F.col("ts") >= since) & (F.col("ts") <= timestamp_lit(end)))


def _in_blocks(keyed: DataFrame, reach_seconds: int) -> tuple[DataFrame, Column, Column]:
    """Samples with each ``_block`` whose steps can see them, and the block's first and last microsecond."""
    length = max(BLOCK_SECONDS, reach_seconds) * MICROS
    block = lambda micros: F.floor(micros / F.lit(length)).cast("bigint")
    at = F.unix_micros("ts")
    dealt = keyed.withColumn("_block", F.explode(F.array_distinct(F.array(block(at), block(at + reach_seconds * MICROS)))))
    return dealt, F.col("_block") * length, (F.col("_block") + 1) * length - 1


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def as_of(keyed: DataFrame, start, end, step_seconds: int, lookback_seconds: int = 300) -> DataFrame:
    """Each series' latest sample at or before each grid step, if at most ``lookback`` old.

    A sample answers the steps ``t`` with ``ts <= t < next_ts`` and
    ``t <= ts + lookback``; its steps are exploded from that bounded interval,
    so output rows are produced directly without a join.
    """
    keyed, block_start, block_end = _in_blocks(_visible(keyed, start, end, lookback_seconds), lookback_seconds)
    s0 = _micros(timestamp_lit(start))
    e0 = _micros(timestamp_lit(end))
    step = F.lit(step_seconds * MICROS)
    w = Window.partitionBy("series_key", "_block").orderBy("ts")
    nxt = F.lead(_micros(F.col("ts"))).over(w)
    ts_us = _micros(F.col("ts"))
    upper = F.least(F.coalesce(nxt - 1, F.lit(2 ** 62)), ts_us + F.lit(lookback_seconds * MICROS), e0, block_end)
    first_k = F.greatest(F.ceil((F.greatest(ts_us, block_start) - s0) / step), F.lit(0)).cast("bigint")
    last_k = F.floor((upper - s0) / step).cast("bigint")
    return (
        keyed.withColumn("_first_k", first_k).withColumn("_last_k", last_k)
        .where(F.col("_last_k") >= F.col("_first_k"))
        .withColumn("_k", F.explode(F.sequence("_first_k", "_last_k")))
        .select("series_key", "metric", "labels",
                F.timestamp_micros(s0 + F.col("_k") * step).alias("ts"),
                "value", F.col("ts").alias("sample_ts"))
    )


def increase(keyed: DataFrame, start, end, step_seconds: int, range_seconds: int) -> DataFrame:
    """Reset-aware, extrapolated increase of each counter series over ``[t - range, t]``.

    No row where the range holds fewer than two samples. A sample is the range's last one at the steps from its own
    time until the next sample, and the first one at the steps whose range starts after the sample before it.
    """
    keyed, block_start, block_end = _in_blocks(_visible(keyed, start, end, range_seconds), range_seconds)
    w = Window.partitionBy("series_key", "_block").orderBy("ts")
    prev = F.lag("value").over(w)
    step_inc = F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") >= prev, F.col("value") - prev) \
        .otherwise(F.col("value"))
    next_value = F.expr("lead(value) IGNORE NULLS OVER (PARTITION BY series_key, _block ORDER BY ts)")
    at = _micros(F.col("ts"))
    samples = keyed.select(
        "series_key", "_block", "metric", "labels", at.alias("_at"), F.row_number().over(w).alias("_n"), step_inc.alias("_inc"),
        F.coalesce("value", next_value).alias("_v"), F.lag(at).over(w).alias("_before"), F.lead(at).over(w).alias("_after"), "ts",
    ).withColumn("_cum", F.sum("_inc").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    s0, e0 = _micros(timestamp_lit(start)), _micros(timestamp_lit(end))
    step, reach = F.lit(step_seconds * MICROS), F.lit(range_seconds * MICROS)

    until = F.col("_at") + reach
    first_k = lambda since: F.greatest(F.ceil((F.greatest(since, block_start) - s0) / step), F.lit(0)).cast("bigint")
    last_k = lambda last: F.floor((F.least(last, e0, block_end) - s0) / step).cast("bigint")
    samples = samples.withColumns({
        "_ends_from": first_k(F.col("_at")), "_ends_to": last_k(F.least(until, F.col("_after") - 1)),
        "_begins_from": first_k(F.greatest("_at", F.col("_before") + reach + 1)), "_begins_to": last_k(until),
    })

    def steps(name: str, is_last: bool) -> Column:
        found = F.transform(F.sequence(f"{name}_from", f"{name}_to"), lambda k: F.struct(k.alias("k"), F.lit(is_last).alias("is_last")))
        return F.when(F.col(f"{name}_from") <= F.col(f"{name}_to"), found).otherwise(F.array().cast("array<struct<k:bigint,is_last:boolean>>"))

    ends = F.concat(steps("_ends", True), steps("_begins", False))
    by_step = Window.partitionBy("series_key", "_block").orderBy("_k", "_is_last")
    looked = (
        samples.withColumn("_end", F.explode(ends)).withColumn("_k", F.col("_end.k")).withColumn("_is_last", F.col("_end.is_last"))
        .select("series_key", "metric", "labels", "_is_last", (s0 + F.col("_k") * step).alias("_t"),
                F.col("_at").alias("last_t"), F.col("_cum").alias("last_cum"), F.col("_n").alias("last_n"),
                F.lag(F.struct("_at", "_cum", "_n", "_v")).over(by_step).alias("_first"))
        .where("_is_last").withColumn("n", F.col("last_n") - F.col("_first._n") + 1).where("n >= 2")
        .withColumns({"first_t": F.col("_first._at"), "first_cum": F.col("_first._cum"), "first_v": F.col("_first._v")})
    )
    # Each quantity is a column of its own: written as one expression, they repeat each other many times over.
    seconds = lambda micros: micros / F.lit(float(MICROS))
    looked = looked.withColumns({
        "delta": F.col("last_cum") - F.col("first_cum"), "span": seconds(F.col("last_t") - F.col("first_t")),
        "head": seconds(F.col("first_t") - (F.col("_t") - reach)), "tail": seconds(F.col("_t") - F.col("last_t")),
    }).withColumn("gap", F.col("span") / (F.col("n") - 1))
    near = lambda c: F.when(F.col(c) >= F.col("gap") * 1.1, F.col("gap") / 2).otherwise(F.col(c))
    looked = looked.withColumns({"head": near("head"), "tail": near("tail")})
    head = F.when(F.col("delta") > 0, F.least("head", F.col("span") * F.col("first_v") / F.col("delta"))).otherwise(F.col("head"))
    value = F.col("delta") * (F.col("span") + head + F.col("tail")) / F.col("span")
    return looked.select("series_key", "metric", "labels", F.timestamp_micros("_t").alias("ts"),
                         value.alias("value"))


def rate(keyed: DataFrame, start, end, step_seconds: int, range_seconds: int) -> DataFrame:
    inc = increase(keyed, start, end, step_seconds, range_seconds)
    return inc.withColumn("value", F.col("value") / F.lit(float(range_seconds)))


def sum_by(df: DataFrame, labels: list[str], value: str = "value") -> DataFrame:
    """``sum by (labels)`` at each step; a missing label groups as ''."""
    return df.groupBy("ts", *[label(n).alias(n) for n in labels]).agg(F.sum(value).alias(value))


def le_value(le: Column) -> Column:
    return F.when(le == F.lit("+Inf"), F.lit(float("inf"))).otherwise(le.try_cast("double"))


def histogram_quantiles(bucket_rates: DataFrame, group: list[str], quantiles: list[float]) -> DataFrame:
    """Interpolated quantiles from cumulative bucket rates ``(group..., ts, le, value)``.

    Per group and step the buckets (a dozen bounds) are gathered into one
    sorted array and each quantile is read with array functions: the first
    bucket whose rate reaches ``q * total`` is interpolated linearly from the
    previous bound; in the ``+Inf`` bucket the highest finite bound is
    returned; a total of 0 gives NaN.
    """
    per = bucket_rates.where(le_value(F.col("le")).isNotNull()).groupBy(*group, "ts").agg(
        F.array_sort(F.collect_list(F.struct(le_value(F.col("le")).alias("le"),
                                             F.col("value").alias("rate")))).alias("b"))
    out = []
    for q in quantiles:
        last = F.element_at(F.col("b"), -1)
        total = F.when(last["le"] == F.lit(float("inf")), last["rate"])
        rank = F.lit(q) * total
        idx = F.array_position(F.transform(F.col("b"), lambda x: x["rate"] >= rank), True).cast("int")
        bucket = F.element_at(F.col("b"), F.greatest(idx, F.lit(1)))
        prev = F.when(idx > 1, F.element_at(F.col("b"), F.greatest(idx - 1, F.lit(1))))
        lower = F.coalesce(prev["le"], F.lit(0.0))
        below = F.coalesce(prev["rate"], F.lit(0.0))
        interp = lower + (bucket["le"] - lower) * F.try_divide(rank - below, bucket["rate"] - below)
        finite_top = F.element_at(F.col("b"), -2)["le"]
        value = (
            F.when(total.isNull() | (F.size("b") < 2) | F.isnan(total) | (total == 0), F.lit(float("nan")))
            .when(bucket["le"] == F.lit(float("inf")), finite_top)
            .otherwise(interp)
        )
        out.append(F.struct(F.lit(q).alias("quantile"), value.cast("double").alias("value")))
    return per.select(*group, "ts", F.explode(F.array(*out)).alias("_q")).select(
        *group, "ts", F.col("_q.quantile").alias("quantile"), F.col("_q.value").alias("value"))
