"""Service metrics computed directly from the request log.

Counters are cumulative per series on a step grid: requests are first counted
per series and step (a partial aggregate), then each series' steps are filled
from its first request to the end of the grid and summed with a running
window. Output size is series x steps, the size of the answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.functions.dates import timestamp_lit
from cinepulse.operators import store

MICROS = 1_000_000

# Upper bounds of the request-duration histogram, in seconds, then +Inf.
LATENCY_BUCKETS = ["0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1.0", "2.5", "5.0", "10.0", "+Inf"]

SERIES = ["job", "instance", "method", "endpoint"]


def distinct_requests(log: DataFrame) -> DataFrame:
    """A repeated log line (same ``request_id``) counts once."""
    return log.dropDuplicates(["request_id"])


def _step_index(ts: Column, start, step_seconds: int) -> Column:
    """Index of the first grid step at or after ``ts``."""
    s0 = F.unix_micros(timestamp_lit(start))
    return F.ceil((F.unix_micros(ts) - s0) / F.lit(step_seconds * MICROS)).cast("bigint")


def cumulative(counts: DataFrame, keys: list[str], start, end, step_seconds: int) -> DataFrame:
    """Running totals per series on the grid, from the series' first step to ``end``.

    ``counts`` holds ``(keys..., _k, n)`` with ``_k`` the step index.
    """
    s0 = F.unix_micros(timestamp_lit(start))
    e_k = F.floor((F.unix_micros(timestamp_lit(end)) - s0) / F.lit(step_seconds * MICROS)).cast("bigint")
    firsts = counts.groupBy(*keys).agg(F.min("_k").alias("_k0")).where(F.col("_k0") <= e_k)
    steps = firsts.select(*keys, F.explode(F.sequence("_k0", e_k)).alias("_k"))
    filled = steps.join(counts, [*keys, "_k"], "left").fillna(0, subset=["n"])
    w = Window.partitionBy(*keys).orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        *keys,
        F.timestamp_micros(s0 + F.col("_k") * F.lit(step_seconds * MICROS)).alias("ts"),
        F.sum("n").over(w).cast("double").alias("value"),
    )


def _in_grid(log: DataFrame, start, end) -> DataFrame:
    return log.where(F.col("ts").between(timestamp_lit(start), timestamp_lit(end)))


def request_counters(log: DataFrame, start, end, step_seconds: int) -> DataFrame:
    keys = [*SERIES, "status"]
    counts = (
        distinct_requests(_in_grid(log, start, end))
        .withColumn("status", F.col("status").cast("string"))
        .groupBy(*keys, _step_index(F.col("ts"), start, step_seconds).alias("_k"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return cumulative(counts, keys, start, end, step_seconds)


def error_types(status: Column, exception: Column) -> Column:
    """Zero, one or two error labels of a request: ``http_<status>`` and the exception class."""
    http = F.when(status.between(400, 599), F.concat(F.lit("http_"), status.cast("string")))
    return F.filter(F.array(http, exception), lambda x: x.isNotNull())


def error_counters(log: DataFrame, start, end, step_seconds: int) -> DataFrame:
    keys = [*SERIES, "error_type"]
    counts = (
        distinct_requests(_in_grid(log, start, end))
        .select(*SERIES, "ts", F.explode(error_types(F.col("status"), F.col("exception_type"))).alias("error_type"))
        .groupBy(*keys, _step_index(F.col("ts"), start, step_seconds).alias("_k"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return cumulative(counts, keys, start, end, step_seconds)


def latency_histogram(log: DataFrame, start, end, step_seconds: int) -> DataFrame:
    """Cumulative ``le`` buckets; every bucket series starts with the base series."""
    per_step = (
        distinct_requests(_in_grid(log, start, end))
        .groupBy(*SERIES, _step_index(F.col("ts"), start, step_seconds).alias("_k"))
        .agg(*[
            F.count_if(F.lit(True) if le == "+Inf" else F.col("duration_seconds") <= F.lit(float(le)))
            .alias(f"b{i}") for i, le in enumerate(LATENCY_BUCKETS)
        ])
    )
    long = per_step.unpivot([*SERIES, "_k"], [F.col(f"b{i}").alias(le) for i, le in enumerate(LATENCY_BUCKETS)],
                            "le", "n")
    return cumulative(long, [*SERIES, "le"], start, end, step_seconds)


def _blocks(log: DataFrame, block_seconds: int) -> DataFrame:
    b = F.lit(block_seconds * MICROS)
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / b).cast("bigint") * b)
    return distinct_requests(log).withColumn("block_start", start)


#: Ranges that a span of durations is cut into while a rank is narrowed down, and how many durations may then be sorted.
RANGES, SORTED_DURATIONS = 1000, 100_000

#: Tables of up to so many rows are sent to every task.
SMALL_TABLE = 200_000


def _narrowed(values: DataFrame, targets: DataFrame) -> DataFrame:
    """Cut each target's range into RANGES and keep the one that holds its rank."""
    block = ["job", "block_start", "low", "high"]
    part = F.least(F.floor((F.col("duration_seconds") - F.col("low")) / (F.col("high") - F.col("low")) * RANGES), F.lit(RANGES - 1))
    counted = values.join(_small(targets.select(*block).distinct()), ["job", "block_start"]).where(F.col("duration_seconds").between(F.col("low"), F.col("high"))) \
        .groupBy(*block, part.alias("part")).agg(
            F.count(F.lit(1)).alias("count"), F.min("duration_seconds").alias("least"), F.max("duration_seconds").alias("most"))
    earlier = Window.partitionBy(*block).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # RANGES rows at most
    placed = counted.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    holds = (F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("count"))
    return targets.drop("inside").join(placed, block).where(holds).select(
        "job", "block_start", "requests", "quantile", (F.col("rank") - F.col("before")).alias("rank"),
        F.col("least").alias("low"), F.col("most").alias("high"), F.col("count").alias("inside"))


def _small(rows: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it has few rows."""
    return F.broadcast(rows) if rows.limit(SMALL_TABLE + 1).count() <= SMALL_TABLE else rows


def exact_latency_percentiles(log: DataFrame, block_seconds: int = 300, quantiles=(0.5, 0.95, 0.99)) -> DataFrame:
    """Smallest duration with at least ``ceil(q*n)`` of the block's durations at or below it.

    Each rank is narrowed down: the durations of a block are counted in ranges, which adds up within tasks first, and
    the range that holds the rank is cut again, until few durations are left or all are equal. Only those are sorted,
    so no task reads a whole block.
    """
    values = store.materialise(_blocks(log, block_seconds).select("job", "block_start", "duration_seconds"))
    sizes = values.groupBy("job", "block_start").agg(
        F.count(F.lit(1)).alias("requests"), F.min("duration_seconds").alias("low"), F.max("duration_seconds").alias("high"))
    wanted = F.explode(F.array(*[F.lit(q) for q in quantiles])).alias("quantile")
    targets = store.materialise(sizes.select("job", "block_start", "requests", "low", "high", wanted).select(
        "job", "block_start", "requests", "quantile", F.ceil(F.col("quantile") * F.col("requests")).cast("bigint").alias("rank"),
        "low", "high", F.col("requests").alias("inside")))
    many = (F.col("inside") > SORTED_DURATIONS) & (F.col("low") < F.col("high")) & (F.col("high") < float("inf"))
    while not targets.where(many).isEmpty():
        targets = store.materialise(targets.where(~many).unionByName(_narrowed(values, targets.where(many))))
    ranges = ["job", "block_start", "low", "high"]
    left = values.join(_small(targets.where("low < high").select(*ranges).distinct()), ["job", "block_start"]) \
        .where(F.col("duration_seconds").between(F.col("low"), F.col("high")))
    ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy(*ranges).orderBy("duration_seconds")).cast("bigint"))
    found = targets.join(ranked, [*ranges, "rank"]).unionByName(targets.where("low = high").withColumn("duration_seconds", F.col("low")))
    return found.select("job", "block_start", "quantile", F.col("duration_seconds").alias("value"), F.col("requests").cast("bigint"))


def approx_latency_percentiles(log: DataFrame, block_seconds: int = 300, quantiles=(0.5, 0.95, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Sketch-based quantiles: values from the block within ``1/accuracy`` rank error.

    The sketch merges map-side, so a busy block never gathers in one place.
    """
    qs = list(quantiles)
    agg = _blocks(log, block_seconds).groupBy("job", "block_start").agg(
        F.percentile_approx("duration_seconds", qs, accuracy).alias("_v"),
        F.count(F.lit(1)).alias("requests"))
    return agg.select("job", "block_start", "requests",
                      F.posexplode("_v").alias("_i", "value")).select(
        "job", "block_start", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("quantile"),
        "value", F.col("requests").cast("bigint"))


WINDOW_SECONDS, SLIDE_SECONDS = (60, 120, 300, 600), 5
WINDOW_COUNTS = ["requests", "errors", "raised", "slow"]

#: Slides that one task counts windows over, so that a busy job is spread over many tasks.
SPAN = 720


def slide_of(ts: Column, slide_seconds: int = SLIDE_SECONDS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(slide_seconds * MICROS)).cast("bigint")


def slide_counts() -> list[Column]:
    """What is counted per job and slide."""
    return [F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"),
            F.count("exception_type").alias("raised"), F.count_if(F.col("duration_seconds") > 1).alias("slow")]


def windows_of(slides: DataFrame, changed: DataFrame | None = None, sizes=WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Counts per job in sliding windows from counts per ``job`` and ``slide``; a window has one request at least.

    Each window sums the slides it covers with a range frame, so no request is copied per window. Slides are dealt
    into spans, and those at the start of a span also count for windows that begin in the one before. With
    ``changed`` (``job``, ``slide``), only spans with windows over those slides are returned.
    """
    reach = max(sizes) // slide_seconds - 1
    spans = lambda slide: F.explode(F.array_distinct(F.array(F.floor(slide / SPAN), F.floor((slide - reach) / SPAN)))).alias("span")
    dealt = slides.select("job", "slide", *WINDOW_COUNTS, spans(F.col("slide")))
    if changed is not None:
        dealt = dealt.join(changed.select("job", spans(F.col("slide"))).distinct(), ["job", "span"], "left_semi")
    found = []
    for size in sizes:
        n = size // slide_seconds
        begins = F.explode(F.sequence(F.greatest(F.col("slide") - (n - 1), F.col("span") * SPAN), F.least(F.col("slide"), (F.col("span") + 1) * SPAN - 1)))
        here = dealt.where(F.col("slide") - (n - 1) < (F.col("span") + 1) * SPAN)
        starts = here.select("job", "span", begins.alias("slide")).distinct().withColumn("starts", F.lit(True))
        frame = Window.partitionBy("job", "span").orderBy("slide").rangeBetween(0, n - 1)
        counted = here.unionByName(starts, allowMissingColumns=True).select("job", "slide", "starts", *[F.sum(c).over(frame).alias(c) for c in WINDOW_COUNTS])
        found.append(counted.where("starts").select(
            "job", F.lit(size).cast("int").alias("window_seconds"), F.timestamp_micros(F.col("slide") * (slide_seconds * MICROS)).alias("window_start"),
            *[F.col(c).cast("bigint").alias(c) for c in WINDOW_COUNTS]))
    return reduce(DataFrame.unionByName, found)


def service_windows(log: DataFrame) -> DataFrame:
    """Exact counts per job in sliding windows ``[w, w + size)`` over a whole request log."""
    return windows_of(distinct_requests(log).groupBy("job", slide_of(F.col("ts")).alias("slide")).agg(*slide_counts()))
