"""Range queries over made-up samples in plain Python, one step at a time, as the telemetry jobs define them."""

import math
import random
from collections import defaultdict

BUCKETS = (0.1, 1.0, 5.0, math.inf)
INFRASTRUCTURE = {
    "kafka_brokers": [{}], "kafka_consumergroup_lag": [{"consumergroup": g, "topic": "movie-events", "partition": str(p)} for g in ("clickhouse-movie-events", "other") for p in range(2)],
    "pg_stat_activity_count": [{"datname": d, "state": s} for d in "ab" for s in ("active", "idle")]}
DATABASE = ("pg_stat_database_xact_commit", "pg_stat_database_xact_rollback", "pg_stat_database_blks_hit", "pg_stat_database_blks_read")


def made_up_samples(seconds):
    """Rows (metric, labels, second, value): three services with failures, restarts and gaps, and their infrastructure."""
    draw, rows = random.Random(5), []

    def counter(metric, labels, rate, reset=None):
        total = draw.randrange(50)
        for at in range(draw.randrange(5), seconds, 5):
            total = 0 if reset and at // 5 == reset // 5 else total + draw.choice(rate)
            if draw.random() > 0.05:
                rows.append((metric, labels, at, float(total)))

    for job in ("producer", "aggregation-service", "export-service", "other"):
        for instance in ("one", "two"):
            own, reset = {"job": job, "instance": instance}, seconds // 2 if instance == "one" else None
            rows += [("up", own, at, float(not (job == "producer" and instance == "one" and 200 < at < 320))) for at in range(2, seconds, 5)]
            for status, rate in (("200", (0, 3, 9)), ("404", (0, 1)), ("503", (0, 0, 1))):
                if (job, status) != ("export-service", "503"):
                    counter("http_requests_total", own | {"method": "GET", "endpoint": "/x", "status": status}, rate, reset)
            if job != "export-service":
                counter("http_request_errors_total", own | {"method": "GET", "endpoint": "/x", "error_type": "http_503"}, (0, 1, 2), reset)
            totals = [0.0] * len(BUCKETS)
            for at in range(3, seconds, 5):
                for k in range(draw.randrange(4), len(BUCKETS)):
                    totals[k] += 1
                rows += [("http_request_duration_seconds_bucket", own | {"le": "+Inf" if b == math.inf else str(b)}, at, t) for b, t in zip(BUCKETS, totals, strict=True)]
    for metric, series in INFRASTRUCTURE.items():
        rows += [(metric, labels, at, float(draw.randrange(90))) for labels in series for at in range(1, seconds, 15)]
    for metric in DATABASE:
        for name in "ab":
            counter(metric, {"datname": name}, (0, 4, 20))
    return rows


class Samples:
    """Looks samples up by series, as lists of (second, value)."""

    def __init__(self, rows):
        self.series = defaultdict(lambda: defaultdict(list))
        for metric, labels, at, value in sorted(rows, key=lambda r: r[2]):
            self.series[metric][tuple(sorted(labels.items()))].append((at, value))

    def latest(self, metric, t):
        """Each series' newest value that is at most five minutes old."""
        for labels, points in self.series[metric].items():
            seen = [v for at, v in points if t - 300 <= at <= t]
            if seen:
                yield dict(labels), seen[-1]

    def increase(self, metric, t, length):
        for labels, points in self.series[metric].items():
            seen = [(at, v) for at, v in points if t - length <= at <= t]
            if len(seen) < 2:
                continue
            delta = sum(b - a if b >= a else b for (_, a), (_, b) in zip(seen, seen[1:], strict=False))
            span = seen[-1][0] - seen[0][0]
            head, tail = seen[0][0] - (t - length), t - seen[-1][0]
            limit = 1.1 * span / (len(seen) - 1)
            head, tail = (x if x < limit else span / (len(seen) - 1) / 2 for x in (head, tail))
            if delta > 0:
                head = min(head, span * seen[0][1] / delta)
            yield dict(labels), delta * (span + head + tail) / span

    def rates(self, metric, t, length, by, where=lambda labels: True):
        """Rates per second, summed by labels."""
        sums = defaultdict(float)
        for labels, value in self.increase(metric, t, length):
            if where(labels):
                sums[tuple(labels.get(k, "") for k in by)] += value / length
        return dict(sums)


def quantile(q, rates):
    """The value that a share ``q`` of requests stay below, from cumulative rates for each of BUCKETS."""
    if not rates[-1]:
        return math.nan
    k = next(k for k, r in enumerate(rates) if r >= q * rates[-1])
    if k == len(BUCKETS) - 1:
        return BUCKETS[k - 1]
    low, below = (BUCKETS[k - 1], rates[k - 1]) if k else (0.0, 0.0)
    return low + (BUCKETS[k] - low) * (q * rates[-1] - below) / (rates[k] - below)
