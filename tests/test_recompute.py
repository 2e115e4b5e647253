"""Hand-sized viewer events with known answers, run through the recompute jobs."""

import datetime as dt
import os

import pytest

from cinepulse import schemas
from cinepulse.operators import first_starts
from cinepulse.plans import recompute, viewer
from tests.helpers import spark_rows

D = dt.date


def T(day, hh=0, mm=0, ss=0, ms=0):
    return dt.datetime(2024, 1, day, hh, mm, ss, ms * 1000)


ROWS = [
    # user, movie, type, time, progress
    ("u1", "m1", "VIEW_STARTED", T(1, 10), 0),
    ("u1", "m1", "VIEW_FINISHED", T(1, 11), 1200),
    ("u2", "m2", "VIEW_STARTED", T(1, 23, 59, 59, 999), 0),
    ("u3", "m10", "VIEW_STARTED", T(1, 12), 0),
    ("u4", "m3", "LIKED", T(1, 12), 0),
    ("u4", "", "SEARCHED", T(1, 13), 0),
    ("u2", "m2", "VIEW_FINISHED", T(2, 0), 600),
    ("u1", "", "SEARCHED", T(2, 9), 0),
    ("u4", "m3", "VIEW_STARTED", T(2, 9), 0),
    ("u3", "m10", "VIEW_FINISHED", T(2, 10), 300),
    ("u1", "m1", "VIEW_STARTED", T(8, 8), 0),
    ("u2", "m2", "LIKED", T(9, 8), 0),
]


def _raw(rows, ingested=None):
    out = []
    for i, (user, movie, etype, ts, progress) in enumerate(rows):
        out.append((ts.date(), f"00000000-0000-4000-8000-{i:012d}", user, movie, etype, ts, "TV",
                    f"s-{user}", progress, "q" if etype == "SEARCHED" else None,
                    ingested or ts + dt.timedelta(seconds=1)))
    return out


@pytest.fixture(scope="module")
def fixture_dir(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _raw(ROWS)
    # Row 1 again with a later ingestion time: a redelivered copy.
    first = list(rows[0])
    first[-1] = T(3)
    rows.append(tuple(first))
    spark.createDataFrame(rows, schemas.RAW_EVENT).coalesce(1).write.parquet(
        os.path.join(folder, "movie_events_raw.parquet"))
    return folder


def _metric_map(df):
    return {(r["metric_date"], r["metric_name"]): r["value"] for r in df.collect()}


def test_daily_metrics_edge_cases(spark, fixture_dir):
    got = _metric_map(viewer.daily_metrics(spark, fixture_dir, D(2024, 1, 1), D(2024, 1, 9), T(20)))
    assert len(got) == 45
    assert got[(D(2024, 1, 1), "DAU")] == 4
    assert got[(D(2024, 1, 1), "AVG_FINISH_PROGRESS")] == 1200
    assert got[(D(2024, 1, 1), "VIEW_CONVERSION")] == pytest.approx(1 / 3)
    assert got[(D(2024, 1, 1), "RETENTION_D1")] == 1
    assert got[(D(2024, 1, 1), "RETENTION_D7")] == pytest.approx(1 / 3)
    assert got[(D(2024, 1, 2), "DAU")] == 4
    assert got[(D(2024, 1, 2), "AVG_FINISH_PROGRESS")] == 450
    assert got[(D(2024, 1, 2), "VIEW_CONVERSION")] == 2
    assert got[(D(2024, 1, 2), "RETENTION_D1")] == 0
    for name in schemas.METRIC_NAMES:
        assert got[(D(2024, 1, 5), name)] == 0
    assert got[(D(2024, 1, 8), "DAU")] == 1 and got[(D(2024, 1, 9), "DAU")] == 1


def test_ranking_and_curve(spark, fixture_dir):
    top = spark_rows(viewer.top_movies(spark, fixture_dir, D(2024, 1, 1), D(2024, 1, 9)))
    assert top == [
        (D(2024, 1, 1), 1, "m1", 1), (D(2024, 1, 1), 2, "m10", 1), (D(2024, 1, 1), 3, "m2", 1),
        (D(2024, 1, 1), 4, "m3", 0), (D(2024, 1, 2), 1, "m3", 1), (D(2024, 1, 2), 2, "m10", 0),
        (D(2024, 1, 2), 3, "m2", 0), (D(2024, 1, 8), 1, "m1", 1), (D(2024, 1, 9), 1, "m2", 0),
    ]
    curve = spark_rows(viewer.retention_curve(spark, fixture_dir, D(2024, 1, 1), D(2024, 1, 9), T(20))
                       .select("cohort_date", "day_number", "users_returned", "cohort_size"))
    assert curve == [(D(2024, 1, 1), 0, 3, 3), (D(2024, 1, 1), 1, 3, 3), (D(2024, 1, 1), 7, 1, 3),
                     (D(2024, 1, 2), 0, 1, 1)]
    heat = {r["cohort_date"]: r for r in viewer.retention_heatmap(spark, fixture_dir, D(2024, 1, 9)).collect()}
    row = heat[D(2024, 1, 1)]
    assert [row[f"day_{n}"] for n in range(8)] == [100.0, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 33.3]


def test_recompute_is_repeatable_and_backfills(spark, fixture_dir, scratch):
    store_dir = os.path.join(scratch, "aggs")
    summary = recompute.recompute_daily_aggregates(spark, fixture_dir, D(2024, 1, 1), D(2024, 1, 9), T(20),
                                                   store_dir=store_dir)
    rows = {r["metric_date"]: r for r in summary.collect()}
    assert rows[D(2024, 1, 1)]["processed_rows"] == 7  # six rows plus the redelivered copy
    assert rows[D(2024, 1, 1)]["metrics_rows"] == 5 and rows[D(2024, 1, 5)]["metrics_rows"] == 5
    assert rows[D(2024, 1, 1)]["top_movies_rows"] == 4 and rows[D(2024, 1, 5)]["top_movies_rows"] == 0
    assert rows[D(2024, 1, 1)]["cohort_rows"] == 3 and rows[D(2024, 1, 2)]["cohort_rows"] == 1
    first = {k: spark_rows(v) for k, v in recompute.read_stored(spark, store_dir).items()}
    recompute.recompute_daily_aggregates(spark, fixture_dir, D(2024, 1, 1), D(2024, 1, 9), T(20),
                                         store_dir=store_dir)
    again = {k: spark_rows(v) for k, v in recompute.read_stored(spark, store_dir).items()}
    assert first == again

    # A late start by u4 on 01-01 moves u4 from the 01-02 cohort to 01-01.
    late_dir = os.path.join(scratch, "late")
    rows = _raw(ROWS) + _raw([("u4", "m3", "VIEW_STARTED", T(1, 14), 0)], ingested=T(10))
    spark.createDataFrame(rows, schemas.RAW_EVENT).write.parquet(os.path.join(late_dir, "movie_events_raw.parquet"))
    affected = {r["metric_date"]: r["reason"] for r in
                recompute.late_event_backfill(spark, late_dir, T(10), T(21), store_dir=store_dir).collect()}
    assert affected[D(2024, 1, 1)] == "event_date"
    assert affected[D(2024, 1, 2)] == "cohort_move"
    cohorts = spark_rows(recompute.read_stored(spark, store_dir)["agg_retention_cohort_daily"]
                         .select("cohort_date", "day_number", "users_returned", "cohort_size"))
    assert (D(2024, 1, 1), 0, 4, 4) in cohorts
    assert not [c for c in cohorts if c[0] == D(2024, 1, 2)]
    served = spark_rows(spark.read.parquet(f"{store_dir}/_serving/retention_cohort_daily")
                        .select("cohort_date", "day_number", "users_returned", "cohort_size"))
    assert set(cohorts) < set(served)  # publishing updates rows and deletes none, so the former cohort stays


def test_purge_rewrites_one_date(spark, fixture_dir, scratch):
    fact = recompute.purge_user_events(spark, fixture_dir, "u4", D(2024, 1, 2), T(22),
                                       fact_dir=os.path.join(scratch, "fact"),
                                       store_dir=os.path.join(scratch, "aggs"))
    rows = spark_rows(fact.select("user_id", "event_date"))
    assert ("u4", D(2024, 1, 2)) not in rows
    assert ("u4", D(2024, 1, 1)) in rows
    assert len(rows) == 13 - 1
    stored = recompute.read_stored(spark, os.path.join(scratch, "aggs"))
    cohorts = spark_rows(stored["agg_retention_cohort_daily"].select("cohort_date", "day_number"))
    assert not [c for c in cohorts if c[0] == D(2024, 1, 2)]
    served = spark.read.parquet(os.path.join(scratch, "aggs", "_serving", "retention_cohort_daily"))
    assert spark_rows(served.select("cohort_date", "day_number")) == cohorts


def test_first_starts_follow_arrivals_newer_copies_and_purges(spark, scratch):
    """The stored table equals one built from all rows after every change, and reports exactly who moved."""
    start = lambda user, day, kind="VIEW_STARTED", ingested=None, n=0: (
        D(2024, 1, day), f"id-{user}-{day}-{n}", user, "m", kind, T(day, 9), "TV", "s", 0, None, ingested or T(day, 10))
    early = [start(u, d) for u, d in (("a", 5), ("a", 7), ("b", 5), ("c", 6), ("e", 8), ("f", 5), ("f", 9))]
    late = [start("a", 3, ingested=T(20)), start("b", 5, "LIKED", T(20)), start("c", 9, ingested=T(20)), start("d", 6, ingested=T(21)),
            start("f", 5, "VIEW_PAUSED", T(21)), start("g", 4, "LIKED", T(20))]
    spark.createDataFrame(early + late, schemas.RAW_EVENT).write.parquet(f"{scratch}/movie_events_raw.parquet")
    moved = recompute.refresh_first_starts(spark, scratch, T(15), "e", D(2024, 1, 8), f"{scratch}/firsts")
    assert spark_rows(moved) == sorted([
        ("a", D(2024, 1, 5), D(2024, 1, 3)), ("b", D(2024, 1, 5), None), ("d", None, D(2024, 1, 6)), ("e", D(2024, 1, 8), None), ("f", D(2024, 1, 5), D(2024, 1, 9))],
        key=repr)
    stored = spark_rows(first_starts.read_first_starts(spark, f"{scratch}/firsts"))
    assert stored == [("a", D(2024, 1, 3)), ("c", D(2024, 1, 6)), ("d", D(2024, 1, 6)), ("f", D(2024, 1, 9))]
    assert recompute.refresh_first_starts(spark, scratch, T(15), "e", D(2024, 1, 8), f"{scratch}/firsts").count() == 0
    assert spark_rows(first_starts.read_first_starts(spark, f"{scratch}/firsts")) == stored


def test_first_starts_are_the_same_in_many_tasks_and_with_everyone_looked_up(spark, scratch, monkeypatch):
    monkeypatch.setattr(first_starts, "EVENTS_PER_TASK", 1)
    monkeypatch.setattr(first_starts, "FEW_USERS", 0)
    test_first_starts_follow_arrivals_newer_copies_and_purges(spark, scratch)


def test_one_day_from_stored_first_starts_equals_one_from_all_history(spark, data_dir, scratch):
    tables, day = os.path.join(data_dir, "sf0.001"), D(2025, 3, 5)
    first_starts.build_first_starts(recompute.raw_events(spark, tables), f"{scratch}/firsts")
    recompute.recompute_daily_aggregates(spark, tables, day, day, T(20), f"{scratch}/all")
    recompute.recompute_daily_aggregates(spark, tables, day, day, T(20), f"{scratch}/day", first_starts_dir=f"{scratch}/firsts")
    whole, single = (recompute.read_stored(spark, f"{scratch}/{name}") for name in ("all", "day"))
    assert all(spark_rows(single[name]) == spark_rows(whole[name]) != [] for name in whole)
