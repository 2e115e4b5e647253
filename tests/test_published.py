import datetime as dt
import json
import os

import pytest

from cinepulse.plans import published
from tests.helpers import assert_same, duck, spark_rows

CASES = [
    ("latest_daily_metrics", published.latest_daily_metrics, published.LATEST_DAILY_METRICS_SQL),
    ("latest_top_movies", published.latest_top_movies, published.LATEST_TOP_MOVIES_SQL),
    ("latest_retention_cohorts", published.latest_retention_cohorts, published.LATEST_RETENTION_COHORTS_SQL),
    ("dau_series", published.dau_series, published.DAU_SERIES_SQL),
    ("conversion_series", published.conversion_series, published.CONVERSION_SERIES_SQL),
    ("top_movies_today", published.top_movies_today, published.TOP_MOVIES_TODAY_SQL),
    ("upsert_by_key", published.upsert_by_key, published.UPSERT_BY_KEY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_publish_serving_is_idempotent(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    serving = os.path.join(scratch, "serving")
    first = spark_rows(published.publish_serving(spark, tables, serving))
    assert_same(published.read_serving_tables(spark, serving)["metrics_daily"], duck(tables),
                published.PUBLISH_SERVING_SQL)
    second = spark_rows(published.publish_serving(spark, tables, serving))
    assert first == second
    top = spark_rows(published.read_serving_tables(spark, serving)["top_movies_daily"]
                     .select("metric_date", "rank", "movie_id", "views", "computed_at"))
    assert top == spark_rows(published.upsert_by_key(spark, tables))


def test_documents_and_export(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    docs = {r["date"]: r.asDict(recursive=True) for r in published.daily_document(spark, tables).collect()}
    assert len(docs) == (dt.date(2025, 3, 31) - dt.date(2025, 2, 3)).days + 1
    empty = docs["2025-03-31"]
    assert empty["metrics"] == [] and empty["top_movies"] == [] and empty["retention_cohort"] == []
    day = docs["2025-02-04"]
    names = [m["metric_name"] for m in day["metrics"]]
    assert names == sorted(names)
    ranks = [t["rank"] for t in day["top_movies"]]
    assert ranks == sorted(ranks) and ranks[0] == 1
    assert day["metrics"][0]["computed_at"].endswith("+00:00")

    manifest = published.export_daily_documents(spark, tables, out_dir=scratch).collect()
    assert len(manifest) == len(docs)
    for row in manifest:
        path = os.path.join(scratch, row["key"])
        assert row["key"] == f"daily/{row['date']}/aggregates.json"
        assert os.path.getsize(path) == row["bytes"]
        with open(path, encoding="utf-8") as fh:
            parsed = json.load(fh)
        assert parsed["date"] == row["date"]
        want = docs[row["date"]]
        for part in ("metrics", "top_movies", "retention_cohort"):
            assert parsed[part] == want[part]
    # A second export overwrites the same keys.
    again = published.export_daily_documents(spark, tables, out_dir=scratch).collect()
    assert sorted(r["key"] for r in again) == sorted(r["key"] for r in manifest)


def test_replace_dates(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    con = duck(tables)
    listed = [dt.date(2025, 2, 3), dt.date(2025, 2, 4), dt.date(2025, 4, 30)]
    out = published.replace_dates(spark, tables, listed, out_dir=scratch)
    sql = """
    SELECT metric_date, rank, movie_id, views, computed_at FROM agg_top_movies_daily
    WHERE metric_date NOT IN (DATE '2025-02-03', DATE '2025-02-04')
    UNION ALL
    SELECT metric_date, rank, movie_id, views, computed_at FROM agg_top_movies_daily t
    WHERE metric_date IN (DATE '2025-02-03', DATE '2025-02-04')
      AND computed_at = (SELECT max(computed_at) FROM agg_top_movies_daily u WHERE u.metric_date = t.metric_date)
    """
    assert_same(out, con, sql)
