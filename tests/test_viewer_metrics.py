import os

import pytest

from cinepulse.operators import related
from cinepulse.plans import viewer
from tests.helpers import assert_same, duck

CASES = [
    ("dedupe_events", viewer.dedupe_events, viewer.DEDUPE_EVENTS_SQL),
    ("daily_event_count", viewer.daily_event_count, viewer.DAILY_EVENT_COUNT_SQL),
    ("dau", viewer.dau, viewer.DAU_SQL),
    ("avg_finish_progress", viewer.avg_finish_progress, viewer.AVG_FINISH_PROGRESS_SQL),
    ("view_conversion", viewer.view_conversion, viewer.VIEW_CONVERSION_SQL),
    ("movie_views", viewer.movie_views, viewer.MOVIE_VIEWS_SQL),
    ("top_movies", viewer.top_movies, viewer.TOP_MOVIES_SQL),
    ("viewing_sessions", viewer.viewing_sessions, viewer.VIEWING_SESSIONS_SQL),
    ("audience_dropoff", viewer.audience_dropoff, viewer.AUDIENCE_DROPOFF_SQL),
    ("related_movies", viewer.related_movies, viewer.RELATED_MOVIES_SQL),
    ("first_view_cohorts", viewer.first_view_cohorts, viewer.FIRST_VIEW_COHORTS_SQL),
    ("user_activity_days", viewer.user_activity_days, viewer.USER_ACTIVITY_DAYS_SQL),
    ("cohort_sizes", viewer.cohort_sizes, viewer.COHORT_SIZES_SQL),
    ("retention_curve", viewer.retention_curve, viewer.RETENTION_CURVE_SQL),
    ("retention_d1", viewer.retention_d1, viewer.RETENTION_D1_SQL),
    ("retention_d7", viewer.retention_d7, viewer.RETENTION_D7_SQL),
    ("retention_heatmap", viewer.retention_heatmap, viewer.RETENTION_HEATMAP_SQL),
    ("daily_metrics", viewer.daily_metrics, viewer.DAILY_METRICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_very_active_viewers_are_split_without_changing_the_counts(spark, data_dir, monkeypatch):
    monkeypatch.setattr(related, "CELL_MOVIES", 3)
    tables = os.path.join(data_dir, "sf0.001")
    assert_same(viewer.related_movies(spark, tables), duck(tables), viewer.RELATED_MOVIES_SQL)


def test_approx_dau_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    exact = {r[0]: r[1] for r in viewer.dau(spark, tables).collect()}
    approx = {r[0]: r[1] for r in viewer.approx_daily_active_users(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for day, value in exact.items():
        if value == 0:
            assert approx[day] == 0
        else:
            assert abs(approx[day] - value) <= 0.05 * value
