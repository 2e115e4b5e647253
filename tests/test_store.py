"""Replacing dates of a stored table, and batches without accepted or rejected rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cinepulse.operators import store

DAYS = [dt.date(2025, 3, d) for d in (1, 2, 3)]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replacing_one_date_keeps_the_others(spark, scratch, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        path = f"{scratch}/table"
        store.append(spark.createDataFrame([(d, n) for d in DAYS for n in range(3)], "day date, n int"), path, "day")
        store.replace_dates(spark, spark.createDataFrame([(DAYS[1], 7)], "day date, n int"), path, "day", DAYS[1:])
        rows = sorted((r["day"], r["n"]) for r in spark.read.parquet(path).collect())
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert rows == [(DAYS[0], 0), (DAYS[0], 1), (DAYS[0], 2), (DAYS[1], 7)]


def body(**changes):
    """A made-up post."""
    fields = {"user_id": '"u"', "movie_id": '"m"', "event_type": '"VIEW_STARTED"', "device_type": '"TV"', "session_id": '"s"'} | changes
    return "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items()) + "}"


def posted(spark, *bodies, first=0):
    rows = [(first + k, dt.datetime(2025, 3, 1, 12), text) for k, text in enumerate(bodies)]
    return spark.createDataFrame(rows, "post_id long, received_at timestamp, body string")
