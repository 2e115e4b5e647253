"""Rebuilding from the topic, and auditing what is stored."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cinepulse import schemas
from cinepulse.operators import store
from cinepulse.plans import audit, recompute

D = dt.date
RANGE = {"start": D(2025, 2, 10), "end": D(2025, 2, 20)}


def test_an_audit_lists_exactly_what_was_changed(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    recompute.recompute_daily_aggregates(spark, tables, **RANGE, store_dir=scratch)
    assert audit.audit_stored_aggregates(spark, tables, **RANGE, store_dir=scratch).count() == 0
    day, name = RANGE["start"], "agg_daily_metrics"
    rows = spark.createDataFrame([r for r in recompute.read_stored(spark, scratch)[name].where(F.col("metric_date") == F.lit(day)).collect()], schemas.DAILY_METRICS)
    dau = rows.where("metric_name = 'DAU'").first()["value"]
    value = F.when(F.col("metric_name") == "DAU", F.col("value") + 1).when(F.col("metric_name") == "VIEW_CONVERSION", math.nan).otherwise(F.col("value") * (1 + 1e-12))
    more = rows.limit(1).withColumn("metric_name", F.lit("OTHER")).withColumn("value", F.lit(5.0))
    changed = rows.withColumn("value", value).where("metric_name <> 'RETENTION_D1'").unionByName(more)
    store.replace_dates(spark, changed, f"{scratch}/{name}", "metric_date", [day])
    found = {r["item"]: (r["stored"], r["recomputed"]) for r in audit.audit_stored_aggregates(spark, tables, **RANGE, store_dir=scratch).collect()}
    assert found.keys() == {"DAU", "VIEW_CONVERSION", "RETENTION_D1", "OTHER"}
    assert found["DAU"] == (dau + 1, dau) and found["OTHER"] == (5.0, None) and found["RETENTION_D1"][0] is None


def test_stored_versions_are_audited_as_readers_see_them(spark, data_dir):
    found = audit.audit_stored_aggregates(spark, os.path.join(data_dir, "sf0.001"), D(2025, 2, 10), D(2025, 2, 10))
    assert {r["table_name"] for r in found.collect()} == set(audit.ITEMS)
