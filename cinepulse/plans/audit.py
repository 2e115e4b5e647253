"""Compare the stored daily aggregates with fresh results from the stored events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse import config, schemas
from cinepulse.functions.dates import as_date, date_lit
from cinepulse.operators import versions
from cinepulse.plans import recompute
from cinepulse.sources.tables import raw_events, read_table

#: Values may differ by this share of the greater one.
TOLERANCE = 1e-9

#: What tells the values of a date apart in each table, and the value.
ITEMS = {
    "agg_daily_metrics": ("metric_name", "value"),
    "agg_top_movies_daily": ("movie_id", "views"),
    "agg_retention_cohort_daily": ("day_number", "retention_rate"),
}


def differ(a: Column, b: Column) -> Column:
    """Whether two values differ by more than rounding. NaN equals only NaN, and null only null."""
    far = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    infinite = F.greatest(F.abs(a), F.abs(b)) == float("inf")
    return ~a.eqNullSafe(b) & (a.isNull() | b.isNull() | F.isnan(a) | F.isnan(b) | infinite | far)


def listed_values(tables: dict[str, DataFrame]) -> DataFrame:
    """All values of the three tables as ``table_name, date, item, value``; a repeated item keeps its greatest value."""
    parts = []
    for name, rows in tables.items():
        item, value = ITEMS[name]
        parts.append(rows.groupBy(F.lit(name).alias("table_name"), F.col(schemas.AGGREGATE_DATE_COLUMN[name]).alias("date"), F.col(item).cast("string").alias("item"))
                     .agg(F.max(F.col(value).cast("double")).alias("value")))
    return reduce(DataFrame.unionByName, parts)


def current_values(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What readers of the versioned tables see: the newest metrics and cohort cells, and each date's newest ranking."""
    metrics = versions.latest_daily_metrics(stored["agg_daily_metrics"])
    return {
        "agg_daily_metrics": metrics.where((F.col("dimension_key") == "scope") & (F.col("dimension_value") == "all")),
        "agg_top_movies_daily": versions.newest_run(stored["agg_top_movies_daily"], "metric_date"),
        "agg_retention_cohort_daily": versions.latest_retention_cohorts(stored["agg_retention_cohort_daily"]),
    }


def audit_stored_aggregates(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START, end=config.DEFAULT_END,
                            store_dir: str | None = None) -> DataFrame:
    """Every stored value of the dates from ``start`` to ``end`` that is outdated, missing or surplus.

    Returns ``table_name, date, item, stored, recomputed``; a side without the item is null. Right after a recompute of
    the same dates there are no rows. The stored tables are those of ``tables_dir``, or of a recompute's ``store_dir``.
    """
    stored = recompute.read_stored(spark, store_dir) if store_dir else {name: read_table(spark, tables_dir, name) for name in ITEMS}
    inside = {name: rows.where(F.col(schemas.AGGREGATE_DATE_COLUMN[name]).between(date_lit(start), date_lit(end))) for name, rows in stored.items()}
    fresh = recompute.compute_aggregates(raw_events(spark, tables_dir), recompute.date_list(as_date(start), as_date(end)), config.DEFAULT_COMPUTED_AT)
    old, new = (listed_values(t).withColumnRenamed("value", side) for t, side in ((current_values(inside), "stored"), (fresh, "recomputed")))
    return old.join(new, ["table_name", "date", "item"], "full").where(differ(F.col("stored"), F.col("recomputed"))).select(
        "table_name", "date", "item", "stored", "recomputed")
