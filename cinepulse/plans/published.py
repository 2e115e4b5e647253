"""Jobs over the stored, versioned aggregates: current values, serving tables,
dashboard series and the daily JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse import config, schemas
from cinepulse.functions.dates import as_date, date_lit
from cinepulse.operators import documents, store, versions
from cinepulse.session import run_folder
from cinepulse.sources.tables import read_table

S, E = config.DEFAULT_START.isoformat(), config.DEFAULT_END.isoformat()


def _metrics(spark, tables_dir):
    return read_table(spark, tables_dir, "agg_daily_metrics")


def _top(spark, tables_dir):
    return read_table(spark, tables_dir, "agg_top_movies_daily")


def _cohorts(spark, tables_dir):
    return read_table(spark, tables_dir, "agg_retention_cohort_daily")


def latest_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_daily_metrics(_metrics(spark, tables_dir))


def latest_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_top_movies(_top(spark, tables_dir))


def latest_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_retention_cohorts(_cohorts(spark, tables_dir))


def _series(spark, tables_dir, name):
    return latest_daily_metrics(spark, tables_dir).where(F.col("metric_name") == F.lit(name))


def dau_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard line of the current DAU per date."""
    return _series(spark, tables_dir, "DAU").select(F.col("metric_date").alias("time"), "value")


def conversion_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard line of current view conversion per date, in percent."""
    return _series(spark, tables_dir, "VIEW_CONVERSION").select(
        F.col("metric_date").alias("time"), (F.col("value") * 100.0).alias("conversion_percent"))


def top_movies_today(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The newest run's ranking of ``as_of`` (default: the latest stored date)."""
    top = _top(spark, tables_dir)
    if as_of is None:
        day = top.agg(F.max("metric_date").alias("metric_date"))
        # One row: the latest date.
        rows = top.join(F.broadcast(day), "metric_date")
    else:
        rows = top.where(F.col("metric_date") == date_lit(as_of))
    newest = versions.newest_run(rows, "metric_date")
    return newest.select(F.col("rank").cast("int").alias("rank"), "movie_id", F.col("views").cast("bigint"))


def upsert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking versions applied oldest first as upserts keyed by (date, rank)."""
    return versions.serving_top_movies(_top(spark, tables_dir)).select(
        "metric_date", "rank", "movie_id", "views", "computed_at")


def serving_state(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three serving tables as upserting every stored version would leave them."""
    metrics = versions.serving_metrics(_metrics(spark, tables_dir)).withColumnRenamed("value", "value_numeric")
    top = versions.serving_top_movies(_top(spark, tables_dir))
    cohorts = versions.serving_cohorts(_cohorts(spark, tables_dir))
    return {"metrics_daily": metrics, "top_movies_daily": top, "retention_cohort_daily": cohorts}


SERVING_SCHEMAS = {
    "metrics_daily": schemas.DAILY_METRICS,
    "top_movies_daily": schemas.TOP_MOVIES,
    "retention_cohort_daily": schemas.RETENTION_COHORT,
}
SERVING_DATE = {"metrics_daily": "metric_date", "top_movies_daily": "metric_date",
                "retention_cohort_daily": "cohort_date"}


def _serving_schema(name):
    schema = SERVING_SCHEMAS[name]
    if name == "metrics_daily":
        from pyspark.sql.types import StructField, StructType
        return StructType([StructField("value_numeric", f.dataType) if f.name == "value" else f
                           for f in schema.fields])
    return schema


def write_serving(spark: SparkSession, state: dict[str, DataFrame], serving_dir: str) -> None:
    """Keyed upsert of each serving table under ``serving_dir``; no deletes."""
    for name, rows in state.items():
        schema = _serving_schema(name)
        store.upsert(spark, rows.select(*schema.fieldNames()), f"{serving_dir}/{name}",
                     schemas.SERVING_KEYS[name], SERVING_DATE[name], schema)


def read_serving_tables(spark: SparkSession, serving_dir: str) -> dict[str, DataFrame]:
    return {name: store.read_or_empty(spark, f"{serving_dir}/{name}", _serving_schema(name))
            for name in SERVING_SCHEMAS}


def publish_serving(spark: SparkSession, tables_dir: str, serving_dir: str | None = None) -> DataFrame:
    """Write the three serving tables from the stored aggregates; return the metrics table."""
    serving_dir = serving_dir or run_folder(spark, "serving")
    write_serving(spark, serving_state(spark, tables_dir), serving_dir)
    return read_serving_tables(spark, serving_dir)["metrics_daily"]


def read_serving(spark: SparkSession, tables_dir: str, date=None, serving_dir: str | None = None) -> DataFrame:
    """One date of each serving table, as ``(table_name, position, row)`` in display order.

    Metrics are ordered by name, the ranking by rank and the cohort by day;
    ``row`` is the serving row as JSON text. Without ``serving_dir`` the state
    is derived from the stored versions. The default date is the latest one.
    """
    state = read_serving_tables(spark, serving_dir) if serving_dir else serving_state(spark, tables_dir)
    parts = []
    for name, order in (("metrics_daily", "metric_name"), ("top_movies_daily", "rank"),
                        ("retention_cohort_daily", "day_number")):
        df = state[name]
        date_col = SERVING_DATE[name]
        if date is None:
            latest = df.agg(F.max(date_col).alias(date_col))
            # One row: the latest date of this table.
            df = df.join(F.broadcast(latest), date_col)
        else:
            df = df.where(F.col(date_col) == date_lit(date))
        parts.append(df.select(
            F.lit(name).alias("table_name"),
            F.col(date_col).alias("date"),
            F.col(order).cast("string").alias("sort_key"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
        ))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.orderBy("table_name", "sort_key")


def daily_document(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                   end=config.DEFAULT_END, exported_at=None) -> DataFrame:
    state = serving_state(spark, tables_dir)
    return documents.daily_documents(state["metrics_daily"], state["top_movies_daily"],
                                     state["retention_cohort_daily"], start, end, exported_at)


def write_documents(spark: SparkSession, docs: DataFrame, out_dir: str, prefix: str = "daily") -> DataFrame:
    """Write each document to ``<out_dir>/<prefix>/<date>/aggregates.json``, replacing it.

    Executors write one text file per date into a staging folder; the driver
    then renames each file to its key with an overwriting rename (metadata
    only). Returns the manifest ``(date, key, bytes)``.
    """
    staging = f"{out_dir}/_staging/{run_folder(spark, 'export').rsplit('/', 1)[-1]}"
    body = documents.document_json(docs)
    body.repartition("date").write.partitionBy("date").text(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(staging).getFileSystem(conf)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(Path(out_dir).toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = overwrite
    manifest = []
    for status in fs.globStatus(Path(f"{staging}/date=*/part-*")) or []:
        src = status.getPath()
        date = src.getParent().getName().split("=", 1)[1]
        key = f"{prefix}/{date}/aggregates.json"
        dst = Path(f"{out_dir}/{key}")
        fs.mkdirs(dst.getParent())
        fc.rename(src, dst, rename_opts)
        manifest.append((date, key, int(fs.getFileStatus(dst).getLen())))
    return spark.createDataFrame(manifest, "date string, key string, bytes bigint")


def export_daily_documents(spark: SparkSession, tables_dir: str, start=config.DEFAULT_START,
                           end=config.DEFAULT_END, prefix: str = "daily", out_dir: str | None = None,
                           serving_dir: str | None = None) -> DataFrame:
    """Publish the serving tables, then write one document per date from them."""
    out_dir = out_dir or run_folder(spark, "export")
    serving_dir = serving_dir or f"{out_dir}/_serving"
    write_serving(spark, serving_state(spark, tables_dir), serving_dir)
    state = read_serving_tables(spark, serving_dir)
    docs = documents.daily_documents(state["metrics_daily"], state["top_movies_daily"],
                                     state["retention_cohort_daily"], start, end)
    return write_documents(spark, docs, out_dir, prefix)


def replace_dates(spark: SparkSession, tables_dir: str, dates, out_dir: str | None = None) -> DataFrame:
    """Copy the ranking table, then replace the listed dates with each date's newest run.

    Dates not listed keep every stored version; a listed date without rows
    ends up empty. Returns the table after replacement.
    """
    out_dir = out_dir or run_folder(spark, "replace")
    path = f"{out_dir}/agg_top_movies_daily"
    old = _top(spark, tables_dir)
    store.append(old, path, "metric_date", ["metric_date", "rank"])
    listed = [as_date(d) for d in dates]
    new_rows = versions.newest_run(old.where(F.col("metric_date").isin([d.isoformat() for d in listed])),
                                   "metric_date")
    store.replace_dates(spark, new_rows, path, "metric_date", listed, ["metric_date", "rank"])
    return spark.read.schema(schemas.TOP_MOVIES).parquet(path).select(*schemas.TOP_MOVIES.fieldNames())


# ---------------------------------------------------------------------------
# The same results in SQL over tables registered under their names.

def _latest_sql(table, key, ties):
    order = ", ".join(["computed_at DESC"] + [f"{t} DESC" for t in ties])
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order}) AS rn FROM {table}) t
WHERE rn = 1"""


LATEST_DAILY_METRICS_SQL = _latest_sql(
    "agg_daily_metrics", ["metric_date", "metric_name", "dimension_key", "dimension_value"], ["value"])
LATEST_TOP_MOVIES_SQL = _latest_sql("agg_top_movies_daily", ["metric_date", "rank", "movie_id"], ["views"])
LATEST_RETENTION_COHORTS_SQL = _latest_sql(
    "agg_retention_cohort_daily", ["cohort_date", "day_number"],
    ["users_returned", "cohort_size", "retention_rate"])

DAU_SERIES_SQL = f"""
SELECT metric_date AS time, value FROM ({LATEST_DAILY_METRICS_SQL}) l WHERE metric_name = 'DAU'
"""

CONVERSION_SERIES_SQL = f"""
SELECT metric_date AS time, value * 100 AS conversion_percent
FROM ({LATEST_DAILY_METRICS_SQL}) l WHERE metric_name = 'VIEW_CONVERSION'
"""

TOP_MOVIES_TODAY_SQL = """
SELECT DISTINCT rank, movie_id, views FROM agg_top_movies_daily
WHERE metric_date = (SELECT max(metric_date) FROM agg_top_movies_daily)
  AND computed_at = (SELECT max(computed_at) FROM agg_top_movies_daily
                     WHERE metric_date = (SELECT max(metric_date) FROM agg_top_movies_daily))
"""

UPSERT_BY_KEY_SQL = """
SELECT metric_date, rank, movie_id, views, computed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY metric_date, rank
                               ORDER BY computed_at DESC, views DESC, movie_id ASC) AS rn
  FROM agg_top_movies_daily) t
WHERE rn = 1
"""

PUBLISH_SERVING_SQL = """
SELECT metric_date, metric_name, dimension_key, dimension_value, value AS value_numeric, computed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY metric_date, metric_name, dimension_key, dimension_value
                               ORDER BY computed_at DESC, value DESC) AS rn
  FROM agg_daily_metrics) t
WHERE rn = 1
"""
