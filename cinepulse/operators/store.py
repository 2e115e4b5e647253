"""Date-partitioned Parquet tables: append, replace whole dates, keyed upsert.

Replacement goes through Spark SQL on a temporary catalog entry for the
folder: dates with new rows use dynamic partition overwrite and dates that
came out empty a static ``INSERT OVERWRITE ... PARTITION`` of no rows, which
makes Spark drop that date's files. New rows are materialised with a reliable
checkpoint first, so a failure while computing them never empties a date and
the write never reads the folder it overwrites.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinepulse.functions.dates import as_date


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def _cluster(df: DataFrame, partition_col: str, sort_cols: list[str] | None) -> DataFrame:
    """Deal rows to write tasks by ranges of date and sort key: a large date is split over as many
    tasks as its size needs, and stays sorted."""
    order = [partition_col, *(sort_cols or [])]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def append(df: DataFrame, path: str, partition_col: str, sort_cols: list[str] | None = None) -> None:
    """Append rows, clustered by date and sorted within each date for data skipping."""
    _cluster(df, partition_col, sort_cols).write.mode("append").partitionBy(partition_col).parquet(path)


def _register(spark: SparkSession, path: str, schema: StructType, partition_col: str) -> str:
    name = f"cinepulse_tmp_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(name)
    return name


def replace_dates(spark: SparkSession, new_rows: DataFrame, path: str, partition_col: str,
                  dates, sort_cols: list[str] | None = None) -> None:
    """Make each listed date of the table at ``path`` hold exactly its rows in ``new_rows``.

    Other dates are untouched. A listed date without new rows ends up with no
    rows. ``dates`` is a caller-given list, so collecting which of them have
    rows is bounded by its length.
    """
    listed = sorted({as_date(d) for d in dates})
    staged = materialise(new_rows.where(F.col(partition_col).isin([d.isoformat() for d in listed])
                                        if listed else F.lit(False)))
    present = {r[0] for r in staged.select(partition_col).distinct().collect()}
    schema = staged.schema
    if not table_exists(spark, path):
        if present:
            append(staged, path, partition_col, sort_cols)
        return
    columns = [f for f in schema.fields if f.name != partition_col] + [schema[partition_col]]
    ordered = StructType(columns)
    name = _register(spark, path, ordered, partition_col)
    try:
        if present:
            out = _cluster(staged.select(*[f.name for f in ordered.fields]), partition_col, sort_cols)
            # The option holds whatever the session's own overwrite mode is: only dates with rows are replaced.
            out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
        empty = [d for d in listed if d not in present]
        if empty:
            nothing = f"{name}_empty"
            spark.createDataFrame([], StructType([f for f in schema.fields if f.name != partition_col])) \
                .select(*[f.name for f in ordered.fields if f.name != partition_col]) \
                .createOrReplaceTempView(nothing)
            for d in empty:
                spark.sql(
                    f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = DATE'{d.isoformat()}') "
                    f"SELECT * FROM {nothing}"
                )
            spark.catalog.dropTempView(nothing)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def upsert(spark: SparkSession, new_rows: DataFrame, path: str, key: list[str], partition_col: str,
           schema: StructType) -> None:
    """Keyed upsert into a date-partitioned table; only dates of ``new_rows`` are rewritten."""
    staged = materialise(new_rows)
    dates = [r[0] for r in staged.select(partition_col).distinct().collect()]
    if not dates:
        return
    current = read_or_empty(spark, path, schema).where(F.col(partition_col).isin(dates))
    kept = current.join(staged.select(*key), key, "left_anti")
    merged = materialise(kept.unionByName(staged.select(*schema.fieldNames())))
    replace_dates(spark, merged, path, partition_col, dates)
