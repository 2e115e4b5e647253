"""Helpers that keep work spread over many tasks: stored steps, numbering, joins by size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinepulse.session import run_folder

#: Cells that one group is dealt into while it is numbered.
CELLS = 256


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` once to the shared work folder and read them back.

    Later steps then start from files that every executor can read, however many of them are lost.
    """
    folder = run_folder(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str], into: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the column ``into``.

    No task holds a whole group: a hash of the ``order`` columns deals each group into cells, rows are
    numbered within their cell, and the counts of the cells before it are added. ``group`` columns must
    not be null. ``rows`` are read twice, so pass a stored table. Rows that are equal in ``order`` are
    numbered in any order among themselves.
    """
    dealt = rows.withColumn("__cell", F.pmod(F.xxhash64(*order), F.lit(CELLS)).cast("int"))
    earlier = Window.partitionBy(*group).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        dealt.groupBy(*group, "__cell").agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn("__base", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
        .drop("__rows")
    )
    within = Window.partitionBy(*group, "__cell").orderBy(*order)
    return (
        dealt.withColumn("__place", F.row_number().over(within))
        .join(bases, [*group, "__cell"])
        .withColumn(into, F.col("__base") + F.col("__place") - 1)
        .drop("__cell", "__base", "__place")
    )


def with_row_key(rows: DataFrame, into: str) -> DataFrame:
    """Add a number for each row that stays the same when ``rows`` are read again, in order of ``doc_id``.

    It comes from the id and the row's place in its file, so rows that repeat an id have different numbers. Those
    without an id, or with one that is negative or has over 42 bits, come last. Rows that aren't simply read from
    files are stored first.
    """
    try:
        rows.select("_metadata.row_index")
    except AnalysisException:
        rows = stored(rows, "rows")
    place, doc_id = F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.col("doc_id").cast("long")
    numbered_id = F.shiftleft(doc_id, 20).bitwiseOR(place.bitwiseAND((1 << 20) - 1))
    return rows.withColumn(into, F.when(doc_id.between(0, (1 << 42) - 1), numbered_id).otherwise(place.bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)))


def small_side(rows: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Mark ``rows`` for broadcast if they are few; larger ones are left to a shuffled join.

    ``rows`` should be a stored table of narrow rows: they are counted here.
    """
    few = rows.limit(most_rows + 1).count() <= most_rows
    return F.broadcast(rows) if few else rows
