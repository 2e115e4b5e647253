"""Cut a corpus into shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.spread import numbered, stored
from cinepulse.sources.tables import read_table

SHARDS = 40

#: Atomic groups for each shard. Texts are dealt to groups by hash, so equal texts share one.
GROUPS_PER_SHARD = 1024

#: Bytes counted for each document besides its text.
ROW_BYTES = 16


def _shards_needed(ends: list[int], start: int, capacity: int, most: int) -> int:
    """Shards that groups from ``start`` on fill when each takes all that fits; ``most`` + 1 if more."""
    used = 0
    while start < len(ends) - 1 and used <= most:
        after = bisect_right(ends, ends[start] + capacity) - 1
        if after == start:
            return most + 1
        start, used = after, used + 1
    return used


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """First group of each shard after the first, for ordered group sizes.

    The largest shard is as small as whole groups allow: its size is found by binary search, with a
    greedy fill as the check. Within that capacity each shard ends as close as it can to an equal share
    of what is left, so that the last shards are not short.
    """
    ends = [0, *accumulate(sizes)]
    low, high = max([*sizes, -(-ends[-1] // shards)]), max(ends[-1], 1)
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(ends, 0, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        furthest = bisect_right(ends, ends[start] + high) - 1
        share = ends[start] + (ends[-1] - ends[start]) / (left + 1)
        after = min(bisect_right(ends, share) - 1, furthest)
        if after < furthest and ends[after + 1] - share < share - ends[after]:
            after += 1
        while after < furthest and _shards_needed(ends, after, high, left) > left:
            after += 1
        cuts.append(after)
        start = after
    return cuts


def assign_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give each row a ``shard`` (0 to ``shards`` - 1) and a gapless ``slot`` in it.

    ``rows`` has ``doc_id``, ``size`` (bytes; null counts as 0) and ``text_hash``: rows with one hash
    always share a shard. A group of equal texts that is larger than an equal share gets a shard of its
    own, and the rest is cut evenly. Repeated rows are all kept; an empty table stays empty; columns
    named ``shard`` or ``slot`` are replaced, others pass through.
    """
    groups = shards * GROUPS_PER_SHARD
    rows = stored(rows.withColumn("__group", F.pmod("text_hash", F.lit(groups)).cast("int")), "shard-rows")
    totals = rows.groupBy("__group").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("__bytes"))
    sizes = {r[0]: r[1] for r in totals.collect()}  # at most ``groups`` rows
    left, alone = sum(sizes.values()), []
    for group in sorted(sizes, key=lambda g: (-sizes[g], g)):
        if len(alone) == shards - 1 or sizes[group] * (shards - len(alone)) <= left:
            break
        alone.append(group)
        left -= sizes[group]
    ordered = sorted(sizes.keys() - set(alone))
    cuts = cut_points([sizes[g] for g in ordered], shards - len(alone))
    firsts = [ordered[c] if c < len(ordered) else groups for c in cuts]

    shard = F.size(F.filter(F.array(*[F.lit(g) for g in firsts]).cast("array<int>"), lambda g: g <= F.col("__group")))
    if alone:
        own = F.array_position(F.array(*[F.lit(g) for g in alone]), F.col("__group"))
        shard = F.when(own > 0, shards - own).otherwise(shard)
    places = totals.select("__group", shard.cast("int").alias("shard"))
    placed = rows.drop("shard").join(F.broadcast(places), "__group").drop("__group")
    return numbered(placed, ["shard"], ["doc_id", "text_hash"], "slot")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, by the ``bytes`` law: shard sizes are nearly equal."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
