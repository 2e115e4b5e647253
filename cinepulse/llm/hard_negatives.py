"""Find hard negatives for contrastive training: rows of another label that are nearly as close as a positive.

Vectors are rounded to integers, and scores are exact inner products. A candidate is stored as bit planes, eight
dimensions to a byte. For an anchor, the sums of all 256 subsets of each eight dimensions are worked out once;
then each byte of a candidate looks up its part of the score, and planes are added with a shift.

Anchors are dealt into parts, and candidates too. Each pair of parts is one group of work of bounded size, which
keeps only the best few rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinepulse.llm.spread import stored
from cinepulse.sources.tables import read_table

#: Vector components are multiplied by this and rounded down.
SCALE = 256

#: Positives of each anchor, and negatives of each positive.
POSITIVES, NEGATIVES = 5, 3

#: A negative's score lies between these shares of the positive's, in percent.
LEAST_PERCENT, MOST_PERCENT = 50, 95

#: Rows in a part of the anchors and of the candidates, on average.
ANCHOR_ROWS, CANDIDATE_ROWS = 4096, 65_536

#: Anchors and candidates scored at a time, so that their scores and tables stay in the processor's cache.
ANCHORS_AT_ONCE, CANDIDATES_AT_ONCE = 64, 2048


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of rows with a label whose components are all finite numbers."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").where("vec_id is not null and label is not null").where(finite)


def integers(vectors: pa.Array, groups: int) -> np.ndarray:
    """Rounded components as rows of 8 times ``groups`` integers; shorter vectors are filled up with 0."""
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).astype("f8")
    out = np.zeros((len(vectors), 8 * groups), "i8")
    out[np.arange(8 * groups) < sizes[:, None]] = np.floor(values * SCALE)
    return out


def bit_planes(rows: DataFrame, groups: int, planes: int) -> DataFrame:
    """``vec_id``, ``label`` and ``planes``: one byte for each eight dimensions and bit, the lowest bits first."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = integers(batch.column("embedding"), groups)
            bits = np.stack([np.packbits((whole >> k & 1).astype("u1"), axis=1) for k in range(planes)], axis=1)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(planes * groups), len(whole), [None, pa.py_buffer(bits.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), packed.cast(pa.binary())], ["vec_id", "label", "planes"])

    return rows.mapInArrow(pack, "vec_id long, label long, planes binary")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions and each byte: the sum of the dimensions whose bits are set, for every anchor."""
    parts = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(parts), 1, len(anchors)), anchors.dtype)
    for k in reversed(range(8)):  # the first dimension is the highest bit
        sums = np.concatenate([sums, sums + parts[:, k, None]], axis=1)
    return sums


def exact_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products, a row for each candidate and a column for each anchor. The highest plane counts negative."""
    scores = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    part = np.empty_like(scores)
    for k in reversed(range(planes.shape[1])):
        scores += scores
        for table, byte in zip(sums, planes[:, k].T, strict=True):
            np.take(table, byte, axis=0, out=part, mode="clip")
            if k == planes.shape[1] - 1:
                scores -= part
            else:
                scores += part
    return scores


def in_blocks(anchors: pa.Table, candidates: pa.Table, groups: int, planes: int):
    """Scores of all candidates with all anchors, in blocks: first anchor, first candidate and the scores."""
    whole = integers(anchors["embedding"].combine_chunks(), groups)
    packed = np.frombuffer(b"".join(candidates["planes"].to_pylist()), "u1").reshape(-1, planes, groups)
    largest = int(np.abs(whole).max(initial=0)) * 8 * groups << planes  # more than any score or step on the way
    for a in range(0, len(whole), ANCHORS_AT_ONCE):
        sums = subset_sums(whole[a : a + ANCHORS_AT_ONCE].astype("i4" if largest < 1 << 31 else "i8"))
        for c in range(0, len(packed), CANDIDATES_AT_ONCE):
            yield a, c, exact_scores(packed[c : c + CANDIDATES_AT_ONCE], sums)


def best(kept: list[tuple[np.ndarray, ...]], most: int) -> tuple[np.ndarray, ...]:
    """Of rows (key, id, score): the first ``most`` of each key, higher scores first and then smaller ids."""
    key, ids, score = (np.concatenate(c) for c in zip(*kept, strict=True))
    order = np.lexsort((ids, -score, key))
    key = key[order]
    place = np.arange(len(key)) - np.searchsorted(key, key)
    order = order[place < most]
    return key[place < most], ids[order], score[order]


def dealt(anchors: DataFrame, candidates: DataFrame, parts: tuple[int, int]):
    """Both sides grouped by pairs of parts: each anchor goes to all parts of candidates, and the other way round."""
    part = lambda count: F.pmod(F.xxhash64("vec_id", "label"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    a = anchors.withColumn("a", part(parts[0])).withColumn("c", every(parts[1]))
    c = candidates.withColumn("c", part(parts[1])).withColumn("a", every(parts[0]))
    return a.groupBy("a", "c").cogroup(c.groupBy("a", "c"))


def mine_hard_negatives(rows: DataFrame, is_anchor) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``. Positives are
    the best POSITIVES other rows of the anchor's label, and negatives the best NEGATIVES rows of other labels
    whose scores lie between LEAST_PERCENT and MOST_PERCENT of the positive's. Equal scores go by ``vec_id``.

    Rows without an id or label, or with a component that is null or not finite, take no part. Rows that repeat
    an id compete one by one; as an anchor, only one of them counts, that with the smallest label and vector.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows = stored(usable(rows), "usable-vectors")
    size = F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double")))))
    most, widest, count, n_anchors = rows.agg(size, F.max(F.size("embedding")), F.count(F.lit(1)), F.count_if(is_anchor)).first()
    groups, planes = max(1, -(-(widest or 0) // 8)), int((most or 0) * SCALE + 1).bit_length() + 1
    parts = max(1, round(n_anchors / ANCHOR_ROWS)), max(1, round(count / CANDIDATE_ROWS))
    packed = stored(bit_planes(rows, groups, planes), "bit-planes")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("first")).select("vec_id", "first.*")

    def positives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels = (left[c].to_numpy() for c in ("vec_id", "label"))
        others, classes = (right[c].to_numpy() for c in ("vec_id", "label"))
        found = [(np.empty(0, "i8"),) * 3]
        for label in np.unique(labels):
            mine, same = np.flatnonzero(labels == label), np.flatnonzero(classes == label)
            for a, c, scores in in_blocks(left.take(mine), right.take(same), groups, planes):
                who, which = mine[a : a + scores.shape[1]], same[c : c + len(scores)]
                if len(which) > POSITIVES + 1:  # one may be the anchor itself
                    least = np.partition(scores, len(which) - POSITIVES - 1, axis=0)[len(which) - POSITIVES - 1]
                else:
                    least = scores.min(axis=0, initial=0)
                at, anchor = np.nonzero((scores >= least) & (others[which, None] != ids[who]))
                found = [best([*found, (who[anchor], others[which[at]], scores[at, anchor].astype("i8"))], POSITIVES)]
        key, other, score = found[0]
        return pa.table({"anchor_id": ids[key], "positive_id": other, "positive_score": score})

    near = dealt(anchors, packed, parts).applyInArrow(positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= POSITIVES)
    chosen = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    chosen = stored(anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "positives")

    def negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels = (left[c].to_numpy() for c in ("vec_id", "label"))
        others, classes = (right[c].to_numpy() for c in ("vec_id", "label"))
        lists = left["positives"].combine_chunks()
        of, score = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), lists.flatten().field("positive_score").to_numpy()
        # 50 p <= 100 n <= 95 p in whole numbers
        low, high = -(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100
        first = np.searchsorted(of, np.arange(len(ids) + 1))
        lowest = np.array([low[a:b].min(initial=np.iinfo("i8").max) for a, b in zip(first, first[1:], strict=False)])
        found = [(np.empty(0, "i8"),) * 3]
        for a, c, scores in in_blocks(left, right, groups, planes):
            floor = np.minimum(lowest[a : a + scores.shape[1]], np.iinfo(scores.dtype).max)
            at, anchor = np.nonzero(scores >= floor)
            hard = classes[c + at] != labels[a + anchor]
            at, anchor = at[hard], anchor[hard]
            value = scores[at, anchor].astype("i8")
            for k in range(POSITIVES):
                pair = first[a + anchor] + k
                inside = pair < first[a + anchor + 1]
                pair = np.where(inside, pair, 0)
                inside &= (value >= low[pair]) & (value <= high[pair])
                if inside.any():
                    found.append(best([(pair[inside], others[c + at[inside]], value[inside])], NEGATIVES))
            if len(found) > 64:
                found = [best(found, NEGATIVES)]
        pair, other, value = best(found, NEGATIVES)
        place = (pair - first[of[pair]] + 1).astype("i4") if len(pair) else np.empty(0, "i4")
        anchor = ids[of[pair]] if len(pair) else np.empty(0, "i8")
        return pa.table({"anchor_id": anchor, "place": place, "negative_id": other, "negative_score": value})

    hard = dealt(chosen, packed, parts).applyInArrow(negatives, "anchor_id long, place int, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES)
    pairs = chosen.select(F.col("vec_id").alias("anchor_id"), F.explode("positives").alias("p")).select("anchor_id", "p.*")
    return ranked.join(pairs, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector. Each seventh has the next label, as a model in training mislabels some."""
    label = F.when(F.col("vec_id") % 7 == 0, F.pmod(F.col("label") + 1, F.lit(10))).otherwise(F.col("label"))
    return mine_hard_negatives(read_table(spark, tables_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)
