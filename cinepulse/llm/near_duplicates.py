"""Group documents whose sets of word shingles are nearly equal.

Candidates come from a similarity join by chosen paths: in each of several independent trees, a document
follows its own minwise tokens from node to node, so that similar documents tend to meet. Small nodes are
compared in full; large ones compare everyone with one member, and those unlike it branch on. What this leaves
apart among the documents that are in large nodes of many trees is found by an exact join on their rarest shingles.
All links are confirmed on the full shingle sets before they count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.spread import small_side, stored
from cinepulse.sources.tables import read_table

WORDS = 5
LEAST_PERCENT = 75

TREES = 16

#: Documents whose first nodes are small in so many trees need no other search. At a similarity of 0.75, a pair
#: misses each other's first node in all of these once in 16 million times.
ENOUGH_TREES = 12

#: Minwise tokens that lead to a node of each level.
LEVELS = (1, 2, 3, 5, 8, 16)

#: Nodes of up to so many documents are compared in full.
SMALL_NODE = 32

#: One-bit minwise sketch, and how many bits may differ. At a similarity of 0.75, 32 do on average, with a
#: standard deviation of 5.3.
SKETCH_BITS = 256
SKETCH_DIFFERENCES = 58

#: Rows of ids that are sent to every task, where the other side of a join has long rows.
MOST_SENT = 500_000

#: Size classes for each doubling of a set's size. Sets of similarity 0.75 lie at most 10 classes apart.
SIZE_CLASSES = 24

#: Shingles hashed at a time.
CHUNK = 4096

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, SKETCH_BITS, dtype="u8") * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, SKETCH_BITS, dtype="u8")


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of each five words in a row; of all words if there are fewer.

    A-Z count as a-z, and words are separated by ASCII white space. Empty without words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, "u8")
    if len(words) < WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))], "u8")
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
    mixed = np.zeros(len(words) - WORDS + 1, "u8")
    for k in range(WORDS):
        mixed = (mixed ^ hashed[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(values: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of SKETCH_BITS hash functions."""
    least = np.full(SKETCH_BITS, np.iinfo("u8").max, "u8")
    for k in range(0, len(values), CHUNK):
        np.minimum(least, (values[None, k : k + CHUNK] * _FACTORS[:, None] + _OFFSETS[:, None]).min(axis=1), out=least)
    return least


def signatures(docs: DataFrame) -> DataFrame:
    """For each document: ``n_shingles``, ``set_id`` (a digest of its shingle set; null if empty), ``paths``
    (its node on each level of each tree) and ``sketch``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                found = shingles(text)
                if not len(found):
                    rows.append((0, None, [], []))
                    continue
                least = minima(found)
                tokens = least[: TREES * LEVELS[-1]].reshape(TREES, -1)
                paths = [[xxhash.xxh64_intdigest(t[:n].tobytes(), seed=64 * k + n) for n in LEVELS] for k, t in enumerate(tokens)]
                bits = np.packbits((least >> np.uint64(33)).astype("u1") & 1).view("i8")
                rows.append((len(found), xxhash.xxh128_digest(found.tobytes()), np.array(paths, "u8").view("i8").tolist(), bits.tolist()))
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            types = (pa.int64(), pa.binary(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.int64()))
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_shingles", "set_id", "paths", "sketch"])

    schema = "doc_id long, n_shingles long, set_id binary, paths array<array<long>>, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _alike(a, b):
    """Whether two sketches differ in few enough bits."""
    return reduce(lambda x, y: x + y, (F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(SKETCH_BITS // 64))) <= SKETCH_DIFFERENCES


def candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` of documents that meet in a node and have similar sketches, and the documents whose
    first nodes are large in so many trees that not all such pairs are found.

    ``docs`` has a row for each distinct shingle set, with its ``paths`` and ``sketch``. Documents like a large
    node's first member are linked with it and stop there, so a large group of copies is not carried on.
    """
    sketches = docs.select("doc_id", "sketch")
    crowded = None
    nodes, pairs = docs.select("doc_id", F.posexplode("paths").alias("tree", "path")), []
    for level in range(len(LEVELS)):
        members = nodes.select("doc_id", "tree", F.col("path")[level].alias("node"))
        sizes = members.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("first")).where("size > 1")
        met = stored(members.join(sizes, "node").join(sketches, "doc_id"), "tree-nodes")
        small, large = met.where(F.col("size") <= SMALL_NODE), met.where(F.col("size") > SMALL_NODE)
        inside = small.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("doc_id", "sketch"))).alias("all"))
        later = lambda a, k: F.filter(F.slice("all", k + 2, SMALL_NODE), lambda b: _alike(a["sketch"], b["sketch"]))
        linked = F.flatten(F.transform("all", lambda a, k: F.transform(later(a, k), lambda b: F.struct(a["doc_id"].alias("a"), b["doc_id"].alias("b")))))
        pairs.append(inside.select(F.explode(linked).alias("pair")).select("pair.*"))
        firsts = large.where("doc_id = first").select("node", F.col("first").alias("a"), F.col("sketch").alias("first_sketch"))
        compared = stored(large.join(firsts, "node").select("doc_id", "tree", "a", _alike(F.col("sketch"), F.col("first_sketch")).alias("alike")), "compared")
        pairs.append(compared.where("alike").select("a", F.col("doc_id").alias("b")))
        apart = compared.where("not alike")
        if crowded is None:  # later levels only part these
            crowded = large.groupBy("doc_id").agg(F.count(F.lit(1)).alias("trees")).where(F.col("trees") > TREES - ENOUGH_TREES).select("doc_id")
        if apart.isEmpty():
            break
        paths = docs.select("doc_id", "paths")
        nodes = small_side(apart.select("doc_id", "tree"), MOST_SENT).join(paths, "doc_id").select("doc_id", "tree", F.col("paths")[F.col("tree")].alias("path"))
    return reduce(DataFrame.union, pairs).where("a < b").distinct(), crowded


def shingle_sets(docs: DataFrame) -> DataFrame:
    """The full shingle set of each document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t).view("i8") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets share at least LEAST_PERCENT of their union.

    Many documents are paired with the first of their group, so the sets of ``b`` are attached first and travel
    to that of ``a``, which is not copied. Sets of documents without a pair stay where they are if pairs are few.
    """
    pairs = small_side(stored(pairs, "unconfirmed"), MOST_SENT)
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(second, "b").join(first.join(pairs.select("a").distinct(), "a", "left_semi"), "a").withColumn("shared", shared)
    return both.where(100 * F.col("shared") >= LEAST_PERCENT * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b")


def parted_pairs(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents in different groups that may share enough shingles; none that does is left out.

    Shingles are put in one order for all sets: first those that occur in one group only, then rare before
    frequent ones. Two sets that share enough of their shingles also share one near the start of both, and
    the closer their sizes, the nearer. So sets are joined on their first shingles, for each class of sizes
    apart, and text that many documents have in common brings them together only if it is nearly all they have.
    """
    grouped = sets.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    places = grouped.select("doc_id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    across = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"), F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    ordered = (
        places.join(across.select("shingle", "docs"), "shingle").groupBy("doc_id", "root", "n")
        .agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("across"))
        .where(100 * F.size("across") >= LEAST_PERCENT * F.col("n"))
        .withColumn("before", F.col("n") - F.size("across")).withColumn("class", F.floor(SIZE_CLASSES * F.log2("n")).cast("int"))
    )
    share = LEAST_PERCENT / (100 + LEAST_PERCENT)  # of both sizes together
    other = F.greatest(F.pow(F.lit(2.0), F.col("other") / SIZE_CLASSES), F.col("n") * LEAST_PERCENT / 100)
    first = (F.col("n") - F.ceil(share * (F.col("n") + other) - 1e-6) + 1 - F.col("before")).cast("int")
    starts = stored(
        ordered.withColumn("other", F.explode(F.sequence(F.col("class") - 11, F.col("class") + 11))).withColumn("first", first).where("first > 0")
        .select("doc_id", "root", "n", "before", "class", "other", F.posexplode(F.slice("across", 1, F.col("first"))).alias("at", "s"))
        .select("doc_id", "root", "n", "class", "other", F.col("s.shingle").alias("shingle"), (F.col("n") - F.col("before") - F.col("at")).alias("left")), "set-starts")
    a, b = starts.alias("a"), starts.alias("b")
    same = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") == F.col("b.other")) & (F.col("a.other") == F.col("b.class"))
    enough = (100 + LEAST_PERCENT) * F.least("a.left", "b.left") >= LEAST_PERCENT * (F.col("a.n") + F.col("b.n"))
    met = a.join(b, same & (F.col("a.root") < F.col("b.root")) & enough)
    return met.select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id (``root``) that each linked ``id`` reaches; roots themselves have no row.

    Each round hangs a node's larger neighbours, then its smaller ones, on the smallest of them, until
    only stars are left. Rounds grow with the logarithm of a chain's length.
    """
    links, before = stored(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id <> root").distinct(), "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38)"))).first()
        if state == before:
            return links
        before = state
        both = links.union(links.select("root", "id")).toDF("id", "other")
        least = both.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("least"))
        larger = both.where("other > id").join(least, "id").select(F.col("other").alias("id"), F.col("least").alias("root")).distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").where("root <> least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        links = stored(smaller.union(least.select("id", F.col("least").alias("root"))).distinct(), "links")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id`` and ``kept``.

    A component is all documents that links of at least 0.75 connect; its id is the smallest ``doc_id``,
    and that document is kept. Texts without words are linked with nothing. Rows with one id share its
    component, so repeated rows are kept together; rows without an id are kept, and have no component id.
    Only one document of each distinct shingle set is compared, and links that would join documents
    already joined are not confirmed.
    """
    signed = stored(signatures(docs), "signatures")
    classes = signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "paths", "sketch")).alias("first"))
    classes = stored(classes, "distinct-sets")
    pairs, crowded = candidates(classes.select("first.*"))
    pairs, crowded = stored(pairs, "candidate-pairs"), stored(crowded, "crowded")
    compared = small_side(stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(crowded).distinct(), "compared"), MOST_SENT)
    sets = stored(shingle_sets(docs.join(compared, "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "shingle-sets")

    links = stored(confirmed(pairs.groupBy("b").agg(F.min("a").alias("a")), sets), "links")
    roots = components(links)
    root = lambda side: roots.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}"))
    apart = pairs.join(root("a"), "a", "left").join(root("b"), "b", "left").where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    roots = components(links.unionByName(confirmed(apart, sets)))
    parted = parted_pairs(sets.join(small_side(crowded, MOST_SENT), "doc_id", "left_semi"), roots)
    roots = components(roots.toDF("a", "b").union(confirmed(parted, sets)))

    joined = (
        classes.select("set_id", "first_id", "copies").join(roots.withColumnRenamed("id", "first_id"), "first_id", "left")
        .where("copies > 1 or root is not null").select("set_id", F.coalesce("root", "first_id").alias("joined_id"))
    )
    return (
        signed.select("doc_id", "n_shingles", "set_id").join(joined, "set_id", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("joined_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one of its group to keep."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))
