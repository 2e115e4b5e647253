"""Fingerprints that tell how much two texts differ, and in which passages.

A text is a set of passages: its lines, cut further after words that the words around them choose, so that
an edit moves no cut but those beside it. Its fingerprint is an invertible Bloom lookup table of their digests.
Subtracting two tables cancels what the texts share, and peeling finds the rest. Tables are as large as the expected difference asks for, and larger ones are tried where
that was not enough.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinepulse.llm.spread import small_side, stored
from cinepulse.sources.tables import read_table

#: A passage ends after each word whose hash is the least among so many words before and after it. Passages
#: have 7 words on average, so that texts of a dozen words have more than one.
AROUND = 3

#: A table has three parts, and each digest lies in one cell of each. Cells of a part in a fingerprint:
PART_CELLS = 8

#: Cells of a part for each digest that is expected to differ. Peeling can succeed from 0.41 on, but takes more rounds
#: the fuller the cells are, and each round reads all cells that are left.
CELLS_FOR_EACH = 1.0

#: Each peeling round takes the digests that lie alone in a cell of one part. Of 1,000 pairs, about 5 need more.
ROUNDS = 7


def passages(text: Column) -> Column:
    """Digests of a text's different passages, whose words are joined by single blanks; none for null."""
    bound = lambda value, use: F.transform(F.array(value), use)[0]  # evaluates the value once
    near = [k for k in range(-AROUND, AROUND + 1) if k]

    def marked(words: Column, hashes: Column) -> Column:
        ends = lambda k: reduce(Column.__and__, [F.coalesce(F.get(hashes, k) <= F.get(hashes, k + j), F.lit(True)) for j in near])
        return F.array_join(F.transform(words, lambda w, k: F.when(ends(k), F.concat(w, F.lit("\n"))).otherwise(w)), " ")

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\s]++|\n"), 0)
    lines = F.split(bound(words, lambda ws: bound(F.transform(ws, lambda w: F.xxhash64(w)), lambda hs: marked(ws, hs))), "\n")
    return F.array_distinct(F.transform(F.filter(F.transform(lines, lambda p: F.trim(p)), lambda p: p != ""), lambda p: F.hash(p)))


def cell(digest: Column, part: int, cells: Column, attempt: int = 0) -> Column:
    """Where a digest lies in a part of the table."""
    return part * cells + F.pmod(F.xxhash64(digest, F.lit(part), F.lit(attempt)), cells)


def fingerprint(digests: Column) -> Column:
    """The table as text: for each cell the number of its digests and their exclusive or, in hexadecimal.

    Digests are hashed once: each becomes a number whose high half has a bit for each of its cells.
    """
    place = lambda d, part: F.call_function("shiftleft", F.lit(1).cast("long"), (cell(d, part, F.lit(PART_CELLS)) + 32).cast("int"))
    placed = lambda d: reduce(Column.bitwiseOR, [place(d, part) for part in range(3)], d.cast("long").bitwiseAND((1 << 32) - 1))
    both = lambda here: F.shiftright(F.shiftleft(F.aggregate(here, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d)), 32), 32)

    def table(numbers: Column) -> Column:
        bits = F.array(*[F.lit(1 << 32 + k) for k in range(3 * PART_CELLS)])
        here = F.transform(bits, lambda bit: F.filter(numbers, lambda d: d.bitwiseAND(bit) != 0))
        return F.array_join(F.transform(here, lambda h: F.concat(F.hex(F.size(h)), F.lit("."), F.hex(both(h)))), " ")

    return F.transform(F.array(F.transform(digests, placed)), table)[0]


def _peeled(pairs: DataFrame, attempt: int) -> DataFrame:
    """Subtract and peel the tables of ``left`` and ``right`` for each ``pair``: ``differing`` digests, and how many
    cells are ``unresolved``. ``pairs`` are partitioned by pair, so all rounds run within one stage.

    The place -1 stands for what was found: its ``n`` counts the digests taken so far.
    """
    cells = F.greatest(F.lit(PART_CELLS), F.ceil(F.col("expected") * CELLS_FOR_EACH * 2**attempt).cast("int"))
    signed = lambda side, n: F.transform(side, lambda d: F.struct(d.alias("digest"), F.lit(n).alias("n")))
    entry = lambda at, n, digest, check: F.struct(at.cast("long").alias("at"), n.cast("long").alias("n"), digest.alias("digest"), check.alias("check"))
    check = lambda digest: F.xxhash64(digest, F.lit("check"))
    table = (
        pairs.withColumn("cells", cells).select("pair", "cells", F.explode(F.concat(signed("left", 1), signed("right", -1))).alias("d"))
        .select("pair", "cells", F.explode(F.array(*[entry(cell(F.col("d.digest"), p, F.col("cells"), attempt), F.col("d.n"), F.col("d.digest"), check(F.col("d.digest"))) for p in range(3)])).alias("e"))
    )
    for turn in range(ROUNDS + 1):
        sums = table.groupBy("pair", "cells", "e.at").agg(
            F.sum("e.n").alias("n"), F.bit_xor("e.digest").alias("digest"), F.bit_xor("e.check").alias("check")).where("n <> 0 or digest <> 0")
        if turn == ROUNDS:
            break
        part, n, digest = turn % 3, F.col("n"), F.col("digest")
        alone = (F.col("at") >= part * F.col("cells")) & (F.col("at") < (part + 1) * F.col("cells")) & (F.abs(n) == 1) & (F.col("check") == check(digest))
        taken = [entry(cell(digest, p, F.col("cells"), attempt), -n, digest, F.col("check")) for p in range(3) if p != part]
        found = entry(F.lit(-1), F.lit(1), F.lit(0), F.lit(0).cast("long"))
        rows = F.when(alone, F.array(found, *taken)).otherwise(F.array(entry(F.col("at"), n, digest, F.col("check"))))
        table = sums.select("pair", "cells", F.explode(rows).alias("e"))
    return sums.groupBy("pair").agg(F.sum(F.when(F.col("at") < 0, F.col("n")).otherwise(0)).alias("differing"), F.count_if(F.col("at") >= 0).alias("unresolved"))


def differing_passages(pairs: DataFrame) -> DataFrame:
    """How many passages only one text of each ``pair`` has, from the digests in ``left`` and ``right``.

    ``expected`` guesses that number. Pairs that cannot be peeled get larger and larger tables until all can. Pairs
    without any difference have no row.
    """
    left, done = pairs, []
    for attempt in count():
        peeled = stored(_peeled(left.repartition("pair"), attempt), "peeled")
        done.append(peeled.where("unresolved = 0").select("pair", "differing"))
        failed = peeled.where("unresolved > 0").select("pair")
        if failed.isEmpty():
            return reduce(DataFrame.union, done)
        left = pairs.join(small_side(failed), "pair", "left_semi")


def following(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``source``, ``doc_id``, ``text``): a number ``row``, ``n_chars``, and ``next_row``
    and ``next_source`` of the row that follows by id and text; the first follows the last.

    Rows without an id come last. Rows are dealt into ranges, each range is ordered on its own, and its last
    row is followed by the first of the next range.
    """
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("digest"), "source")
    ranges = docs.select(place.alias("place"), F.length("text").cast("long").alias("n_chars")).repartitionByRange("place")
    ranges = stored(ranges.withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "row-ranges")
    firsts = ranges.groupBy("range").agg(F.min(F.struct("place", "row")).alias("first"))  # a row for each range
    after = firsts.withColumn("after", F.coalesce(F.lead("first").over(Window.orderBy("range")), F.min_by("first", "range").over(Window.partitionBy(F.lit(1)))))
    inside = ranges.withColumn("next", F.lead(F.struct("place", "row")).over(Window.partitionBy("range").orderBy("place")))
    linked = inside.join(F.broadcast(after), "range").withColumn("next", F.coalesce("next", "after"))
    return linked.select(F.col("place.source").alias("source"), F.col("place.doc_id").alias("doc_id"), "row", "n_chars", F.col("next.row").alias("next_row"), F.col("next.place.source").alias("next_source"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, whose last quarter is replaced by the start
    of the next document, and tell how alike the document is to that version and to the next document.

    Likeness is the share of passages in common: twice the common ones over all of both; 1 without any.
    Each row counts as a document of its own, also where ids repeat or are missing.
    """
    source = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    docs = read_table(spark, tables_dir, "documents").select(source.alias("source"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    links = stored(following(docs).withColumn("quarter", F.floor(F.col("n_chars") / 4).cast("int")), "next-documents")
    texts = docs.select("source", "text")  # both joins deal this out alike, so it is shuffled once
    before = links.select(F.col("next_source").alias("source"), F.col("source").alias("previous"), "quarter")
    starts = texts.join(before, "source").select(F.col("previous").alias("source"), F.expr("left(text, quarter)").alias("start"))
    edited = F.concat(F.expr("left(text, cast(n_chars as int) - quarter)"), F.col("start"))
    versions = stored(
        texts.join(links, "source").join(starts, "source").withColumn("edited", edited)
        .select("row", "next_row", "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), passages(F.col("text")).alias("own"), passages(F.col("edited")).alias("changed"))
        .withColumn("n_own", F.size("own")).withColumn("n_changed", F.size("changed")), "passages")

    pair = lambda to: F.struct("row", F.lit(to).alias("to")).alias("pair")
    own = versions.select(F.col("row").alias("next_row"), F.col("own").alias("right"))
    to_edited = versions.select(pair(0), F.col("own").alias("left"), F.col("changed").alias("right"), ((F.col("n_own") + F.col("n_changed")) * 0.3).alias("expected"))
    to_next = versions.select("row", "next_row", F.col("own").alias("left")).join(own, "next_row").select(
        pair(1), "left", "right", (F.size("left") + F.size("right")).cast("double").alias("expected"))
    differing = differing_passages(to_edited.unionByName(to_next)).groupBy(F.col("pair.row").alias("row")).agg(
        F.sum(F.when(F.col("pair.to") == 0, F.col("differing"))).alias("from_edited"), F.sum(F.when(F.col("pair.to") == 1, F.col("differing"))).alias("from_next"))

    sizes = versions.select(F.col("row").alias("next_row"), F.col("n_own").alias("n_next"))
    likeness = lambda other, differ: F.coalesce(F.try_divide(F.col("n_own") + F.col(other) - F.coalesce(differ, F.lit(0)), F.col("n_own") + F.col(other)), F.lit(1.0))
    near = versions.select("row", "next_row", "n_own", "n_changed").join(sizes, "next_row").join(differing, "row", "left").select(
        "row", likeness("n_changed", "from_edited").alias("near_edited"), likeness("n_next", "from_next").alias("near_next"))
    return versions.join(near, "row").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"), "near_edited", "near_next")
