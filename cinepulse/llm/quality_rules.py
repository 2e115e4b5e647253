"""Tell running text from junk by how far its letters and words are from its language's usual ones.

Every language's reference is built from all documents marked with it: how its characters divide into
classes, and how often its most common words occur. A document whose Jensen-Shannon distance to either
reference is large is rejected. Short documents are not judged this way, as their histograms say little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinepulse.llm.spread import small_side, stored
from cinepulse.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Character classes of the first histogram that are counted on their own. The others are symbols, white
#: space, characters outside ASCII (by their bytes beyond the first) and the rest, which is mostly small letters.
CHARACTER_CLASSES = ("[A-Z]", "[0-9]", "[.,;:!?'\"()-]")

#: The blank between two words, and the punctuation on both sides of it.
BETWEEN_WORDS = r"""[.,;:!?'"()-]*+ [.,;:!?'"()-]*+"""

#: Words of the second histogram; a last bin takes all others.
COMMON_WORDS = 30

#: Fewer words fail outright.
LEAST_WORDS = 50

#: More words than this in repeated three-word windows fail outright.
MOST_REPEATED_PERCENT = 50

#: Fewer words than this are not compared with a reference.
JUDGED_WORDS = 100

#: Largest distances (0 to 1) from the references that pass.
MOST_CHARACTER_DISTANCE = 0.22
MOST_WORD_DISTANCE = 0.31


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``__words`` lie in a window of three that occurs at least twice.

    Each step is a column of its own, so that sorting and searching for repeats run as compiled code. Where
    a text has repeats, the hash of each window gives up its highest bits for the window's place; sorting
    then brings equal windows together in order.
    """
    none, hashes, bits = F.array().cast("array<bigint>"), F.col("__hashes"), F.col("__bits")
    joined = lambda a, b: F.xxhash64(a, b)
    pairs = F.zip_with(hashes, F.expr("slice(__hashes, 2, size(__hashes))"), joined)
    windows = F.slice(F.zip_with(pairs, F.expr("slice(__hashes, 3, size(__hashes))"), joined), F.lit(1), F.size(hashes) - 2)
    placed = F.transform("__windows", lambda h, k: F.call_function("shiftleft", h, bits).bitwiseOR(k.cast("long")))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")
    same = lambda x, k: F.coalesce(F.get("__windows", place(F.get("__placed", k))) == F.get("__windows", place(x)), F.lit(False))
    alike = lambda x, k: F.coalesce(F.call_function("shiftright", F.get("__placed", k).bitwiseXOR(x), bits) == 0, F.lit(False)) & same(x, k)
    found = F.filter("__placed", lambda x, k: alike(x, k - 1) | alike(x, k + 1))
    new = F.transform("__starts", lambda x, k: F.least(F.lit(3), F.coalesce(F.get("__starts", k + 1) - x, F.lit(3))))
    return (
        docs.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
        .withColumn("__windows", F.when(F.size(hashes) > 3, windows).otherwise(none))
        .withColumn("__bits", F.length(F.bin(F.size("__windows"))))
        .withColumn("__placed", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.sort_array(placed)).otherwise(none))
        .withColumn("__starts", F.sort_array(F.transform(found, place)))
        .withColumn("n_repeat_words", F.aggregate(new, F.lit(0), lambda a, x: a + x).cast("long"))
        .drop("__hashes", "__windows", "__bits", "__placed", "__starts")
    )


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the outright rules use, and the list of words as ``__words``. Null text: empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counted = (
        docs.withColumn("__words", F.regexp_extract_all(text, F.lit(WORD), 0))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    )
    return with_repeated_words(counted)


def plain_words(words: Column) -> Column:
    """Words in lower case without the punctuation around them; those that are nothing else are empty."""
    around = F.lit(" ")
    return let(F.split(F.lower(F.concat(around, F.array_join(words, " "), around)), BETWEEN_WORDS), lambda x: F.slice(x, F.lit(2), F.greatest(F.lit(0), F.size(x) - 2)))


def word_references(docs: DataFrame) -> DataFrame:
    """``common`` (words) and ``usual_words`` (their shares, then that of all others) of each ``language``."""
    words = docs.select("language", F.explode(plain_words(F.regexp_extract_all("text", F.lit(WORD), 0))).alias("word"))
    counts = words.groupBy("language", "word").count()
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    ranks = Window.partitionBy("language").orderBy(F.desc("count"), "word")
    top = counts.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= COMMON_WORDS)
    listed = top.groupBy("language").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top"))
    shares = F.transform("top", lambda t: t["count"] / F.col("total"))
    rest = 1 - F.aggregate(shares, F.lit(0.0), lambda a, x: a + x)
    return listed.join(totals, "language").select("language", F.col("top.word").alias("common"), F.concat(shares, F.array(rest)).alias("usual_words"))


def divergence(counts: Column, usual: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram of counts from a list of shares; null without counts."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    shares = lambda c: let(F.aggregate(c, F.lit(0.0), lambda a, x: a + x), lambda n: F.transform(c, lambda x: F.try_divide(x, n)))
    terms = F.zip_with(let(counts, shares), usual, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def judge_quality(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``, ``lang``): its counts, ``base_failed``, distances and ``kept``.

    Documents without a language form one of their own. Null texts are empty, and so fail. Repeated rows
    are judged alike, and every row of ``docs`` has a row here.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("language"))
    longest = F.array_max(F.transform("common", lambda w: F.octet_length(w)))
    references = small_side(stored(word_references(docs).withColumn("longest", longest), "word-references"))
    text, known = F.coalesce("text", F.lit("")), F.coalesce("common", F.array().cast("array<string>"))
    sizes = F.array(
        *[F.regexp_count(text, F.lit(c)) for c in CHARACTER_CLASSES], F.col("n_symbols").cast("int"),
        F.length(text) - F.col("word_chars").cast("int"), F.octet_length(text) - F.length(text))
    classes = let(sizes, lambda s: F.concat(s, F.array(F.greatest(F.lit(0), F.length(text) - F.aggregate(s, F.lit(0), lambda a, x: a + x)))))
    common = F.filter(plain_words(F.col("__words")), lambda w: (F.octet_length(w) <= F.col("longest")) & F.array_contains(known, w))  # most words are longer
    usual = lambda words: F.concat(
        F.transform(known, lambda c: F.size(words) - F.size(F.array_remove(words, c))), F.array(F.col("n_words").cast("int") - F.size(words)))
    measured = stored(
        with_measures(docs).join(references, "language", "left")
        .withColumn("characters", classes)
        .withColumn("word_distance", divergence(let(common, usual), F.col("usual_words")))
        .drop("text", "__words", "common", "longest", "usual_words"), "text-measures")

    sums = [F.sum(F.col("characters")[k]) for k in range(len(CHARACTER_CLASSES) + 4)]
    characters = measured.groupBy("language").agg(F.array(*sums).alias("sums")).select(
        "language", let(F.aggregate("sums", F.lit(0).cast("long"), lambda a, x: a + x), lambda n: F.transform("sums", lambda s: F.try_divide(s, n))).alias("usual_characters"))
    few = small_side(stored(characters, "character-references"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    near = (F.col("character_distance") <= MOST_CHARACTER_DISTANCE) & (F.col("word_distance") <= MOST_WORD_DISTANCE)
    return (
        measured.join(few, "language", "left")
        .withColumn("character_distance", F.when(F.col("n_words") > 0, divergence(F.col("characters"), F.col("usual_characters"))))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ((F.col("n_words") < JUDGED_WORDS) | near))
        .drop("characters", "usual_characters")
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")
