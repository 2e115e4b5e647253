"""Mix a corpus's sources to target weights by repeating documents at random."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.spread import small_side, stored
from cinepulse.sources.tables import read_table

#: Without given weights, a source's target share grows with its size to this power: below 1, small
#: sources are repeated and large ones thinned out.
EXPONENT = 0.7

SEED = 17

#: A larger mean is drawn as a sum of equal parts of at most this size, whose distribution is tabulated.
LARGEST_PART, TABULATED = 16, 80


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """``__rate`` for each ``__origin``: how often its documents should appear on average.

    Sizes are characters of text. The output has ``epochs`` times the input's size. ``weights`` need not
    add up to 1; sources they do not name get none.
    """
    sizes = docs.groupBy("__origin").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(EXPONENT)))
    else:
        weighted = sizes.withColumn("weight", F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]), F.col("__origin")), F.lit(0.0)))
    totals = weighted.agg(F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights"))
    share = F.try_divide(F.col("weight"), F.col("all_weights"))
    return weighted.crossJoin(F.broadcast(totals)).select("__origin", (F.coalesce(share, F.lit(0.0)) * F.col("all_sizes") * epochs / F.col("size")).alias("__rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = SEED) -> DataFrame:
    """Repeat each row of ``docs`` (``doc_id``, ``text``, ``source``) a Poisson number of times, in random order.

    The number comes from a hash of ``seed``, id and text, so reruns and lost tasks repeat it; equal rows
    are repeated equally often. A row may get no copy. Rows without a source form one source. Returns the
    columns of ``docs`` and ``copy``, which counts a row's copies from 1.
    """
    columns = [c for c in docs.columns if c.lower() != "copy"]
    docs = docs.select(*columns).withColumn("__origin", F.coalesce("source", F.lit("")))
    parts = F.greatest(F.lit(1), F.ceil(F.col("__rate") / LARGEST_PART))
    chance = F.exp(-F.col("__rate") / F.col("__parts"))
    grown = lambda a, k: F.struct((a["p"] * F.col("__rate") / F.col("__parts") / k).alias("p"), F.concat(a["below"], F.array(F.element_at(a["below"], -1) + a["p"] * F.col("__rate") / F.col("__parts") / k)).alias("below"))
    table = F.aggregate(F.sequence(F.lit(1), F.lit(TABULATED)), F.struct(chance.alias("p"), F.array(chance).alias("below")), grown)["below"]
    rates = stored(repetition_rates(docs, weights, epochs), "rates").withColumn("__parts", parts).withColumn("__below", table)

    own = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = lambda k: F.shiftrightunsigned(F.xxhash64(own, k), 11) / F.lit(float(1 << 53))
    drawn = lambda k: F.transform(F.array(uniform(k)), lambda u: F.size(F.filter("__below", lambda b: b <= u)))[0]
    count = F.aggregate(F.transform(F.sequence(F.lit(1), F.col("__parts")), drawn), F.lit(0), lambda a, x: a + x)
    repeated = docs.join(small_side(rates), "__origin").withColumn("__copies", count).where("__copies > 0")
    placed = repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).withColumn("__place", F.xxhash64(own, F.lit("place"), "copy"))
    return placed.repartition("__place").sortWithinPartitions("__place").select(*columns, "copy")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain weight, in random order."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
