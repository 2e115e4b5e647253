"""Prepare a text corpus for training: judge, deduplicate, clean, mix and pack its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.mixing import mix_sources
from cinepulse.llm.near_duplicates import group_near_duplicates
from cinepulse.llm.packing import pack, token_pieces
from cinepulse.llm.quality_rules import judge_quality
from cinepulse.llm.secret_scan import masked
from cinepulse.llm.spread import small_side, stored, with_row_key
from cinepulse.llm.token_ids import tokenizer_file
from cinepulse.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs``, keyed by ``__row``, but for the ``rejected`` rows."""
    return docs.join(small_side(stored(rejected.select("__row"), "rejected")), "__row", "left_anti").drop("__row")


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Each row is judged on its own, also where ids repeat or are missing."""
    docs = with_row_key(docs, "__row")
    judged = judge_quality(docs.select(F.col("__row").alias("doc_id"), "text", "lang"))
    return without(docs, judged.where("not kept").select(F.col("doc_id").alias("__row")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Rows without an id come last."""
    docs = with_row_key(docs, "__row")
    groups = group_near_duplicates(docs.select(F.col("__row").alias("doc_id"), "text")).where("n_shingles > 0")
    members = stored(groups.select(F.col("doc_id").alias("__row"), "component_id").join(docs.select("__row", "doc_id"), "__row"), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first"), F.count(F.lit(1)).alias("size"))
    others = members.join(first.where("size > 1"), "component_id").where("__row <> first.__row")
    return without(docs, others)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials masked and ``n_chars`` counted anew."""
    clean = docs.withColumn("text", masked("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out at random, so that sources reach their target weights."""
    return mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, and where each piece lies in the training sequences."""
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
