"""Write a corpus as flat binary token files for training, and read them back through memory maps.

A token folder holds, for each part, three flat files:

* ``<part>.tokens``: the ids of all its documents in turn, as unsigned 16-bit integers, or 32-bit ones
  if the vocabulary needs them (little-endian);
* ``<part>.ends``: for each document, where its ids end in that file, as unsigned 64-bit integers;
* ``<part>.docs``: the documents' ids as signed 64-bit integers.

``parts`` is a Parquet table with a row for each part. A part's place in the whole corpus is the sum of
the tokens of the parts before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinepulse.llm.token_ids import encoder, portions, tokenizer_file
from cinepulse.session import run_folder
from cinepulse.sources.tables import read_table

END_OF_TEXT = 2

#: Documents read at a time in a task.
BATCH = 256

#: Stands for a null document id in the files.
NO_ID = np.iinfo("<i8").min


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_OF_TEXT) -> DataFrame:
    """Encode ``text`` of each document, append ``end_id``, and write token files in order of ``doc_id``.

    A null text is empty, and null ids come first. Repeated ids are all kept, in order of their texts.
    Other columns are not written. Returns the table of parts; an attempt that failed or ran twice
    leaves files that no row of this table names.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part, name, n_docs, n_tokens = TaskContext.get().partitionId(), uuid.uuid4().hex, 0, 0
        store, path = fs.FileSystem.from_uri(folder)
        out = None
        for batch in batches:
            for rows in portions(batch, 1):
                texts = [np.frombuffer(x, "<u4") for x in encode.encode(rows.column(1))]
                if out is None:
                    out = [store.open_output_stream(f"{path}/{name}.{kind}") for kind in ("tokens", "ends", "docs")]
                ends = n_tokens + np.cumsum([len(x) + 1 for x in texts], dtype="<u8")
                out[0].write(b"".join(y for x in texts for y in (x.astype(f"<u{width}").tobytes(), end_id.to_bytes(width, "little"))))
                out[1].write(ends.tobytes())
                out[2].write(rows.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_docs, n_tokens = n_docs + len(texts), int(ends[-1])
        if out:
            for file in out:
                file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "width": [width], "docs": [n_docs], "tokens": [n_tokens]})

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    parts = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, "part long, name string, width long, docs long, tokens long")
    parts.write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). Local files are memory-mapped."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        def numbers(name: str, kind: str, dtype: str) -> np.ndarray:
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(f"{path}/{name}.{kind}", dtype, mode="r")
            with store.open_input_file(f"{path}/{name}.{kind}") as file:
                return np.frombuffer(file.read(), dtype)

        for part in (row for batch in batches for row in batch.to_pylist()):
            tokens = numbers(part["name"], "tokens", f"<u{part['width']}")
            ends, docs = numbers(part["name"], "ends", "<u8").astype("i8"), numbers(part["name"], "docs", "<i8")
            starts = np.concatenate([[0], ends[:-1]])
            for k in range(0, len(docs), BATCH):
                s, e, d = starts[k : k + BATCH], ends[k : k + BATCH], docs[k : k + BATCH]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(np.array(d), mask=d == NO_ID),
                    "start": s + part["base"],
                    "n_tokens": e - s,
                    "ids": pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(s, e, strict=True)], pa.binary()),
                })

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(f"{folder}/parts")  # a row for each file
    based = parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return based.repartition(max(1, parts.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold for each document."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
