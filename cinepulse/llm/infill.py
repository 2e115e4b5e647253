"""Turn texts into infilling examples: prefix, middle and suffix, rearranged with a marker before each.

A model that reads such an example from left to right learns to write a missing middle. Texts are moved a
whole batch at a time: the cuts say how far each stretch of bytes shifts, a running sum spreads that over
all bytes, and one scatter writes the output. The way back finds the markers and gathers the bytes again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinepulse.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: Order of the stretches (0: prefix, 1: middle, 2: suffix) in each form, with the marker before each.
ORDERS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}

#: Of 100 texts, so many stay as they are; of 100 others, so many have the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

#: Texts are moved in chunks of about so many bytes.
CHUNK_BYTES = 1 << 21


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow array of texts without nulls, and where each text starts, then the end of the last."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, "i8")[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, "u1") if data else np.empty(0, "u1"))[at[0] : at[-1]], at - at[0]


def as_texts(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """The way back from :func:`joined_bytes`."""
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(np.ascontiguousarray(at, "i8")), pa.py_buffer(data)).cast(pa.string())


def shifted(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places in turn: its new place, if the stretch from each start moves to its target.

    ``starts`` ascend from 0, and empty stretches may repeat one. Each start adds the difference between its shift
    and the one before, so that a running sum gives every place its own.
    """
    moves = targets - starts
    steps = np.zeros(size + 1, "i8")
    np.add.at(steps, starts, np.diff(moves, prepend=0))
    return np.arange(size) + np.cumsum(steps[:size])


def rearrange(texts: pa.Array, first: np.ndarray, second: np.ndarray, forms: np.ndarray) -> pa.Array:
    """Cut each text after ``first`` and ``second`` code points, and put it in its form's order.

    ``forms`` holds ``psm``, ``spm`` or ``plain``; plain texts stay as they are.
    """
    data, at = joined_bytes(texts)
    points = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where each code point starts
    begin = np.searchsorted(points, at[:-1])
    cuts = np.stack([at[:-1], points[begin + first], points[begin + second], at[1:]], axis=1)
    lengths = np.diff(cuts, axis=1)
    moved = forms != "plain"
    ends = np.concatenate([[0], np.cumsum(np.diff(at) + 9 * moved)])
    targets = np.empty_like(lengths)
    out = np.empty(ends[-1], "u1")
    targets[~moved] = ends[:-1][~moved, None] + np.cumsum(lengths[~moved], axis=1) - lengths[~moved]
    for form, order in ORDERS.items():
        rows = np.flatnonzero(forms == form)
        place = ends[rows]
        for marker, stretch in order:
            out[place[:, None] + np.arange(3)] = np.frombuffer(marker, "u1")
            targets[rows, stretch] = place + 3
            place = place + 3 + lengths[rows, stretch]
    out[shifted(cuts[:, :3].ravel(), targets.ravel(), len(data))] = data
    return as_texts(out, ends)


def put_back(examples: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that :func:`rearrange` made these examples of."""
    data, at = joined_bytes(examples)
    moved = forms != "plain"
    sizes = np.diff(at) - 9 * moved
    ends = np.concatenate([[0], np.cumsum(sizes)])
    starts, sources = np.repeat(ends[:-1, None], 3, axis=1), np.repeat(at[:-1, None], 3, axis=1)
    if len(data) > 2:
        inner = (data[:-2] == ord("<")) & (data[2:] == ord(">"))
        found = {m: np.flatnonzero(inner & (data[1:-1] == m[1])) for m in (PREFIX, SUFFIX, MIDDLE)}
    for form, order in ORDERS.items():
        rows = np.flatnonzero(forms == form)
        if not len(rows):
            continue
        marks = [found[marker][np.searchsorted(found[marker], at[rows])] for marker, _ in order]
        marks.append(at[rows + 1])
        lengths = np.empty((len(rows), 3), "i8")
        for k, (_, stretch) in enumerate(order):
            sources[rows, stretch] = marks[k] + 3
            lengths[:, stretch] = marks[k + 1] - marks[k] - 3
        starts[rows] = ends[rows, None] + np.cumsum(lengths, axis=1) - lengths
    starts[~moved, 1:] = ends[1:][~moved, None]
    sources[~moved, 1:] = at[1:][~moved, None]
    return as_texts(data[shifted(starts.ravel(), sources.ravel(), ends[-1])], ends)


def in_chunks(size: np.ndarray) -> Iterator[slice]:
    """Slices of rows that hold about CHUNK_BYTES each, and one row at least."""
    group = np.cumsum(size) // CHUNK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(size)]
    return (slice(a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b)


def _moved(move, texts: pa.Array, *columns: np.ndarray) -> pa.Array:
    parts = [move(texts[s], *(c[s] for c in columns)) for s in in_chunks(np.diff(joined_bytes(texts)[1]))]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


@F.arrow_udf(StringType())
def example(text: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    """:func:`rearrange` as a column."""
    return _moved(rearrange, text, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False), np.array(form.to_pylist()))


@F.arrow_udf(StringType())
def original(output: pa.Array, form: pa.Array) -> pa.Array:
    """:func:`put_back` as a column."""
    return _moved(put_back, output, np.array(form.to_pylist()))


def make_infill_examples(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``n`` (code points), ``form`` (plain, psm or spm), ``prefix_chars``, ``middle_chars`` and ``output``.

    The seed and ``doc_id`` decide form and cuts, so repeated ids are cut alike, and rows without an id as if
    it were empty. Null texts are empty, and those stay plain, as do texts that contain a marker; plain rows
    have null for both lengths. Columns that have one of the new names are replaced.
    """
    docs = docs.drop("n", "form", "prefix_chars", "middle_chars", "output")
    text, digest = F.coalesce("text", F.lit("")), F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("__digest", 8 * k + 1, 8), 16, 10).cast("long")
    cut = lambda k: F.pmod(draw(k), F.col("n") + 1)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker.decode()))
    plain = (F.col("n") == 0) | marked | (draw(2) % 100 >= 100 - PLAIN_PERCENT)
    cuts = (
        docs.withColumn("n", F.length(text).cast("long")).withColumn("__digest", digest)
        .withColumn("form", F.when(plain, "plain").when(draw(3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
        .withColumn("__first", F.least(cut(0), cut(1))).withColumn("__second", F.greatest(cut(0), cut(1)))
    )
    known = lambda value: F.when(F.col("form") != "plain", value)
    return (
        cuts.withColumn("prefix_chars", known(F.col("__first"))).withColumn("middle_chars", known(F.col("__second") - F.col("__first")))
        .withColumn("output", example(text, "__first", "__second", "form")).drop("__digest", "__first", "__second")
    )


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's infilling example, and of the text rebuilt from that example."""
    examples = make_infill_examples(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    checksum = lambda text: F.sha2(text.cast("binary"), 256)
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        checksum(F.col("output")).alias("output_sha256"), checksum(original("output", "form")).alias("restored_sha256"))
