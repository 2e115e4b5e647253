"""Pack tokenized documents into sequences of a fixed length with little padding.

Each document is cut into full sequences and one shorter rest. How the rests combine is a cutting-stock
problem over a histogram of piece lengths, which has ``LENGTH_BINS`` rows at most however large the
corpus is. It is solved on the driver by column generation; the resulting patterns are then given to the
pieces by their rank within each length, in Spark.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinepulse.llm.spread import numbered, stored
from cinepulse.llm.token_ids import encoder, portions, tokenizer_file
from cinepulse.sources.tables import read_table

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 0

#: Lengths are rounded up to so many steps of a sequence while patterns are sought.
LENGTH_BINS = 256

#: Stop adding patterns once the linear program is within this share of its optimum.
GAP = 0.002

PIECES = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_OF_TEXT,
                 with_ids: bool = True) -> DataFrame:
    """Encode ``text`` (null: empty), append ``end_id`` and cut every ``length`` tokens.

    Returns a row for each piece: its document, start, length, the document's tokens, the checksum of its
    ids and, unless ``with_ids`` is false, the ids (little-endian unsigned 32-bit integers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, step = np.array([end_id], "<u4").tobytes(), 4 * length
        for batch in batches:
            for rows in portions(batch, 1):
                raw = [x + end for x in encoder(tokenizer).encode(rows.column(1))]
                pieces = [(d, s // 4, len(x) // 4, x[s : s + step]) for d, x in zip(rows.column(0).to_pylist(), raw, strict=True) for s in range(0, len(x), step)]
                docs_, starts, totals, ids = zip(*pieces, strict=True)
                columns = [pa.array(docs_, pa.int64()), pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(totals, pa.int64()), pa.array(map(zlib.crc32, ids), pa.int64())]
                names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def best_pattern(worth: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The most valuable multiset of lengths that fits: ``worth[l]`` is the value of one piece of length l."""
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        gains = worth[1 : room + 1] + value[room - 1 :: -1][:room]
        piece = int(gains.argmax()) + 1
        if gains[piece - 1] > value[room - 1]:
            value[room], last[room] = gains[piece - 1], piece
        else:
            value[room] = value[room - 1]
    pattern, room = Counter(), capacity
    while room > 0:
        if last[room]:
            pattern[int(last[room])] += 1
            room -= last[room]
        else:
            room -= 1
    return float(value[capacity]), pattern


def patterns(wanted: dict[int, int], capacity: int) -> list[tuple[Counter, float]]:
    """Patterns and how often to use each, from the linear program over all ways to fill a sequence.

    Column generation with a revised simplex: the basis starts with lengths that complement each other,
    and each step prices all other patterns at once with a knapsack.
    """
    lengths = sorted(n for n in wanted if wanted[n])
    if not lengths:
        return []
    row, basis = {n: k for k, n in enumerate(lengths)}, []
    inverse = np.zeros((len(lengths), len(lengths)))  # of the matrix of patterns, each of two lengths at most
    for k, n in enumerate(lengths):
        other = capacity - n
        paired = other != n and 0 < wanted.get(other, 0)
        if paired and (wanted[n], n) < (wanted[other], other):  # all of these go with the more frequent length
            basis.append(Counter({n: 1, other: 1}))
            inverse[k, k], inverse[row[other], k] = 1, -1 / (capacity // other)
        else:
            basis.append(Counter({n: capacity // n}))
            inverse[k, k] = 1 / (capacity // n)
    used = np.maximum((inverse * np.array([wanted[n] for n in lengths], float)).sum(axis=1), 0)
    worth = np.zeros(capacity + 1)
    while True:
        worth[lengths] = inverse.sum(axis=0)
        value, pattern = best_pattern(worth, capacity)
        if value <= 1 + GAP:
            return list(zip(basis, used.tolist(), strict=True))
        column = sum(count * inverse[:, row[n]] for n, count in pattern.items())
        ratios = np.where(column > 1e-9, used / np.maximum(column, 1e-9), np.inf)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        used -= step * column
        used[leaves] = step
        np.maximum(used, 0, out=used)
        inverse[leaves] /= column[leaves]
        column[leaves] = 0
        inverse -= np.outer(column, inverse[leaves])
        basis[leaves] = pattern


def fill_best(pieces: list[int], capacity: int) -> Counter:
    """Patterns for a few left-over pieces: longest first, each to the fullest sequence that has room."""
    rooms: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    for piece in sorted(pieces, reverse=True):
        room = next((r for r in range(piece, capacity) if rooms[r]), capacity)
        sequence = rooms[room].pop() if rooms[room] else []
        sequence.append(piece)
        rooms[room - piece].append(sequence)
    return Counter(tuple(s) for group in rooms for s in group)


def plan_sequences(wanted: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Which sequences the pieces of each length go to, as rows (length, first rank, last rank, pieces of
    this length in each sequence, first sequence)."""
    left, chosen = Counter(wanted), Counter()
    for pattern, often in patterns(wanted, capacity):
        times = min([int(often + 1e-6), *(left[n] // k for n, k in pattern.items())])
        if times:
            chosen[tuple(sorted(pattern.elements(), reverse=True))] += times
            left.subtract({n: k * times for n, k in pattern.items()})
    chosen.update(fill_best(list(left.elements()), capacity))
    rows, ranks, sequence = [], Counter(), 0
    for pieces, times in sorted(chosen.items(), reverse=True):
        for n, count in Counter(pieces).items():
            rows.append((n, ranks[n], ranks[n] + count * times - 1, count, sequence))
            ranks[n] += count * times
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; offsets are gapless from 0.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``). Rows with equal ids are
    separate pieces. Other columns pass through, but for earlier ones named as the two new ones.
    """
    unit = -(-capacity // LENGTH_BINS)
    bins = capacity // unit  # longer pieces than these bins hold fill a sequence each, as the last bin does
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn("__piece", F.monotonically_increasing_id()), "pieces")
    lengths = pieces.select("__piece", "doc_id", "start", "length", F.least(F.ceil(F.col("length") / unit), F.lit(bins)).alias("__bin"))
    wanted = {r[0]: r[1] for r in lengths.groupBy("__bin").count().collect()}  # at most LENGTH_BINS rows
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(wanted, bins), "__bin long, __first long, __last long, __count long, __sequence long"
    )
    ranked = numbered(lengths, ["__bin"], ["doc_id", "start"], "__rank")
    inside = (ranked["__bin"] == plan["__bin"]) & F.col("__rank").between(F.col("__first"), F.col("__last"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "__rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        ranked.join(F.broadcast(plan), inside)
        .withColumn("sequence_id", F.col("__sequence") + F.floor((F.col("__rank") - F.col("__first")) / F.col("__count")))
        .select("__piece", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    )
    return pieces.join(placed, "__piece").drop("__piece")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    packed = pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
