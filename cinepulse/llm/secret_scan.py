"""Find credentials in texts, and mask them.

Keywords are found with one Aho-Corasick automaton; regular expressions run only where it hits. Tokens
that carry a checksum of themselves are reported only if it is right.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.sources.tables import read_table

#: Kinds of spans, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "issued")

#: Kinds found by their form alone.
BASE_KINDS = KINDS[:3]

#: A name followed by its value; values shorter than VALUE_LENGTH are no secrets.
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
VALUE_LENGTH = 12

ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
HEX_KEY = re.compile("[0-9a-f]{16,}")

#: Access tokens whose last six characters are the CRC-32 of the 30 before them, in base 62.
ISSUED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
ISSUERS = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

LOWER = {a: a + 32 for a in range(ord("A"), ord("Z") + 1)}
MASK = "[secret]"


def token_checksum(body: str) -> str:
    """Six characters in base 62."""
    number, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = BASE62[digit] + digits
    return digits


@cache
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in (("assign", NAMES), ("access", ("akia",)), ("issued", ISSUERS)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret by start, then kind; code points, end exclusive. Null: none.

    Spans of one kind do not overlap, those of different kinds may. A name whose value is too short still
    takes up its characters: a name within them starts nothing.
    """
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # a few letters become two characters
        lower = text.translate(LOWER)
    spans, done = [("hex", *m.span()) for m in HEX_KEY.finditer(text)], dict.fromkeys(KINDS, 0)
    for start, kind in sorted((last + 1 - size, kind) for last, (kind, size) in automaton().iter(lower)):
        if start < done[kind]:
            continue
        match = {"assign": ASSIGNED, "access": ACCESS_KEY, "issued": ISSUED}[kind].match(text, start)
        if match:
            done[kind] = match.end()
            if kind == "access" or (kind == "assign" and len(match[1]) >= VALUE_LENGTH) or (kind == "issued" and token_checksum(match[1]) == match[2]):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str) -> str:
    """The text with each stretch that secrets cover replaced by MASK."""
    pieces, end = [], 0
    for _, start, stop in find_spans(text):
        if start >= end:
            pieces += [text[end:start], MASK]
        end = max(end, stop)
    return "".join([*pieces, text[end:]]) if pieces else text


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))
    names = ("kind", "start", "end")
    return pa.array([[dict(zip(names, s, strict=True)) for s in find_spans(t)] for t in texts.to_pylist()], kind)


def _masks(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else mask(t) for t in texts.to_pylist()], pa.string())


def secret_spans(text: str | Column) -> Column:
    """Spans of the secrets in each text (see ``find_spans``); none in a null text."""
    return F.arrow_udf(_spans, "array<struct<kind: string, start: int, end: int>>")(text)


def masked(text: str | Column) -> Column:
    """Each text with its secrets masked; null stays null."""
    return F.arrow_udf(_masks, "string")(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the spans found by form, and all spans.

    Each row has a result of its own, also where ids repeat or are missing. A null or empty text has no secrets.
    """
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )
