"""Infilling examples against plain slicing of Python strings."""

import hashlib
from collections import Counter

import pytest

from cinepulse.llm import infill


def plain_example(doc_id, text):
    """Form, lengths and output by slicing."""
    digest, n = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(), len(text)
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not n or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: some empty, null, of one character, of several bytes a character, very long, or with parts of markers."""
    odd = [None, "", "x", "é", "\U0001f600", "a<P>b", "<M>", "<", "<S", "P>", "<P<S<M>>", "<€>", "\x00\n", "<P" * 50]
    return odd * 4 + [f"{k} über <{k}> \U0001f600 " * (k % 37) for k in range(300)] + ["long € line\n" * 300_000]


def test_examples_equal_sliced_ones_and_are_put_back(spark, texts):
    ids = [None if k % 50 == 7 else k // 2 if k % 50 == 9 else k for k in range(len(texts))]
    docs = spark.createDataFrame([(d, t, "own", k) for k, (d, t) in enumerate(zip(ids, texts, strict=True))], "doc_id long, text string, form string, at int")
    made = infill.make_infill_examples(docs).withColumn("back", infill.original("output", "form"))
    rows = {r["at"]: r for r in made.collect()}
    assert len(rows) == len(texts)
    for k, (doc_id, text) in enumerate(zip(ids, texts, strict=True)):
        r = rows[k]
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_example(doc_id, text or "")
        assert (r["n"], r["back"], r["text"]) == (len(text or ""), text or "", text)
    assert min(Counter(r["form"] for r in rows.values()).values()) > 10


def test_checksums_cover_whole_texts(spark, texts, scratch):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    checksum = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {r["doc_id"]: r for r in infill.infill_documents(spark, scratch).collect()}
    for k, text in enumerate(t or "" for t in texts):
        assert (rows[k]["output_sha256"], rows[k]["restored_sha256"]) == (checksum(plain_example(k, text)[3]), checksum(text))


def test_no_documents_give_no_examples(spark):
    assert infill.make_infill_examples(spark.createDataFrame([], "doc_id long, text string")).collect() == []
