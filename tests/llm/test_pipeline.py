"""The corpus pipeline as a whole."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_or_change_the_corpus(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = first = spark.read.parquet(f"{tables}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
        assert docs.columns == first.columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    packed = corpus_pipeline.run(spark, tables)
    assert packed.count() == packed.select("sequence_id", "offset").distinct().count() > 0


def test_rows_are_dropped_one_by_one_where_ids_repeat_or_are_missing(spark, scratch):
    """Made-up documents: junk shares an id with prose, and copies have one id or none."""
    prose = " ".join(f"word{j}" for j in range(60))
    different = ["".join(chr(97 + (j * (k + 3) ** 2 + j // 5) % 26) + " " * (j % 5 == 4) for j in range(450)) for k in range(3)]
    rows = [(1, prose), (1, "too short"), (2, different[0]), (2, different[0]), (None, different[1]), (None, different[1]), (7, different[1]), (8, different[2])]
    columns = "doc_id long, text string, lang string, source string, n_chars int"
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], columns)
    left = corpus_pipeline.drop_junk(spark, docs.where("doc_id = 1"), "")
    assert [r["text"] for r in left.collect()] == [prose]
    left = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id is null or doc_id > 1"), "")
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(2, different[0]), (7, different[1]), (8, different[2])]
    assert left.columns == docs.columns
