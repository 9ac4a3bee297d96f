"""The stages of the corpus pipeline on a small table."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_thin_the_corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_toxic(spark, docs, folder), folder)
    assert kept.columns == columns and before * 0.6 < kept.count() < before
    mixed = corpus_pipeline.mix_sources(spark, corpus_pipeline.cut_repeated_passages(spark, kept, folder), folder)
    assert mixed.columns == columns
    assert {r[0] for r in mixed.select("doc_id").collect()} == {r[0] for r in kept.select("doc_id").collect()}
    assert mixed.count() > 1.1 * kept.count()


def test_run_ends_in_token_ids(spark, data_root):
    found = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).select("text", "ids", "decoded").collect()
    assert found and all(r.decoded == r.text and r.ids[-1] == 2 for r in found)


def test_passages_of_51_short_words_are_cut(spark):
    passage = " ".join("abcdefghijklmnopq"[i % 17] * (1 + i % 3) for i in range(51))
    rows = [(i, f"begin{i} {passage} end{i}", "en", "s", 0) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    assert {r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()} == {f"begin{i} end{i}" for i in range(3)}


def test_one_copy_of_repeated_rows_is_left(spark):
    """Rows that share an id or have none, with equal, nearly equal and other texts, through both stages that drop repeats."""
    texts = [" ".join(f"{name}{i}" for i in range(150)) for name in ("one", "two", "three", "four")]
    ids = [(1, 0), (1, 0), (1, 1), (None, 1), (None, 2), (None, 2), (7, 3), (5, 3)]
    rows = [(i, texts[t], "en", "s", len(texts[t])) for i, t in ids] + [(None, texts[2] + " more", "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.drop_near_duplicates(spark, docs, ""), "").collect()
    assert sorted((r.doc_id or 0, r.text.removesuffix(" more")) for r in kept) == sorted(
        [(1, texts[0]), (1, texts[1]), (0, texts[2]), (5, texts[3])])


def test_documents_that_share_four_fifths_are_near_duplicates(spark):
    """100 of 122 five-word shingles are shared, a similarity of 0.82."""
    texts = [" ".join(f"word{i}" for i in range(n)) for n in (104, 126)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]
