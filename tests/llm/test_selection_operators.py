"""Resampling, token counts and clusters against plain versions of the same work, on tables that also hold odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.llm import clusters, jobs, resampling, token_counts

ODD_TEXTS = [None, "", " ", "\n\n", "two  spaces ", "▁marker ▁▁ x", "a\tb\r\nc\x0bd\x1ce f", "İ. İ, é Σ ΑΣ Σ. é ́x",
             "x" * 900, "ab" * 700, "<|endoftext|> it's 123.", "a<|startoftext|>b <|ENDOFTEXT|>", "日本語テキスト 🎉", "Don't, WE'LL... 3.14"]


def prose(rng: random.Random, n: int) -> str:
    """Invented words of random letters and marks."""
    return " ".join("".join(rng.choices("abcDEéz.9", k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    return [*ODD_TEXTS, *(prose(rng, rng.randint(5, 60)) for _ in range(150)), prose(rng, 30_000)]


def terms(text: str | None, longest: int) -> tuple[int, list[str]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_a_plain_draw(spark, texts, longest):
    target = ["abc dec 9 é", "z z abc", None]
    n_buckets, seed, percent = 50, 7, 30

    def counts(corpus):
        found = [0] * n_buckets
        for text in corpus:
            for term in terms(text, longest)[1]:
                found[zlib.crc32(term.encode()) % n_buckets] += 1
        return found

    s, t = counts(texts), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + n_buckets) / ((a + 1) * (sum(t) + n_buckets)))) for a, b in zip(s, t)]
    expected = {}
    for i, text in enumerate(texts):
        n_words, found = terms(text, longest)
        weight = sum(gain[zlib.crc32(x.encode()) % n_buckets] for x in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [n_words, len(found), weight, weight + noise, None]
    pool = sorted((-v[3], i) for i, v in expected.items() if v[0] >= 20)
    for rank, (_, i) in enumerate(pool[:len(pool) * percent // 100], 1):
        expected[i][4] = rank

    docs = spark.createDataFrame([(i, x, "extra") for i, x in enumerate(texts)], "doc_id long, text string, rank string").repartition(5)
    scored = resampling.with_scores(docs, spark.createDataFrame([(x,) for x in target], "text string"), seed, n_buckets, longest)
    found = resampling.with_ranks(scored.drop("text"), percent, F.col("n_words") >= 20)
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == expected


def test_draw_among_ties_repeated_rows_and_null_keys(spark):
    rows = [(i % 7 - 3 if i % 3 else 0, [None, 5, 2 ** 62, -2 ** 62, i][i % 5]) for i in range(200)]
    scored = spark.createDataFrame(rows, "score long, doc_id long").repartition(6)
    found = resampling.with_ranks(scored, 25, F.lit(True)).collect()
    pool = sorted((-s, k) for s, k in rows if k is not None)
    drawn = sorted((r["rank"], -r.score, r.doc_id) for r in found if r["rank"])
    assert drawn == [(n, *row) for n, row in enumerate(pool[:len(pool) // 4], 1)]
    assert sorted((r.score, str(r.doc_id)) for r in found) == sorted((s, str(k)) for s, k in rows)


def test_draw_from_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    scored = resampling.with_scores(empty, empty, 1)
    assert resampling.with_ranks(scored, 10, F.lit(True)).collect() == []
    one = resampling.with_scores(spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string"), empty, 1)
    assert [r["rank"] for r in resampling.with_ranks(one, 10, F.lit(True)).collect()] == [None, None]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_match_the_library(spark, texts, name):
    path = jobs.tokenizer_file(name)
    if name.endswith(".model"):
        import sentencepiece

        expected = [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])]
    else:
        from tokenizers import Tokenizer

        expected = [len(x.ids) for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    found = docs.select("doc_id", token_counts.token_count(F.col("text"), path).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in found] == expected


def test_token_counts_with_a_table_that_overflows(monkeypatch, texts):
    import pyarrow as pa

    counter = token_counts.TokenCounter(jobs.tokenizer_file("word_bpe_49k.json"))
    usual = counter.of_texts(pa.array(texts))
    monkeypatch.setattr(token_counts, "TABLE_WORDS", 10)
    assert [int(counter.of_texts(pa.array([t]))[0]) for t in texts] == usual.tolist()


def plain_k_means(rows: list[tuple], n_clusters: int, rounds: int, seed: int):
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:n_clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [nearest(v)[1] for _, v in rows]
        for c in range(len(centroids)):
            own = [v for (_, v), m in zip(rows, members) if m == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [nearest(v) for _, v in rows]
    inertia = [sum(d for d, i in found if i == c) for c in range(len(centroids))]
    return [(k, i, d, inertia[i], sum(inertia), centroids[i]) for (k, _), (d, i) in zip(rows, found)]


@pytest.mark.parametrize("n_clusters, rounds, spread", [(1, 2, 3), (2, 1, 2), (9, 3, 3), (40, 6, 60), (500, 2, 4)])
def test_clusters_match_plain_k_means(spark, n_clusters, rounds, spread):
    rng = np.random.default_rng(n_clusters)
    centres = rng.integers(-spread, spread, (12, 5))
    rows = [(int(i) if i % 50 else None, (centres[i % 12] + rng.integers(-2, 3, 5)).tolist()) for i in range(400)]
    rows += rows[:20] + [(1000 + i, [0] * 5) for i in range(60)]
    table = spark.createDataFrame([*rows, (7, None)], "vec_id long, vector array<long>").withColumn("near", F.lit("extra")).repartition(4)
    found = [(r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, list(r.centroid))
             for r in clusters.k_means(table, n_clusters, rounds, 3).collect()]
    assert sorted(found, key=str) == sorted(plain_k_means(rows, n_clusters, rounds, 3), key=str)


def test_clusters_of_nothing_and_of_unequal_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert clusters.k_means(empty, 3, 2, 1).collect() == []
    with pytest.raises(Exception, match="components below"):
        clusters.k_means(spark.createDataFrame([(1, [1, 2]), (2, [1])], "vec_id long, vector array<long>"), 2, 1, 1).collect()


def test_jobs_on_stored_tables(spark, sf0001):
    """The jobs' own settings: tables as they are stored, through plain versions."""
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).collect()]
    s, t = np.zeros(10_000, int), np.zeros(10_000, int)
    own = {r.doc_id: [zlib.crc32(x.encode()) % 10_000 for x in terms(r.text, 1)[1]] for r in docs}
    for found in own.values():
        np.add.at(s, found, 1)
    for text in target:
        np.add.at(t, [zlib.crc32(x.encode()) % 10_000 for x in terms(text, 1)[1]], 1)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10_000) / ((a + 1) * (t.sum() + 10_000)))) for a, b in zip(s, t)]
    weight = {k: sum(gain[b] for b in found) // len(found) if found else 0 for k, found in own.items()}
    drawn = jobs.draw_like_benchmark(spark, sf0001).collect()
    assert {r.doc_id: r.weight for r in drawn} == weight
    assert sum(r["rank"] is not None for r in drawn) == sum(len(found) >= 20 for found in own.values()) // 10

    vectors = spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")).collect()
    rows = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in vectors
            if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected = [(k, c, d, one, total, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
                for k, c, d, one, total, centroid in plain_k_means(rows, 16, 3, 1)]
    assert sorted(map(tuple, jobs.embedding_clusters(spark, sf0001).collect())) == sorted(expected)


def test_jobs_return_every_row_of_the_odd_tables(spark, odd):
    n_docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    drawn = jobs.draw_like_benchmark(spark, odd)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"] and drawn.count() == n_docs
    assert jobs.document_token_counts(spark, odd).where("n_tokens is not null and over_limit is not null").count() == n_docs
    vectors = spark.read.parquet(os.path.join(odd, "embeddings.parquet")).where("size(embedding) = 64")
    usable = vectors.where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))").count()
    assert jobs.embedding_clusters(spark, odd).count() == usable
