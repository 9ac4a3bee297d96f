"""The text operators against plain versions of the same work, on small tables that also hold odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadrisk.llm import (components, fingerprints, jobs, licenses, mixing, near_dedup, pieces, repeated_passages, shards,
                          token_blocks, top_k, toxicity)
from roadrisk.session import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars int, ids string"


def prose(rng: random.Random, n: int) -> str:
    """Invented words of random letters."""
    return " ".join("".join(rng.choices("abcdeéz", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages, one long text, and texts that are null, empty or hold odd characters."""
    rng = random.Random(7)
    base = [prose(rng, rng.randint(80, 300)) for _ in range(12)]
    near = []
    for text in base[:6]:
        for changes in (1, 3, 6, 12):
            words = text.split(" ")
            for i in rng.sample(range(len(words)), changes):
                words[i] = prose(rng, 1)
            near.append(" ".join(words))
    passage = prose(rng, 120)
    shared = [f"{prose(rng, 40)} {passage} {prose(rng, 30)}" for _ in range(3)]
    odd = [None, "", " ", "\n\n", "one", "ONE", "two  spaces ", "▁marker ▁▁ x", "a\tb\r\nc\x0bd\x1ce", "é Σ ΑΣ İ ..,", "x" * 900,
           "ab" * 700, "<|endoftext|> it's 123.", "日本語テキスト 🎉"]
    return [*base, *near, *shared, *base[:2], prose(rng, 6000), *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents with a null source, and an extra column named like a result."""
    rows = [(i * 3, t, "en", [None, "a", "b"][i % 3], None, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def by_id(rows, column="doc_id"):
    return {r[column]: r for r in rows.collect()}


def word_shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked(sets: list[set], least: int) -> list[int]:
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= least * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("threshold", [0.85, 0.8])
def test_near_duplicates_match_all_pairs(docs, texts, threshold):
    found = by_id(near_dedup.near_duplicates(docs, threshold))
    sets = [word_shingles(t) for t in texts]
    assert [found[3 * i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[3 * i]["component_id"] for i in range(len(texts))] == [3 * g for g in linked(sets, round(100 * threshold))]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_near_duplicates_in_crowded_regions(spark, monkeypatch):
    """Near copies of one text, more than a region or a block may hold."""
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 40)
    rng = random.Random(3)
    base, texts = prose(rng, 150).split(" "), []
    for _ in range(700):
        words = list(base)
        for i in rng.sample(range(len(words)), rng.randint(0, 5)):
            words[i] = prose(rng, 1)
        texts.append(" ".join(words))
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    expected = linked([word_shingles(t) for t in texts], 85)
    assert [found[i]["component_id"] for i in range(len(texts))] == expected


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)], "a long, b long")
    found = {r.a: r.b for r in components.components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_piece_ids_equal_the_library(docs, texts):
    import sentencepiece

    path = jobs.tokenizer_file(jobs.PIECE_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(pieces.with_pieces(docs, path))
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_eos=True)
        assert found[3 * i]["ids"] == ids
        assert found[3 * i]["decoded"] == model.decode(ids)


def test_pieces_of_a_large_batch_come_a_few_rows_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1200), "text": [f"row {i}" for i in range(1200)]})
    parts = list(pieces.coded(iter([batch]), "text", ["doc_id", "text", "ids", "decoded"], jobs.tokenizer_file(jobs.PIECE_MODEL)))
    assert [part.num_rows for part in parts] == [500, 500, 200]
    assert [x for part in parts for x in part.column("decoded").to_pylist()] == [f"row {i}" for i in range(1200)]


def test_words_of_letters_are_neither_cleaned_nor_split(monkeypatch):
    table, text = token_blocks.WordTable(jobs.tokenizer_file(jobs.WORD_TOKENIZER)), "größe kitten!? Kitten; xyzzy, naïve (2019)"
    seen, own = [], table._ids
    monkeypatch.setattr(table, "_ids", lambda texts: seen.extend(texts) or own(texts))
    assert np.frombuffer(table.encode([text])[0], "<u4").tolist() == table.tokenizer.encode(text, add_special_tokens=False).ids
    assert not any(c.isalpha() for words in seen for c in words)


def test_joined_words_encode_as_the_library_does(monkeypatch):
    """Made-up strings of marks, special tokens, odd white space, combining marks and mixed case, in several batches."""
    monkeypatch.setattr(token_blocks, "JOINED_WORDS", 7)
    rng = random.Random(11)
    parts = [*"abAZzé   \n\t.,~<|>'s12-İıΣς\u0301漢🎉\u00a0\u0085`;", "<|endoftext|>", "<|ENDOFTEXT|>", " ~ ", "I'LL", "~~"]
    made_up = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(6000)]
    table = token_blocks.WordTable(jobs.tokenizer_file(jobs.WORD_TOKENIZER))
    found = [ids for at in range(0, len(made_up), 2000) for ids in table.encode(made_up[at:at + 2000])]
    whole = table.tokenizer.encode_batch(made_up, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [x.ids for x in whole]


def test_token_blocks_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    out = fresh_dir(spark, "test-token-blocks") + "/corpus"
    token_blocks.write(docs, out, path, end_id=2)
    found, start, tokenizer = by_id(token_blocks.read(spark, out)), 0, Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        row = found[3 * i]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_packed_blocks_keep_outliers_and_ranges():
    rng = np.random.default_rng(1)
    ids = rng.integers(5000, 5200, 3 * token_blocks.BLOCK + 17).astype(np.uint32)
    ids[rng.integers(0, len(ids), 90)] = rng.integers(0, 2 ** 32, 90, dtype=np.uint32)
    packed = token_blocks.pack(ids)
    assert len(packed) < 1.3 * len(ids)
    assert (token_blocks.unpack(packed) == ids).all()
    for a, b in ((0, 1), (4095, 4097), (9000, 12305), (12304, 99999), (7, 7)):
        assert (token_blocks.unpack(packed, a, b) == ids[a:b]).all()
    assert len(token_blocks.unpack(token_blocks.pack(ids[:0]))) == 0


def repeats(texts: list[bytes], length: int) -> list[np.ndarray]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        cut = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                cut[i:i + length] = True
        out.append(cut)
    return out


@pytest.mark.parametrize("group_rows", [repeated_passages.GROUP_ROWS, 2])
def test_repeated_passages_match_every_string(docs, texts, group_rows):
    data = [(t or "").encode() for t in texts]
    spans = {r.id: r.spans for r in repeated_passages.repeated_spans(
        docs.select(F.col("doc_id").alias("id"), "text"), group_rows).collect()}
    for i, cut in enumerate(repeats(data, repeated_passages.LENGTH)):
        found = np.zeros(len(cut), bool)
        for s in spans.get(3 * i, []):
            assert not found[s.start:s.end].any()
            found[s.start:s.end] = True
        assert (found == cut).all()


def test_remaining_bytes(docs, texts):
    data = [(t or "").encode() for t in texts]
    found = by_id(repeated_passages.without_repeats(docs))
    for i, cut in enumerate(repeats(data, repeated_passages.LENGTH)):
        assert bytes(found[3 * i]["kept"]) == bytes(np.frombuffer(data[i], np.uint8)[~cut])


def test_repeated_words_match_every_passage(spark):
    """Passages of 51 short words go, those of 50 long words stay; white space and writing without spaces do not matter."""
    rng = random.Random(9)
    short = " ".join(rng.choices("abcdefgh", k=51))
    long = " ".join("".join(rng.choices("abcdefgh", k=12)) for _ in range(50))
    chinese = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(400))
    texts = [f"{prose(rng, 30)} {short} {prose(rng, 20)}", f"{prose(rng, 9)}\n{short.replace(' ', '  ')}\n{prose(rng, 70)}", short,
             f"{prose(rng, 30)} {long} {prose(rng, 20)}", f"{prose(rng, 9)} {long} {prose(rng, 70)}", None, " \n", "é"]
    found = by_id(repeated_passages.without_repeats(
        spark.createDataFrame([*enumerate(texts), (90, chinese), (91, chinese[100:300])], "doc_id long, text string"), n_words=51))
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(t[i:i + 51]) for t in split for i in range(len(t) - 50))
    for i, words in enumerate(split):
        cut = {j for at in range(len(words) - 50) if seen[tuple(words[at:at + 51])] > 1 for j in range(at, at + 51)}
        assert bytes(found[i]["kept"]).split() == [w for j, w in enumerate(words) if j not in cut]
    assert bytes(found[90]["kept"]).decode() == chinese[:100] + chinese[300:] and not found[91]["kept"]


@pytest.mark.parametrize("n_words", [None, 51])
def test_cuts_keep_one_worker_for_each_task(docs, n_words):
    """Python functions in a row would each hold a worker: one packs the texts before the shuffle, one cuts behind it."""
    plan = repeated_passages.without_repeats(docs, n_words=n_words)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.integers(-9, 9, (150, 6)), np.tile([3, 1, -2, 5, 0, 1], (60, 1))])
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(tuple(r) for r in top_k.nearest(table, table.where("vec_id % 7 = 0"), 5).collect())
    expected = []
    for q in range(0, len(vectors), 7):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert found == sorted(expected)


def test_top_k_of_a_repeated_id(spark):
    """An id with more rows than k, all with the highest scores, still gets k other rows."""
    rng = np.random.default_rng(3)
    rows = [(1, [90, 90])] * 40 + [(i, [int(x) for x in rng.integers(-50, 50, 2)]) for i in range(2, 400)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(tuple(r) for r in top_k.nearest(table, table.where("vec_id = 1"), 5).collect())
    best = sorted((-90 * sum(v), i) for i, v in rows if i != 1)[:5]
    assert found == [(1, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]


def test_unusable_vectors_are_null(spark):
    table = spark.createDataFrame([(1, [0.5, -0.25]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0])],
                                  "vec_id long, v array<float>")
    found = {r.vec_id: r.x for r in table.select("vec_id", top_k.whole_numbers("v", 10).alias("x")).collect()}
    assert found == {1: [5, -3], 2: None, 3: None, 4: None, 5: None}


def test_shards_hold_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_BUCKET", 40)
    rows = [(i, None if i % 10 == 0 else "big" if i % 3 else "small", "x") for i in range(1003)]
    table = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    found = shards.interleave(table, "doc_id", "source", 8).toPandas()
    assert sorted(found["doc_id"]) == list(range(1003))
    assert set(found.groupby("shard").size()) <= {125, 126}
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    parts = found.assign(source=found["source"].fillna("none")).groupby(["source", "shard"]).size().unstack()
    assert (parts.max(axis=1) - parts.min(axis=1) <= 2).all()
    again = shards.interleave(table.repartition(3), "doc_id", "source", 8).toPandas()
    assert found.sort_values("doc_id")["shard"].tolist() == again.sort_values("doc_id")["shard"].tolist()


def test_shares_stop_at_the_cap():
    assert mixing.share_out([100, 10, 10], [1, 1, 1], 90, 2) == pytest.approx([50, 20, 20])
    assert mixing.share_out([], [], 0, 2) == []


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 3)
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "a", "b"]), rng.randint(0, 60)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, source string, words int")
    wanted = [0.3, 1.25, 2.0]

    def run(part):
        return mixing.with_copies(part, lambda sizes: [w * s for w, s in zip(wanted, sizes)], F.col("words")).toPandas()

    found = run(table)
    assert len(found) == 600
    assert found["copies"].between(0, 2).all()
    for name, part in found.assign(source=found["source"].fillna("none")).groupby("source"):
        assert abs((part["copies"] * part["size"]).sum() - part["target"].iloc[0]) <= 30, name
    again = run(table.repartition(7))
    assert found.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()


def test_anchors_do_not_depend_on_their_surroundings(spark):
    rng = random.Random(4)
    middle = prose(rng, 60)
    rows = [(0, middle), (1, f"{prose(rng, 9)} {middle} {prose(rng, 20)}"), (2, None), (3, "a b")]
    found = {r.id: r.a for r in spark.createDataFrame(rows, "id int, text string").withColumn(
        "h", fingerprints.word_hashes(F.col("text"))).select("id", fingerprints.anchors(F.col("h")).alias("a")).collect()}
    assert {(a.place + 9, a.hash) for a in found[0]} <= {(a.place, a.hash) for a in found[1]}
    assert [len(found[i]) for i in (2, 3)] == [1, 1]


def test_an_edit_leaves_most_of_a_text_without_spaces(spark):
    """Made-up Chinese and emoji texts: an edit of a few characters keeps them near, other texts are far."""
    rng = random.Random(9)
    han = ["".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(400)) for _ in range(2)]
    signs = "".join(chr(0x1F600 + rng.randrange(60)) for _ in range(300))
    lines = [prose(rng, 1) for _ in range(200)]
    pairs = [(han[0], han[0][:200] + "x" + han[0][203:]), (han[0], han[1]), (signs, signs[:100] + signs[104:]),
             ("\n".join(lines), "\n".join(lines[:90] + ["new"] + lines[90:])), (None, ""), (" ", " ")]
    a, b = (fingerprints.sketch(fingerprints.word_hashes(F.col(c))) for c in "ab")
    near = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(fingerprints.likeness(a, b)).collect()]
    assert near[0] > 0.8 and near[1] < 0.05 and near[2] > 0.8 and near[3] > 0.8 and near[4:] == [1.0, 1.0]


def test_one_far_key_does_not_widen_the_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_BUCKET", 20)
    ids = [*range(-500, 500), 2 ** 62]
    table = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = {r.doc_id: r.next_text for r in fingerprints.with_next(table, "doc_id", ["text"]).collect()}
    assert found == {a: f"t{b}" for a, b in zip(ids, [*ids[1:], ids[0]], strict=True)}
    sizes = fingerprints.with_range(table, "doc_id").groupBy("range").count().toPandas()["count"]
    assert sizes.max() <= 40


def test_next_rows_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_BUCKET", 3)
    ids = [1, 2, 3, 50, 51, 52, 53, 400]
    table = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = {r.doc_id: r.next_text for r in fingerprints.with_next(table, "doc_id", ["text"]).collect()}
    assert found == {a: f"t{b}" for a, b in zip(ids, [*ids[1:], ids[0]], strict=True)}


def test_a_toxicity_fit_gets_telling_terms_only(spark, monkeypatch):
    """Made-up texts: one word marks the toxic ones, and each has 200 words that stand nowhere else."""
    rows = [(i, " ".join([*(f"w{i}x{k}" for k in range(200)), "zorgish" if i % 4 == 0 else "kind"]), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda terms, counts, labels: seen.append((terms, counts, labels)) or fit(terms, counts, labels))
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    terms, counts, labels = seen[0]
    # A marking word counts whole and by its beginnings of 4, 5 and 6 bytes.
    assert sorted(set(terms)) == sorted(model.terms) and len(model.terms) == 5
    assert counts.tolist() == [4 if toxic else 1 for _, _, toxic in rows] and labels.tolist() == [toxic for _, _, toxic in rows]


def test_toxicity_model_on_held_out_rows(spark):
    """Made-up insults: one word is toxic in any form, another only next to a group's name."""
    rng = random.Random(6)
    rows = []
    for i in range(1500):
        words, kind = prose(rng, 30).split(" "), i % 5
        words += [["zorgish."], ["Blurk", "martians"], ["blurk"], ["martians"], []][kind]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(kind < 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 1000").select("doc_id", "toxic"))
    found = docs.select("doc_id", "toxic", toxicity.score(F.col("text"), model).alias("score")).where("doc_id >= 1000").toPandas()
    assert ((found["score"] > 0.5) == (found["toxic"] == 1)).mean() > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("zorgishes " * 9000,)], "text string").select(toxicity.score(F.col("text"), model)).collect()
    assert odd[0][0] == odd[1][0] < 0.9 < odd[2][0]


def test_licences_are_found_and_inherited(spark):
    rng = random.Random(8)
    rows = [("p/a/LICENSE", licenses.TEMPLATES[3][1]), ("p/a/b/x.txt", prose(rng, 50)), ("p/a/b/c/y.txt", None),
            ("p/a/b/c/LICENSE.md", f"{prose(rng, 20)}\n\nThis program is free software: you can redistribute it and/or modify it\n"
             "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of\n"
             "the License, or (at your option) any later version."),
            ("p/z.txt", f"{prose(rng, 30)}\nLicensed under CC BY-NC 4.0.\n{prose(rng, 30)}"), ("q/z.txt", ""), (None, "x"), ("top", "x")]
    found = {r.path: (r.licence, r.licence_from) for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"p/a/LICENSE": ("MIT", "p/a/LICENSE"), "p/a/b/x.txt": ("MIT", "p/a/LICENSE"),
                     "p/a/b/c/y.txt": ("GPL-3.0", "p/a/b/c/LICENSE.md"), "p/a/b/c/LICENSE.md": ("GPL-3.0", "p/a/b/c/LICENSE.md"),
                     "p/z.txt": ("CC-BY-NC-4.0", "p/z.txt"), "q/z.txt": (None, None), None: (None, None), "top": (None, None)}


def test_related_licences_are_told_apart(spark):
    """Notices as projects write them, other than the templates: versions and kinds must agree, or no name is given."""
    gnu = ("{0} is free software: you can redistribute it and/or modify it under the\nterms of the GNU {1}General Public License as published "
           "by\nthe Free Software Foundation, either version {2} of the License, or\n(at your option) any later version.")
    bsd = ("Copyright (c) 2019, A. Maker\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted "
           "provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n\n")
    third = ("3. Neither the name of A. Maker nor the names of its\ncontributors may be used to endorse or promote products derived from\n"
             "this software without specific prior written permission.\n")
    texts = {gnu.format("Foo", "", 3): "GPL-3.0", gnu.format("Foo", "", 2): "GPL-2.0", gnu.format("Foo", "Affero ", 3): "AGPL-3.0",
             gnu.format("Foo", "Lesser ", "2.1"): "LGPL-2.1", gnu.format("Foo", "Lesser ", 3): "LGPL-3.0", gnu.format("Foo", "", 1): None,
             bsd: "BSD", bsd + third: "BSD-3-Clause", "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Licensed under CC BY 3.0": None,
             "Licensed under CC BY-NC-SA 4.0": None, "licensed under the Apache License, Version 1.1": None,
             "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided "
             "that the above\ncopyright notice and this permission notice appear in all copies.": "ISC"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.licence for r in licenses.own_licences(rows).collect()} == texts


def test_an_unknown_licence_file_covers_its_folder(spark):
    rows = [("a/LICENSE", "MIT"), ("a/b/LICENSE", None), ("a/b/x", None), ("a/b/c/COPYING", "ISC"), ("a/b/c/LICENSE", None), ("a/b/c/x", None)]
    found = licenses.with_inherited(spark.createDataFrame(rows, "path string, licence string")).collect()
    assert {r.path: (r.licence, r.licence_from) for r in found} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/LICENSE": ("unknown", "a/b/LICENSE"), "a/b/x": ("unknown", "a/b/LICENSE"),
        "a/b/c/COPYING": ("ISC", "a/b/c/COPYING"), "a/b/c/LICENSE": ("unknown", "a/b/c/LICENSE"), "a/b/c/x": ("ISC", "a/b/c/COPYING")}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_dedup.near_duplicates(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert shards.interleave(none, "doc_id", "source", 4).count() == 0
    assert mixing.with_copies(none, lambda sizes: sizes, F.length("text")).count() == 0
    assert pieces.with_pieces(none, jobs.tokenizer_file(jobs.PIECE_MODEL)).count() == 0
    assert fingerprints.with_next(none, "doc_id", ["text"]).count() == 0
    assert licenses.own_licences(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k.nearest(vectors, vectors, 3).count() == 0
    model = toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert none.select(toxicity.score(F.col("text"), model)).count() == 0
    out = fresh_dir(spark, "test-empty-blocks") + "/corpus"
    token_blocks.write(none, out, jobs.tokenizer_file(jobs.WORD_TOKENIZER), end_id=2)
    assert token_blocks.read(spark, out).count() == 0


def test_jobs_on_odd_tables(spark, data_root):
    """Every job runs on the stored tables with nulls and repeated rows, and keeps its documents."""
    folder = os.path.join(data_root, "odd")
    ids = sorted(r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    for job in (jobs.near_duplicate_documents, jobs.packed_token_ids, jobs.cut_repeated_passages, jobs.piece_round_trip,
                jobs.mixture_shards, jobs.weighted_mix, jobs.document_fingerprints, jobs.toxic_documents):
        assert sorted(r[0] for r in job(spark, folder).select("doc_id").collect()) == ids, job.__name__
    assert jobs.nearest_embeddings(spark, folder).count() > 0


def test_hashes_of_kept_text(spark, data_root):
    found = jobs.cut_repeated_passages(spark, os.path.join(data_root, "sf0.001")).where("n_removed = 0").join(
        spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")), "doc_id").collect()
    assert found and all(r.kept_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest() for r in found)
    assert all(r.kept_text == (r.text or "") for r in found)


def test_word_table_equals_the_library_on_random_odd_texts():
    """Letters that gain marks when lowered or composed, contractions, digits and special tokens next to full stops."""
    rng, table = random.Random(4), token_blocks.WordTable(jobs.tokenizer_file(jobs.WORD_TOKENIZER))
    letters = "aBcéİıßΣσςक़̇́.,'s 0١٢\n\tㄱ가ŉǰÅẞ<|>-日x"
    odd = ["".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(20_000)] + ["İ.", "x İ, y", "क़."]
    expected = table.tokenizer.encode_batch_fast(odd, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in table.encode(odd)] == [x.ids for x in expected]
