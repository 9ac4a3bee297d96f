"""Jobs over the stored text tables: each reads its whole table and returns one row per document or answer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import (clusters, fingerprints, mixing, near_dedup, pieces, repeated_passages, resampling, shards,
                          token_blocks, token_counts, top_k, toxicity)
from roadrisk.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
#: A document is called toxic from this probability on; the labels' share of toxic rows is about a tenth.
TOXIC_FROM = 0.3
#: Tokens that fit the context window of the models the corpus is for.
TOKEN_LIMIT = 2048


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_count(text: str = "text"):
    """Words of a text between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 85 in 100; the smallest id of a group is kept."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), 0.85)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read them back and give each one's place and checksum."""
    path = fresh_dir(spark, "token_blocks") + "/corpus"
    token_blocks.write(table(spark, data_dir, "documents"), path, tokenizer_file(WORD_TOKENIZER), end_id=2)
    return token_blocks.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows with the highest inner product for each hundredth embedding."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", top_k.whole_numbers("embedding", 1024).alias("vector"))
    return top_k.nearest(rows, rows.where(F.col("vec_id") % 100 == 0), 10)


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte that lies in a 400-byte string found more than once; count, hash and return what is left.

    ``kept_text`` is the remaining text without characters that a cut has split.
    """
    cut = repeated_passages.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "kept_text")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and decode them again; hash both."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = pieces.with_pieces(docs, tokenizer_file(PIECE_MODEL))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of equal row counts that share the sources' proportions."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shards.interleave(rows, "doc_id", "source", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take one and a half times the corpus's words, shared over the sources by weight, none over twice."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.with_copies(
        docs.select("doc_id", "source", word_count().alias("words")),
        lambda sizes: mixing.share_out(sizes, mixing.cycled_weights(len(sizes)), 1.5 * sum(sizes), 2), F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and an edited text of it, and say how near it is to both that and the next document.

    The edited text ends in the beginning of the next document, for a quarter of its length.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = docs.withColumn("hashes", fingerprints.word_hashes(F.col("text"))).select(
        "doc_id", "text", fingerprints.sketch(F.col("hashes")).alias("sketch"))
    n_chars = F.char_length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - quarter), F.substring("next_text", F.lit(1), quarter))
    pairs = fingerprints.with_next(own, "doc_id", ["text", "sketch"]).select(
        "doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    pairs = pairs.withColumn("hashes", fingerprints.word_hashes(F.col("edited"))).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "sketch", "next_sketch",
        fingerprints.sketch(F.col("hashes")).alias("edited_sketch"))
    return pairs.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def is_held_out(key: str = "doc_id"):
    """A quarter of the documents, by checksum of the id, that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.FactorizationMachine:
    """A model learned from the labelled documents that are not held out."""
    return toxicity.train(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~is_held_out()))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), toxicity.score(F.col("text"), toxicity_model(spark, data_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words or more, the likelier the more their words resemble the benchmark's."""
    scored = resampling.with_scores(table(spark, data_dir, "documents").select("doc_id", "text"),
                                    table(spark, data_dir, "benchmark"), seed=2024)
    ranked = resampling.with_ranks(scored.drop("text"), 10, F.col("n_words") >= 20)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those that exceed the context window."""
    n_tokens = token_counts.token_count(F.col("text"), tokenizer_file(WORD_TOKENIZER))
    counted = table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings of 64 components, with their inertia and a checksum of their centroids."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", top_k.whole_numbers("embedding", 64).alias("vector"))
    found = clusters.k_means(rows.where(F.size("vector") == 64), n_clusters=16, rounds=3, seed=1)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
