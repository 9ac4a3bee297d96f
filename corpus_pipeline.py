"""From raw documents to token ids: drop toxic texts, near-duplicates and repeated passages, mix sources, encode.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result and reads it again, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import jobs, mixing, near_dedup, pieces, repeated_passages, toxicity
from roadrisk.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(spark, sf_dir)
    return docs.where(toxicity.score(F.col("text"), model) < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id; a null id comes last.

    Rows are named by id and text, so rows that share an id or have none are
    told apart, and rows that agree in both are one.
    """
    path = f"{fresh_dir(spark, 'distinct_rows')}/rows"
    docs.withColumn("__name", F.xxhash64("doc_id", "text")).dropDuplicates(["__name"]).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_dedup.near_duplicates(rows, 0.8, key="__name").select(F.col("doc_id").alias("__name"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__name")).alias("first")
    kept = groups.join(rows.select("__name", "doc_id"), "__name").groupBy("component_id").agg(first).select("first.__name")
    return rows.join(kept, "__name").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of over 50 words that stand elsewhere; a character that a cut splits goes with the passage."""
    cut = repeated_passages.without_repeats(docs, n_words=51)
    kept = F.when(F.size("spans") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = cut.withColumn("text", kept)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and half the corpus's words again, shared over the sources by weight; copies are rows."""

    def targets(sizes: list[float]) -> list[float]:
        again = mixing.share_out(sizes, mixing.cycled_weights(len(sizes)), 0.5 * sum(sizes), 1)
        return [size + more for size, more in zip(sizes, again, strict=True)]

    mixed = mixing.with_copies(docs, targets, jobs.word_count())
    return mixed.withColumn("__copy", F.explode(F.expr("sequence(1, greatest(copies, 1))"))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    return pieces.with_pieces(docs, jobs.tokenizer_file(jobs.PIECE_MODEL))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("repeated passages", cut_repeated_passages),
          ("source mix", mix_sources), ("token ids", encode_pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{fresh_dir(spark, 'corpus_pipeline')}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
