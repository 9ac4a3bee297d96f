"""Draw the documents that look most like a target corpus, by importance resampling over hashed terms.

Terms are counted in hash buckets, once over the corpus and once over the
target.  The log ratio of both gives each bucket a gain, and an array of all
gains scores every document in one pass.  Adding Gumbel noise to the scores
turns the highest ones into a draw without replacement.  The cutoff is found
by narrowing a number range with exact counts over the stored scores, so no
step sorts more than the drawn rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.session import fresh_dir

#: Bytes of a text as word characters: digits, letters in lower case and all that is not ASCII; a space for the rest.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Terms that a Python worker remembers the buckets of, and the longest of them in bytes.
TABLE_TERMS, TABLE_BYTES = 500_000, 64
#: Thresholds that one counting job tries.
CUTS = 32


class Buckets(dict):
    """The hash bucket of each term: its checksum modulo the number of buckets."""

    def __init__(self, n_buckets: int, longest: int):
        self.n_buckets, self.longest = n_buckets, longest

    def __missing__(self, term: bytes) -> int:
        bucket = zlib.crc32(term) % self.n_buckets
        if len(term) <= TABLE_BYTES:
            if len(self) >= TABLE_TERMS:
                self.clear()
            self[term] = bucket
        return bucket

    def of(self, text: bytes) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the bucket of every run of up to ``longest`` words."""
        words = text.translate(WORD_BYTES).split()
        terms = list(words)
        for n in range(2, self.longest + 1):
            terms += map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
        return len(words), np.fromiter(map(self.__getitem__, terms), np.int64, len(terms))


def _texts(column: pa.Array) -> Iterator[bytes]:
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def bucket_counts(docs: DataFrame, n_buckets: int, longest: int = 1, text: str = "text") -> np.ndarray:
    """How many terms of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = Buckets(n_buckets, longest), np.zeros(n_buckets, np.int64)
        for batch in batches:
            for value in _texts(batch.column(0)):
                np.add.at(total, buckets.of(value)[1], 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(n_buckets, np.int64)
    partial = docs.select(text).mapInArrow(count, "bucket long, n long")
    for bucket, n in partial.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of a bucket's smoothed share in the target to that in the corpus, rounded down."""
    n = len(corpus)
    of_corpus, of_target = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.astype(float), target.astype(float), strict=True)], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a standard Gumbel number that the seed and the key decide, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def with_scores(docs: DataFrame, target: DataFrame, seed: int, n_buckets: int = 10_000, longest: int = 1,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with n_words, n_features, weight and score; columns of those names are replaced.

    A feature is a run of up to ``longest`` words.  ``weight`` is the mean gain
    of a document's features, rounded down, and 0 without any; ``score`` adds
    the noise of its key.  Null texts count as empty, a null key as an empty
    one, and repeated rows as so many documents.
    """
    gains = bucket_gains(bucket_counts(docs, n_buckets, longest, text), bucket_counts(target, n_buckets, longest, text))

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(column: pa.Array) -> pa.Array:
        buckets, rows = Buckets(n_buckets, longest), np.zeros((3, len(column)), np.int64)
        for i, value in enumerate(_texts(column)):
            n_words, found = buckets.of(value)
            rows[:, i] = n_words, len(found), gains[found].sum() // max(len(found), 1)
        return pa.StructArray.from_arrays([pa.array(r) for r in rows], ["n_words", "n_features", "weight"])

    weighed = docs.withColumn("__weighed", weigh(F.col(text)))
    for name in ("n_words", "n_features", "weight"):
        weighed = weighed.withColumn(name, F.col("__weighed")[name])
    return weighed.drop("__weighed").withColumn("score", F.col("weight") + gumbel_noise(F.col(key), seed))


def least_reaching(rows: DataFrame, value: Column, wanted: int) -> int:
    """The least number that ``wanted`` rows or more do not exceed in ``value``, found by counting.

    Every job counts the rows below ``CUTS`` thresholds at once and keeps the
    part of the range that holds the answer.  There must be that many rows.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + (high - low) * i // CUTS for i in range(CUTS)})
        counts = rows.agg(*(F.count_if(value <= c).alias(f"c{i}") for i, c in enumerate(cuts))).first()
        enough = sum(n < wanted for n in counts)
        low = cuts[enough - 1] + 1 if enough else low
        high = cuts[enough] if enough < len(cuts) else high
    return low


def with_ranks(scored: DataFrame, percent: int, eligible: Column, key: str = "doc_id") -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the drawn rows by falling ``score``, then rising key; null for others.

    ``percent`` of the eligible rows are drawn, rounded down.  Rows with a null
    key are never drawn.  Of rows that agree in score and key at the cutoff,
    as many are drawn as still fit.  The scored rows are stored once with all
    their columns, so select only those that the result needs.
    """
    spark, path = scored.sparkSession, fresh_dir(scored.sparkSession, "resampling")
    scored.drop("rank").withColumn("__eligible", F.coalesce(eligible & F.col(key).isNotNull(), F.lit(False))).write.parquet(
        f"{path}/scored")
    rows = spark.read.parquet(f"{path}/scored")
    pool = rows.where("__eligible")
    wanted = pool.count() * percent // 100
    if not wanted:
        return rows.drop("__eligible").withColumn("rank", F.lit(None).cast("long"))
    score = -least_reaching(pool, -F.col("score"), wanted)
    above = pool.where(F.col("score") > score).count()
    last = least_reaching(pool.where(F.col("score") == score), F.col(key), wanted - above)
    drawn = F.col("__eligible") & ((F.col("score") > score) | ((F.col("score") == score) & (F.col(key) <= last)))

    # A row's place is its partition in the upper bits and its position there in the lower 33.
    order = [F.desc("score"), F.asc(key)]
    (rows.where(drawn).repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("__place", F.monotonically_increasing_id()).write.parquet(f"{path}/drawn"))
    placed = spark.read.parquet(f"{path}/drawn").withColumn("__part", F.shiftright("__place", 33))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("__part").agg(F.count("*").alias("n")).select(
        "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    rank = F.col("__before") + F.col("__place").bitwiseAND((1 << 33) - 1) + 1
    # One row for each partition of the drawn rows.
    ranked = placed.join(F.broadcast(parts), "__part").withColumn("rank", F.when(rank <= wanted, rank))
    others = rows.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    columns = [c for c in others.columns if c != "__eligible"]
    return ranked.select(columns).unionByName(others.select(columns))
