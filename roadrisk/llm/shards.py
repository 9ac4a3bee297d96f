"""Deal rows into shards that all hold the same mixture of sources.

The rows of each source are put in a seeded random order and get the fraction
of the source that lies before them.  Sorting all rows by that fraction
interleaves the sources in proportion, so every stretch of the order has the
mixture of the whole, and equal cuts give equal shards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window task sorts, about.
ROWS_PER_BUCKET = 20_000


def interleave(rows: DataFrame, key: str, stratum: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (its place in the shard, from 0).

    Shard sizes differ by one row at most, and each shard has its share of
    every stratum to within about one row per stratum.  ``key`` and ``seed``
    decide the order; rows of equal keys are ordered by their content, and
    full copies are interchangeable.  A null stratum is a stratum of its own,
    a null key is a key like any other, and an empty table stays empty.
    Columns named ``shard`` or ``slot`` are replaced.  Pass narrow rows: they
    are shuffled twice.
    """
    rows = rows.drop("shard", "slot")
    names = rows.columns
    total = rows.count()
    buckets = 2 ** max(0, math.ceil(math.log2(max(total, 1) / ROWS_PER_BUCKET)))
    seeded = rows.select(
        F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.col(stratum).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("order")).withColumn(
        "bucket", F.shiftrightunsigned(F.shiftrightunsigned("order", 1), 63 - int(math.log2(buckets))))

    # Ranks within a stratum: the counts of earlier buckets, plus the rank within the bucket.
    up_to, whole = Window.partitionBy("stratum").orderBy("bucket"), Window.partitionBy("stratum")
    counts = (seeded.groupBy("stratum", "bucket").agg(F.count("*").alias("n"))
              .select(F.col("stratum").alias("s"), F.col("bucket").alias("b"),
                      (F.sum("n").over(up_to) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("size")))
    tie = F.xxhash64("row")
    in_bucket = F.row_number().over(Window.partitionBy("stratum", "bucket").orderBy("order", tie))
    ranked = seeded.join(counts, F.col("stratum").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).select(
        "row", "stratum", "order", ((F.col("before") + in_bucket - 0.5) / F.col("size")).alias("fraction"))

    # Places in the whole order, in the same two steps.
    ranked = ranked.withColumn("stretch", F.floor(F.col("fraction") * buckets))
    stretches = (ranked.groupBy("stretch").agg(F.count("*").alias("n"))
                 .select(F.col("stretch").alias("t"), (F.sum("n").over(Window.orderBy("stretch")) - F.col("n")).alias("before")))
    in_stretch = F.row_number().over(Window.partitionBy("stretch").orderBy("fraction", "stratum", "order", tie))
    placed = ranked.join(stretches, F.col("stretch") == F.col("t")).select(
        "row", (F.col("before") + in_stretch - 1).alias("place"))
    shard = F.floor(F.col("place") * shards / F.lit(max(total, 1))) if total * shards < 2 ** 52 else F.expr(
        f"cast(cast(place as decimal(38)) * {shards} div {total} as long)")
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    return placed.withColumn("shard", shard.cast("int")).select(
        "row.*", "shard", (F.col("place") - first).cast("long").alias("slot"))
