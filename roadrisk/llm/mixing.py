"""Repeat or thin out documents so that each source takes a wanted number of words.

Every document has an expected number of copies, its source's target over its
source's size.  The whole part is certain.  The fractions are rounded by a
pivotal scheme: two documents pass words between them, in a random direction,
until one of them is decided.  That keeps the sum of words, so a source ends
within half a document of its target.  Documents are paired inside buckets;
what each bucket leaves undecided, one document, goes up a reduction tree.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.session import checkpoint

#: Rows of one source that are paired in one group, about, and groups that a node of the tree combines.
ROWS_PER_BUCKET = 4_000
FAN_IN = 64


def cycled_weights(n: int, weights: tuple[float, ...] = (5, 2, 1)) -> list[float]:
    """Weights for ``n`` sources in order, repeating ``weights``."""
    return [weights[i % len(weights)] for i in range(n)]


def share_out(sizes: list[float], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, at most ``most`` times each size; the excess goes to the others by weight."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        if not full:
            for i in free:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        free -= full
    return targets


def _pivot(sizes: list[float], shares: list[float], random: np.random.Generator) -> tuple[list[int], int, float]:
    """Decide all but one of the rows: 0 or 1 for each, the undecided row (-1: none) and its share."""
    taken, held, share = [0] * len(sizes), -1, 0.0
    draws = random.random(len(sizes))
    for i, p in enumerate(shares):
        if p <= 0:
            continue
        if p >= 1:
            taken[i] = 1
            continue
        if held < 0:
            held, share = i, p
            continue
        a, b = sizes[held], sizes[i]
        to_held, to_new = min(a * (1 - share), b * p), min(b * (1 - p), a * share)
        if draws[i] * (to_held + to_new) < to_new:
            if a * (1 - share) <= b * p:
                taken[held], held, share = 1, i, p - to_held / b
            else:
                share += to_held / a
        elif b * (1 - p) <= a * share:
            taken[i], share = 1, share - to_new / a
        else:
            held, share = i, p + to_new / b
        if share <= 1e-12 or share >= 1 - 1e-12:
            taken[held], held = int(share > 0.5), -1
    return taken, held, share


def _rounder(seed: int, level: int) -> Callable[[pa.Table], pa.Table]:
    """A group's rows with ``taken`` decided, null for the undecided one, whose ``share`` is what it now holds."""

    def rounded(rows: pa.Table) -> pa.Table:
        # Long documents settle among themselves first, so that what stays open is short.
        rows = rows.sort_by([("size", "descending"), ("order", "ascending")])
        source, bucket = rows["source_key"][0].as_py(), rows["bucket"][0].as_py()
        random = np.random.default_rng([seed, level, zlib.crc32((source or "").encode()), source is None, bucket])
        taken, held, share = _pivot(rows["size"].to_pylist(), rows["share"].to_pylist(), random)
        shares = [0.0] * len(taken)
        if held >= 0:
            taken[held], shares[held] = None, share
        at = {name: i for i, name in enumerate(rows.column_names)}
        return (rows.set_column(at["taken"], "taken", pa.array(taken, pa.int32()))
                .set_column(at["share"], "share", pa.array(shares, pa.float64())))

    return rounded


def with_copies(docs: DataFrame, targets: Callable[[list[float]], list[float]], size: Column, key: str = "doc_id",
                source: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with size, source_size, target and ``copies``, how often the mix takes the row.

    ``targets`` gets the sizes of the sources, ordered by code point with the
    null source last, and gives the size that each shall have in the mix.  One
    row per source passes through Spark's driver.  Rows of size 0 carry no
    words; their copies are drawn one by one.  ``key`` and ``seed`` decide the
    draws, so reruns agree; rows of equal key and size are interchangeable.  An
    empty table stays empty, and columns with the names of results are replaced.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn("size", size.cast("long"))
    names = docs.columns
    found = docs.groupBy(F.col(source).cast("string").alias("s")).agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r.s is None, (r.s or "").encode()))
    sizes = [r["size"] for r in found]
    plan = [(r.s, r["size"], float(t), t / r["size"] if r["size"] else 0.0, math.ceil(r.n / ROWS_PER_BUCKET))
            for r, t in zip(found, targets(sizes), strict=True)]
    sources = docs.sparkSession.createDataFrame(
        plan, "source_key string, source_size long, target double, expected double, buckets int")

    order = F.xxhash64(F.lit(seed), F.col("row")[key])
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")).join(
        sources, F.col("row")[source].cast("string").eqNullSafe(F.col("source_key"))).select(
        "row", "source_key", "source_size", "target", F.col("row.size").cast("double").alias("size"), order.alias("order"),
        F.floor("expected").cast("int").alias("whole"), (F.col("expected") % 1).alias("share"),
        F.pmod(F.xxhash64(order), F.col("buckets")).cast("int").alias("bucket"), F.lit(None).cast("int").alias("taken"))
    # A row without words moves none: its own draw decides it before the pairing.
    draw = F.shiftrightunsigned("order", 11) / F.lit(float(2 ** 53))
    rows = rows.withColumn("share", F.when(F.col("size") > 0, F.col("share")).otherwise((draw < F.col("share")).cast("double")))

    narrow = ["source_key", "bucket", "order", "size", "share", "taken"]

    def paired(part: DataFrame, level: int) -> DataFrame:
        return part.groupBy("source_key", "bucket").applyInArrow(_rounder(seed, level), part.schema)

    # Up the tree, only the undecided row of each bucket: its first bucket names it.
    def undecided(part: DataFrame) -> DataFrame:
        return checkpoint(part.where("taken is null"))

    left = undecided(paired(rows.select(narrow), 0)).withColumn("leaf", F.col("bucket"))
    width, level, decided = max((p[4] for p in plan), default=1), 1, left.limit(0)
    while width > 1:
        width = math.ceil(width / FAN_IN)
        node = checkpoint(paired(left.withColumn("bucket", F.floor(F.col("bucket") / FAN_IN).cast("int")), level))
        decided = decided.unionByName(node.where("taken is not null"))
        left, level = node.where("taken is null"), level + 1
    # One document per source stays open to the end and is rounded to the nearer side.
    decided = decided.unionByName(left.withColumn("taken", (F.col("share") >= 0.5).cast("int"))).select(
        F.col("source_key").alias("s"), F.col("leaf"), F.col("taken").alias("late"))

    full = paired(rows, 0)
    return full.join(decided, F.col("taken").isNull() & F.col("source_key").eqNullSafe(F.col("s"))
                     & (F.col("bucket") == F.col("leaf")), "left").select(
        "row.*", "source_size", "target", (F.col("whole") + F.coalesce("taken", "late")).alias("copies"))
