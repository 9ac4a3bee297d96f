"""Exact k-means over whole-number vectors, with a search that skips most centroids.

Every vector remembers its nearest and second-nearest centroid, an upper bound
of its distance to the first and a lower bound of that to all others.  While
the bounds stay apart, a round costs it nothing.  Otherwise the search starts
from the closer of the two remembered centroids and walks that one's
neighbours by distance.  The ball in which a better one can lie shrinks with
every find.  Bounds are floating-point numbers with some slack; whatever they
leave is compared in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.session import fresh_dir

#: Largest size of a component: squared distances then fit 64 bits for up to 128 components.
LARGEST = 1 << 27
ROWS = 4000
_SLACK = 1e-9
STATE = "key string, vector array<bigint>, near int, second int, upper double, lower double, distance bigint"


class BallSearch:
    """Finds the nearest centroid of many vectors at once; ``moved`` is how far each centroid went since the last search."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray):
        self.centroids, self.moved = centroids, moved
        apart = centroids[:, None, :] - centroids[None, :, :]
        self.between = np.sqrt((apart * apart).sum(axis=2).astype(float))
        self.by_distance = np.argsort(self.between, axis=1, kind="stable")
        rank = np.argsort(-moved, kind="stable")
        # The farthest move of any centroid but one's own.
        self.others_moved = np.full(len(moved), moved[rank[0]])
        self.others_moved[rank[0]] = moved[rank[1]] if len(moved) > 1 else 0.0

    def distance(self, vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to its given centroid."""
        apart = vectors - self.centroids[centroid]
        return np.einsum("ij,ij->i", apart, apart)

    def update(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring all four columns up to date in place; ties go to the smaller centroid number."""
        upper += self.moved[near]
        lower -= self.others_moved[near]
        open_ = np.flatnonzero(upper * (1 + _SLACK) + _SLACK >= lower)
        upper[open_] = np.sqrt(self.distance(vectors[open_], near[open_]))
        open_ = open_[upper[open_] * (1 + _SLACK) + _SLACK >= lower[open_]]
        if len(self.centroids) > 1 and len(open_):
            near[open_], second[open_], upper[open_], lower[open_] = self._search(vectors[open_], near[open_], second[open_])

    def _search(self, vectors, first, second):
        d_first, d_second = self.distance(vectors, first), self.distance(vectors, second)
        swap = (d_second < d_first) | ((d_second == d_first) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        d_first, d_second = np.where(swap, d_second, d_first), np.where(swap, d_first, d_second)
        start, other, from_start = first.copy(), second.copy(), np.sqrt(d_first)
        inside = np.arange(len(vectors))
        for step in range(len(self.centroids)):
            candidate = self.by_distance[start[inside], step]
            ball = (from_start[inside] + np.sqrt(d_second[inside])) * (1 + _SLACK) + _SLACK
            reached = self.between[start[inside], candidate] <= ball
            inside, candidate = inside[reached], candidate[reached]
            if not len(inside):
                break
            fresh = (candidate != start[inside]) & (candidate != other[inside])
            rows, candidate = inside[fresh], candidate[fresh]
            d = self.distance(vectors[rows], candidate)
            best = (d < d_first[rows]) | ((d == d_first[rows]) & (candidate < first[rows]))
            middle = ~best & (d < d_second[rows])
            won = rows[best]
            second[won], d_second[won] = first[won], d_first[won]
            first[won], d_first[won] = candidate[best], d[best]
            second[rows[middle]], d_second[rows[middle]] = candidate[middle], d[middle]
        return first, second, np.sqrt(d_first), np.sqrt(d_second)


def _assigned(state: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = BallSearch(centroids, moved)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                near, second, upper, lower = (batch.column(c).to_numpy().copy() for c in ("near", "second", "upper", "lower"))
                search.update(vectors, near, second, upper, lower)
                found = {"near": near, "second": second, "upper": upper, "lower": lower,
                         "distance": search.distance(vectors, near)}
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("vector"), *map(pa.array, found.values())],
                                                 ["key", "vector", *found])

    return state.mapInArrow(assign, STATE)


def seeded_order(key: Column, seed: int) -> Column:
    """A pseudo-random order of keys: the hash of seed and key."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)


def k_means(vectors: DataFrame, n_clusters: int, rounds: int, seed: int, key: str = "vec_id") -> DataFrame:
    """Cluster ``vector``, an array of whole numbers, and return one row per vector.

    Columns: the key, cluster (from 0), distance (squared), centroid,
    cluster_inertia and inertia (distances summed over the cluster and over
    all).  The first centroids are the ``n_clusters`` vectors that come first
    in :func:`seeded_order`, or all if there are fewer.  Each round assigns
    all vectors and moves every non-empty cluster's centroid to the mean,
    rounded down in each component; a last assignment follows.

    Null vectors are left out.  All others must have one length and components
    below 2**27 in size, else the job fails.  Null and repeated keys are rows
    like any other.  Without vectors the result is empty.  Columns besides the
    key and the vector are ignored.
    """
    spark, path = vectors.sparkSession, fresh_dir(vectors.sparkSession, "clusters")
    key_type = vectors.schema[key].dataType
    rows = vectors.select(F.col(key).cast("string").alias("key"), F.col("vector").cast("array<bigint>").alias("vector")).where(
        "vector is not null")
    first = [r.vector for r in rows.orderBy(seeded_order(F.col("key"), seed), "vector").limit(n_clusters).collect()]
    width = len(first[0]) if first else 0
    centroids = np.array([(list(v) + [0] * width)[:width] for v in first], np.int64).reshape(len(first), width)
    fits = (F.size("vector") == width) & F.forall("vector", lambda x: F.abs(x) < LARGEST)
    checked = F.when(fits, F.col("vector")).otherwise(
        F.raise_error(F.lit(f"a vector has not {width} components below {LARGEST}")).cast("array<bigint>"))
    # Bounds that say nothing yet: every vector is searched for in the first round.
    state = rows.select("key", checked.alias("vector"), F.lit(0).alias("near"), F.lit(min(1, max(len(first) - 1, 0))).alias("second"),
                        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    moved = np.zeros(max(len(first), 1))
    for number in range(rounds + 1 if first else 0):
        # Each round's state is a table in the shared folder, so a lost executor costs no earlier round.
        _assigned(state, centroids, moved).write.parquet(f"{path}/{number}")
        state = spark.read.parquet(f"{path}/{number}")
        if number < rounds:
            sums = state.groupBy("near").agg(F.count("*").alias("n"), *(F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(width)))
            old = centroids.copy()
            for near, n, *total in sums.collect():
                centroids[near] = [s // n for s in total]
            moved = np.sqrt(((centroids - old) ** 2).sum(axis=1).astype(float))
    if not first:
        state = state.withColumn("distance", F.lit(0).cast("long"))
    inertia = dict(state.groupBy("near").agg(F.sum("distance")).collect())

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*(F.lit(v) for v in values)).cast(f"array<{kind}>"), F.col("near"))

    return state.select(
        F.col("key").cast(key_type).alias(key), F.col("near").alias("cluster"), "distance",
        of_cluster([inertia.get(c, 0) for c in range(len(first))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster([F.array(*map(F.lit, c.tolist())) for c in centroids], "array<bigint>").alias("centroid"))
