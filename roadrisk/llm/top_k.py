"""Exact nearest rows by inner product, as a join over Voronoi cells.

All vectors are put into the cell of their nearest pivot.  A cell's summary,
its pivot, radius and row count, bounds every score that a query can reach
there.  The summaries also promise each query enough rows above some score, so
only the cells whose upper bound reaches that score get a copy of the query.
Each cell is solved on its own, in blocks of rows, and the best are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pivots at most (they are sent to every task), and rows of a cell that are scored in one group.
MOST_PIVOTS = 1024
BLOCK_ROWS = 20_000


def whole_numbers(vector: str, scale: int):
    """Each component times ``scale``, rounded down; null if any component is null, infinite or not a number."""
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, numbers)


def _matrix(column, width: int) -> np.ndarray:
    """Rows of little-endian 64-bit integers, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width))
    for i, raw in enumerate(column):
        row = np.frombuffer(raw, "<i8")
        out[i, :len(row)] = row
    return out


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is used only where it holds every partial sum."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector``, an array of longs.  A row
    never answers a query of its own id.  Ties go to the smaller id.  Null
    vectors take no part, shorter ones count as filled up with zeros.  Rows
    repeated under one id are rows like any other.  No queries or no vectors
    give no result.
    """
    vectors = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    queries = queries.select("vec_id", "vector").where("vec_id is not null and vector is not null").dropDuplicates()
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    # An id's own rows never answer it, so a query must reach as many rows more.
    repeated = vectors.groupBy("vec_id").agg(F.count("*").alias("own_rows")).where("own_rows > 1")
    queries = queries.join(repeated, "vec_id", "left").fillna(1, "own_rows")
    width = max(width, queries.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0], 1)
    count = min(MOST_PIVOTS, max(1, math.isqrt(n) // 2))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("vector").collect()
    pivots = np.zeros((max(len(chosen), 1), width))
    for i, r in enumerate(chosen):
        pivots[i, :len(r.vector)] = r.vector

    def packed(batch: pa.RecordBatch) -> tuple[np.ndarray, list[bytes]]:
        column = batch.column("vector")
        raw = [np.asarray(x.values, "<i8").tobytes() for x in column]
        return _matrix(raw, width), raw

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                rows, raw = packed(batch)
                apart = (pivots ** 2).sum(axis=1) - 2 * rows @ pivots.T
                cell = apart.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(raw, pa.binary()), pa.array(cell, pa.int32()),
                     pa.array(np.linalg.norm(rows - pivots[cell], axis=1))], ["vec_id", "vector", "cell", "distance"])

    cells = vectors.mapInArrow(assign, "vec_id long, vector binary, cell int, distance double")
    summary = {r.cell: (r.n, r.radius) for r in cells.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    sizes = np.array([summary.get(c, (0, 0.0))[0] for c in range(len(pivots))])
    radii = np.array([summary.get(c, (0, 0.0))[1] for c in range(len(pivots))])
    blocks = np.ceil(sizes / BLOCK_ROWS).astype(int)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows, raw = packed(batch)
                centre = rows @ pivots.T
                reach = np.linalg.norm(rows, axis=1)[:, None] * radii
                slack = 1e-9 * (np.abs(centre) + reach) + 1e-6
                # Cells by falling lower bound: the first to bring k rows besides those of the query's id sets the score to beat.
                low = np.where(sizes > 0, centre - reach - slack, -np.inf)
                by_bound = np.argsort(-low, axis=1)
                wanted = k + batch.column("own_rows").to_numpy()[:, None]
                enough = np.minimum((np.cumsum(sizes[by_bound], axis=1) < wanted).sum(axis=1), len(pivots) - 1)
                beaten = np.take_along_axis(low, np.take_along_axis(by_bound, enough[:, None], 1), 1)
                query, cell = np.nonzero((centre + reach + slack >= beaten) & (sizes > 0))
                query, cell = np.repeat(query, blocks[cell]), np.repeat(cell, blocks[cell])
                block = np.arange(len(cell)) - np.maximum.accumulate(
                    np.where(np.r_[True, (np.diff(query) != 0) | (np.diff(cell) != 0)][:len(cell)], np.arange(len(cell)), 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(query)), pa.array(raw, pa.binary()).take(pa.array(query)),
                     pa.array(cell, pa.int32()), pa.array(block, pa.int32())], ["query_id", "query", "cell", "block"])

    def solve(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, matrix = rows["vec_id"].to_numpy(), _matrix(rows["vector"], width)
            for at in range(0, len(asked), 200):
                part = asked.iloc[at:at + 200]
                scores = _scores(_matrix(part["query"], width), matrix)
                for query_id, own in zip(part["query_id"], scores, strict=True):
                    others = np.flatnonzero(ids != query_id)
                    if len(others) > k:
                        least = np.partition(own[others], -k)[-k]
                        others = others[own[others] >= least]
                    best = others[np.argsort(-own[others], kind="stable")[:k]]
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": own[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    split = F.element_at(F.array(*(F.lit(int(max(b, 1))) for b in blocks)), F.col("cell") + 1)
    dealt = cells.select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), split).cast("int").alias("block"))
    asked = queries.mapInArrow(spread, "query_id long, query binary, cell int, block int")
    found = asked.groupBy("cell", "block").cogroup(dealt.groupBy("cell", "block")).applyInPandas(
        solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
