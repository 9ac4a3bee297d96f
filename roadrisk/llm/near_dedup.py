"""Find near-duplicate documents with a MinHash forest, confirmed on full shingle sets.

1. Each text becomes a set of word shingles; texts with equal sets form a class
   with one representative, so copies cost no comparisons.
2. A representative's MinHash signature is read in several orders.  Each order
   is a tree of the forest: sorted by it, similar sets share long prefixes and
   stand together.  A region is a run of rows with a common prefix.  Where a
   region is dense it is cut deeper down, into runs of longer prefixes.
3. Inside a region, rows whose signatures are near enough for the wanted
   similarity are tied into families.
4. Each family is compared on its full shingle sets, and the confirmed links
   give the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.components import components
from roadrisk.llm.text import LOWER_CODES, SubstringHasher, mix, random_numbers, runs, words
from roadrisk.session import checkpoint

SHINGLE_WORDS = 5
#: Sorted orders of the forest, hashes that a region shares at least, and hashes in a signature.
TREES = 16
LEAST_DEPTH = 4
HASHES = TREES * LEAST_DEPTH
#: Rows of a region that are compared at once; a larger region is cut at its shortest common prefixes.
REGION_ROWS = 512
#: Documents of a family that are compared at once; a larger family is compared block by block.
BLOCK_ROWS = 1024

_PLACES = random_numbers(2, SHINGLE_WORDS)
_HASHES = random_numbers(3, HASHES) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word shingles of each text of a run, ascending, and the first one of each text.

    ASCII letters count in lower case.  A text with fewer words than a shingle
    has its whole word sequence as its only one; a text without words has none.
    """
    starts, ends, first = words(data, offsets)
    hashed = SubstringHasher(data, LOWER_CODES)(starts, ends)
    padded = np.concatenate([hashed, np.zeros(SHINGLE_WORDS, np.uint64)])
    count = np.diff(first)
    left = np.repeat(first[1:], count) - np.arange(len(hashed))
    total = np.zeros(len(hashed), np.uint64)
    for j in range(SHINGLE_WORDS):
        total += np.where(left > j, padded[j:j + len(hashed)] * _PLACES[j], np.uint64(0))
    total = mix(total)
    whole = np.repeat(count < SHINGLE_WORDS, count)
    kept = np.where(whole, left == np.repeat(count, count), left >= SHINGLE_WORDS)
    row = np.repeat(np.arange(len(count)), count)[kept]
    sets = [np.unique(x) for x in np.split(total[kept], np.searchsorted(row, np.arange(1, len(count))))]
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum([0, *map(len, sets)])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document: set size, 128-bit name of the set, and its signature."""
    for batch in batches:
        at = 0
        for data, offsets in runs(batch.column(1)):
            sets, first = shingle_sets(data, offsets)
            size = np.diff(first)
            full = np.flatnonzero(size)
            least = np.zeros((len(size), HASHES), np.uint32)
            names = np.zeros((2, len(size)), np.uint64)
            if len(full):
                for j, factor in enumerate(_HASHES):
                    least[full, j] = np.minimum.reduceat(sets * factor, first[full]) >> np.uint64(32)
                names[0, full] = np.add.reduceat(mix(sets), first[full])
                names[1, full] = np.add.reduceat(mix(sets ^ _PLACES[0]), first[full])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(size)), pa.array(size, pa.int64()), pa.array(names[0].view(np.int64)),
                 pa.array(names[1].view(np.int64)), pa.array([x.tobytes() for x in least], pa.binary())],
                ["doc_id", "n_shingles", "name", "name2", "signature"])
            at += len(size)


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per tree: the region's key, and the low byte of each hash in the tree's order."""
    for batch in batches:
        n = batch.num_rows
        signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(n, HASHES)
        for tree in range(TREES):
            turned = np.roll(signature, -tree * LEAST_DEPTH, axis=1)
            key = np.full(n, tree + 1, np.uint64)
            for j in range(LEAST_DEPTH):
                key = mix(key ^ turned[:, j].astype(np.uint64)) + key
            low = turned.astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array([x.tobytes() for x in low], pa.binary()),
                 pa.array([tree] * n, pa.int32()), batch.column("doc_id")], ["region", "path", "tree", "doc_id"])


def _tie(near: np.ndarray) -> np.ndarray:
    """Component of each row under a symmetric table of links, as the smallest row number in it."""
    label = np.arange(len(near))
    while True:
        lower = np.where(near, label[None, :], len(near)).min(axis=1, initial=len(near))
        lower = np.minimum(label, lower)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def _families(least_equal: int):
    """Tie the rows of each region whose signatures agree in ``least_equal`` places; rows come sorted by path."""

    def links(ids: np.ndarray, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(ids)
        if n == 2:
            return (ids[1:], ids[:1]) if (paths[0] == paths[1]).sum() >= least_equal else (ids[:0], ids[:0])
        equal = np.zeros((n, n), np.int16)
        for j in range(HASHES):
            equal += paths[:, j, None] == paths[None, :, j]
        label = _tie(equal >= least_equal)
        return ids, ids[label]

    def cuts(paths: np.ndarray) -> list[int]:
        """Ends of runs of at most REGION_ROWS rows, each cut where neighbours share the shortest prefix."""
        prefix = np.where((paths[1:] != paths[:-1]).any(axis=1), (paths[1:] != paths[:-1]).argmax(axis=1), HASHES)
        out, at = [], 0
        while len(paths) - at > REGION_ROWS:
            half = at + REGION_ROWS // 2
            at = half + 1 + int(prefix[half:at + REGION_ROWS - 1].argmin())
            out.append(at)
        return [*out, len(paths)]

    def tied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def solve(rows: pa.Table) -> pa.RecordBatch:
            region = rows["region"].to_numpy()
            ids = rows["doc_id"].to_numpy()
            raw = rows["path"].combine_chunks()
            paths = np.frombuffer(b"".join(raw.to_pylist()), np.uint8).reshape(-1, HASHES)
            ends = np.flatnonzero(np.diff(region, append=region[-1:] ^ 1))
            start, a, b = 0, [ids[:0]], [ids[:0]]
            for end in ends + 1:
                if end - start > 1:
                    at = start
                    for cut in cuts(paths[start:end]):
                        # One row of the run before ties neighbouring runs together.
                        run = slice(max(start, at - 1), start + cut)
                        x, y = links(ids[run], paths[run])
                        a.append(x)
                        b.append(y)
                        at = start + cut
                start = end
            a, b = np.concatenate(a), np.concatenate(b)
            return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            region = rows["region"].to_numpy()
            # The last region may go on in the next batch; a dense one is handed on in parts, sharing a stretch.
            earlier = np.flatnonzero(region != region[-1]) if len(region) else region
            last = int(earlier[-1]) + 1 if len(earlier) else 0
            if last:
                yield solve(rows.slice(0, last))
                rows = rows.slice(last)
            if rows.num_rows > 8 * REGION_ROWS:
                yield solve(rows)
                rows = rows.slice(rows.num_rows - REGION_ROWS // 2)
            held = rows
        if held is not None and held.num_rows:
            yield solve(held)

    return tied


def _confirmed(threshold: float):
    """Exact links within a block, or between two blocks, of a family."""
    hundredths = round(threshold * 100)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        sets = []
        for data, offsets in runs(pa.array(rows["text"], pa.large_string())):
            values, first = shingle_sets(data, offsets)
            sets += np.split(values, first[1:-1])
        size = np.array([len(x) for x in sets])
        if len(ids) == 2:
            common = np.array([[size[0], c := len(np.intersect1d(*sets, assume_unique=True))], [c, size[1]]])
        else:
            common = np.zeros((len(ids), len(ids)), np.float32)
            values, row = np.concatenate(sets), np.repeat(np.arange(len(ids)), size)
            known, column, seen = np.unique(values, return_inverse=True, return_counts=True)
            shared = np.flatnonzero(seen > 1)
            place = np.full(len(known), -1)
            place[shared] = np.arange(len(shared))
            inside = place[column] >= 0
            column, row = place[column[inside]], row[inside]
            by_column = np.argsort(column, kind="stable")
            column, row = column[by_column], row[by_column]
            step = 4096
            for at in range(0, len(shared), step):
                lo, hi = np.searchsorted(column, [at, at + step])
                has = np.zeros((len(ids), min(step, len(shared) - at)), np.float32)
                has[row[lo:hi], column[lo:hi] - at] = 1
                common += has @ has.T
        union = size[:, None] + size[None, :] - common
        label = _tie((100 * common >= hundredths * union) & (union > 0))
        return pd.DataFrame({"a": ids, "b": ids[label]})

    return solve


def near_duplicates(docs: DataFrame, threshold: float = 0.85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of five-word shingles have a
    Jaccard similarity of ``threshold`` (in whole hundredths) or more.
    ``component_id`` is the smallest id that can be reached over links, and
    the row with that id is the one to keep.  Documents without words are
    linked with nothing.  Rows with a null id are left out, since nothing can
    refer to them; rows that repeat an id share one component.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    signed = checkpoint(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, name long, name2 long, signature binary"))
    classes = signed.where("n_shingles > 0").groupBy("name", "name2").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    copies = (signed.where("n_shingles > 0").select("name", "name2", F.col("doc_id").alias("a"))
              .join(classes.where("copies > 1").select("name", "name2", F.col("doc_id").alias("b")), ["name", "name2"])
              .select("a", "b"))

    # Signatures of documents at the threshold agree in so many places but for about one pair in 100,000.
    least_equal = int(HASHES * threshold - 4.3 * (HASHES * threshold * (1 - threshold)) ** 0.5)
    sorted_paths = (classes.select("doc_id", "signature")
                    .mapInArrow(_orders, "region long, path binary, tree int, doc_id long")
                    .repartitionByRange("region", "path").sortWithinPartitions("region", "path", "doc_id"))
    near = components(sorted_paths.mapInArrow(_families(least_equal), "a long, b long"))

    members = near.select(F.col("a").alias("id"), F.col("b").alias("family")).unionByName(
        near.select(F.col("b").alias("id"), F.col("b").alias("family")).distinct())
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Each pair of blocks meets once; a family of one block is a single group.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    members = members.select("id", "family", "block", other).select(
        "id", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    groups = docs.join(members, F.col("doc_id") == F.col("id")).select("family", "low", "high", "doc_id", "text")
    links = groups.groupBy("family", "low", "high").applyInPandas(_confirmed(threshold), "a long, b long")

    found = components(links.unionByName(copies)).select(F.col("a").alias("id"), F.col("b").alias("smallest"))
    return (signed.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
