"""Exact-size, reproducible selections: balancing classes and train/test splits.

``rand(seed)`` depends on how rows fall into partitions and ``sampleBy`` only
hits a size on average.  Here every row gets a seeded hash of its own values
and a stable row id; the n rows with the smallest (hash, id) are chosen.  The
cut is found without a global sort: rows are counted per 16-bit hash prefix
(at most 65,536 small counts reach the driver), and only the one prefix that
holds the cut is ordered to find its last chosen key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.ordering import with_positions
from roadrisk.session import checkpoint

HASH = "_h"
ROW_ID = "_rid"
PREFIX_BITS = 16


def with_sample_keys(df: DataFrame, seed: int, columns: list[str] | None = None) -> DataFrame:
    """``df`` with a seeded hash of its values and a stable row id, cut from its lineage.

    The checkpoint pins the row ids, so later passes see the same ids.
    """
    cols = columns or [c for c in df.columns if c not in (HASH, ROW_ID)]
    keyed = (df.withColumn(HASH, F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
             .withColumn(ROW_ID, F.monotonically_increasing_id()))
    return checkpoint(keyed)


def _prefix() -> Column:
    return F.shiftrightunsigned(F.col(HASH), 64 - PREFIX_BITS)


def first_n_flag(keyed: DataFrame, n: int, where: Column | None = None) -> Column:
    """A boolean column, true on exactly the ``n`` rows (among ``where``) with the smallest keys.

    ``keyed`` must come from :func:`with_sample_keys`.
    """
    scope = keyed if where is None else keyed.where(where)
    in_scope = F.lit(True) if where is None else where
    if n <= 0:
        return F.lit(False)
    counts = sorted((r[0], r[1]) for r in scope.groupBy(_prefix().alias("p")).count().collect())
    total = sum(c for _, c in counts)
    if n > total:
        raise ValueError(f"asked for {n} rows but only {total} are available")
    before = 0
    for prefix, count in counts:
        if before + count >= n:
            break
        before += count
    k = n - before
    last = (scope.where(_prefix() == prefix).select(HASH, ROW_ID)
            .orderBy(HASH, ROW_ID).offset(k - 1).limit(1).collect()[0])
    h, rid = F.lit(last[0]).cast("bigint"), F.lit(last[1]).cast("bigint")
    at_cut = (_prefix() == prefix) & ((F.col(HASH) < h) | ((F.col(HASH) == h) & (F.col(ROW_ID) <= rid)))
    return in_scope & ((_prefix() < prefix) | at_cut)


def balance_classes(df: DataFrame, seed: int = 233, label: str = "label",
                    columns: list[str] | None = None) -> DataFrame:
    """All positive rows and exactly as many negative rows, chosen by seeded hash.

    Too few negatives is an error.  Repeated rows stay separate rows.
    """
    keyed = with_sample_keys(df, seed, columns)
    positives = keyed.where(F.col(label) == 1).count()
    negatives = keyed.where(F.col(label) == 0).count()
    if negatives < positives:
        raise ValueError(f"{positives} positive rows but only {negatives} negative rows")
    chosen = first_n_flag(keyed, positives, F.col(label) == 0)
    out = keyed.where((F.col(label) == 1) | chosen).drop(HASH, ROW_ID)
    return out


def balance_to_smaller(df: DataFrame, seed: int = 233, label: str = "label") -> DataFrame:
    """Cut whichever class is larger to the size of the smaller one."""
    keyed = with_sample_keys(df, seed)
    pos = keyed.where(F.col(label) == 1).count()
    neg = keyed.where(F.col(label) == 0).count()
    if pos <= neg:
        chosen = (F.col(label) == 1) | first_n_flag(keyed, pos, F.col(label) == 0)
    else:
        chosen = (F.col(label) == 0) | first_n_flag(keyed, neg, F.col(label) == 1)
    return keyed.where(chosen).drop(HASH, ROW_ID)


def split_train_test(df: DataFrame, test: float = 0.1, seed: int = 2330, round_up: bool = True,
                     where: Column | None = None, name: str = "split") -> DataFrame:
    """Mark exactly ceil(n * test) rows (floor when ``round_up`` is false) 'test', the rest 'train'.

    With ``where``, n and the test rows are taken among the matching rows
    only; every other row is 'train'.
    """
    import math

    keyed = with_sample_keys(df, seed)
    n = keyed.count() if where is None else keyed.where(where).count()
    k = math.ceil(n * test - 1e-9) if round_up else math.floor(n * test + 1e-9)
    flag = first_n_flag(keyed, k, where)
    return keyed.withColumn(name, F.when(flag, F.lit("test")).otherwise(F.lit("train"))).drop(HASH, ROW_ID)


#: Copies of one row that are written out at a time.
COPIES = 100_000


def shuffle_rows(df: DataFrame, seed: int = 233, name: str = "position") -> DataFrame:
    """``df`` with each row's place, from 1, in a random order that seed and rows decide.

    The order is that of a hash of the row's values and, among equal rows, of
    its number, so neither files nor partitions matter and equal rows are
    scattered.  Equal rows are counted first and written out again, which
    keeps a row with very many copies from filling one task.
    """
    # As text, numbers keep the sign of zero, which grouping would drop.
    real = [f.name for f in df.schema if f.dataType.typeName() in ("double", "float")]
    exact = df.withColumns({c: F.col(c).cast("string") for c in real}) if real else df
    counted = exact.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPIES))))
    within = F.least(F.lit(COPIES), F.col("_copies") - F.col("_chunk") * COPIES)
    rows = chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), within)))
    # A hash passes over nulls, so their places take part on their own.
    nulls = F.array(*(F.col(c).isNull() for c in df.columns))
    own = [*(F.col(c) for c in df.columns), nulls, F.col("_chunk"), F.col("_copy")]
    keyed = rows.withColumns({"_h1": F.xxhash64(F.lit(seed), *own), "_h2": F.xxhash64(*own, F.lit(seed))})
    placed = with_positions(keyed.drop("_copies", "_chunk", "_copy"), ["_h1", "_h2"], name)
    return placed.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema), name)
