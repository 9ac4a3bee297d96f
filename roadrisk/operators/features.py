"""Model features from labelled site-hours: flat, cyclic and three-hour sequences.

All encodings are single ``select`` projections of built-in expressions, so
they run inside whole-stage code generation.  The condition vocabulary is a
fixed list (``CONDITION_VOCABULARY``), saved with each model, so training and
scoring share one 45-column layout whatever tokens a batch happens to hold.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.time import parse_example_time, parse_local_time
from roadrisk.operators.reports import grouped_counts
from roadrisk.operators.sampling import balance_classes, balance_to_smaller, split_train_test
from roadrisk.schema import (CONDITION_COLUMNS, CONDITION_VOCABULARY, FLAGS, TREE_FEATURES,
                             condition_column)

SENTINELS = (-1000.0, 1000.0)
SITE = ["start_lat", "start_lng"]
NETWORK_FEATURES = [*CONDITION_COLUMNS, *sorted(["temperature", "humidity", "start_lat", "start_lng", *FLAGS]),
                    "hour_sin", "hour_cos", "month_sin", "month_cos"]
# Per-step columns of a sequence that stay the same at one site.
SITE_FEATURES = ["start_lat", "start_lng", *FLAGS]
# Words that sequences read as another condition.
SEQUENCE_ALIASES = {"Sand": "Dust"}


def condition_token(col: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Last blank-separated word of a condition phrase, trailing blanks ignored ('Fair / Windy' -> 'Windy').

    A word that is a key of ``aliases`` is read as its value.
    """
    col = F.col(col) if isinstance(col, str) else col
    token = F.regexp_extract(col, r"(\S+)\s*$", 1)
    for word, meaning in (aliases or {}).items():
        token = F.when(token == word, F.lit(meaning)).otherwise(token)
    return F.when(token != "", token)


def not_near(col: str, values=SENTINELS, tol: float = 0.01) -> Column:
    """True when the value is not within ``tol`` of any of ``values``."""
    return reduce(lambda a, b: a & b, [F.abs(F.col(col) - v) > tol for v in values])


def usable_examples(examples: DataFrame, sentinels=SENTINELS) -> DataFrame:
    """Examples fit for modelling, with the parsed ``ts`` of their time.

    Keeps rows with time, temperature, humidity, condition, flags,
    coordinates and label present, temperature and humidity away from the
    -1000/1000 sentinels, and a time that reads as ``yyyy-MM-dd HH:mm:ss`` or
    else ``M/d/yyyy H:mm``.  The sentinel test comes before any balancing, so
    balanced classes stay equal.
    """
    needed = ["time", "temperature", "humidity", "condition", *FLAGS, *SITE, "label"]
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in needed])
    ok = present & not_near("temperature", sentinels) & not_near("humidity", sentinels)
    return (examples.where(ok).withColumn("ts", parse_example_time("time"))
            .where(F.col("ts").isNotNull()))


def condition_indicators(token: Column, vocabulary: list[str] = CONDITION_VOCABULARY) -> list[Column]:
    """One 0/1 column per vocabulary word; a token outside the vocabulary is all zeros."""
    return [F.coalesce((token == F.lit(w)).cast("int"), F.lit(0)).alias(condition_column(w))
            for w in vocabulary]


def flag_ints() -> list[Column]:
    return [F.col(f).cast("int").alias(f) for f in FLAGS]


def tree_columns(df: DataFrame, ts: str = "ts", keep: list | None = None,
                 aliases: dict[str, str] | None = None) -> DataFrame:
    """The 45 flat features in sorted-name order, then label (and any ``keep`` columns)."""
    cols = {
        "temperature": F.col("temperature").cast("double"),
        "humidity": F.col("humidity").cast("double"),
        "start_lat": F.col("start_lat"),
        "start_lng": F.col("start_lng"),
        "month": F.month(ts),
        "hour": F.hour(ts),
        "weekday": F.weekday(ts),
    }
    token = condition_token("condition", aliases)
    for word in CONDITION_VOCABULARY:
        cols[condition_column(word)] = F.coalesce((token == F.lit(word)).cast("int"), F.lit(0))
    for f in FLAGS:
        cols[f] = F.col(f).cast("int")
    selected = [cols[name].alias(name) for name in TREE_FEATURES]
    return df.select(*selected, F.col("label").cast("int").alias("label"), *(keep or []))


def tree_features(examples: DataFrame, seed: int = 233, keep: list | None = None) -> DataFrame:
    """Balanced flat training table: 45 features in sorted-name order plus label."""
    return balance_classes(tree_columns(usable_examples(examples), keep=keep), seed)


def network_columns(df: DataFrame, ts: str = "ts", closed_period: bool = False) -> DataFrame:
    """Cyclic hour and month (periods 24 and 12; 23 and 11 with ``closed_period``), no weekday."""
    hp, mp = (23.0, 11.0) if closed_period else (24.0, 12.0)
    h, m = F.hour(ts), F.month(ts)
    token = condition_token("condition")
    base = sorted(["temperature", "humidity", "start_lat", "start_lng", *FLAGS])
    plain = [F.col(c).cast("int").alias(c) if c in FLAGS else F.col(c).cast("double").alias(c) for c in base]
    return df.select(
        *condition_indicators(token), *plain,
        F.sin(2 * math.pi * h / hp).alias("hour_sin"), F.cos(2 * math.pi * h / hp).alias("hour_cos"),
        F.sin(2 * math.pi * m / mp).alias("month_sin"), F.cos(2 * math.pi * m / mp).alias("month_cos"),
        F.col("label").cast("int").alias("label"))


def network_features(examples: DataFrame, seed: int = 233, closed_period: bool = False) -> DataFrame:
    """Balanced training table for the neural model: cyclic time, no weekday."""
    return balance_classes(network_columns(usable_examples(examples), closed_period=closed_period), seed)


def example_profile(examples: DataFrame) -> DataFrame:
    """Row counts: all rows, per label, per hour of the time, per condition token (one pass)."""
    keyed = examples.select(F.col("label"), F.hour(parse_example_time("time")).alias("hour"),
                            condition_token("condition").alias("token"))
    counts = grouped_counts(keyed, {"all": [], "label": ["label"], "hour": ["hour"], "token": ["token"]})
    value = (F.when(F.col("grouping") == "label", F.col("label").cast("string"))
             .when(F.col("grouping") == "hour", F.col("hour").cast("string"))
             .when(F.col("grouping") == "token", F.col("token")))
    out = counts.select("grouping", value.alias("value"), F.col("num_accidents").alias("num_rows"))
    return out.where((F.col("grouping") == "all") | F.col("value").isNotNull())


def split_holdout_year(features: DataFrame, year: int = 2016, test: float = 0.1, seed: int = 2330) -> DataFrame:
    """Test on exactly ceil(n * test) rows of one year; train on the rest of it and all other years."""
    return split_train_test(features, test, seed, where=F.col("year") == year)


# ---------------------------------------------------------------------------
# Three-hour sequences


def consecutive_hours(examples: DataFrame, length: int = 3) -> DataFrame:
    """Site-hours that end a run of ``length`` consecutive hourly examples at one site.

    Rows are ordered by hour, then label, within each site; a repeated hour
    has a gap of 0 and breaks the run.  The window is partitioned by site.
    """
    marked = mark_runs(usable_examples(examples), length)
    return marked.where("_ends_run").select(*SITE, F.col("hour").alias("end_hour"), "label")


def mark_runs(usable: DataFrame, length: int = 3) -> DataFrame:
    """Usable examples with their site-hour and whether they end a run of ``length`` hours."""
    df = usable.withColumn("hour", parse_local_time("start_hour2")).where(F.col("hour").isNotNull())
    w = Window.partitionBy(*SITE).orderBy("hour", "label")
    ok = F.lit(True)
    for back in range(1, length):
        prev = F.lag("hour", back).over(w)
        ok = ok & F.coalesce(F.col("hour") == F.timestamp_add("HOUR", F.lit(back), prev), F.lit(False))
    return df.withColumn("_ends_run", ok)


def sequence_features(examples: DataFrame, length: int = 3, seed: int = 233, test: float = 0.1) -> DataFrame:
    """Balanced three-hour sequences with a train/test split.

    One row per run end: ``steps`` holds the 45 features of each hour, oldest
    first, and ``label`` is the last hour's label.  Balancing follows
    windowing; the test share is rounded down.
    """
    marked = mark_runs(usable_examples(examples), length)
    encoded = tree_columns(marked, keep=[F.col("hour").alias("site_hour"), "_ends_run"], aliases=SEQUENCE_ALIASES)
    step = F.struct(*[F.col(c) for c in TREE_FEATURES])
    w = Window.partitionBy(*SITE).orderBy("site_hour", "label").rowsBetween(-(length - 1), 0)
    seqs = (encoded.withColumn("steps", F.collect_list(step).over(w)).where("_ends_run")
            .select(*SITE, F.col("site_hour").alias("end_hour"), "steps", "label"))
    balanced = balance_to_smaller(seqs, seed)
    return split_train_test(balanced, test, seed + 1, round_up=False)


def flatten_sequences(seqs: DataFrame, length: int = 3, static_once: bool = False) -> DataFrame:
    """One wide row per sequence: every feature of every step, ``s0_...`` oldest first.

    With ``static_once``, the features of the site come once, under their own
    names and before the steps.
    """
    site = SITE_FEATURES if static_once else []
    steps = [c for c in TREE_FEATURES if c not in site]
    cols = [F.col("steps")[0][c].alias(c) for c in site]
    cols += [F.col("steps")[i][c].alias(f"s{i}_{c}") for i in range(length) for c in steps]
    return seqs.select(*cols, "label", *[c for c in ("split",) if c in seqs.columns])


def union_aligned(parts: list[DataFrame], fill: int = 0, keep_null: tuple[str, ...] = ()) -> DataFrame:
    """Bag union of tables with differing columns, columns in sorted-name order.

    A column that a part lacks is ``fill`` there (NULL for the columns named
    in ``keep_null``), so indicator columns missing on one side read as 0.
    """
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    types = dict(out.dtypes)
    numeric = [c for c in out.columns if c not in keep_null
               and types[c] in ("int", "bigint", "smallint", "tinyint", "double", "float")]
    have = [set(p.columns) for p in parts]
    missing = [c for c in numeric if not all(c in h for h in have)]
    return out.fillna(fill, subset=missing).select(*sorted(out.columns))
