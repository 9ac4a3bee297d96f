"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model adds up single words.  The factorization machine also learns a
small vector for each term, and the products of these vectors let pairs count,
such as an insult next to the mention of a group.  It is fitted here, on a
bounded sample of labelled documents, and applied to whole texts.  Spark picks
the terms that tell toxic texts apart, and the fit sees no others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.text import LOWER_CODES, WHITE_SPACE, SubstringHasher, runs, words
from roadrisk.session import checkpoint

#: Labelled documents that a model is fitted on at most, and terms that it may use.
SAMPLE_ROWS = 20_000
TERMS = 4096
BUCKET_BITS = 22
FACTORS = 8
#: Rows that one step of the fit looks at.
BATCH_ROWS = 2048
#: Standard deviations by which a term's toxic rows must depart from chance.
LEAST_DEPARTURE = 3
#: Besides whole words, beginnings of so many bytes are terms, so that a word is known in its other forms.
STEMS = (4, 5, 6)

#: White space and ASCII punctuation end a term.
TERM_ENDS = WHITE_SPACE.copy()
TERM_ENDS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def _terms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed terms of a run of texts, ASCII letters in lower case, and the row of each, by kind of term."""
    starts, ends, first = words(data, offsets, TERM_ENDS)
    row, hashed = np.repeat(np.arange(len(offsets) - 1), np.diff(first)), SubstringHasher(data, LOWER_CODES)
    yield hashed(starts, ends), row
    for size in STEMS:
        long = ends - starts > size
        yield hashed(starts[long], starts[long] + size) ^ np.uint64(size), row[long]


def _bucket(hashed: np.ndarray) -> np.ndarray:
    return (hashed.view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def hashed_terms(text: str) -> Column:
    """The distinct hashed terms of each text."""

    @F.arrow_udf("array<long>")
    def terms_of(texts: pa.Array) -> pa.Array:
        found = []
        for data, offsets in runs(texts):
            terms, row = (np.concatenate(x) for x in zip(*_terms(data, offsets), strict=True))
            order = np.argsort(row, kind="stable")
            parts = np.split(terms[order].view(np.int64), np.searchsorted(row[order], np.arange(1, len(offsets) - 1)))
            found += [np.unique(x) for x in parts]
        return pa.array(found, pa.list_(pa.int64()))

    return terms_of(text)


@dataclass
class FactorizationMachine:
    """Bias, and for each kept term its weight (first column) and factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray

    def margins(self, column: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of rows given as pairs of term position and row, and each row's sum of factors."""
        sums = np.zeros((rows, self.weights.shape[1]))
        squares = np.zeros(rows)
        if len(row):
            own = self.weights[column]
            at = np.flatnonzero(np.diff(row, prepend=-1))
            sums[row[at]] = np.add.reduceat(own, at, axis=0)
            squares[row[at]] = np.add.reduceat((own[:, 1:] ** 2).sum(axis=1), at)
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums[:, 1:]


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(terms: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.05,
        decay: float = 1e-4, seed: int = 0) -> FactorizationMachine:
    """Fit the log loss with Adam.

    Each step looks at the next ``BATCH_ROWS`` rows in a shuffled order.
    ``terms`` holds the terms of all rows one after another, ``counts`` how
    many each row has.  Without rows, or with one label only, the model is
    constant.
    """
    n, positive = len(labels), float(labels.sum()) if len(labels) else 0.0
    share = (positive + 0.5) / (n + 1)
    bias = float(np.log(share / (1 - share))) if n else -3.0
    if not 0 < positive < n:
        return FactorizationMachine(np.zeros(0, np.int64), bias, np.zeros((0, 1 + FACTORS)))
    row = np.repeat(np.arange(n, dtype=np.int32), counts)
    known, column = np.unique(terms, return_inverse=True)

    draws = np.random.default_rng(seed)
    model = FactorizationMachine(known, bias, np.zeros((len(known), 1 + FACTORS)))
    model.weights[:, 1:] = draws.normal(0, 0.05, (len(known), FACTORS))
    if n > BATCH_ROWS:
        place = draws.permutation(n)
        row, labels = place[row], labels[np.argsort(place)]
        order = np.argsort(row, kind="stable")
        column, row = column[order], row[order]
    starts = np.arange(0, n, BATCH_ROWS)
    batches = [(column[a:b], row[a:b] - start, labels[start:start + BATCH_ROWS])
               for start, a, b in zip(starts, *np.searchsorted(row, [starts, starts + BATCH_ROWS]), strict=True)]
    slope, power = np.zeros((2, len(known) + 1, 1 + FACTORS))
    for step in range(1, steps + 1):
        column, row, labels = batches[step % len(batches)]
        margin, sums = model.margins(column, row, len(labels))
        error = _probability(margin) - labels
        gradient = np.zeros_like(slope)
        gradient[:-1, 0] = np.bincount(column, error[row], len(known))
        own = error[row][:, None] * (sums[row] - model.weights[column, 1:])
        for f in range(FACTORS):
            gradient[:-1, 1 + f] = np.bincount(column, own[:, f], len(known))
        gradient /= len(labels)
        gradient[:-1] += decay * model.weights
        gradient[-1, 0] = error.mean()
        slope = 0.9 * slope + 0.1 * gradient
        power = 0.99 * power + 0.01 * gradient ** 2
        change = rate * (slope / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
        model.weights -= change[:-1]
        model.bias -= float(change[-1, 0])
    return model


def _departs(seen: Column, toxic: Column, share: Column, least: float) -> Column:
    """By how many standard deviations toxic rows depart from chance; null for under three rows or under ``least``."""
    departure = F.abs((toxic - seen * share) / F.sqrt(seen * share * (1 - share) + 1))
    return F.when((seen >= 3) & (departure >= least), departure)


def telling_terms(rows: DataFrame) -> DataFrame:
    """The ``TERMS`` terms of ``rows`` (``label``, ``terms``) that depart most from independence of the label."""
    share = F.broadcast(rows.agg(F.avg("label").alias("share")))
    bucket, in_bucket = F.shiftrightunsigned("term", 64 - BUCKET_BITS).alias("bucket"), Window.partitionBy("bucket")
    counts = (rows.select("label", F.explode("terms").alias("term")).groupBy(bucket, "term")
              .agg(F.count("*").alias("seen"), F.sum("label").alias("toxic")))
    # A term counts only if its whole bucket departs too.
    counts = counts.select("term", "seen", "toxic", F.sum("seen").over(in_bucket).alias("all_seen"),
                           F.sum("toxic").over(in_bucket).alias("all_toxic")).crossJoin(share)
    return (counts.where(_departs(F.col("all_seen"), F.col("all_toxic"), F.col("share"), 2).isNotNull())
            .select("term", _departs(F.col("seen"), F.col("toxic"), F.col("share"), LEAST_DEPARTURE).alias("departure"))
            .where("departure is not null").orderBy(F.desc("departure"), "term").limit(TERMS).select("term"))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit a model on a seeded sample of at most ``sample_rows`` labelled documents.

    Labels that are null, or whose document is missing, are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("chosen"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("chosen"), "chosen", "label").limit(sample_rows))
    # The sample is bounded by sample_rows, so it may be sent to every task.
    rows = checkpoint(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                      .join(F.broadcast(chosen), F.col("key") == F.col("chosen"))
                      .select("key", "label", hashed_terms("text").alias("terms")))
    # Only the telling terms of each row leave the executors.
    telling = F.broadcast(telling_terms(rows).agg(F.collect_list("term").alias("telling")))
    found = (rows.crossJoin(telling).select("key", "label", F.array_intersect("terms", "telling").alias("terms"))
             .toArrow().sort_by([("key", "ascending")]))
    terms = found["terms"].combine_chunks()
    return fit(np.asarray(terms.flatten(), np.int64), np.asarray(terms.value_lengths(), np.int64), np.asarray(found["label"], float))


def score(text: Column, model: FactorizationMachine) -> Column:
    """Probability from 0 to 1 that a whole text is toxic; a null counts as an empty text."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        size = len(model.terms) + 1
        place = np.full(1 << BUCKET_BITS, -1, np.int32)
        place[_bucket(model.terms)] = np.arange(len(model.terms))
        out = [np.zeros(0)]
        for data, offsets in runs(texts):
            pairs = []
            for terms, row in _terms(data, offsets):
                column = place[_bucket(terms)]
                near = np.flatnonzero(column >= 0)
                near = near[model.terms[column[near]] == terms[near].view(np.int64)]
                pairs.append(row[near] * size + column[near])
            row, column = np.divmod(np.unique(np.concatenate(pairs)), size)
            out.append(_probability(model.margins(column, row, len(offsets) - 1)[0]))
        return pa.array(np.concatenate(out))

    return probability(text)
