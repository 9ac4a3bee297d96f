"""Fingerprint documents by closed syncmers, with DataFrame functions only.

A run of ``SPAN`` words is an anchor if the smallest hash among its words is
that of its first or last word.  The choice depends on the run alone, so an
edit elsewhere in the text moves no anchor, and equal passages have the same
anchors at the same distances.  The smallest anchor hashes are the fingerprint;
the share of them that two texts have in common estimates how much of their
anchors they share.  In writing without spaces, characters take the place of
words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = 3
SIZE = 64
ROWS_PER_BUCKET = 5_000
#: Pieces at most into which quantiles cut the keys before each is divided evenly.
MOST_PIECES = 64
#: Parts of a text end at white space, and behind each character that this many or more follow without any.
LONG_PART = 24
PART_ENDS = rf"\s+|(?<=\S)(?=\S{{{LONG_PART}}})(?!\p{{Cs}})"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, in long runs without white space of the characters; a null counts as an empty text."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), PART_ENDS), lambda w: F.xxhash64(w))


def anchors(hashes: Column) -> Column:
    """Anchors of a text from its word hashes: an array of place and hash.  A shorter text is one anchor."""

    def closed(first: Column, i: Column) -> Column:
        others = [F.get(hashes, i + j) for j in range(1, SPAN)]
        edge = F.least(first, others[-1]) <= F.array_min(F.array(*others[:-1]))
        return F.when(others[-1].isNotNull() & edge, F.struct(i.alias("place"), F.xxhash64(first, *others).alias("hash")))

    whole = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(hashes).alias("hash")))
    found = F.filter(F.transform(hashes, closed), lambda a: a.isNotNull())
    return F.when(F.size(hashes) < SPAN, whole).otherwise(found)


def sketch(hashes: Column) -> Column:
    """The smallest distinct anchor hashes of a text, cut to 32 bits, ascending."""
    small = F.transform(anchors(hashes), lambda a: F.shiftrightunsigned(a["hash"], 32))
    return F.slice(F.array_sort(F.array_distinct(small)), 1, SIZE)


def as_text(values: Column) -> Column:
    """A sketch as hexadecimal digits, eight for each hash."""
    return F.array_join(F.transform(values, lambda v: F.lpad(F.lower(F.hex(v)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors in common, from two sketches: 1 for equal texts, 0 for unrelated ones."""
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, SIZE)
    shared = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when(F.size(smallest) == 0, F.lit(1.0)).otherwise(shared / F.size(smallest))


def with_range(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with ``range``, a number that rises with ``key`` and has about ``ROWS_PER_BUCKET`` rows; null keys get -1.

    Quantiles cut the keys into pieces of like row counts, each of which is
    divided evenly, so keys far from the others widen one piece only.
    """
    shares = [i / MOST_PIECES for i in range(MOST_PIECES)]
    n, cuts, high = docs.agg(F.count("*"), F.percentile_approx(key, shares, F.lit(10_000)), F.max(key)).first()
    cuts, ranges = sorted(set(cuts or [0])), max(1, math.ceil(n / ROWS_PER_BUCKET))
    each = math.ceil(ranges / len(cuts))
    widths = [max(1, math.ceil((end - start + 1) / each)) for start, end in zip(cuts, [*cuts[1:], high or 0], strict=True)]
    starts, steps = (F.array(*(F.lit(float(x)) for x in numbers)) for numbers in (cuts, widths))
    place = F.col(key).cast("double")
    piece = F.greatest(F.size(F.filter(starts, lambda start: start <= place)), F.lit(1))
    within = F.floor((place - F.get(starts, piece - 1)) / F.get(steps, piece - 1))
    number = piece * each + F.least(F.greatest(within, F.lit(0)), F.lit(each - 1))
    return docs.withColumn("range", F.when(place.isNull(), F.lit(-1)).otherwise(number).cast("long"))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row with the next higher ``key``; the last row gets the first.

    Rows are dealt by ranges of ``key``, a number, so no task sorts the whole
    table.  Only the first row of each range is looked up from outside it.
    Rows with equal keys follow each other in the order of ``columns``.
    """
    docs = with_range(docs, key)
    order = Window.orderBy("range")
    firsts = docs.select("range").distinct()
    firsts = firsts.select(F.coalesce(F.lag("range").over(order), F.max("range").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("for"), "range")
    row = Window.partitionBy("range").orderBy(key, *columns)
    docs = docs.select("*", *(F.lead(c).over(row).alias(f"lead_{c}") for c in columns),
                       F.lead(F.lit(True)).over(row).alias("inner"), F.lag(F.lit(True)).over(row).alias("later"))
    # Taken from the sorted ranges, so the texts are shuffled once for both uses.
    heads = docs.where("later is null").join(firsts.withColumnRenamed("range", "own"), F.col("range") == F.col("own")).select(
        "for", *(F.col(c).alias(f"head_{c}") for c in columns))
    return docs.join(heads, F.col("range") == F.col("for"), "left").select(
        *(c for c in docs.columns if not c.startswith("lead_") and c not in ("range", "inner", "later")),
        *(F.when(F.col("inner"), F.col(f"lead_{c}")).otherwise(F.col(f"head_{c}")).alias(f"next_{c}") for c in columns))
