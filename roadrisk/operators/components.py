"""Groups of ids that links tie together, directly or through other ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.session import checkpoint


def _links(pairs: DataFrame) -> DataFrame:
    """Distinct links from the greater id to the smaller."""
    return pairs.where("id <> other").select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct()


def smallest_connected(pairs: DataFrame) -> DataFrame:
    """The smallest id that links reach from each id: columns ``id`` and ``smallest``.

    ``pairs`` holds one link per row as ``id`` and ``other``, of any type that
    can be ordered; text is compared byte by byte.  An id that is the smallest
    of its group, or has no links, has no row.  Every round ties the greater
    neighbours of each id to its smallest one, then the smaller neighbours, so
    long chains fold up in few rounds.  Only minimums are gathered per id,
    which keeps an id with very many links harmless.
    """
    links, before = checkpoint(_links(pairs)), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(38)"))).first()
        if now == before or not now[0]:
            return links.withColumnRenamed("other", "smallest")
        before = now
        for greater in (True, False):
            sides = links.unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other"))) if greater else links
            least = sides.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("smallest"))
            tied = sides.where("other > id" if greater else "other < id").join(least, "id").select(
                F.col("other").alias("id"), F.col("smallest").alias("other"))
            # Smaller neighbours pass their tie on; the id itself must keep one as well.
            links = _links(tied if greater else tied.unionByName(least.select("id", F.col("smallest").alias("other"))))
        links = checkpoint(links)
