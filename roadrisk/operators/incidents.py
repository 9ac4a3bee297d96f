"""Accidents that were reported several times, found by place and time.

Starts are sorted into blocks: cubes of the space around the globe, small
enough that all points of one lie within the limit, times a slot of the time
limit.  All ids of a block are one incident without any comparison, so a place
with very many reports costs one row per report.  Only starts of different
blocks are compared, and of these each point brings its first and last time of
a slot, which decide for all between.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.geo import globe_point, haversine_km
from roadrisk.functions.time import first_datetime, local_seconds
from roadrisk.operators.components import smallest_connected

AXES = ["x", "y", "z"]
#: Edge of the cubes in which points of different blocks meet, in units of the distance limit.
TILE = 4.0


def _cube(edge_km: float, shift_km: float = 0.0) -> list[Column]:
    return [F.floor((F.col(a) + shift_km) / edge_km) for a in AXES]


def incident_links(acc: DataFrame, km: float = 0.25, seconds: int = 600) -> DataFrame:
    """Links (``id``, ``other``) that tie together all ids whose starts are within both limits, inclusive.

    Not every close pair has a link of its own, but each is connected.  Rows
    without a valid start or with unusable coordinates have no links.
    """
    finite = (F.abs(F.col("start_lat")) < float("inf")) & (F.abs(F.col("start_lng")) < float("inf"))
    second = local_seconds(first_datetime("start_time"))
    starts = (acc.select("id", "start_lat", "start_lng", second.alias("second"))
              .where(F.col("second").isNotNull() & finite & ~F.isnan("start_lat") & ~F.isnan("start_lng")).distinct()
              .withColumn("slot", F.floor(F.col("second") / seconds))
              .withColumns(dict(zip(AXES, globe_point(F.col("start_lat"), F.col("start_lng")), strict=True)))
              .withColumn("block", F.struct("slot", *(c.alias(a) for a, c in zip(AXES, _cube(0.99 * km / math.sqrt(3)), strict=True)))))
    blocks = starts.groupBy("block").agg(F.min("id").alias("first_id"))
    within = starts.select("id", "block").join(blocks, "block").select("id", F.col("first_id").alias("other"))

    points = (starts.groupBy("block", "slot", "start_lat", "start_lng", *AXES)
              .agg(F.min("second").alias("first"), F.max("second").alias("last")).join(blocks, "block"))
    tile = TILE * km
    here = points.withColumns({f"tile_{a}": c for a, c in zip(AXES, _cube(tile), strict=True)}).withColumn("meets", F.col("slot"))
    # A point looks for others of its own slot and the next one, in every cube that its surroundings touch.
    there = points.withColumn("meets", F.explode(F.array("slot", F.col("slot") + 1)))
    for axis, low, high in zip(AXES, _cube(tile, -km), _cube(tile, km), strict=True):
        there = there.withColumn(f"tile_{axis}", F.explode(F.sequence(low, high)))
    keys = ["meets", *(f"tile_{a}" for a in AXES)]
    a, b = there.alias("a"), here.alias("b")
    near = haversine_km(F.col("a.start_lat"), F.col("a.start_lng"), F.col("b.start_lat"), F.col("b.start_lng")) <= km
    in_time = (F.col("a.slot") == F.col("b.slot")) | (F.col("b.first") - F.col("a.last") <= seconds)
    between = (a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys])
               .where((F.col("a.first_id") != F.col("b.first_id")) & in_time & near)
               .select(F.col("a.first_id").alias("id"), F.col("b.first_id").alias("other")))
    return within.unionByName(between)


def merge_duplicate_reports(acc: DataFrame, km: float = 0.25, seconds: int = 600) -> DataFrame:
    """The incident of every accident id: id, incident_id (the incident's smallest id) and num_ids.

    Two ids belong together when some start of one is at most ``km`` and
    ``seconds`` away from some start of the other, or when other ids connect
    them.  Repeated rows, sources and severities make no difference.
    """
    found = smallest_connected(incident_links(acc, km, seconds))
    ids = (acc.select("id").distinct().join(found, "id", "left")
           .select("id", F.coalesce("smallest", "id").alias("incident_id")))
    sizes = ids.groupBy("incident_id").agg(F.count("*").alias("num_ids"))
    return ids.join(sizes, "incident_id").select("id", "incident_id", "num_ids")
