"""Areas found from the accidents themselves: cells of limited size and clusters beyond chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.geo import with_cells

LAT_RANGE, LNG_RANGE = (-90.0, 180.0), (-180.0, 360.0)


def _finest_index(coord: str, low: float, span: float, level: int) -> Column:
    """Number of the cell that holds a coordinate when its range is halved ``level`` times.

    Cell edges are exact binary numbers.  Only the subtraction can round a
    coordinate up to an edge just above it; the comparison takes that back.
    """
    cells = 1 << level
    index = F.floor((F.col(coord) - low) / span * cells)
    index = index - F.when(F.col(coord) < low + index * (span / cells), 1).otherwise(0)
    return F.least(index, F.lit(cells - 1)).cast("bigint")


def adaptive_cells(acc: DataFrame, max_accidents: int = 100, max_level: int = 20) -> DataFrame:
    """Cells that are quartered until they hold at most ``max_accidents`` rows or reach ``max_level``.

    Columns: level, south, west, north, east and num_accidents, for cells with
    accidents.  Cells include their southern and western edges.  The rows are
    counted once, in the finest cells; every other level sums those counts,
    and a cell is final when its parent had to be split and it need not be.
    Rows without a place on the globe are left out.
    """
    inside = F.col("start_lat").between(-90, 90) & F.col("start_lng").between(-180, 180)
    finest = (acc.where(inside & ~F.isnan("start_lat") & ~F.isnan("start_lng"))
              .groupBy(_finest_index("start_lat", *LAT_RANGE, max_level).alias("row"),
                       _finest_index("start_lng", *LNG_RANGE, max_level).alias("col")).agg(F.count("*").alias("n")))
    # Level 0 stands below a parent of its own that always counts as split.
    cells = (finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_level))))
             .groupBy("level", F.expr(f"shiftright(row, {max_level} - level)").alias("row"),
                      F.expr(f"shiftright(col, {max_level} - level)").alias("col")).agg(F.sum("n").alias("n")))
    families = cells.groupBy((F.col("level") - 1).alias("parent"), F.shiftright("row", 1), F.shiftright("col", 1)).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("level", "row", "col", "n")).alias("children"))
    final = (families.where((F.col("total") > max_accidents) | (F.col("parent") < 0)).select(F.inline("children"))
             .where((F.col("n") <= max_accidents) | (F.col("level") == max_level)))

    def edge(index: Column, low: float, span: float) -> Column:
        return low + index * (span / F.pow(F.lit(2.0), F.col("level")))

    return final.select("level", edge(F.col("row"), *LAT_RANGE).alias("south"), edge(F.col("col"), *LNG_RANGE).alias("west"),
                        edge(F.col("row") + 1, *LAT_RANGE).alias("north"), edge(F.col("col") + 1, *LNG_RANGE).alias("east"),
                        F.col("n").alias("num_accidents"))


def significant_hotspots(acc: DataFrame, cell: float = 0.02, z_score: float = 2.58) -> DataFrame:
    """Cells whose surroundings hold more accidents than chance explains (local Getis-Ord statistic).

    A cell's surroundings are itself and the up to eight cells around it that
    have accidents.  Columns: cell_lat, cell_lng, num_accidents, num_nearby
    (accidents in the surroundings) and z_score, 2.58 or more for 99%
    confidence.  Cells in equal number everywhere give no rows.
    """
    counts = with_cells(acc, cell).groupBy("cell_lat", "cell_lng").agg(F.count("*").alias("num_accidents"))
    n, mean, deviation = counts.agg(F.count("*"), F.avg("num_accidents"), F.stddev_pop("num_accidents")).first()
    # Every cell hands its count to the cells around it; only those with accidents of their own stay.
    steps = F.explode(F.array(*(F.struct(F.lit(a).alias("up"), F.lit(b).alias("right")) for a in (-1, 0, 1) for b in (-1, 0, 1))))
    own = F.when((F.col("step.up") == 0) & (F.col("step.right") == 0), F.col("num_accidents"))
    around = (counts.withColumn("step", steps)
              .groupBy((F.col("cell_lat") + F.col("step.up")).alias("cell_lat"), (F.col("cell_lng") + F.col("step.right")).alias("cell_lng"))
              .agg(F.max(own).alias("num_accidents"), F.sum("num_accidents").alias("num_nearby"), F.count("*").alias("w"))
              .where("num_accidents is not null"))
    w, size = F.col("w").cast("double"), float(n)
    spread = F.lit(deviation or 0.0) * F.sqrt((size * w - w * w) / max(size - 1, 1.0))
    score = (F.col("num_nearby") - F.lit(mean or 0.0) * w) / F.when(spread > 0, spread)
    return around.select("cell_lat", "cell_lng", "num_accidents", "num_nearby", score.alias("z_score")).where(F.col("z_score") >= z_score)
