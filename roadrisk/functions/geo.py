"""Grid cells, tiles and distances as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def cell_index(coord: Column | str, cell: float, rounding: str = "half_even") -> Column:
    """Integer grid index round(coord / cell); the quotient is a double.

    ``half_even`` rounds ties to the even integer, ``half_up`` away from zero.
    """
    coord = F.col(coord) if isinstance(coord, str) else coord
    q = coord / F.lit(cell)
    if rounding == "half_even":
        return F.rint(q).cast("bigint")
    if rounding == "half_up":
        return F.round(q, 0).cast("bigint")
    raise ValueError("rounding must be 'half_even' or 'half_up'")


def accident_number(id_col: Column | str = "id") -> Column:
    """The integer after 'A-' in an accident id, used to order accidents."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.regexp_extract(id_col, r"^A-(\d+)$", 1).try_cast("bigint")


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere of ``radius`` km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


# Radii in metres of the rings drawn around a request on the hotspot map.
RING_METRES = [500, 1000, 1500]


def distance_ring(distance_km: Column, rings: list[int] = RING_METRES) -> Column:
    """The smallest ring radius (metres) holding a distance, NULL beyond the largest ring."""
    out = None
    for r in sorted(rings):
        cond = distance_km * 1000 <= r
        out = F.when(cond, F.lit(r)) if out is None else out.when(cond, F.lit(r))
    return out.otherwise(F.lit(None).cast("int"))


def globe_point(lat: Column, lng: Column, radius: float = EARTH_RADIUS_KM) -> list[Column]:
    """Position in km on a sphere as three coordinates, in which no pole or date line parts neighbours."""
    lat, lng = F.radians(lat), F.radians(lng)
    return [radius * F.cos(lat) * F.cos(lng), radius * F.cos(lat) * F.sin(lng), radius * F.sin(lat)]
