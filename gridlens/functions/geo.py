"""Grid-cell ids, longitude wrapping and the equal-area metric projection.

Distances in metres are Euclidean distances in the cylindrical equal-area
projection EPSG:6933 (WGS84 ellipsoid, standard parallel 30 degrees); the
closed form below keeps every distance a JVM-side expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid layout: 0.1 degree cells, 3600 longitude columns on the 0..360 axis.
CELL_DEG = 0.1
N_LON = 3600

# EPSG:6933 constants: WGS84 semi-major axis and squared eccentricity.
WGS84_A = 6378137.0
WGS84_E2 = 0.00669437999014
WGS84_E = math.sqrt(WGS84_E2)
K0 = math.cos(math.radians(30.0)) / math.sqrt(1.0 - WGS84_E2 * math.sin(math.radians(30.0)) ** 2)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wrap_lon(lon: Column | str) -> Column:
    """0..360 longitude to -180..180 (values above 180 are west)."""
    c = _c(lon)
    return F.when(c > 180, c - 360).otherwise(c)


def lat_index(lat: Column | str) -> Column:
    return F.round((_c(lat) + 89.95) * 10).cast("int")


def lon_index(lon_0_360: Column | str) -> Column:
    return F.round((_c(lon_0_360) - 0.05) * 10).cast("int")


def cell_id(lat: Column | str, lon_0_360: Column | str) -> Column:
    """Row-major cell id on the 0.1 degree grid (longitude as read, 0..360)."""
    return lat_index(lat).cast("bigint") * N_LON + lon_index(lon_0_360).cast("bigint")


def project_x(lon: Column | str) -> Column:
    """EPSG:6933 easting in metres; longitudes above 180 are reduced first."""
    return F.lit(WGS84_A * K0) * F.radians(wrap_lon(lon))


def project_y(lat: Column | str) -> Column:
    """EPSG:6933 northing in metres (authalic latitude closed form)."""
    s = F.sin(F.radians(_c(lat)))
    e = F.lit(WGS84_E)
    q = F.lit(1.0 - WGS84_E2) * (
        s / (F.lit(1.0) - F.lit(WGS84_E2) * s * s)
        - F.lit(1.0 / (2.0 * WGS84_E)) * F.log((F.lit(1.0) - e * s) / (F.lit(1.0) + e * s))
    )
    return F.lit(WGS84_A / (2.0 * K0)) * q


def project_point(lon: Column | str, lat: Column | str) -> Column:
    """struct(x, y) in EPSG:6933 metres."""
    return F.struct(project_x(lon).alias("x"), project_y(lat).alias("y"))


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2))


def segment_distance(px: Column, py: Column, ax: Column, ay: Column,
                     bx: Column, by: Column) -> Column:
    """Distance from point P to segment AB (all projected, metres)."""
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - ax) * dx + (py - ay) * dy) / F.when(len2 > 0, len2)).otherwise(F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    cx = ax + t * dx
    cy = ay + t * dy
    return distance(px, py, cx, cy)
