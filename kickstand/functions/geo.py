"""Distances, grid cells and point-in-polygon tests for coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0

# Cells per degree. A fine cell is about a street block, a coarse cell about a neighbourhood.
FINE_GRID = 1000
COARSE_GRID = 200


def distance_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Return the great-circle (haversine) distance in metres."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    sin_half_dlat = F.sin((phi2 - phi1) / 2)
    sin_half_dlng = F.sin((F.radians(lng2) - F.radians(lng1)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(phi1) * F.cos(phi2) * F.pow(
        sin_half_dlng, 2
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))))
    )


def cell_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the index of the grid cell that contains a coordinate."""
    return F.floor(degrees * cells_per_degree)


def cell_centre(index: Column, cells_per_degree: int) -> Column:
    """Return the centre coordinate of a grid cell."""
    return (index + 0.5) / cells_per_degree


def has_no_fix(lat: Column, lng: Column) -> Column:
    """Check whether a position is (0, 0), which trackers send when they have no GPS fix."""
    return (lat == 0) & (lng == 0)


def to_ecef(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (ECEF) coordinates in metres, avoiding special cases at the poles and antimeridian."""
    phi, lam = F.radians(lat), F.radians(lng)
    parallel_radius = EARTH_RADIUS_M * F.cos(phi)
    return (
        parallel_radius * F.cos(lam),
        parallel_radius * F.sin(lam),
        EARTH_RADIUS_M * F.sin(phi),
    )


def is_polygon(ring: Column) -> Column:
    """Check whether a ring has at least three (lat, lng) vertices and no null coordinates."""
    has_no_nulls = F.forall(
        ring, lambda vertex: vertex["lat"].isNotNull() & vertex["lng"].isNotNull()
    )
    return (F.size(ring) >= 3) & has_no_nulls


def ring_edges(ring: Column) -> Column:
    """Return a ring's edges (lat1, lng1, lat2, lng2), including the closing edge from the last vertex to the first."""

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = ring[(index + 1) % F.size(ring)]
        return F.struct(
            vertex["lat"].alias("lat1"),
            vertex["lng"].alias("lng1"),
            next_vertex["lat"].alias("lat2"),
            next_vertex["lng"].alias("lng2"),
        )

    return F.transform(ring, build_edge)


def polygon_contains(edges: Column, lat: Column, lng: Column) -> Column:
    """Test containment with the even-odd rule: a point is inside if an eastward ray crosses an odd number of edges."""

    def intersects_ray(edge: Column) -> Column:
        spans_latitude = (edge["lat1"] > lat) != (edge["lat2"] > lat)
        offset = F.try_divide(
            (edge["lng2"] - edge["lng1"]) * (lat - edge["lat1"]),
            edge["lat2"] - edge["lat1"],
        )
        return spans_latitude & (lng < edge["lng1"] + offset)

    return F.size(F.filter(edges, intersects_ray)) % 2 == 1
