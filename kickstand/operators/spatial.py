"""Spatial joins implemented as equi-joins on grid cells, followed by an exact geometric test.

Skewed cells are salted. Points that are identical in every column may be deduplicated.
"""

from __future__ import annotations

from math import degrees

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    to_ecef,
    polygon_contains,
    is_polygon,
    ring_edges,
)
from kickstand.operators.crowds import SALT, broadcast_or_salted_join, salt_hot_keys
from kickstand.operators.sieve import BloomFilter
from kickstand.session import materialize

# Zone grids: the cell width in degrees at level 0, and the factor by which it grows with each level.
_MIN_CELL_SIZE = 2.0**-9
_LEVEL_RATIO = 8.0

# The columns by which the output of `join_recent_nearby` is partitioned.
SEARCH_PARTITION_KEYS = ("_cell", SALT)


def join_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Join points (`lat`, `lng`) to the `zone_id` of every zone whose `ring` contains them.

    Each zone is indexed on the finest grid on which it is at most eight cells wide, so neither very large
    zones nor dense clusters of small ones cause excessive join fan-out. Each cell keeps only the edges that a
    ray cast from inside it can cross, which keeps the point-in-polygon test cheap for rings with many edges.
    """
    cells = materialize(_explode_zone_cells(zones), "zone-cells")
    # For the size estimate, each edge counts as roughly one row.
    size_by_level = dict(
        cells.groupBy("_level").agg(F.sum(F.size("_edges") + 1)).collect()
    ) or {0: 0}
    probes = points.select(
        "*", F.inline(F.array(*(_point_cell(level) for level in size_by_level)))
    )
    candidates = broadcast_or_salted_join(
        probes, cells, ["_level", "_row", "_column"], sum(size_by_level.values())
    )
    return candidates.filter(
        polygon_contains(F.col("_edges"), F.col("lat"), F.col("lng"))
    ).select(*points.columns, "zone_id")


def join_recent_nearby(
    probes: DataFrame, pings: DataFrame, radius_m: float, lookback: int
) -> DataFrame:
    """Join probes (`start_time`, `start_lat`, `start_lng`) to recent nearby pings and add their `distance_m`.

    A ping matches if it is within `radius_m` metres and at most `lookback` seconds before the probe, with all
    bounds inclusive. Each probe maps to one space-time cell, and each ping is replicated to the few cells in
    which it could match, so even the busiest location is spread across time buckets.

    The number of pairs grows quadratically with density. All pairs for one probe and `sign` share the same
    `SEARCH_PARTITION_KEYS`, so an aggregation that also groups by these columns does not shuffle the pairs.
    """
    # Chord length never exceeds great-circle distance; the extra metre absorbs floating-point error.
    buffer_m = radius_m + 1
    # At this cell size each ping is replicated to 2.6 cells on average, regardless of fleet density.
    cell_size_m = 8 * buffer_m
    bucket_seconds = 3 * (lookback + 1)
    start_time = F.col("start_time").cast("bigint")
    time = F.col("time").cast("bigint")
    probe_cell = [
        *(
            F.floor(axis / cell_size_m)
            for axis in _ecef_coordinates("start_lat", "start_lng")
        ),
        F.floor(start_time / bucket_seconds),
    ]
    probes = materialize(probes.withColumn("_cell", F.xxhash64(*probe_cell)), "probes")

    ranges = [
        ((axis - buffer_m) / cell_size_m, (axis + buffer_m) / cell_size_m)
        for axis in _ecef_coordinates("lat", "lng")
    ]
    ranges.append((time / bucket_seconds, (time + lookback) / bucket_seconds))
    ping_cells = pings
    index_columns = [f"_index{index}" for index in range(len(ranges))]
    for name, (low, high) in zip(index_columns, ranges):
        ping_cells = ping_cells.withColumn(
            name, F.explode(F.sequence(F.floor(low), F.floor(high)))
        )
    ping_cells = ping_cells.select(
        *pings.columns, F.xxhash64(*index_columns).alias("_cell")
    )
    ping_cells = BloomFilter(probes, F.col("_cell")).narrow(ping_cells)

    # A latitude prefilter rules out most pairs without trigonometry, but only applies within [-90, 90].
    lat = F.col("lat")
    start_lat = F.col("start_lat")
    buffer_degrees = degrees(buffer_m / EARTH_RADIUS_M)
    may_be_near = (
        (F.abs(lat - start_lat) <= buffer_degrees)
        | (F.abs(lat) > 90)
        | (F.abs(start_lat) > 90)
    )
    ping_cells, probes = salt_hot_keys(ping_cells, probes, ["_cell"], by=["sign"])
    return (
        ping_cells.join(probes.hint("merge"), list(SEARCH_PARTITION_KEYS))
        .filter(time.between(start_time - lookback, start_time) & may_be_near)
        .withColumn(
            "distance_m",
            distance_m(
                F.col("start_lat"), F.col("start_lng"), F.col("lat"), F.col("lng")
            ),
        )
        .filter(F.col("distance_m") <= radius_m)
    )


def _ecef_coordinates(lat_col: str, lng_col: str) -> tuple[Column, Column, Column]:
    return to_ecef(F.col(lat_col), F.col(lng_col))


def _cell_size(level: Column) -> Column:
    return F.pow(F.lit(_LEVEL_RATIO), level) * _MIN_CELL_SIZE


def _point_cell(level: int) -> Column:
    cell_size = _cell_size(F.lit(level))
    return F.struct(
        F.lit(level).alias("_level"),
        F.floor(F.col("lat") / cell_size).alias("_row"),
        F.floor(F.col("lng") / cell_size).alias("_column"),
    )


def _explode_zone_cells(zones: DataFrame) -> DataFrame:
    """Return one row per valid zone and bounding-box cell, with the edges that overlap the cell's grid row."""
    lats = F.col("ring.lat")
    lngs = F.col("ring.lng")
    cell_size = F.col("_size")
    extent = F.greatest(
        *(F.array_max(axis) - F.array_min(axis) for axis in (lats, lngs))
    )
    level = (
        F.ceil(
            F.log(
                _LEVEL_RATIO, F.greatest(extent / _MIN_CELL_SIZE, F.lit(_LEVEL_RATIO))
            )
        )
        - 1
    )

    def get_cell_indices(axis: Column) -> Column:
        return F.sequence(
            F.floor(F.array_min(axis) / cell_size),
            F.floor(F.array_max(axis) / cell_size),
        )

    def overlaps_row(edge: Column) -> Column:
        endpoint_rows = F.floor(edge["lat1"] / cell_size), F.floor(
            edge["lat2"] / cell_size
        )
        return F.col("_row").between(
            F.least(*endpoint_rows), F.greatest(*endpoint_rows)
        )

    return (
        zones.filter(is_polygon(F.col("ring")))
        .withColumn("_level", level.cast("int"))
        .withColumn("_size", _cell_size(F.col("_level")))
        .withColumns(
            {"_edges": ring_edges(F.col("ring")), "_columns": get_cell_indices(lngs)}
        )
        .withColumn("_row", F.explode(get_cell_indices(lats)))
        .withColumn("_edges", F.filter("_edges", overlaps_row))
        .select(
            "zone_id",
            "_level",
            "_row",
            F.explode("_columns").alias("_column"),
            "_edges",
        )
    )
