"""Geospatial reports on vehicle locations, ride origins and destinations, and fleet flows within a city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import time_slot
from kickstand.functions.geo import COARSE_GRID, FINE_GRID, cell_index
from kickstand.operators.components import label_patches
from kickstand.operators.random_walk import stationary_shares
from kickstand.operators.readings import LOW_ENERGY, READING, VEHICLE_DAY
from kickstand.operators.spatial import (
    SEARCH_PARTITION_KEYS,
    join_recent_nearby,
    join_zones,
)
from kickstand.operators.trips import RIDE, is_type
from kickstand.schemas import CITY
from kickstand.session import materialize

CELL_KEY = ("cell_lat", "cell_lng")
ROUTE_KEY = ("from_lat", "from_lng", "to_lat", "to_lng")
TRIP_KEY = (*VEHICLE_DAY, "end_time")


def cell_columns(grid: int, prefix: str = "") -> list[Column]:
    """Return the `cell_lat` and `cell_lng` grid index columns for `<prefix>lat` and `<prefix>lng`."""
    return [
        cell_index(F.col(prefix + axis), grid).alias(f"cell_{axis}")
        for axis in ("lat", "lng")
    ]


def explode_trip_endpoints(trips: DataFrame, *columns: str) -> DataFrame:
    """Explode each trip into a start row and an end row with the given columns, `is_start`, `lat` and `lng`."""
    endpoints = F.stack(
        F.lit(2),
        F.lit(True),
        "start_lat",
        "start_lng",
        F.lit(False),
        "end_lat",
        "end_lng",
    )
    return trips.select(*columns, endpoints.alias("is_start", "lat", "lng"))


def top_cells(
    trips: DataFrame, end: str, limit: int = 10, grid: int = FINE_GRID
) -> DataFrame:
    """Rank the top cells by trip count per city and trip type. `end` selects the "start" or "end" position."""
    cells = trips.groupBy(*CITY, "type", *cell_columns(grid, f"{end}_")).agg(
        F.count("*").alias("trips_num"), F.count_distinct("sign").alias("vehicles_num")
    )
    rank = F.row_number().over(
        Window.partitionBy(*CITY, "type").orderBy(F.desc("trips_num"), *CELL_KEY)
    )
    ranked = cells.select(
        *CITY, "type", rank.alias("cell_rank"), *CELL_KEY, "trips_num", "vehicles_num"
    )
    return ranked.filter(F.col("cell_rank") <= limit)


def ride_distances(rides: DataFrame) -> DataFrame:
    """Select each ride's precomputed distance, speed and plausibility flag."""
    return rides.select(*TRIP_KEY, *CITY, "distance_m", "speed_kmh", "plausible")


def ride_routes(trips: DataFrame) -> DataFrame:
    """Compute the ride count and average duration per city and origin-destination pair of coarse cells."""
    coord_cols = ("start_lat", "start_lng", "end_lat", "end_lng")
    route_cols = [
        cell_index(F.col(coord), COARSE_GRID).alias(name)
        for coord, name in zip(coord_cols, ROUTE_KEY)
    ]
    by_route = trips.filter(is_type(RIDE)).groupBy(*CITY, *route_cols)
    return by_route.agg(
        F.count("*").alias("rides_num"), F.avg("time_diff").alias("duration_avg")
    )


def ride_flows(trips: DataFrame) -> DataFrame:
    """Build the origin-destination table, with each route's share of the rides from its origin cell."""
    origin_total = F.sum("rides_num").over(
        Window.partitionBy(*CITY, "from_lat", "from_lng")
    )
    return ride_routes(trips).withColumn(
        "origin_share", F.col("rides_num") / origin_total
    )


def cell_net_flow(trips: DataFrame) -> DataFrame:
    """Compute each coarse cell's vehicle inflow, outflow and net flow from rides and service trips."""
    is_ride = is_type(RIDE)
    is_start = F.col("is_start")
    return (
        explode_trip_endpoints(trips, *CITY, "type")
        .groupBy(*CITY, *cell_columns(COARSE_GRID))
        .agg(
            F.count_if(is_ride & is_start).alias("rides_out"),
            F.count_if(is_ride & ~is_start).alias("rides_in"),
            F.count_if(~is_ride & is_start).alias("service_out"),
            F.count_if(~is_ride & ~is_start).alias("service_in"),
            (F.count_if(~is_start) - F.count_if(is_start)).alias("net_flow"),
        )
    )


def cell_availability(
    pings: DataFrame, slot_seconds: int = 600, min_energy: int = LOW_ENERGY
) -> DataFrame:
    """Compute the share of a city's time slots in which each coarse cell had a vehicle with at least `min_energy`."""
    slot = time_slot(F.col("time"), slot_seconds)
    cells = pings.groupBy(*CITY, *cell_columns(COARSE_GRID)).agg(
        F.count_distinct("sign").alias("vehicles_num"),
        F.count_distinct(F.when(F.col("energylevel") >= min_energy, slot)).alias(
            "served_slots"
        ),
    )
    city_slot_counts = pings.groupBy(*CITY).agg(
        F.count_distinct(slot).alias("city_slots")
    )
    availability = F.col("served_slots") / F.col("city_slots")
    return (
        cells.join(city_slot_counts, list(CITY))
        .withColumn("availability", availability)
        .drop("city_slots")
    )


def vehicles_near_ride_start(
    pings: DataFrame, trips: DataFrame, radius_m: float = 200, lookback: int = 120
) -> DataFrame:
    """Count the other vehicles nearby just before each ride starts, with their minimum distance and maximum energy.

    Rides with the same start position and time share one proximity search, so its cost does not grow with the
    number of such rides. Non-departing vehicles are aggregated to one row per search before the shuffle.
    """
    origin = ["start_time", "start_lat", "start_lng"]
    rides = materialize(
        trips.filter(is_type(RIDE)).select(*TRIP_KEY, *origin), "ride-starts"
    )
    matches = join_recent_nearby(
        rides.select(origin).distinct(),
        pings.select("sign", *READING),
        radius_m,
        lookback,
    )
    # A search always matches its departing vehicles, because the pings that start their rides are at the origin.
    is_at_origin = F.expr("time = start_time AND lat = start_lat AND lng = start_lng")
    vehicles = matches.groupBy(*SEARCH_PARTITION_KEYS, *origin, "sign").agg(
        F.min("distance_m").alias("distance"),
        F.max("energylevel").alias("energy"),
        F.max(is_at_origin).alias("rides"),
    )
    groups = vehicles.groupBy(
        *SEARCH_PARTITION_KEYS,
        *origin,
        F.when(F.col("rides"), F.col("sign")).alias("rider"),
    ).agg(
        F.count("*").alias("vehicles"),
        F.min("distance").alias("distance"),
        F.max("energy").alias("energy"),
    )

    origin_window = Window.partitionBy(origin)
    neighbor_windows = [
        origin_window.orderBy(order("rider")).rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc, F.desc)
    ]
    metrics = {
        "nearby_num": F.sum("vehicles").over(origin_window) - 1,
        "nearest_m": F.least(
            *(F.min("distance").over(window) for window in neighbor_windows)
        ),
        "best_energy": F.greatest(
            *(F.max("energy").over(window) for window in neighbor_windows)
        ),
    }
    nearby_stats = groups.withColumns(metrics).withColumnRenamed("rider", "sign")
    return rides.join(nearby_stats, [*origin, "sign"]).select(*TRIP_KEY, *metrics)


def zone_ride_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the rides that start in each zone, end in it, or both. Zones are matched on geometry alone."""
    endpoints = materialize(
        explode_trip_endpoints(trips.filter(is_type(RIDE)), *TRIP_KEY), "ride-ends"
    )
    zone_rides = (
        join_zones(endpoints, zones)
        .groupBy("zone_id", *TRIP_KEY)
        .agg(
            F.bool_or("is_start").alias("starts"),
            F.bool_or(~F.col("is_start")).alias("ends"),
        )
    )
    counts = zone_rides.groupBy("zone_id").agg(
        F.count_if("starts").alias("starts_num"),
        F.count_if("ends").alias("ends_num"),
        F.count_if(F.col("starts") & F.col("ends")).alias("internal_num"),
    )
    return zones.select("zone_id", "kind").join(counts, "zone_id", "left").fillna(0)


def no_parking_report(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """List the vehicles parked in no-parking zones, by zone and day."""
    matches = join_zones(
        pings.select(*VEHICLE_DAY, "time", "lat", "lng"),
        zones.filter(F.col("kind") == "no_parking"),
    )
    return matches.groupBy("zone_id", *VEHICLE_DAY).agg(
        F.count_distinct("time").alias("pings_num"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def ride_hotspots(trips: DataFrame, busy_points: int = 5) -> DataFrame:
    """Cluster adjacent fine cells with at least `busy_points` ride endpoints into hotspots, keyed by minimum cell."""
    cells = (
        explode_trip_endpoints(trips.filter(is_type(RIDE)), *CITY)
        .groupBy(*CITY, *cell_columns(FINE_GRID))
        .agg(
            F.count_if("is_start").alias("starts"),
            F.count_if(~F.col("is_start")).alias("ends"),
        )
    )
    dense_cells = cells.filter(F.col("starts") + F.col("ends") >= busy_points)
    return (
        label_patches(dense_cells, CITY)
        .groupBy(*CITY, *(F.col("patch")[name].alias(name) for name in CELL_KEY))
        .agg(
            F.count("*").alias("cells_num"),
            F.sum("starts").alias("starts_num"),
            F.sum("ends").alias("ends_num"),
        )
    )


def cell_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each coarse cell's steady-state share of its city's fleet (PageRank) if only rides moved vehicles."""
    return stationary_shares(
        ride_routes(trips).withColumnRenamed("rides_num", "weight"), CITY, damping
    )
