"""Deployment hub placement and fleet rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.geo import COARSE_GRID, METRES_PER_DEGREE
from kickstand.operators.clustering import cluster_centres
from kickstand.operators.crowds import join_lookup
from kickstand.operators.transport import plan_moves
from kickstand.reports.places import cell_columns, explode_trip_endpoints
from kickstand.schemas import CITY
from kickstand.session import materialize


def hub_placement(
    rides: DataFrame, num_hubs: int = 8, tolerance_m: float = 5
) -> DataFrame:
    """Place hubs in each city by running k-means on the start points of its plausible rides.

    Distances use an equirectangular projection at the city's mean latitude. Hubs are numbered from south to north.
    """
    starts = materialize(
        rides.filter("plausible").select(*CITY, "start_lat", "start_lng"), "ride-starts"
    )
    east_scale = F.abs(F.cos(F.radians(F.avg("start_lat")))) * METRES_PER_DEGREE
    city_scales = materialize(
        starts.groupBy(*CITY).agg(east_scale.alias("east_scale")), "city-planes"
    )
    points = join_lookup(starts, city_scales, CITY).withColumns(
        {
            "north": F.col("start_lat") * METRES_PER_DEGREE,
            "east": F.col("start_lng") * F.col("east_scale"),
        }
    )
    return (
        cluster_centres(points, CITY, ("north", "east"), num_hubs, tolerance_m)
        .join(city_scales, list(CITY))
        .select("*", F.posexplode("centres").alias("position", "centre"))
        .select(
            *CITY,
            (F.col("position") + 1).alias("hub_no"),
            (F.col("centre")[0] / METRES_PER_DEGREE).alias("lat"),
            (F.col("centre")[1] / F.col("east_scale")).alias("lng"),
            F.col("sizes")[F.col("position")].alias("rides_num"),
        )
    )


def rebalancing_plan(rides: DataFrame) -> DataFrame:
    """Plan short van moves between coarse cells to offset the net flow of each city's plausible rides."""
    balances = (
        explode_trip_endpoints(rides.filter("plausible"), *CITY)
        .groupBy(*CITY, *cell_columns(COARSE_GRID))
        .agg(F.sum(F.when(F.col("is_start"), -1).otherwise(1)).alias("surplus"))
    )
    return plan_moves(balances, CITY, COARSE_GRID)
