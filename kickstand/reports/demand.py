"""Reports on ride demand by time period and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.clock import PINGS_PER_HOUR, hour_of_day, is_weekend, utc_date
from kickstand.functions.numeric import correlation
from kickstand.operators.frames import explode_values
from kickstand.operators.trips import CHARGE, MAINTENANCE, RIDE, TRIP_TYPES, is_type
from kickstand.operators.weather import (
    WEATHER_METRICS,
    join_weather,
    average_weather_per_day,
    select_warmest_per_day,
)
from kickstand.schemas import CITY, Schema, fields
from kickstand.session import materialize

DASHBOARD = Schema(
    "city_day_dashboard",
    fields(
        city="string",
        country="string",
        dd="string",
        vehicles_num="bigint",
        energy_level_avg="double",
        rides_num="bigint",
        charges_num="bigint",
        maintenances_num="bigint",
        ridden_vehicles_num="bigint",
        utilization="double",
        ride_duration_avg="double",
        temperature_avg="double",
        weather_type="string",
    ),
    day="dd",
)

# Grouping columns for each rollup level, ordered from finest to coarsest.
PLACE_LEVELS = {"city": ("country", "city"), "country": ("country",), "all": ()}
PERIOD_LEVELS = {
    "day": ("yyyy", "mm", "dd"),
    "month": ("yyyy", "mm"),
    "year": ("yyyy",),
    "all": (),
}


def trips_with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Join trips to weather by day, returning one row per trip and matching weather row."""
    trip_columns = ("sign", "dd", *CITY, "type", "end_time", "time_diff")
    return join_weather(trips, weather).select(
        *trip_columns, *WEATHER_METRICS, "weather_type"
    )


def trips_per_day(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the fleet-wide trip count and average duration per trip type for every day with pings."""
    totals = trips.groupBy("dd", "type").agg(
        F.count("*").alias("trips_num"),
        F.count_distinct("sign").alias("vehicles_num"),
        F.avg("time_diff").alias("duration_avg"),
    )
    calendar = explode_values(pings.select("dd").distinct(), "type", TRIP_TYPES)
    return calendar.join(totals, ["dd", "type"], "left").fillna(
        0, ["trips_num", "vehicles_num"]
    )


def weather_trip_correlation(
    pings: DataFrame, trips: DataFrame, weather: DataFrame
) -> DataFrame:
    """Correlate daily trip counts with temperature, rain and humidity, per city and trip type.

    Only days with both pings for the city and weather data are included; a day without trips counts as 0.
    """
    trip_counts = trips.groupBy(*CITY, "dd", "type").agg(
        F.count("*").alias("trips_num")
    )
    daily_stats = (
        explode_values(pings.select(*CITY, "dd").distinct(), "type", TRIP_TYPES)
        .join(trip_counts, [*CITY, "dd", "type"], "left")
        .join(average_weather_per_day(weather), "dd", "left")
    )
    trips_num = F.when(
        F.col("temperature_avg").isNotNull(), F.coalesce("trips_num", F.lit(0))
    )
    metrics = {
        "temperature_corr": "temperature_avg",
        "rain_corr": "rain",
        "humidity_corr": "humidity",
    }
    return daily_stats.groupBy(*CITY, "type").agg(
        F.count(trips_num).alias("days_num"),
        *(
            F.round(correlation(trips_num, F.col(metric)), 6).alias(name)
            for name, metric in metrics.items()
        ),
    )


def rides_by_weather_type(
    pings: DataFrame, trips: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute rides per vehicle-day and average ride duration for each city and weather type."""
    fleet = pings.groupBy(*CITY, "dd").agg(F.count_distinct("sign").alias("vehicles"))
    rides = trips.filter(is_type(RIDE)).groupBy(*CITY, "dd")
    daily_stats = (
        fleet.join(
            rides.agg(F.count("*").alias("rides"), F.sum("time_diff").alias("seconds")),
            [*CITY, "dd"],
            "left",
        )
        .join(select_warmest_per_day(weather), "dd", "left")
        .fillna({"rides": 0, "weather_type": "Unknown"})
    )
    return daily_stats.groupBy(*CITY, "weather_type").agg(
        F.count("*").alias("days_num"),
        F.sum("vehicles").alias("vehicle_days"),
        F.sum("rides").alias("rides_num"),
        (F.sum("rides") / F.sum("vehicles")).alias("rides_per_vehicle_day"),
        F.try_divide(F.sum("seconds"), F.sum("rides")).alias("duration_avg"),
    )


def city_day_dashboard(
    pings: DataFrame, trips: DataFrame, weather: DataFrame
) -> DataFrame:
    """Combine fleet, trip and weather metrics into one row per city and day."""
    fleet_stats = pings.groupBy(*CITY, "dd").agg(
        F.count_distinct("sign").alias("vehicles_num"),
        F.avg("energylevel").alias("energy_level_avg"),
    )
    count_exprs = {
        "rides_num": F.count_if(is_type(RIDE)),
        "charges_num": F.count_if(is_type(CHARGE)),
        "maintenances_num": F.count_if(is_type(MAINTENANCE)),
        "ridden_vehicles_num": F.count_distinct(F.when(is_type(RIDE), F.col("sign"))),
    }
    trip_stats = trips.groupBy(*CITY, "dd").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.avg(F.when(is_type(RIDE), F.col("time_diff"))).alias("ride_duration_avg"),
    )
    return (
        fleet_stats.join(trip_stats, [*CITY, "dd"], "left")
        .fillna(0, list(count_exprs))
        .withColumn("utilization", F.col("ridden_vehicles_num") / F.col("vehicles_num"))
        .join(select_warmest_per_day(weather), "dd", "left")
        .select(*DASHBOARD.columns)
    )


def period_rollup(trips: DataFrame) -> DataFrame:
    """Roll up trips by type at every location and period level, with exact distinct vehicle counts."""
    keys = ("type", *PLACE_LEVELS["city"], *PERIOD_LEVELS["day"])
    # Pre-aggregate per vehicle-day before the twelve grouping sets multiply the row count.
    vehicle_days = trips.groupBy(*keys, "sign").agg(
        F.count("*").alias("trips"), F.sum("time_diff").alias("seconds")
    )
    levels = [
        ["type", *place, *period]
        for place in PLACE_LEVELS.values()
        for period in PERIOD_LEVELS.values()
    ]
    totals = vehicle_days.groupingSets(levels, *keys).agg(
        _level_name(PLACE_LEVELS).alias("place_level"),
        _level_name(PERIOD_LEVELS).alias("period_level"),
        F.sum("trips").alias("trips_num"),
        F.count_distinct("sign").alias("vehicles_num"),
        (F.sum("seconds") / F.sum("trips")).alias("duration_avg"),
    )
    return totals.select(
        "place_level",
        "period_level",
        *keys,
        "trips_num",
        "vehicles_num",
        "duration_avg",
    )


def hourly_demand_profile(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare each city's rides with available vehicle-hours, by hour of day and weekday or weekend."""

    def count_by_hour(df: DataFrame, time_col: str, count_col: str) -> DataFrame:
        hour_keys = is_weekend(F.col(time_col)).alias("weekend"), hour_of_day(
            F.col(time_col)
        ).alias("hour_of_day")
        return df.groupBy(*CITY, *hour_keys).agg(F.count("*").alias(count_col))

    supply = count_by_hour(
        pings.select(*CITY, "sign", "time").distinct(), "time", "sightings"
    )
    demand = count_by_hour(trips.filter(is_type(RIDE)), "start_time", "rides_num")
    return (
        demand.join(supply, [*CITY, "weekend", "hour_of_day"], "full")
        .fillna(0)
        .withColumn("vehicle_hours", F.col("sightings") / PINGS_PER_HOUR)
        .withColumn(
            "rides_per_vehicle_hour", F.try_divide("rides_num", "vehicle_hours")
        )
        .drop("sightings")
    )


def rolling_ride_trend(trips: DataFrame) -> DataFrame:
    """Compute each city's daily ride count, seven-day moving average and week-over-week change.

    Rides are dated by end time. All cities share one date range, and dates without rides count as 0.
    """
    by_day = trips.filter(is_type(RIDE)).groupBy(
        *CITY, utc_date(F.col("end_time")).alias("ride_date")
    )
    daily_rides = materialize(
        by_day.agg(F.count("*").alias("rides_num")), "daily-rides"
    )
    min_date, max_date = daily_rides.agg(F.min("ride_date"), F.max("ride_date")).first()
    dates = F.sequence(F.lit(min_date).cast("date"), F.lit(max_date).cast("date"))
    calendar = (
        daily_rides.select(*CITY).distinct().withColumn("ride_date", F.explode(dates))
    )
    date_window = Window.partitionBy(*CITY).orderBy("ride_date")
    return (
        calendar.join(daily_rides, [*CITY, "ride_date"], "left")
        .fillna(0)
        .withColumn(
            "rides_avg_7d", F.avg("rides_num").over(date_window.rowsBetween(-6, 0))
        )
        .withColumn(
            "week_change", F.col("rides_num") - F.lag("rides_num", 7).over(date_window)
        )
    )


def trip_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of trip duration per city and trip type."""
    # Durations are whole seconds, so a city's histogram stays small regardless of trip count.
    histogram = trips.groupBy(*CITY, "type", "time_diff").count()
    percents = (50, 90, 99)
    percentiles = F.percentile(
        "time_diff", [percent / 100 for percent in percents], F.col("count")
    )
    return histogram.groupBy(*CITY, "type").agg(
        F.sum("count").alias("trips_num"),
        *(
            percentiles[index].alias(f"duration_p{percent}")
            for index, percent in enumerate(percents)
        ),
    )


def peak_concurrent_rides(trips: DataFrame) -> DataFrame:
    """Find the peak number of concurrent rides per city and day, and the time it was first reached."""
    events = trips.filter(is_type(RIDE)).select(
        *CITY,
        "dd",
        F.stack(F.lit(2), "start_time", F.lit(1), "end_time", F.lit(-1)).alias(
            "second", "change"
        ),
    )
    # Pre-aggregate so that each window partition has at most one row per second of the day.
    changes_per_second = events.groupBy(*CITY, "dd", "second").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starts")
    )
    concurrent_rides = F.sum("change").over(
        Window.partitionBy(*CITY, "dd").orderBy("second")
    )
    return (
        changes_per_second.withColumn("under_way", concurrent_rides)
        .groupBy(*CITY, "dd")
        .agg(
            F.sum("starts").alias("rides_num"),
            F.max("under_way").alias("peak_rides"),
            F.min_by("second", F.struct(-F.col("under_way"), "second")).alias(
                "peak_time"
            ),
        )
    )


def _level_name(levels: dict[str, tuple[str, ...]]) -> Column:
    """Return an aggregate expression naming the finest level whose last column is in the current grouping set."""
    return F.coalesce(
        *(
            F.when(F.grouping(columns[-1]) == 0, name) if columns else F.lit(name)
            for name, columns in levels.items()
        )
    )
