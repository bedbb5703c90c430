"""Report entry points for a dataset. Trips are derived on the fly, with only the required columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kickstand.operators import corrections, readings
from kickstand.operators import trips as trip_operators
from kickstand.operators.aggregates import CITY_DAY, aggregate_base, aggregate_trips
from kickstand.operators.trips import calculate_trips, find_gaps, find_rides, find_trips
from kickstand.operators.weather import find_duplicate_dates, transform_weather
from kickstand.reports import (
    deliveries,
    demand,
    feed,
    integrity,
    places,
    rule_checks,
    summaries,
    vehicles,
    waiting,
)
from kickstand.schemas import (
    BASE_AGGREGATE,
    CITY,
    MOBILITY_STAGING,
    MOBILITY_TRIPS,
    TRIPS_AGGREGATE,
    WEATHER,
    WEATHER_STAGING,
    Schema,
)
from kickstand.session import materialize
from kickstand.sources.dataset import read_table, read_tables
from kickstand.sources.warehouse import Warehouse, collect_distinct_days, filter_by_days


def ping_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping with its formatted timestamp and its deltas from the vehicle's previous ping."""
    return readings.ping_deltas(_pings(spark, data_dir))


def classify_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every gap between pings, including gaps that are not trips."""
    return trip_operators.classify_gaps(_pings(spark, data_dir))


def normalize_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each battery reading to a percentage of the daily maximum."""
    scaled = readings.normalize_energy(_pings(spark, data_dir))
    return scaled.select(
        "sign", "dd", "time", "energylevel", "day_max", "energy_scaled"
    )


def ride_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's straight-line distance and speed, and whether it is plausible for a scooter."""
    return places.ride_distances(find_rides(_pings(spark, data_dir)))


def late_ping_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that are added, removed or changed by merging late-arriving pings."""
    return corrections.trip_changes(
        *read_tables(spark, data_dir, "pings", "late_pings")
    )


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip with that day's weather."""
    return demand.trips_with_weather(_trips(spark, data_dir), _weather(spark, data_dir))


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide trip count and mean duration per day and type."""
    return demand.trips_per_day(
        _pings(spark, data_dir), _trips(spark, data_dir, details=())
    )


def weather_trip_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's daily trip counts with temperature, rain and humidity."""
    return demand.weather_trip_correlation(
        _pings(spark, data_dir), _trips(spark, data_dir), _weather(spark, data_dir)
    )


def rides_by_weather_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride volume and duration by weather type."""
    return demand.rides_by_weather_type(
        _pings(spark, data_dir), _trips(spark, data_dir), _weather(spark, data_dir)
    )


def city_day_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard table of fleet, trip and weather metrics per city and day."""
    table = Warehouse.in_scratch(spark).table(demand.DASHBOARD)
    pings = _pings(spark, data_dir)
    trips = _trips(spark, data_dir)
    weather = _weather(spark, data_dir)
    table.replace(demand.city_day_dashboard(pings, trips, weather))
    return table.read()


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip totals by day, month and year for cities, countries and the whole fleet."""
    return demand.period_rollup(_trips(spark, data_dir, CITY_DAY))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ride demand with vehicle supply per city and hour of day."""
    return demand.hourly_demand_profile(
        _pings(spark, data_dir), _trips(spark, data_dir)
    )


def rolling_ride_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily ride count with a seven-day rolling average and the week-over-week change."""
    return demand.rolling_ride_trend(_trips(spark, data_dir))


def trip_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip duration percentiles per city and type."""
    return demand.trip_duration_percentiles(_trips(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides per city and day."""
    return demand.peak_concurrent_rides(_trips(spark, data_dir))


def top_start_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent start cells per city and trip type."""
    return places.top_cells(_trips(spark, data_dir), "start")


def top_end_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent end cells per city and trip type."""
    return places.top_cells(_trips(spark, data_dir), "end")


def ride_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's origin-destination table of rides."""
    return places.ride_flows(_trips(spark, data_dir))


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's net vehicle flow from rides, and how much of it service trips offset."""
    return places.cell_net_flow(_trips(spark, data_dir))


def cell_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a usable vehicle is available in each grid cell of a city."""
    return places.cell_availability(_pings(spark, data_dir))


def vehicles_near_ride_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the other vehicles available nearby at the start of each ride."""
    return places.vehicles_near_ride_start(
        _pings(spark, data_dir), _trips(spark, data_dir, details=())
    )


def zone_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides that start and end in each city-defined zone."""
    return places.zone_ride_counts(
        _trips(spark, data_dir, details=()), read_table(spark, data_dir, "city_zones")
    )


def no_parking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vehicles parked in no-parking zones, by zone and day."""
    return places.no_parking_report(
        *read_tables(spark, data_dir, "pings", "city_zones")
    )


def ride_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent cells with many ride starts and ends."""
    return places.ride_hotspots(_trips(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the long-run distribution of each city's vehicles across cells if only riders moved them."""
    return places.cell_flow_rank(_trips(spark, data_dir))


def trips_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive trips without partitioning by day, including trips that span midnight."""
    return vehicles.trips_across_days(_pings(spark, data_dir))


def cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive trips per sign and code after dropping invalid readings and moving late pings to the correct day."""
    return vehicles.cleaned_trips(_pings(spark, data_dir))


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each vehicle's day into riding, charging, maintenance and idle time."""
    return vehicles.vehicle_utilization(_pings(spark, data_dir))


def parking_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's parking intervals, with the type of trip that ended each one."""
    return vehicles.parking_spells(_pings(spark, data_dir))


def wait_for_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time until a parked vehicle is next rented, per city and battery band."""
    return waiting.wait_for_ride(_pings(spark, data_dir))


def collection_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing, low-battery and idle vehicles for staff to collect, with their last known location."""
    return vehicles.collection_list(_pings(spark, data_dir))


def low_battery_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's low-battery episodes and their recovery times."""
    return vehicles.low_battery_episodes(_pings(spark, data_dir))


def charge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides and energy use per charge cycle."""
    return vehicles.charge_cycles(_trips(spark, data_dir, details=()))


def energy_use_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle model's battery consumption in percentage points per kilometre."""
    return vehicles.energy_use_by_model(
        find_rides(_pings(spark, data_dir), details=("manufacturer", "model"))
    )


def fleet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, retained, returning and last-seen vehicles in each city's fleet."""
    return vehicles.fleet_turnover(_pings(spark, data_dir))


def vehicle_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 vehicle history, which tracks changes in city, model and provider."""
    table = Warehouse.in_scratch(spark).table(vehicles.VEHICLE_HISTORY)
    table.replace(vehicles.vehicle_attribute_history(_pings(spark, data_dir)))
    return table.read()


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input lines that cannot be loaded, with the rejection reason."""
    return deliveries.rejected_lines(
        *read_tables(spark, data_dir, "deliveries", "ping_lines", "weather_lines")
    )


def file_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's ping file arrived in time for the 7 am run."""
    return deliveries.file_freshness(
        *read_tables(spark, data_dir, "deliveries", "ping_lines")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that violate the column constraints of the four daily tables."""
    tables = _core_tables(spark, data_dir, calculate_trips(_pings(spark, data_dir)))
    return integrity.constraint_violations(
        {schema: df for schema, df in tables.items() if schema.day}
    )


def weather_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate weather dates and the trip overcount that each one causes."""
    pings, weather = read_tables(spark, data_dir, "pings", "weather_days")
    affected_pings = filter_by_days(
        pings, collect_distinct_days(find_duplicate_dates(weather))
    )
    return integrity.weather_key_duplicates(
        weather, find_trips(affected_pings, details=())
    )


def quality_gate_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each of the six core tables has rows for each day."""
    return integrity.quality_gate_per_day(
        _core_tables(spark, data_dir, _trips(spark, data_dir, CITY_DAY))
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged pings with the trip and aggregate layers for each day."""
    tables = _core_tables(spark, data_dir, _trips(spark, data_dir, CITY_DAY))
    return integrity.layer_reconciliation(
        tables[MOBILITY_STAGING], tables[MOBILITY_TRIPS], tables[TRIPS_AGGREGATE]
    )


def day_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the pings whose day, month or year label does not match their timestamp."""
    return feed.day_label_audit(_pings(spark, data_dir))


def duplicate_ping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's duplicate and conflicting pings, and the signs shared by multiple vehicles."""
    return feed.duplicate_ping_audit(_pings(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vehicles whose position jumps between regular pings."""
    return feed.position_jumps(_pings(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city-wide feed outages and the spurious trips they may have produced."""
    return feed.feed_outages(_pings(spark, data_dir), _trips(spark, data_dir))


def feed_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily ping count with its baseline to detect truncated or duplicated files."""
    return feed.feed_volume_drift(_pings(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how trip counts by type vary with the trip rule's thresholds."""
    return rule_checks.threshold_sensitivity(_pings(spark, data_dir))


def gap_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of rule-assigned types against staff-confirmed causes."""
    pings, labels = read_tables(spark, data_dir, "pings", "gap_labels")
    return rule_checks.gap_rule_confusion(find_gaps(pings), labels)


def last_activity_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the provider's last-activity timestamp confirms a derived trip."""
    return rule_checks.last_activity_agreement(
        _trips(spark, data_dir, ("provider", "lastactivity"))
    )


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily and weekly active vehicles per city."""
    table = Warehouse.in_scratch(spark).table(summaries.FLEET_SKETCHES)
    table.replace(summaries.fleet_sketches(_pings(spark, data_dir)))
    return summaries.active_vehicles(table.read())


def approx_energy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate battery level quantiles per city and day."""
    return summaries.energy_quantiles(_pings(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least one percent of their city's rides."""
    return summaries.frequent_routes(_trips(spark, data_dir))


def ping_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 pings per city and day, small enough to plot."""
    return summaries.ping_map_sample(_pings(spark, data_dir))


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pings")


def _trips(
    spark: SparkSession, data_dir: str, details: Sequence[str] = CITY
) -> DataFrame:
    return find_trips(_pings(spark, data_dir), details=details)


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform_weather(read_table(spark, data_dir, "weather_days"))


def _core_tables(
    spark: SparkSession, data_dir: str, trips: DataFrame
) -> dict[Schema, DataFrame]:
    """Build DataFrames for the six core tables. Trips are materialized first because two tables use them."""
    pings, staged_weather = read_tables(spark, data_dir, "pings", "weather_days")
    trips = materialize(trips, "trips")
    weather = transform_weather(staged_weather)
    return {
        MOBILITY_STAGING: pings,
        MOBILITY_TRIPS: trips,
        TRIPS_AGGREGATE: aggregate_trips(trips, weather),
        BASE_AGGREGATE: aggregate_base(pings),
        WEATHER_STAGING: staged_weather,
        WEATHER: weather,
    }
