"""Test models and summaries that have no single correct output, using brute force or accuracy on held-out data."""

from __future__ import annotations

import bisect
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kickstand import specs
from kickstand.catalog import QUERIES
from kickstand.models.anomalies import anomaly_scores, vehicle_symptoms
from kickstand.models.districts import flow_districts
from kickstand.models.energy import ride_energy_model
from kickstand.models.forecast import forecast_rides
from kickstand.models.gap_causes import CAUSES, predict_causes
from kickstand.models.queries import HOLD_OUT_FROM
from kickstand.models.segments import PROFILE
from kickstand.operators.clustering import cluster_centres
from kickstand.operators.trips import find_trips
from kickstand.operators.weather import transform_weather
from kickstand.reports.summaries import active_vehicles, fleet_sketches, ping_map_sample
from kickstand.sources.dataset import TABLES, read_table, read_tables
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    assert_same_rows,
    bag,
    data_dir,
    make_dataframe,
    ping,
    run_sql,
)

HOLD_OUT_EPOCH_SECONDS = int(HOLD_OUT_FROM.timestamp())
CITY_COLUMNS = ["city", "country"]


def result(spark, query_name: str, dataset_dir: str) -> pd.DataFrame:
    return QUERIES[query_name](spark, dataset_dir).toArrow().to_pandas()


def select(sql: str, dataset_dir: str) -> pd.DataFrame:
    return run_sql(specs.expand_references(sql), dataset_dir).to_pandas()


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def test_hubs_are_centroids_of_assigned_rides(spark, any_data):
    hubs = (
        result(spark, "hub_placement", any_data)
        .sort_values([*CITY_COLUMNS, "lat", "lng"])
        .groupby(CITY_COLUMNS)
    )
    rides_by_city = select(
        "SELECT * FROM $measured_rides WHERE plausible", any_data
    ).groupby(CITY_COLUMNS)
    assert hubs.groups.keys() == rides_by_city.groups.keys()
    for city, rides in rides_by_city:
        city_hubs, scale = hubs.get_group(city), 111_195 * np.array(
            [1, np.cos(np.radians(rides.start_lat.mean()))]
        )
        points, centres = (
            rides[["start_lat", "start_lng"]].to_numpy() * scale,
            city_hubs[["lat", "lng"]].to_numpy() * scale,
        )
        distances = squared_distances(points, centres)
        nearest = distances.argmin(axis=1)
        assert city_hubs.hub_no.tolist() == list(
            range(1, min(8, len(np.unique(points, axis=0))) + 1)
        )
        assert city_hubs.rides_num.tolist() == np.bincount(nearest).tolist()
        assert all(
            np.linalg.norm(points[nearest == hub].mean(axis=0) - centres[hub]) <= 10
            for hub in range(len(city_hubs))
        )
        assert (
            distances.min(axis=1).sum()
            <= points.var(axis=0).sum() * len(points) / 2 + 1e-6
        )


def test_clustering_converges_on_full_dataset_regardless_of_row_order(spark):
    rng = np.random.default_rng(5)
    blobs = [rng.normal(centre, 1, size=(20_000, 2)) for centre in (0, 9, 18)]
    points = np.vstack([*blobs, np.full((9000, 2), 9.5)])
    rows = [("many", *point) for point in points] + [("few", 1.0, 1.0)] * 4
    df = make_dataframe(spark, rows, "kind string, x double, y double")
    clusters = {
        row.kind: row
        for row in cluster_centres(
            df.repartition(3), ["kind"], ["x", "y"], 3, 1e-3
        ).collect()
    }
    assert (clusters["few"].centres, clusters["few"].sizes) == ([[1.0, 1.0]], [4])
    centres = np.array(clusters["many"].centres)
    nearest = squared_distances(points, centres).argmin(axis=1)
    assert (
        clusters["many"].sizes
        == np.bincount(nearest).tolist()
        == [20_000, 29_000, 20_000]
    )
    np.testing.assert_allclose(
        [points[nearest == cluster_id].mean(axis=0) for cluster_id in range(3)],
        centres,
        atol=1e-3,
    )


def test_segments_are_compact_and_profiles_match_reference(spark, any_data):
    sql = """
        SELECT sign, coalesce(rides, 0) / days AS rides_per_day, coalesce(trips - rides, 0) / days AS services_per_day,
            times / 30 / days AS hours_per_day, energy_avg
        FROM (
            SELECT sign, count(DISTINCT dd) AS days, count(DISTINCT time) AS times, avg(energylevel) AS energy_avg
            FROM pings GROUP BY sign HAVING times >= 30 AND count(DISTINCT code) <= 1
        )
        LEFT JOIN (
            SELECT sign, count(*) AS trips, count(*) FILTER (type = 'ride') AS rides FROM $calculate_trips GROUP BY sign
        ) USING (sign)
    """
    segments = QUERIES["vehicle_usage_segments"](spark, any_data)
    assert_same_rows(
        segments.drop("segment"), run_sql(specs.expand_references(sql), any_data)
    )

    vehicles = segments.toArrow().to_pandas()
    profiles = vehicles[list(PROFILE)]
    scaled = ((profiles - profiles.mean()) / profiles.std(ddof=0)).fillna(0)
    distances = squared_distances(
        scaled.to_numpy(), scaled.groupby(vehicles.segment).mean().to_numpy()
    )
    assert set(vehicles.segment) == {1, 2, 3, 4}
    assert (distances.argmin(axis=1) + 1 == vehicles.segment).mean() >= 0.99
    assert distances.min(axis=1).sum() <= (scaled.to_numpy() ** 2).sum() / 2


def test_energy_model_matches_least_squares(spark, any_data):
    sql = "FROM $measured_rides WHERE plausible AND start_energy BETWEEN 0 AND 100 AND end_energy BETWEEN 0 AND 100"
    expected = {}
    for model, rides in select(sql, any_data).groupby("model", dropna=False):
        design_matrix = np.column_stack(
            [np.ones(len(rides)), rides.distance_m / 1000, rides.time_diff / 60]
        )
        coefficients, squared_error, *_ = np.linalg.lstsq(
            design_matrix, rides.start_energy - rides.end_energy
        )
        if len(rides) >= 20:
            rmse = np.sqrt(squared_error[0] / len(rides))
            expected[None if pd.isna(model) else model] = pytest.approx(
                (len(rides), *coefficients, rmse), rel=1e-7
            )
    assert {
        row.model: row[1:]
        for row in QUERIES["ride_energy_model"](spark, any_data).collect()
    } == expected


def test_energy_model_is_null_for_collinear_features(spark):
    durations = [float(seconds) for seconds in range(200, 220)]
    rides = [
        ("one speed", 3.3 * seconds, seconds, 90.0, 80.0 - seconds % 7, True)
        for seconds in durations
    ]
    rides += [("one route", 1234.5, seconds, 90.0, 80.0, True) for seconds in durations]
    ddl = "model string, distance_m double, time_diff double, start_energy double, end_energy double, plausible boolean"
    assert bag(ride_energy_model(make_dataframe(spark, rides, ddl)).drop("model")) == {
        (20, None, None, None, None): 2
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_held_out_accuracy_is_at_least_90_percent(spark, scale):
    sql = f"""
        SELECT sign, end_time, arg_max(cause, label_id) AS cause FROM gap_labels WHERE cause IN {CAUSES} GROUP BY ALL
    """
    predictions = result(spark, "gap_cause_classifier", data_dir(scale))
    held_out = predictions.query("held_out").merge(select(sql, data_dir(scale)))
    assert len(held_out) >= 200
    assert (held_out.predicted_cause == held_out.cause).mean() >= 0.9


def test_classifier_ignores_held_out_labels_and_row_order(spark, awkward_data):
    pings, labels = read_tables(spark, awkward_data, "pings", "gap_labels")
    cutoff = MIDNIGHT_EPOCH_SECONDS + 40_000
    predictions = predict_causes(pings, labels, cutoff)
    gaps = run_sql(
        specs.expand_references("SELECT sign, dd, end_time FROM $classify_gaps"),
        awkward_data,
    )
    assert_same_rows(predictions.select("sign", "dd", "end_time"), gaps)
    assert bag(predictions) == bag(
        predict_causes(
            pings.repartition(5), labels.where(F.col("end_time") < cutoff), cutoff
        )
    )
    untrained = predict_causes(pings, labels.where(F.col("end_time") >= cutoff), cutoff)
    assert set(bag(untrained, "predicted_cause")) == {("ride",)}


@pytest.mark.parametrize("cause", ["ride", "dropout"])
def test_classifier_trained_on_single_label_always_predicts_it(spark, cause):
    pings = make_dataframe(spark, [ping(0), ping(600), ping(9000, lat=49.0)])
    labels = make_dataframe(
        spark, [(1, "A", MIDNIGHT_EPOCH_SECONDS + 600, cause)], TABLES["gap_labels"]
    )
    assert bag(
        predict_causes(pings, labels, HOLD_OUT_EPOCH_SECONDS), "predicted_cause"
    ) == {(cause,): 2}


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.1), ("sf0.1", 0.7)])
def test_forecast_error_against_historical_city_mean_baseline(spark, scale, allowed):
    sql = f"SELECT city, country, count(*) / 264 AS mean FROM $measured_rides WHERE end_time < {HOLD_OUT_EPOCH_SECONDS} GROUP BY ALL"
    forecast = result(spark, "ride_demand_forecast", data_dir(scale))
    hourly = forecast.merge(select(sql, data_dir(scale)), how="left").fillna(0)
    assert set(hourly.groupby(CITY_COLUMNS).size()) == {72}
    assert ((hourly.predicted - hourly.rides_num) ** 2).sum() <= allowed * (
        (hourly["mean"] - hourly.rides_num) ** 2
    ).sum()


def test_forecast_reports_actual_rides_without_data_leakage(spark, awkward_data):
    pings, staged_weather = read_tables(spark, awkward_data, "pings", "weather_days")
    cutoff = MIDNIGHT_EPOCH_SECONDS + 36_000
    weather = transform_weather(staged_weather)

    def run_forecast(df) -> pd.DataFrame:
        hourly = (
            forecast_rides(df, find_trips(df), weather, cutoff).toArrow().to_pandas()
        )
        return hourly.set_index([*CITY_COLUMNS, "hour_start"]).sort_index()

    full = run_forecast(pings)
    train_only = run_forecast(pings.where(F.col("time") < cutoff))
    assert np.isfinite(full.predicted).all() and (full.predicted >= 0).all()
    pd.testing.assert_series_equal(full.predicted, train_only.predicted)
    sql = f"SELECT city, country, end_time // 3600 * 3600 AS hour FROM $measured_rides WHERE end_time >= {cutoff}"
    assert (
        full.rides_num[full.rides_num > 0].to_dict()
        == select(sql, awkward_data).value_counts().to_dict()
    )


def make_rides_df(spark, endpoints: list[tuple]):
    return make_dataframe(
        spark,
        endpoints,
        "start_lat double, start_lng double, end_lat double, end_lng double",
    ).selectExpr(
        "*",
        "'Arden' AS city",
        "'Velt' AS country",
        "'ride' AS type",
        "600D AS time_diff",
        "true AS plausible",
    )


def test_large_city_district_boundaries_are_recovered_exactly(spark):
    rng = random.Random(8)
    boundaries = (0, 17, 39, 60)
    endpoints = []
    for west, east in itertools.pairwise(boundaries):
        cells = list(itertools.product(range(50), range(west, east)))
        routes = [
            ((y, x), (y + dy, x + dx))
            for y, x in cells
            for dy, dx in ((0, 1), (1, 0))
            if x + dx < east
        ]
        routes = [route for route in routes if route[1][0] < 50] + [
            (cell, rng.choice(cells)) for cell in cells * 8
        ]
        endpoints += [
            tuple((index + 0.5) / 200 for cell in route for index in cell)
            for route in routes
        ]
    cells = flow_districts(
        make_rides_df(spark, endpoints + [(0.1, 0.01, 0.1, 0.29)] * 5)
    ).collect()
    assert len(cells) == 3000
    assert {
        (bisect.bisect(boundaries, cell.cell_lng), cell.district_no) for cell in cells
    } == {(2, 1), (3, 2), (1, 3)}


def test_districts_match_ride_flow_communities(spark):
    rng = random.Random(6)

    def sample_location(district: int) -> tuple[float, float]:
        return (rng.randrange(4) + 0.5) / 200, (
            4 * district + rng.randrange(4) + 0.5
        ) / 200

    endpoints = [
        (*sample_location(district), *sample_location(district))
        for district in (-1, 0, 1)
        for _ in range(700 + 100 * district)
    ]
    endpoints += [(*sample_location(-1), *sample_location(1)) for _ in range(20)]
    cells = flow_districts(make_rides_df(spark, endpoints)).collect()
    assert {(cell.cell_lng // 4, cell.district_no) for cell in cells} == {
        (1, 1),
        (0, 2),
        (-1, 3),
    }
    assert (
        sum(cell.rides_out for cell in cells),
        sum(cell.rides_staying for cell in cells),
    ) == (2120, 2100)


def test_most_rides_stay_in_their_district(spark):
    cells_by_city = result(spark, "flow_districts", data_dir("sf0.1")).groupby(
        CITY_COLUMNS
    )
    assert (
        cells_by_city.rides_staying.sum() / cells_by_city.rides_out.sum()
    ).min() >= 0.6
    assert cells_by_city.district_no.nunique().min() >= 2


def test_anomaly_scores_rank_faulty_vehicles_above_healthy_ones(spark):
    rng, pings = random.Random(7), []
    for sign in ["battery", "modem", "tracker", *map(str, range(40))]:
        second, energy = 0, 100
        for _ in range(200):
            second += 360 if rng.random() < (0.2 if sign == "modem" else 0.01) else 120
            energy -= rng.random() < (0.3 if sign == "battery" else 0.01)
            is_gps_outlier = rng.random() < (0.1 if sign == "tracker" else 0.002)
            pings.append(
                ping(
                    second, sign=sign, energylevel=energy, lat=48 + 0.1 * is_gps_outlier
                )
            )
    pings.append(ping(sign="seen once", code=None))
    ranked = (
        anomaly_scores(vehicle_symptoms(make_dataframe(spark, pings)))
        .orderBy("anomaly_rank")
        .collect()
    )
    assert len(ranked) == 44
    assert [row.suspected_part for row in ranked] == [
        row.sign.lower() for row in ranked[:3]
    ] + [None] * 41
    for row in ranked:
        assert row.anomaly_rank == 1 + sum(
            other.anomaly_score > row.anomaly_score for other in ranked
        )


def test_sketches_of_small_fleets_are_exact(spark, any_data):
    sql = """
        SELECT city, country, today.utc_date AS active_date, pings_num, vehicles_day,
            count(DISTINCT sign) AS vehicles_7d
        FROM (
            SELECT city, country, utc_date, count(*) AS pings_num, count(DISTINCT sign) AS vehicles_day
            FROM $dated_pings GROUP BY ALL
        ) today
        JOIN $dated_pings past USING (city, country)
        WHERE today.utc_date - past.utc_date BETWEEN 0 AND 6
        GROUP BY ALL
    """
    assert_same_rows(
        QUERIES["approx_active_vehicles"](spark, any_data),
        run_sql(specs.expand_references(sql), any_data),
    )


def test_sketches_of_large_fleets_have_bounded_size_and_error(spark):
    pings = spark.range(400_000).selectExpr(
        "'Arden' AS city",
        "'Velt' AS country",
        "int(id DIV 200000 * 86400) AS time",
        "string(id % 300000) AS sign",
    )
    assert fleet_sketches(pings).agg(F.max(F.length("signs"))).first()[0] < 70_000
    estimates = active_vehicles(fleet_sketches(pings))
    assert estimates.orderBy("active_date").collect()[1][-2:] == pytest.approx(
        (200_000, 300_000), rel=0.05
    )
    estimates_with_duplicates = active_vehicles(
        fleet_sketches(pings.union(pings).repartition(3))
    )
    assert bag(estimates_with_duplicates.drop("pings_num")) == bag(
        estimates.drop("pings_num")
    )


def test_energy_quantile_rank_error_is_within_one_percent(spark, any_data):
    estimates = result(spark, "approx_energy_quantiles", any_data).set_index(
        [*CITY_COLUMNS, "dd"]
    )
    groups = (
        select("SELECT city, country, dd, energylevel FROM pings", any_data)
        .groupby([*CITY_COLUMNS, "dd"])
        .energylevel
    )
    assert estimates.pings_num.to_dict() == groups.size().to_dict()
    for group_key, levels in groups:
        for percentile in (10, 50, 90):
            value = estimates.loc[group_key, f"energy_p{percentile}"]
            assert (levels == value).any()
            assert (levels < value).sum() <= (percentile + 1) / 100 * len(levels) + 1
            assert (levels <= value).sum() >= (percentile - 1) / 100 * len(levels) - 1


def test_map_sample_is_complete_uniform_and_deterministic(spark, any_data):
    pings = read_table(spark, any_data, "pings")
    assert bag(ping_map_sample(pings)) == bag(
        ping_map_sample(pings.union(pings).repartition(7))
    )

    samples = result(spark, "ping_map_sample", any_data).groupby([*CITY_COLUMNS, "dd"])
    readings = select(
        "SELECT DISTINCT city, country, dd, sign, time, lat, lng, energylevel FROM pings",
        any_data,
    )
    for group_key, population in readings.groupby([*CITY_COLUMNS, "dd"]):
        sample = samples.get_group(group_key)
        median_time = population.time.median()
        assert (
            len(sample)
            == len(sample.drop_duplicates().merge(population))
            == min(100, len(population))
        )
        assert set(sample.population) == {len(population)}
        assert (
            abs(
                (sample.time < median_time).mean()
                - (population.time < median_time).mean()
            )
            < 0.2
        )
