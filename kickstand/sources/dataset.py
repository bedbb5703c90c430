"""Read a folder of exported Parquet tables, each stored at `<name>.parquet`, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.schemas import MOBILITY_STAGING, WEATHER_STAGING

_LINES_DDL = "line_id bigint, file_id bigint, line string"

TABLES = {
    "pings": MOBILITY_STAGING.ddl,
    "late_pings": f"message_id bigint, received_at timestamp_ntz, {MOBILITY_STAGING.ddl}",
    "weather_days": WEATHER_STAGING.ddl,
    "deliveries": "file_id bigint, path string, delivered_at timestamp_ntz, header string",
    "ping_lines": _LINES_DDL,
    "weather_lines": _LINES_DDL,
    "gap_labels": "label_id bigint, sign string, end_time int, cause string",
    "city_zones": (
        "zone_id bigint, city string, country string, kind string, zone_name string, "
        "ring array<struct<lat: double, lng: double>>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table from a dataset."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from a dataset, in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
