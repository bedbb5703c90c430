"""Schemas and column constraints for the six tables maintained by the daily run."""

from __future__ import annotations

from dataclasses import dataclass

# City names are not unique across countries, so a city is always identified by this composite key.
CITY = ("city", "country")


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and constraints. Lengths are measured in Unicode characters."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Schema:
    """A table's name, columns and storage layout.

    `day` is a SQL expression for a row's daily partition; a table without one is always overwritten in full.
    `is_bulk` marks a table with roughly one row per ping, which is written without a shuffle by the tasks
    that read its rows. Other tables are repartitioned first to produce a small number of files per day.
    """

    name: str
    fields: tuple[Field, ...]
    day: str | None = None
    is_bulk: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def struct_of(self, *columns: str) -> str:
        """Return the SQL type of a struct that holds the given columns."""
        types = {field.name: field.type for field in self.fields}
        return "struct<{}>".format(
            ", ".join(f"`{name}`: {types[name]}" for name in columns)
        )


def fields(**types: str) -> tuple[Field, ...]:
    """Declare columns without constraints."""
    return tuple(Field(name, sql_type) for name, sql_type in types.items())


MOBILITY_STAGING = Schema(
    "mobility_staging",
    (
        Field("city", "string", 50, required=True),
        Field("country", "string", 50, required=True),
        Field("lat", "double", required=True),
        Field("lng", "double", required=True),
        Field("model", "string", 10),
        Field("sign", "string", 10, required=True),
        Field("code", "string", 10),
        Field("energylevel", "int", required=True),
        Field("energytype", "string", 10),
        Field("lastactivity", "string", 50),
        Field("manufacturer", "string", 10),
        Field("provider", "string", 10),
        Field("time", "int", required=True),
        Field("yyyy", "string", 4, required=True),
        Field("mm", "string", 7, required=True),
        Field("dd", "string", 10, required=True),
        Field("category", "string", 20),
    ),
    day="dd",
    is_bulk=True,
)

WEATHER_STAGING = Schema(
    "weather_staging",
    (
        Field("date", "string", 10, required=True),
        Field("city", "string", 50, required=True),
        Field("country", "string", 50, required=True),
        Field("temperature_min", "int", required=True),
        Field("temperature_max", "int", required=True),
        Field("rain", "double", required=True),
        Field("humidity", "int", required=True),
    ),
)

MOBILITY_TRIPS = Schema(
    "mobility_trips",
    (
        Field("category", "string", 15, required=True),
        Field("city", "string", 25, required=True),
        Field("code", "string", 15),
        Field("country", "string", 25, required=True),
        Field("dd", "string", 10, required=True),
        Field("end_energy", "double", required=True),
        Field("end_lat", "double", required=True),
        Field("end_lng", "double", required=True),
        Field("end_time", "int", required=True),
        Field("energylevel_diff", "double", required=True),
        Field("energytype", "string", 10, required=True),
        Field("lastactivity", "string"),
        Field("manufacturer", "string", 10),
        Field("mm", "string", 7, required=True),
        Field("model", "string", 10),
        Field("provider", "string", 10),
        Field("sign", "string", 15, required=True),
        Field("start_energy", "double", required=True),
        Field("start_lat", "double", required=True),
        Field("start_lng", "double", required=True),
        Field("start_time", "int", required=True),
        Field("time_diff", "double", required=True),
        Field("time_parsed", "string"),
        Field("type", "string", 25, required=True),
        Field("yyyy", "string", 4, required=True),
    ),
    day="dd",
)

WEATHER = Schema(
    "weather",
    (
        Field("dd", "string", 10, required=True),
        Field("city", "string", 50, required=True),
        Field("country", "string", 50, required=True),
        Field("temperature_min", "int"),
        Field("temperature_max", "int"),
        Field("temperature_avg", "double"),
        Field("rain", "double"),
        Field("humidity", "int"),
        Field("weather_type", "string", 25),
    ),
)

BASE_AGGREGATE = Schema(
    "base_aggregate",
    (
        Field("city", "string", 25, required=True),
        Field("country", "string", 25, required=True),
        Field("vehicles_num", "bigint", required=True),
        Field("lat", "double"),
        Field("lng", "double"),
        Field("energy_level_avg", "double"),
        Field("energy_level_min", "double"),
        Field("energy_level_max", "double"),
        Field("dd", "string", 10, required=True),
        Field("mm", "string", 7, required=True),
        Field("yyyy", "string", 4, required=True),
    ),
    day="dd",
)

TRIPS_AGGREGATE = Schema(
    "trips_aggregate",
    (
        Field("city", "string", 25, required=True),
        Field("country", "string", 25, required=True),
        Field("type", "string", 25, required=True),
        Field("trips_num", "bigint", required=True),
        Field("utilized_vehicles_num", "bigint", required=True),
        Field("trips_duration_avg", "double"),
        Field("trips_duration_min", "double"),
        Field("trips_duration_max", "double"),
        Field("start_energy_avg", "double"),
        Field("end_energy_avg", "double"),
        Field("temperature_avg", "double"),
        Field("weather_type", "string", 25),
        Field("dd", "string", 10, required=True),
        Field("mm", "string", 7, required=True),
        Field("yyyy", "string", 4, required=True),
    ),
    day="dd",
)

# Listed in the order in which the quality gate checks them.
CORE_TABLES = (
    MOBILITY_STAGING,
    MOBILITY_TRIPS,
    TRIPS_AGGREGATE,
    BASE_AGGREGATE,
    WEATHER_STAGING,
    WEATHER,
)
