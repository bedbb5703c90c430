"""The landing folder, where suppliers deliver one ping file per day and a single weather file."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.sources.delimited import read_lines
from kickstand.sources.folder import Folder

# The suppliers' file names, such as `2021/03/mobility-data-2021-03-01.csv`.
PING_PATH = "{year}/{month}/mobility-data-{date}.csv"
WEATHER_PATH = "weather.csv"


def ping_path(day: str, template: str = PING_PATH) -> str:
    """Return the path of a day's ping file, relative to the landing folder. `day` is yyyy-MM-dd."""
    year, month, _ = day.split("-")
    return template.format(year=year, month=month, date=day)


class Landing:
    """Read-only access to the delivered files in a landing folder.

    `ping_template` is the path template for daily files. It must contain `{date}` and may use `{year}` and `{month}`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ping_template: str = PING_PATH,
        weather_path: str = WEATHER_PATH,
    ):
        if "{date}" not in ping_template:
            raise ValueError(
                f"The path of the ping files, {ping_template!r}, must contain {{date}}."
            )
        self.spark = spark
        self.folder = Folder(spark, path)
        self.ping_template = ping_template
        self.weather_path = weather_path

    def ping_path(self, day: str) -> str:
        return ping_path(day, self.ping_template)

    def has_pings(self, day: str) -> bool:
        return self.folder.exists(self.ping_path(day))

    def has_weather(self) -> bool:
        return self.folder.exists(self.weather_path)

    @contextmanager
    def unchanged(self, *paths: str) -> Iterator[None]:
        """Raise on exit if any of the files changed during the load, so that the load is retried."""
        initial_mtimes = {path: self.folder.modified_at(path) for path in paths}
        yield
        for path, modified_at in initial_mtimes.items():
            if self.folder.modified_at(path) != modified_at:
                raise OSError(f"{path} was delivered while it was being loaded.")

    def ping_lines(self, days: Collection[str], line_end: str = "\n") -> DataFrame:
        """Read the ping files for the given days in a single scan. The files must exist."""
        last_date_in_path = F.regexp_extract("file", r"\A.*(\d{4}-\d\d-\d\d)", 1)
        paths = [self.folder.path_of(self.ping_path(day)) for day in sorted(set(days))]
        return read_lines(self.spark, paths, line_end, last_date_in_path)

    def weather_lines(self, line_end: str = "\n") -> DataFrame:
        """Read the weather file, which must exist."""
        return read_lines(
            self.spark, [self.folder.path_of(self.weather_path)], line_end
        )

    def as_delivered(self, line: Column) -> Column:
        """Return the line as the supplier originally delivered it."""
        return line
