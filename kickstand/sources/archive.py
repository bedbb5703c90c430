"""Query the archive of all delivered files and restore files from it.

The archive consists of a deliveries table (file_id, path, delivered_at, header) and tables of each file's
data lines (line_id, file_id, line).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.session import run_concurrently, new_scratch_path
from kickstand.sources.dataset import read_table
from kickstand.sources.delimited import PING_FORMAT, FileFormat
from kickstand.sources.folder import Folder
from kickstand.sources.landing import PING_PATH, WEATHER_PATH, Landing
from kickstand.sources.literal import create_literal_df
from kickstand.sources.warehouse import collect_distinct_days

# Fewer lines do not justify a separate task, and more produce part files larger than about 128 MB.
_LINES_PER_TASK = range(20_000, 1_000_000)

_PING_PATH_PATTERN = PING_PATH.replace(".", r"\.").format(
    year=r"(?!0000)(\d{4})", month=r"(\d\d)", date=r"(\1-\2-\d\d)"
)


class RestoredLanding(Landing):
    """A landing folder populated by `restore_files`.

    An embedded line break would split an archived line, so it is escaped as a carriage return followed by a letter.
    The escaping is reversible, and the line remains a single malformed record.
    """

    @staticmethod
    def as_restored(line: Column) -> Column:
        return F.replace(
            F.replace(line, F.lit("\r"), F.lit("\rr")), F.lit("\n"), F.lit("\rn")
        )

    def as_delivered(self, line: Column) -> Column:
        return F.replace(
            F.replace(line, F.lit("\rn"), F.lit("\n")), F.lit("\rr"), F.lit("\r")
        )


def filter_ping_deliveries(deliveries: DataFrame) -> DataFrame:
    """Filter to ping file deliveries with a valid date in their path, and add that date as `file_day`."""
    dated_df = deliveries.withColumn(
        "file_day", F.regexp_extract("path", rf"\A{_PING_PATH_PATTERN}\z", 3)
    )
    return dated_df.filter(F.col("file_day").try_cast("date").isNotNull())


def filter_weather_deliveries(deliveries: DataFrame) -> DataFrame:
    """Filter to weather file deliveries."""
    return deliveries.filter(F.col("path") == WEATHER_PATH)


def with_delivery_order(deliveries: DataFrame) -> DataFrame:
    """Number each path's deliveries from 1 as `delivery_no`, and flag the latest as `is_current`."""
    path_window = Window.partitionBy("path").orderBy("delivered_at", "file_id")
    return deliveries.withColumns(
        {
            "delivery_no": F.row_number().over(path_window),
            "is_current": F.lead("file_id").over(path_window).isNull(),
        }
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each path."""
    return (
        with_delivery_order(deliveries).filter("is_current").select(deliveries.columns)
    )


def restore_files(
    files_df: DataFrame,
    lines_df: DataFrame,
    folder: Folder,
    file_format: FileFormat = PING_FORMAT,
) -> None:
    """Restore each archived file as text at its `path` in `folder`. The target paths must not already exist.

    To avoid writing a whole day in one task, each file is restored as a folder of part files that each start with
    its header. The loaders accept both single files and such folders. `file_format` sets the number of header lines
    and the line ending (LF or CRLF).
    """
    spark = folder.spark
    files = files_df.select("file_id", "path", "header").collect()
    lines_df = lines_df.filter(F.col("file_id").isin([file.file_id for file in files]))
    num_lines = lines_df.count()
    num_cores = spark.sparkContext.defaultParallelism
    num_parts = (
        max(
            min(num_lines // _LINES_PER_TASK.start, num_cores - 1),
            num_lines // _LINES_PER_TASK.stop,
        )
        + 1
    )
    staging_dir = f"_restoring-{uuid.uuid4().hex}"

    headers = [(file.file_id, file.header) for file in files]
    headers = create_literal_df(
        spark, headers * file_format.header_lines, "file_id bigint, line string"
    )
    headers = headers.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(num_parts - 1)))
    )
    (
        lines_df.withColumn("part", F.pmod(F.hash("line_id"), F.lit(num_parts)))
        .unionByName(headers, allowMissingColumns=True)
        .withColumn("line", RestoredLanding.as_restored(F.col("line")))
        .repartitionById(num_parts, "part")
        .sortWithinPartitions("file_id", F.asc_nulls_first("line_id"))
        .select("file_id", "line")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_id")
        .text(folder.path_of(staging_dir), lineSep=file_format.line_end)
    )
    for file in files:
        partition_dir = f"{staging_dir}/file_id={file.file_id}"
        if folder.exists(partition_dir):
            folder.move(partition_dir, file.path)
        else:
            folder.subfolder(file.path).create()


def list_delivered_days(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the days that have a ping file in the dataset's archive."""
    return collect_distinct_days(
        filter_ping_deliveries(read_table(spark, data_dir, "deliveries")), "file_day"
    )


def restore_landing(
    spark: SparkSession, data_dir: str, days: Sequence[str] = (), weather: bool = False
) -> Landing:
    """Restore the latest ping files for `days`, and optionally the weather file, into a new landing folder."""
    landing = RestoredLanding(spark, new_scratch_path(spark, "landing"))
    latest_df = get_latest_deliveries(read_table(spark, data_dir, "deliveries"))

    def restore_pings() -> None:
        if days:
            files_df = filter_ping_deliveries(latest_df).filter(
                F.col("file_day").isin(list(days))
            )
            restore_files(
                files_df, read_table(spark, data_dir, "ping_lines"), landing.folder
            )

    def restore_weather() -> None:
        if weather:
            lines_df = read_table(spark, data_dir, "weather_lines")
            restore_files(
                filter_weather_deliveries(latest_df), lines_df, landing.folder
            )

    run_concurrently(spark, restore_pings, restore_weather)
    return landing
