"""Reports for suppliers on the files in the delivery archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.crowds import join_lookup
from kickstand.operators.frames import union_all
from kickstand.sources.archive import with_delivery_order, filter_ping_deliveries
from kickstand.sources.delimited import PING_FORMAT, WEATHER_FORMAT


def rejected_lines(
    deliveries: DataFrame, ping_lines: DataFrame, weather_lines: DataFrame
) -> DataFrame:
    """List the lines in all delivered files that fail validation, each with its first error in column order."""
    file_days = filter_ping_deliveries(deliveries).select("file_id", "file_day")
    errors_by_source = {
        "ping": PING_FORMAT.faults(
            join_lookup(ping_lines, file_days, ["file_id"], "left")
        ),
        "weather": WEATHER_FORMAT.faults(weather_lines),
    }
    return union_all(
        lines.select(
            F.lit(source).alias("source"), "line_id", "file_id", "reason", "column_name"
        )
        for source, lines in errors_by_source.items()
    )


def file_freshness(
    deliveries: DataFrame, ping_lines: DataFrame, due_hour: int = 7
) -> DataFrame:
    """Report whether each date's ping file arrived by `due_hour` UTC the next day, along with its line count."""
    line_counts = ping_lines.groupBy("file_id").count()
    files = (
        with_delivery_order(filter_ping_deliveries(deliveries))
        .join(line_counts, "file_id", "left")
        .fillna(0, ["count"])
    )
    daily_deliveries = files.groupBy(F.col("file_day").cast("date").alias("date")).agg(
        F.count("*").alias("deliveries_num"),
        F.min("delivered_at").alias("first_delivery"),
        F.max(F.when(F.col("is_current"), F.col("count"))).alias("lines_num"),
    )
    date = F.col("file_day").cast("date")
    calendar = filter_ping_deliveries(deliveries).agg(
        F.sequence(F.min(date), F.max(date)).alias("dates")
    )

    deadline = F.timestamp_add(
        "HOUR", F.lit(24 + due_hour), F.col("date").cast("timestamp_ntz")
    )
    delay_micros = F.timestamp_diff("MICROSECOND", deadline, F.col("first_delivery"))
    return (
        calendar.select(F.explode("dates").alias("date"))
        .join(daily_deliveries, "date", "left")
        .select(
            F.col("date").cast("string").alias("dd"),
            F.coalesce("deliveries_num", F.lit(0)).alias("deliveries_num"),
            F.when(delay_micros <= 0, "on_time")
            .when(delay_micros > 0, "late")
            .otherwise("missing")
            .alias("status"),
            F.floor(delay_micros / 1_000_000).alias("delay_seconds"),
            "lines_num",
        )
    )
