"""Strict parsing and validation of the suppliers' delimited text files.

A file has header lines, which are skipped regardless of content, followed by one record per line. Fields map to
columns by position. A field either contains no separators or quotes, or is quoted with its inner quotes
doubled. Empty fields are read as null and whitespace is not trimmed.

Spark's CSV reader is too permissive to validate these files: it skips blank lines, repairs stray quotes, accepts
`1e3` and `NaN` as numbers, drops some control characters and checks only the columns that a query uses. Instead,
files are read as text, each line is matched against a regex built from the table schema, and matching lines are split.

A DataFrame of lines holds the raw text in `line` and, for formats with a day column, the file's date in `file_day`.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.schemas import MOBILITY_STAGING, WEATHER_STAGING, Field, Schema

LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}

_LINE_POSITION_COLUMNS = ("file", "split", "position")
_QUOTED_CHARACTER = r'(?:[^"\r\n]|"")'


@dataclass(frozen=True)
class FileFormat:
    """The schema and layout of a delimited file, with an optional `day_column` that must match the file's date.

    A line containing any line break other than `line_end` is invalid.
    """

    schema: Schema
    separator: str
    day_column: str | None = None
    header_lines: int = 1
    line_end: str = "\n"

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or self.separator.isalnum()
            or self.separator in '"\r\n.-'
        ):
            raise ValueError(f"{self.separator!r} cannot separate fields.")
        if self.header_lines < 0 or self.line_end not in LINE_ENDINGS.values():
            raise ValueError(
                "Header lines cannot be fewer than none, and lines must end in LF, CRLF or CR."
            )

    @property
    def is_good(self) -> Column:
        """Whether a line is a valid record. The date check is skipped when `file_day` is null."""
        field_patterns = (
            (
                f"({self._pattern(field)})"
                if field.name == self.day_column
                else self._pattern(field)
            )
            for field in self.schema.fields
        )
        pattern = _anchor_pattern(re.escape(self.separator).join(field_patterns))
        if self.day_column is None:
            return F.col("line").rlike(pattern)
        day = F.btrim(F.regexp_extract("line", pattern, 1), F.lit('"'))
        return F.when(
            F.col("file_day").isNull(), F.col("line").rlike(pattern)
        ).otherwise(day == F.col("file_day"))

    def records(self, lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Parse the valid lines, returning `passthrough_cols` followed by the typed schema columns."""
        return self.parse(lines_df.filter(self.is_good), *passthrough_cols)

    def parse(self, valid_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Like `records`, but for lines that have already been validated."""
        # Most lines have no quotes, so a simple split avoids the regex extraction.
        quoted = F.transform(self._texts, _unquote)
        plain = F.split("line", re.escape(self.separator))
        split_df = valid_df.withColumn(
            "_values", F.when(F.col("line").contains('"'), quoted).otherwise(plain)
        )
        cast_exprs = (
            f"try_cast(nullif(get(_values, {i}), '') AS {field.type}) AS `{field.name}`"
            for i, field in enumerate(self.schema.fields)
        )
        return split_df.selectExpr(*passthrough_cols, *cast_exprs)

    def faults(self, lines_df: DataFrame) -> DataFrame:
        """Return the invalid lines with the `reason` and `column_name` of their leftmost validation error.

        The reason is `shape`, `missing`, `number`, `length` or `wrong_day`.
        """
        fields = self.schema.fields
        is_well_formed = F.col("line").rlike(
            _anchor_pattern(
                re.escape(self.separator).join([self._any_field] * len(fields))
            )
        )
        checks = F.array(
            *(
                F.get("_texts", i).rlike(_anchor_pattern(self._pattern(field)))
                for i, field in enumerate(fields)
            )
        )

        error_index = F.col("_position")
        reason = (
            F.when(F.col("_texts").isNull(), "shape")
            .when(error_index < 0, "wrong_day")
            .when(F.get("_texts", error_index).isin("", '""'), "missing")
            .when(
                error_index.isin(
                    [i for i, field in enumerate(fields) if field.type == "string"]
                ),
                "length",
            )
            .otherwise("number")
        )
        column_name = F.get(
            F.lit([self.day_column, *self.schema.columns]), error_index + 1
        )
        return (
            lines_df.filter(~self.is_good)
            .withColumn("_texts", F.when(is_well_formed, self._texts))
            .withColumn(
                "_position",
                F.when(
                    F.col("_texts").isNotNull(),
                    F.array_position(checks, False).cast("int") - 1,
                ),
            )
            .select(
                *lines_df.columns,
                reason.alias("reason"),
                column_name.alias("column_name"),
            )
        )

    @property
    def _texts(self) -> Column:
        """The raw fields of a well-formed line, including any quotes."""
        field_pattern = f"({self._any_field}){re.escape(self.separator)}"
        return F.regexp_extract_all(
            F.concat("line", F.lit(self.separator)), F.lit(field_pattern)
        )

    @property
    def _any_field(self) -> str:
        return f'(?:"{_QUOTED_CHARACTER}*+"|{self._plain_character}*+)'

    @property
    def _plain_character(self) -> str:
        return rf'[^{re.escape(self.separator)}"\r\n]'

    def _pattern(self, field: Field) -> str:
        """Build a regex matching values that satisfy the field's type and constraints."""
        if field.type == "string":
            quantifier = f"{{{int(field.required)},{field.max_length or ''}}}+"
            return f'(?:{self._plain_character}{quantifier}|"{_QUOTED_CHARACTER}{quantifier}")'
        number_pattern = (
            f"(?:{_NUMBER_PATTERNS[field.type]}){'' if field.required else '?'}"
        )
        return f'(?:{number_pattern}|"{number_pattern}")'


PING_FORMAT = FileFormat(MOBILITY_STAGING, ",", day_column="dd")
WEATHER_FORMAT = FileFormat(WEATHER_STAGING, ";")


@dataclass(frozen=True)
class FileValidationStats:
    """Validation statistics for a file. `sound_headers` counts header lines that are also valid records."""

    lines: int = 0
    bad_lines: int = 0
    sound_headers: int = 0
    header_hashes: Sequence[int] = ()


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    line_end: str,
    file_day: Column | None = None,
) -> DataFrame:
    """Read all lines from `paths`, including headers. A path may be a folder of part files, each with a header.

    `file_day` is an expression that derives a file's date from its path in the `file` column.
    """
    lines_df = spark.read.text(
        list(paths), lineSep=line_end, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    return lines_df.withColumn(
        "file_day", F.lit(None).cast("string") if file_day is None else file_day
    )


def tally_lines(
    lines_df: DataFrame, file_format: FileFormat
) -> dict[str | None, FileValidationStats]:
    """Compute validation statistics for each `file_day` in a single scan. Line counts exclude headers."""
    flagged_df = lines_df.select(
        *_LINE_POSITION_COLUMNS,
        "file_day",
        (~file_format.is_good).alias("is_bad"),
        F.xxhash64("line").alias("hash"),
    )
    if file_format.header_lines > 1:
        flagged_df = flagged_df.withColumn("is_header", _is_header(file_format))
        headers = F.collect_list(F.when(F.col("is_header"), F.struct("is_bad", "hash")))
    else:
        # The first line of a file can be found without sorting.
        first_split_position = F.when(F.col("split") == 0, F.col("position"))
        first_line = F.struct(
            *(
                F.min_by(name, first_split_position).alias(name)
                for name in ("is_bad", "hash")
            )
        )
        headers = F.array_repeat(first_line, file_format.header_lines)
    part_stats_df = flagged_df.groupBy("file_day", "file").agg(
        F.count("*").alias("lines"),
        F.count_if("is_bad").alias("bad_lines"),
        headers.alias("headers"),
    )
    num_invalid_headers = F.size(F.array_remove("headers.is_bad", False))
    daily_stats_df = part_stats_df.groupBy("file_day").agg(
        F.sum(F.col("lines") - F.size("headers")),
        F.sum(F.col("bad_lines") - num_invalid_headers),
        F.sum(F.size("headers") - num_invalid_headers),
        F.flatten(F.collect_set("headers.hash")),
    )
    return {
        day: FileValidationStats(*values) for day, *values in daily_stats_df.collect()
    }


def parse_valid_records(
    lines_df: DataFrame,
    file_format: FileFormat,
    file_stats: Collection[FileValidationStats],
) -> DataFrame:
    """Parse the valid data lines into typed columns. The files must be unchanged since `file_stats` was computed.

    A header of column names fails validation, so it is filtered out at no extra cost. Dropping headers by position
    requires a shuffle, so it is only done if the statistics show a header that is also a valid record.
    """
    is_valid = file_format.is_good
    if not any(stats.bad_lines for stats in file_stats):
        # Only lines whose hash matches a header need to be revalidated.
        is_valid = (
            ~F.xxhash64("line").isin(
                [h for stats in file_stats for h in stats.header_hashes]
            )
            | is_valid
        )
    candidates_df = (
        _drop_headers(lines_df, file_format)
        if _has_record_like_header(file_stats)
        else lines_df
    )
    return file_format.parse(candidates_df.filter(is_valid))


def bad_lines(
    lines_df: DataFrame,
    file_format: FileFormat,
    file_stats: Collection[FileValidationStats],
) -> DataFrame:
    """Return the invalid data lines, unmodified, with their validation errors."""
    candidates_df = (
        lines_df
        if _has_record_like_header(file_stats)
        else lines_df.filter(~file_format.is_good)
    )
    return file_format.faults(
        _drop_headers(candidates_df, file_format).select("file_day", "line")
    )


def _has_record_like_header(file_stats: Collection[FileValidationStats]) -> bool:
    return any(stats.sound_headers for stats in file_stats)


def _drop_headers(lines_df: DataFrame, file_format: FileFormat) -> DataFrame:
    return lines_df.withColumn("is_header", _is_header(file_format)).filter(
        "NOT is_header"
    )


def _is_header(file_format: FileFormat) -> Column:
    """Flag header lines by position. The window is partitioned by file split to avoid sorting a file in one task."""
    line_no = F.row_number().over(
        Window.partitionBy("file", "split").orderBy("position")
    )
    return (F.col("split") == 0) & (line_no <= file_format.header_lines)


def _unquote(text: Column) -> Column:
    unquoted = F.replace(
        F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(text.startswith('"'), unquoted).otherwise(text)


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _int_range_pattern(max_value: int) -> str:
    """Build a regex matching the integers from 0 to `max_value`, inclusive.

    A smaller integer has either fewer digits or a lower digit at the first position that differs.
    """
    digits = str(max_value)
    lower_digit_patterns = [
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return "0*(?:{})".format(
        "|".join([rf"\d{{1,{len(digits) - 1}}}+", *lower_digit_patterns, digits])
    )


# Ints must fit in 32 bits. Doubles are limited to 308 digits before the decimal point so that they stay finite.
_NUMBER_PATTERNS = {
    "int": f"{_int_range_pattern(2**31 - 1)}|-{_int_range_pattern(2**31)}",
    "double": r"-?0*\d{1,308}+(?:\.\d++)?",
}
