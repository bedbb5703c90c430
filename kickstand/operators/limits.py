"""Validation of rows against a table's declared constraints, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.schemas import Schema


def constraint_checks(schema: Schema) -> dict[tuple[str, str], str]:
    """Map each (column, rule) to a SQL predicate that matches the rows violating that constraint."""
    checks = {}
    for field in schema.fields:
        if field.required:
            checks[field.name, "not_null"] = f"`{field.name}` IS NULL"
        if field.max_length is not None:
            checks[field.name, "max_length"] = (
                f"length(`{field.name}`) > {field.max_length}"
            )
    return checks


def violates_constraints(schema: Schema) -> Column:
    """Return a predicate that is true if a row violates any of the schema's constraints."""
    return F.expr(
        "({}) IS TRUE".format(
            " OR ".join(["false", *constraint_checks(schema).values()])
        )
    )


def violations_per_day(df: DataFrame, schema: Schema) -> DataFrame:
    """Count total rows (`rows_num`) and rows that violate a constraint (`violating_num`) per day."""
    return df.groupBy("dd").agg(
        F.count("*").alias("rows_num"),
        F.count_if(violates_constraints(schema)).alias("violating_num"),
    )


def violations_per_constraint(df: DataFrame, schema: Schema) -> DataFrame:
    """Count violating rows and affected days per constraint, omitting constraints with no violations."""
    checks = [
        f"'{column}', '{rule}', {predicate}"
        for (column, rule), predicate in constraint_checks(schema).items()
    ]
    return (
        df.filter(violates_constraints(schema))
        .selectExpr(
            "dd",
            f"stack({len(checks)}, {', '.join(checks)}) AS (column_name, rule, is_broken)",
        )
        .filter("is_broken")
        .groupBy(F.lit(schema.name).alias("table_name"), "column_name", "rule")
        .agg(
            F.count("*").alias("violations_num"),
            F.count_distinct("dd").alias("days_num"),
            F.min("dd").alias("first_dd"),
        )
    )
