"""Validation helpers shared by all parsers, which keep every input row and assign it a `status`.

The status is `ok` or a rejection reason. For text lines, the reason is the first of `blank`,
`field_count` and `bad_value` that applies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.functions.text import trim_text

STATUS_OK = "ok"
STATUS_BLANK = "blank"

# The columns that identify a rejected row in a quarantine table.
QUARANTINE_COLUMNS = ("line_id", "path", "line", "status")


class MalformedInputError(ValueError):
    """Raised in strict mode when an input contains invalid rows."""


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Predicate pushdown inlines a regular column's expression into every pushed filter, which
    would parse each line many times. Catalyst can't push these filters through a generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_status(
    lines_df: DataFrame, has_fields: Column, has_values: Column
) -> DataFrame:
    """Add a `status` column, keeping the raw `line` text only for rejected rows."""
    status = (
        F.when(has_fields & has_values, STATUS_OK)
        .when(F.coalesce(trim_text(F.col("line")), F.lit("")) == "", STATUS_BLANK)
        .when(has_fields, "bad_value")
        .otherwise("field_count")
    )
    validated_df = with_column_evaluated_once(lines_df, "status", status)
    return validated_df.withColumn(
        "line", F.when(F.col("status") != STATUS_OK, F.col("line"))
    )


def null_unless_valid(**values: Column) -> dict[str, Column]:
    """Return columns that evaluate to `values` for valid rows and null otherwise."""
    is_valid = F.col("status") == STATUS_OK
    return {name: F.when(is_valid, value) for name, value in values.items()}


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the `status` and `line` columns."""
    return parsed_df.filter(F.col("status") == STATUS_OK).drop("status", "line")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows, with only the quarantine table columns."""
    columns = [name for name in QUARANTINE_COLUMNS if name in parsed_df.columns]
    return parsed_df.filter(F.col("status") != STATUS_OK).select(*columns)
