"""Blank-value handling and conversion between strings and typed values.

These helpers are applied to every field of wide records, so each takes a column name and builds
its expression from a single SQL string to keep query planning fast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, initcap, lit

from floodgauge.schemas import Schema

UNKNOWN = "UNKNOWN"

_NOT_BLANK_SQL = {
    "string": "trim({0}) NOT IN ('', 'nan', 'NaN')",
    "double": "NOT isnan({0})",
}

# Sensors write integers as 200.0 in columns with missing values, hence the optional ".0".
_CAST_FROM_TEXT_SQL = {
    "bigint": r"""
        CASE WHEN {0} RLIKE r'^-?[0-9]+(?:\.0)?\z'
        THEN try_cast(substring_index({0}, '.', 1) AS BIGINT) END""",
    "double": r"""
        CASE WHEN {0} RLIKE r'^-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z'
        THEN try_cast({0} AS DOUBLE) END""",
    "boolean": "CASE {0} WHEN 'True' THEN true WHEN 'False' THEN false END",
}


def null_if_blank(col_name: str, data_type: str = "string") -> Column:
    """Replace blank values with null.

    A blank is a string that is empty, ``nan`` or ``NaN`` after trimming, or a numeric NaN.
    All other values are returned unchanged.
    """
    if data_type not in _NOT_BLANK_SQL:
        return col(col_name)
    return expr(
        f"CASE WHEN {_NOT_BLANK_SQL[data_type].format(col_name)} THEN {col_name} END"
    )


def blanks_as_null(schema: Schema) -> list[Column]:
    """Return every column in ``schema`` under its original name, with blanks replaced by null."""
    return [
        null_if_blank(name, data_type).alias(name) for name, data_type in schema.items()
    ]


def all_not_null(*col_names: str) -> Column:
    """Return whether all given columns are non-null. Unlike ``dropna``, this is pushed down."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))


def remove_blank_elements(col_name: str) -> Column:
    """Remove blank elements from an array of strings."""
    return expr(
        f"filter({col_name}, element -> {_NOT_BLANK_SQL['string'].format('element')})"
    )


def unknown_if_blank(col_name: str) -> Column:
    """Replace blanks in a categorical string column with ``UNKNOWN``."""
    return coalesce(null_if_blank(col_name), lit(UNKNOWN))


def cast_from_text(col_name: str, data_type: str) -> Column:
    """Cast a string column to ``data_type``; blank and unparseable values become null."""
    if data_type == "string":
        return null_if_blank(col_name)
    return expr(_CAST_FROM_TEXT_SQL[data_type].format(col_name))


def format_boolean(col_name: str) -> Column:
    """Format a boolean column as ``True`` or ``False``, as :func:`cast_from_text` expects."""
    return initcap(col(col_name).cast("string"))


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    return expr(
        f"CASE WHEN abs(double({col_name})) < double('Infinity') THEN double({col_name}) END"
    )
