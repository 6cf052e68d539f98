"""Generator expressions that turn columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Emit multiple rows per input row, each a mapping of column name to column or literal."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def evaluate_once(**columns: Column) -> Column:
    """Add expensive columns so that each is evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    a document once per condition. Generator output is not inlined.
    """
    return explode_rows([columns])
