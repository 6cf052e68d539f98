"""Strict parsing of JSON documents whose fields may have any type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, from_json, lit, regexp_like, size, when

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "error",
}
# If parsed as strings, the literal true would equal "true", and 1200.0 could become 1.2E3.
_VARIANT_PARSED_TYPES = ("bigint", "boolean", "variant")


def build_object_schema(field_types: Mapping[str, str]) -> str:
    """Build a DDL struct schema that parses a JSON object regardless of its actual value types."""
    fields = [
        f"{name}: {'variant' if data_type in _VARIANT_PARSED_TYPES else 'string'}"
        for name, data_type in field_types.items()
    ]
    return f"struct<{', '.join(fields)}>"


def parse_json_document(json_col: Column | str, data_type: str) -> Column:
    """Parse a single JSON document as ``data_type``; unwrap it with :func:`unwrap_json_document`.

    ``from_json`` rejects top-level strings and ignores content after the first value. Wrapping the
    input in an object allows strings, and parsing it as an array checks that it is a single value.
    """
    wrapped = concat(lit('{"document":'), json_col, lit(',"closed":true}'))
    parsed = from_json(
        wrapped,
        f"document {data_type}, closed boolean, error string",
        _STRICT_JSON_OPTIONS,
    )
    # The second parse is only needed when trailing content could extend the wrapper object.
    may_have_trailing = regexp_like(
        json_col, lit(r'"\s*[,}]' if data_type == "string" else r"}\s*[,}]")
    )
    elements = from_json(concat(lit("["), json_col, lit("]")), "array<string>")
    return when(~may_have_trailing | (size(elements) == 1), parsed)


def unwrap_json_document(parsed_col: str) -> Column:
    """Extract a :func:`parse_json_document` value; null if truncated, malformed or mistyped."""
    is_complete = col(f"{parsed_col}.closed") & col(f"{parsed_col}.error").isNull()
    return when(is_complete, col(f"{parsed_col}.document"))


def member_to_text_sql(field: str, data_type: str) -> str:
    """Return SQL that formats a :func:`build_object_schema` field for ``cast_from_text``."""
    if data_type not in _VARIANT_PARSED_TYPES:
        # Spark wraps an unquoted NaN token in quotes.
        return f"""nullif({field}, '"NaN"')"""
    cast_sql = f"try_cast({field} AS STRING)"
    return f"""(CASE schema_of_variant({field})
        WHEN 'BOOLEAN' THEN initcap({cast_sql}) WHEN 'DOUBLE' THEN NULL ELSE {cast_sql} END)"""
