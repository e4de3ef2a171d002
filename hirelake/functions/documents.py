"""Strict parsing of whole JSON documents against a declared schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    isnull,
    lit,
    rlike,
    try_variant_get,
    when,
)

from hirelake.functions.common import ColumnOrName, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_object(content: ColumnOrName, fields_ddl: str) -> Column:
    """Parse exactly one JSON object into a struct defined by `fields_ddl`. Return null for any other input."""
    return when(
        rlike(content, lit(r"\A\s*+\{")), _parse_json(content, f"struct<{fields_ddl}>")
    )


def parse_json_array(content: ColumnOrName, fields_ddl: str) -> Column:
    """Parse exactly one JSON array into structs defined by `fields_ddl`. Return null for any other input.

    Elements that are not objects become null and keep their position.
    """
    return when(
        rlike(content, lit(r"\A\s*+\[")),
        _parse_json(content, f"array<struct<{fields_ddl}>>"),
    )


def _parse_json(content: ColumnOrName, schema: str) -> Column:
    # The typed parser is fast but fails on the first type mismatch. Only those documents
    # fall back to slower variant parsing, which sets just the mismatched value to null.
    lenient = try_variant_get(_parse_single_value(content, "variant"), "$", schema)
    return coalesce(_parse_single_value(content, schema), lenient)


def _parse_single_value(content: ColumnOrName, schema: str) -> Column:
    # Spark stops parsing after the first value. Wrap the input so that trailing content is an error.
    wrapped = concat(lit('{"values":['), content, lit('],"closed":true}'))
    return let(
        from_json(
            wrapped,
            f"values array<{schema}>, closed boolean, damage string",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: when(
            parsed["closed"]
            & isnull(parsed["damage"])
            & (array_size(parsed["values"]) == 1),
            get(parsed["values"], 0),
        ),
    )
