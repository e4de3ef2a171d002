"""Column helpers shared by the other expression modules."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    contains,
    create_map,
    from_json,
    get,
    length,
    lit,
    nullif,
    nullifzero,
    regexp_extract,
    split,
    transform,
    when,
)

ColumnOrName = Column | str


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating an expensive `value` only once even if `body` references it repeatedly."""
    return get(transform(array(value), lambda x: body(x)), 0)


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Supports predicate pushdown."""
    return (col(text) if isinstance(text, str) else text) != ""


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def empty_if_null(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def default_if_empty(text: ColumnOrName, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return coalesce(null_if_empty(text), lit(default))


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal that is sent to Spark as one value; `lit` would send each element separately."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def empty_array_if_null(array_col: ColumnOrName) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(array_col, array().cast("array<string>"))


def map_lookup(key: Column, mapping: Mapping[str, int]) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    return create_map(*(lit(part) for entry in mapping.items() for part in entry))[key]


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if there is no match or the group is empty."""
    return null_if_empty(regexp_extract(text, pattern, 1))


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    return reduce(or_, (contains(text, lit(substring)) for substring in substrings))


def first_matching_label(
    text: ColumnOrName, keywords_by_label: Mapping[str, Iterable[str]]
) -> Column:
    """Return the first label with a keyword contained in `text`, or null. Chain `otherwise` to set a default."""
    (label, keywords), *remaining = keywords_by_label.items()
    case_expr = when(contains_any(text, keywords), label)
    for label, keywords in remaining:
        case_expr = case_expr.when(contains_any(text, keywords), label)
    return case_expr


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    joined = concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
    return array_remove(split(joined, ","), "")


def length_violations(max_lengths: Mapping[str, int]) -> Column:
    """Return a `<column>_too_long` reason for each column that exceeds its maximum length in code points."""
    return matching_labels(
        {
            f"{name}_too_long": length(name) > limit
            for name, limit in max_lengths.items()
        }
    )


def percent(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Compute 100 * numerator / denominator, rounded half up. Integer arithmetic avoids floating-point error on ties."""
    scale = 10**decimals
    scaled_percent = call_function(
        "div",
        numerator.cast("bigint") * (200 * scale) + denominator,
        nullifzero(denominator) * 2,
    )
    return scaled_percent / scale
