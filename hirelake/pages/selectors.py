"""CSS and XPath selectors as Spark expressions over the `page` column added by `parse_fetched_pages`.

CSS: tags, `.class`, `#id`, `[attribute]` with `=`, `*=`, `^=` or `$=`, `:first-child`, `:last-child`,
`:nth-child(n)`, `:nth-of-type(n)`, and the combinators space, `>`, `+` and `~`.

XPath, starting with `//`: the steps `//tag`, `/tag` and `/following-sibling::tag`, with a position, or
with `@attribute='value'` and `contains(@attribute or text(), 'value')` joined by `and` and `or`. As in
browsers, `text()` here refers to an element's first text node; `string-join(text())` covers all of them.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from hirelake.pages.elements import ElementFilter, parse_page

# SQL conditions relating a candidate element `e` to an element `found` matched by the previous step.
_DESCENDANT = "e.number > found.number AND e.number <= found.last"
_CHILD = "e.parent = found.number"
_LATER_SIBLING = "e.parent = found.parent AND e.number > found.number"
_NEXT_SIBLING = "e.parent = found.parent AND e.nth_child = found.nth_child + 1"
_COMBINATORS = {"": _DESCENDANT, ">": _CHILD, "~": _LATER_SIBLING, "+": _NEXT_SIBLING}
_AXES = {"//": _DESCENDANT, "/": _CHILD, "/following-sibling::": _LATER_SIBLING}

_NAME = r"([\w-]+)"
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
_BRACKETS = rf"""\[(?:{_QUOTED}|[^]'"])*\]"""
_CSS_STEP = re.compile(
    rf"\s*([>+~]?)\s*(?=[^\s>+~])([\w*-]*)((?:{_BRACKETS}|[^\s>+~[])*)"
)
_XPATH_STEP = re.compile(
    rf"(//|/following-sibling::|/)([\w*-]+)(?:\[(\d+)\])?((?:{_BRACKETS})*)"
)
_CSS_FILTER_HINT = re.compile(r"""(?:(?:[.#]|\[[\w-]+[*^$]?=['"]?)([\w/-]*))?""")
_COMPARISONS = {
    "=": "equal_null",
    "*=": "contains",
    "^=": "startswith",
    "$=": "endswith",
}

# Map each predicate pattern to a function that builds the equivalent SQL condition on an element `e`.
_CSS_PREDICATES = {
    rf"\.{_NAME}": lambda name: f"AND contains(concat(' ', e.attributes['class'], ' '), ' {name} ')",
    rf"#{_NAME}": lambda name: f"AND e.attributes['id'] = '{name}'",
    rf"\[{_NAME}\]": lambda name: f"AND e.attributes['{name}'] IS NOT NULL",
    rf"\[{_NAME}([*^$]?=)({_QUOTED}|[\w-]+)\]": lambda name, op, value: f"AND {_attribute_comparison_sql(name, op, value)}",
    r":nth-child\((\d+)\)": lambda place: f"AND e.nth_child = {place}",
    r":nth-of-type\((\d+)\)": lambda place: f"AND e.nth_of_type = {place}",
    r":first-child": lambda: "AND e.nth_child = 1",
    r":last-child": lambda: "AND e.last_child",
}
_XPATH_PREDICATES = {
    rf"contains\(text\(\),\s*({_QUOTED})\)": lambda value: f"contains(e.first_text, {_literal(value)})",
    rf"contains\(string-join\(text\(\)\),\s*({_QUOTED})\)": lambda value: f"contains(e.own_text, {_literal(value)})",
    rf"contains\(@{_NAME},\s*({_QUOTED})\)": lambda name, value: _attribute_comparison_sql(
        name, "*=", value
    ),
    rf"@{_NAME}\s*=\s*({_QUOTED})": lambda name, value: _attribute_comparison_sql(
        name, "=", value
    ),
    rf"@{_NAME}": lambda name: f"e.attributes['{name}'] IS NOT NULL",
    r"\s+(and|or)\s+": str.upper,
    r"\[": lambda: "AND (",
    r"\]": lambda: ")",
}

_TEXT = "e -> substring(page.text, e.start, e.length)"


class _Step(NamedTuple):
    relation: str
    test: str
    clue: ElementFilter


def parse_fetched_pages(pages: DataFrame, selectors: Iterable[str]) -> DataFrame:
    """Keep successful fetches and replace `html` with a parsed `page` column that the given selectors can query.

    The parsed page contains only elements that could match at least one selector step.
    """
    element_filters = {
        step.clue for selector in selectors for step in _parse_selector(selector)
    }
    return (
        pages.filter(isnotnull("html"))
        .withColumn("page", parse_page("html", sorted(element_filters)))
        .drop("html")
    )


def is_supported(selector: str) -> bool:
    try:
        _parse_selector(selector)
    except ValueError:
        return False
    return True


def first_text(selectors: Iterable[str]) -> Column:
    """Return the first non-empty text, by selector order and then document order, or null if there is none."""
    first_matches = [
        f"get({_matching_elements_sql(selector, 'e.length > 0')}, 0)"
        for selector in selectors
    ]
    return expr(f"transform(array(coalesce({', '.join(first_matches)})), {_TEXT})[0]")


def all_texts(selector: str) -> Column:
    """Return the non-empty text values of all matching elements, in document order."""
    return expr(
        f"transform({_matching_elements_sql(selector, 'e.length > 0')}, {_TEXT})"
    )


def attribute_values(selector: str, name: str) -> Column:
    """Return the named attribute of each matching element in document order, with null where it is missing."""
    return expr(
        f"transform({_matching_elements_sql(selector, 'true')}, e -> e.attributes[{_literal(name)}])"
    )


def _matching_elements_sql(selector: str, condition: str) -> str:
    """Build the SQL expression for the array of elements that match `selector` and satisfy `condition`."""
    first_step, *remaining_steps = _parse_selector(selector)
    matches_sql = f"filter(page.elements, e -> {first_step.test})"
    for step in remaining_steps:
        step_sql = f"filter(page.elements, e -> {step.test} AND exists(earlier, found -> {step.relation}))"
        matches_sql = f"transform(array({matches_sql}), earlier -> if(size(earlier) = 0, earlier, {step_sql}))[0]"
    return f"filter({matches_sql}, e -> {condition})"


def _parse_selector(selector: str) -> list[_Step]:
    selector = selector.strip()
    pattern, parse_step = (
        (_XPATH_STEP, _parse_xpath_step)
        if selector.startswith("//")
        else (_CSS_STEP, _parse_css_step)
    )
    if not selector or pattern.sub("", selector):
        raise ValueError(f"Unsupported selector: {selector!r}")
    return [parse_step(*parts) for parts in pattern.findall(selector)]


def _parse_css_step(combinator: str, tag: str, parts: str) -> _Step:
    tag = tag.lower() or "*"
    condition = f"{_has_tag(tag)} {_to_sql(parts, _CSS_PREDICATES)}"
    return _Step(
        _COMBINATORS[combinator],
        condition,
        clue=(tag, _CSS_FILTER_HINT.match(parts)[1] or ""),
    )


def _parse_xpath_step(axis: str, tag: str, place: str, predicates: str) -> _Step:
    if place and _AXES[axis] == _LATER_SIBLING:
        raise ValueError("A position among following siblings is not supported.")
    position_sql = f"AND e.nth_of_type = {place}" if place else ""
    condition = f"{_has_tag(tag.lower())} {position_sql} {_to_sql(predicates, _XPATH_PREDICATES)}"
    return _Step(_AXES[axis], condition, clue=(tag.lower(), ""))


def _to_sql(text: str, sql_builders: Mapping[str, Callable[..., str]]) -> str:
    if not text:
        return ""
    for pattern, build_sql in sql_builders.items():
        if match := re.match(pattern, text):
            return f"{build_sql(*match.groups())} {_to_sql(text[match.end() :], sql_builders)}"
    raise ValueError(f"Unsupported part of a selector: {text!r}")


def _has_tag(tag: str) -> str:
    return "true" if tag == "*" else f"e.tag = '{tag}'"


def _attribute_comparison_sql(attribute: str, op: str, value: str) -> str:
    return f"{_COMPARISONS[op]}(e.attributes['{attribute}'], {_literal(value)})"


def _literal(value: str) -> str:
    unquoted = value[1:-1] if value[0] in "'\"" else value
    return "'" + unquoted.replace("\\", "\\\\").replace("'", "\\'") + "'"
