"""Column functions for URLs and file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    initcap,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_encode,
    when,
)

from hirelake.functions.common import (
    ColumnOrName,
    regexp_extract_or_null,
    null_if_empty,
)


def last_path_segment(path: ColumnOrName) -> Column:
    return substring_index(path, "/", -1)


def file_date(file_name: ColumnOrName) -> Column:
    """Return the first underscore-delimited segment of exactly eight digits as a string, or null if there is none."""
    return regexp_extract_or_null(file_name, r"(?:\A|_)(\d{8})(?:_|\z)")


def to_absolute_url(href: Column, page_url: ColumnOrName) -> Column:
    """Strip a link's query string and, if the link is root-relative, prepend the page's scheme and host."""
    origin = regexp_extract(page_url, r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+", 0)
    is_root_relative = href.startswith("/") & ~href.startswith("//")
    return substring_index(
        when(is_root_relative, concat(origin, href)).otherwise(href), "?", 1
    )


def search_url(
    base_url: ColumnOrName,
    query: ColumnOrName,
    location: ColumnOrName,
    page_no: ColumnOrName,
) -> Column:
    """Build the URL of a job board search results page, omitting an empty query or location."""

    def encode_param(name: str, value: ColumnOrName) -> Column:
        return concat(
            lit(f"{name}="),
            replace(url_encode(null_if_empty(value)), lit("+"), lit("%20")),
        )

    params = (
        encode_param("query", query),
        encode_param("aroundQuery", location),
        format_string("page=%d", page_no),
    )
    return concat(substring_index(base_url, "?", 1), lit("?"), concat_ws("&", *params))


def title_slug(url: ColumnOrName) -> Column:
    """Extract the title slug from a URL ending in `{title}_{town}_{code}`."""
    return substring_index(last_path_segment(url), "_", 1)


def company_slug(url: ColumnOrName) -> Column:
    return regexp_extract(url, "/companies/([^/]*)", 1)


def slug_to_title(slug: ColumnOrName) -> Column:
    """`data-engineer` as `Data Engineer`."""
    return initcap(replace(slug, lit("-"), lit(" ")))
