"""Field extraction with configured selector fallback chains, and selector drift monitoring as the site changes."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
)

from hirelake.catalog import named_query
from hirelake.functions.common import array_literal, let
from hirelake.functions.dates import utc_month_start
from hirelake.operators.balance import LITERAL_ROWS, collect_if_small
from hirelake.operators.frames import union_all
from hirelake.pages.fields import DESCRIPTION, extract_selector_value
from hirelake.pages.layouts import NAMED_LAYOUT
from hirelake.pages.selectors import is_supported, parse_fetched_pages
from hirelake.sources.tables import read_table, read_repartitioned_table
from hirelake.storage import pin

log = logging.getLogger(__name__)

FIELDS = (*NAMED_LAYOUT.fields, DESCRIPTION)
PAGE_TABLES = ("job_pages", "layout_pages")

# Maps each field to its valid selectors, keyed by selector ID in fallback order.
SelectorChains = Mapping[str, Mapping[int, str]]


def read_chains(selectors: DataFrame) -> SelectorChains:
    """Build selector chains from a `page_selectors` table, logging and skipping invalid selectors."""
    rows = collect_if_small(selectors.filter(col("field").isin(*FIELDS)))
    if rows is None:
        raise ValueError(
            f"Selectors are compiled into the plan, so there may be at most {LITERAL_ROWS}."
        )
    chains = {field: {} for field in FIELDS}
    for row in sorted(rows, key=lambda row: row.selector_id):
        if is_supported(row.selector):
            chains[row.field][row.selector_id] = row.selector
        else:
            log.warning(
                "Selector %d of %s is not valid: %s",
                row.selector_id,
                row.field,
                row.selector,
            )
    return chains


def extract_by_chains(pages: DataFrame, chains: SelectorChains) -> DataFrame:
    """Extract each field from the fetched pages using the first selector in its chain that returns a value."""
    return _parse_pages_for_chains(pages, chains).withColumns(
        {field: coalesce(*_extract_chain_values(chains, field)) for field in FIELDS}
    )


def compute_selector_drift(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Count, per month and selector, all `pages` and those where it `found` a value, was `used` or `disagreed`.

    Each page is parsed once, and only counts are shuffled.
    """
    chains = read_chains(selectors)
    # Add a null entry per page so the null `selector_id` group holds the total page count.
    matches = concat(
        array(lit(None)), *(_compare_selector_values(chains, field) for field in FIELDS)
    )
    exploded = _parse_pages_for_chains(pages, chains).select(
        utc_month_start("fetched_at").alias("month"), inline_outer(matches)
    )
    agg_exprs = count("*").alias("found"), *(
        count_if(name).alias(name) for name in ("used", "disagreed")
    )
    counts = pin(exploded.groupBy("month", "selector_id").agg(*agg_exprs))

    configured = selectors.filter(col("field").isin(*FIELDS)).agg(
        collect_list(struct("selector_id", "field"))
    )
    monthly_totals = counts.filter(isnull("selector_id")).withColumn(
        "configured", configured.scalar()
    )
    grid = monthly_totals.select(
        "month", inline("configured"), col("found").alias("pages")
    )
    return grid.join(counts, ["month", "selector_id"], "left").fillna(0)


@named_query
def page_selector_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from the fetched pages in each `page_table` using the configured CSS and XPath selector chains.

    The chains also try generated class names and positional selectors. They match more often than the named
    selectors when the site changes, but can pick up an adjacent field by mistake.
    """
    chains = read_chains(read_table(spark, data_dir, "page_selectors"))
    return extract_by_chains(_read_all_pages(spark, data_dir), chains).select(
        "page_table", "page_id", "url", *FIELDS
    )


@named_query
def selector_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often per month each configured selector matches, supplies the field value or conflicts with it.

    A count dropping to zero indicates a site change. A selector that is never `used` is only a fallback, and one
    with a high `disagreed` count would produce wrong values if the selectors before it stopped matching.
    """
    return compute_selector_drift(
        _read_all_pages(spark, data_dir), read_table(spark, data_dir, "page_selectors")
    )


def _read_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_repartitioned_table(spark, data_dir, name).withColumn(
            "page_table", lit(name)
        )
        for name in PAGE_TABLES
    )


def _parse_pages_for_chains(pages: DataFrame, chains: SelectorChains) -> DataFrame:
    return parse_fetched_pages(
        pages, (selector for chain in chains.values() for selector in chain.values())
    )


def _extract_chain_values(chains: SelectorChains, field: str) -> list[Column]:
    return [
        extract_selector_value(field, selector) for selector in chains[field].values()
    ] or [lit(None).cast("string")]


def _compare_selector_values(chains: SelectorChains, field: str) -> Column:
    """Return each matching selector's ID, whether it was used and whether its value differs from the first match."""

    def compare_to_first(matches: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                match["id"].alias("selector_id"),
                (index == 0).alias("used"),
                (match["value"] != matches[0]["value"]).alias("disagreed"),
            ),
        )

    ids = array_literal(chains[field], "bigint")
    values = array(*_extract_chain_values(chains, field))
    candidates = arrays_zip(ids.alias("id"), values.alias("value"))
    return let(
        F.filter(candidates, lambda candidate: isnotnull(candidate["value"])),
        compare_to_first,
    )
