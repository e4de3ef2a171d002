"""Extract raw fields from job posting pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, get, length, when

from hirelake.functions.common import let, null_if_empty
from hirelake.pages.layouts import NAMED_LAYOUT, Layout
from hirelake.pages.selectors import (
    all_texts,
    attribute_values,
    first_text,
    parse_fetched_pages,
)

# Shorter texts are teasers or headings, not descriptions.
MIN_DESCRIPTION_LENGTH = 51
MIN_SECTION_LENGTH = 201
SIMILAR_OFFERS_HEADING = "Offres similaires"

DESCRIPTION = "description"

_SECTION_SELECTOR = "main section"
_TIME_SELECTOR = "time"


def extract_fields(pages_df: DataFrame, layout: Layout = NAMED_LAYOUT) -> DataFrame:
    """Extract the raw fields from every fetched posting page.

    Besides the layout's fields, this adds `body_text`, the first time element's `time_attribute`, and
    two description candidates. Fields unused downstream are pruned and never computed.
    """
    field_cols = {
        name: first_text(selectors) for name, selectors in layout.fields.items()
    }
    candidate_sections = F.filter(
        all_texts(_SECTION_SELECTOR),
        lambda text: (length(text) >= MIN_SECTION_LENGTH)
        & ~text.startswith(SIMILAR_OFFERS_HEADING),
    )
    extra_cols = {
        "body_text": col("page.text"),
        "time_attribute": null_if_empty(
            get(attribute_values(_TIME_SELECTOR, "datetime"), 0)
        ),
        "marked_description": coalesce(*map(_extract_description, layout.description)),
        "section_description": get(candidate_sections, 0),
    }
    return (
        parse_fetched_pages(
            pages_df, [*layout.selectors, _SECTION_SELECTOR, _TIME_SELECTOR]
        )
        .withColumns(field_cols | extra_cols)
        .drop("page")
    )


def extract_selector_value(field_name: str, selector: str) -> Column:
    """Return the first text matched by `selector` or, for the description, all matches concatenated if long enough."""
    return (
        _extract_description(selector)
        if field_name == DESCRIPTION
        else first_text([selector])
    )


def _extract_description(selector: str) -> Column:
    joined_text = array_join(all_texts(selector), "\n")
    return let(
        joined_text, lambda text: when(length(text) >= MIN_DESCRIPTION_LENGTH, text)
    )
