"""Named queries over stored posting pages, one per field extraction or recovery step."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.catalog import named_query
from hirelake.pages import recovery
from hirelake.pages.fields import extract_fields
from hirelake.pages.layouts import NAMED_LAYOUT
from hirelake.sources.tables import read_repartitioned_table


@named_query
def page_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw fields from each fetched posting page, regardless of its layout.

    Fields are located by test ID, class or preceding label, and the first non-empty text is used. No validation
    or cleaning is applied, so the output reflects the original page content.
    """
    return _read_page_fields(spark, data_dir).select("page_id", *NAMED_LAYOUT.fields)


@named_query
def page_description_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's description by selector, falling back to a long section other than the similar offers list.

    Skills are extracted from the description, so a teaser or another offer's text would give incorrect results.
    `found_by` is `selector` or `section`.
    """
    return _extract_field_with_origin(
        spark,
        data_dir,
        "description",
        recovery.coalesce_with_origin(recovery.description_candidates()),
    )


@named_query
def page_title_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and company, falling back to the URL when a value is missing, a code or just a city.

    The posting URL is always available and contains both names. Employer codes and gender markers are stripped from
    the title. If the title is a city and the location is empty, the city becomes the location.
    """
    return recovery.with_repaired_fields(_read_page_fields(spark, data_dir)).select(
        "page_id", "title", "company", "location"
    )


@named_query
def page_location_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's location, falling back to the URL, text or title when the field is invalid.

    The field often holds a postal code or the contract type instead, so the fallbacks search for a known city.
    `found_by` is `field`, `url`, `slug`, `text` or `title`.
    """
    return _extract_field_with_origin(
        spark,
        data_dir,
        "location",
        recovery.coalesce_with_origin(recovery.location_candidates()),
    )


@named_query
def page_contract_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's contract type, falling back to the text, title or URL when the field is invalid.

    The field sometimes holds the start date or the salary instead. `found_by` records the origin, in fallback order:
    `field`, `text`, `title` or `url`.
    """
    return _extract_field_with_origin(
        spark,
        data_dir,
        "contract_type",
        recovery.coalesce_with_origin(recovery.contract_candidates()),
    )


@named_query
def page_salary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's salary from the salary field, falling back to the full page text.

    Many postings only mention the salary in free text. The amount is extracted from the first passage that matches
    a salary pattern; `found_by` is `field` or `text`.
    """
    return _extract_field_with_origin(
        spark, data_dir, "salary", recovery.extract_salary_with_origin()
    )


@named_query
def page_publication_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each posting's publication time, resolving relative dates against the fetch timestamp.

    "Il y a 3 jours" (3 days ago) is only meaningful relative to the fetch. A machine-readable timestamp takes
    precedence. The current time is never used, so reprocessing old pages is deterministic.
    """
    return _extract_field_with_origin(
        spark,
        data_dir,
        "publication_date",
        recovery.coalesce_with_origin(recovery.publication_date_candidates()),
    )


def _read_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_fields(read_repartitioned_table(spark, data_dir, "job_pages"))


def _extract_field_with_origin(
    spark: SparkSession, data_dir: str, field: str, value_with_origin: Column
) -> DataFrame:
    extracted = _read_page_fields(spark, data_dir).select(
        "page_id", value_with_origin.alias("found")
    )
    return extracted.select(
        "page_id", col("found.value").alias(field), "found.found_by"
    )
