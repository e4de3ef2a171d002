"""API offer enrichment: text cleaning, salary parsing, classification and keyword extraction.

Redelivered sightings are exact duplicates, so each named query deduplicates after selecting its output columns.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_size, col

from hirelake.catalog import named_query
from hirelake.functions.common import ColumnOrName
from hirelake.functions.dates import parse_date_prefix
from hirelake.functions.keywords import (
    KEYWORD_FLAGS,
    TECHNOLOGY_KEYWORDS,
    find_keywords,
)
from hirelake.functions.labels import contract_category, experience_level
from hirelake.functions.salary import salary_columns, yearly_pay
from hirelake.functions.text import strip_markup
from hirelake.sources.tables import read_repartitioned_table

TEXT_FIELDS = ("intitule", "description", "lieu", "entreprise")
CLEAN_COLUMNS = tuple(f"{name}_clean" for name in TEXT_FIELDS)
DATE_COLUMNS = ("date_creation", "date_actualisation")
SALARY_COLUMNS = ("min_salary", "max_salary", "salary_periodicity", "currency")
CATEGORY_COLUMNS = ("contract_type_std", "experience_level")


def flat_sightings(sightings: DataFrame) -> DataFrame:
    """Flatten the location and employer structs to strings, matching the offers read from files."""
    return sightings.withColumns(
        {"lieu": col("lieu_travail.libelle"), "entreprise": col("entreprise.nom")}
    )


def with_clean_fields(offers: DataFrame) -> DataFrame:
    """Add a `_clean` column for each text field and parse both date columns as dates."""
    clean_columns = {f"{name}_clean": strip_markup(name) for name in TEXT_FIELDS}
    return offers.withColumns(
        {**clean_columns, **{name: parse_date_prefix(name) for name in DATE_COLUMNS}}
    )


def with_salary(offers: DataFrame) -> DataFrame:
    """Add the four columns parsed from the salary text."""
    return offers.withColumns(salary_columns("salaire"))


def with_yearly_pay(offers: DataFrame) -> DataFrame:
    """Add the salary columns and `pay`, normalized to euros per year so that offers are comparable."""
    return with_salary(offers).withColumn("pay", yearly_pay(*map(col, SALARY_COLUMNS)))


def with_categories(offers: DataFrame) -> DataFrame:
    """Add the standard contract category and the experience level."""
    return offers.withColumns(
        {
            "contract_type_std": contract_category("type_contrat"),
            "experience_level": experience_level("description"),
        }
    )


def with_keywords(
    df: DataFrame, text: ColumnOrName, keywords: Iterable[str] = TECHNOLOGY_KEYWORDS
) -> DataFrame:
    """Add `extracted_keywords`, `keyword_count` and the 0/1 keyword flags from a cleaned text column."""
    keywords_col = "extracted_keywords"
    flags = {
        flag: array_contains(keywords_col, keyword).cast("int")
        for flag, keyword in KEYWORD_FLAGS.items()
    }
    extracted = df.withColumn(keywords_col, find_keywords(text, keywords))
    return extracted.withColumns({"keyword_count": array_size(keywords_col), **flags})


def enrich_offers(
    offers: DataFrame, keywords: Iterable[str] = TECHNOLOGY_KEYWORDS
) -> DataFrame:
    """Add cleaned fields, salary, categories and keywords to flattened offers in one pass, without a shuffle."""
    return with_keywords(
        with_categories(with_salary(with_clean_fields(offers))),
        "description_clean",
        keywords,
    )


@named_query
def api_offer_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup from each sighting's text fields and parse its dates.

    Offers arrive as plain text or HTML, and downstream steps need one format. Tags and repeated whitespace collapse to
    single spaces. Dates are parsed from the start of the string, ignoring any time zone; invalid values become null.
    """
    cleaned = with_clean_fields(
        flat_sightings(read_repartitioned_table(spark, data_dir, "api_offers"))
    )
    return cleaned.select(
        "sighting_id", "id", *CLEAN_COLUMNS, *DATE_COLUMNS
    ).dropDuplicates(["sighting_id"])


@named_query
def api_salary_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sighting's minimum and maximum salary, periodicity and currency.

    Salaries are free text and must be parsed before they can be compared. The first two amounts followed by a
    currency form the range. The periodicity defaults to monthly and the currency to euros.
    """
    return (
        with_salary(read_repartitioned_table(spark, data_dir, "api_offers"))
        .select("sighting_id", *SALARY_COLUMNS)
        .distinct()
    )


@named_query
def api_offer_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sighting by contract category and experience level.

    Employers enter both as free text, while reports need a few fixed categories. The category is derived from the
    contract code and the level from the description, using the mappings in `functions.labels`.
    """
    return (
        with_categories(read_repartitioned_table(spark, data_dir, "api_offers"))
        .select("sighting_id", *CATEGORY_COLUMNS)
        .distinct()
    )


@named_query
def api_keyword_flags(
    spark: SparkSession, data_dir: str, keywords: Iterable[str] = TECHNOLOGY_KEYWORDS
) -> DataFrame:
    """Extract technology keywords from each sighting's description, with flags for the six main ones.

    The flags let analysts filter by technology without a text search. Keywords are matched as whole words in the
    cleaned description and returned in the order of `keywords`.
    """
    flagged = with_keywords(
        read_repartitioned_table(spark, data_dir, "api_offers"),
        strip_markup("description"),
        keywords,
    )
    return flagged.select(
        "sighting_id", "extracted_keywords", "keyword_count", *KEYWORD_FLAGS
    ).distinct()
