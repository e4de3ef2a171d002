"""Row-level cleaning and standardisation of scraped postings.

Redelivered records are exact duplicates, so each named query deduplicates after selecting its output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from hirelake.catalog import named_query
from hirelake.functions.common import empty_if_null, length_violations
from hirelake.functions.dates import parse_instant
from hirelake.functions.labels import (
    contract_label,
    experience_band,
    posting_source,
    warehouse_contract,
)
from hirelake.functions.salary import salary_wording
from hirelake.functions.text import strip_symbols, without_placeholder
from hirelake.operators.dictionary import with_skills
from hirelake.plans.staging import is_rejected
from hirelake.sources.tables import read_table, read_repartitioned_table

TEXT_FIELDS = ("title", "company", "location", "description")

# Warehouse column length limits that a cleaned record can exceed.
RECORD_MAX_LENGTHS = {
    "title": 255,
    "company": 255,
    "location": 255,
    "url": 512,
    "source": 50,
}


def with_clean_texts(
    records: DataFrame, fields: tuple[str, ...] = TEXT_FIELDS
) -> DataFrame:
    """Strip markup and symbols from text fields. Missing values become empty strings."""
    return records.withColumns(
        {
            name: strip_symbols(empty_if_null(without_placeholder(name)))
            for name in fields
        }
    )


def with_standard_fields(records: DataFrame) -> DataFrame:
    """Standardise `contract_type`, `source` and `scraped_at`, and flag unparseable timestamps as `date_invalid`."""
    scraped_at = when(isnull("scraped_at"), col("collected_at")).otherwise(
        parse_instant("scraped_at")
    )
    standardised_columns = {
        "contract_type": warehouse_contract("contract_type"),
        "source": posting_source("source", "url"),
        "scraped_at": scraped_at,
    }
    return records.withColumns(standardised_columns).withColumn(
        "date_invalid", isnull("scraped_at")
    )


def with_description_skills(records: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Extract `skills` from the raw description. Cleaning it first would turn `c++` and `c#` into `c`."""
    return with_skills(records, without_placeholder("description"), skill_terms)


def prepare_records(records: DataFrame) -> DataFrame:
    """Clean, standardise and validate records for the warehouse, adding rejection `reasons`.

    Rejected records keep their raw values in `original` so they can be quarantined.
    """
    raw = records.withColumn("original", struct(*records.columns))
    validated = with_standard_fields(with_clean_texts(raw)).withColumn(
        "reasons", length_violations(RECORD_MAX_LENGTHS)
    )
    return validated.withColumn("original", when(is_rejected(), col("original")))


def accepted_records(prepared: DataFrame) -> DataFrame:
    """Return the cleaned records that passed validation."""
    return prepared.filter(~is_rejected()).drop("original", "reasons")


def get_rejected_records(prepared: DataFrame) -> DataFrame:
    """Return rejected records with their original values and rejection `reasons`."""
    return prepared.filter(is_rejected()).select("original.*", "reasons")


def read_records_with_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scraped records from `data_dir` and extract `skills` using its skill dictionary."""
    records = read_repartitioned_table(spark, data_dir, "web_postings")
    return with_description_skills(records, read_table(spark, data_dir, "skill_terms"))


@named_query
def web_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup and symbols from each record's title, company, location and description.

    The output matches what the warehouse stores: letters, numbers and basic punctuation. Missing values and
    placeholders become empty strings.
    """
    cleaned = with_clean_texts(
        read_repartitioned_table(spark, data_dir, "web_postings")
    )
    return cleaned.select("record_id", *TEXT_FIELDS).dropDuplicates(["record_id"])


@named_query
def web_record_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each record's contract type, source and scrape timestamp.

    Records from different scrapers must share one table. A missing source is inferred from the URL, and a missing
    timestamp defaults to `collected_at`. An unparseable timestamp becomes null and is flagged rather than imputed.
    """
    standardised = with_standard_fields(
        read_repartitioned_table(spark, data_dir, "web_postings")
    )
    return standardised.select(
        "record_id", "contract_type", "source", "scraped_at", "date_invalid"
    ).distinct()


@named_query
def web_skill_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract technical skills and languages from each record's description using the skill dictionary.

    Terms are matched as whole words in the raw text. When technical terms overlap, the leftmost match wins, with
    ties broken by dictionary order.
    """
    return (
        read_records_with_skills(spark, data_dir)
        .select("record_id", "skills")
        .distinct()
    )


@named_query
def web_contract_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's French or English contract type to one of the scraper's labels.

    The first label with a substring match wins. Unrecognised values are preserved so that new contract types
    show up in reports.
    """
    records = read_table(spark, data_dir, "web_postings")
    return records.select(
        "record_id", contract_label("contract_type").alias("contract_label")
    ).distinct()


@named_query
def web_experience_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's experience text to a years-of-experience band.

    Bands allow free-text values to be aggregated. The first band with a substring match wins, and unrecognised
    values are preserved.
    """
    records = read_table(spark, data_dir, "web_postings")
    return records.select(
        "record_id", experience_band("experience").alias("experience_band")
    ).distinct()


@named_query
def web_salary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the amount from each record's salary text, expanding single amounts abbreviated in thousands.

    The result is still a string, but short enough to display and parse. Ranges are left as written, and values
    without an amount are only trimmed.
    """
    records = read_table(spark, data_dir, "web_postings")
    return records.select(
        "record_id", salary_wording("salary").alias("salary_text")
    ).distinct()
