"""Reports on scraped postings: employer activity and a dry-run summary of loading the raw files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    lit,
    nullif,
    trim,
    when,
    zeroifnull,
)

from hirelake.catalog import named_query
from hirelake.functions.common import null_if_empty
from hirelake.functions.labels import contract_label
from hirelake.lake import Lake, generate_batch_id
from hirelake.operators.frames import union_all
from hirelake.operators.ranking import count_values_by_section, top_per_group
from hirelake.plans.web.clean import prepare_records, with_description_skills
from hirelake.plans.web.etl import SOURCE_FOLDERS
from hirelake.schemas import PLACEHOLDERS
from hirelake.sinks.files import publish_report
from hirelake.sources.posting_files import open_posting_files, read_postings
from hirelake.sources.tables import get_latest_postings, read_table
from hirelake.storage import pin


def build_employer_report(
    records: DataFrame, skill_terms: DataFrame, top_n: int = 10
) -> DataFrame:
    """Count postings by `section` and `item`: top companies, locations and skills, all contract types, and totals."""
    postings = get_latest_postings(
        records, "company", "location", "contract_type", "description"
    )
    sections = {
        "company": array(_null_if_missing("company")),
        "location": array(_null_if_missing("location")),
        "skill": col("skills"),
        "contract": array(contract_label("contract_type")),
    }
    counts = pin(
        count_values_by_section(
            with_description_skills(postings, skill_terms), sections
        )
    )
    is_contract = col("section") == "contract"
    totals = counts.agg(
        zeroifnull(F.sum(when(is_contract, col("n")))).alias("total_postings"),
        count_if(col("section") == "company").alias("total_companies"),
    )
    return union_all(
        [
            top_per_group(
                counts.filter(~is_contract), ["section"], [desc("n"), "item"], top_n
            ).drop("rank"),
            counts.filter(is_contract),
            totals.unpivot([], None, "item", "n").withColumn("section", lit("summary")),
        ]
    )


def summarise_batch(
    files: DataFrame, skill_terms: DataFrame, source: str, top_n: int = 10
) -> DataFrame:
    """Dry-run a source's load: count postings and the top contract types, sources, skills and rejection reasons."""
    postings = read_postings(open_posting_files(files, SOURCE_FOLDERS[source]))
    sections = {
        "total": array(lit("postings")),
        "contract": array("contract_type"),
        "source": array("source"),
        "skill": col("skills"),
        "rejected": col("reasons"),
    }
    counts = count_values_by_section(
        prepare_records(with_description_skills(postings, skill_terms)), sections
    )
    return top_per_group(counts, ["section"], [desc("n"), "item"], top_n).drop("rank")


@named_query
def web_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cleaned contents of the raw job board and agency files without loading them.

    Run this before a load to preview the incoming data and rejection reasons. Each `feed` has up to ten
    items per section.
    """
    files = read_table(spark, data_dir, "lake_files")
    skill_terms = read_table(spark, data_dir, "skill_terms")
    return union_all(
        summarise_batch(files, skill_terms, source).select(
            lit(source).alias("feed"), "*"
        )
        for source in SOURCE_FOLDERS
    )


@named_query
def web_employer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scraped postings by employer, location, contract type and skill.

    Shows who is hiring on the job board without requiring a warehouse load. Only the latest record for each URL is
    counted. The report is also written to a timestamped path.
    """
    report = build_employer_report(
        read_table(spark, data_dir, "web_postings"),
        read_table(spark, data_dir, "skill_terms"),
    )
    return publish_report(report, Lake.fresh(spark), f"employers/{generate_batch_id()}")


def _null_if_missing(field: str) -> Column:
    return nullif(null_if_empty(trim(field)), lit(PLACEHOLDERS[field]))
