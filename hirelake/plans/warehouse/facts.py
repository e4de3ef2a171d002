"""Fact table of skill mentions from the API and the job board."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from hirelake.catalog import named_query
from hirelake.lake import Lake
from hirelake.operators.frames import unnest
from hirelake.operators.numbering import highest_id, with_new_ids
from hirelake.plans.web.clean import with_description_skills
from hirelake.schemas import API_SOURCE, BOARD_SOURCE
from hirelake.sinks.table import Table
from hirelake.sources.tables import get_latest_postings, first_offers, read_table

FACTS_SCHEMA = (
    "source string, job_key string, skill string, id bigint, etl_timestamp timestamp"
)
FACT_KEY = ["source", "job_key", "skill"]


def skill_facts_table(lake: Lake) -> Table:
    """Return the skill fact table, which has one row per source, job and skill."""
    return Table(lake.spark, lake.warehouse("job_skill_facts"), FACTS_SCHEMA)


def load_skill_facts(
    api_offers: DataFrame, web_postings: DataFrame, skill_terms: DataFrame, lake: Lake
) -> Table:
    """Append skill mentions that are not yet in the fact table. Existing rows keep their ids."""
    offers = first_offers(api_offers, "description").select(
        lit(API_SOURCE), "id", "description"
    )
    postings = get_latest_postings(web_postings, "description").select(
        lit(BOARD_SOURCE), "url", "description"
    )
    enriched = with_description_skills(
        offers.union(postings).toDF("source", "job_key", "description"), skill_terms
    )
    facts = unnest(enriched, "skills", "skill").select(FACT_KEY)

    table = skill_facts_table(lake)
    existing = table.read()
    new_facts = with_new_ids(
        facts.join(existing, FACT_KEY, "left_anti"), FACT_KEY, highest_id(existing)
    )
    table.append(new_facts.withColumn("etl_timestamp", current_timestamp()))
    return table


@named_query
def job_skill_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the skill fact table from API offers and scraped postings, and return its rows.

    Both sources use the same skill dictionary, so their skill demand is comparable. Each row represents one skill in
    one offer or posting, and its id is stable across runs.
    """
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("api_offers", "web_postings", "skill_terms")
    )
    return load_skill_facts(*inputs, Lake.fresh(spark)).read()
