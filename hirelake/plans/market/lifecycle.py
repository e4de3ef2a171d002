"""Offer lifecycle analyses: change history, listing duration and employer profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    when,
)

from hirelake.catalog import named_query
from hirelake.functions.common import is_non_empty, matching_labels, empty_array_if_null
from hirelake.functions.dates import to_utc_date
from hirelake.functions.labels import contract_category
from hirelake.functions.text import fingerprint, name_key
from hirelake.operators.frames import union_all
from hirelake.operators.intervals import count_open_intervals
from hirelake.operators.ordered import (
    next_non_null,
    group_total,
    previous_non_null,
    running_total,
    split_skewed_groups,
    with_window_measures,
)
from hirelake.operators.ranking import collect_by_rank, top_per_group
from hirelake.sources.tables import current_offers, read_table
from hirelake.storage import pin

TRACKED_FIELDS = ("intitule", "description", "type_contrat", "salaire")

_CHRONOLOGICAL_ORDER = ["fetched_at", "sighting_id"]


def build_change_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 offer history, with one version per run of sightings with unchanged tracked fields."""
    fingerprinted = sightings.filter(is_non_empty("id")).withColumn(
        "description", fingerprint("description")
    )
    deduped = pin(
        fingerprinted.select("id", *_CHRONOLOGICAL_ORDER, *TRACKED_FIELDS).distinct()
    )
    return union_all(
        map(_build_versions, split_skewed_groups(deduped, ["id"], _CHRONOLOGICAL_ORDER))
    )


def get_offers_with_listing_dates(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return the current offers with the UTC dates of their first and last sighting."""
    date_aggs = {
        "first_day": to_utc_date(F.min("fetched_at")),
        "last_day": to_utc_date(F.max("fetched_at")),
    }
    return current_offers(sightings, *columns, **date_aggs)


def count_daily_listings(sightings: DataFrame) -> DataFrame:
    """Count listed, new and last-seen offers per day and contract category."""
    category_col = "contract_type_std"
    offers = get_offers_with_listing_dates(sightings, "type_contrat").withColumn(
        category_col, contract_category("type_contrat")
    )
    changes = count_open_intervals(offers, [category_col]).withColumnRenamed(
        "day", "changed_on"
    )
    next_change = lead("changed_on").over(
        Window.partitionBy(category_col).orderBy("changed_on")
    )
    intervals = changes.withColumn(
        "until", coalesce(date_sub(next_change, 1), "changed_on")
    )
    days = intervals.withColumn("day", explode(sequence("changed_on", "until")))
    is_forward_filled = col("day") > col("changed_on")
    return days.select(
        "day",
        category_col,
        when(is_forward_filled, col("open") - col("ended"))
        .otherwise(col("open"))
        .alias("listed"),
        when(is_forward_filled, 0).otherwise(col("started")).alias("appeared"),
        when(is_forward_filled, 0).otherwise(col("ended")).alias("last_seen"),
    ).filter("listed > 0")


def build_employer_profiles(sightings: DataFrame, max_titles: int = 3) -> DataFrame:
    """Compute each employer's offer count, permanent contract share, mean days listed, peak day and top titles."""
    listings = get_offers_with_listing_dates(
        sightings, "entreprise", "intitule", "type_contrat"
    )
    offers = pin(
        listings.withColumn("employer", name_key("entreprise.nom"))
        .drop("entreprise")
        .dropna(subset="employer")
    )
    totals = offers.groupBy("employer").agg(
        count("*").alias("offers"),
        (count_if(lower("type_contrat").contains("cdi")) / count("*")).alias(
            "cdi_share"
        ),
        avg(datediff("last_day", "first_day") + 1).alias("mean_days"),
    )
    peaks = (
        count_open_intervals(offers, ["employer"])
        .groupBy("employer")
        .agg(
            F.max("open").alias("peak_offers"),
            min_by("day", struct(-col("open"), "day")).alias("peak_day"),
        )
    )
    title_counts = (
        offers.dropna(subset="intitule").groupBy("employer", "intitule").count()
    )
    top_titles = (
        top_per_group(
            title_counts, ["employer"], [desc("count"), "intitule"], max_titles
        )
        .groupBy("employer")
        .agg(collect_by_rank("rank", "intitule").alias("top_titles"))
    )
    profiles = totals.join(peaks, "employer").join(top_titles, "employer", "left")
    return profiles.withColumn("top_titles", empty_array_if_null("top_titles"))


@named_query
def offer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every offer, with its validity period and the fields that changed.

    Offers are edited while listed, which the current state does not show. Title, description, contract and
    salary are tracked. Reverting to earlier values creates a new version, and the latest has a null `valid_to`.
    """
    return build_change_history(read_table(spark, data_dir, "api_offers"))


@named_query
def daily_offer_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, listed and last-seen offers per day and contract category.

    Collection can skip days, so an offer counts as listed on every UTC day from its first sighting to its last. Its
    category comes from its last sighting.
    """
    return count_daily_listings(read_table(spark, data_dir, "api_offers"))


@named_query
def employer_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hiring profile for each employer.

    Offer count, permanent contract share, mean days listed, peak day and top three titles distinguish steady
    recruiters from agencies and one-off campaigns. Employer names are trimmed and compared case-insensitively.
    """
    return build_employer_profiles(read_table(spark, data_dir, "api_offers"))


def _build_versions(part: DataFrame) -> DataFrame:
    """Start a version at each sighting that differs from the previous one. Each is valid until the next starts."""
    states = part.withColumns({"state": struct(*TRACKED_FIELDS), "one": lit(1)})
    with_previous = with_window_measures(
        states,
        ["id"],
        _CHRONOLOGICAL_ORDER,
        before=previous_non_null("state"),
        place=running_total("one"),
        size=group_total("one"),
    )
    versions = with_window_measures(
        with_previous.filter(~col("state").eqNullSafe(col("before"))),
        ["id"],
        _CHRONOLOGICAL_ORDER,
        version_no=running_total("one"),
        valid_to=next_non_null("fetched_at"),
        next_place=next_non_null("place"),
    )
    change_flags = {
        name: isnotnull("before") & ~col(name).eqNullSafe(col(f"before.{name}"))
        for name in TRACKED_FIELDS
    }
    return versions.select(
        "id",
        col("version_no").cast("int"),
        col("fetched_at").alias("valid_from"),
        "valid_to",
        (coalesce("next_place", col("size") + 1) - col("place")).alias("sightings"),
        matching_labels(change_flags).alias("changed"),
        "intitule",
        "type_contrat",
        "salaire",
    )
