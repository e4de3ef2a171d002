"""Validate a page's raw fields and recover missing or invalid values from its URL, body text or title.

These functions read the columns produced by `extract_fields`. Most return candidates in priority order,
keyed by source; `coalesce_candidates` and `coalesce_with_origin` select the first non-null one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    when,
)

from hirelake.functions.common import (
    array_literal,
    contains_any,
    first_matching_label,
    let,
    null_if_empty,
)
from hirelake.functions.dates import (
    RELATIVE_MARKER,
    format_iso_timestamp,
    parse_relative_timestamp,
)
from hirelake.functions.labels import contract_label
from hirelake.functions.salary import extract_salary_mention, salary_wording
from hirelake.functions.urls import company_slug, title_slug, slug_to_title

# Recognised cities as URL slugs, in order of precedence.
CITIES = (
    "paris",
    "lyon",
    "marseille",
    "toulouse",
    "nice",
    "nantes",
    "strasbourg",
    "montpellier",
    "bordeaux",
    "lille",
    "rennes",
    "reims",
    "toulon",
    "grenoble",
    "dijon",
    "angers",
    "nimes",
    "villeurbanne",
    "clermont-ferrand",
    "le-mans",
    "aix-en-provence",
    "saint-etienne",
    "saint-denis",
    "versailles",
    "montreuil",
    "nancy",
    "caen",
    "tourcoing",
    "nanterre",
    "avignon",
    "poitiers",
    "dunkerque",
    "saint-quentin-fallavier",
    "niort",
    "la-plaine-saint-denis",
)

# Cities that some pages show in place of a title: the 18 largest above, plus three more.
TITLE_CITIES = [*CITIES[:18], "clermont", "limoges", "tours"]

# Terms indicating that a field contains another field's value.
NON_LOCATION_TERMS = ("cdi", "cdd", "stage", "alternance", "type de contrat")
NON_CONTRACT_TERMS = ("prise de poste", "lieu", "salaire", "expérience")

# Keywords that identify a text snippet as a contract type.
CONTRACT_WORDS = (
    "cdi",
    "cdd",
    "stage",
    "alternance",
    "freelance",
    "intérim",
    "apprentissage",
)

# Contract types and their keywords in a title or URL, in order of precedence.
CONTRACT_HINTS = {
    "Alternance": ("alternance", "apprentissage"),
    "Stage": ("stage",),
    "CDD": ("cdd",),
    "CDI": ("cdi",),
    "Freelance": ("freelance", "indépendant"),
    "Intérim": ("intérim",),
}

# Gender markers such as "F/H", as they appear in titles derived from a URL slug.
GENDER_MARKERS = ("f h", "h f", "m f", "f m")

Candidates = Mapping[str, Column]

_DIGIT = r"\p{Nd}"


def coalesce_candidates(candidates: Candidates) -> Column:
    """Return the first non-null candidate value."""
    return coalesce(*candidates.values())


def coalesce_with_origin(candidates: Candidates) -> Column:
    """Return a struct of the first non-null candidate's `value` and its source name as `found_by`."""

    def tag_with_origin(name: str) -> Column:
        origin = lit(name).alias("found_by")
        return let(
            candidates[name],
            lambda value: when(isnotnull(value), struct(value.alias("value"), origin)),
        )

    return coalesce(*map(tag_with_origin, candidates))


def description_candidates() -> Candidates:
    """Return description candidates: the description selector's match, then a long page section."""
    return {
        "selector": col("marked_description"),
        "section": col("section_description"),
    }


def location_candidates() -> Candidates:
    """Return location candidates: the raw field if valid, then a known city in the URL, body text or title."""
    raw_location = col("location")
    url = lower("url")
    is_valid = (
        (length(raw_location) > 2)
        & ~raw_location.rlike(_DIGIT)
        & ~contains_any(lower(raw_location), NON_LOCATION_TERMS)
    )
    city_variants = list(
        dict.fromkeys(
            name for city in CITIES for name in (city, city.replace("-", " "))
        )
    )

    def find_city_after_label(label: str) -> Column:
        snippet = regexp_extract(
            lower("body_text"), rf"(?U){label}\s*:?\s*([^\n,]+)", 1
        )
        return _find_city_in_text(snippet, city_variants)

    title_tokens = when(col("title").contains("_"), split(lower("title"), "_"))
    return {
        "field": when(is_valid, raw_location),
        "url": _find_city_in_text(url, CITIES, after="[_/]"),
        "slug": _find_city_in_text(title_slug(url), CITIES),
        "text": coalesce(
            find_city_after_label("lieu"), find_city_after_label("localisation")
        ),
        "title": _find_city_in_array(title_tokens, CITIES),
    }


def contract_candidates() -> Candidates:
    """Return contract type candidates: the raw field if valid, then labelled body text, then title or URL keywords."""
    raw_contract_type = col("contract_type")
    snippet = regexp_extract(
        lower("body_text"), r"(?U)type de contrat\s*:?\s*([^\n]+)", 1
    )
    return {
        "field": when(
            ~contains_any(lower(raw_contract_type), NON_CONTRACT_TERMS),
            contract_label(raw_contract_type),
        ),
        "text": let(
            snippet,
            lambda text: when(contains_any(text, CONTRACT_WORDS), contract_label(text)),
        ),
        "title": first_matching_label(lower("title"), CONTRACT_HINTS),
        "url": first_matching_label(lower("url"), CONTRACT_HINTS),
    }


def extract_salary_with_origin() -> Column:
    """Extract the salary amount text from the raw field or else the body text, as a `coalesce_with_origin` struct."""
    salary_with_origin = coalesce_with_origin(
        {"field": col("salary"), "text": extract_salary_mention("body_text")}
    )
    return let(
        salary_with_origin,
        lambda salary: salary.withField("value", salary_wording(salary["value"])),
    )


def publication_date_candidates() -> Candidates:
    """Return date candidates. Relative dates resolve against `fetched_at`, or are discarded as unusable downstream."""
    return {
        "attribute": col("time_attribute"),
        "relative": format_iso_timestamp(
            parse_relative_timestamp("date_text", "fetched_at")
        ),
        "text": when(~lower("date_text").contains(RELATIVE_MARKER), col("date_text")),
    }


def with_repaired_fields(fields_df: DataFrame) -> DataFrame:
    """Replace `title`, `company` and `location` with their validated or recovered values."""
    recovered_df = fields_df.withColumns(
        {
            "location": coalesce_candidates(location_candidates()),
            "company": coalesce(
                "company", null_if_empty(slug_to_title(company_slug("url")))
            ),
            "slug_title": null_if_empty(slug_to_title(title_slug("url"))),
        }
    )
    cleaned_df = recovered_df.withColumn(
        "title", let(split(coalesce("title", "slug_title"), "_"), _join_without_codes)
    )
    title_is_city = lower("title").isin(TITLE_CITIES)
    slug_differs = lower("slug_title") != lower("title")
    repaired_cols = {
        "location": coalesce("location", when(title_is_city, col("title"))),
        "title": when(title_is_city & slug_differs, col("slug_title")).otherwise(
            col("title")
        ),
    }
    return cleaned_df.withColumns(repaired_cols).drop("slug_title")


def _join_without_codes(pieces: Column) -> Column:
    def is_title_token(token: Column) -> Column:
        is_code = (length(token) < 10) & token.rlike(_DIGIT)
        is_location = lower(token).eqNullSafe(lower("location"))
        return ~(contains_any(lower(token), GENDER_MARKERS) | is_code | is_location)

    title_tokens = F.filter(pieces, is_title_token)
    return when(array_size(title_tokens) > 0, array_join(title_tokens, " ")).otherwise(
        get(pieces, 0)
    )


def _find_city_in_text(text: Column, cities: Sequence[str], after: str = "") -> Column:
    """Return the first entry of `cities` that occurs in `text` immediately following the regex `after`."""
    return _find_city_in_array(
        regexp_extract_all(text, lit(f"{after}(?=({'|'.join(cities)}))"), 1), cities
    )


def _find_city_in_array(names: Column, cities: Sequence[str]) -> Column:
    return slug_to_title(get(array_intersect(array_literal(cities), names), 0))
