"""Normalise contract, experience, source and remote-work text to standard labels.

Each lookup table maps a label to its keywords. The first label with a keyword contained
in the text is used, so the order of the entries matters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnull,
    lit,
    lower,
    nullif,
    substr,
    substring,
    upper,
)

from hirelake.functions.common import ColumnOrName, empty_if_null, first_matching_label
from hirelake.schemas import AGENCY_SOURCE, BOARD_SOURCE, PLACEHOLDERS

# Contract categories for API offers.
CONTRACT_CATEGORIES = {
    "CDI": ("cdi",),
    "CDD": ("cdd",),
    "INTERIM": ("intérim", "interim"),
    "APPRENTICESHIP": ("apprentissage",),
    "INTERNSHIP": ("stage",),
    "FREELANCE": ("freelance", "indépendant"),
    "PART_TIME": ("temps partiel",),
    "FULL_TIME": ("temps plein",),
}

# Contract types for the warehouse jobs table, matched against upper-cased text.
WAREHOUSE_CONTRACTS = {
    "CDI": ("CDI",),
    "CDD": ("CDD",),
    "STAGE": ("STAGE",),
    "ALTERNANCE": ("ALTERNANCE", "APPRENTISSAGE"),
    "FREELANCE": ("FREELANCE", "INDEPENDANT"),
    "INTERIM": ("INTERIM",),
}

# The scraper's contract labels, with their French and English keywords.
CONTRACT_LABELS = {
    "CDI": ("cdi", "permanent", "indéterminé", "indetermine", "indefinite"),
    "CDD": ("cdd", "fixed", "déterminé", "determine", "temporary"),
    "Stage": ("stage", "intern"),
    "Freelance": ("freelance", "indépendant", "independant", "contractor"),
    "Alternance": ("alternance", "apprentissage", "apprenticeship", "alternating"),
    "Temps partiel": ("temps partiel", "part time", "part-time"),
    "VDI": ("vdi", "vendeur"),
}

# Experience levels extracted from job descriptions.
EXPERIENCE_LEVELS = {
    "ENTRY": ("débutant", "junior", "0-2 ans", "0 à 2 ans"),
    "MID": ("confirmé", "2-5 ans", "2 à 5 ans", "3 ans"),
    "SENIOR": ("senior", "5-10 ans", "5 à 10 ans", "expérimenté"),
    "EXPERT": ("expert", "+ de 10 ans", "plus de 10 ans"),
}

# Bands for the experience field of a scraped posting.
EXPERIENCE_BANDS = {
    "Junior (< 1 an)": ("junior", "débutant", "< 1 an"),
    "1-2 ans": ("1 an", "1-2"),
    "2-3 ans": ("2 ans", "2-3"),
    "3-5 ans": ("3 ans", "3-5"),
    "5-10 ans": ("5 ans", "5-10"),
    "Senior (> 10 ans)": ("10 ans", "> 10", "senior"),
}

# URL substrings that identify a posting's source.
SOURCE_HOSTS = {AGENCY_SOURCE: ("emploi-public",), BOARD_SOURCE: ("jobboard",)}

# Remote-work policies extracted from job descriptions.
REMOTE_POLICIES = {
    "ON_SITE": (
        "pas de télétravail",
        "sans télétravail",
        "télétravail non autorisé",
        "no remote",
    ),
    "FULL_REMOTE": (
        "télétravail total",
        "télétravail complet",
        "100% télétravail",
        "full remote",
        "fully remote",
    ),
    "HYBRID": ("télétravail", "travail hybride", "remote"),
}


def contract_category(text: ColumnOrName) -> Column:
    """Categorise an API offer's contract, returning OTHER for unrecognised values and UNKNOWN for null."""
    return (
        first_matching_label(lower(text), CONTRACT_CATEGORIES)
        .when(isnull(text), "UNKNOWN")
        .otherwise("OTHER")
    )


def warehouse_contract(text: ColumnOrName) -> Column:
    """Map a scraped posting's contract text to the warehouse contract type."""
    matched_label = first_matching_label(upper(text), WAREHOUSE_CONTRACTS)
    return matched_label.when(_is_contract_missing(text), "NON SPECIFIE").otherwise(
        "AUTRE"
    )


def contract_label(text: ColumnOrName) -> Column:
    """Map contract text to the scraper's label. Unrecognised values are capitalised and passed through."""
    lowered = lower(text)
    capitalised = concat(upper(substring(lowered, 1, 1)), substr(lowered, lit(2)))
    matched_label = first_matching_label(lowered, CONTRACT_LABELS)
    return matched_label.when(
        _is_contract_missing(text), "Type de contrat non spécifié"
    ).otherwise(capitalised)


def experience_level(description: ColumnOrName) -> Column:
    """Extract the required experience level from a job description."""
    return first_matching_label(lower(description), EXPERIENCE_LEVELS).otherwise(
        "NOT_SPECIFIED"
    )


def experience_band(text: ColumnOrName) -> Column:
    """Map experience text to a band. Unrecognised values pass through unchanged, and the placeholder becomes null."""
    band = first_matching_label(lower(text), EXPERIENCE_BANDS)
    return coalesce(band, nullif(text, lit(PLACEHOLDERS["experience"])))


def posting_source(source: ColumnOrName, url: ColumnOrName) -> Column:
    """Return the posting's source, inferring it from the URL when null."""
    return coalesce(
        source, first_matching_label(lower(url), SOURCE_HOSTS).otherwise("AUTRE")
    )


def remote_policy(description: ColumnOrName) -> Column:
    """Extract the remote-work policy from a job description, or null if none is mentioned."""
    return first_matching_label(lower(description), REMOTE_POLICIES)


def _is_contract_missing(text: ColumnOrName) -> Column:
    return empty_if_null(text).isin("", PLACEHOLDERS["contract_type"])
