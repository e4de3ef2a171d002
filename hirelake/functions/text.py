"""Column functions for cleaning and comparing free text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    rlike,
    sha2,
    substring,
    translate,
    trim,
    when,
)

from hirelake.functions.common import ColumnOrName, null_if_empty
from hirelake.schemas import PLACEHOLDERS

# Matches a tag, or the rest of the line if the tag is unclosed. Consuming that remainder keeps matching linear.
_TAG_OR_UNCLOSED_TAG = r"<(?:[^>\n]*>|(?<=(<))([^>\n]*))"

# Skips letters and single spaces before a letter, which make up most text and need no replacement.
_NOT_PLAIN_PROSE = r"(?!\p{L})(?! \p{L})"

_SHA256_HEX_LENGTH = 64


def strip_markup(text: ColumnOrName) -> Column:
    """Collapse each run of tags and whitespace into one space, preserving HTML entities, case and accents."""
    return trim(regexp_replace(_strip_tags(text), rf"(?U){_NOT_PLAIN_PROSE}\s+", " "))


def strip_symbols(text: ColumnOrName) -> Column:
    """Like `strip_markup`, but keep only letters, numbers and the characters `_ . / , -`."""
    return trim(
        regexp_replace(
            _strip_tags(text), rf"{_NOT_PLAIN_PROSE}[^\p{{L}}\p{{N}}_./,-]+", " "
        )
    )


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's `trim` only removes ASCII spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return rlike(text, lit(r"(?U)\A\s*+\z"))


def without_placeholder(field: str) -> Column:
    """Replace the scraper's "not available" placeholder with null in a job posting field."""
    return nullif(field, lit(PLACEHOLDERS[field]))


def name_key(text: ColumnOrName) -> Column:
    """Trim and lowercase a name, returning null if the result is empty."""
    return lower(null_if_empty(trim(text)))


def fold(text: ColumnOrName) -> Column:
    """Normalise text to lowercase ASCII words so that spellings from different sources compare equal."""
    accented, unaccented = _build_accent_mapping()
    normalised = regexp_replace(
        translate(lower(text), accented, unaccented), r"\p{Mn}", ""
    )
    return trim(regexp_replace(normalised, "[^a-z0-9]+", " "))


def shorten(text: ColumnOrName, length: int) -> Column:
    """Truncate text for display, appending an ellipsis if it exceeds `length`."""
    return concat(
        substring(text, 1, length), when(F.length(text) > length, "...").otherwise("")
    )


def to_filename_part(text: ColumnOrName) -> Column:
    """Replace spaces with underscores for use in a file name."""
    return replace(text, lit(" "), lit("_"))


def fingerprint(text: ColumnOrName) -> Column:
    """Return a compact key for equality checks: the text itself if short, otherwise the SHA-256 of the full text."""
    digest = when(octet_length(text) >= _SHA256_HEX_LENGTH, sha2(text, 256))
    return coalesce(digest, text)


def _strip_tags(text: ColumnOrName) -> Column:
    """Replace tags with spaces. A line with an unclosed tag may also gain a space, which callers trim or collapse."""
    return coalesce(
        when(
            contains(text, lit(">")),
            regexp_replace(text, _TAG_OR_UNCLOSED_TAG, "$1$2 "),
        ),
        text,
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the accented letters that decompose to a-z under NFD, and their corresponding base letters."""
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, 0x2200)
    }
    accent_map = {char: base for char, base in base_chars.items() if "a" <= base <= "z"}
    return "".join(accent_map), "".join(accent_map.values())
