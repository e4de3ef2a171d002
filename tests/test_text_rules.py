"""Compare the optimized regexes with character-by-character reference implementations on random text."""

import re
import unicodedata
from random import Random

import pytest
from pyspark.sql.functions import lit, regexp_extract_all

from hirelake.functions.keywords import find_keywords, find_skills
from hirelake.functions.salary import (
    AMOUNT_PATTERN,
    PROSE_PATTERNS,
    salary_columns,
    extract_salary_mention,
    salary_wording,
)
from hirelake.functions.text import strip_markup, strip_symbols

# Letters (one above U+FFFF), a non-digit numeric character, a combining accent, an emoji, symbols and spaces.
CHARACTERS = "aaabbé\U0001d400²_́\U0001f6b2++..   "


def is_word_char(char):
    return char == "_" or (char != "" and unicodedata.category(char)[0] in "LN")


def term_matches_at(text, term, start):
    def is_boundary(index):
        return is_word_char(text[:index][-1:]) != is_word_char(text[index : index + 1])

    return (
        text.startswith(term, start)
        and is_boundary(start)
        and is_boundary(start + len(term))
    )


def find_terms_independently(text, terms):
    return [
        term
        for term in dict.fromkeys(terms)
        if any(term_matches_at(text, term, start) for start in range(len(text)))
    ]


def find_non_overlapping_terms(text, terms):
    start = 0
    while start < len(text):
        matched_term = next(
            (term for term in terms if term_matches_at(text, term, start)), None
        )
        if matched_term:
            yield matched_term
        start += len(matched_term) if matched_term else 1


def generate_random_texts(rng, alphabet, count, longest):
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, longest))) for _ in range(count)
    ]


def evaluate_columns(spark, texts, *columns):
    return (
        spark.createDataFrame([(text,) for text in texts], "text string")
        .select("text", *columns)
        .collect()
    )


@pytest.mark.parametrize("seed", range(6))
def test_terms_are_found_at_word_boundaries(spark, seed):
    rng = Random(seed)
    exclusive_terms, independent_terms = (
        generate_random_texts(rng, CHARACTERS, count, longest=4)
        for count in (5 * seed, 30)
    )
    texts = generate_random_texts(rng, CHARACTERS, 600, longest=25)
    columns = find_keywords("text", independent_terms), find_skills(
        "text", exclusive_terms, independent_terms
    )
    for text, keywords, skills in evaluate_columns(spark, texts, *columns):
        assert keywords == find_terms_independently(text, independent_terms), text
        assert skills == sorted(
            {*find_non_overlapping_terms(text, exclusive_terms), *keywords}
        ), text


def test_single_pass_cleaning_matches_stepwise_cleaning(spark):
    texts = generate_random_texts(
        Random(1), CHARACTERS + "<<>>\n\t  /,-", 5000, longest=20
    )
    for text, without_markup, without_symbols in evaluate_columns(
        spark, texts, strip_markup("text"), strip_symbols("text")
    ):
        untagged = re.sub("<.*?>", " ", text)
        cleaned = "".join(
            char if is_word_char(char) or char in "./,-" else " " for char in untagged
        )
        assert (without_markup, without_symbols) == (
            " ".join(untagged.split()),
            " ".join(cleaned.split()),
        ), text


def test_terms_are_found_at_end_of_long_texts(spark):
    texts = [
        ">" + filler * 200_000 + " SQL"
        for filler in ("mot ", " ", "<br>", "1 < 2 ", "é")
    ]
    rows = evaluate_columns(
        spark,
        texts,
        find_keywords(strip_markup("text")),
        find_skills(strip_symbols("text"), ["sql"], []),
    )
    assert [row[1:] for row in rows] == [(["sql"], ["sql"])] * len(texts)


def test_salary_captures_match_reference_patterns(spark):
    reference_patterns = [
        r"(\d+[\s\d]*[\d,.]*)\s*(?:[€$£]|euro)",
        r"salaire\s*:?\s*([^\n,.]+(?:\.\d+)?[€k\s]*)",
        r"r[ée]mun[ée]ration\s*:?\s*([^\n,.]+(?:\.\d+)?[€k\s]*)",
        r"(\d+[\s,.]*\d*\s*[€k]\s*(?:brut|net)?)\s*(?:par|/|\\)\s*(?:mois|an)",
        r"(\d+[\s,.]*\d*\s*[€k]\s*[à-]\s*\d+[\s,.]*\d*\s*[€k])",
    ]
    tokens = [
        *"11112222   \n,.€€k:-/",
        "k-3",
        "€ /an",
        "net",
        "par an",
        "euro",
        "salaire",
        "rémunération",
    ]
    capture_columns = (
        regexp_extract_all("text", lit(pattern), 1)
        for pattern in (AMOUNT_PATTERN, *PROSE_PATTERNS)
    )
    for text, *actual in evaluate_columns(
        spark,
        generate_random_texts(Random(2), tokens, 8000, longest=14),
        *capture_columns,
    ):
        assert [list(filter(None, matches)) for matches in actual] == [
            re.findall(pattern, text) for pattern in reference_patterns
        ], text


def test_salary_is_found_after_long_run_of_digits_or_spaces(spark):
    texts = [
        f"1{filler * 500_000} x 2000 € par mois" for filler in ("12", "1 ", "1,", "  ")
    ]
    rows = evaluate_columns(
        spark,
        texts,
        salary_columns("text")["min_salary"],
        extract_salary_mention("text"),
        salary_wording("text"),
    )
    assert [row[1:] for row in rows] == [(2000.0, "2000 €", "2000 €")] * len(texts)
