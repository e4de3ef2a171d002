"""Whole-word keyword matching.

A term needs a word boundary at both ends: a letter, number or underscore on exactly one side. For example,
`ai` does not match in `délai`, and `c++` matches in `c++17` but not in `c++ et java`. Terms are combined into one
regular expression, so the text is scanned once unless overlapping terms require extra passes.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    concat,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
)

from hirelake.functions.common import ColumnOrName, array_literal, empty_if_null

# Technologies to extract from API offers: languages, frameworks, databases, cloud, data and operations.
TECHNOLOGY_KEYWORDS = (
    "python",
    "java",
    "javascript",
    "c++",
    "c#",
    "php",
    "ruby",
    "swift",
    "django",
    "flask",
    "spring",
    "react",
    "angular",
    "vue",
    "laravel",
    "sql",
    "postgresql",
    "mysql",
    "mongodb",
    "oracle",
    "sqlite",
    "aws",
    "azure",
    "gcp",
    "cloud",
    "data science",
    "machine learning",
    "deep learning",
    "ai",
    "big data",
    "devops",
    "docker",
    "kubernetes",
    "jenkins",
    "git",
    "ci/cd",
)

# Keywords with a dedicated 0/1 indicator column.
KEYWORD_FLAGS = {
    "has_python": "python",
    "has_java": "java",
    "has_javascript": "javascript",
    "has_sql": "sql",
    "has_aws": "aws",
    "has_machine_learning": "machine learning",
}

WORD_CHARACTERS = r"\p{L}\p{N}_"


def find_keywords(
    text: ColumnOrName, keywords: Iterable[str] = TECHNOLOGY_KEYWORDS
) -> Column:
    """Return the keywords found in `text` (case-insensitive), in the order of `keywords`."""
    terms = _distinct_terms(keyword.lower() for keyword in keywords)
    return array_intersect(
        array_literal(terms), _extract_matches(text, _overlapping_patterns(terms))
    )


def find_skills(
    text: ColumnOrName, exclusive_terms: Iterable[str], independent_terms: Iterable[str]
) -> Column:
    """Return the sorted, distinct terms found in `text`. Both term lists must be lower-case.

    `exclusive_terms` are matched left to right without overlap, so `power bi` suppresses the `bi` inside it.
    At the same position, the first listed term takes precedence. `independent_terms` are matched individually.
    """
    single_pass_terms = _distinct_terms(exclusive_terms)
    overlapping_terms = []
    exclusive_tokens = {
        token for term in single_pass_terms for token in _split_at_word_boundaries(term)
    }
    for term in _distinct_terms(independent_terms):
        # A single token that appears in no exclusive term cannot overlap one, so it can share the same regex pass.
        (
            single_pass_terms
            if _split_at_word_boundaries(term) == [term]
            and term not in exclusive_tokens
            else overlapping_terms
        ).append(term)
    patterns = _overlapping_patterns(overlapping_terms)
    if single_pass_terms:
        patterns.append(
            f"{_start_guard_pattern(single_pass_terms)}({_alternation_pattern(single_pass_terms)})"
        )
    return sort_array(array_distinct(_extract_matches(text, patterns)))


def _extract_matches(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    lowered = lower(empty_if_null(text))
    return concat(
        array_literal([]),
        *(regexp_extract_all(lowered, lit(pattern), 1) for pattern in patterns),
    )


def _overlapping_patterns(terms: Sequence[str]) -> list[str]:
    """Build the fewest regex patterns needed to find every term.

    A lookahead lets matches overlap, so only terms that can start at the same position, such as
    `sql` and `sql server`, need separate passes.
    """
    term_set = set(terms)
    terms_by_pass = defaultdict(list)
    for term in terms:
        terms_by_pass[
            sum(
                prefix in term_set
                for prefix in accumulate(_split_at_word_boundaries(term))
            )
        ].append(term)
    return [
        f"{_start_guard_pattern(group)}(?=({_alternation_pattern(group)}))"
        for group in terms_by_pass.values()
    ]


def _start_guard_pattern(terms: Sequence[str]) -> str:
    """Build two cheap lookarounds that skip positions inside an ASCII word or at a character that starts no term."""
    first_chars = sorted({term[0] for term in terms})
    symbols = re.escape(
        "".join(char for char in first_chars if not _is_word_char(char))
    )
    inside_word = f"[a-z](?![{symbols}])" if symbols else "[a-z]"
    return f"(?<!{inside_word})(?=[{re.escape(''.join(first_chars))}])"


def _alternation_pattern(terms: Sequence[str]) -> str:
    """Build an alternation that prefers earlier terms. Grouping by first character rules out most terms at once."""
    suffixes_by_char = defaultdict(list)
    for term in terms:
        suffixes_by_char[term[0]].append(re.escape(term[1:]) + _boundary_pattern(term))
    return "|".join(
        f"{re.escape(char)}(?:{'|'.join(suffixes)})"
        for char, suffixes in suffixes_by_char.items()
    )


def _boundary_pattern(term: str) -> str:
    """Build word-boundary assertions for both ends of a matched term. Unicode classes are slow, so these run last."""
    lookahead = "!" if _is_word_char(term[-1]) else "="
    lookbehind = "<!" if _is_word_char(term[0]) else "<="
    # Java lookbehind counts UTF-16 code units, and a supplementary character takes two.
    return f"(?{lookahead}[{WORD_CHARACTERS}])(?{lookbehind}[{WORD_CHARACTERS}]{{1,2}}{re.escape(term)})"


def _distinct_terms(terms: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(term for term in terms if term))


def _split_at_word_boundaries(term: str) -> list[str]:
    """Split a term at word boundaries, e.g. `ci/cd` into `ci`, `/` and `cd`."""
    return ["".join(chars) for _, chars in groupby(term, _is_word_char)]


def _is_word_char(char: str) -> bool:
    return char == "_" or unicodedata.category(char)[0] in "LN"
