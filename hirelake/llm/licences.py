"""Detect licence notices anywhere in a text by sentence matching, without a shuffle.

Based on German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010): each sentence is normalised and mapped to the IDs of
the patterns it matches, and the resulting ID sequence is matched against ordered rules.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from hirelake.functions.common import (
    array_literal,
    contains_any,
    matching_labels,
    let,
    empty_array_if_null,
)
from hirelake.llm.licence_rules import (
    CATEGORIES,
    CLAUSE_PATTERNS,
    NEGATION_PATTERN,
    LEGAL_KEYWORDS,
    LICENCE_NAME_PATTERNS,
    RULES,
    SHORT_NAME_PATTERN,
    UNKNOWN_LICENCE_PATTERN,
)

UNKNOWN = "unknown"

# Sentence-ending punctuation (except the period in "v. 2.0"), or a line that is blank apart from comment markers.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s++|\n[ \t\r*#/;-]*+\n"

# Clauses that neither grant nor restrict any rights on their own.
_IGNORABLE_CLAUSES = ("copyright", "or-later", "as-is")


def scan_licences(documents: DataFrame) -> DataFrame:
    """Detect the licences in each document's `text`, returning one row per input row.

    The output has `doc_id`, the ordered IDs of the licence `sentences`, the sorted `licences` detected,
    and the most restrictive `category` among them. `needs_review` flags licence wording that no rule
    matched. If no licence is detected, the category is "unknown" for flagged rows and "none" otherwise.
    Rows are processed independently, so duplicate rows and null IDs need no special handling.
    """
    classified = documents.select(
        "doc_id", empty_array_if_null(_sentence_ids(col("text"))).alias("sentences")
    )
    matched = classified.withColumn(
        "match", when(size("sentences") > 0, _apply_rules("sentences"))
    )
    unmatched_ids = array_except(
        split("match.rest", "[<>|]+"), array_literal(["", *_IGNORABLE_CLAUSES])
    )
    results = matched.withColumns(
        {
            "licences": empty_array_if_null(
                array_sort(array_distinct("match.licences"))
            ),
            "needs_review": size(empty_array_if_null(unmatched_ids)) > 0,
        }
    )
    strictest_first = (
        when(_has_licence(pattern), name)
        for name, pattern in reversed(CATEGORIES.items())
    )
    category = coalesce(
        *strictest_first, when(col("needs_review"), UNKNOWN).otherwise("none")
    )
    return results.select(
        "doc_id", "licences", category.alias("category"), "needs_review", "sentences"
    )


def _sentence_ids(text: Column) -> Column:
    """Return the IDs of a text's licence sentences, or null if it contains no legal keyword."""
    candidates = F.filter(split(text, _SENTENCE_END), _has_legal_keyword)
    ids = flatten(
        transform(
            candidates,
            lambda sentence: let(_normalise_sentence(sentence), _classify_sentence),
        )
    )
    return when(_has_legal_keyword(text), ids)


def _has_legal_keyword(text: Column) -> Column:
    return let(
        lower(text),
        lambda lowered: contains_any(lowered, LEGAL_KEYWORDS)
        | lowered.rlike(SHORT_NAME_PATTERN),
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise to lowercase words and version numbers, stripping line breaks, comment markers and punctuation."""
    standardised = regexp_replace(
        regexp_replace(lower(sentence), "licenc", "licens"), "©", " copyright "
    )
    without_periods = regexp_replace(standardised, r"(?<!\d)\.|\.(?!\d)", " ")
    return trim(regexp_replace(without_periods, r"[^\p{L}\d.]++", " "))


def _classify_sentence(sentence: Column) -> Column:
    name_ids = matching_labels(
        {
            f"names-{name}": sentence.rlike(pattern)
            for name, pattern in LICENCE_NAME_PATTERNS.items()
        }
    )
    clause_ids = matching_labels(
        {name: sentence.rlike(pattern) for name, pattern in CLAUSE_PATTERNS.items()}
    )
    known_ids = concat(
        empty_array_if_null(when(~sentence.rlike(NEGATION_PATTERN), name_ids)),
        clause_ids,
    )
    fallback_ids = matching_labels({UNKNOWN: sentence.rlike(UNKNOWN_LICENCE_PATTERN)})
    return let(known_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback_ids))


def _apply_rules(sentences_col: str) -> Column:
    """Apply the rules in order, returning the matched `licences` and the unmatched `rest`, serialised as `<id><id>`."""

    def make_state(remaining: Column, licences: Column) -> Column:
        return struct(remaining.alias("rest"), licences.alias("licences"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        licence, pattern = rule[0], rule[1]
        # Replace each match with "|" so the sentences on either side do not become adjacent.
        matched = make_state(
            regexp_replace(acc["rest"], pattern, "|"),
            array_append(acc["licences"], licence),
        )
        return when(regexp_like(acc["rest"], pattern), matched).otherwise(acc)

    rules = array_literal(
        ([licence, _rule_pattern(rule)] for licence, rule in RULES), "array<string>"
    )
    serialised = concat(lit("<"), array_join(sentences_col, "><"), lit(">"))
    # "All rights reserved" is boilerplate when it appears between a copyright line and a licence name.
    sequence = replace(
        serialised, lit("<copyright><reserved><names-"), lit("<copyright><names-")
    )
    return aggregate(
        rules, make_state(sequence, array().cast("array<string>")), apply_rule
    )


def _rule_pattern(rule: str) -> str:
    return "".join(
        f"(?:<{re.escape(token.rstrip('?'))}>){'?' * token.endswith('?')}"
        for token in rule.split()
    )


def _has_licence(pattern: str) -> Column:
    return exists("licences", lambda name: name.rlike(pattern))
