"""Dictionary-based term matching on text columns.

A small dictionary is inlined into an expression, which avoids a shuffle. A larger one is joined
to the texts on token n-grams or phrase prefixes. Both strategies give the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    array_union,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    contains,
    explode,
    flatten,
    format_string,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from hirelake.functions.common import (
    ColumnOrName,
    array_literal,
    empty_if_null,
    is_non_empty,
    empty_array_if_null,
)
from hirelake.functions.keywords import WORD_CHARACTERS, find_skills
from hirelake.functions.text import fingerprint
from hirelake.operators.balance import collect_if_small

# A token is the text between two word boundaries: a run of either word or non-word characters.
_TOKEN_PATTERN = f"[{WORD_CHARACTERS}]++|[^{WORD_CHARACTERS}]++"

# Phrases are joined to texts on a prefix of this length, then compared in full.
_JOIN_PREFIX_LENGTH = 6


def with_skills(df: DataFrame, text: ColumnOrName, skill_terms: DataFrame) -> DataFrame:
    """Add `skills`: the sorted, distinct, lowercased terms that occur in `text` as whole words.

    Matches of kind `tech` do not overlap: the lowest `term_id` takes precedence at each position and
    suppresses matches that start inside it. Terms of kind `language` are matched independently.
    """
    terms = skill_terms.filter(
        is_non_empty("term") & col("kind").isin("tech", "language")
    ).select(
        "term_id",
        lower("term").alias("term"),
        (col("kind") == "tech").alias("competes"),
    )
    term_rows = collect_if_small(terms)
    if term_rows is None:
        return _search_distinct_texts(
            df, text, "skills", lambda texts: _match_skills_by_join(texts, terms)
        )
    term_rows.sort(key=lambda row: row.term_id)
    exclusive_terms = [row.term for row in term_rows if row.competes]
    independent_terms = [row.term for row in term_rows if not row.competes]
    return df.withColumn(
        "skills", find_skills(text, exclusive_terms, independent_terms)
    )


def with_phrases(df: DataFrame, columns: list[str], phrases: DataFrame) -> DataFrame:
    """Add `phrases`: the lowercase `phrase` values that occur as substrings of any of `columns`.

    Matching is case-insensitive, and the empty phrase matches every row.
    """
    phrase_rows = collect_if_small(phrases)
    if phrase_rows is None:
        for name in columns:
            df = _search_distinct_texts(
                df,
                name,
                f"_in_{name}",
                lambda texts: _match_phrases_by_join(texts, phrases),
            )
        matches = [f"_in_{name}" for name in columns]
        return df.withColumn("phrases", array_distinct(concat(*matches))).drop(*matches)

    # Phrases are lowercase, so an uppercase separator prevents matches across column boundaries.
    text = concat_ws("X", *(lower(name) for name in columns))
    phrase_array = array_literal(sorted({row.phrase for row in phrase_rows}))
    matches = transform(
        array(text),
        lambda joined: F.filter(phrase_array, lambda phrase: contains(joined, phrase)),
    )
    return df.withColumn("phrases", flatten(matches))


def _search_distinct_texts(
    df: DataFrame,
    text: ColumnOrName,
    output_col: str,
    search: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run `search` on deduplicated (`_text_key`, `text`) rows and join its `found` array back as `output_col`."""
    lowercased = lower(empty_if_null(text))
    keyed = df.withColumn("_text_key", fingerprint(lowercased))
    matches = search(
        keyed.select("_text_key", lowercased.alias("text")).distinct()
    ).withColumnRenamed("found", "_found")
    return (
        keyed.join(matches, "_text_key", "left")
        .withColumn(output_col, empty_array_if_null("_found"))
        .drop("_text_key", "_found")
    )


def _match_skills_by_join(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Match terms, which span whole tokens, by joining on each text's token n-grams of every term length."""

    def tokenize(text: ColumnOrName) -> Column:
        return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)

    # Strip leading and trailing non-word characters, which have no word boundary on their outer side.
    trimmed = regexp_replace(
        "text", rf"\A[^{WORD_CHARACTERS}]++|[^{WORD_CHARACTERS}]++\z", ""
    )
    ngram_sizes = terms.agg(collect_set(array_size(tokenize("term")))).scalar()
    ngrams = transform(
        "pieces",
        lambda _, start: array_join(F.slice("pieces", start + 1, col("width")), ""),
    )
    matches = (
        texts.select(
            "_text_key", tokenize(trimmed).alias("pieces"), ngram_sizes.alias("widths")
        )
        .withColumn("width", explode("widths"))
        .select("_text_key", "width", posexplode(ngrams).alias("start", "term"))
        .join(
            terms.withColumn("width", array_size(tokenize("term"))), ["term", "width"]
        )
    )
    matches_by_text = matches.groupBy("_text_key").agg(
        collect_list(
            when(col("competes"), struct("start", "term_id", "width", "term"))
        ).alias("rivals"),
        collect_set(when(~col("competes"), col("term"))).alias("others"),
    )

    def add_if_no_overlap(acc: Column, match: Column) -> Column:
        skills = array_union(acc["found"], array(match["term"]))
        updated_acc = struct(
            (match["start"] + match["width"]).alias("next"), skills.alias("found")
        )
        return when(match["start"] >= acc["next"], updated_acc).otherwise(acc)

    initial_acc = struct(
        lit(0).alias("next"), col("others").cast("array<string>").alias("found")
    )
    skills = aggregate(
        sort_array("rivals"),
        initial_acc,
        add_if_no_overlap,
        lambda acc: sort_array(acc["found"]),
    )
    return matches_by_text.select("_text_key", skills.alias("found"))


def _match_phrases_by_join(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join phrase prefixes to each text's character n-grams, then verify each candidate against the full phrase."""
    prefixes = phrases.distinct().withColumn(
        "head", substring("phrase", 1, _JOIN_PREFIX_LENGTH)
    )
    prefix_lengths = prefixes.agg(collect_set(length("head"))).scalar()
    ngrams = regexp_extract_all("text", format_string("(?s)(?=(.{%d}))", "width"), 1)
    candidates = (
        texts.withColumn("widths", prefix_lengths)
        .withColumn("width", explode("widths"))
        .select("_text_key", explode(array_distinct(ngrams)).alias("head"))
        .join(prefixes, "head")
    )
    matches = candidates.join(texts, "_text_key").filter(contains("text", "phrase"))
    return matches.groupBy("_text_key").agg(collect_list("phrase").alias("found"))
