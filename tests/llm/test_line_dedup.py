"""Tests for near-duplicate line removal against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from hirelake.llm import line_dedup
from hirelake.llm.corpus import with_document_key
from hirelake.llm.line_dedup import remove_similar_lines
from tests.helpers import assert_same_rows, get_query_plan, collect_rows
from tests.llm.samples import (
    documents,
    mutate_words,
    make_edge_case_documents,
    generate_words,
    split_words,
)


def brute_force_line_dedup(rows, percent):
    seen_token_sets, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            tokens = set(split_words(line.lower()))
            if tokens and any(
                100 * len(tokens & other) >= percent * len(tokens | other)
                for other in seen_token_sets
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen_token_sets.append(tokens)
        results[doc_id, text] = {
            "doc_id": doc_id,
            "text": text and "\n".join(kept_lines),
            "removed_lines": removed_indices,
        }
    return [results[row] for row in rows]


def make_similar_documents():
    rng = random.Random(4)
    templates = [
        generate_words(rng, length, 300) for length in (1, 2, 4, 5, 9, 10, 20, 45, 300)
    ]
    lines = (
        " ".join(mutate_words(rng, template, rng.randrange(len(template) // 4 + 2)))
        for template in templates * 50
    )
    shuffled = rng.sample(list(lines), 450)
    return [(doc_id, "\n".join(shuffled[doc_id::90])) for doc_id in range(90)]


def run_line_dedup(spark, rows, percent=80):
    return collect_rows(
        remove_similar_lines(documents(spark, rows), percent).select(
            "doc_id", "text", "removed_lines"
        )
    )


def test_removes_later_lines_at_or_above_threshold_and_preserves_other_columns(spark):
    rows = [
        (2, "A b c d\n\nx y z\nb c d e f a\nz y x x", "en"),
        (1, "a b c d e\n\nx y z w", "fr"),
    ]
    result_df = remove_similar_lines(documents(spark, rows)).select(
        "text", "removed_lines", "lang", "id", "`a.b`"
    )
    assert sorted(result_df.collect()) == [
        ("\nx y z", [0, 3, 4], "en", "x", "x"),
        (rows[1][1], [], "fr", "x", "x"),
    ]


@pytest.mark.parametrize("percent", [50, 80])
def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark, percent):
    rows = make_similar_documents() + make_edge_case_documents()
    assert_same_rows(
        run_line_dedup(spark, rows, percent), brute_force_line_dedup(rows, percent)
    )


def test_finds_all_matches_with_skewed_tokens_and_poor_token_ordering(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "RARITY_CELLS", 2)
    monkeypatch.setattr(line_dedup, "EARLIEST_HOLDERS", 1)
    assert_same_rows(
        run_line_dedup(spark, make_similar_documents()),
        brute_force_line_dedup(make_similar_documents(), 80),
    )


def test_frequency_lookup_uses_subquery_without_per_row_copy(spark):
    counts_df = spark.range(4).selectExpr("id AS cell", "id + 1 AS count")
    plan = get_query_plan(
        line_dedup._distinct_token_sets(
            with_document_key(documents(spark, [(1, "a b")])), counts_df, 80
        )
    )
    assert "Subquery" in plan and "levels#" not in plan


def test_input_is_scanned_once_for_tokens_and_once_for_output(spark):
    rows = make_similar_documents()
    read_count = spark.sparkContext.accumulator(0)
    instrumented_rdd = spark.sparkContext.parallelize(rows, 2).map(
        lambda row: read_count.add(1) or row
    )
    result_df = remove_similar_lines(
        spark.createDataFrame(instrumented_rdd, "doc_id bigint, text string")
    )
    assert_same_rows(collect_rows(result_df), brute_force_line_dedup(rows, 80))
    assert read_count.value == 2 * len(rows)


def test_splits_words_on_ascii_whitespace_only(spark):
    rows = [
        (1, "a b"),
        (
            2,
            "\n".join(
                f"{space}A{space}{space}b\n{space}"
                for space in " \t\v\f\r\x85\xa0\u2028"
            ),
        ),
    ]
    assert_same_rows(run_line_dedup(spark, rows), brute_force_line_dedup(rows, 80))


def test_empty_input(spark):
    assert run_line_dedup(spark, []) == []
