"""Tests for the quality rules against Python and SQL reference implementations. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from hirelake.llm.quality import QualityThresholds, apply_quality_rules
from hirelake.llm.queries import document_quality
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    run_reference_sql,
    split_words,
)


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_base_metrics_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(11)
    fragments = ("a ", "b ", "A ", "c\n", "\n", "#😀 ", "<|>\t", "\xa0", "d\r\n", "ab ")
    rows = (
        [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
        + make_edge_case_documents()
        + [(150, "x\n" * 50_000)]
    )
    expected = [compute_base_metrics(*row) for row in rows]
    assert_same_rows(
        collect_rows(apply_quality_rules(documents(spark, rows)).select(*expected[0])),
        expected,
    )


def test_removes_lines_only_above_per_host_document_frequency_threshold(spark):
    rows = [
        (1, "Page 1 of 9\nred fox runs\n123", None, "a"),
        (2, "blue owl sleeps\nPAGE 2 of 9!\n123", None, "a"),
        (3, "page 3 of 9\npage 4 of 9\n123", None, "a"),
        (4, "page 5 of 9", None, "b"),
        (4, "page 5 of 9", None, "b"),
        (5, "page 6 of 9\npage 7 of 9", None, "b"),
        *((None, f"{animal}\nhome", None, None) for animal in ("elk", "emu", "eel")),
    ]
    thresholds = QualityThresholds(line_documents=2, min_words=1)
    result_df = apply_quality_rules(documents(spark, rows), limits=thresholds).select(
        "clean_text", "n_removed_words", "kept"
    )
    assert sorted(result_df.collect()) == [
        ("123", 8, False),
        ("blue owl sleeps\n123", 4, True),
        *((animal, 1, True) for animal in ("eel", "elk", "emu")),
        *((text, 0, True) for _, text, _, _ in rows[3:6]),
        ("red fox runs\n123", 4, True),
    ]


@pytest.mark.parametrize(("share", "removed"), [(0.25, 3), (0.5, 0)])
def test_boilerplate_threshold_scales_with_host_size(spark, share, removed):
    rows = [(n, "menu" if n < 3 else "x" * n, "a") for n in range(8)]
    result_df = apply_quality_rules(
        documents(spark, rows),
        "lang",
        QualityThresholds(line_documents=1, line_share=share),
    )
    assert result_df.filter("depleted").count() == removed


def test_default_boilerplate_threshold_is_independent_of_host_size(spark):
    texts = ["menu"] * 6 + ["news"] * 5
    text_host_pairs = [
        *((text, "large") for text in texts + ["123"] * 7000),
        *((text, "small") for text in texts),
    ]
    rows = [
        (doc_id, text, None, host)
        for doc_id, (text, host) in enumerate(text_host_pairs)
    ]
    depleted_rows = (
        apply_quality_rules(documents(spark, rows)).filter("depleted").collect()
    )
    assert {row.doc_id for row in depleted_rows} == {
        doc_id for doc_id, text, _, _ in rows if text == "menu"
    }


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        collect_rows(document_quality(spark, data_dir)),
        run_reference_sql(data_dir, "document_quality"),
    )
