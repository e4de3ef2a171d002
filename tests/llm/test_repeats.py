"""Tests for substring deduplication against a brute-force count of every window."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import repeats
from hirelake.llm.queries import repeated_passages
from hirelake.llm.repeats import remove_repeats
from hirelake.llm.run_index import RunLengthIndex, concat_strings, build_suffix_array
from tests.helpers import assert_same_rows, collect_rows, read_stored_rows
from tests.llm.samples import (
    documents,
    mutate_words,
    make_edge_case_documents,
    generate_words,
)

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=25).map(bytes),
    min_size=1,
    max_size=5,
)


def brute_force_substring_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                duplicate_mask[i : i + window] = True
        runs = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(text)), duplicate_mask.tolist().__getitem__
            )
            if is_duplicate
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": spans,
            "kept": kept_bytes,
        }


def make_repetitive_documents():
    rng = random.Random(1)
    passages = [generate_words(rng, length) for length in (30, 45, 120)]
    return [
        (
            doc_id,
            " ".join(
                generate_words(rng, 9)
                + mutate_words(rng, rng.choice(passages), doc_id % 3)
                + generate_words(rng, 9)
            ),
        )
        for doc_id in range(60)
    ]


@given(BYTE_STRING_LISTS)
@settings(deadline=None, database=None)
def test_suffix_array_bwt_and_matching_statistics_match_brute_force(strings):
    text, _ = concat_strings(strings)
    suffixes = [text[i:].tolist() for i in range(len(text))]
    suffix_array = sorted(range(len(text)), key=suffixes.__getitem__)
    index = RunLengthIndex.of(text)
    assert build_suffix_array(text).tolist() == suffix_array
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        text[i - 1] for i in suffix_array
    ]
    match_lengths = [
        max(
            len(commonprefix([suffix, other]))
            for other in suffixes
            if other is not suffix
        )
        for suffix in suffixes
    ]
    assert index.matching_statistics().tolist() == match_lengths


def test_duplicate_strings_add_at_most_two_runs_to_index():
    string = random.Random(2).randbytes(300)
    baseline_runs, duplicated_runs = (
        len(RunLengthIndex.of(concat_strings([string] * copies)[0]).symbols)
        for copies in (1, 100)
    )
    assert duplicated_runs <= baseline_runs + 2


def test_matches_require_full_window_and_do_not_span_documents(spark):
    rows = [
        (1, "xabcdy"),
        (2, "abcd"),
        (3, "bcd-ab"),
        (4, "cd+"),
        (5, "zzzzz"),
        (6, "qqqq"),
        (7, "éfgh"),
        (8, "©fgh"),
    ]
    kept_by_doc_id = {
        row["doc_id"]: row["kept"]
        for row in collect_rows(remove_repeats(documents(spark, rows), window=4))
    }
    assert kept_by_doc_id == {
        1: b"xy",
        2: b"",
        3: b"bcd-ab",
        4: b"cd+",
        5: b"",
        6: b"qqqq",
        7: b"\xc3",
        8: b"\xc2",
    }


def test_near_duplicates_and_edge_cases_match_brute_force(spark):
    rows = [
        *make_repetitive_documents(),
        *make_edge_case_documents(),
        (100, "abc" * 67),
        (101, "def" * 68),
    ]
    assert_same_rows(
        collect_rows(remove_repeats(documents(spark, rows))),
        list(brute_force_substring_dedup(rows, 200)),
    )


@pytest.mark.parametrize("window", [12, 200])
def test_splitting_oversized_anchors_preserves_results(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 3 * window)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 5 * window)
    rng = random.Random(3)
    rows = make_repetitive_documents() + [
        (100 + n, "".join(rng.choices("ab", k=n))) for n in range(80)
    ]
    assert_same_rows(
        collect_rows(remove_repeats(documents(spark, rows), window)),
        list(brute_force_substring_dedup(rows, window)),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_matches_brute_force_on_sample_data(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_substring_dedup(rows, 200)
    ]
    assert_same_rows(collect_rows(repeated_passages(spark, data_dir)), expected)
