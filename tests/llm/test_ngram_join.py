"""Tests for the Jaccard similarity join against a brute-force comparison of all document pairs."""

import random
from itertools import combinations

import pytest

from hirelake.llm import ngram_join
from hirelake.llm.ngram_join import jaccard_components
from hirelake.llm.queries import near_duplicates
from tests.helpers import assert_same_rows, collect_rows, read_stored_rows
from tests.llm.samples import (
    documents,
    mutate_words,
    make_edge_case_documents,
    generate_words,
    split_words,
)


def brute_force_ngram_join(rows, width=5, percent=80):
    tokenized_docs = (
        [word.encode().lower() for word in split_words(text)] for _, text in rows
    )
    shingle_sets = [
        {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    components, degrees = [doc_id for doc_id, _ in rows], [0] * len(rows)
    eligible_indices = (
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    )
    for left, right in combinations(
        sorted(eligible_indices, key=lambda i: len(shingle_sets[i])), 2
    ):
        if 100 * len(shingle_sets[left]) < percent * len(shingle_sets[right]):
            continue
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            min_id, max_id = sorted((components[left], components[right]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[i]),
            "component_id": components[i],
            "n_links": degrees[i],
        }
        for i, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_clusters():
    """Generate star- and chain-shaped near-duplicate clusters, plus unrelated documents that share a passage."""
    rng = random.Random(5)
    texts, shared_passage = [], generate_words(rng, 80)
    for length in (6, 30, 100, 400):
        template = chain_words = generate_words(rng, length)
        for _ in range(20):
            chain_words = mutate_words(rng, chain_words, length // 60)
            texts += [
                chain_words,
                mutate_words(rng, template, rng.randrange(length // 30 + 2)),
            ]
    texts += [
        shared_passage + generate_words(rng, rng.randrange(40)) for _ in range(40)
    ]
    return list(enumerate(" ".join(words) for words in rng.sample(texts, len(texts))))


def test_threshold_ascii_case_folding_and_short_texts(spark):
    rows = [(5, "a b c d e f g h i"), (4, "A b\tc d\ne f g H"), (3, "a b c d e f g")]
    rows += [(2, "É x"), (1, "é x"), (6, "É  X")]
    actual = sorted(jaccard_components(documents(spark, rows)).collect())
    assert actual == [
        (1, 1, 1, 0),
        (2, 1, 2, 1),
        (3, 3, 3, 0),
        (4, 4, 4, 1),
        (5, 5, 4, 1),
        (6, 1, 2, 1),
    ]


def test_matches_brute_force_on_clusters_and_edge_cases(spark):
    rows = make_near_duplicate_clusters() + make_edge_case_documents()
    rows += [(None, rows[0][1]), (9100, rows[-2][1] + " more")]
    assert_same_rows(
        collect_rows(jaccard_components(documents(spark, rows))),
        brute_force_ngram_join(rows),
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_matches_brute_force_when_clusters_span_many_blocks(
    spark, monkeypatch, small_groups_are_heavy, width, percent
):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 8)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 1024)
    monkeypatch.setattr(ngram_join, "SCREEN_SHINGLES", 256)
    result_df = jaccard_components(
        documents(spark, make_near_duplicate_clusters()), width, percent
    )
    assert_same_rows(
        collect_rows(result_df),
        brute_force_ngram_join(make_near_duplicate_clusters(), width, percent),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_input_and_blank_texts_have_no_matches(spark, rows):
    assert_same_rows(
        collect_rows(jaccard_components(documents(spark, rows))),
        brute_force_ngram_join(rows),
    )


def test_query_on_sample_data(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    assert_same_rows(
        collect_rows(near_duplicates(spark, data_dir)), brute_force_ngram_join(rows)
    )
