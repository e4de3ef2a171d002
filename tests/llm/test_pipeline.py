"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from hirelake.llm.corpus import DOCUMENT_COLUMNS
from tests.helpers import collect_rows, read_stored_rows
from tests.llm.samples import documents, make_edge_case_documents, generate_words


def collect_retained_ids(stage, spark, rows, data_dir):
    return sorted(
        row.doc_id for row in stage(spark, documents(spark, rows), data_dir).collect()
    )


def test_drops_documents_with_unknown_language(spark, data_dir):
    text = max(
        (row["text"] for row in read_stored_rows(data_dir, "documents")), key=len
    )
    rows = [(1, text), (2, "123 456"), (3, None), (4, "Съешь ещё этих булок")]
    assert collect_retained_ids(
        pipeline.keep_known_languages, spark, rows, data_dir
    ) == [1]


def test_drops_similar_lines_and_documents_left_empty(spark, data_dir):
    rows = [
        (1, "a b c", "en", "x", 5),
        (2, "c b a\nnew", "en", "x", 9),
        (3, "new\n", "en", "x", 4),
    ]
    result_df = pipeline.drop_similar_lines(spark, documents(spark, rows), data_dir)
    assert sorted(result_df.collect()) == [rows[0], (2, "new", "en", "x", 3)]


def test_keeps_one_document_per_near_duplicate_cluster(spark, data_dir):
    text = " ".join(generate_words(random.Random(12), 100))
    rows = [
        (3, text),
        (2, text + " more"),
        (4, text),
        (5, "alone"),
        (5, "alone"),
        (6, None),
    ]
    assert collect_retained_ids(
        pipeline.drop_near_duplicates, spark, rows, data_dir
    ) == [2, 5, 6]


def test_downsamples_large_source(spark, data_dir):
    sources = ["large"] * 90 + ["small"] * 20 + ["least"] * 10
    rows = [(doc_id, "x" * 8192, "en", source) for doc_id, source in enumerate(sources)]
    retained_counts = Counter(
        sources[doc_id]
        for doc_id in collect_retained_ids(
            pipeline.mix_to_weights, spark, rows, data_dir
        )
    )
    assert (retained_counts["small"], retained_counts["least"]) == (
        20,
        10,
    ) and 60 <= retained_counts["large"] <= 62


def test_retains_all_documents_from_many_small_sources(spark, data_dir):
    sources = ["large"] * 1000 + [f"site{i}" for i in range(2000)]
    rows = [(doc_id, "x" * 8192, "en", source) for doc_id, source in enumerate(sources)]
    retained_counts = Counter(
        sources[doc_id]
        for doc_id in collect_retained_ids(
            pipeline.mix_to_weights, spark, rows, data_dir
        )
    )
    assert (
        retained_counts.keys() == set(sources) and 39 <= retained_counts["large"] <= 40
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), pipeline.STAGES)
def test_stages_handle_empty_and_edge_case_input(spark, data_dir, name, stage, rows):
    result_df = stage(spark, documents(spark, rows), data_dir)
    assert {row["doc_id"] for row in collect_rows(result_df)} <= {
        doc_id for doc_id, _ in rows
    }
    assert name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS


def test_pipeline_packs_most_documents_without_duplicates(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    packed_texts = [
        texts[row.doc_id]
        for row in pipeline.run(spark, data_dir)
        .filter("start = 0")
        .select("doc_id")
        .collect()
    ]
    assert len(set(packed_texts)) == len(packed_texts) > 0.7 * len(texts)
