"""Tests for language identification: held-out accuracy and the contribution of each type of evidence."""

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if

from hirelake.llm.corpus import TABLES, read_corpus
from hirelake.llm.language import (
    UNDETERMINED,
    identify_languages,
    extract_page_evidence,
    extract_text_evidence,
)
from hirelake.llm.language_model import train_text_model
from hirelake.llm.queries import corpus_languages
from tests.helpers import collect_rows
from tests.llm.samples import documents, create_test_df, make_edge_case_documents

INPUT_SCHEMA = "doc_id bigint, text string, declared string, address string"

# Synthetic languages with one unique word each and one shared word.
GERMAN = "das " * 9
FRENCH = "une " * 9
EITHER = "ok"


@pytest.fixture(scope="module")
def model(spark):
    return train_text_model(
        documents(
            spark, [(1, "das ok", "DE-at"), (2, "une ok", "fr"), (3, "zzz", None)]
        )
    )


def collect_language_predictions(spark, model, rows):
    return {
        row["doc_id"]: row
        for row in collect_rows(
            identify_languages(create_test_df(spark, INPUT_SCHEMA, rows), model)
        )
    }


def test_accuracy_on_held_out_documents(spark, data_dir):
    corpus_df = read_corpus(spark, data_dir, "documents")
    trained_model = train_text_model(
        corpus_df.filter("doc_id % 2 = 0"), sample_rows=300
    )
    held_out_df = corpus_df.filter("doc_id % 2 = 1")
    predictions_df = identify_languages(
        held_out_df.select("doc_id", *extract_text_evidence("text", "source")),
        trained_model,
    )
    assert (
        predictions_df.join(held_out_df, "doc_id")
        .filter("kept AND language = lang")
        .count()
        >= 0.97 * held_out_df.count()
    )


def test_ambiguous_text_is_resolved_by_language_tag_tld_host_and_domain(spark, model):
    unambiguous_rows = [(100 + n, GERMAN, "de", "a.north.example") for n in range(30)]
    unambiguous_rows += [
        (200 + n, FRENCH, "fr", "https://a.south.example/") for n in range(30)
    ]
    ambiguous_rows = [
        (1, EITHER, "fr-CA", "one.example"),
        (2, EITHER, None, "https://user@two.example.FR:8080/de"),
        (3, EITHER, None, "http://a.south.example/x"),
        (4, EITHER, None, "b.south.example"),
        (5, EITHER, None, "b.north.example"),
        (6, EITHER, "tlh", "three.example"),
        (7, GERMAN, "fr", "four.example.be"),
    ]
    predictions = collect_language_predictions(
        spark, model, unambiguous_rows + ambiguous_rows
    )
    assert [predictions[n]["language"] for n in (1, 2, 3, 4, 5, 7)] == [
        "fr",
        "fr",
        "fr",
        "fr",
        "de",
        "de",
    ]
    assert [predictions[n]["kept"] for n in range(1, 8)] == [True] * 5 + [False, True]
    assert predictions[3]["confidence"] > predictions[4]["confidence"]


def test_language_tag_declared_by_all_sites_gives_low_confidence(spark, model):
    unambiguous_rows = [
        (n, text, "fr", f"site{n}.example")
        for n, text in enumerate([GERMAN, FRENCH] * 100, 1)
    ]
    assert (
        collect_language_predictions(
            spark, model, [*unambiguous_rows, (0, EITHER, "fr", "new.example")]
        )[0]["confidence"]
        < 0.55
    )


def test_extracts_text_and_declared_language_from_html(spark):
    pages = [
        (
            1,
            "u",
            "<HTML class=a xml:lang='de-AT'><script>if (a<b) x</script><nav>menu</nav>one<!-- <p>no -->&amp;two",
        ),
        (2, None, '<meta content="fr" http-equiv="Content-Language">three'),
        (3, "u", None),
    ]
    evidence = (
        create_test_df(spark, TABLES["pages"], pages)
        .orderBy("page_id")
        .select(*extract_page_evidence("html", "url"))
        .collect()
    )
    assert [(row.text and row.text.split(), row.declared) for row in evidence] == [
        (["one", "two"], "de-AT"),
        (["three"], "fr"),
        (None, None),
    ]


def test_edge_case_rows_and_unknown_scripts_are_undetermined(spark, model):
    rows = [
        *make_edge_case_documents(),
        (1, "12 34 !?", "fr"),
        (2, "Съешь ещё этих булок", "fr"),
        (3, FRENCH * 50_000),
    ]
    predictions = collect_rows(
        identify_languages(create_test_df(spark, INPUT_SCHEMA, rows), model)
    )
    assert len(predictions) == len(rows)
    assert [
        row["doc_id"]
        for row in predictions
        if row["kept"] or row["language"] != UNDETERMINED
    ] == [3]


def test_empty_input_and_empty_training_set(spark, model):
    untrained_model = train_text_model(documents(spark, []))
    assert collect_language_predictions(spark, model, []) == {}
    assert (
        collect_language_predictions(
            spark, untrained_model, [(1, FRENCH, "fr", "a.example")]
        )[1]["language"]
        == UNDETERMINED
    )


def test_training_is_independent_of_partitioning(spark, data_dir):
    corpus_df = read_corpus(spark, data_dir, "documents")
    baseline_model, repartitioned_model = (
        train_text_model(df, 100, most_languages=2)
        for df in (corpus_df, corpus_df.repartition(5))
    )
    assert len(baseline_model.languages) == 2 and np.array_equal(
        baseline_model.weights, repartitioned_model.weights
    )


def test_query_classifies_every_document_and_page(spark, data_dir):
    counts_by_origin = (
        corpus_languages(spark, data_dir)
        .groupBy("origin")
        .agg(count("*"), count_if("kept"))
        .collect()
    )
    assert len(counts_by_origin) == 2
    for origin, row_count, kept_count in counts_by_origin:
        assert (
            read_corpus(spark, data_dir, origin).count() == row_count
            and kept_count >= 0.98 * row_count
        )
