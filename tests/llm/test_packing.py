"""Tests for sequence packing: lossless round trip of token IDs and Hilbert curve properties."""

import random
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelake.llm.hilbert import compute_hilbert_keys
from hirelake.llm.packing import assemble_sequences, pack_by_hilbert_order
from hirelake.llm.queries import TOKENIZER, packed_pieces
from hirelake.llm.tokens import read_tokenizer
from tests.helpers import assert_same_rows, collect_rows, read_stored_rows
from tests.llm.samples import documents, make_edge_case_documents, generate_words

FRAGMENTS = (
    *" \n\t\r.,'aZ1é😀\x1c\x85\xa0  　",
    "  ",
    "\n\n",
    "'s",
    "the",
    "...",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer(TOKENIZER)


def make_reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def collect_in_stream_order(pieces_df):
    return sorted(
        collect_rows(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


def assert_contiguous(pieces, sequence_length):
    starts = np.cumsum([0, *(piece["length"] for piece in pieces[:-1])])
    assert [(piece["sequence_id"], piece["offset"]) for piece in pieces] == [
        divmod(n, sequence_length) for n in starts
    ]
    assert all(
        0 < piece["length"] <= sequence_length - piece["offset"] for piece in pieces
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    vocabulary = read_tokenizer(name)
    encode = vocabulary.encoder()
    reference_encode = make_reference_encoder(vocabulary)

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    @settings(deadline=None, database=None, max_examples=300)
    def assert_same_token_ids(texts):
        assert [encode(text).tolist() for text in texts] == list(
            map(reference_encode, texts)
        )

    assert_same_token_ids()


def test_fast_encoder_matches_reference_on_unicode_and_long_runs(vocabulary):
    unicode_text = "".join(
        f"{chr(codepoint)}'s\n\n"
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert vocabulary.ranks
    for text in (unicode_text, "ab" * 100_000, " " * 1_100_000 + "a"):
        assert vocabulary.encoder()(text).tolist() == make_reference_encoder(
            vocabulary
        )(text)


def test_edge_case_rows_round_trip_through_sequences(
    spark, vocabulary, small_groups_are_heavy
):
    eos_id = 70_000
    pad_id = 70_001
    reference_encode = make_reference_encoder(vocabulary)
    pieces_df = pack_by_hilbert_order(
        documents(spark, make_edge_case_documents()), vocabulary, eos_id, 1000
    )
    assert_contiguous(collect_in_stream_order(pieces_df), 1000)
    sequences = collect_rows(
        assemble_sequences(pieces_df, pad_id, 1000).orderBy("sequence_id")
    )
    stream = np.frombuffer(b"".join(sequence["ids"] for sequence in sequences), "<u4")
    *encoded_docs, padding = np.split(stream, np.flatnonzero(stream == eos_id) + 1)
    assert Counter(tuple(ids.tolist()) for ids in encoded_docs) == Counter(
        (*reference_encode(text), eos_id) for _, text in make_edge_case_documents()
    )
    assert len(stream) % 1000 == 0 and set(padding) == {pad_id}


def test_power_of_two_length_is_not_padded(spark, vocabulary):
    pieces_df = pack_by_hilbert_order(documents(spark, [(1, "a b c")]), vocabulary, 1)
    assert len(assemble_sequences(pieces_df, 0).first().ids) == 4 * 4


def test_groups_similar_documents_regardless_of_partitioning(spark, vocabulary):
    rng = random.Random(9)
    topics = [generate_words(rng, 40, 10**6) for _ in range(8)]
    docs_df = documents(
        spark, [(n, " ".join(rng.choices(topics[n % 8], k=300))) for n in range(160)]
    )
    pieces = collect_in_stream_order(pack_by_hilbert_order(docs_df, vocabulary, 1))
    topic_order = [piece["doc_id"] % 8 for piece in pieces if piece["start"] == 0]
    assert sum(left == right for left, right in pairwise(topic_order)) > 0.6 * len(
        topic_order
    )
    assert_same_rows(
        collect_rows(pack_by_hilbert_order(docs_df.repartition(2), vocabulary, 1)),
        pieces,
    )


def test_empty_input(spark, vocabulary):
    assert pack_by_hilbert_order(documents(spark, []), vocabulary, 1).isEmpty()


def test_query_on_sample_data(spark, data_dir, vocabulary):
    reference_encode = make_reference_encoder(vocabulary)
    token_ids_by_doc = {
        row["doc_id"]: np.array([*reference_encode(row["text"]), 1], "<u4")
        for row in read_stored_rows(data_dir, "documents")
    }
    pieces = collect_in_stream_order(packed_pieces(spark, data_dir))
    packed_lengths = Counter()
    assert_contiguous(pieces, 2048)
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_lengths[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == crc32(
            token_ids[piece["start"] :][: piece["length"]].tobytes()
        )
        packed_lengths[piece["doc_id"]] += piece["length"]
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
