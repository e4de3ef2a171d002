"""Naive Bayes language identification model over hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    isnotnull,
    lit,
    lower,
    nullif,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from hirelake.functions.common import (
    ColumnOrName,
    regexp_extract_or_null,
    array_literal,
    empty_if_null,
)
from hirelake.llm.buffers import Batches, to_list_array, iter_byte_chunks, make_task

BUCKET_BITS = 16

# Fraction of each language's probability mass that is distributed uniformly across all buckets.
SMOOTHING = 0.02

# Each byte appears in three overlapping trigrams, so they are not independent observations.
_CHUNK_OVERLAP = 3


@dataclass(frozen=True)
class TextModel:
    """Trigram log-likelihood ratios against random text, per language and hash bucket."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `text` with `log_ratios`, its log-likelihood ratio against random text for each language."""
        schema = StructType([*df.drop("text").schema]).add(
            "log_ratios", ArrayType(DoubleType())
        )
        weights = df.sparkSession.sparkContext.broadcast(self.weights)
        return df.withColumn("text", empty_if_null("text")).mapInArrow(
            make_task(_score_texts, weights=weights), schema
        )


def language_code(tag: ColumnOrName) -> Column:
    """Extract the lowercase language code from a tag such as `fr-CA` or `EN_us`, or null if it has none."""
    return nullif(
        regexp_extract_or_null(lower(tag), r"^\s*+([a-z]{2,3})(?![a-z0-9])"), lit("und")
    )


def train_text_model(
    documents: DataFrame, sample_rows: int = 20_000, most_languages: int = 128
) -> TextModel:
    """Train on the `text` of the `sample_rows` labelled documents with the smallest `doc_id` hashes.

    The model covers the `most_languages` most frequent `lang` codes in the sample, or none if the sample is empty.
    """
    labelled = documents.select(
        xxhash64("doc_id").alias("lot"),
        language_code("lang").alias("code"),
        empty_if_null("text").alias("text"),
    ).filter(isnotnull("code"))
    sample_keys = (
        labelled.select("lot", "code").orderBy("lot", "code").limit(sample_rows)
    )
    language_stats = (
        sample_keys.groupBy("code")
        .agg(count("*").alias("n"), F.max("lot").alias("last"))
        .collect()
    )
    top_languages = sorted(language_stats, key=lambda row: (-row.n, row.code))[
        :most_languages
    ]
    languages = tuple(sorted(row.code for row in top_languages))

    label = array_position(array_literal(languages), col("code")) - 1
    sample = labelled.filter(
        col("lot") <= max((row.last for row in language_stats), default=0)
    )
    examples = sample.select(label.alias("label"), "text").filter("label >= 0")
    partial_counts = examples.mapInArrow(
        make_task(_count_trigrams, languages=len(languages)), "cell bigint, n bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()

    counts = np.zeros((len(languages), 2**BUCKET_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages,
        np.log((1 - SMOOTHING) * probs * 2**BUCKET_BITS + SMOOTHING) / _CHUNK_OVERLAP,
    )


def _hash_trigrams(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and each text's offsets into that array.

    Non-ASCII bytes count as letters, A-Z is lowercased, and all non-letters are treated as word separators.
    """
    lowered = data | np.uint8(32)
    letters = np.where(data > 127, data, lowered * (lowered - np.uint8(ord("a")) < 26))
    padded = np.insert(letters, offsets, 0).astype(np.uint32)
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    positions = np.flatnonzero(padded[1:-1] != 0)
    buckets = trigrams[positions] * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
    return buckets.astype(np.intp), np.searchsorted(
        positions, offsets + np.arange(len(offsets))
    )


def _count_trigrams(batches: Batches, languages: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages << BUCKET_BITS, np.int64)
    for batch, data, offsets in iter_byte_chunks(batches, "text"):
        buckets, trigram_offsets = _hash_trigrams(data, offsets)
        np.add.at(
            counts,
            np.repeat(
                batch["label"].to_numpy() << BUCKET_BITS, np.diff(trigram_offsets)
            )
            + buckets,
            1,
        )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts[cells]})


def _score_texts(batches: Batches, weights: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in iter_byte_chunks(batches, "text"):
        buckets, trigram_offsets = _hash_trigrams(data, offsets)
        has_letters = np.diff(trigram_offsets) > 0
        log_ratios = np.zeros((len(batch), len(weights.value)))
        for lang_idx, lang_weights in enumerate(weights.value):
            log_ratios[has_letters, lang_idx] = np.add.reduceat(
                lang_weights[buckets], trigram_offsets[:-1][has_letters]
            )
        ratio_array = to_list_array(
            log_ratios.ravel(), np.arange(len(batch) + 1) * log_ratios.shape[1]
        )
        yield batch.drop_columns("text").append_column("log_ratios", ratio_array)
