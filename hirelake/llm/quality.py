"""Quality filtering: remove boilerplate lines repeated across a host's documents and flag low-quality documents.

All steps use the DataFrame API. Boilerplate detection shuffles only line hashes; texts are shuffled only
if the caller selects the cleaned text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hirelake.functions.common import let
from hirelake.llm.corpus import (
    KEY_COLUMNS,
    with_document_key,
    lines,
    remove_lines,
    words,
)
from hirelake.storage import pin, scratch_tables

_DOCUMENT_KEY = [*KEY_COLUMNS, "host"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if its document frequency within a host exceeds both `line_documents` (a count) and
    `line_share` (a fraction). `line_share` is disabled by default, so the limit is independent of host size.

    A document fails the base rules if it has fewer than `min_words` words, or more than `repeat_percent` of
    them are in repeated trigrams. It is flagged `depleted` if more than `removed_percent` are boilerplate.
    """

    line_documents: int = 5
    line_share: float = 0.0
    min_words: int = 50
    repeat_percent: int = 50
    removed_percent: int = 70


def apply_quality_rules(
    documents: DataFrame,
    host_column: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row per input row with `doc_id`, quality metrics, `clean_text` and a `kept` flag.

    Metrics computed on the original text are `n_words`, `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words`. Removed boilerplate is
    counted in `n_removed_lines` and `n_removed_words`. A row is kept unless `base_failed` or `depleted`.

    Lines are compared by a 64-bit hash of their lowercased letters, which ignores dates, counters and spacing;
    lines without letters are never removed. Rows with a null `host_column` are grouped as one host. Duplicate
    rows count as one document; different texts count separately even if their `doc_id` is the same or null.
    """
    texts = with_document_key(documents).select(
        *KEY_COLUMNS,
        xxhash64(F.col("row")[host_column]).alias("host"),
        "row.doc_id",
        "text",
    )
    annotated = _with_quality_metrics(texts).join(
        _boilerplate_by_document(texts, limits), _DOCUMENT_KEY, "left"
    )

    n_words = F.col("n_words")
    removed_words = coalesce("removed_words", lit(0))
    removed_line_numbers = coalesce("numbers", array().cast("array<int>"))
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_percent * n_words
    )
    depleted = 100 * removed_words > limits.removed_percent * n_words
    return annotated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        size(removed_line_numbers).cast("bigint").alias("n_removed_lines"),
        removed_words.alias("n_removed_words"),
        remove_lines(F.col("text"), removed_line_numbers).alias("clean_text"),
    )


def _boilerplate_by_document(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line `numbers` and `removed_words` count for each document that has boilerplate."""
    numbered_lines = texts.select(
        *_DOCUMENT_KEY, posexplode_outer(lines("text")).alias("number", "content")
    )
    letters = regexp_replace(lower("content"), r"\P{L}+", "")
    line_hash = let(letters, lambda col: when(col != "", xxhash64(col)))
    word_count = regexp_count("content", lit(r"\S+"))
    with scratch_tables(texts.sparkSession) as materialize:
        hashed_lines = materialize(
            numbered_lines.select(
                *_DOCUMENT_KEY,
                "number",
                line_hash.alias("line"),
                word_count.alias("words"),
            )
        )
        doc_frequencies = (
            hashed_lines.filter(isnotnull("line"))
            .groupBy("host", "line")
            .agg(count_distinct(*KEY_COLUMNS).alias("holders"))
        )
        # Materialize both sides so Spark can split joins skewed by a large host or a very common line.
        boilerplate = materialize(
            doc_frequencies.filter(F.col("holders") > limits.line_documents)
        )
        if limits.line_share:
            host_sizes = materialize(
                hashed_lines.filter("number = 0")
                .groupBy("host")
                .agg(count_distinct(*KEY_COLUMNS).alias("documents"))
            )
            is_common = F.col("holders") > limits.line_share * F.col("documents")
            boilerplate = materialize(
                boilerplate.join(host_sizes, "host").filter(is_common)
            )
        removed_lines = (
            hashed_lines.join(boilerplate, ["host", "line"], "left_semi")
            .drop("line")
            .distinct()
        )
        doc_aggs = collect_list("number").alias("numbers"), F.sum("words").alias(
            "removed_words"
        )
        return pin(removed_lines.groupBy(*_DOCUMENT_KEY).agg(*doc_aggs))


def _with_quality_metrics(texts: DataFrame) -> DataFrame:
    non_blank_lines = F.filter(lines("text"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": let(
            non_blank_lines, lambda col: size(col) - size(array_distinct(col))
        ),
        "n_repeat_words": let("words", _count_words_in_repeated_trigrams),
    }
    tokenized = texts.withColumn("words", words("text"))
    return tokenized.withColumns(
        {name: metric.cast("bigint") for name, metric in metrics.items()}
    )


def _count_words_in_repeated_trigrams(all_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Each trigram's hash (high bits) and position (low bits) are packed into an integer and sorted to find
    candidate duplicates. Only those few candidates are then sorted and compared as strings.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [all_words[position], all_words[position + 1], all_words[position + 2]]

    def encode_trigram(position: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(position)).cast("bigint"), 32).bitwiseOR(
            position
        )

    def decode_trigram(code: Column) -> Column:
        position = code.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("text"),
            position.alias("place"),
        )

    codes = transform(sequence(lit(0), size(all_words) - 3), encode_trigram)
    candidates = _items_with_duplicate_key(codes, lambda code: shiftright(code, 32))
    repeated = _items_with_duplicate_key(
        transform(candidates, decode_trigram), lambda trigram: trigram["text"]
    )
    covered_positions = flatten(
        transform(repeated["place"], lambda position: sequence(position, position + 2))
    )
    return when(size(all_words) > 3, size(array_distinct(covered_positions))).otherwise(
        0
    )


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. It must be the items' leading sort key."""

    def select_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index - 1))) | (
                key(item) == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return let(sort_array(items), select_duplicates)
