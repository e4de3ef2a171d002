"""Shared helpers for the supervised models: text features and a time-based train/test split."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from hirelake.functions.common import ColumnOrName

# Rows at or after this cutoff are held out, because a deployed model only scores data newer than its training set.
TEST_FROM = datetime(2025, 6, 1, tzinfo=UTC)


def time_split(label_col: str, timestamp_col: str, test_from: datetime) -> Column:
    """Assign each row to `train` or `test` by timestamp, or to `unlabelled` if its label is null."""
    return (
        when(isnull(label_col), "unlabelled")
        .when(col(timestamp_col) < test_from, "train")
        .otherwise("test")
    )


def words(*text_cols: ColumnOrName) -> Column:
    """Tokenize the text columns into one array of lowercase words, skipping nulls."""
    return regexp_extract_all(
        lower(concat_ws(" ", *text_cols)), lit(r"[\p{L}\p{N}]+"), 0
    )


def categorical_terms(**features: ColumnOrName) -> Column:
    """Encode categorical features as terms like `company=acme`, which cannot collide with word tokens."""
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )
