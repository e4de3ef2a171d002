"""Classify postings by sector from their text.

Sector labels are scraped text with unbounded cardinality. The model is therefore a sparse table of
`term`, `predicted` sector and `weight`, trained and applied with aggregations and joins and never collected.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    count,
    expr,
    floor,
    lit,
)

from hirelake.catalog import named_query
from hirelake.functions.common import null_if_empty
from hirelake.functions.text import name_key, without_placeholder
from hirelake.lake import Lake, generate_batch_id
from hirelake.models.common import TEST_FROM, time_split, categorical_terms, words
from hirelake.operators.frames import unnest
from hirelake.operators.picks import first_per_key
from hirelake.operators.ranking import top_by_count, count_values
from hirelake.sinks.files import publish_report
from hirelake.sources.tables import get_latest_postings, read_table
from hirelake.storage import pin

# Added to every posting at prediction time. Maps to the majority class with zero weight.
_FALLBACK_TERM = ""


def train_sector_model(postings: DataFrame) -> DataFrame:
    """Fit complement naive Bayes on postings with a `label`. It trains in one pass and handles class imbalance.

    A term's weight measures how much rarer it is outside a sector than overall. Weights are scaled by 1e6 and
    stored as integers to keep sums exact.
    """
    counts = pin(
        _explode_terms(postings).groupBy("term", "label").agg(count("*").alias("n"))
    )
    by_term, by_label = (
        pin(counts.groupBy(key).agg(F.sum("n").alias(f"of_{key}")))
        for key in ("term", "label")
    )
    joined = (
        counts.join(by_term, "term")
        .join(by_label, "label")
        .withColumn("of_all", counts.agg(F.sum("n")).scalar())
    )
    log_ratio = expr(
        "ln((of_term + 1) / (of_term - n + 1)) - ln((of_all + 1) / (of_all - of_label + 1))"
    )
    weights = joined.select(
        "term", col("label").alias("predicted"), floor(1e6 * log_ratio).alias("weight")
    )
    fallback = top_by_count(count_values(postings, "label"), 1).select(
        lit(_FALLBACK_TERM), "item", lit(0)
    )
    return weights.filter("weight > 0").union(fallback)


def predict_sectors(model: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the `predicted` sector for each `url`, based on the posting's title, company and description."""
    term_weights = (
        _explode_terms(postings, _FALLBACK_TERM)
        .select("url", "term")
        .join(model, "term")
    )
    scores = term_weights.groupBy("url", "predicted").agg(
        F.sum("weight").alias("score")
    )
    return first_per_key(scores, ["url"], [-col("score"), "predicted"], ["predicted"])


def classify_sectors(
    raw_postings: DataFrame, lake: Lake, batch_id: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train on postings before `test_from`, save the model, report its test accuracy, and score all postings."""
    latest = get_latest_postings(
        raw_postings, "title", "company", "description", "category", "collected_at"
    )
    labelled = latest.withColumn(
        "label", null_if_empty(without_placeholder("category"))
    )
    postings = pin(
        labelled.withColumn("split", time_split("label", "collected_at", test_from))
    )
    train = postings.filter(col("split") == "train")
    if train.isEmpty():
        return postings.select(
            "url", "split", "label", lit(None).cast("string").alias("predicted")
        )

    train_sector_model(train).write.parquet(_model_path(lake, batch_id))
    model = lake.spark.read.parquet(_model_path(lake, batch_id))
    scored = pin(
        postings.select("url", "split", "label").join(
            predict_sectors(model, postings), "url"
        )
    )
    majority_label = model.filter(col("term") == _FALLBACK_TERM).first().predicted
    metrics = scored.filter(col("split") == "test").agg(
        count("*").alias("test_postings"),
        avg((col("label") == col("predicted")).cast("int")).alias("accuracy"),
        avg((col("label") == majority_label).cast("int")).alias("baseline_accuracy"),
    )
    publish_report(metrics, lake, f"sector_model/{batch_id}")
    return scored


def score_postings(
    raw_postings: DataFrame, lake: Lake, model_batch_id: str
) -> DataFrame:
    """Return the `predicted` sector for each posting, using the model saved by an earlier batch."""
    model = lake.spark.read.parquet(_model_path(lake, model_batch_id))
    return predict_sectors(
        model, get_latest_postings(raw_postings, "title", "company", "description")
    )


@named_query
def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted sector of every scraped posting, alongside its stated sector if available.

    Many postings have no sector. The model is trained on the title, company and description of earlier postings
    and evaluated on later ones; `split` identifies the set each posting belongs to.
    """
    return classify_sectors(
        read_table(spark, data_dir, "web_postings"),
        Lake.fresh(spark),
        generate_batch_id(),
    )


def _model_path(lake: Lake, batch_id: str) -> str:
    return lake.models(f"sector/{batch_id}")


def _explode_terms(postings: DataFrame, *extra_terms: str) -> DataFrame:
    """Explode each posting into one row per distinct `term`."""
    terms = words("title", "description"), categorical_terms(
        company=name_key("company")
    )
    return unnest(
        postings.withColumn(
            "terms", array_distinct(concat(*terms, lit(list(extra_terms))))
        ),
        "terms",
        "term",
    )
