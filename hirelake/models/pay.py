"""Estimate yearly pay for offers with no stated salary."""

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    percentile_approx,
    rint,
    when,
)

from hirelake.catalog import named_query
from hirelake.functions.labels import contract_category, experience_level
from hirelake.functions.places import department
from hirelake.lake import Lake, generate_batch_id
from hirelake.models.common import TEST_FROM, time_split, categorical_terms, words
from hirelake.parallel import run_concurrently
from hirelake.plans.api.enrich import with_yearly_pay
from hirelake.sinks.files import publish_report
from hirelake.sources.tables import current_offers, read_table
from hirelake.storage import pin

# Yearly pay outside this range is treated as a salary parsing error.
LOWEST_PAY, HIGHEST_PAY = 10_000, 200_000

FEATURE_COLUMNS = (
    "intitule",
    "description",
    "type_contrat",
    "experience_libelle",
    "lieu_travail",
)

# Few enough hashed features to solve the regression exactly in one pass over the offers.
_NUM_FEATURES = 1024


def with_pay_terms(offers: DataFrame) -> DataFrame:
    """Add the `terms` feature column: title words, contract, experience and department."""
    categorical_features = categorical_terms(
        contract=contract_category("type_contrat"),
        level=experience_level("description"),
        experience=lower("experience_libelle"),
        department=department("lieu_travail.libelle"),
    )
    return offers.withColumn("terms", concat(words("intitule"), categorical_features))


def train_pay_model(offers: DataFrame) -> PipelineModel:
    """Fit a ridge regression of log `pay` on `terms`, so that each term has a multiplicative effect."""
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LinearRegression(
            labelCol="log_pay", solver="normal", regParam=0.001, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(
        offers.select("terms", log("pay").alias("log_pay"))
    )


def predict_pay(model: PipelineModel, offers: DataFrame) -> DataFrame:
    """Add `predicted_pay`, in whole euros and clipped to the valid range, to offers from `with_pay_terms`."""
    clipped_log_pay = least(
        greatest("prediction", lit(math.log(LOWEST_PAY))), lit(math.log(HIGHEST_PAY))
    )
    return model.transform(offers).select(
        *offers.columns, rint(exp(clipped_log_pay)).alias("predicted_pay")
    )


def estimate_pay(
    raw_offers: DataFrame, lake: Lake, batch_id: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train on offers before `test_from`, save the model, report its test error, and score all current offers."""
    featurized = with_pay_terms(
        current_offers(raw_offers, *FEATURE_COLUMNS, "salaire", "fetched_at")
    )
    pay = col("pay")
    labelled = with_yearly_pay(featurized).withColumn(
        "pay", when(pay.between(LOWEST_PAY, HIGHEST_PAY), pay)
    )
    offers = pin(
        labelled.select(
            "id",
            time_split("pay", "fetched_at", test_from).alias("split"),
            "pay",
            "terms",
        )
    )
    train = offers.filter(col("split") == "train")
    if train.isEmpty():
        return offers.drop("terms").withColumn(
            "predicted_pay", lit(None).cast("double")
        )

    model = train_pay_model(train)
    scored = predict_pay(model, offers).drop("terms")
    median = train.agg(percentile_approx("pay", 0.5)).scalar()
    test = scored.filter(col("split") == "test").withColumn("median", median)
    metrics = test.agg(
        count("*").alias("test_offers"),
        avg(F.abs(pay - col("predicted_pay"))).alias("mean_absolute_error"),
        avg(F.abs(pay - col("median"))).alias("baseline_error"),
    )
    run_concurrently(
        lake.spark,
        lambda: model.save(lake.models(f"pay/{batch_id}")),
        lambda: publish_report(metrics, lake, f"pay_model/{batch_id}"),
    )
    return scored


def score_offers(raw_offers: DataFrame, lake: Lake, model_batch_id: str) -> DataFrame:
    """Return `predicted_pay` for each current offer, using the model saved by an earlier batch."""
    model = PipelineModel.load(lake.models(f"pay/{model_batch_id}"))
    return predict_pay(
        model, with_pay_terms(current_offers(raw_offers, *FEATURE_COLUMNS))
    ).select("id", "predicted_pay")


@named_query
def salary_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted yearly pay of every current offer, alongside its stated pay if available.

    Many offers have no stated pay. The model is trained on the title, contract, experience and department of
    earlier offers and evaluated on later ones; `split` identifies the set each offer belongs to.
    """
    return estimate_pay(
        read_table(spark, data_dir, "api_offers"),
        Lake.fresh(spark),
        generate_batch_id(),
    )
