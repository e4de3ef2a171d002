"""Advertised salary statistics by contract and experience, by technology and by department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, explode, get, isnotnull, percentile_approx

from hirelake.catalog import named_query
from hirelake.functions.keywords import find_keywords
from hirelake.functions.places import department
from hirelake.functions.text import strip_markup
from hirelake.operators.quantiles import describe_groups
from hirelake.plans.api.enrich import (
    CATEGORY_COLUMNS,
    flat_sightings,
    with_categories,
    with_salary,
    with_yearly_pay,
)
from hirelake.sources.tables import current_offers, read_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
PAY_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Maximum rank error of an approximate quantile, as a fraction of the group size.
RANK_ERROR = 0.001


def pay_benchmarks(raw_offers: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of annual salary per contract category and experience level."""
    offers = with_categories(
        current_offers(raw_offers, "type_contrat", "description", "salaire")
    )
    salary_stats = describe_groups(
        with_yearly_pay(offers), CATEGORY_COLUMNS, "pay", QUARTILES
    )
    return salary_stats.withColumnsRenamed(
        {"rows": "offers", "values": "paid_offers", "mean": "mean_pay"}
    )


def pay_by_keyword(raw_offers: DataFrame) -> DataFrame:
    """Compute the mean minimum and maximum salary per technology keyword, pay period and currency."""
    offers = with_salary(current_offers(raw_offers, "description", "salaire")).filter(
        isnotnull("min_salary")
    )
    mentions = offers.withColumn(
        "keyword", explode(find_keywords(strip_markup("description")))
    )
    return mentions.groupBy("keyword", "salary_periodicity", "currency").agg(
        count("*").alias("offers"),
        avg("min_salary").alias("mean_min"),
        avg("max_salary").alias("mean_max"),
    )


def pay_range_by_department(raw_offers: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 annual salary per department using bounded-size quantile sketches."""
    offers = current_offers(flat_sightings(raw_offers), "lieu", "salaire")
    salaries = with_yearly_pay(offers).withColumn("department", department("lieu"))
    percentiles = percentile_approx(
        "pay", list(PAY_PERCENTILES.values()), int(1 / RANK_ERROR)
    )
    stats = salaries.groupBy("department").agg(
        count("pay").alias("paid_offers"), percentiles.alias("estimates")
    )
    percentile_cols = (
        get("estimates", index).alias(name)
        for index, name in enumerate(PAY_PERCENTILES)
    )
    return stats.filter("paid_offers > 0").select(
        "department", "paid_offers", *percentile_cols
    )


@named_query
def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual salary mean and quartiles of current offers by contract category and experience level.

    Hourly, monthly and yearly amounts in euros are annualized using the midpoint of their range. Quartiles are
    exact and outliers are not removed; `paid_offers` is the sample size.
    """
    return pay_benchmarks(read_table(spark, data_dir, "api_offers"))


@named_query
def salary_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate advertised salaries by technology keyword, pay period and currency.

    Amounts are not normalized, which avoids assumptions about working hours. Each current offer with a salary
    is counted once per keyword.
    """
    return pay_by_keyword(read_table(spark, data_dir, "api_offers"))


@named_query
def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of annual salary per department.

    Approximate quantiles are sufficient for a salary map. Each estimate is an observed salary, with a relative rank
    error of at most 0.001.
    """
    return pay_range_by_department(read_table(spark, data_dir, "api_offers"))
