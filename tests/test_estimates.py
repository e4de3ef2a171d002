"""Tests for sampling and sketch error bounds, and for model accuracy on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, when

from hirelake.models import pay, profiles, sector
from hirelake.models.common import TEST_FROM
from hirelake.plans.api.quality import offer_sample_preview, sample_offers
from hirelake.plans.market.reach import approx_market_reach, approx_top_competences
from hirelake.plans.market.salaries import approx_salary_quantiles
from hirelake.sources.tables import read_table
from hirelake.statements import statement
from tests.helpers import (
    assert_same_rows,
    at,
    read_json_output,
    collect_rows,
    run_duckdb_query,
    table,
)

DEPARTMENT_SQL = (
    "if(contains(lieu, ' - '), trim(split_part(lieu, ' - ', 1), ' '), 'unknown')"
)


@pytest.fixture(params=["large_data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_sample_has_expected_size_distribution_and_truncated_text(spark, folder):
    offers = {
        row["id"]: row
        for row in run_duckdb_query(folder, statement("first_offers")).to_pylist()
    }
    sample = collect_rows(offer_sample_preview(spark, folder))
    assert len({row["id"] for row in sample}) == len(sample) == min(1000, len(offers))
    for row in sample:
        assert row["intitule"] == offers[row["id"]]["intitule"]
        for name, max_length in (("entreprise", 100), ("description", 150)):
            text = offers[row["id"]][name]
            assert row[name] == (
                text[:max_length] + "..." if text and len(text) > max_length else text
            )
    sample_counts = Counter(offers[row["id"]]["type_contrat"] for row in sample)
    for contract, count in Counter(
        offer["type_contrat"] for offer in offers.values()
    ).items():
        assert abs(sample_counts[contract] / len(sample) - count / len(offers)) <= 0.08


def test_sample_depends_on_the_seed_but_not_on_partitioning(spark, data_dir):
    sightings_df = read_table(spark, data_dir, "api_offers")
    sample = set(sample_offers(sightings_df, 50).collect())
    assert sample == set(sample_offers(sightings_df.repartition(5), 50).collect())
    assert sample != set(sample_offers(sightings_df, 50, seed=7).collect())


def test_approx_market_reach_is_within_five_percent(spark, folder):
    sql = f"""
        SELECT {DEPARTMENT_SQL} AS department, period, count(DISTINCT nullif(id, '')) AS offers,
            count(DISTINCT nullif(lower(trim(entreprise, ' ')), '')) AS employers
        FROM (
            SELECT *, unnest([strftime(timezone('UTC', fetched_at), '%Y-%m'), 'all']) AS period
            FROM ({statement("flat_sightings")})
        )
        GROUP BY ALL
    """
    exact = {
        (row["department"], row["period"]): row
        for row in run_duckdb_query(folder, sql).to_pylist()
    }
    estimates = collect_rows(approx_market_reach(spark, folder))
    assert len(estimates) == len(exact)
    for row in estimates:
        for name in ("offers", "employers"):
            assert row[name] == pytest.approx(
                exact[row["department"], row["period"]][name], rel=0.05, abs=2
            )


def test_salary_quantile_rank_error_is_within_one_percent(spark, folder):
    sql = f"""
        WITH offers AS ({statement("current_offers")})
        SELECT {DEPARTMENT_SQL} AS department, list(pay ORDER BY pay) AS pays
        FROM ({statement("enriched_offers")}) WHERE pay IS NOT NULL GROUP BY ALL
    """
    exact = {
        row["department"]: row["pays"]
        for row in run_duckdb_query(folder, sql).to_pylist()
    }
    estimates = collect_rows(approx_salary_quantiles(spark, folder))
    expected_counts = {name: len(salaries) for name, salaries in exact.items()}
    assert {
        row["department"]: row["paid_offers"] for row in estimates
    } == expected_counts
    for row in estimates:
        salaries = exact[row["department"]]
        for name, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            ranks = range(
                bisect_left(salaries, row[name]) + 1,
                bisect_right(salaries, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(salaries)) <= 0.01 * len(salaries) + 1
                for rank in ranks
            )


def test_top_competences_include_frequent_and_exclude_rare_labels(spark, folder):
    labels = run_duckdb_query(
        folder,
        f"SELECT unnest(competences).libelle FROM ({statement('current_offers')})",
    )
    exact = Counter(labels.column(0).drop_null().to_pylist())
    estimates = {
        row["competence"]: row
        for row in collect_rows(approx_top_competences(spark, folder))
    }
    assert {
        label for label, count in exact.items() if count >= 0.005 * exact.total()
    } <= set(estimates)
    for label, row in estimates.items():
        assert exact[label] >= 0.004 * exact.total()
        assert row["total_mentions"] == exact.total()
        assert abs(row["mentions"] - exact[label]) <= 0.001 * exact.total()


def test_sector_model_beats_baseline_and_reproduces_predictions_after_reload(
    spark, large_data_dir, lake
):
    postings_df = read_table(spark, large_data_dir, "web_postings")
    rows = collect_rows(sector.classify_sectors(postings_df, lake, "one"))
    majority_label = Counter(
        row["label"] for row in rows if row["split"] == "train"
    ).most_common(1)[0][0]
    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = mean(row["label"] == row["predicted"] for row in test_rows)
    baseline = mean(row["label"] == majority_label for row in test_rows)
    assert accuracy >= baseline + 0.4
    report = read_json_output(spark, lake.reports("sector_model/one")).first()
    assert (report.accuracy, report.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )

    rescored_df = sector.score_postings(postings_df, lake, "one")
    assert dict(rescored_df.select("url", "predicted").collect()) == {
        row["url"]: row["predicted"] for row in rows
    }


def test_pay_model_beats_baseline_and_reproduces_predictions_after_reload(
    spark, data_dir, lake
):
    sightings_df = read_table(spark, data_dir, "api_offers")
    rows = collect_rows(pay.estimate_pay(sightings_df, lake, "one"))
    median_pay = median(row["pay"] for row in rows if row["split"] == "train")
    test_rows = [row for row in rows if row["split"] == "test"]
    mae = mean(abs(row["pay"] - row["predicted_pay"]) for row in test_rows)
    baseline = mean(abs(row["pay"] - median_pay) for row in test_rows)
    assert mae <= 0.8 * baseline
    report = read_json_output(spark, lake.reports("pay_model/one")).first()
    assert (report.mean_absolute_error, report.baseline_error) == pytest.approx(
        (mae, baseline), rel=0.01
    )

    rescored_df = pay.score_offers(sightings_df, lake, "one")
    assert dict(rescored_df.select("id", "predicted_pay").collect()) == {
        row["id"]: row["predicted_pay"] for row in rows
    }


def test_held_out_labels_do_not_leak_into_sector_model(spark, odd_dir, lake):
    is_held_out = col("collected_at") >= TEST_FROM
    category = when(is_held_out, "Autre").otherwise(col("category"))
    changed_df = read_table(spark, odd_dir, "web_postings").withColumn(
        "category", category
    )
    results = sector.sector_classifier(spark, odd_dir), sector.classify_sectors(
        changed_df.repartition(3), lake, "two"
    )
    assert_same_rows(
        *(collect_rows(result.select("url", "predicted")) for result in results)
    )


def test_held_out_salaries_do_not_leak_into_pay_model(spark, odd_dir, lake):
    is_held_out = col("fetched_at") >= TEST_FROM
    salary = when(is_held_out, "9000 €").otherwise(col("salaire"))
    changed_df = read_table(spark, odd_dir, "api_offers").withColumn("salaire", salary)
    results = pay.salary_estimator(spark, odd_dir), pay.estimate_pay(
        changed_df.repartition(3), lake, "two"
    )
    assert_same_rows(
        *(collect_rows(result.select("id", "predicted_pay")) for result in results)
    )


@pytest.mark.parametrize(
    ("month", "sector_found", "pay_found"),
    [("05", "Santé", 24000.0), ("06", None, None)],
)
def test_models_handle_zero_or_one_training_row(
    spark, lake, month, sector_found, pay_found
):
    seen_at = at(f"2025-{month}-01")
    postings_df = table(
        spark,
        "web_postings",
        [{"record_id": 1, "collected_at": seen_at, "url": "a", "category": "Santé"}],
    )
    sightings_df = table(
        spark,
        "api_offers",
        [{"sighting_id": 1, "fetched_at": seen_at, "id": "a", "salaire": "2000 €"}],
    )
    assert [
        row.predicted
        for row in sector.classify_sectors(postings_df, lake, "one").collect()
    ] == [sector_found]
    assert [
        row.predicted_pay
        for row in pay.estimate_pay(sightings_df, lake, "one").collect()
    ] == [pay_found]


def read_skill_sets(folder):
    skill_sets = defaultdict(frozenset)
    for link in run_duckdb_query(folder, statement("sound_links")).to_pylist():
        skill_sets[link["job_id"]] |= {link["skill_id"]}
    return skill_sets


def test_profiles_cover_linked_jobs_and_are_deterministic(spark, folder):
    skill_sets = read_skill_sets(folder)
    rows = collect_rows(profiles.job_profile_clusters(spark, folder))
    expected_counts = sorted(
        (job_id, len(skill_ids)) for job_id, skill_ids in skill_sets.items()
    )
    assert sorted((row["id"], row["skill_count"]) for row in rows) == expected_counts
    assert {row["profile"] for row in rows} <= set(range(8))
    assert len({(skill_sets[row["id"]], row["profile"]) for row in rows}) == len(
        set(skill_sets.values())
    )
    assert_same_rows(collect_rows(profiles.job_profile_clusters(spark, folder)), rows)


@pytest.mark.parametrize("tables", ["data_dir", "large_data_dir"])
def test_profiles_have_lower_inertia_than_a_single_cluster(spark, request, tables):
    def compute_inertia(members):
        counts = Counter(skill for skills in members for skill in skills)
        return sum(count * (1 - count / len(members)) for count in counts.values())

    folder = request.getfixturevalue(tables)
    skill_sets = read_skill_sets(folder)
    clusters = defaultdict(list)
    for row in collect_rows(profiles.job_profile_clusters(spark, folder)):
        clusters[row["profile"]].append(skill_sets[row["id"]])
    assert sum(map(compute_inertia, clusters.values())) <= 0.9 * compute_inertia(
        list(skill_sets.values())
    )


def test_profiles_do_not_depend_on_shuffle_partition_count(spark, data_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "23")
    assert_same_rows(
        *(
            collect_rows(profiles.job_profile_clusters(session, data_dir))
            for session in (spark, other_session)
        )
    )


def test_sector_model_retains_all_labels_at_high_cardinality(spark):
    text_exprs = (
        "concat('métier', id) AS title",
        "'un poste' AS description",
        "'Acme' AS company",
    )
    postings_df = spark.range(20_000).selectExpr(
        "string(id) AS url", "string(id) AS label", *text_exprs
    )
    predictions_df = sector.predict_sectors(
        sector.train_sector_model(postings_df), postings_df
    )
    assert predictions_df.filter("predicted = url").count() == 20_000


def test_shared_term_maps_to_every_associated_sector(spark):
    text_exprs = (
        "if(id < 6, 'soudeur', 'comptable') AS title",
        "'un poste' AS description",
        "'Acme' AS company",
    )
    postings_df = spark.range(20).selectExpr(
        "string(id) AS url", "string(least(id, 6)) AS label", *text_exprs
    )
    term_rows = (
        sector.train_sector_model(postings_df)
        .filter("contains(term, 'soudeur')")
        .collect()
    )
    assert {row.predicted for row in term_rows} == set("012345")
