"""Table-driven tests for the column functions."""

import pytest
from pyspark.sql.functions import col, lit, struct

from hirelake.functions import dates, keywords, labels, places, salary, text, urls
from hirelake.functions.common import percent
from hirelake.functions.documents import parse_object

EXAMPLES = {
    "strip_markup": (
        text.strip_markup,
        {" a<b>c</b>  d\n": "a c d", "1 <\n2> 3": "1 < 2> 3", None: None},
    ),
    "strip_symbols": (
        text.strip_symbols,
        {"Développé à <b>Lyon</b> (C++)": "Développé à Lyon C", "a_b./,-": "a_b./,-"},
    ),
    "fold": (text.fold, {" Été - L'Œil ": "ete l il", "İÅ": "ia"}),
    "shorten": (
        lambda value: text.shorten(value, 3),
        {"abc": "abc", "abcd": "abc...", None: None},
    ),
    "salary_columns": (
        lambda value: struct(*salary.salary_columns(value).values()),
        {
            "Mensuel de 2500.0 Euros à 3000.0 Euros sur 12.0 mois": (
                2500.0,
                3000.0,
                "monthly",
                "EUR",
            ),
            "1 800,50 € par mois": (1800.5, None, "monthly", "EUR"),
            "1.234,56 € à 2000 € annuel": (None, None, "yearly", "EUR"),
            "2500£ ou 3000$": (2500.0, 3000.0, "monthly", "GBP"),
            "45k€": (None, None, "monthly", "EUR"),
            "": (None, None, None, "EUR"),
        },
    ),
    "yearly_pay": (
        lambda value: salary.yearly_pay(**salary.salary_columns(value)),
        {"2000 € à 3000 €": 30000.0, "Horaire 10 €": 18200.0, "9$": None, "0 €": None},
    ),
    "salary_wording": (
        salary.salary_wording,
        {
            "1,5K par mois": "1500 €",
            "4,35k": "4350 €",
            "40-45K€": "40-45k€",
            " Selon Profil ": "Selon Profil",
            "": None,
        },
    ),
    "contract_label": (
        labels.contract_label,
        {"Volontariat international": "Stage", "CDD puis CDI": "CDI", "éTÉ": "Été"},
    ),
    "warehouse_contract": (
        labels.warehouse_contract,
        {"Intérim": "AUTRE", "interim": "INTERIM", None: "NON SPECIFIE"},
    ),
    "experience_level": (
        labels.experience_level,
        {"13 ans d'expertise": "MID", "Expertise": "EXPERT", None: "NOT_SPECIFIED"},
    ),
    "experience_band": (
        labels.experience_band,
        {"12 ans": "2-3 ans", "4 Ans": "4 Ans", "Expérience non spécifiée": None},
    ),
    "remote_policy": (
        labels.remote_policy,
        {
            "Pas de télétravail": "ON_SITE",
            "Full remote": "FULL_REMOTE",
            "Télétravail 2 j": "HYBRID",
            "Bureau": None,
        },
    ),
    "find_keywords": (
        keywords.find_keywords,
        {
            "SQL, c++17 et Python": ["python", "c++", "sql"],
            "c++ et délai": [],
            "\U0001d400java": [],
            None: [],
        },
    ),
    "other_keywords": (
        lambda value: keywords.find_keywords(
            value, ["Server", "SQL", "sql server", "(r)", ""]
        ),
        {"Sql Server": ["server", "sql", "sql server"], "a(r)b": ["(r)"]},
    ),
    "parse_instant": (
        lambda value: dates.format_iso_timestamp(dates.parse_instant(value)),
        {
            "31/12/2024": "2024-12-31T00:00:00Z",
            "2025-3-9 2:30:0": "2025-03-09T02:30:00Z",
            "2025-01-01T01:00:00.5+02:00": "2024-12-31T23:00:00Z",
            "31/02/2025": None,
            "0000-01-01": None,
        },
    ),
    "place": (places.place, {"75 - Paris": "-", "Paris 13e": "Paris", "75001": None}),
    "file_date": (
        urls.file_date,
        {"a_20250103_20250104_p1.json": "20250103", "x_20250103.json": None},
    ),
    "search_url": (
        lambda value: urls.search_url(
            lit("/jobs?page=1"), value, lit("Le Mans"), lit(2)
        ),
        {
            "c++ & é": "/jobs?query=c%2B%2B%20%26%20%C3%A9&aroundQuery=Le%20Mans&page=2",
            "": "/jobs?aroundQuery=Le%20Mans&page=2",
        },
    ),
    "percent": (
        lambda value: percent(value.cast("int"), lit(800), 2),
        {"1": 0.13, "800": 100.0},
    ),
    # Synthetic JSON documents, some deliberately malformed.
    "parse_object": (
        lambda value: parse_object(value, "items: array<struct<id: string>>")["items"][
            "id"
        ],
        {
            '{"items": [{"id": "a", "id": "b"}]}': ["b"],
            '{"items": [1, {"id": "a"}]}': [None, "a"],
            '{"items": []} {"items": []}': None,
            '{"items": []}]}': None,
            '{"items": [],}': None,
        },
    ),
}


@pytest.mark.parametrize(("function", "examples"), EXAMPLES.values(), ids=EXAMPLES)
def test_column_function_returns_expected_values(spark, function, examples):
    input_df = spark.createDataFrame([(value,) for value in examples], "value string")
    assert dict(input_df.select("value", function(col("value"))).collect()) == examples
