"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, lower, struct, transform

from casario.functions import csv_text, features, text, times, urls, values
from casario.operators.listings import to_bronze
from casario.schemas import BRONZE_SCHEMA
from casario.site import Vocabulary


@pytest.fixture
def value(spark):
    return col("value")


def assert_expression_results(spark, expression, cases, value_type="string"):
    rows = (
        spark.createDataFrame([(value,) for value in cases], f"value {value_type}")
        .select(expression)
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in rows))) == cases


def test_features(spark, value):
    columns = features.build_feature_columns(lower(value), Vocabulary())
    cases = {
        "Terraced house 180 m² T3 2 bathrooms New build 2026": (
            3,
            2,
            "terraced house",
            2026,
            "new build",
        ),
        "T2 3 bedrooms 1 wc": (3, 1, None, None, None),
        "3 quartos 2 casas de banho": (3, None, None, None, None),
        "1 casa de banho T0": (0, 1, None, None, None),
        "Penthouse with lift2 bathrooms": (2, 2, "house", None, None),
        "Flat in a village, to renovate": (None, None, "villa", None, "to renovate"),
        "Brand new home 1901": (None, None, None, 1901, "new home"),
        "Plot 1200 m², built in 1990": (None, None, None, None, None),
        "2030 12\xa0\nbaths": (None, 12, None, None, None),
        "2147483648 bedrooms T1": (None, None, None, None, None),
        "": (None, None, None, None, None),
    }
    assert_expression_results(spark, struct(*columns.values()), cases)


def test_energy_grade_follows_label_precedence(spark, value):
    cases = {
        "Energy Rating: A+": "A+",
        "CERTIFICADO ENERGÉTICO:\xa0b-": "b-",
        "Energy Certificate: exempt": "e",
        "Certificado Energético: C. Energy Rating: D": "D",
        "Energy Rating: é. Energy Rating:F": "F",
        "Energy Rating B": None,
    }
    assert_expression_results(
        spark, features.extract_energy_grade(value, Vocabulary()), cases
    )


def test_text_is_trimmed_and_truncated_by_code_points(spark, value):
    assert_expression_results(
        spark,
        text.cleaned(value),
        {"\xa0\n a  b\N{IDEOGRAPHIC SPACE}": "a  b", " ": None, None: None},
    )
    assert_expression_results(
        spark,
        text.truncate_text(value, 2, "..."),
        {"🏠🏠": "🏠🏠", "🏠🏠🏠": "🏠🏠..."},
    )


def test_is_blank_matches_exactly_unicode_whitespace(spark, value):
    characters_df = spark.createDataFrame(
        [(chr(code_point),) for code_point in range(0x3100)], "value string"
    )
    assert characters_df.where(
        text.is_blank(value) != value.rlike(text.WHITESPACE_PATTERN)
    ).isEmpty()


def test_urls(spark, value):
    url_cases = {
        "/a": "http://h/a",
        "//g/a": "http://g/a",
        "a/b": "a/b",
        " /a": " /a",
        "https://g": "https://g",
    }
    assert_expression_results(
        spark, urls.resolve_url(value, lit("http://h")), url_cases
    )
    listing_id_cases = {
        "/imovel/7/": "7",
        "/imovel/7": "imovel",
        "/7": "",
        "a": "temp_0cc175b9c0f1b6a831c399e269772661",
    }
    assert_expression_results(spark, urls.listing_id(value), listing_id_cases)
    run_id_cases = {
        "a/run_1/b.csv": "1",
        "run_1\\b.csv": "1",
        "run_1/a/b.csv": None,
        "b": None,
    }
    assert_expression_results(spark, urls.extract_run_id(value), run_id_cases)


def test_prices(spark, value):
    cases = {
        "291,000 €": 291000,
        " 1.010€/month": 1010,
        "4\xa0880 445,000 €": 4880445000,
        "0 €": None,
    }
    assert_expression_results(
        spark,
        values.price_eur(value),
        cases | {"From 9 €": None, "85.5 €": None, "1234567890123 €": None},
    )


def test_update_date_is_latest_match_on_or_before_scrape_date(spark, value):
    def infer_update_date(scrape_date):
        return values.infer_latest_date(
            values.parse_update_month(value),
            values.parse_update_day(value),
            lit(scrape_date),
        )

    cases = {"28 February": date(2024, 2, 28), "1 March": date(2023, 3, 1)}
    cases |= {"29 February": date(2020, 2, 29), "31 April": None}
    assert_expression_results(
        spark,
        infer_update_date(date(2024, 2, 28)),
        {f"Listing updated on {day}": expected for day, expected in cases.items()},
    )
    assert_expression_results(
        spark,
        infer_update_date(date(2103, 5, 1)),
        {"Listing updated on 29 February": date(2096, 2, 29)},
    )


def test_timestamps_ignore_daylight_saving(spark, value):
    start = lit("2024-03-31 00:30:00").cast("timestamp_ntz")
    cases = {
        datetime(2024, 3, 31, 1, 30, 0, 1): 3600.000001,
        datetime(2024, 3, 31, 2, 30): 7200.0,
    }
    assert_expression_results(
        spark, times.seconds_between(start, value), cases, "timestamp_ntz"
    )
    assert_expression_results(
        spark,
        times.to_local_time(times.to_utc_instant(value)),
        {time: time for time in cases},
        "timestamp_ntz",
    )
    assert_expression_results(
        spark,
        times.format_run_id(value),
        {datetime(2024, 3, 31, 1, 30, 0, 5): "2024-03-31T01-30-00"},
        "timestamp_ntz",
    )


def test_csv_text(spark, value):
    records = csv_text.split_csv_records(value)
    parsed_records = transform(
        records,
        lambda record: transform(csv_text.split_csv_fields(record), csv_text.csv_value),
    )
    cases = {
        'a,"b,\r\n""c""",\r\n\r\n,\n': [["a", 'b,\r\n"c"', None], [None, None]],
        'a,"cut\nhere,': [["a", "cut\nhere,"]],
        '5" pipe,"a"b\n""': [['5" pipe', "ab"], [None]],
        '"' + 'a""' * 100_000 + '"': [['a"' * 100_000]],
        "": [],
    }
    assert_expression_results(spark, parsed_records, cases)


def test_bronze_projection_fills_missing_columns_and_drops_extra_columns(spark):
    bronze_df = to_bronze(
        spark.createDataFrame([("7", "x")], "listing_id string, extra string")
    )
    assert bronze_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in BRONZE_SCHEMA
    ]
    assert bronze_df.select("listing_id", "title", "bedrooms").first() == (
        "7",
        "",
        None,
    )
