"""Tests for replacement selectors suggested after a site redesign, verified with an independent HTML parser."""

import logging
from collections import Counter, defaultdict
from statistics import fmean

from casario.models import selectors
from casario.plans import inputs, predictions
from casario.site import PORTAL
from tests import brute_force
from tests.brute_force import group_rows
from tests.plain_html import parse
from tests.support import (
    assert_same_rows,
    make_capture,
    make_listing_page,
    listing_url,
    get_executed_plan,
    collect_rows,
    make_bronze_row,
    table_rows,
    values,
    write_tables,
)


def find_field_gaps(data_dir):
    """Map each field to (parsed page, last known value) pairs where it is empty but was populated in an earlier run."""
    scrapes_by_id = group_rows(table_rows(data_dir, "bronze_listings"), "listing_id")
    gaps = defaultdict(list)
    for source in ("detail_pages", "redesigned_pages"):
        for page in brute_force.standing(data_dir, source).values():
            row = brute_force.extract_listing_row(page)
            scrapes = (
                scrapes_by_id.get(row["listing_id"], [])
                if row["listing_id"].encode().isdigit()
                else []
            )
            for field in PORTAL.fields:
                known_values = [
                    (scrape["scraped_at"], scrape[field])
                    for scrape in scrapes
                    if scrape["run_id"] < row["run_id"] and scrape[field]
                ]
                if known_values and not row[field]:
                    gaps[field].append((parse(page["html"]), max(known_values)[1]))
    return gaps


def check_suggestions(suggestions_df, data_dir):
    suggestions_by_field = group_rows(
        collect_rows(suggestions_df.orderBy("selector_rank")), "field"
    )
    gaps_by_field = find_field_gaps(data_dir)
    assert suggestions_by_field.keys() <= gaps_by_field.keys()
    for field, gaps in gaps_by_field.items():
        to_stored_value, suggestions = (
            brute_force.shorten if field == "description" else str
        ), suggestions_by_field.get(field, [])
        recoverable_count = sum(
            any(
                to_stored_value(node.text.strip()) == known_value
                for node in page.descendants()
                if node.attributes.get("class")
            )
            for page, known_value in gaps
        )
        assert (
            recoverable_count < 100
            or sum(row["agreed"] for row in suggestions) >= 0.9 * recoverable_count
        )
        for rank, row in enumerate(suggestions, 1):
            extracted_texts = [
                to_stored_value(page.first_text(row["selector"])) for page, _ in gaps
            ]
            match_count = sum(
                text == known_value
                for text, (_, known_value) in zip(extracted_texts, gaps)
            )
            assert (row["selector_rank"], row["filled"], row["agreed"]) == (
                rank,
                sum(map(bool, extracted_texts)),
                match_count,
            )
            assert match_count >= max(3, row["filled"] / 3)
            gaps = [gap for text, gap in zip(extracted_texts, gaps) if not text]

        outcome_counts = Counter(
            (css_class, text == known_value)
            for page, known_value in gaps
            for css_class in {
                css_class
                for node in page.descendants()
                for css_class in (node.attributes.get("class") or "").split()
            }
            if (text := to_stored_value(page.first_text(f".{css_class}")))
        )
        assert not [
            css_class
            for css_class, _ in outcome_counts
            if outcome_counts[css_class, True]
            >= max(3, outcome_counts[css_class, False] / 2)
        ]


def test_suggestions_have_exact_counts_and_miss_no_qualifying_class(spark, data_dir):
    check_suggestions(predictions.suggest_selectors(spark, data_dir), data_dir)


def get_price_suggestions(spark, base_dir, pages, **kwargs):
    """Return validated selector suggestions for pages where listing ``n`` was previously priced at ``n €``."""
    data_dir = write_tables(
        base_dir,
        bronze_listings=[
            make_bronze_row(n, 0, price=f"{n} €") for n in range(len(pages))
        ]
        + kwargs.get("scrapes", []),
        detail_pages=[
            make_capture(n, "r005", listing_url(n), html.format(f"{n} €"))
            for n, html in enumerate(pages)
        ]
        * 2,
    )
    suggestions_df = predictions.suggest_selectors(spark, data_dir)
    check_suggestions(suggestions_df, data_dir)
    return values(suggestions_df, "selector_rank", "selector", "filled", "agreed")


def test_suggests_selector_for_very_rare_layout(spark, tmp_path):
    pages = (
        ["<p class=common>{}</p>"] * 6_000
        + ["<p class=rare>{}</p>"] * 3
        + ["<p class=chance>{}</p>"] * 2
    )
    assert get_price_suggestions(spark, tmp_path, pages) == [
        (1, ".common", 6_000, 6_000),
        (2, ".rare", 3, 3),
    ]


def test_shared_classes_are_disambiguated_by_tag_second_class_or_ancestor(
    spark, tmp_path
):
    pages = ["<p class=a>x</p><h2 class=a>{}</h2>"] * 6
    pages += ["<p class=b>x</p><p class=c>x</p><p class='c b'>{}</p>"] * 5
    pages += [
        "<p class=d>x</p><div class=box>Price: <div><p class=d>{}</p></div></div>"
    ] * 4
    assert get_price_suggestions(spark, tmp_path, pages) == [
        (1, "h2.a", 6, 6),
        (2, ".b.c", 5, 5),
        (3, ".box .d", 4, 4),
    ]


def test_known_value_is_latest_non_empty_value_from_earlier_runs(spark, tmp_path):
    scrapes = [
        make_bronze_row(0, 1, price="9 €"),
        make_bronze_row(1, 1, price=""),
        make_bronze_row(2, 5, price="9 €"),
        make_bronze_row(3, 6, price="9 €"),
    ]
    assert get_price_suggestions(
        spark, tmp_path, ["<p class=a>{}</p>"] * 5, scrapes=scrapes
    ) == [(1, ".a", 5, 4)]


def test_strikethrough_price_is_not_selected_on_pages_whose_price_changed(
    spark, tmp_path
):
    pages = ["<p class=price>{}</p>"] * 95 + [
        "<s class=was>{}</s><p class=price>less</p>"
    ] * 9
    assert get_price_suggestions(spark, tmp_path, pages) == [(1, ".price", 104, 95)]


def test_suggests_one_selector_per_redesigned_price_element(
    spark, sample_dir, tmp_path
):
    tables = {
        name: table_rows(sample_dir, name)
        for name in ("detail_pages", "bronze_listings")
    }
    result = predictions.suggest_selectors(spark, write_tables(tmp_path, **tables))
    suggestions = values(result, "selector_rank", "field", "selector")
    assert suggestions[0] == (1, "price", ".askingPrice")
    assert sorted(selector for *_, selector in suggestions) == [
        ".askingPrice",
        ".big.price",
        ".preco",
    ]


def test_each_field_is_compared_at_its_own_truncation_length(spark, tmp_path):
    def make_long_text(n, suffix):
        return f"{n} {'long ' * 50}{suffix}"

    template = '<p class="a-teaser">{}</p><div class="wrap"><h1 class="z big">{}</h1></div><div class="text">{}</div>'
    pages = [
        template.format(
            make_long_text(n, "teaser"),
            make_long_text(n, "title"),
            "About " + make_long_text(n, "more"),
        )
        for n in range(6)
    ]
    data_dir = write_tables(
        tmp_path,
        bronze_listings=[
            make_bronze_row(
                n,
                0,
                title=make_long_text(n, "title"),
                description=f"About {make_long_text(n, '')}"[:200] + "...",
            )
            for n in range(6)
        ],
        detail_pages=[
            make_capture(n, "r001", listing_url(n), html)
            for n, html in enumerate(pages)
        ],
    )
    suggestions = values(
        predictions.suggest_selectors(spark, data_dir), "field", "selector"
    )
    assert suggestions == [("description", ".text"), ("title", ".wrap")]


def test_recovery_fills_empty_fields_with_stored_selectors(
    spark, sample_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "casario")
    result = predictions.recover_after_redesign(spark, sample_dir, str(tmp_path))
    selectors_by_field = group_rows(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/selectors/0000000001").orderBy(
                "selector_rank"
            )
        ),
        "field",
    )

    def build_expected_row(source, page):
        row = brute_force.extract_listing_row(page)
        extracted = {
            field: parse(page["html"]).first_text(
                *(suggestion["selector"] for suggestion in suggestions)
            )
            for field, suggestions in selectors_by_field.items()
        }
        extracted["description"] = brute_force.shorten(extracted["description"])
        recovered = {
            field: text for field, text in extracted.items() if text and not row[field]
        }
        return row | recovered | {"source": source, "recovered": len(recovered)}

    sources = "detail_pages", "redesigned_pages"
    expected = [
        build_expected_row(source, page)
        for source in sources
        for page in brute_force.standing(sample_dir, source).values()
    ]
    assert_same_rows(result, expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/repaired"), expected)
    assert len(caplog.messages) == 7 * len({row["run_id"] for row in expected})

    scrapes_by_id = group_rows(table_rows(sample_dir, "bronze_listings"), "listing_id")
    redesigned_rows = [
        row
        for row in expected
        if row["source"] == "redesigned_pages" and row["listing_id"] in scrapes_by_id
    ]
    for field, min_match_rate in {
        "title": 0.9,
        "location": 0.9,
        "description": 0.9,
        "agency": 0.9,
        "price": 0.5,
    }.items():
        assert fmean(bool(row[field]) for row in redesigned_rows) > 0.9
        assert (
            fmean(
                row[field]
                in [scrape[field] for scrape in scrapes_by_id[row["listing_id"]]]
                for row in redesigned_rows
                if row[field]
            )
            > min_match_rate
        )


def test_old_price_element_is_not_suggested_for_price(spark, tmp_path):
    old_price = '<s class="was">7 €</s>'
    pages = [
        old_price
        + (
            '<b class="asking-now">7 €</b>'
            if n < 3
            else make_listing_page("Home", "6 €")
        )
        for n in range(20)
    ]
    data_dir = write_tables(
        tmp_path,
        bronze_listings=[make_bronze_row(n, 0, price="7 €") for n in range(20)],
        detail_pages=[
            make_capture(n, "r001", listing_url(n), html)
            for n, html in enumerate(pages)
        ],
    )
    assert values(
        predictions.suggest_selectors(spark, data_dir), "field", "selector"
    ) == [("price", ".asking-now")]


def test_reading_suggestions_does_not_require_python_workers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bronze_listings=[make_bronze_row(n, 0, price="1 €") for n in range(3)],
        detail_pages=[
            make_capture(n, "r005", listing_url(n), "<p class=a>1 €</p>")
            for n in range(3)
        ],
    )
    suggestions_df = predictions.suggest_selectors(spark, data_dir)
    assert "ExistingRDD" not in get_executed_plan(suggestions_df)
    assert values(suggestions_df, *suggestions_df.columns) == [("price", 1, ".a", 3, 3)]


def test_element_is_fingerprinted_once_per_length_without_regex_matching(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        detail_pages=[make_capture(1, "r005", listing_url(1), "<p class=a>1 €</p>")],
    )
    pages_df = selectors._parse_captures(
        inputs.read_listing_captures(spark, data_dir), PORTAL
    )
    [[element]] = values(pages_df, "elements")
    assert len(element.texts) == 2 and "RLIKE" not in get_executed_plan(pages_df)


def test_classes_unsupported_by_selector_syntax_are_not_suggested(spark, tmp_path):
    pages = ["<div class='w-1/2'><p class='md:big z z'>{}</p></div>"] * 3 + [
        "<p class='md:big'>{}</p>"
    ] * 3
    data_dir = write_tables(
        tmp_path,
        bronze_listings=[make_bronze_row(n, 0, price=f"{n} €") for n in range(6)],
        detail_pages=[
            make_capture(n, "r005", listing_url(n), html.format(f"{n} €"))
            for n, html in enumerate(pages)
        ],
    )
    assert values(
        predictions.suggest_selectors(spark, data_dir), "selector", "filled", "agreed"
    ) == [(".z", 3, 3)]
