"""Tests for the ML models, evaluated on held-out rows."""

import math
from collections import Counter
from random import Random
from statistics import fmean, median

import numpy as np
import pytest

from casario.models.prices import PriceModel, prepare_price_inputs
from casario.plans import predictions
from casario.plans.inputs import read_latest
from tests import brute_force
from tests.brute_force import group_rows
from tests.support import (
    ORIGIN,
    assert_same_rows,
    make_capture,
    listing_url,
    make_result_page,
    collect_rows,
    make_bronze_row,
    run_reference_sql,
    table_rows,
    values,
    write_tables,
)


def current_listings_by_id(data_dir):
    return {
        row["listing_id"]: row
        for row in run_reference_sql(data_dir, "current_listings").to_pylist()
    }


def is_held_out(row):
    return row["listing_id"].endswith(("0", "5"))


def write_modified_holdout(data_dir, output_dir, **overrides):
    rows = [
        row | overrides if is_held_out(row) else row
        for row in table_rows(data_dir, "bronze_listings")
    ]
    return write_tables(output_dir, bronze_listings=rows)


def test_price_model_beats_median_baseline_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    result = predictions.price_model(spark, sample_dir, str(tmp_path))
    predicted = dict(values(result, "listing_id", "predicted_eur"))
    priced_rows = [
        row
        for row in current_listings_by_id(sample_dir).values()
        if row["price_eur"] and row["area_m2"]
    ]
    train_groups = group_rows(
        (row for row in priced_rows if not is_held_out(row)),
        "operation",
        "property_type",
    )
    median_eur_m2 = {
        segment: median(row["price_eur"] / row["area_m2"] for row in rows)
        for segment, rows in train_groups.items()
    }

    def median_abs_log_error(predict):
        return median(
            abs(math.log(predict(row) / row["price_eur"]))
            for row in filter(is_held_out, priced_rows)
        )

    baseline_error = median_abs_log_error(
        lambda row: row["area_m2"]
        * median_eur_m2[row["operation"], row["property_type"]]
    )
    assert (
        median_abs_log_error(lambda row: predicted[row["listing_id"]])
        <= 0.6 * baseline_error
    )

    reloaded_model = PriceModel.load(spark, f"{tmp_path}/price_model/0000000001")
    reloaded_result = reloaded_model.predict(
        prepare_price_inputs(read_latest(spark, sample_dir), "listing_id")
    )
    assert_same_rows(reloaded_result.select("listing_id", "predicted_eur"), result)


def test_price_model_handles_edge_cases_and_ignores_held_out_prices(
    spark, odd_dir, tmp_path
):
    result = predictions.price_model(spark, odd_dir).drop("price_eur")
    assert values(result, "listing_id") == sorted(
        key for key, row in current_listings_by_id(odd_dir).items() if row["area_m2"]
    )
    assert all(0 < value < math.inf for value in values(result, "predicted_eur"))
    assert_same_rows(
        result,
        predictions.price_model(
            spark, write_modified_holdout(odd_dir, tmp_path, price="3 €")
        ),
    )


def test_dwelling_type_model_beats_majority_class_and_ignores_held_out_labels(
    spark, sample_dir, tmp_path
):
    result = predictions.infer_dwelling_type(spark, sample_dir)
    rows = collect_rows(result)
    assert len(rows) == sum(
        row["bedrooms"] is not None
        for row in current_listings_by_id(sample_dir).values()
    )
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    labelled_rows = [
        row for row in rows if row["held_out"] and row["property_type_detail"]
    ]
    [(_, majority_count)] = Counter(
        row["property_type_detail"] for row in labelled_rows
    ).most_common(1)
    accuracy = fmean(
        row["predicted_type"] == row["property_type_detail"] for row in labelled_rows
    )
    assert accuracy >= majority_count / len(labelled_rows) + 0.4
    assert fmean(row["confidence"] for row in labelled_rows) == pytest.approx(
        accuracy, abs=0.08
    )

    modified_dir = write_modified_holdout(
        sample_dir, tmp_path, property_type_detail="castle"
    )
    assert_same_rows(
        result.drop("property_type_detail"),
        predictions.infer_dwelling_type(spark, modified_dir),
    )


def test_delisting_risk_is_calibrated_and_ranks_delisted_listings_higher(
    spark, sample_dir
):
    rows = collect_rows(
        predictions.delisting_risk(spark, sample_dir).where(
            "held_out AND gone IS NOT NULL"
        )
    )
    delisted_risks, active_risks = (
        np.array([row["risk"] for row in rows if row["gone"] is label])
        for label in (True, False)
    )
    assert fmean(row["risk"] for row in rows) == pytest.approx(
        len(delisted_risks) / len(rows), abs=0.03
    )
    assert (delisted_risks[:, None] > active_risks).mean() > 0.57


def test_delisting_labels_match_snapshot_diff_and_risks_do_not_leak_future_data(
    spark, odd_dir, tmp_path
):
    result = predictions.delisting_risk(spark, odd_dir)
    departed_rows = [
        row
        for row in run_reference_sql(odd_dir, "snapshot_diff").to_pylist()
        if row["change"] == "departed"
    ]
    expected = sorted(
        (row["previous_run_id"], row["listing_id"]) for row in departed_rows
    )
    assert values(result.where("gone"), "run_id", "listing_id") == expected

    bronze_rows = table_rows(odd_dir, "bronze_listings")
    last_run = max(row["run_id"] for row in bronze_rows)
    modified_rows = [
        row | {"price": "3 €"} if row["run_id"] == last_run else row
        for row in bronze_rows
    ]
    modified_result = predictions.delisting_risk(
        spark, write_tables(tmp_path, bronze_listings=modified_rows)
    )
    assert_same_rows(
        *(df.where(df.run_id < last_run) for df in (result, modified_result))
    )


def test_delisting_risk_is_calibrated_when_turnover_is_uneven(spark, tmp_path):
    rng, active_ids, rows = Random(0), list(range(600)), []
    for run in range(14):
        rows += [make_bronze_row(n, run) for n in active_ids]
        active_ids = [
            (
                600 * (run + 1) + n % 600
                if rng.random() < (0.3 if run % 3 == 2 else 0.05)
                else n
            )
            for n in active_ids
        ]
    result = predictions.delisting_risk(
        spark, write_tables(tmp_path, bronze_listings=rows)
    )
    labelled_rows = collect_rows(result.where("held_out AND gone IS NOT NULL"))
    assert len(labelled_rows) == 1800
    assert fmean(row["risk"] for row in labelled_rows) == pytest.approx(
        fmean(row["gone"] for row in labelled_rows), abs=0.05
    )


def check_segments(result):
    for rows in group_rows(collect_rows(result), "operation").values():
        points = np.array([(row["log_area"], row["log_eur_m2"]) for row in rows])
        centroids = np.array(
            [(row["centre_log_area"], row["centre_log_eur_m2"]) for row in rows]
        )
        segments = np.array([row["segment"] for row in rows])
        assert set(segments) == set(range(min(5, len(np.unique(points, axis=0)))))
        assert all(
            np.abs((points - centroids)[segments == segment].mean(axis=0)).max() <= 0.05
            for segment in set(segments)
        )
        assert len(np.unique(centroids, axis=0)) == len(set(segments))
        squared_distances = np.square(points - centroids).sum(axis=1)
        assert np.allclose(
            squared_distances,
            np.square(points[:, None] - np.unique(centroids, axis=0))
            .sum(axis=2)
            .min(axis=1),
        )
        assert (
            len(rows) < 100
            or squared_distances.sum()
            <= 0.6 * np.square(points - points.mean(axis=0)).sum()
        )


def test_market_segments_form_valid_clusters(spark, data_dir):
    check_segments(predictions.market_segments(spark, data_dir))


def test_market_segments_handle_few_or_nearly_identical_points(spark, tmp_path):
    rows = [
        make_bronze_row(n, 0, price=f"{1_000_000 + n} €", area="80 m²")
        for n in range(150)
    ]
    rows += [
        make_bronze_row(
            200 + n, 0, price=f"{500 + n % 2} €", area="80 m²", operation="rent"
        )
        for n in range(9)
    ]
    result = predictions.market_segments(
        spark, write_tables(tmp_path, bronze_listings=rows)
    )
    assert result.count() == len(rows)
    check_segments(result)


def test_models_handle_single_listing_and_empty_training_sets(spark, tmp_path):
    fields = {
        "price": "900 €",
        "area": "90 m²",
        "bedrooms": 1,
        "property_type_detail": "flat",
    }
    held_out_row = make_bronze_row(
        5, 0, **fields | {"area": "10 m²", "operation": "rent", "city": "beta"}
    )
    single_train_dir = write_tables(
        tmp_path / "one",
        bronze_listings=[
            held_out_row,
            *(make_bronze_row(1, run, **fields) for run in range(5)),
        ],
    )
    assert values(
        predictions.price_model(spark, single_train_dir), "predicted_eur"
    ) == pytest.approx([100, 900], rel=0.01)
    assert values(
        predictions.infer_dwelling_type(spark, single_train_dir), "predicted_type"
    ) == ["flat", "flat"]
    assert (
        values(predictions.delisting_risk(spark, single_train_dir), "risk") == [0] * 6
    )

    empty_train_dir = write_tables(tmp_path / "none", bronze_listings=[held_out_row])
    assert values(predictions.price_model(spark, empty_train_dir), "predicted_eur") == [
        None
    ]
    assert values(
        predictions.infer_dwelling_type(spark, empty_train_dir),
        "predicted_type",
        "confidence",
    ) == [(None, None)]
    assert values(predictions.delisting_risk(spark, empty_train_dir), "risk") == [None]


def test_recrawl_schedule_prioritises_known_price_changes(spark, sample_dir):
    schedule = collect_rows(
        predictions.recrawl_schedule(spark, sample_dir).orderBy("fetch_rank")
    )
    assert [row["fetch_rank"] for row in schedule] == list(range(1, len(schedule) + 1))
    assert sum(row["in_budget"] for row in schedule) == math.ceil(0.25 * len(schedule))
    assert all(
        a["change_chance"] >= b["change_chance"] for a, b in zip(schedule, schedule[1:])
    )

    known_prices = {
        key: row["price_eur"]
        for key, row in current_listings_by_id(sample_dir).items()
        if row["price_eur"]
    }
    actual_prices = {
        row["listing_id"]: brute_force.parse_euros(row["price"])
        for row in brute_force.extract_listings(sample_dir)
    }
    fetched_rows = [
        row
        for row in schedule
        if row["listing_id"] in known_prices and actual_prices.get(row["listing_id"])
    ]
    assert (
        fmean(
            row["in_budget"]
            for row in fetched_rows
            if actual_prices[row["listing_id"]] != known_prices[row["listing_id"]]
        )
        > 0.7
    )


def make_priced_result_page(prices, next_href=None):
    card_template = '<article class="item"><a class="item-link" href="{}"></a><i class="item-price">{} €</i></article>'
    return "".join(
        card_template.format(listing_url(n), price) for n, price in prices
    ) + make_result_page(next_href=next_href)


def test_change_rates_learned_from_cards_beat_constant_rate_on_held_out_run(
    spark, tmp_path
):
    rng, prices_by_run = Random(0), [[1000] * 400]
    for _ in range(11):
        prices_by_run.append(
            [
                price + (rng.random() < (0.04 if n % 5 else 0.6))
                for n, price in enumerate(prices_by_run[-1])
            ]
        )
    *train_runs, held_out_run = prices_by_run
    data_dir = write_tables(
        tmp_path,
        bronze_listings=[
            make_bronze_row(n, 10, 60, price=f"{price} €")
            for n, price in enumerate(train_runs[-1])
        ],
        result_pages=[
            make_capture(
                run,
                f"r{run:03d}",
                f"{ORIGIN}/s/",
                make_priced_result_page(enumerate(prices)),
                seconds=run * 7 * 86_400,
            )
            for run, prices in enumerate(train_runs)
        ],
    )
    scheduled_ids = set(
        values(
            predictions.recrawl_schedule(spark, data_dir).where("in_budget"),
            "listing_id",
        )
    )
    # All listings were fetched at the same time, so a constant rate's recall would equal the budget fraction (25%).
    assert (
        fmean(
            str(n) in scheduled_ids
            for n in range(400)
            if held_out_run[n] != train_runs[-1][n]
        )
        > 0.6
    )


def test_only_fully_crawled_searches_remove_listings_from_schedule(spark, tmp_path):
    def make_page(capture_id, run, path, listing_ids, next_href=None):
        return make_capture(
            capture_id,
            run,
            ORIGIN + path,
            listing_ids
            and make_priced_result_page([(n, 5) for n in listing_ids], next_href),
        )

    pages = [
        make_page(1, "a", "/s/", [1], "/s/page-2"),
        make_page(2, "a", "/s/page-2", [2, 3]),
        make_page(3, "a", "/t/", [4, 5]),
    ]
    pages += [
        make_page(4, "b", "/s/", [6], "/s/page-2"),
        make_page(5, "b", "/s/page-2", None),
        make_page(6, "b", "/t/", [5]),
    ]
    schedule = predictions.recrawl_schedule(
        spark, write_tables(tmp_path, result_pages=pages)
    )
    assert values(schedule, "listing_id") == ["1", "2", "3", "5", "6"]
