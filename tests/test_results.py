"""Compare every exact query with a reference implementation, on both the sample and edge-case datasets."""

import pyarrow as pa
import pytest

from casario.catalog import jobs
from tests import brute_force
from tests.support import assert_same_rows, run_reference_sql

JOBS_WITH_SAME_NAME_SQL = """
    agency_share area_price_curves best_value_listings canonical_parishes capture_pacing column_fill_rates
    comparable_listings current_listings duplicate_properties export_bronze_csv failure_streaks fill_missing_fields
    latest_captures listing_spells listing_staleness listing_survival log_sessions market_summary matched_price_index
    parse_scraper_logs parse_titles price_cuts price_history price_outliers price_per_m2_by_parish relisting_chains
    rental_yield replace_run_snapshot retry_outcomes silver_listings snapshot_diff update_seen_links validate_bronze
"""
SQL_REFERENCES = {name: name for name in JOBS_WITH_SAME_NAME_SQL.split()} | {
    "stream_crawl_sessions": "crawl_sessions",
    "stream_current_listings": "latest_bronze_rows",
    "stream_price_changes": "price_changes",
}

JOBS_FROM_EXTRACTED_ROWS = """
    capture_identities energy_certificates feature_texts full_descriptions listing_features listing_fields
"""
BRUTE_FORCE_REFERENCES = {
    name: getattr(brute_force, name) for name in jobs() if hasattr(brute_force, name)
}
BRUTE_FORCE_REFERENCES |= dict.fromkeys(
    JOBS_FROM_EXTRACTED_ROWS.split(), brute_force.extract_listings
)
BRUTE_FORCE_REFERENCES["configured_values"] = brute_force.translated_values


def column_names_and_types(schema: pa.Schema) -> list:
    return list(zip(schema.names, schema.types))


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_matches_sql_reference(result_of, data_dir, name):
    result = result_of(name, data_dir)
    expected = run_reference_sql(data_dir, SQL_REFERENCES[name])
    assert expected.num_rows > 0
    assert column_names_and_types(result.schema) == column_names_and_types(
        expected.schema
    )
    assert_same_rows(result, expected.to_pylist())


@pytest.mark.parametrize("name", BRUTE_FORCE_REFERENCES)
def test_matches_brute_force_reference(result_of, data_dir, name):
    expected = list(BRUTE_FORCE_REFERENCES[name](data_dir))
    assert expected
    assert_same_rows(result_of(name, data_dir), expected)
