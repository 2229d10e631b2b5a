"""Individual harvest stages, each returning its input alongside its output, for tracing the origin of a value."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from casario.functions import urls
from casario.lineage import checkpoint_df
from casario.operators import captures, harvest, html, links, listings, searches
from casario.plans.inputs import read_listing_pages, read_visits
from casario.schemas import MARKET_KEYS, PAGE_KEYS
from casario.site import PORTAL, SiteProfile
from casario.sources.tables import read_documents, read_table


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.load_profiles(read_table(spark, data_dir, "site_configs"))


def configured_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations, property types and cities that each profile searches, in config file order."""
    return searches.explode_dimension_values(_read_profiles(spark, data_dir)).drop(
        "default_slugs"
    )


def configured_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL slugs defined by each profile."""
    return searches.explode_slugs(_read_profiles(spark, data_dir))


def translated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each configured search value to its URL slug."""
    profiles = checkpoint_df(_read_profiles(spark, data_dir))
    values = searches.translate_slugs(
        searches.explode_dimension_values(profiles), searches.explode_slugs(profiles)
    )
    return values.select("profile", "dimension", "position", "value", "slug")


def resolved_hrefs(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return each distinct raw card href with its resolved URL, kind and listing id."""
    pages = links.parse_result_pages(
        read_documents(spark, data_dir, "result_pages"), site
    )
    pairs = (
        pages.select(inline(arrays_zip("hrefs", "links")).alias("href", "url"))
        .dropna()
        .distinct()
    )
    return pairs.withColumns(
        {**urls.classify_link(col("url"), site), "listing_id": urls.listing_id("url")}
    )


def linked_captures(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Left join each discovered link and its search to the page's latest loaded capture, null if none loaded."""
    targets = read_table(spark, data_dir, "search_targets")
    discovered_links = harvest.get_links_with_search(
        targets, read_visits(spark, data_dir, site)
    )
    pages = captures.filter_loaded(read_table(spark, data_dir, "detail_pages")).select(
        *PAGE_KEYS, "capture_id", "fetched_at"
    )
    return discovered_links.join(
        captures.latest_per_page(pages), list(PAGE_KEYS), "left"
    )


def capture_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing page load attempt and whether it is routed to extraction or to the rejects."""
    return captures.deduplicate_captures(
        captures.with_load_status(read_table(spark, data_dir, "detail_pages"))
    )


def capture_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze columns derived from each loaded capture's metadata, without parsing its HTML."""
    rows = listings.with_identity(
        captures.filter_loaded(read_table(spark, data_dir, "detail_pages"))
    )
    return captures.deduplicate_captures(
        rows.select(
            "capture_id", "run_id", "listing_id", "url", "scraped_at", *MARKET_KEYS
        )
    )


def feature_texts(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return each listing page's trimmed, lower-cased feature text with the features extracted from it."""
    return captures.deduplicate_captures(
        listings.extract_page_features(read_listing_pages(spark, data_dir), site)
    )


def full_descriptions(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return each listing page's full description with the truncated version that is stored."""
    description_field = site.fields["description"]
    fields = {
        "full_description": replace(description_field, max_chars=None),
        "description": description_field,
    }
    return captures.deduplicate_captures(
        html.select_fields(read_listing_pages(spark, data_dir), fields)
    )
