"""Jobs that extract fields and features from captured pages."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, posexplode

from casario.concurrency import run_concurrently
from casario.lineage import checkpoint_df, new_folder
from casario.operators import html, layouts, links, listings
from casario.operators.captures import (
    deduplicate_captures,
    filter_failed,
    filter_loaded,
)
from casario.plans.inputs import read_listing_captures, read_listing_pages
from casario.site import ARTICLE_SITE, PORTAL, SiteProfile
from casario.sources.files import read_saved_pages
from casario.sources.run_folders import write_csv_runs, write_runs
from casario.sources.tables import (
    filter_by_runs,
    read_documents,
    read_table,
    repartition_if_few_splits,
)


def extract_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
    site: SiteProfile = PORTAL,
) -> DataFrame:
    """Parse each loaded listing page into a bronze row, including its originating search.

    Writes the rows to ``bronze`` and the failed captures to ``rejects``, both partitioned by run.
    """
    output_dir = output_dir or new_folder(spark, "extract_listings")
    captures = read_table(spark, data_dir, "detail_pages", runs)
    rows = listings.to_bronze(
        listings.extract(repartition_if_few_splits(captures), site),
        "capture_id",
        "run_id",
    )
    # Deduplication is the only shuffle of the wide rows, and it also balances the partitions for the write.
    bronze, _ = run_concurrently(
        spark,
        lambda: write_runs(
            deduplicate_captures(rows),
            f"{output_dir}/bronze",
            covering=captures,
            gather=False,
        ),
        lambda: write_runs(
            deduplicate_captures(filter_failed(captures)),
            f"{output_dir}/rejects",
            covering=captures,
        ),
    )
    return bronze


def listing_fields(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Extract the raw text fields from each loaded listing page."""
    return deduplicate_captures(
        html.select_fields(read_listing_pages(spark, data_dir), site.fields)
    )


def listing_features(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Extract the rooms, dwelling type, completion year and condition from each listing page."""
    return deduplicate_captures(
        listings.extract_page_features(read_listing_pages(spark, data_dir), site).drop(
            "feature_text"
        )
    )


def energy_certificates(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Extract each listing page's energy rating and whether it came from the description or elsewhere."""
    pages = listings.extract_page_energy(read_listing_pages(spark, data_dir), site)
    return deduplicate_captures(
        pages.select(
            "capture_id", "energy_certificate", col("energy_source").alias("source")
        )
    )


def find_elements_by_text(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return all candidate elements for the text-based area and energy rules, for debugging unexpected values."""
    phrases = [
        phrase
        for field in site.fields.values()
        for selection in field.selections
        for phrase in selection.containing
    ]
    pages = html.find_elements_mentioning(
        read_listing_pages(spark, data_dir), [*phrases, *site.vocabulary.energy_markers]
    )
    matches = deduplicate_captures(pages).select(
        "capture_id", posexplode("matches").alias("index", "match")
    )
    return matches.select(
        "capture_id", (col("index") + 1).alias("match_num"), "match.*"
    )


def probe_price_selectors(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return the matches of each candidate price selector on each listing page, for debugging missing prices."""
    pages = deduplicate_captures(
        html.probe_selectors(read_listing_pages(spark, data_dir), site.price_probes)
    )
    probes = pages.select("capture_id", "page_title", inline("probes"))
    return probes.select(
        "capture_id", "selector", "page_title", "matches", "first_text", "second_text"
    )


def listing_page_elements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Collection[str] | None = None,
    selector: str = "*",
) -> DataFrame:
    """Explode the loaded listing pages into one row per element, for prototyping extraction rules in plain SQL.

    Writes ``elements``, partitioned by run. An element's descendants are the rows with a ``position`` between its own
    ``position`` and its ``stop``; ``own_text`` is its first direct text node.
    """
    captures = read_table(spark, data_dir, "detail_pages", runs)
    # Deduplicate before exploding, because a page is smaller than its element rows.
    pages = deduplicate_captures(
        filter_loaded(captures).select("capture_id", "run_id", "html")
    )
    elements = html.explode_elements(
        pages, selector, ["class", "href"]
    ).withColumnRenamed("index", "position")
    position_cols = ("position", "stop", "parent", "depth")
    content_cols = ("tag", "attributes.class", "attributes.href")
    rows = elements.select(
        "capture_id", "run_id", *position_cols, *content_cols, "own_text", "text"
    )
    path = f"{output_dir or new_folder(spark, 'listing_page_elements')}/elements"
    return write_runs(rows, path, covering=captures, gather=False)


def markup_changes(
    spark: SparkSession,
    data_dir: str,
    site: SiteProfile = PORTAL,
    min_shift: float = 0.05,
) -> DataFrame:
    """Detect CSS classes added to or removed from listing pages between runs, as an early warning of a redesign."""
    return layouts.detect_markup_changes(
        read_listing_captures(spark, data_dir), site, min_shift
    )


def feature_phrases(
    spark: SparkSession, data_dir: str, site: SiteProfile = PORTAL
) -> DataFrame:
    """Summarise the phrases in the feature lists and how often the feature rules match each one."""
    return layouts.summarise_feature_phrases(
        read_documents(spark, data_dir, "detail_pages"), site
    )


def other_site_fields(
    spark: SparkSession, data_dir: str, site: SiteProfile = ARTICLE_SITE
) -> DataFrame:
    """Extract the text fields from the raw ``pages`` table using another site's profile."""
    return html.select_fields(
        read_documents(spark, data_dir, "pages").drop("url"), site.fields
    )


def other_site_links(
    spark: SparkSession, data_dir: str, site: SiteProfile = ARTICLE_SITE
) -> DataFrame:
    """Extract the card links from the raw ``pages`` table using another site's profile."""
    pages = links.parse_result_pages(read_documents(spark, data_dir, "pages"), site)
    cards = arrays_zip(col("hrefs").alias("href"), col("links").alias("link_url"))
    rows = pages.select("page_id", posexplode(cards).alias("position", "card"))
    return rows.select("page_id", "position", "card.*").dropna(subset="link_url")


def index_saved_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
    runs: Collection[str] | None = None,
) -> DataFrame:
    """Index saved listing files by their path, page title and heading.

    Reads the HTML files under ``files_dir`` if given, otherwise the ``saved_pages`` table. Writes ``index`` as CSV,
    partitioned by run.
    """
    output_dir = output_dir or new_folder(spark, "index_saved_pages")
    files = (
        read_saved_pages(spark, files_dir, runs)
        if files_dir
        else read_documents(spark, data_dir, "saved_pages")
    )
    index = checkpoint_df(
        listings.index_saved_pages(
            filter_by_runs(listings.parse_saved_listing_paths(files), runs)
        )
    )
    write_csv_runs(index, f"{output_dir}/index")
    return index
