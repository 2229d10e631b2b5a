"""Transform captured listing pages into bronze rows. All operators are shuffle-free and support streaming DataFrames."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_extract, when
from pyspark.sql.types import StringType

from casario.functions.features import (
    extract_energy_grade,
    build_feature_columns,
    first_energy_grade,
)
from casario.functions.selection import Selection
from casario.functions.text import coalesce_or_empty
from casario.functions.urls import normalize_slashes, listing_id
from casario.operators.captures import filter_loaded
from casario.operators.html import select_fields, select_html
from casario.schemas import BRONZE_SCHEMA, FAILED_CAPTURES_SCHEMA, MARKET_KEYS
from casario.site import PORTAL, SiteProfile, Vocabulary

_SAVED_PATH_PATTERN = (
    r"(?:\A|/)run_([^/]+)/([^/]+)/([^/]+)/([^/]+)/listings/([^/]+)\.html\z"
)
_SAVED_PATH_PARTS = ("run_id", *MARKET_KEYS, "listing_id")


def energy_notes_selection(site: SiteProfile) -> dict[str, Selection]:
    """Return the selection for all elements that may contain an energy grade."""
    return {
        "energy_notes": Selection(containing=site.vocabulary.energy_markers, every=True)
    }


@lru_cache
def _feature_columns(vocabulary: Vocabulary) -> dict[str, Column]:
    """Build the feature columns. Cached, like ``_energy_grade_columns``, as streams need them for every micro-batch."""
    return build_feature_columns(col("feature_text"), vocabulary)


@lru_cache
def _energy_grade_columns(vocabulary: Vocabulary) -> dict[str, Column]:
    description = col("description")
    return {
        "_in_description": extract_energy_grade(description, vocabulary),
        "_on_page": when(
            description != "", first_energy_grade(col("energy_notes"), vocabulary)
        ),
    }


def with_features(pages: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Lowercase ``feature_text`` and add the rooms, dwelling type, completion year and status parsed from it."""
    lowercased = pages.withColumn("feature_text", lower("feature_text"))
    return lowercased.withColumns(_feature_columns(site.vocabulary))


def with_energy_certificate(pages: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Replace ``energy_notes`` by ``energy_certificate`` and its ``energy_source``.

    The description is searched first, then the notes. A page without a description gets no grade at all.
    """
    grade_columns = _energy_grade_columns(site.vocabulary)
    description_grade = col("_in_description")
    page_grade = col("_on_page")
    certificate_columns = {
        "energy_certificate": coalesce(description_grade, page_grade),
        "energy_source": when(description_grade.isNotNull(), "description").when(
            page_grade.isNotNull(), "page"
        ),
    }
    return (
        pages.withColumns(grade_columns)
        .withColumns(certificate_columns)
        .drop("energy_notes", *grade_columns)
    )


def has_listing_content() -> Column:
    """Return whether an extracted page has a title or a price. A page with neither is blank, blocked or withdrawn."""
    return (col("title") != "") | (col("price") != "")


def with_identity(captures: DataFrame) -> DataFrame:
    """Add ``listing_id`` and ``scraped_at``. Both are derived from the capture, so retries are idempotent."""
    return captures.withColumns(
        {"listing_id": listing_id("url"), "scraped_at": col("fetched_at")}
    )


def extract_page_features(captures: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Return the loaded captures with ``html`` replaced by the feature text and parsed features."""
    return with_features(
        select_fields(filter_loaded(captures), {"feature_text": site.feature_text}),
        site,
    )


def extract_page_energy(captures: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Return the loaded captures with ``html`` replaced by the description, the energy grade and its source."""
    pages = select_fields(
        filter_loaded(captures),
        {"description": site.fields["description"]},
        also=energy_notes_selection(site),
    )
    return with_energy_certificate(pages, site)


def extract_page_values(pages: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Replace ``html`` with all fields and features."""
    extracted = select_fields(
        pages,
        {**site.fields, "feature_text": site.feature_text},
        also=energy_notes_selection(site),
    )
    return with_energy_certificate(with_features(extracted, site), site)


def extract(captures: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Return the loaded captures with ``html`` replaced by ``listing_id``, ``scraped_at`` and all fields and features."""
    return with_identity(extract_page_values(filter_loaded(captures), site))


def extract_attempts(captures: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Return a bronze row per capture with an ``is_loaded`` flag, so a single pass over the HTML also finds failures."""
    flagged = captures.withColumn("is_loaded", col("html").isNotNull())
    return to_bronze(
        with_identity(extract_page_values(flagged, site)),
        "capture_id",
        "run_id",
        "is_loaded",
    )


def split_attempts(attempts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split attempts into the bronze rows of loaded captures and the failed captures."""
    failures = attempts.where("NOT is_loaded").withColumnRenamed(
        "scraped_at", "fetched_at"
    )
    return attempts.where("is_loaded").drop("is_loaded"), failures.select(
        FAILED_CAPTURES_SCHEMA.names
    )


def to_bronze(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns``, then the bronze schema. Missing string columns default to ``""``, others to null."""
    existing_columns = set(df.columns)
    missing_columns = {
        field.name: lit("" if field.dataType == StringType() else None).cast(
            field.dataType
        )
        for field in BRONZE_SCHEMA
        if field.name not in existing_columns
    }
    return (df.withColumns(missing_columns) if missing_columns else df).select(
        *leading_columns, *BRONZE_SCHEMA.names
    )


def parse_saved_listing_paths(saved_pages: DataFrame) -> DataFrame:
    """Keep files matching ``run_<run>/<operation>/<type>/<city>/listings/<id>.html`` and add those parts as columns."""
    path = normalize_slashes("file_path")
    parts = {
        name: regexp_extract(path, _SAVED_PATH_PATTERN, group)
        for group, name in enumerate(_SAVED_PATH_PARTS, 1)
    }
    return saved_pages.where(path.rlike(_SAVED_PATH_PATTERN)).withColumns(parts)


def extract_page_headings(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the untrimmed ``title_tag`` and ``h1_text`` (``""`` when missing from the page)."""
    headings = {"title_tag": Selection("title"), "h1_text": Selection("h1")}
    return select_html(pages, headings).withColumns(
        {name: coalesce_or_empty(name) for name in headings}
    )


def index_saved_pages(files: DataFrame) -> DataFrame:
    """Return the path parts, headings and URL of each file from ``parse_saved_listing_paths``."""
    return extract_page_headings(files).select(
        "file_path", *_SAVED_PATH_PARTS, "title_tag", "h1_text", "url"
    )
