"""Column expressions for URLs and file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    left,
    length,
    lit,
    md5,
    regexp_substr,
    split,
    substr,
    substring_index,
    translate,
    try_element_at,
    when,
)

from casario.site import SiteProfile


def url_origin(url: Column | str) -> Column:
    """Return the URL up to the first ``/``, ``?`` or ``#`` after ``://``, or null if it has no ``://``."""
    return regexp_substr(url, lit(r"(?s)\A.*?://[^/?#]*"))


def resolve_url(href: Column, origin: Column) -> Column:
    """Resolve ``//host/x`` and ``/x`` links against the origin. Other links, and any with a null origin, are unchanged."""
    resolved = when(
        href.startswith("//"), concat(substring_index(origin, "://", 1), lit(":"), href)
    ).when(href.startswith("/"), concat(origin, href))
    return coalesce(resolved, href)


def search_url(
    operation: Column | str,
    property_type: Column | str,
    city: Column | str,
    site: SiteProfile,
) -> Column:
    """Build the URL of the first search results page from the operation, property type and city slugs."""
    return concat(
        lit(site.origin or ""),
        format_string(site.search_path, operation, property_type, city),
    )


def without_page_number(url: Column) -> Column:
    """Split the URL into ``[prefix, suffix]``, dropping up to three trailing digits of its last number.

    The numbered pages of a search share this key, and at most 1,110 URLs can map to the same key.
    """
    return split(url, r"[0-9]{1,3}+(?=[^0-9]*+\z)")


def strip_page_segment(url: Column | str) -> Column:
    """Drop the last URL segment if it contains a digit, leaving the base URL shared by a search's result pages."""
    last_segment = substring_index(url, "/", -1)
    return left(
        url,
        length(url)
        - when(last_segment.rlike("[0-9]"), length(last_segment)).otherwise(0),
    )


def listing_id(url: Column | str) -> Column:
    """Return the second-to-last URL segment. A URL without a slash gets a deterministic temporary ID from its hash."""
    return coalesce(
        try_element_at(split(url, "/"), lit(-2)), concat(lit("temp_"), md5(url))
    )


def classify_link(url: Column, site: SiteProfile) -> dict[str, Column]:
    """Flag whether a link points to a regular listing or a development. The two flags are independent."""
    return {
        "is_regular": url.contains(site.regular_path),
        "is_development": url.contains(site.development_path),
    }


def normalize_slashes(path: Column | str) -> Column:
    """Replace backslashes with forward slashes, since crawlers on Windows mix the two."""
    return translate(path, "\\", "/")


def extract_run_id(path: Column | str) -> Column:
    """Extract the run ID from a file's ``run_<id>`` parent directory. Return null if the name lacks that prefix."""
    parent_dir = try_element_at(split(normalize_slashes(path), "/"), lit(-2))
    return when(parent_dir.startswith("run_"), substr(parent_dir, lit(len("run_") + 1)))
