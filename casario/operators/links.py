"""Extract listing links and next-page links from search result pages, and follow their pagination."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from casario.functions.selection import Selection
from casario.functions.text import non_empty
from casario.functions.urls import (
    classify_link,
    resolve_url,
    url_origin,
    without_page_number,
)
from casario.functions.values import price_eur
from casario.operators.captures import latest_per_page, filter_loaded
from casario.operators.graphs import traverse_paths
from casario.operators.html import select_html
from casario.operators.skew import lookup_join
from casario.site import PORTAL, SiteProfile

SEARCH_KEYS = ("run_id", "search_url")
VISIT_KEYS = (*SEARCH_KEYS, "page_num")


def _origin(site: SiteProfile) -> Column:
    return lit(site.origin) if site.origin else url_origin("url")


def parse_result_pages(
    captures: DataFrame,
    site: SiteProfile = PORTAL,
    also: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Parse the loaded captures, replacing ``html`` with the selections in ``also`` and these columns:

    - ``hrefs`` and ``links``: the raw href and resolved URL of each card. A card without a link has a null URL.
    - ``next_url`` and ``rule_num``: the next page's URL and the 1-based index of the site rule that matched it.
    """
    rules = {
        f"_next_{rule_num}": rule for rule_num, rule in enumerate(site.next_links, 1)
    }
    card_hrefs = Selection(site.card, inner=site.card_link, read="@href", every=True)
    origin, null = _origin(site), lit(None)
    matched_rule_nums = [
        when(col(name) != "", rule_num) for rule_num, name in enumerate(rules, 1)
    ]
    columns = {
        "links": transform(
            "hrefs", lambda href: when(href != "", resolve_url(href, origin))
        ),
        "next_url": resolve_url(
            coalesce(*map(non_empty, rules), null.cast("string")), origin
        ),
        "rule_num": coalesce(*matched_rule_nums, null.cast("int")),
    }
    return (
        select_html(
            filter_loaded(captures), {"hrefs": card_hrefs, **rules, **(also or {})}
        )
        .withColumns(columns)
        .drop(*rules)
    )


def parse_latest_result_pages(
    captures: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return ``(run_id, page_url, links, next_url, rule_num)`` from the latest loaded capture of each result page."""
    pages = latest_per_page(parse_result_pages(captures, site))
    return pages.select(
        "run_id", col("url").alias("page_url"), "links", "next_url", "rule_num"
    )


def explode_links(pages: DataFrame) -> DataFrame:
    """Explode ``links`` into one row per non-null link, with its ``url`` and its card's ``position`` among all cards."""
    cards = pages.select("*", posexplode_outer("links").alias("position", "url"))
    return cards.where(col("url").isNotNull()).drop("links")


def listing_links(pages: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Return every link on the latest result pages, duplicates included, classified as regular listing or development."""
    return explode_links(pages.select("run_id", "page_url", "links")).withColumns(
        classify_link(col("url"), site)
    )


def parse_pages_with_prices(
    captures: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Parse the latest loaded capture of each result page, including the ``prices`` of its cards."""
    price_selection = {
        "prices": Selection(site.card, inner=site.card_price, every=True)
    }
    return latest_per_page(
        parse_result_pages(captures, site, also=price_selection).drop("hrefs")
    )


def explode_cards(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``(run_id, url, seen_at, card_price_eur)`` and ``extra_columns`` for each link on pages with ``prices``."""
    price = price_eur(get("prices", col("position"))).alias("card_price_eur")
    return explode_links(pages.drop("url")).select(
        "run_id", "url", col("fetched_at").alias("seen_at"), price, *extra_columns
    )


def extract_cards_with_prices(
    captures: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Extract the cards and their prices from the latest loaded capture of each result page."""
    return explode_cards(parse_pages_with_prices(captures, site))


def take_first_links(pages: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` links of each page, numbered from 1 in ``link_num``."""
    cards = transform(
        "links",
        lambda url, position: struct(position.alias("position"), url.alias("url")),
    )
    first_cards = F.slice(
        F.filter(cards, lambda card: card["url"].isNotNull()), 1, limit
    )
    exploded = pages.select(
        "run_id", "page_url", posexplode(first_cards).alias("index", "card")
    )
    return exploded.select(
        "run_id", "page_url", (col("index") + 1).alias("link_num"), "card.*"
    )


def follow_pagination(
    searches: DataFrame, pages: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return the latest result pages that each search visits, with its ``search_url`` and a 1-based ``page_num``.

    Traversal follows next-page links within a run. It stops when there is no next link, at a page that failed to load
    or was already visited, or after the site's ``max_pages``. ``pages`` is read several times, so checkpoint it first.
    """
    start_nodes = searches.select("run_id", col("search_url").alias("start"))
    edges = pages.where(col("next_url") != col("page_url")).select(
        "run_id", col("page_url").alias("node"), col("next_url").alias("successor")
    )
    visits = traverse_paths(
        start_nodes, edges, "run_id", site.max_pages, without_page_number
    ).select(
        "run_id",
        col("start").alias("search_url"),
        (col("step") + 1).alias("page_num"),
        col("node").alias("page_url"),
    )
    return lookup_join(visits, pages, ["run_id", "page_url"])


def summarise_pagination(
    searches: DataFrame, visits: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return the number of ``pages`` visited, the ``last_page_url`` and the ``stop_reason`` for each search."""
    visit_stats = visits.groupBy(*SEARCH_KEYS).agg(
        F.max("page_num").alias("pages"),
        max_by("page_url", "page_num").alias("last_page_url"),
        max_by("next_url", "page_num").alias("next_url"),
        collect_list("page_url").alias("visited"),
    )
    stop_reason = (
        when(col("pages") == 0, "not_started")
        .when(col("next_url").isNull(), "end")
        .when(array_contains("visited", col("next_url")), "loop")
        .when(col("pages") == site.max_pages, "cap")
        .otherwise("uncaptured")
    )
    all_searches = (
        searches.select(*SEARCH_KEYS)
        .distinct()
        .join(visit_stats, list(SEARCH_KEYS), "left")
        .fillna(0, ["pages"])
    )
    return all_searches.select(
        *SEARCH_KEYS, "pages", "last_page_url", stop_reason.alias("stop_reason")
    )
