"""Derive links, listings and crawl metrics by joining a run's visited result pages with its listing pages.

``visits`` is the output of ``links.follow_pagination``. Visits are ordered by search URL, then page number. A search
has at most ``max_pages`` visits, which bounds the size of every per-search window in this module.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    bool_and,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    flatten,
    lag,
    lit,
    row_number,
    size,
    struct,
    when,
)

from casario.functions.urls import classify_link
from casario.lineage import checkpoint_df
from casario.operators.captures import (
    count_attempts_per_page,
    deduplicate_captures,
    latest_per_page,
    filter_loaded,
    get_loaded_urls,
    deduplicate_hot_pages,
)
from casario.operators.links import SEARCH_KEYS, VISIT_KEYS, explode_links
from casario.operators.listings import extract, to_bronze
from casario.operators.skew import first_per_key, lookup_join
from casario.schemas import MARKET_KEYS, PAGE_KEYS
from casario.site import PORTAL, SiteProfile


def aggregate_discovered_links(visits: DataFrame) -> DataFrame:
    """Return one row per run and linked URL, with its first occurrence and ``occurrences`` and ``searches`` counts."""
    per_search = (
        explode_links(visits)
        .groupBy(*PAGE_KEYS, "search_url")
        .agg(
            F.min(struct("search_url", "page_num", "position")).alias("first"),
            count("*").alias("occurrences"),
        )
    )
    return (
        per_search.groupBy(*PAGE_KEYS)
        .agg(
            F.min("first").alias("first"),
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("searches"),
        )
        .select(*PAGE_KEYS, "first.*", "occurrences", "searches")
    )


def get_links_with_search(
    targets: DataFrame, visits: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run and linked URL, with the URL and parameters of the first search (by URL) that lists it.

    ``per`` names additional grouping columns of ``targets``, such as a profile. Links are deduplicated within each
    group.
    """
    searches = first_per_key(
        targets.select(*per, *SEARCH_KEYS, *MARKET_KEYS),
        [*per, *SEARCH_KEYS],
        MARKET_KEYS,
    )
    links = explode_links(
        lookup_join(searches, visits.select(*SEARCH_KEYS, "links"), SEARCH_KEYS)
    ).drop("position")
    return first_per_key(links, [*per, *PAGE_KEYS], ["search_url"])


def extract_latest_listings(
    detail_captures: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Extract a bronze row from the latest loaded capture of each listing page, without the search parameters."""
    return to_bronze(
        latest_per_page(extract(deduplicate_hot_pages(detail_captures), site)), "run_id"
    ).drop(*MARKET_KEYS)


def get_latest_capture_ids(links: DataFrame, detail_captures: DataFrame) -> DataFrame:
    """Return the links whose page loaded, with the latest successful ``capture_id``. No HTML is shuffled."""
    latest = latest_per_page(
        filter_loaded(detail_captures).select(*PAGE_KEYS, "fetched_at", "capture_id")
    )
    return links.join(latest.drop("fetched_at"), list(PAGE_KEYS))


def extract_selected_listings(
    selected_captures: DataFrame, detail_captures: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Extract bronze rows for ``selected_captures`` only, with their search parameters.

    The join key is ``capture_id`` which, unlike the URL, is never skewed.
    """
    pages = detail_captures.drop(*MARKET_KEYS).join(
        selected_captures.select("capture_id", *MARKET_KEYS), "capture_id"
    )
    return deduplicate_captures(
        to_bronze(extract(pages, site), "capture_id", "run_id")
    ).drop("capture_id")


def find_failed_links(links: DataFrame, detail_captures: DataFrame) -> DataFrame:
    """Return the links whose page never loaded in their run, with the failure ``reason`` and attempt count."""
    with_attempts = links.join(
        count_attempts_per_page(detail_captures), list(PAGE_KEYS), "left"
    ).fillna(0, ["attempts", "failures"])
    reason = when(col("attempts") > 0, "load_failed").otherwise("not_captured")
    never_loaded = with_attempts.where(col("attempts") == col("failures"))
    return never_loaded.select(
        *PAGE_KEYS, "search_url", reason.alias("reason"), "attempts", "last_attempt_at"
    )


def new_links(visits: DataFrame, detail_captures: DataFrame) -> DataFrame:
    """Return each visit's distinct links that no earlier visit processed, with ``position`` and ``is_loaded``.

    A link counts as processed once it has appeared in a visit and its page has loaded, so a link that never loads is
    new in every visit that lists it.
    """
    links = checkpoint_df(
        explode_links(
            visits.select(*VISIT_KEYS, array_distinct("links").alias("links"))
        )
    )
    visit_key = struct("search_url", "page_num")
    first_visits = first_per_key(links, PAGE_KEYS, ["search_url", "page_num"]).select(
        *PAGE_KEYS, visit_key.alias("done_at")
    )
    processed_links = first_visits.join(
        get_loaded_urls(detail_captures), list(PAGE_KEYS), "left_semi"
    )
    return (
        lookup_join(links, processed_links, PAGE_KEYS, "left")
        .withColumn("is_loaded", col("done_at").isNotNull())
        .where(~col("is_loaded") | (col("done_at") == visit_key))
        .drop("done_at")
    )


def compute_page_link_stats(
    visits: DataFrame, detail_captures: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Count ``cards``, ``links``, ``regular_links``, ``development_links`` and ``new_links`` per visit."""
    visits = checkpoint_df(visits)
    urls_by_metric = {
        "cards": col("links"),
        "links": array_compact("links"),
        "regular_links": F.filter(
            "links", lambda url: classify_link(url, site)["is_regular"]
        ),
        "development_links": F.filter(
            "links", lambda url: classify_link(url, site)["is_development"]
        ),
    }
    counts = [
        size(urls).cast("long").alias(name) for name, urls in urls_by_metric.items()
    ]
    new_link_counts = (
        new_links(visits, detail_captures)
        .groupBy(*VISIT_KEYS)
        .agg(count("*").alias("new_links"))
    )
    return (
        visits.select(*VISIT_KEYS, "page_url", *counts)
        .join(new_link_counts, list(VISIT_KEYS), "left")
        .fillna(0, ["new_links"])
    )


def compute_running_progress(
    visits: DataFrame, detail_captures: DataFrame
) -> DataFrame:
    """Compute each loaded link's ``link_index`` among its page's ``new_links`` and its search's ``running_total``."""
    page_window = Window.partitionBy(*VISIT_KEYS)
    search_window = Window.partitionBy(*SEARCH_KEYS).orderBy("page_num", "position")
    return (
        new_links(visits, detail_captures)
        .withColumn("running_total", count_if("is_loaded").over(search_window))
        .withColumn("link_index", row_number().over(page_window.orderBy("position")))
        .withColumn("new_links", count("*").over(page_window))
        .where("is_loaded")
        .select(
            *PAGE_KEYS,
            "search_url",
            "page_num",
            "link_index",
            "new_links",
            "running_total",
        )
    )


def compute_run_totals(
    runs: DataFrame, targets: DataFrame, visits: DataFrame, detail_captures: DataFrame
) -> DataFrame:
    """Count distinct ``searches``, ``pages`` and ``links`` per run, splitting links into ``listings`` and ``failed``."""
    pages = checkpoint_df(visits.select("run_id", "page_url", "links").distinct())
    loaded_urls = get_loaded_urls(detail_captures).withColumn("is_loaded", lit(True))
    links = (
        explode_links(pages)
        .select(*PAGE_KEYS)
        .distinct()
        .join(loaded_urls, list(PAGE_KEYS), "left")
    )
    counts = [
        targets.groupBy("run_id").agg(count_distinct("search_url").alias("searches")),
        pages.groupBy("run_id").agg(count("*").alias("pages")),
        links.groupBy("run_id").agg(
            count("*").alias("links"), count("is_loaded").alias("listings")
        ),
    ]
    totals = reduce(
        lambda left, right: left.join(right, "run_id", "left"), counts, runs
    ).fillna(0)
    return totals.withColumn("failed", col("links") - col("listings"))


def find_orphan_captures(
    visits: DataFrame, result_captures: DataFrame, detail_captures: DataFrame
) -> DataFrame:
    """Return the loaded result and detail pages (``kind``) that are unreachable from any search in their run."""
    visits = checkpoint_df(visits.select("run_id", "page_url", "links"))

    def find_orphans(
        kind: str, captures: DataFrame, reachable_urls: DataFrame
    ) -> DataFrame:
        pages = count_attempts_per_page(filter_loaded(captures)).join(
            reachable_urls.select(*PAGE_KEYS).distinct(), list(PAGE_KEYS), "left_anti"
        )
        return pages.select(
            lit(kind).alias("kind"),
            *PAGE_KEYS,
            col("attempts").alias("captures"),
            col("last_attempt_at").alias("last_fetched_at"),
        )

    result_orphans = find_orphans(
        "result", result_captures, visits.withColumnRenamed("page_url", "url")
    )
    return result_orphans.unionByName(
        find_orphans("detail", detail_captures, explode_links(visits))
    )


def compute_search_rank_changes(visits: DataFrame) -> DataFrame:
    """Compare each link's ``result_rank`` in a search with its rank in that search's previous run with links."""
    sorted_pages = array_sort(collect_list(struct("page_num", "links")))
    rankings = (
        visits.groupBy(*SEARCH_KEYS)
        .agg(
            array_distinct(array_compact(flatten(sorted_pages["links"]))).alias("links")
        )
        .where(size("links") > 0)
        .withColumn(
            "previous_run_id",
            lag("run_id").over(Window.partitionBy("search_url").orderBy("run_id")),
        )
    )
    rank = col("position") + 1
    link_window = Window.partitionBy("search_url", "url").orderBy("run_id")
    previous_rank = when(
        lag("run_id").over(link_window) == col("previous_run_id"),
        lag(rank).over(link_window),
    )
    return (
        explode_links(rankings)
        .select(
            *SEARCH_KEYS,
            "url",
            rank.alias("result_rank"),
            "previous_run_id",
            previous_rank.alias("previous_rank"),
        )
        .withColumn("places_gained", col("previous_rank") - col("result_rank"))
    )


def filter_unseen(links: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the rows whose run and URL are not in ``seen``, preserving duplicates."""
    return lookup_join(
        links, seen.select(*PAGE_KEYS).distinct(), PAGE_KEYS, "left_anti"
    )


def merge_seen(seen: DataFrame, detail_captures: DataFrame) -> DataFrame:
    """Merge loaded URLs into the seen set, flagging new entries as ``added``. Failed URLs stay eligible for retry."""
    existing_urls = seen.select(*PAGE_KEYS, lit(False).alias("added"))
    loaded_urls = filter_loaded(detail_captures).select(
        *PAGE_KEYS, lit(True).alias("added")
    )
    return (
        existing_urls.unionByName(loaded_urls)
        .groupBy(*PAGE_KEYS)
        .agg(bool_and("added").alias("added"))
    )
