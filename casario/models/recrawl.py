"""Prioritize listing pages for recrawling.

A listing has two change types. Price changes appear on both its detail page and its result card, so every run observes
them. Other edits appear only in the detail page's update date. Each is a Poisson process with a per-listing rate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    when,
)

from casario.functions.times import seconds_between
from casario.functions.urls import listing_id, strip_page_segment
from casario.lineage import checkpoint_df, written
from casario.operators.captures import filter_failed
from casario.operators.links import explode_cards, parse_pages_with_prices
from casario.operators.ordered import with_row_number
from casario.operators.silver import filter_numeric_ids
from casario.operators.skew import lookup_join
from casario.schemas import PAGE_KEYS
from casario.site import PORTAL, SiteProfile

_SEGMENT_KEYS = ("operation", "property_type")
_TRACKED_COLUMNS = {"price": "price_eur", "edit": "updated_on"}
_SECONDS_PER_DAY = 86_400

# Prior strength: after this many days of observation, a listing's history has the same weight as its segment's rate.
_PRIOR_DAYS = 45

# Listings are bucketed by rounded priority and a hash before ranking, to avoid a single-partition sort.
_PRIORITY_STEPS, _LOTS_PER_STEP = 10_000, 32


def _days_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / _SECONDS_PER_DAY


def _last_complete_runs(pages: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the latest run per ``search`` in which every requested or linked page loaded and contained cards."""
    page_references = (
        pages.select(*PAGE_KEYS, (size("links") > 0).alias("has_cards"))
        .union(
            pages.where("next_url IS NOT NULL").select("run_id", "next_url", lit(False))
        )
        .union(failures.select(*PAGE_KEYS, lit(False)))
    )
    page_status = page_references.groupBy(*PAGE_KEYS).agg(
        bool_or("has_cards").alias("has_cards")
    )
    run_status = page_status.groupBy(
        strip_page_segment("url").alias("search"), "run_id"
    ).agg(bool_and("has_cards").alias("complete"))
    return (
        run_status.where("complete")
        .groupBy("search")
        .agg(F.max("run_id").alias("complete_run"))
    )


def extract_card_observations(
    result_captures: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return the latest card per listing and run: ``(listing_id, run_id, url, seen_at, price_eur, on_offer)``.

    A card is ``on_offer`` unless a later run crawled its search completely, so a failed page never delists a listing.
    """
    pages = checkpoint_df(parse_pages_with_prices(result_captures, site))
    complete_runs = written(_last_complete_runs(pages, filter_failed(result_captures)))
    joined_pages = lookup_join(
        pages.withColumn("search", strip_page_segment("url")),
        complete_runs,
        ["search"],
        "left",
    )
    is_current = coalesce(col("run_id") >= col("complete_run"), lit(True))
    cards = explode_cards(
        joined_pages.withColumn("on_offer", is_current), "on_offer"
    ).withColumn("listing_id", listing_id("url"))
    latest_card = F.max(
        struct("seen_at", "url", col("card_price_eur").alias("price_eur"))
    ).alias("last")
    per_run = (
        filter_numeric_ids(cards)
        .groupBy("listing_id", "run_id")
        .agg(latest_card, bool_or("on_offer").alias("on_offer"))
    )
    return per_run.select("listing_id", "run_id", "last.*", "on_offer")


def _summarise_listing_history(
    silver: DataFrame, card_observations: DataFrame
) -> DataFrame:
    """Aggregate page loads and cards into one row per listing. A listing has at most two observations per run."""
    page_loads = silver.select(
        "listing_id",
        "run_id",
        *_SEGMENT_KEYS,
        *_TRACKED_COLUMNS.values(),
        col("scraped_at").alias("seen_at"),
    )
    observations = page_loads.unionByName(card_observations, allowMissingColumns=True)
    seen_at = col("seen_at")
    is_page_load = col("on_offer").isNull()
    has_price = col("price_eur").isNotNull()
    sort_key = struct(seen_at, is_page_load, "run_id")
    preceding_window = (
        Window.partitionBy("listing_id")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    change_aggs = []
    for change_type, name in _TRACKED_COLUMNS.items():
        observations = observations.withColumn(
            change_type,
            col(name) != last(name, ignorenulls=True).over(preceding_window),
        )
        observed_at = when(col(name).isNotNull(), seen_at)
        observed_days = coalesce(
            _days_between(F.min(observed_at), F.max(observed_at)), lit(0.0)
        )
        change_aggs += [
            count_if(change_type).alias(f"{change_type}_changes"),
            observed_days.alias(f"{change_type}_days"),
        ]
    return observations.groupBy("listing_id").agg(
        *change_aggs,
        *(
            max_by(name, when(is_page_load, sort_key)).alias(name)
            for name in _SEGMENT_KEYS
        ),
        max_by("url", when(col("on_offer"), sort_key)).alias("url"),
        F.min(seen_at).alias("first_seen_at"),
        F.max(seen_at).alias("last_seen_at"),
        F.max(when(is_page_load, seen_at)).alias("last_loaded_at"),
        F.max(when(has_price, seen_at)).alias("last_priced_at"),
        min_by("price_eur", when(has_price, sort_key)).alias("first_price_eur"),
        max_by("price_eur", when(has_price & is_page_load, sort_key)).alias(
            "loaded_price_eur"
        ),
        max_by("price_eur", when(has_price, sort_key)).alias("last_price_eur"),
    )


def estimate_change_rates(silver: DataFrame, card_observations: DataFrame) -> DataFrame:
    """Return each listing's history with daily ``price_rate`` and ``edit_rate``. ``url`` is null unless it is on offer.

    Rates use hierarchical gamma priors: a listing's rate is shrunk toward its segment's (operation and property type),
    which is in turn shrunk toward the global rate.
    """
    histories = checkpoint_df(_summarise_listing_history(silver, card_observations))
    sum_aggs = [
        F.sum(f"{change_type}_{metric}").alias(f"{change_type}_{metric}")
        for change_type in _TRACKED_COLUMNS
        for metric in ("changes", "days")
    ]
    totals = histories.agg(*sum_aggs).fillna(0).first()

    def smoothed_rate(change_type: str, prior: Column | float) -> Column:
        return (col(f"{change_type}_changes") + prior * _PRIOR_DAYS) / (
            col(f"{change_type}_days") + _PRIOR_DAYS
        )

    global_rates = {
        change_type: (totals[f"{change_type}_changes"] + 1)
        / (totals[f"{change_type}_days"] + 365)
        for change_type in _TRACKED_COLUMNS
    }
    priors = [
        smoothed_rate(change_type, rate).alias(f"{change_type}_rate")
        for change_type, rate in global_rates.items()
    ]
    segment_rates = written(
        histories.groupBy(*_SEGMENT_KEYS).agg(*sum_aggs).select(*_SEGMENT_KEYS, *priors)
    )
    listing_rates = {
        f"{change_type}_rate": smoothed_rate(change_type, col(f"{change_type}_rate"))
        for change_type in _TRACKED_COLUMNS
    }
    return lookup_join(histories, segment_rates, _SEGMENT_KEYS).withColumns(
        listing_rates
    )


def build_recrawl_schedule(
    rates: DataFrame, budget_share: float, days_ahead: float
) -> DataFrame:
    """Rank active listings for a run ``days_ahead`` days after the latest observation.

    The top ``budget_share`` are flagged ``in_budget``. Listings with ``reason`` "repriced" rank first: their card price
    changed since the last page load, or since they were first seen if never loaded. The rest ("due" or "unloaded")
    follow. Both groups are ordered by the probability of an unobserved change, which increases with the change rates
    and the time since each change type was last observed.
    """
    as_of = lit(rates.agg(F.max("last_seen_at").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )

    def expected_changes(rate_column: str, since_column: str) -> Column:
        return col(rate_column) * (
            _days_between(coalesce(since_column, "first_seen_at"), as_of) + days_ahead
        )

    change_probability = 1 - exp(
        -expected_changes("price_rate", "last_priced_at")
        - expected_changes("edit_rate", "last_loaded_at")
    )
    is_repriced = col("last_price_eur") != coalesce(
        "loaded_price_eur", "first_price_eur"
    )
    reason = (
        when(is_repriced, "repriced")
        .when(col("last_loaded_at").isNull(), "unloaded")
        .otherwise("due")
    )
    priority = F.round(
        _PRIORITY_STEPS * (change_probability + when(is_repriced, 1).otherwise(0))
    ).cast("long")
    scored = checkpoint_df(
        rates.where("url IS NOT NULL").withColumns(
            {"reason": reason, "priority": priority}
        )
    )

    bucket = (
        pmod(F.hash("listing_id"), lit(_LOTS_PER_STEP))
        - col("priority") * _LOTS_PER_STEP
    )
    return with_row_number(
        scored, [], ["listing_id"], bucket, "fetch_rank", "candidates"
    ).select(
        "fetch_rank",
        "listing_id",
        "url",
        "reason",
        "last_loaded_at",
        (col("price_rate") + col("edit_rate")).alias("changes_per_day"),
        least(col("priority") / _PRIORITY_STEPS, lit(1.0)).alias("change_chance"),
        (col("fetch_rank") <= ceil(budget_share * col("candidates"))).alias(
            "in_budget"
        ),
    )
