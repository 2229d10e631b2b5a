"""Crawl monitoring metrics: pacing, retries, outages and selector health.

A run's captures can be skewed towards one city or one timestamp, for example after a bulk import. Captures are
therefore aggregated per timestamp first, and the timestamps are sorted in one-second chunks rather than all at once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    expr,
    inline,
    lag,
    lit,
    shiftright,
    struct,
    when,
)

from casario.functions.text import trim_whitespace
from casario.functions.times import time_bucket, seconds_between
from casario.functions.values import price_eur
from casario.lineage import written
from casario.operators.captures import latest_per_page, filter_loaded, with_load_status
from casario.operators.html import select_fields, select_html
from casario.operators.links import extract_cards_with_prices
from casario.operators.listings import has_listing_content
from casario.operators.ordered import with_nearest
from casario.operators.quantiles import Quantile, aggregate
from casario.operators.skew import first_per_key, lookup_join
from casario.schemas import PAGE_KEYS
from casario.site import PORTAL, SiteProfile, TextField

CITY_CRAWL_KEYS = ("run_id", "city")
_INSTANT_KEYS = (*CITY_CRAWL_KEYS, "fetched_at")
_CHUNK_SECONDS = 1

# Loads with the same timestamp are sorted in id ranges. These sizes bound task size for any distribution of 64-bit ids.
_ID_CHUNK_BITS, _ID_BLOCK_CHUNKS = 16, 2**24


def _with_nearest_instant(
    instants: DataFrame, output_col: str, value_col: str, following: bool = False
) -> DataFrame:
    chunk = time_bucket(col("fetched_at"), _CHUNK_SECONDS)
    return with_nearest(
        instants,
        CITY_CRAWL_KEYS,
        ["fetched_at"],
        chunk,
        {output_col: col(value_col)},
        following=following,
    )


def compute_capture_pacing(captures: DataFrame, pause_seconds: float = 8) -> DataFrame:
    """Summarise the gaps between consecutive page loads per run and city, counting those under ``pause_seconds``."""
    loads = captures.select("capture_id", *_INSTANT_KEYS)
    instants = loads.groupBy(*_INSTANT_KEYS).agg(F.min("capture_id").alias("first_id"))
    loads_with_previous = lookup_join(
        loads.distinct(),
        _with_nearest_instant(instants, "before", "fetched_at"),
        _INSTANT_KEYS,
    )
    previous_fetched_at = expr("if(capture_id = first_id, before, fetched_at)")
    return aggregate(
        loads_with_previous.select(
            *CITY_CRAWL_KEYS,
            seconds_between(previous_fetched_at, col("fetched_at")).alias("gap"),
        ),
        CITY_CRAWL_KEYS,
        captures=count("*"),
        min_gap_s=F.min("gap"),
        mean_gap_s=avg("gap"),
        median_gap_s=Quantile("gap"),
        max_gap_s=F.max("gap"),
        short_gaps=count_if(col("gap") < pause_seconds),
    )


def summarise_retries(captures: DataFrame) -> DataFrame:
    """Count each run's URLs that loaded on the first attempt, on a retry, or never, with the mean recovery time."""
    attempt = struct("fetched_at", "capture_id")
    pages = captures.groupBy(*PAGE_KEYS).agg(
        F.min(attempt).alias("first"),
        F.min(when(col("html").isNotNull(), attempt)).alias("success"),
    )
    first_attempt = col("first")
    first_success = col("success")
    recovery_seconds = when(
        first_attempt != first_success,
        seconds_between(first_attempt["fetched_at"], first_success["fetched_at"]),
    )
    return pages.groupBy("run_id").agg(
        count("*").alias("urls"),
        count_if(first_attempt == first_success).alias("first_try"),
        count(recovery_seconds).alias("recovered"),
        count_if(first_success.isNull()).alias("lost"),
        avg(recovery_seconds).alias("mean_recovery_s"),
    )


def _failures_with_next_success(loads: DataFrame) -> DataFrame:
    """Return each distinct failed ``attempt`` with the next ``success``, at the same or a later timestamp."""
    success = when(col("is_loaded"), col("attempt"))
    instants = loads.groupBy(*_INSTANT_KEYS).agg(
        F.min(success).alias("first"), every("is_loaded").alias("all_loaded")
    )
    failed_instants = _with_nearest_instant(
        instants, "later", "first", following=True
    ).where("NOT all_loaded")
    affected_loads = written(
        lookup_join(
            loads, failed_instants.select(*_INSTANT_KEYS, "later"), _INSTANT_KEYS
        ).distinct()
    )

    id_chunk = shiftright("capture_id", _ID_CHUNK_BITS)
    with_tied_success = with_nearest(
        affected_loads,
        _INSTANT_KEYS,
        ["capture_id"],
        id_chunk,
        {"tied": success},
        following=True,
        chunks_per_block=_ID_BLOCK_CHUNKS,
    )
    return with_tied_success.where("NOT is_loaded").withColumn(
        "success", coalesce("tied", "later")
    )


def find_failure_streaks(captures: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failed loads per run and city by grouping failures on the next successful load."""
    attempt = struct("fetched_at", "capture_id").alias("attempt")
    return (
        _failures_with_next_success(
            with_load_status(captures).select(
                *_INSTANT_KEYS, "capture_id", attempt, "is_loaded"
            )
        )
        .groupBy(*CITY_CRAWL_KEYS, "success")
        .agg(
            F.min("attempt").alias("first"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("failures"),
        )
        .where(col("failures") >= min_failures)
        .select(
            col("first.capture_id").alias("first_capture_id"),
            *CITY_CRAWL_KEYS,
            col("first.fetched_at").alias("started_at"),
            "ended_at",
            "failures",
            col("success.fetched_at").alias("recovered_at"),
        )
    )


def compute_selector_coverage(
    captures: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Count, per run, the pages where each CSS selector matches and finds text, using their latest loaded captures."""
    fields = [*site.fields.values(), site.feature_text]
    unique_selections = dict.fromkeys(
        selection
        for field in fields
        for selection in field.selections
        if not selection.containing
    )
    selections = {
        f"_found_{i}": selection for i, selection in enumerate(unique_selections)
    }
    pages = select_html(filter_loaded(captures), selections).withColumns(
        {name: trim_whitespace(name) != "" for name in selections}
    )
    counts = [
        struct(
            lit(selection.css).alias("selector"),
            count("*").alias("pages"),
            count(name).alias("matched"),
            count_if(name).alias("with_text"),
        )
        for name, selection in selections.items()
    ]
    per_run = (
        latest_per_page(pages).groupBy("run_id").agg(array(*counts).alias("counts"))
    )
    return per_run.select("run_id", inline("counts")).withColumn(
        "coverage", col("with_text") / col("pages")
    )


def soft_failures(captures: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Return the listing pages whose latest loaded capture has no listing content.

    ``notice`` is the page's heading or title. ``last_good_capture_id`` is the latest capture in the same run that does
    have listing content, if any.
    """
    fields = {name: site.fields[name] for name in ("title", "price")} | {
        "notice": TextField(("h1", "title"))
    }
    attempt = struct(
        "fetched_at",
        "capture_id",
        when(~has_listing_content(), col("notice")).alias("notice"),
    )
    return (
        select_fields(filter_loaded(captures), fields)
        .groupBy(*PAGE_KEYS)
        .agg(
            F.max(attempt).alias("last"),
            F.max(when(has_listing_content(), attempt)).alias("last_good"),
        )
        .select(
            *PAGE_KEYS,
            "last.*",
            col("last_good.capture_id").alias("last_good_capture_id"),
        )
        .dropna(subset="notice")
    )


def find_card_price_mismatches(
    result_captures: DataFrame, detail_captures: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return loaded listing pages whose price is ``missing`` or ``different`` from their latest card in the run."""
    cards = extract_cards_with_prices(result_captures, site).dropna(
        subset="card_price_eur"
    )
    latest_cards = first_per_key(cards, PAGE_KEYS, [desc("seen_at"), "card_price_eur"])
    pages = latest_per_page(
        select_fields(filter_loaded(detail_captures), {"price": site.fields["price"]})
    )
    page_price = col("page_price_eur")
    card_price = col("card_price_eur")
    return (
        latest_cards.join(
            pages.select(*PAGE_KEYS, price_eur("price").alias("page_price_eur")),
            list(PAGE_KEYS),
        )
        .where(~page_price.eqNullSafe(card_price))
        .select(
            *PAGE_KEYS,
            when(page_price.isNull(), "missing")
            .otherwise("different")
            .alias("finding"),
            card_price,
            page_price,
        )
    )


def crawl_sessions(slots: DataFrame, pause_seconds: int) -> DataFrame:
    """Sessionise time slots, starting a new session after a gap of more than ``pause_seconds``.

    A slot aggregates the captures of a run and city over a period no longer than the pause, as ``started_at``,
    ``ended_at``, ``captures`` and ``failed``. Each window partition therefore holds one row per period.
    """
    time_window = Window.partitionBy(*CITY_CRAWL_KEYS).orderBy("started_at")
    gap = seconds_between(lag("ended_at").over(time_window), col("started_at"))
    return (
        slots.withColumn("follows_pause", gap > pause_seconds)
        .withColumn("session", count_if("follows_pause").over(time_window))
        .groupBy(*CITY_CRAWL_KEYS, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("captures").alias("captures"),
            F.sum("failed").alias("failed"),
        )
        .drop("session")
    )


def link_latency(events: DataFrame, limit_seconds: int) -> DataFrame:
    """Return when each link was first seen and its first load within the following ``limit_seconds``.

    ``events`` has the columns ``(run_id, url, fetched_at, is_load)``. Each row is either a successful load of a URL or
    an occurrence of a link to it.
    """
    links = (
        events.where(~col("is_load"))
        .groupBy(*PAGE_KEYS)
        .agg(F.min("fetched_at").alias("first_seen_at"))
    )
    first_seen_at = col("first_seen_at")
    fetched_at = col("fetched_at")
    is_load_within_limit = col("is_load") & seconds_between(
        first_seen_at, fetched_at
    ).between(0, limit_seconds)
    return (
        lookup_join(events, links, PAGE_KEYS)
        .groupBy(*PAGE_KEYS, "first_seen_at")
        .agg(F.min(when(is_load_within_limit, fetched_at)).alias("loaded_at"))
        .withColumn("wait_s", seconds_between(first_seen_at, col("loaded_at")))
    )
