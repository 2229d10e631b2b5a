"""Listing matching that avoids all-pairs comparisons. ``listings`` must have one row per listing."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from casario.functions.times import since_epoch
from casario.lineage import checkpoint_df
from casario.operators.graphs import connected_components, find_roots
from casario.operators.silver import with_unit_price
from casario.operators.skew import lookup_join, top_per_key
from casario.schemas import MARKET_KEYS

_COMPARABLE_KEYS = (*MARKET_KEYS, "bedrooms")
_DUPLICATE_BLOCKING_KEYS = (*MARKET_KEYS, "parish", "neighbourhood", "bedrooms")
_RELISTING_KEYS = (*MARKET_KEYS, "parish", "title", "area_m2")


def find_comparable_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return each listing's ``k`` nearest neighbours by area, within the same market and bedroom count.

    Ties are broken by id. For a given area, only the ``k + 1`` lowest ids can be comparables, and only for that area
    and the ``k`` distinct areas on either side. Listings with the same area therefore share one candidate list, and
    the window processes one row per integer area instead of one per listing.
    """
    area_keys = [*_COMPARABLE_KEYS, "area_m2"]
    dwellings = checkpoint_df(
        with_unit_price(listings)
        .dropna(subset="bedrooms")
        .select(*area_keys, "listing_id", "eur_m2")
    )
    top_per_area = (
        top_per_key(dwellings, area_keys, ["listing_id"], k + 1, "_rank")
        .groupBy(area_keys)
        .agg(collect_list(struct("area_m2", "listing_id", "eur_m2")).alias("leaders"))
    )

    def to_comparable(candidate: Column) -> Column:
        return struct(
            F.abs(candidate["area_m2"] - col("area_m2")).alias("area_gap_m2"),
            candidate["listing_id"].alias("comparable_id"),
            candidate["eur_m2"].alias("comparable_eur_m2"),
        )

    area_window = (
        Window.partitionBy(*_COMPARABLE_KEYS).orderBy("area_m2").rowsBetween(-k, k)
    )
    candidates = top_per_area.withColumn(
        "nearby", flatten(collect_list("leaders").over(area_window))
    ).select(
        *area_keys,
        F.slice(sort_array(transform("nearby", to_comparable)), 1, k + 1).alias(
            "nearest"
        ),
    )
    comparables = F.slice(
        F.filter(
            "nearest", lambda candidate: candidate["comparable_id"] != col("listing_id")
        ),
        1,
        k,
    )
    return (
        lookup_join(dwellings, candidates, area_keys)
        .select("listing_id", posexplode(comparables).alias("index", "other"))
        .select(
            "listing_id",
            (col("index") + 1).alias("comparable_rank"),
            "other.comparable_id",
            "other.area_gap_m2",
            "other.comparable_eur_m2",
        )
    )


def find_duplicate_properties(
    listings: DataFrame, area_tolerance: int = 2, price_tolerance_percent: int = 3
) -> DataFrame:
    """Cluster duplicate listings, returning each listing's ``property_id`` and cluster size (``listings``).

    Listings with the same blocking keys match if their areas and prices are within tolerance, and each connected
    component of matches is one property. Listings are first bucketed into cells by area and by a price band narrow
    enough that all listings in a cell match. Two neighbouring cells then contain a match if and only if their closest
    prices match, so each cell needs a constant number of comparisons.
    """
    band_width = 0.99 * math.log1p(price_tolerance_percent / 100)
    is_complete = ~greatest(
        *[
            col(name).isNull()
            for name in (*_DUPLICATE_BLOCKING_KEYS, "area_m2", "price_eur")
        ]
    )
    cell_key = struct(
        to_json(
            array(*[col(name).cast("string") for name in _DUPLICATE_BLOCKING_KEYS])
        ).alias("place"),
        col("area_m2").alias("area"),
        floor(log("price_eur") / band_width).alias("band"),
    )
    bucketed = checkpoint_df(
        listings.select(
            "listing_id", "price_eur", when(is_complete, cell_key).alias("node")
        )
    )
    cells = checkpoint_df(
        bucketed.dropna(subset="node")
        .groupBy("node")
        .agg(
            F.min("listing_id").alias("cell_id"),
            count("*").alias("listings"),
            F.min("price_eur").alias("lowest"),
            F.max("price_eur").alias("highest"),
        )
    )
    components = connected_components(
        _find_matching_cell_pairs(cells, area_tolerance, price_tolerance_percent)
    ).toDF("cell_id", "component")
    labelled_cells = checkpoint_df(
        cells.join(components, "cell_id", "left").select(
            "node", coalesce("component", "cell_id").alias("property_id"), "listings"
        )
    )
    cluster_sizes = labelled_cells.groupBy("property_id").agg(
        F.sum("listings").alias("listings")
    )
    properties = lookup_join(
        labelled_cells.drop("listings"), cluster_sizes, ["property_id"]
    )
    clustered = lookup_join(
        bucketed.dropna(subset="node"), properties, ["node"]
    ).select("listing_id", "property_id", "listings")
    return clustered.union(
        bucketed.where("node IS NULL").selectExpr("listing_id", "listing_id", "1L")
    )


def _find_matching_cell_pairs(
    cells: DataFrame, area_tolerance: int, price_tolerance_percent: int
) -> DataFrame:
    """Return the id pairs ``(a, b)`` of cells with matching listings. Matching prices are at most two bands apart."""
    offsets = [
        [area, band]
        for area in range(area_tolerance + 1)
        for band in range(-2, 3)
        if (area, band) > (0, 0)
    ]
    node, offset = col("node"), col("offset")
    neighbour = node.withField("area", node["area"] + offset[0]).withField(
        "band", node["band"] + offset[1]
    )
    probes = cells.withColumn("offset", explode(lit(offsets))).select(
        neighbour.alias("node"),
        col("cell_id").alias("a"),
        col("lowest").alias("a_lowest"),
        col("highest").alias("a_highest"),
    )
    is_price_match = 100 * greatest("lowest", "a_lowest") <= (
        100 + price_tolerance_percent
    ) * least("highest", "a_highest")
    return (
        probes.join(cells, "node")
        .where(is_price_match)
        .select("a", col("cell_id").alias("b"))
    )


def build_relisting_chains(listings: DataFrame) -> DataFrame:
    """Link each relisting to its predecessor and to the original listing of its chain.

    The predecessor is the identical advert that was seen most recently before the listing appeared. ``listings`` must
    also have ``first_run_id`` and ``first_seen_at``. First-seen and last-seen events are pre-aggregated to one row per
    advert and run, so the window size does not depend on how many listings share an advert.
    """
    adverts = checkpoint_df(
        listings.dropna(subset=list(_RELISTING_KEYS)).select(
            *_RELISTING_KEYS,
            "listing_id",
            "run_id",
            "scraped_at",
            "first_run_id",
            "first_seen_at",
            "price_eur",
        )
    )
    recency_key = struct(-since_epoch(col("scraped_at")), "listing_id")
    last_seen = adverts.select(*_RELISTING_KEYS, "run_id", recency_key.alias("left"))
    first_seen = adverts.select(*_RELISTING_KEYS, col("first_run_id").alias("run_id"))
    prior_runs_window = (
        Window.partitionBy(*_RELISTING_KEYS)
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    predecessors = (
        last_seen.unionByName(first_seen, allowMissingColumns=True)
        .groupBy(*_RELISTING_KEYS, "run_id")
        .agg(F.min("left").alias("left"))
        .select(
            *_RELISTING_KEYS,
            col("run_id").alias("first_run_id"),
            F.min("left").over(prior_runs_window)["listing_id"].alias("predecessor_id"),
        )
        .dropna(subset="predecessor_id")
    )
    relisted = lookup_join(adverts, predecessors, [*_RELISTING_KEYS, "first_run_id"])
    relisted = checkpoint_df(
        relisted.select("listing_id", "predecessor_id", "price_eur")
    )
    chains = find_roots(
        relisted.select(
            col("listing_id").alias("node"), col("predecessor_id").alias("parent")
        )
    )
    originals = adverts.select(
        col("listing_id").alias("original_id"),
        col("first_seen_at").alias("original_first_seen_at"),
        col("price_eur").alias("original_price_eur"),
    )
    relisted_with_roots = relisted.join(
        chains.toDF("listing_id", "original_id", "relistings"), "listing_id"
    )
    return lookup_join(relisted_with_roots, originals, ["original_id"]).select(
        "listing_id",
        "predecessor_id",
        "original_id",
        "relistings",
        "original_first_seen_at",
        (col("price_eur") - col("original_price_eur")).alias("price_change_eur"),
    )
