"""Parse the JSON configuration of crawler profiles and expand it into searches."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    from_json,
    posexplode,
    struct,
    when,
)

from casario.functions.urls import search_url
from casario.operators.skew import first_per_key, lookup_join
from casario.schemas import MARKET_KEYS
from casario.site import PORTAL, SiteProfile

# The search dimensions. Each has a list in ``<dimension>.json`` and a section in the slug file.
DIMENSIONS = ("operations", "property_types", "cities")
SLUG_FILE = "url_mapping.json"

# Defaults used when a profile's files are missing or malformed.
DEFAULT_LISTS = {
    "operations": ["sale"],
    "property_types": ["apartments"],
    "cities": ["lisbon"],
}
DEFAULT_SLUGS = {
    "operations": {"sale": "venda"},
    "property_types": {"apartments": "apartamento"},
    "cities": {"lisbon": "lisboa"},
}

# ``from_json`` coerces numbers to strings and ignores trailing text, so these patterns validate the structure first.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = (
    _JSON_WHITESPACE
    + r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    + _JSON_WHITESPACE
)


def _json_container_pattern(opening: str, item: str, closing: str) -> str:
    return rf"{_JSON_WHITESPACE}\{opening}(?:{item}(?:,{item})*+|{_JSON_WHITESPACE})\{closing}{_JSON_WHITESPACE}"


_JSON_STRING_ARRAY = _json_container_pattern("[", _JSON_STRING, "]")
_JSON_NESTED_OBJECT = _json_container_pattern(
    "{",
    _JSON_STRING
    + ":"
    + _json_container_pattern("{", f"{_JSON_STRING}:{_JSON_STRING}", "}"),
    "}",
)


def load_profiles(config_files: DataFrame) -> DataFrame:
    """Return one row per profile with its three lists, ``slugs``, and ``default_lists`` and ``default_slugs`` flags.

    If any list is missing or malformed, all three fall back to the defaults. The slugs fall back independently.
    """

    def get_valid_content(file_name: str, pattern: str) -> Column:
        is_valid = (col("file_name") == file_name) & col("content").rlike(
            rf"\A{pattern}\z"
        )
        return F.max(when(is_valid, col("content")))

    def parse_or_default(
        name: str, schema: str, fallback_col: str, default: object
    ) -> Column:
        return from_json(
            when(col(fallback_col), json.dumps(default)).otherwise(col(name)), schema
        )

    raw_configs = config_files.groupBy("profile").agg(
        *[
            get_valid_content(f"{name}.json", _JSON_STRING_ARRAY).alias(name)
            for name in DIMENSIONS
        ],
        get_valid_content(SLUG_FILE, _JSON_NESTED_OBJECT).alias("slugs"),
    )
    fallback_flags = {
        "default_lists": concat(*DIMENSIONS).isNull(),
        "default_slugs": col("slugs").isNull(),
    }
    parsed_cols = {
        name: parse_or_default(
            name, "array<string>", "default_lists", DEFAULT_LISTS[name]
        )
        for name in DIMENSIONS
    }
    parsed_cols["slugs"] = parse_or_default(
        "slugs", "map<string,map<string,string>>", "default_slugs", DEFAULT_SLUGS
    )
    return raw_configs.withColumns(fallback_flags).withColumns(parsed_cols)


def explode_dimension_values(profiles: DataFrame) -> DataFrame:
    """Return a ``(profile, dimension, position, value)`` row per list entry, with the profile's two fallback flags."""
    id_cols = ["profile", "default_lists", "default_slugs"]
    unpivoted = profiles.unpivot(id_cols, list(DIMENSIONS), "dimension", "values")
    return unpivoted.select(
        *id_cols, "dimension", posexplode("values").alias("position", "value")
    )


def explode_slugs(profiles: DataFrame) -> DataFrame:
    """Return ``(profile, dimension, value, slug)`` rows, keeping the last entry for duplicate JSON keys."""
    sections = profiles.select(
        "profile", posexplode("slugs").alias("_section", "dimension", "_entries")
    )
    sections = first_per_key(sections, ["profile", "dimension"], [desc("_section")])
    entries = sections.select(
        "profile", "dimension", posexplode("_entries").alias("_entry", "value", "slug")
    )
    return first_per_key(
        entries, ["profile", "dimension", "value"], [desc("_entry")]
    ).drop("_entry")


def translate_slugs(dimension_values: DataFrame, slugs: DataFrame) -> DataFrame:
    """Add each value's ``slug``, defaulting to the value itself if it has no mapping."""
    joined = dimension_values.join(slugs, ["profile", "dimension", "value"], "left")
    return joined.withColumn("slug", coalesce("slug", "value"))


def plan_searches(profiles: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Return one row per profile and distinct combination of operation, property type and city, with its search URL.

    Cities remain separate rows so they stay distributed; each is exploded by the profile's two small lists.
    """
    dimension_values = translate_slugs(
        explode_dimension_values(profiles).drop("position").distinct(),
        explode_slugs(profiles),
    )
    profile_options = dimension_values.groupBy("profile").agg(
        *[
            collect_list(when(col("dimension") == name, struct("value", "slug"))).alias(
                name
            )
            for name in ("operations", "property_types")
        ]
    )
    return (
        lookup_join(
            dimension_values.where(col("dimension") == "cities"),
            profile_options,
            ["profile"],
        )
        .withColumn("operation", explode("operations"))
        .withColumn("property_type", explode("property_types"))
        .select(
            "profile",
            col("operation.value").alias("operation"),
            col("property_type.value").alias("property_type"),
            col("value").alias("city"),
            search_url("operation.slug", "property_type.slug", "slug", site).alias(
                "search_url"
            ),
            "default_lists",
            "default_slugs",
        )
    )


def find_started_searches(
    searches: DataFrame, result_pages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Pair each planned search with the ``run_id`` of every run in ``runs`` that loaded its first page."""
    first_pages = result_pages.select("run_id", col("page_url").alias("search_url"))
    return lookup_join(
        lookup_join(searches, first_pages, ["search_url"]),
        runs.select("run_id"),
        ["run_id"],
        "left_semi",
    )


def compute_search_coverage(
    searches: DataFrame, result_captures: DataFrame
) -> DataFrame:
    """Count the runs that attempted and loaded each planned search's first page, and find the latest that loaded it."""
    per_run = result_captures.groupBy(col("url").alias("search_url"), "run_id").agg(
        bool_or(col("html").isNotNull()).alias("is_loaded")
    )
    per_url = per_run.groupBy("search_url").agg(
        count("*").alias("runs_tried"),
        count_if("is_loaded").alias("runs_loaded"),
        F.max(when(col("is_loaded"), col("run_id"))).alias("last_loaded_run_id"),
    )
    planned = searches.select("profile", *MARKET_KEYS, "search_url")
    return lookup_join(planned, per_url, ["search_url"], "left").fillna(
        0, ["runs_tried", "runs_loaded"]
    )
