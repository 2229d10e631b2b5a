"""Transform raw bronze rows into typed silver listings.

A silver table has one row per run and listing, so a window partitioned by listing holds at most one row per run,
regardless of how often the listing was scraped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    last,
    lower,
    regexp_extract,
    regexp_replace,
    to_date,
    when,
)

from casario.functions import values
from casario.functions.text import WHITESPACE_PATTERN, extract_group, cleaned, is_digits
from casario.operators.skew import first_per_key
from casario.schemas import MARKET_KEYS

# The silver columns other than ``run_id`` and ``listing_id``.
STATE_COLUMNS = (
    "url",
    "scraped_at",
    *MARKET_KEYS,
    "title",
    "price_eur",
    "area_m2",
    "bedrooms",
    "bathrooms",
    "neighbourhood",
    "parish",
    "description",
    "property_type_detail",
    "updated_on",
    "agency",
    "energy_certificate",
)
_TITLE_PATTERN = r"(?s)\A(.*?) for (?:sale|rent) (?:in|,) (.*)"
_TYPOLOGY_PATTERN = r"\AT([0-9]{1,2}) "


def filter_numeric_ids(df: DataFrame) -> DataFrame:
    """Keep rows with a numeric ``listing_id``. Malformed URLs yield ids such as ``imovel`` that many listings share."""
    return df.where(is_digits("listing_id"))


def get_latest_rows(
    bronze: DataFrame, keys: Sequence[str] = ("listing_id",)
) -> DataFrame:
    """Return the latest row for each key, ignoring rows without a numeric listing id."""
    return first_per_key(filter_numeric_ids(bronze), keys, [desc("scraped_at")])


def parse_bronze_columns(bronze: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse raw text into numeric, location and date columns, passing ``extra_cols`` through."""
    parsed_cols = {
        "title": cleaned("title"),
        "agency": cleaned("agency"),
        "price_eur": values.price_eur("price"),
        "area_m2": values.area_m2("area"),
        "neighbourhood": values.before_last_comma("location"),
        "parish": values.after_last_comma("location"),
        "_month": values.parse_update_month("update_date"),
        "_day": values.parse_update_day("update_date"),
    }
    updated_on = values.infer_latest_date(
        col("_month"), col("_day"), to_date("scraped_at")
    )
    parsed = bronze.withColumns(parsed_cols).withColumn("updated_on", updated_on)
    return parsed.selectExpr("run_id", "listing_id", *STATE_COLUMNS, *extra_cols)


def silver_listings(bronze: DataFrame) -> DataFrame:
    """Return one typed row per run and listing, from its latest scrape in that run."""
    return parse_bronze_columns(get_latest_rows(bronze, ["listing_id", "run_id"]))


def get_latest_listings(bronze: DataFrame) -> DataFrame:
    """Return one typed row per listing, from its latest scrape across all runs."""
    return parse_bronze_columns(get_latest_rows(bronze))


def with_unit_price(listings: DataFrame) -> DataFrame:
    """Add the price per square metre as ``eur_m2``, dropping listings with a null price or area."""
    valid_listings = listings.where(
        col("price_eur").isNotNull() & col("area_m2").isNotNull()
    )
    return valid_listings.withColumn("eur_m2", col("price_eur") / col("area_m2"))


def forward_fill_fields(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls in ``columns`` per listing, and count each row's filled values in ``filled``."""
    history_window = (
        Window.partitionBy("listing_id")
        .orderBy("scraped_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fill_exprs = {
        name: last(name, ignorenulls=True).over(history_window) for name in columns
    }
    null_count = sum(col(name).isNull().cast("int") for name in columns)
    filled = silver.withColumn("_gaps", null_count).withColumns(fill_exprs)
    return filled.select(
        "run_id",
        "listing_id",
        "scraped_at",
        *columns,
        (col("_gaps") - null_count).alias("filled"),
    )


def with_title_parts(listings: DataFrame) -> DataFrame:
    """Add ``kind``, ``typology``, ``street`` and ``door`` from titles like ``T2 flat for sale in Rua Nova, 8``."""
    title_groups = {
        "_what": regexp_extract("title", _TITLE_PATTERN, 1),
        "_where": regexp_extract("title", _TITLE_PATTERN, 2),
    }
    property_text, address = map(col, title_groups)
    has_door_number = address.rlike(rf",{WHITESPACE_PATTERN}*+[0-9][^,]*+\z")
    parts = {
        "kind": cleaned(lower(regexp_replace(property_text, _TYPOLOGY_PATTERN, ""))),
        "typology": extract_group(property_text, _TYPOLOGY_PATTERN).cast("int"),
        "street": when(has_door_number, values.before_last_comma(address)).otherwise(
            cleaned(address)
        ),
        "door": when(has_door_number, values.after_last_comma(address)),
    }
    return listings.withColumns(title_groups).withColumns(parts).drop(*title_groups)
