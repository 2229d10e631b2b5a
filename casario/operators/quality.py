"""Data quality checks on bronze rows. Rows with the same listing id and scrape time are duplicates and count once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    nullif,
    when,
)

from casario.functions.text import is_blank, is_digits
from casario.functions.values import area_m2, price_eur
from casario.lineage import written
from casario.operators.skew import first_per_key, lookup_join
from casario.schemas import BRONZE_SCHEMA, PAGE_KEYS, RUN_BRONZE_SCHEMA

# Columns extracted from the page content, as opposed to search and capture metadata.
EXTRACTED_COLUMNS = BRONZE_SCHEMA.names[BRONZE_SCHEMA.names.index("title") :]


def deduplicate_scrapes(bronze: DataFrame) -> DataFrame:
    """Keep one row per ``scraped_at`` and ``listing_id``."""
    return first_per_key(bronze, ["scraped_at", "listing_id"], ["listing_id"])


def validate_bronze_schema(df: DataFrame) -> DataFrame:
    """Select the bronze columns, raising ``ValueError`` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in RUN_BRONZE_SCHEMA
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"Not a bronze table: {'; '.join(errors)}")
    return df.select(*RUN_BRONZE_SCHEMA.names)


def with_rule_violations(bronze: DataFrame) -> DataFrame:
    """Deduplicate the rows and add ``rules``, the names of the rules that each row violates."""
    first_scraped_at = nullif(F.min("scraped_at"), F.max("scraped_at")).alias(
        "_first_scraped_at"
    )
    repeated_urls = written(bronze.groupBy(*PAGE_KEYS).agg(first_scraped_at).dropna())
    rules = {
        "bad_id": ~is_digits("listing_id"),
        "empty_page": is_blank(
            concat_ws("", "title", "price", "area", "location", "description")
        ),
        "bad_price": ~is_blank("price") & price_eur("price").isNull(),
        "bad_area": ~is_blank("area") & area_m2("area").isNull(),
        "repeated_url": col("scraped_at") > col("_first_scraped_at"),
    }
    violations = array_remove(
        array(
            *[when(condition, name).otherwise("") for name, condition in rules.items()]
        ),
        "",
    )
    scrapes = lookup_join(deduplicate_scrapes(bronze), repeated_urls, PAGE_KEYS, "left")
    return scrapes.withColumn("rules", violations).drop("_first_scraped_at")


def compute_fill_rates(bronze: DataFrame) -> DataFrame:
    """Compute the fraction of rows that are neither null nor empty, per run and extracted column."""
    flags = bronze.withColumns(
        {name: col(name).cast("string") != "" for name in EXTRACTED_COLUMNS}
    )
    per_run = (
        deduplicate_scrapes(flags)
        .groupBy("run_id")
        .agg(
            count("*").alias("row_count"),
            *[count_if(name).alias(name) for name in EXTRACTED_COLUMNS],
        )
    )
    return (
        per_run.unpivot(
            ["run_id", "row_count"], EXTRACTED_COLUMNS, "column_name", "filled"
        )
        .select("run_id", "column_name", "row_count", "filled")
        .withColumn("fill_rate", col("filled") / col("row_count"))
        .withColumn(
            "previous_fill_rate",
            lag("fill_rate").over(Window.partitionBy("column_name").orderBy("run_id")),
        )
    )
