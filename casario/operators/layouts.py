"""Aggregate markup analysis: CSS class drift between runs and vocabulary coverage of feature phrases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    lower,
    regexp_replace,
    when,
)

from casario.functions.features import build_feature_columns
from casario.functions.selection import Selection
from casario.functions.text import WHITESPACE_PATTERN, trim_whitespace
from casario.lineage import written
from casario.operators.captures import latest_per_page, filter_loaded
from casario.operators.html import select_from_elements, select_html
from casario.schemas import PAGE_KEYS
from casario.site import PORTAL, SiteProfile


def _select_loaded_pages(captures: DataFrame) -> DataFrame:
    return filter_loaded(captures).select(
        *PAGE_KEYS, "fetched_at", "capture_id", "html"
    )


def count_class_usage(captures: DataFrame) -> DataFrame:
    """Count the pages using each CSS class per run, based on the latest loaded capture of each page.

    Returns ``(run_id, class_name, pages)``. The row with a null ``class_name`` holds the run's total page count.
    """

    def build_columns(page: Column) -> dict[str, Column]:
        return {"classes": array_distinct(page["class_names"])}

    pages = latest_per_page(
        select_from_elements(_select_loaded_pages(captures), build_columns)
    )
    page_classes = pages.select(
        "run_id", explode(array_append("classes", lit(None))).alias("class_name")
    )
    return page_classes.groupBy("run_id", "class_name").agg(count("*").alias("pages"))


def detect_markup_changes(
    captures: DataFrame, site: SiteProfile = PORTAL, min_share_change: float = 0.05
) -> DataFrame:
    """Find CSS classes whose share of a run's pages changed by at least ``min_share_change`` since the previous run.

    Returns ``(run_id, previous_run_id, class_name, change, share_before, share, is_selected)``. ``change`` is
    ``appeared``, ``vanished``, ``rose`` or ``fell``, and ``is_selected`` indicates whether any of the site's field
    selectors uses the class.
    """
    usage = written(count_class_usage(captures))
    run_totals = usage.where("class_name IS NULL").select(
        "run_id", col("pages").alias("all_pages")
    )
    shares = (
        usage.dropna()
        .join(run_totals, "run_id")
        .selectExpr("run_id", "class_name", "pages / all_pages AS share")
    )
    # There is only one row per run, so an unpartitioned window is safe.
    run_pairs = run_totals.select(
        "run_id", lag("run_id").over(Window.orderBy("run_id")).alias("previous_run_id")
    ).dropna()
    previous_shares = run_pairs.join(
        shares.toDF("previous_run_id", "class_name", "share_before"), "previous_run_id"
    )
    joined = (
        run_pairs.join(shares, "run_id")
        .join(previous_shares, ["run_id", "previous_run_id", "class_name"], "full")
        .fillna(0.0)
    )

    old, new = col("share_before"), col("share")
    change = (
        when(old == 0, "appeared")
        .when(new == 0, "vanished")
        .when(new > old, "rose")
        .otherwise("fell")
    )
    fields = [*site.fields.values(), site.feature_text]
    selector_classes = sorted(
        {
            name
            for field in fields
            for selection in field.selections
            for name in selection.classes
        }
    )
    is_selected = col("class_name").isin(selector_classes).alias("is_selected")
    changed = joined.where(F.abs(new - old) >= min_share_change)
    return changed.select(
        "run_id",
        "previous_run_id",
        "class_name",
        change.alias("change"),
        old,
        new,
        is_selected,
    )


def summarise_feature_phrases(
    captures: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Return ``(phrase, items, understood, example)`` for the feature list items in each page's latest capture.

    A phrase is an item that is lowercased, with whitespace collapsed and each number replaced by ``#``. ``understood``
    counts the items from which the site's vocabulary extracts at least one feature, so frequent phrases with a low
    count are candidates for adding to the vocabulary.
    """
    selection = {"items": Selection(site.feature_items, every=True)}
    pages = latest_per_page(select_html(_select_loaded_pages(captures), selection))
    normalised_item = regexp_replace(
        lower(trim_whitespace("item")), f"{WHITESPACE_PATTERN}++", " "
    ).alias("item")
    item_counts = (
        pages.select(explode("items").alias("item"))
        .groupBy(normalised_item)
        .count()
        .where("item <> ''")
    )
    features = (
        feature.cast("string")
        for feature in build_feature_columns(col("item"), site.vocabulary).values()
    )
    return item_counts.groupBy(
        regexp_replace("item", "[0-9]++", "#").alias("phrase")
    ).agg(
        F.sum("count").alias("items"),
        F.sum(when(coalesce(*features).isNotNull(), col("count")).otherwise(0)).alias(
            "understood"
        ),
        F.min("item").alias("example"),
    )
