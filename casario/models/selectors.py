"""Recover CSS selectors after a site redesign by searching pages for field values recorded in earlier runs.

A *gap* is a field for which the configured selector returns nothing on a page, although an earlier run recorded a
value. Candidate selectors are generated from the elements that contain that value, evaluated by joining them to the
elements of all pages, and selected greedily by reliability. Pages are parsed once and the candidates stay distributed,
so even rare layouts are recovered.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from casario.functions.selection import (
    ancestor_classes_per_element,
    bind_once,
    get_element_text,
)
from casario.functions.text import non_empty, trim_whitespace
from casario.functions.urls import listing_id
from casario.lineage import written
from casario.operators.captures import filter_loaded
from casario.operators.html import (
    truncate_for_field,
    get_required_attributes,
    first_text,
    select_from_elements,
    select_fields,
)
from casario.operators.silver import filter_numeric_ids
from casario.operators.skew import first_per_key, lookup_join
from casario.schemas import PAGE_KEYS
from casario.site import PORTAL, SiteProfile, TextField

CAPTURE_KEYS = ("source", "capture_id")

# Smoothing term: ranking adds this many failed checks to penalize selectors with little support.
_RELIABILITY_PENALTY = 3
# Defer a selector until its match count reaches this fraction of the best candidate's. A strikethrough old price
# always matches where it appears, but must still rank below the current price.
_MIN_SHARE_OF_BEST = 0.25

_CLASS_NAME_PATTERN = r"\A[\p{L}\p{Nd}_-]+\z"


def _fingerprint(text: Column) -> Column:
    return when(text != "", xxhash64(text))


def _filter_valid_classes(classes: str) -> Column:
    return array_distinct(
        F.filter(classes, lambda name: name.rlike(_CLASS_NAME_PATTERN))
    )


def _get_truncation_rules(site: SiteProfile) -> tuple[list[TextField], Column]:
    """Return the site's distinct text truncation rules and an array column with each field's rule index."""
    rules = [replace(field, candidates=()) for field in site.fields.values()]
    distinct_rules = list(dict.fromkeys(rules))
    return distinct_rules, lit([distinct_rules.index(rule) for rule in rules])


def _parse_captures(captures: DataFrame, site: SiteProfile) -> DataFrame:
    """Parse each loaded capture into ``values`` (one fingerprint per field) and the ``elements`` that have a class.

    Each element has its ``index``, ``tag``, ``classes``, ancestor classes (``around``) and ``texts``, which holds one
    text fingerprint per rule from ``_get_truncation_rules``.
    """
    rules, _ = _get_truncation_rules(site)

    def build_columns(page: Column) -> dict[str, Column]:
        def compute_fingerprints(text: Column) -> Column:
            return array(
                *(_fingerprint(truncate_for_field(text, rule)) for rule in rules)
            )

        def build_element_struct(element: Column, ancestor_classes: Column) -> Column:
            return struct(
                element["index"].alias("index"),
                element["tag"].alias("tag"),
                element["classes"].alias("classes"),
                ancestor_classes.alias("around"),
                bind_once(
                    trim_whitespace(get_element_text(page, element)),
                    compute_fingerprints,
                ).alias("texts"),
            )

        elements_with_classes = F.filter(
            page["elements"], lambda element: size(element["classes"]) > 0
        )
        elements = bind_once(
            elements_with_classes,
            lambda items: zip_with(
                items, ancestor_classes_per_element(page, items), build_element_struct
            ),
        )
        return {
            name: first_text(page, field) for name, field in site.fields.items()
        } | {"elements": elements}

    attributes = get_required_attributes(
        [selection for field in site.fields.values() for selection in field.selections]
    )
    values = array(
        *(
            _fingerprint(truncate_for_field(col(name), field))
            for name, field in site.fields.items()
        )
    )
    pages = select_from_elements(filter_loaded(captures), build_columns, attributes)
    return pages.select(
        *CAPTURE_KEYS, *PAGE_KEYS, "fetched_at", values.alias("values"), "elements"
    )


def _build_field_history(bronze: DataFrame, site: SiteProfile) -> DataFrame:
    """Build each listing's ``history``: the timestamp and fingerprint of the last non-empty value per run and field."""
    latest_values = [
        F.max(
            when(
                non_empty(name).isNotNull(),
                struct("scraped_at", xxhash64(name).alias("text")),
            )
        ).alias(name)
        for name in site.fields
    ]
    per_run = (
        filter_numeric_ids(bronze).groupBy("listing_id", "run_id").agg(*latest_values)
    )
    return per_run.groupBy("listing_id").agg(
        collect_list(struct("run_id", *site.fields)).alias("history")
    )


def _get_expected_values(
    pages: DataFrame, bronze: DataFrame, site: SiteProfile
) -> DataFrame:
    """Return the ``expected`` fingerprints for each page's latest capture: the current value, else the last known."""
    latest = first_per_key(
        pages.drop("elements"),
        ["source", *PAGE_KEYS],
        [desc("fetched_at"), desc("capture_id")],
    )
    joined = lookup_join(
        latest.withColumn("listing_id", listing_id("url")),
        _build_field_history(bronze, site),
        ["listing_id"],
        "left",
    )
    with_prior_runs = joined.withColumn(
        "history", F.filter("history", lambda run: run["run_id"] < col("run_id"))
    )
    known_values = array(
        *(array_max(col("history")[name])["text"] for name in site.fields)
    )
    expected = zip_with(
        "values", known_values, lambda current, previous: coalesce(current, previous)
    )
    return with_prior_runs.select(*CAPTURE_KEYS, expected.alias("expected"))


def _generate_candidates(elements: DataFrame, min_agreed: int) -> DataFrame:
    """Generate candidate selectors per field index (``number``) from elements that contain a gap's known value.

    A candidate needs at least ``min_agreed`` matches. It consists of a class, an optional tag (``wanted_tag``) or
    ``second`` class, and an optional ancestor class (``within``). ``parts`` counts these components, and ``unnamed``
    counts the element's classes that the selector omits.
    """
    matching_fields_sql = "filter(sequence(0, size(cuts) - 1), at -> values[at] IS NULL AND texts[cuts[at]] = expected[at])"
    signatures = elements.select(
        "tag", "classes", "around", explode(expr(matching_fields_sql)).alias("number")
    )
    variants = (
        signatures.groupBy(signatures.columns)
        .count()
        .withColumns(
            {
                "classes": _filter_valid_classes("classes"),
                "around": _filter_valid_classes("around"),
            }
        )
        .selectExpr("*", "explode(classes) AS class")
        .selectExpr(
            "*",
            "explode(array_append(filter(classes, other -> other > class), NULL)) AS second",
        )
        .selectExpr(
            "*",
            "explode(if(second IS NULL, array(tag, NULL), array(NULL))) AS wanted_tag",
        )
        .selectExpr("*", "explode(array_append(around, NULL)) AS within")
        .where(coalesce(col("wanted_tag").rlike(r"\A[a-z][a-z0-9_-]*\z"), lit(True)))
    )
    component_cols = "within", "wanted_tag", "class", "second"
    omitted_class_count = F.min(
        size("classes") - size(array_compact(array("class", "second")))
    ).alias("unnamed")
    support_counts = variants.groupBy("number", *component_cols).agg(
        F.sum("count").alias("count"), omitted_class_count
    )
    selector_sql = (
        "concat_ws('', '.' || within || ' ', wanted_tag, '.' || class, '.' || second)"
    )
    component_count = size(array_compact(array(*component_cols)))
    return support_counts.where(col("count") >= min_agreed).withColumns(
        {"selector": expr(selector_sql), "parts": component_count}
    )


def _evaluate_candidates(elements: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count ``pages`` per field index (``number``) and outcome: which candidates return text and which are correct."""
    match_condition = """
        expected[number] IS NOT NULL AND (wanted_tag IS NULL OR wanted_tag = tag)
        AND (second IS NULL OR array_contains(classes, second)) AND (within IS NULL OR array_contains(around, within))
    """
    matches = lookup_join(
        elements.withColumn("class", explode("classes")), candidates, ["class"]
    ).where(match_condition)
    group_cols = "number", "is_gap", "is_shown"
    evaluated = matches.selectExpr(
        *CAPTURE_KEYS,
        "number",
        "values[number] IS NULL AS is_gap",
        "shown[number] AS is_shown",
        "selector",
        "index",
        "texts[cuts[number]] = expected[number] AS is_right",
    )
    first_matches = evaluated.groupBy(*CAPTURE_KEYS, *group_cols, "selector").agg(
        min_by("is_right", "index").alias("is_right")
    )
    selector_results = sort_array(collect_list(struct("selector", "is_right"))).alias(
        "finds"
    )
    per_page = (
        first_matches.dropna(subset="is_right")
        .groupBy(*CAPTURE_KEYS, *group_cols)
        .agg(selector_results)
    )
    return per_page.groupBy(*group_cols, "finds").agg(F.count("*").alias("pages"))


def _choose_selectors(
    outcomes: DataFrame,
    candidates: DataFrame,
    min_agreed: int,
    max_filled_per_agreed: int,
) -> Iterator[tuple]:
    """Select greedily: each iteration yields the most reliable selector for each field's remaining gaps."""
    metric_conditions = {
        "filled": "is_gap",
        "agreed": "is_gap AND is_right",
        "missed": "is_gap AND is_shown AND NOT is_right",
        "contradicted": "NOT is_gap AND NOT is_right",
    }
    aggregations = [
        expr(f"sum(if({condition}, pages, 0))").alias(name)
        for name, condition in metric_conditions.items()
    ]
    agreed = col("agreed")
    is_eligible = (agreed >= min_agreed) & (
        max_filled_per_agreed * agreed >= col("filled")
    )
    is_major = agreed >= _MIN_SHARE_OF_BEST * F.max(agreed).over(
        Window.partitionBy("number")
    )
    reliability = agreed / (agreed + col("missed") + _RELIABILITY_PENALTY)
    order = [
        desc("is_major"),
        reliability.desc(),
        "filled",
        "contradicted",
        "unnamed",
        "parts",
        "selector",
    ]
    for rank in count(1):
        scores = (
            outcomes.select("*", inline("finds"))
            .groupBy("number", "selector")
            .agg(*aggregations)
            .where(is_eligible)
        )
        scored_candidates = scores.join(candidates, ["number", "selector"]).withColumn(
            "is_major", is_major
        )
        best_rows = (
            first_per_key(scored_candidates, ["number"], order)
            .select("number", "selector", "filled", "agreed")
            .collect()
        )
        if not best_rows:
            return
        yield from ((field_index, rank, *rest) for field_index, *rest in best_rows)
        chosen_selector = create_map(
            *(lit(value) for row in best_rows for value in (row.number, row.selector))
        )[col("number")]
        outcomes = outcomes.where(
            chosen_selector.isNotNull()
            & ~(col("is_gap") & array_contains("finds.selector", chosen_selector))
        )


def suggest_selectors(
    captures: DataFrame,
    bronze: DataFrame,
    site: SiteProfile = PORTAL,
    min_agreed: int = 3,
    max_filled_per_agreed: int = 3,
) -> DataFrame:
    """Suggest ranked fallback selectors for fields that the configured selectors leave empty.

    Returns ``(field, selector_rank, selector, filled, agreed)``. Uses the latest loaded capture per run and URL, and
    per ``source`` if that column exists. A field's known value is the latest non-empty value that an earlier run
    recorded for the page's numeric listing id.

    Each gap is assigned to the first selector that returns text on its page. ``filled`` counts a selector's gaps, and
    ``agreed`` counts those where it returns exactly the known value. Values change between runs, so a mismatch is
    penalized only if another element contains the known value. Ties go to the selector with the fewest conflicts with
    non-empty fields, which exposes false positives, and then to the simplest one that includes all of its element's
    classes.
    """
    captures = (
        captures
        if "source" in captures.columns
        else captures.withColumn("source", lit(""))
    )
    pages = written(_parse_captures(captures, site))
    min_agreed = max(min_agreed, 1)
    _, rule_indices = _get_truncation_rules(site)
    is_shown_sql = "values[at] IS NULL AND text IS NOT NULL AND exists(elements, one -> one.texts[cuts[at]] <=> text)"
    with_expected = pages.join(
        written(_get_expected_values(pages, bronze, site)), list(CAPTURE_KEYS)
    ).withColumn("cuts", rule_indices)
    with_expected = with_expected.withColumn(
        "shown", expr(f"transform(expected, (text, at) -> {is_shown_sql})")
    )
    elements = with_expected.select(
        *CAPTURE_KEYS, "cuts", "values", "expected", "shown", inline("elements")
    )
    candidates = written(
        _generate_candidates(elements.where(array_contains("shown", True)), min_agreed)
    )
    chosen = _choose_selectors(
        written(_evaluate_candidates(elements, candidates)),
        candidates,
        min_agreed,
        max_filled_per_agreed,
    )
    suggestions = [
        (list(site.fields)[field_index], *rest) for field_index, *rest in chosen
    ]
    schema = StructType.fromDDL(
        "field string, selector_rank int, selector string, filled long, agreed long"
    )
    # Use an Arrow table because a list of rows would start a second set of Python workers.
    table = pa.table(
        {name: [row[i] for row in suggestions] for i, name in enumerate(schema.names)}
    )
    return captures.sparkSession.createDataFrame(table, schema)


def recover_fields(
    captures: DataFrame, suggestions: DataFrame, site: SiteProfile = PORTAL
) -> DataFrame:
    """Replace ``html`` with the site's fields, using the suggested selectors as fallbacks for empty ones.

    ``recovered`` lists the fields that were filled by a fallback.
    """
    ranked = suggestions.orderBy("selector_rank").select("field", "selector").collect()
    fallbacks = {
        f"_{name}_suggested": replace(
            field,
            candidates=tuple(
                selector for field_name, selector in ranked if field_name == name
            ),
        )
        for name, field in site.fields.items()
    }
    pages = select_fields(filter_loaded(captures), {**site.fields, **fallbacks})
    column_pairs = {
        name: (col(name), col(fallback))
        for name, fallback in zip(site.fields, fallbacks)
    }
    filled = {
        name: when(original == "", suggested).otherwise(original)
        for name, (original, suggested) in column_pairs.items()
    }
    recovered = [
        when((original == "") & (suggested != ""), name)
        for name, (original, suggested) in column_pairs.items()
    ]
    return pages.withColumns(
        {**filled, "recovered": array_compact(array(*recovered))}
    ).drop(*fallbacks)


def build_recovery_report(pages: DataFrame, site: SiteProfile = PORTAL) -> DataFrame:
    """Count empty values per run and field, before (``empty_before``) and after (``empty_after``) recovery."""
    is_empty = map_from_arrays(
        lit(list(site.fields)), array(*(col(name) == "" for name in site.fields))
    )
    fields = pages.select(
        "run_id", "recovered", explode(is_empty).alias("field", "is_empty")
    )
    empty_before = count_if(
        col("is_empty") | array_contains("recovered", col("field"))
    ).alias("empty_before")
    return fields.groupBy("run_id", "field").agg(
        empty_before, count_if("is_empty").alias("empty_after")
    )
