"""URL allow/block filtering using explicit rules, with host reputation as the fallback."""

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from casario.llm.frames import salted_join, materialize
from casario.llm.quality import score_quality
from casario.llm.reputation import MULTI_LABEL_SUFFIXES, compute_host_reputation
from casario.llm.url_rules import Rules, with_matching_rule

_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|nav|footer)\b.*?(?:</\1\s*>|\z)"
)
_BLOCK_TAG_PATTERN = r"(?i)</?(?:p|br|div|li|tr|h[1-6]|article|section)\b[^<>]*+>"


def extract_host(url: Column) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def label_by_content(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Generate labels ``(page_id, url, bad)`` for unlabelled pages with ``url`` and ``html`` columns.

    A page is bad if its text fails the quality rules after boilerplate such as navigation and footers is removed. Null
    HTML yields a null label, and empty HTML is bad. HTML is never truncated. Null ids and duplicate rows are preserved,
    extra columns are ignored, and empty input returns no rows.
    """
    html_with_newlines = regexp_replace(
        regexp_replace("html", _BOILERPLATE_PATTERN, " "), _BLOCK_TAG_PATTERN, "\n"
    )
    text = regexp_replace(html_with_newlines, r"<[^<>]*+>|&#?\w++;", "")
    page_struct = struct(
        col(id_column).alias("page_id"), "url", col("html").isNotNull().alias("loaded")
    )
    scored = score_quality(
        pages.select(page_struct.alias("doc_id"), text.alias("text"))
    )
    return scored.selectExpr(
        "doc_id.page_id", "doc_id.url", "if(doc_id.loaded, NOT kept, NULL) AS bad"
    )


def classify_urls(
    pages: DataFrame,
    rules: Rules,
    id_column: str = "page_id",
    url_column: str = "url",
    bad_column: str = "bad",
    max_risk: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Allow or block each input row, returning ``(page_id, host, path, rule, verdict, domain, risk, risk_bound)``.

    ``rules`` maps a host and path prefix, such as ``"example.org/es/"``, to ``"allow"`` or ``"block"``; pass large rule
    sets as a DataFrame ``(rule, verdict)``. A rule matches its host and all subdomains, and the longest match wins. If
    no rule matches, a page is blocked when its host's bad-page rate exceeds ``max_risk`` at the given confidence level.
    Reputation ignores a host's userinfo, port and trailing dot.

    ``bad_column`` holds the known labels and is null for unlabelled pages. Null URLs and URLs without ``://`` have an
    empty host and path, and share a single reputation. Null ids are preserved, duplicate rows are each counted and
    returned, extra columns are ignored, and empty input returns no rows.
    """
    url, host = col(url_column), col("host")
    url_parts = extract_host(url).alias("host"), extract_path(url).alias("path")
    urls = pages.select(
        col(id_column).alias("page_id"),
        *url_parts,
        col(bad_column).cast("boolean").alias("bad")
    )
    urls = urls.withColumn(
        "site", regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")
    )

    reputation = compute_host_reputation(
        urls.selectExpr("site AS host", "bad"), confidence, multi_label_suffixes
    )
    scored = salted_join(
        urls,
        materialize(reputation.withColumnRenamed("host", "site")),
        ["site"],
        "pages",
        "page_id",
    )
    reputation_verdict = when(col("risk_bound") > max_risk, "block").otherwise("allow")
    verdict = coalesce("fitting.verdict", reputation_verdict).alias("verdict")
    with_rules = with_matching_rule(scored, rules, "page_id")
    return with_rules.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict,
        "domain",
        "risk",
        "risk_bound",
    )
