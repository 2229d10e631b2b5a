"""URL rule matching, for both small hand-written rule sets and tables with millions of rules.

A rule is a host and a path prefix, such as ``example.org/es/``, with the verdict ``allow`` or ``block``. It matches its
host and all subdomains. The longest matching rule wins, and ``block`` takes precedence on ties.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    format_string,
    length,
    lit,
    lower,
    raise_error,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from casario.llm.frames import salted_join, materialize

Rules = Mapping[str, str] | DataFrame

_VERDICTS = ("allow", "block")
_INVALID_VERDICT_MESSAGE = "The verdict of '%s' must be 'allow' or 'block'"


def _first_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    candidates = [lit(None).cast("struct<rule: string, verdict: string>")]
    for rule, verdict in sorted(
        rules.items(), key=lambda item: (len(item[0]), item[1], item[0]), reverse=True
    ):
        if verdict not in _VERDICTS:
            raise ValueError(_INVALID_VERDICT_MESSAGE % rule)
        domain, slash, prefix = rule.partition("/")
        is_match = concat(lit("."), host).endswith(
            "." + domain.lower()
        ) & path.startswith(slash + prefix)
        candidates.append(
            when(
                is_match, struct(lit(rule).alias("rule"), lit(verdict).alias("verdict"))
            )
        )
    return coalesce(*candidates)


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Materialize the rules, deduplicated by ``(domain, prefix)`` by keeping the maximum ``fitting`` struct."""
    domain = substring_index("rule", "/", 1)
    verdict = col("verdict")
    verdict_error = raise_error(format_string(_INVALID_VERDICT_MESSAGE, "rule"))
    validated_verdict = when(verdict.isin(*_VERDICTS), verdict).otherwise(verdict_error)
    rule_struct = struct(
        length("rule").alias("length"), validated_verdict.alias("verdict"), "rule"
    )
    keys = lower(domain).alias("domain"), substr("rule", length(domain) + 1).alias(
        "prefix"
    )
    return materialize(
        rules.dropna(subset="rule")
        .groupBy(*keys)
        .agg(F.max(rule_struct).alias("fitting"))
    )


def _skew_safe_join(urls: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Inner join with salting, since a hot key such as the domain ``com`` may account for most URLs."""
    lookup_with_counts = materialize(
        lookup.join(urls.groupBy(*keys).count(), list(keys))
    )
    return salted_join(urls, lookup_with_counts, keys, "count", "place").drop("count")


def _join_matching_rules(
    urls: DataFrame, rules: DataFrame, salt_column: str
) -> DataFrame:
    """Match rules with an equi-join on path prefixes, to avoid comparing each URL with every rule of its domain."""
    parsed_rules = _parse_rules(rules)
    prefix_lengths = parsed_rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    max_labels = parsed_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host_suffixes = expr(
        f"transform(sequence(1, {max_labels}), labels -> substring_index(place.host, '.', -labels))"
    )
    path_prefixes = expr("transform(lengths, length -> left(place.path, length))")

    url_counts = materialize(
        urls.groupBy(struct("host", "path").alias("place")).count()
    )
    domains = url_counts.select(
        "place", explode(array_distinct(host_suffixes)).alias("domain")
    )
    matched_domains = _skew_safe_join(domains, prefix_lengths, "domain")
    candidates = materialize(
        matched_domains.select(
            "place", "domain", explode(array_distinct(path_prefixes)).alias("prefix")
        )
    )
    best_matches = (
        _skew_safe_join(candidates, parsed_rules, "domain", "prefix")
        .groupBy("place")
        .agg(F.max("fitting").alias("fitting"))
    )
    rule_by_url = materialize(
        url_counts.join(best_matches, "place", "left").select(
            "place.*", "count", "fitting"
        )
    )
    return salted_join(urls, rule_by_url, ["host", "path"], "count", salt_column).drop(
        "count"
    )


def with_matching_rule(urls: DataFrame, rules: Rules, salt_column: str) -> DataFrame:
    """Add ``fitting`` to ``urls(host, path, ...)``: a struct of the best matching ``rule`` and ``verdict``, or null.

    A mapping compiles to a single expression with no shuffle, which suits up to a few hundred rules. A DataFrame
    ``(rule, verdict)`` is joined and can be any size; the rows of a frequent URL are salted by ``salt_column`` to avoid
    skew. Null rules in the DataFrame are ignored, and a rule listed with both verdicts resolves to ``block``.
    """
    if isinstance(rules, DataFrame):
        return _join_matching_rules(urls, rules, salt_column)
    return urls.withColumn(
        "fitting", _first_matching_rule(col("host"), col("path"), rules)
    )
