"""Host reputation by hierarchical empirical Bayes.

A host's bad-page rate has a beta prior centered on the rate of its registered domain, the domain's on that of its
suffix, and the suffix's on the global rate. The strength of each prior is estimated from the variance between siblings
(Kleinman's moment estimate, 1973). Hosts with few labelled pages are therefore shrunk toward their parents' rates,
while estimates for hosts with many are dominated by their own data.
"""

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    substring_index,
    when,
)

from casario.llm.frames import salted_join, materialize

# Common multi-label public suffixes. Pass a full public suffix list where accuracy matters.
MULTI_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.pt",
    "com.tr",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_HIERARCHY_LEVELS = ("host", "domain", "suffix", "everything")

# Default prior strengths, as pseudo-counts of pages. Only hosts share an owner with their siblings. The defaults carry
# the weight of just a few siblings, so on real data the empirical estimate dominates, however large it is.
_EXPECTED_STRENGTHS = {"host": 20.0, "domain": 5.0, "suffix": 20.0}
_EXPECTATION_SIBLINGS = 10


def _with_domain_and_suffix(
    hosts: DataFrame, multi_label_suffixes: Collection[str]
) -> DataFrame:
    """Add the registered ``domain`` and the ``suffix``. An IP address is its own domain and has an empty suffix."""
    host = col("host")
    n_suffix_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in multi_label_suffixes}):
        n_suffix_labels = when(
            substring_index(host, ".", -count).isin(list(multi_label_suffixes)), count
        ).otherwise(n_suffix_labels)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", host, lit("."), -count)

    is_ip_address = host.rlike(r"^(\[.*|[0-9.]+)$")
    domain = when(is_ip_address, host).otherwise(get_last_labels(n_suffix_labels + 1))
    suffix = when(is_ip_address, "").otherwise(get_last_labels(n_suffix_labels))
    return hosts.withColumns(
        {"domain": domain, "suffix": suffix, "everything": lit("")}
    )


def _estimate_prior_strength(nodes: DataFrame, level: str, parent_level: str) -> float:
    """Estimate the parent prior's strength, as a pseudo-count of pages, from overdispersion among its children."""
    parent_stats = (
        nodes.where("trials > 0")
        .groupBy(parent_level)
        .agg(
            expr("count(*) - 1 AS freedom"),
            expr("sum(failures) / sum(trials) AS share"),
            expr(
                "sum(failures * failures / trials) - pow(sum(failures), 2) / sum(trials) AS spread"
            ),
            expr("sum(trials) - sum(trials * trials) / sum(trials) AS weight"),
        )
    )
    informative = parent_stats.where("freedom > 0 AND share BETWEEN 1e-9 AND 1 - 1e-9")
    sum_exprs = (
        "sum(spread / share / (1 - share) - freedom)",
        "sum(weight - freedom)",
        "sum(freedom)",
    )
    overdispersion, weight, degrees_of_freedom = (
        value or 0 for value in informative.selectExpr(*sum_exprs).first()
    )
    n_siblings = min(degrees_of_freedom, weight) if weight >= 1 else 0
    observed_corr = n_siblings and min(max(overdispersion / weight, 0), 1)
    expected_corr = 1 / (1 + _EXPECTED_STRENGTHS[level])
    correlation = (
        n_siblings * observed_corr + _EXPECTATION_SIBLINGS * expected_corr
    ) / (n_siblings + _EXPECTATION_SIBLINGS)
    return 1 / correlation - 1


def _with_posteriors(nodes: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Add the beta posterior ``(alpha, beta)`` to nodes of ``levels[0]`` that have ``trials`` and ``failures``."""
    level, *ancestors = levels
    trials = col("trials")
    failures = col("failures")
    if not ancestors:
        return nodes.withColumns(
            {"alpha": failures + 0.5, "beta": trials - failures + 0.5}
        )
    nodes = materialize(nodes)
    strength = _estimate_prior_strength(nodes, level, ancestors[0])

    # A child's pages are correlated evidence about its parent, so even a huge host has a small effective sample size.
    trial_weight = (strength + 1) / (strength + greatest(trials, lit(1)))
    effective_counts = F.sum(trials * trial_weight).alias("trials"), F.sum(
        failures * trial_weight
    ).alias("failures")
    parents = _with_posteriors(
        nodes.groupBy(*ancestors).agg(
            *effective_counts, F.count("*").alias(f"{level}_count")
        ),
        tuple(ancestors),
    )
    parent_columns = (
        ancestors[0],
        "alpha",
        *(f"{ancestor}_prior" for ancestor in ancestors[:-1]),
    )
    parents = parents.selectExpr(
        *parent_columns, f"{level}_count AS siblings", "alpha + beta AS parent_trials"
    )

    # Leave-one-out prior: the parent's posterior without this child. The less evidence remains, the weaker the prior.
    other_trials = col("parent_trials") - trials * trial_weight
    prior_mean = (col("alpha") - failures * trial_weight) / other_trials
    prior_weight = strength * other_trials / (strength + other_trials + 1)
    posterior = {
        "alpha": failures + prior_weight * prior_mean,
        "beta": trials - failures + prior_weight * (1 - prior_mean),
    }
    with_parents = salted_join(
        nodes, materialize(parents), ancestors[:1], "siblings", level
    )
    return with_parents.withColumns({**posterior, f"{level}_prior": lit(strength)})


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the lower bound of a beta variable at the given confidence, using Paulson's cube-root approximation.

    The approximation is poor for parameters below 1, so they are rounded in the direction that lowers the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(1.0))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    sqrt_discriminant = sqrt((1 - a) ** 2 * b + (1 - b) ** 2 * a - z * z * a * b)
    root = greatest(
        ((1 - a) ** 2 - z * z * a) / ((1 - a) * (1 - b) + z * sqrt_discriminant),
        lit(0.0),
    )
    return when(alpha >= 1, alpha * root**3 / (alpha * root**3 + beta)).otherwise(0.0)


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Aggregate ``outcomes(host, bad)`` by host into ``(host, domain, suffix, pages, labelled, risk, risk_bound, priors)``.

    ``risk`` is the posterior mean of the host's bad-page rate, and ``risk_bound`` is the rate's lower bound at the given
    confidence. ``priors`` holds the estimated prior strength of each level, as a pseudo-count of pages.

    A null ``bad`` marks an unlabelled page; a host with only unlabelled pages gets its domain's prior. A null host is
    treated as the empty string, other columns are ignored, and empty input returns no rows.
    """
    if not 0.5 <= confidence <= 0.999:
        raise ValueError("confidence must lie between 0.5 and 0.999")
    hosts = outcomes.groupBy(coalesce("host", lit("")).alias("host")).agg(
        F.count("*").alias("pages"),
        F.count("bad").cast("double").alias("trials"),
        count_if("bad").cast("double").alias("failures"),
    )
    alpha, beta = col("alpha"), col("beta")
    return _with_posteriors(
        _with_domain_and_suffix(hosts, multi_label_suffixes), _HIERARCHY_LEVELS
    ).select(
        *_HIERARCHY_LEVELS[:-1],
        "pages",
        col("trials").cast("long").alias("labelled"),
        (alpha / (alpha + beta)).alias("risk"),
        beta_lower_bound(alpha, beta, confidence).alias("risk_bound"),
        struct(
            *(col(f"{level}_prior").alias(level) for level in _HIERARCHY_LEVELS[:-1])
        ).alias("priors"),
    )
