"""URL filtering by explicit rules and by empirical-Bayes host reputation, using only column expressions.

The model is hierarchical: a host's bad-page rate has a beta prior centered on its registered domain's rate, the
domain's on its suffix's, and the suffix's on the overall rate. Hosts with few labelled pages shrink toward their
parent's rate, while hosts with many stay close to their observed rate. Each level's prior strength is estimated
from all the counts.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from pitchwire.functions.columns import is_in, fill_null
from pitchwire.llm.cluster import stored

HOST_LEVELS = ("suffix", "domain", "site")
# Prior strength is a pseudo-count of pages. The default applies when no parent has at least two children.
DEFAULT_STRENGTH = 20.0
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0

# Second-level labels under which many countries register domains, as in co.uk.
_COUNTRY_SUFFIX = r"^(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}$"
_IP_ADDRESS = r"^([0-9.]+|\[.*\])$"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule allows or blocks, not {self.verdict!r}")


@dataclass(frozen=True)
class Reputation:
    """Fitted model: the overall bad-page rate, plus each level's prior strength and `pages` and `bad` counts."""

    overall_rate: float
    strengths: dict[str, float]
    counts: dict[str, DataFrame]
    public_suffixes: Collection[str]


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first `://` up to `/`, `?` or `#`; empty if there is no `://`."""
    host = regexp_extract(fill_null(url, ""), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`; empty if there is no `://`."""
    return regexp_extract(fill_null(url, ""), "://[^/?#]*([^?#]*)", 1)


def with_host_hierarchy(
    hosts: DataFrame, public_suffixes: Collection[str] = ()
) -> DataFrame:
    """Add `site` (`host` without user, port or trailing dot), its registered `domain` and its public `suffix`.

    The suffix is the longest match among `public_suffixes`, country suffixes such as `co.uk`, and the last label.
    An IP address is its own domain, with an empty suffix.
    """
    site = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    depths = sorted({suffix.count(".") + 1 for suffix in public_suffixes})
    matches = (
        when(is_in(f"substring_index(site, '.', -{depth})", public_suffixes), depth)
        for depth in depths
    )
    suffix_depth = greatest(
        lit(1),
        when(substring_index("site", ".", -2).rlike(_COUNTRY_SUFFIX), 2),
        *matches,
    )

    def last_labels(count: Column) -> Column:
        return call_function("substring_index", col("site"), lit("."), -count)

    is_hostname = ~col("site").rlike(_IP_ADDRESS)
    domain = when(is_hostname, last_labels(suffix_depth + 1)).otherwise(col("site"))
    suffix = when(is_hostname, last_labels(suffix_depth)).otherwise("")
    return hosts.withColumn("site", site).withColumns(
        {"domain": domain, "suffix": suffix}
    )


def fit_reputation(
    labelled_pages: DataFrame, public_suffixes: Collection[str] = ()
) -> Reputation:
    """Fit the priors on all rows of `url` and the boolean label `bad`. Rows without a host or label are ignored."""
    host_labels = labelled_pages.select(
        extract_host(col("url")).alias("host"), col("bad").cast("boolean")
    )
    by_host = host_labels.filter("host != '' AND bad IS NOT NULL").groupBy("host")
    hosts = with_host_hierarchy(
        by_host.agg(F.count("*").alias("pages"), count_if("bad").alias("bad")),
        public_suffixes,
    )

    groups, strengths, counts = hosts, {}, {}
    for depth in range(len(HOST_LEVELS), 0, -1):
        *parent_cols, level = HOST_LEVELS[:depth]
        sums = (F.sum(name).cast("double").alias(name) for name in ("pages", "bad"))
        groups = stored(
            groups.groupBy(*parent_cols, level).agg(*sums), f"{level}-outcomes"
        )
        strengths[level], counts[level] = _estimate_prior_strength(
            groups, parent_cols
        ), groups.select(level, "pages", "bad")
        # Pages within a group are correlated, so scale its counts to their effective sample size before rolling
        # up. This stops one very large host from dominating the prior of its siblings.
        weight = (strengths[level] + 1) / (strengths[level] + col("pages"))
        groups = groups.withColumns(
            {name: col(name) * weight for name in ("pages", "bad")}
        )
    total_pages, bad_pages = groups.agg(F.sum("pages"), F.sum("bad")).first()
    return Reputation(
        ((bad_pages or 0) + 1) / ((total_pages or 0) + 2),
        strengths,
        counts,
        public_suffixes,
    )


def _estimate_prior_strength(groups: DataFrame, parent_cols: list[str]) -> float:
    """Estimate prior strength by the method of moments, from the binomial overdispersion of sibling rates."""
    parent_stats = groups.groupBy(*parent_cols).agg(
        expr("sum(bad * bad / pages) - pow(sum(bad), 2) / sum(pages) AS spread"),
        expr("sum(bad) * sum(pages - bad) / pow(sum(pages), 2) AS variance"),
        expr("sum(pages) - sum(pages * pages) / sum(pages) AS weight"),
        expr("count(*) - 1 AS freedom"),
    )
    moments = parent_stats.selectExpr(
        "sum(spread - variance * freedom)", "sum(variance * (weight - freedom))"
    )
    excess, scale = moments.first()
    if scale is None or scale < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(max(scale / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def host_posteriors(
    hosts: DataFrame, reputation: Reputation, confidence: float = 0.95
) -> DataFrame:
    """Return the posterior mean `bad_rate` and its lower bound `bad_rate_low` per `host`, including unseen hosts.

    Spark has no beta quantile function, so the bound is approximated by the Wilson score bound on the posterior
    counts.
    """
    posteriors = with_host_hierarchy(hosts.select("host"), reputation.public_suffixes)
    posteriors = posteriors.withColumn("bad_rate", lit(reputation.overall_rate))
    for level in HOST_LEVELS:
        strength = reputation.strengths[level]
        posterior_count = strength + fill_null("pages", 0.0)
        posterior_mean = (
            strength * col("bad_rate") + fill_null("bad", 0.0)
        ) / posterior_count
        posteriors = posteriors.join(reputation.counts[level], level, "left")
        posteriors = posteriors.select(
            "host",
            *HOST_LEVELS,
            posterior_mean.alias("bad_rate"),
            posterior_count.alias("evidence"),
        )
    rate = col("bad_rate")
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / col("evidence")
    lower_bound = (
        rate + z2_over_n / 2 - sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)
    return posteriors.select("host", "bad_rate", lower_bound.alias("bad_rate_low"))


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add or replace the columns `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_low`.

    The longest rule matching `url` takes precedence, with ties going to the first listed. If none matches, a page
    is blocked when its host's bad-page rate exceeds `max_bad_rate` at the given `confidence`. A null URL, or one
    without `://`, has an empty host and path and is allowed. Duplicate rows are preserved.
    """
    url = col("url")
    parsed = pages.select(
        struct("*").alias("page"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    posteriors = stored(
        host_posteriors(parsed.select("host").distinct(), reputation, confidence),
        "host-posteriors",
    )

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        return when(
            host_matches & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    matched_rule = coalesce(
        *map(match_rule, longest_first), lit(None).cast("array<string>")
    )
    exceeds_threshold = (col("host") != "") & (col("bad_rate_low") > max_bad_rate)
    verdict = coalesce(
        matched_rule[1], when(exceeds_threshold, "block").otherwise("allow")
    )
    classified = parsed.join(posteriors, "host", "left").withColumns(
        {"rule": matched_rule[0], "verdict": verdict}
    )
    page = col("page")
    for name in ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"):
        page = page.withField(name, col(name))
    return classified.select(page.alias("page")).select("page.*")
