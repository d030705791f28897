"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical beta-binomial model: a host's bad-page rate is distributed around its registered
domain's rate, the domain's around its suffix's, and the suffix's around the global rate. The dispersion at each
level is estimated from the labelled pages (empirical Bayes). A host with few labels is shrunk towards its
parent's rate, while one with many is dominated by its own data. A host is blocked only if a lower bound on its
posterior rate exceeds the threshold, so a single bad page is not enough to block it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    when,
    zeroifnull,
)

from lotmill.llm.support.expressions import ascii_lower, or_empty, row_struct
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound")

# Common two-label public suffixes. For any other host, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "net.au",
    "org.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.za",
)

_LEVELS = ("site", "domain", "suffix", "world")
# Bounds on the intraclass correlation (share of variance between siblings), and its default when data is insufficient.
# Domains under a suffix have different owners, so a higher floor keeps any one of them from dominating.
_MIN_CORRELATION = {"site": 0.001, "domain": 0.2, "suffix": 0.001}
_MOST_SPREAD, _DEFAULT_SPREAD = 0.5, 0.1


@dataclass(frozen=True)
class UrlRule:
    """Matches a host and its subdomains when the URL path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host if its bad-page rate exceeds `max_bad_rate` at the given `confidence`."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    compound_suffixes: tuple[str, ...] = COMPOUND_SUFFIXES


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return ascii_lower(regexp_extract(or_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(or_empty(url), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Classify each row's `url` and add `RESULT_COLUMNS`, replacing any existing columns with those names.

    `outcomes` holds labelled pages (`url` and the boolean `bad`). The longest matching rule applies, with ties
    broken by rule order. If no rule matches, `rule` is null and the verdict comes from the host's reputation.

    A null or hostless URL gets an empty host and no reputation, and is allowed. Null outcomes are ignored and
    duplicates are all counted. With no outcomes, only rules can block. Empty `pages` gives an empty result.
    """
    url = col("url")
    parsed = pages.select(
        row_struct(pages, without=RESULT_COLUMNS).alias("row"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    reputations = host_reputations(pages, outcomes, policy).select(
        "site", "bad_rate", "bad_rate_bound"
    )
    scored = join_lookups(
        parsed.withColumn("site", _normalize_host(col("host"))),
        Lookup.of(reputations, ["site"]),
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    cases = [
        when(rule.fits(col("host"), col("path")), lit([str(rule), rule.verdict]))
        for rule in sorted_rules
    ]
    with_rule = scored.withColumn(
        "ruling", coalesce(*cases, lit(None).cast("array<string>"))
    )
    fallback = when(col("bad_rate_bound") > policy.max_bad_rate, BLOCK).otherwise(ALLOW)
    result = with_rule.withColumns(
        {"rule": col("ruling")[0], "verdict": coalesce(col("ruling")[1], fallback)}
    )
    return result.select("row.*", *RESULT_COLUMNS)


def host_reputations(
    pages: DataFrame, outcomes: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Return one row per `site` (host without userinfo, port or trailing dot) in `pages` or `outcomes`.

    Each row has the `domain` and `suffix`, the `labelled` and `bad` page counts, the posterior mean `bad_rate`, and
    `bad_rate_bound`, the lower bound on that rate at the policy's confidence level.
    """
    labels = outcomes.select("url", col("bad").cast("int"))
    all_urls = labels.unionByName(pages.select("url"), allowMissingColumns=True)
    counts = all_urls.groupBy(
        _normalize_host(extract_host(col("url"))).alias("site")
    ).agg(
        count("bad").cast("double").alias("labelled"),
        zeroifnull(F.sum("bad")).cast("double").alias("bad"),
    )
    nodes = _with_ancestors(counts.filter(col("site") != ""), policy)

    levels = []
    for depth in range(len(_LEVELS) - 1):
        nodes = checkpoint(nodes)
        ancestors = _LEVELS[depth + 1 :]
        icc = min(
            max(
                _intraclass_correlation(nodes, ancestors),
                _MIN_CORRELATION[_LEVELS[depth]],
            ),
            _MOST_SPREAD,
        )
        levels.append((nodes, ancestors, icc))
        labelled, bad = _effective_counts(icc)
        nodes = nodes.groupBy(*ancestors).agg(
            F.sum(labelled).alias("labelled"), F.sum(bad).alias("bad")
        )

    posteriors = nodes.withColumns(
        {"alpha": col("bad") + 1, "mass": col("labelled") + 2}
    )
    for nodes, ancestors, icc in reversed(levels):
        parents = Lookup.of(posteriors.select(*ancestors, "alpha", "mass"), ancestors)
        posteriors = _posterior(join_lookups(nodes, parents), icc)
    alpha, mass = col("alpha"), col("mass")
    return posteriors.select(
        *_LEVELS[:-1],
        *(col(name).cast("bigint") for name in ("labelled", "bad")),
        (alpha / mass).alias("bad_rate"),
        beta_lower_bound(alpha, mass - alpha, policy.confidence).alias(
            "bad_rate_bound"
        ),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a beta distribution at `confidence`, using Paulson's approximation (1942).

    The approximation breaks down when a parameter is near zero; the bound then errs on the low side.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    margin = (1 - a) ** 2 - z * z * a
    cube_root = margin / ((1 - a) * (1 - b) + z * sqrt(a * (1 - b) ** 2 + b * margin))
    odds = alpha / beta * cube_root**3
    return when((a < 1) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")


def _with_ancestors(sites: DataFrame, policy: ReputationPolicy) -> DataFrame:
    """Add the `domain`, `suffix` and `world` columns. An IP address is its own domain and has an empty suffix."""
    site = col("site")
    last_label, last_two, last_three = (
        substring_index(site, ".", -n_labels) for n_labels in (1, 2, 3)
    )
    is_ip = site.rlike(r"^(\[.*\]|[0-9.]+)$")
    has_compound_suffix = last_two.isin(*policy.compound_suffixes)
    return sites.withColumns(
        {
            "domain": when(is_ip, site)
            .when(has_compound_suffix, last_three)
            .otherwise(last_two),
            "suffix": when(is_ip, "")
            .when(has_compound_suffix, last_two)
            .otherwise(last_label),
            "world": lit(""),
        }
    )


def _intraclass_correlation(nodes: DataFrame, ancestors: Sequence[str]) -> float:
    """Estimate the intraclass correlation (ICC) of pages within a node, given its parent, using ANOVA.

    A beta prior with this correlation has an effective sample size of `1 / icc - 1` pages.
    """
    n, bad = col("labelled"), col("bad")
    parent_stats = (
        nodes.filter(n > 0)
        .groupBy(*ancestors)
        .agg(
            (F.sum(bad * bad / n) - F.sum(bad) ** 2 / F.sum(n)).alias("between"),
            (count("*") - 1).alias("between_freedom"),
            F.sum(bad - bad * bad / n).alias("within"),
            F.sum(n - 1).alias("within_freedom"),
            (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("size"),
        )
    )
    stat_columns = [name for name in parent_stats.columns if name not in ancestors]
    total = parent_stats.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in stat_columns)
    ).first()
    if total.between_freedom < 1 or total.within_freedom < 1:
        return _DEFAULT_SPREAD
    ms_between = total.between / total.between_freedom
    ms_within = total.within / total.within_freedom
    variance = ms_between + (total.size / total.between_freedom - 1) * ms_within
    return (ms_between - ms_within) / variance if variance > 1e-9 else _DEFAULT_SPREAD


def _effective_counts(icc: float) -> tuple[Column, Column]:
    """Divide a node's counts by the design effect of its correlated pages, so a large host cannot dominate."""
    design_effect = 1 + (greatest("labelled", lit(1.0)) - 1) * icc
    return col("labelled") / design_effect, col("bad") / design_effect


def _posterior(nodes: DataFrame, icc: float) -> DataFrame:
    """Replace the parent's beta posterior (`alpha`, `mass`) with the node's posterior.

    The prior is the parent's leave-one-out posterior, widened by the variance between siblings.
    """
    node_labelled, node_bad = _effective_counts(icc)
    remaining_mass = col("mass") - node_labelled
    prior_mean = (col("alpha") - node_bad) / remaining_mass
    prior_mass = 1 / (icc + (1 - icc) / (remaining_mass + 1)) - 1
    return nodes.withColumns(
        {
            "alpha": prior_mean * prior_mass + col("bad"),
            "mass": prior_mass + col("labelled"),
        }
    )
