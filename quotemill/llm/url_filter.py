"""Allow or block URLs using explicit rules, falling back to host reputation."""

from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import ascii_lower, whole_text, word_count
from quotemill.operators.joins import salted_join
from quotemill.session import checkpoint

MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95

# Second-level labels of country-code public suffixes, as in "co.uk" and "com.br".
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")

# Keywords for gambling, drug, loan and adult spam.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "viagra",
    "pills",
    "payday",
    "porn",
    "xxx",
)

# Prior strength as a pseudo-count of pages: minimum, maximum, and the default when it cannot be estimated.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0

_HIERARCHY_LEVELS = ("site", "domain", "suffix", "web")


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    label: Column,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule`, `verdict` and `compute_host_reputation` metrics.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, a page
    is blocked when the lower bound of its host's bad rate exceeds `max_bad_rate`.

    The host follows the first "://" and the path ends at "?" or "#". A null URL or one without "://" has no
    host, path or reputation and is allowed. Duplicate rows are all counted and returned.
    """
    parsed_df = checkpoint(
        pages.select("page_id", *_parse_host_and_path(), label.alias("is_bad"))
    )
    reputation_df = _compute_reputation(parsed_df, confidence, suffixes)
    matched_rule = _match_longest_rule(rules)
    reputation_verdict = F.when(
        F.col("bad_rate_floor") > max_bad_rate, "block"
    ).otherwise("allow")
    return salted_join(
        parsed_df.withColumn("site", _normalise_host()),
        reputation_df,
        ["site"],
        "page_id",
        "left",
    ).select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        F.coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        *reputation_df.columns[1:],
    )


def compute_host_reputation(
    pages: DataFrame,
    label: Column,
    confidence: float = CONFIDENCE,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Estimate the bad-page rate of each `site`, a host without userinfo, port or trailing dot.

    `label` is true for bad pages, false for good pages and null for unlabelled pages. Rates use hierarchical
    beta priors: a site's is centred on the rest of its registered `domain`, a domain's on the rest of its
    suffix, and a suffix's on all other suffixes. Prior strength is estimated per level from the variance
    between siblings. Sites with few `labelled_pages` thus shrink towards their domain's rate, while sites
    with many stay close to their observed rate. `bad_rate` is the posterior mean, and `bad_rate_floor` is
    the one-sided lower bound at the given `confidence`.

    A suffix is the TLD, a registry label under a country-code TLD, or one of the two-label `suffixes`.
    An IP address is its own domain.
    """
    return _compute_reputation(
        pages.select(*_parse_host_and_path(), label.alias("is_bad")),
        confidence,
        suffixes,
    )


def infer_content_label(
    html_col: str = "html", max_symbols_per_word: float = 0.2
) -> Column:
    """Infer a heuristic label for unlabelled pages: bad if the visible text has spam words or too many symbols per word.

    The label is null for pages without visible words.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )

    def is_bad(text: Column) -> Column:
        symbols_per_word = F.try_divide(
            F.regexp_count(text, F.lit("[#*$%&|!]")), word_count(text)
        )
        return text.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b") | (
            symbols_per_word > max_symbols_per_word
        )

    # Bind the text to a lambda argument so that markup is stripped only once for all checks.
    return F.transform(
        F.array(F.regexp_replace(whole_text(html_col), markup_pattern, " ")), is_bad
    )[0]


def _parse_host_and_path() -> list[Column]:
    host, path = (
        F.regexp_extract(whole_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _normalise_host() -> Column:
    return F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")


def _extract_host_ancestors(suffixes: Sequence[str]) -> dict[str, Column]:
    site = F.col("site")
    tld, last_two_labels, last_three_labels = (
        F.substring_index(site, ".", -n_labels) for n_labels in (1, 2, 3)
    )
    is_ip_address = site.rlike(r"(^\d+(\.\d+){3}|\])\z")
    has_two_label_suffix = last_two_labels.rlike(
        rf"^({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}\z"
    ) | last_two_labels.isin(*suffixes)
    return {
        "domain": F.when(is_ip_address, site)
        .when(has_two_label_suffix, last_three_labels)
        .otherwise(last_two_labels),
        "suffix": F.when(is_ip_address, "")
        .when(has_two_label_suffix, last_two_labels)
        .otherwise(tld),
        "web": F.lit(""),
    }


def _compute_reputation(
    parsed_df: DataFrame, confidence: float, suffixes: Sequence[str]
) -> DataFrame:
    agg_exprs = F.count("is_bad").alias("pages"), F.count_if("is_bad").alias("bad")
    sites_df = (
        parsed_df.groupBy(_normalise_host().alias("site"))
        .agg(*agg_exprs)
        .filter("site != ''")
        .withColumns(_extract_host_ancestors(suffixes))
    )
    alpha, weight = F.col("alpha"), F.col("weight")
    return _compute_posteriors(sites_df, _HIERARCHY_LEVELS).select(
        "site",
        "domain",
        F.col("pages").alias("labelled_pages"),
        (alpha / weight).alias("bad_rate"),
        _beta_lower_bound(alpha, weight - alpha, confidence).alias("bad_rate_floor"),
    )


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta distribution's lower quantile by treating gamma cube roots as normal (Paulson, 1942).

    When the parameters are too small for this approximation, the bound is conservatively low.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.5))
    alpha_variance = 1 / (9 * alpha)
    beta_variance = 1 / (9 * beta)
    alpha_mean = F.greatest(1 - alpha_variance, F.lit(0.0))
    beta_mean = 1 - beta_variance
    constant_term = F.greatest(alpha_mean**2 - z**2 * alpha_variance, F.lit(0.0))
    root = constant_term / (
        alpha_mean * beta_mean
        + z * F.sqrt(beta_variance * constant_term + beta_mean**2 * alpha_variance)
    )
    return 1 - beta / (alpha * root**3 + beta)


def _compute_posteriors(counts_df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the beta posterior's `alpha` and `weight` (alpha + beta) to one level's `pages` and `bad` counts.

    Counts are discounted to their effective sample size when rolled up, so one large site cannot dominate
    its domain. Each child's prior excludes its own counts to avoid double-counting pages.
    """
    n_pages, n_bad = F.col("pages"), F.col("bad")
    if len(levels) == 1:
        return counts_df.withColumns({"weight": n_pages + 2, "alpha": n_bad + 1})
    counts_df = checkpoint(counts_df)
    parent_col = levels[1]
    prior_strength = _estimate_prior_strength(counts_df, parent_col)
    discount = F.least(F.lit(1.0), (prior_strength + 1) / (prior_strength + n_pages))
    agg_exprs = F.sum(discount * n_pages).alias("pages"), F.sum(discount * n_bad).alias(
        "bad"
    )
    parents_df = _compute_posteriors(
        counts_df.groupBy(*levels[1:]).agg(*agg_exprs), levels[1:]
    )
    prior_rate = (F.col("alpha") - discount * n_bad) / (
        F.col("weight") - discount * n_pages
    )
    joined_df = salted_join(
        counts_df,
        parents_df.select(parent_col, "weight", "alpha"),
        [parent_col],
        levels[0],
    )
    return joined_df.withColumns(
        {
            "weight": prior_strength + n_pages,
            "alpha": prior_strength * prior_rate + n_bad,
        }
    )


def _estimate_prior_strength(counts_df: DataFrame, parent_col: str) -> float:
    """Estimate the beta prior's strength by the method of moments (Kleinman, 1973), pooled over all parent groups."""
    n_pages = F.col("pages").cast("double")
    n_bad = F.col("bad").cast("double")
    total_pages = F.sum(n_pages)
    degrees_of_freedom = F.count("*") - 1
    rate = F.sum(n_bad) / total_pages
    variance = F.when(
        total_pages > 1, rate * (1 - rate) * total_pages / (total_pages - 1)
    )
    by_parent = counts_df.filter(n_pages > 0).groupBy(parent_col)
    moments_df = by_parent.agg(
        (
            F.sum(n_bad * n_bad / n_pages)
            - total_pages * rate * rate
            - variance * degrees_of_freedom
        ).alias("beyond_chance"),
        (
            variance
            * (
                total_pages
                - F.sum(n_pages * n_pages) / total_pages
                - degrees_of_freedom
            )
        ).alias("possible"),
    )
    overdispersion, max_overdispersion = moments_df.agg(
        F.sum("beyond_chance"), F.sum("possible")
    ).first()
    if max_overdispersion is None or max_overdispersion < 1e-6:
        return _DEFAULT_STRENGTH
    correlation = max(overdispersion / max_overdispersion, 1 / (_MAX_STRENGTH + 1))
    return max(1 / correlation - 1, _MIN_STRENGTH)
