"""URL filtering by explicit rules, falling back to an empirical Bayes estimate of host reputation.

Each site's bad-page rate has a beta prior centred on the rate of its registered domain. The domain's prior is
centred on its public suffix, and the suffix's on the corpus. Prior strength is estimated per level from the
variance among sibling nodes. A site is blocked only if its posterior lower bound is high, so a single bad page
does not trigger a block, while a new site in a consistently bad domain is blocked without any labelled pages.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from tradelake.llm import web
from tradelake.llm.storage import MaterializedFrame, materialize

ALLOW, BLOCK = "allow", "block"
LEVELS = ("suffix", "domain", "site")

# Prior strength in pseudo-counts: the default when there are too few siblings to estimate it, and the clamp range.
_DEFAULT_STRENGTH = 5.0
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 1_000.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


@dataclass(frozen=True)
class Reputation:
    """A fitted reputation model: a count table and prior strength for each of ``LEVELS``, plus corpus totals.

    Each table holds the ``bad`` and ``all`` page counts per node, and the discounted counts propagated to its parent
    as ``bad_up`` and ``all_up``. These are capped just above the prior strength regardless of node size, so one
    very large site cannot dominate the reputation of its siblings.
    """

    tables: tuple[MaterializedFrame, ...]
    strengths: tuple[float, ...]
    bad: float
    all: float


def fit_reputation(
    labels: DataFrame, public_suffixes: Sequence[str] = ()
) -> Reputation:
    """Fit the reputation model on the ``url`` and ``bad`` columns of ``labels``, skipping rows where either is null."""
    labelled = _with_host_levels(
        labels.select("url", col("bad").cast("double")).dropna(), public_suffixes
    )
    nodes = labelled.filter(col("site") != "").select(
        *LEVELS, col("bad").alias("bad_up"), lit(1.0).alias("all_up")
    )
    tables, strengths = [], []
    for depth in range(len(LEVELS), 0, -1):
        totals = materialize(
            nodes.groupBy(*LEVELS[:depth]).agg(
                F.sum("bad_up").alias("bad"), F.sum("all_up").alias("all")
            )
        )
        strength = _prior_strength(totals.rows, LEVELS[: depth - 1])
        discount = (strength + 1) / (strength + col("all"))
        nodes = totals.rows.withColumns(
            {"bad_up": col("bad") * discount, "all_up": col("all") * discount}
        )
        tables.insert(
            0, MaterializedFrame(nodes, totals.count, totals.size + 16 * totals.count)
        )
        strengths.insert(0, strength)
    bad_count, page_count = nodes.agg(F.sum("bad_up"), F.sum("all_up")).first()
    return Reputation(
        tuple(tables), tuple(strengths), bad_count or 0.0, page_count or 0.0
    )


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.8,
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule`` and the ``verdict`` for each row of ``pages``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when
    ``bad_share_bound`` exceeds ``max_bad_share``. By Cantelli's inequality, the site's true bad-page rate is above
    that bound with at least the given ``confidence``. ``bad_share`` is the posterior mean.

    A null URL, or one without ``://``, gets an empty host and path and the corpus-level reputation. URLs are never
    truncated. Duplicate rows and rows with a null id are classified like any other. Extra columns are ignored,
    and empty input gives an empty result. If the model was fitted without labels, only rules can block a page.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    df = _with_host_levels(pages.select("page_id", "url"), public_suffixes).withColumn(
        "path", web.extract_path("url")
    )
    df = df.withColumns(
        {"alpha": lit(reputation.bad + 1), "weight": lit(reputation.all + 2)}
    )
    for depth, (table, strength) in enumerate(
        zip(reputation.tables, reputation.strengths, strict=True), 1
    ):
        count_columns = ["bad", "all", "bad_up", "all_up"]
        df = df.join(table.join_side, list(LEVELS[:depth]), "left").fillna(
            0.0, count_columns
        )
        # Exclude this node's contribution from the parent's posterior to avoid double counting its pages below.
        prior = (col("alpha") - col("bad_up")) / (col("weight") - col("all_up"))
        posterior = {
            "alpha": strength * prior + col("bad"),
            "weight": strength + col("all"),
        }
        df = df.withColumns(posterior).drop(*count_columns)
    mean = col("alpha") / col("weight")
    stddev = sqrt(greatest(mean * (1 - mean), lit(0.0)) / (col("weight") + 1))
    lower_bound = F.round(
        greatest(mean - stddev * math.sqrt(confidence / (1 - confidence)), lit(0.0)), 9
    )
    reputation_verdict = when(lower_bound > max_bad_share, BLOCK).otherwise(ALLOW)
    return df.withColumn("fitting", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        F.round(mean, 9).alias("bad_share"),
        lower_bound.alias("bad_share_bound"),
    )


def _with_host_levels(df: DataFrame, public_suffixes: Sequence[str]) -> DataFrame:
    sites = df.withColumn("host", web.extract_host("url")).withColumn(
        "site", web.normalize_host("host")
    )
    parent_levels = {
        "domain": web.extract_registered_domain("site", public_suffixes),
        "suffix": web.extract_public_suffix("site", public_suffixes),
    }
    return sites.withColumns(parent_levels)


def _prior_strength(nodes: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta prior's strength (alpha + beta) by the method of moments.

    Pearson's chi-squared statistic for siblings around their pooled rate exceeds its degrees of freedom in
    proportion to the intraclass correlation of pages within a node, which is 1 / (strength + 1).
    """
    sibling_stats = nodes.groupBy(*parent_keys).agg(
        count("*").alias("nodes"),
        F.sum("bad").alias("bad"),
        F.sum("all").alias("all"),
        F.sum(col("bad") ** 2 / col("all")).alias("squares"),
        F.sum(col("all") ** 2).alias("sizes"),
    )
    pooled_rate = col("bad") / col("all")
    dof = col("nodes") - 1
    variance = pooled_rate * (1 - pooled_rate)
    excess = col("squares") - col("bad") * pooled_rate - variance * dof
    scale = variance * (col("all") - col("sizes") / col("all") - dof)
    total_excess, total_scale = sibling_stats.agg(F.sum(excess), F.sum(scale)).first()
    if not total_scale or total_scale < 1:
        return _DEFAULT_STRENGTH
    strength = total_scale / total_excess - 1 if total_excess > 0 else math.inf
    return min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != BLOCK,
                rule.host,
            ),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
