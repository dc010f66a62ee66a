"""Allow or block pages using explicit rules, falling back to host reputation in the link graph.

Trust is personalised PageRank seeded from trusted hosts. Distrust is seeded from blocked hosts and runs on the reversed
graph: linking to a bad host hurts reputation, but being linked from one does not. Everything runs as DataFrame
operations, and links are aggregated to one weighted edge per host pair before the shuffle.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.rows import pack_row, unpack_row
from aerostrata.sources.scratch import Staged, materialize

# Keywords that flag advertising, gambling, adult, pharma and spam sites when they form a whole token of a hostname.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
TOLERANCE = 1e-3

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor's absolute or scheme-relative href.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Captures every hostname suffix with at least three labels. Numeric IP addresses do not match.
_SUBDOMAIN_PATTERN = r"(?<![^.])(?=((?:[^.]+\.){2,}[^.0-9][^.]*\z))"
# Longer hosts are not valid domain names (RFC 1035), so they have no parent domain.
_MAX_DOMAIN_LENGTH = 253
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs with the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    threshold: float = 0.75,
    damping: float = 0.85,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to (``url``, ``html``) rows.

    The longest matching rule applies, with block rules winning ties. If no rule matches, a page is blocked when its
    host's distrust exceeds its trust by more than ``threshold``, on a scale where each seed starts at 1. ``seeds``
    has ``host`` and ``trusted`` columns and defaults to ``build_seeds_from_rules``, in which case linked but uncrawled
    hosts are classified by their homepage. Seed labels take precedence over scores, and a host with conflicting
    labels is blocked. ``damping`` and ``tolerance`` are passed to ``propagate_trust``.

    A URL that is null or lacks '://' gets an empty host and path and is allowed. Null or empty HTML has no links,
    and long HTML is not truncated. Duplicate rows are each classified. Other columns pass through unless their names
    collide with the new ones. Empty input produces empty output.
    """
    url = F.coalesce("url", F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host")
    path = F.regexp_extract(url, _URL_PATTERN, 2).alias("path")
    pages_with_rules = _with_matching_rule(pages.select(pack_row(), host, path), rules)
    links = materialize(extract_host_links(pages.select(host, "html")))
    if seeds is None:
        uncrawled = _with_matching_rule(
            _find_uncrawled_homepages(links, pages_with_rules), rules
        )
        seeds = build_seeds_from_rules(
            pages_with_rules.select("host", "verdict").union(
                uncrawled.select("host", "verdict")
            )
        )
    seeds = materialize(
        seeds.filter("host <> ''")
        .groupBy("host")
        .agg(F.bool_and("trusted").alias("trusted"))
    )
    scores = propagate_trust(
        add_parent_domain_links(links, pages_with_rules), seeds, damping, tolerance
    )
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    is_host_allowed = F.coalesce("trusted", distrust - trust <= threshold)
    verdict = F.coalesce("verdict", F.when(is_host_allowed, "allow").otherwise("block"))
    scored_pages = pages_with_rules.join(
        materialize(scores.join(seeds, "host", "left")), "host", "left"
    )
    return unpack_row(
        scored_pages,
        "host",
        "path",
        "rule",
        verdict=verdict,
        trust=trust,
        distrust=distrust,
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_matching_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest ``rule`` matching each ``host`` and ``path`` and its ``verdict``, or nulls if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.name), rule.verdict, rule.name),
            reverse=True,
        )
    ]
    best_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return pages.withColumn("ruling", best_match).select(*pages.columns, "ruling.*")


def build_seeds_from_rules(
    page_verdicts: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Derive seed hosts from per-page rows of ``host`` and a nullable rule ``verdict``.

    A host is blocked if its name contains a spam word or rules block most of its pages. Otherwise it is trusted if
    rules allow more of its pages than they block.
    """
    verdict = F.col("verdict")
    has_spam_word = F.col("host").rlike(
        rf"(^|[.-])({'|'.join(map(re.escape, spam_words)) or '(?!)'})([.-]|$)"
    )
    is_blocked = has_spam_word | (2 * F.count_if(verdict == "block") > F.count("*"))
    is_allowed = F.count_if(verdict == "allow") > F.count_if(verdict == "block")
    return (
        page_verdicts.groupBy("host")
        .agg(F.when(is_blocked, False).when(is_allowed, True).alias("trusted"))
        .dropna()
    )


def _find_uncrawled_homepages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the homepage ``host`` and ``path`` of each link target that does not appear in ``pages``."""
    linked_hosts = links.select(F.col("target").alias("host")).distinct()
    return linked_hosts.join(
        pages.select("host").distinct(), "host", "anti"
    ).withColumn("path", F.lit("/"))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract cross-host (source, target) edges from ``host`` and ``html``. ``weight`` counts the linking pages."""
    linked_hosts = F.array_distinct(
        F.transform(
            F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN)), _ascii_lower
        )
    )
    links = pages.filter("host <> ''").select(
        F.col("host").alias("source"), F.explode(linked_hosts).alias("target")
    )
    return (
        links.filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def add_parent_domain_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Add bidirectional subdomain-to-parent edges at every level of each ``host``, since they share an owner."""
    hosts = (
        pages.select("host").distinct().filter(F.length("host") <= _MAX_DOMAIN_LENGTH)
    )
    subdomains = hosts.select(
        F.explode(F.regexp_extract_all("host", F.lit(_SUBDOMAIN_PATTERN))).alias(
            "below"
        )
    ).distinct()
    parent_links = subdomains.select(
        "below",
        F.regexp_replace("below", r"^[^.]+\.", "").alias("above"),
        F.lit(1).alias("once"),
    )
    edges = links.union(parent_links).union(
        parent_links.select("above", "below", "once")
    )
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` (unnormalised personalised PageRank) for each ``host`` reachable from a seed.

    Each seed starts with a mass of 1. In each iteration, a host adds its incoming mass to its score and propagates a
    ``damping`` fraction of that mass, split by edge weight. Both scores are updated in the same joins. Iteration stops
    once, for each score, the upper bound on the remaining mass is at most ``tolerance`` times the accumulated total.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping must lie from 0 up to 1, and the tolerance must be positive"
        )
    trusted = F.col("trusted")
    score = F.col("score")
    delta = F.col("fresh")
    score_filters = {"trust": trusted, "distrust": ~trusted}
    excess_residual = delta * damping / (1 - damping) - tolerance * score
    not_converged = {
        name: F.sum(F.when(condition, excess_residual)) > 0
        for name, condition in score_filters.items()
    }

    transitions = _build_transition_weights(edges, damping)
    distinct_seeds = seeds.select("trusted", "host").dropna().distinct()
    checkpoint = Staged(
        distinct_seeds.withColumns({"score": F.lit(1.0), "fresh": F.lit(1.0)}),
        not_converged,
    )
    while any(checkpoint.metrics.values()):
        with checkpoint as previous:
            checkpoint = Staged(
                _run_iterations(previous.rows, transitions), not_converged
            )
    totals = (
        F.sum(F.when(condition, score).otherwise(0.0)).alias(name)
        for name, condition in score_filters.items()
    )
    return checkpoint.rows.groupBy("host").agg(*totals)


def _build_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition weight ``share`` from ``host`` to ``target``, reversing edges for distrust."""
    with Staged(edges) as staged:
        forward_edges = staged.rows.select(
            F.lit(True).alias("trusted"),
            F.col("source").alias("host"),
            "target",
            "weight",
        )
        all_edges = forward_edges.union(
            staged.rows.select(F.lit(False), "target", "source", "weight")
        )
        totals = all_edges.groupBy("trusted", "host").agg(
            F.sum("weight").alias("total")
        )
        share = (damping * F.col("weight") / F.col("total")).alias("share")
        return materialize(
            all_edges.join(totals, ["trusted", "host"]).select(
                "trusted", "host", "target", share
            )
        )


def _run_iterations(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run ``_CHECKPOINT_INTERVAL`` iterations and return each host's ``score`` and latest increment (``fresh``)."""
    keys = ["trusted", "host"]
    sums = [F.sum(name).alias(name) for name in ("score", "fresh")]
    frontier = state.filter("fresh > 0").select(
        *keys, F.col("fresh").alias("score"), "fresh"
    )
    # Horner's method: propagating the running sum totals all iterations, and each appears in the query plan only once.
    running_sum = frontier
    for base in [frontier] * (_CHECKPOINT_INTERVAL - 1) + [state]:
        contributions = transitions.join(running_sum, keys).selectExpr(
            "trusted", "target", "score * share", "fresh * share"
        )
        running_sum = (
            base.select(*keys, "score", F.lit(0.0).alias("fresh"))
            .union(contributions)
            .groupBy(*keys)
            .agg(*sums)
        )
    return running_sum
