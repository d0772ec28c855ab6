"""Allow or block web pages by URL rules, falling back to trust and distrust scores propagated over the link graph.

Trust is personalised PageRank seeded from the hosts that the rules allow (Gyongyi et al., "Combating Web Spam with
TrustRank", VLDB 2004). Distrust is the same walk on the reversed graph, seeded from blocked hosts: a host is penalised
for linking to a bad host, but not for being linked from one. The implementation uses only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.corpus import text_or_empty
from salesmart.operators.joins import join_lookup
from salesmart.storage.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]++)"""
)
# Country-code public suffixes such as co.uk, under which unrelated owners register domains.
_PUBLIC_SUFFIX_PATTERN = r"(?:ac|co|com|edu|go|gob|gov|ne|net|or|org)\.[a-z]{2}(?![^:])"
_DOMAIN_PATTERN = rf"\.(?!{_PUBLIC_SUFFIX_PATTERN})([^.]++\.(?:{_PUBLIC_SUFFIX_PATTERN}|[a-z][^.:]*+))(?::[0-9]*+)?\z"


class Rule(NamedTuple):
    """An allow or block rule matching pages on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class PropagationSettings:
    """Score propagation parameters and the thresholds for blocking a host."""

    damping: float = 0.85
    iterations: int = 20
    # Weight, in pages, of the edges between a host and its domain, so that hosts of one owner share a reputation.
    domain_weight: float = 0.5
    # A fully blocked host has a base distrust of 1 - damping, regardless of graph size.
    min_distrust: float = 0.02
    distrust_ratio: float = 2.0


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_host() -> Column:
    return _ascii_lower(
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 1)
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``page_id`` with its ``host``, ``path``, longest matching ``rule`` and rule verdict (``ruled``).

    A URL that is null or lacks ``://`` has an empty host and path. Block rules win ties between rules of equal length.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("ruled"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, ruled: string>")
    )
    url_parts = _extract_host().alias("host"), F.regexp_extract(
        text_or_empty("url"), _HOST_AND_PATH_PATTERN, 2
    ).alias("path")
    return (
        pages.select("page_id", *url_parts)
        .withColumn("fit", best_match)
        .select("page_id", "host", "path", "fit.*")
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build the edges between different hosts: ``source``, ``target`` and ``weight`` (the number of linking pages)."""
    targets = F.array_distinct(
        F.transform(
            F.regexp_extract_all(text_or_empty("html"), F.lit(_LINKED_HOST_PATTERN)),
            _ascii_lower,
        )
    )
    links = pages.select(
        _extract_host().alias("source"), F.explode_outer(targets).alias("target")
    )
    external_links = links.filter("source != '' AND source != target")
    return external_links.groupBy("source", "target").agg(
        F.count("*").cast("double").alias("weight")
    )


def build_domain_edges(hosts: DataFrame, weight: float) -> DataFrame:
    """Build bidirectional edges between each distinct ``host`` and its registrable domain, such as example.co.uk."""
    host_domains = hosts.select(
        "host",
        F.regexp_extract("host", _DOMAIN_PATTERN, 1).alias("domain"),
        F.lit(weight).alias("weight"),
    )
    bidirectional_sql = "stack(2, host, domain, domain, host) AS (source, target)"
    return host_domains.filter("domain != '' AND weight > 0").selectExpr(
        bidirectional_sql, "weight"
    )


def _compute_transition_weights(edges: DataFrame) -> DataFrame:
    """Compute the fractions of trust and distrust that each ``host`` propagates to each ``neighbour``."""
    bidirectional_sql = "stack(2, source, target, weight, 0D, target, source, 0D, weight) AS (host, neighbour, along, against)"
    adjacency = materialize(
        edges.withColumn("weight", F.col("weight").cast("double")).selectExpr(
            bidirectional_sql
        )
    )
    degrees = materialize(
        adjacency.groupBy("host").agg(
            F.sum("along").alias("outward"), F.sum("against").alias("inward")
        )
    )
    return join_lookup(
        adjacency, degrees, "host", "inner", spread_by="neighbour"
    ).selectExpr(
        "host",
        "neighbour",
        "coalesce(try_divide(along, outward), 0) AS trust_share",
        "coalesce(try_divide(against, inward), 0) AS distrust_share",
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` that is a seed or is reached from one.

    ``seeds`` has the same columns, one row per host, and ``edges`` has the schema of :func:`build_host_edges`. Scores
    at dangling nodes are not redistributed. High-degree hosts are salted, and sums are partially aggregated before
    each shuffle.
    """
    transitions = materialize(_compute_transition_weights(edges))
    score_cols = ("trust", "distrust")
    scores = base_scores = seeds.select(
        "host", *((F.col(c) * (1 - settings.damping)).alias(c) for c in score_cols)
    )
    for _ in range(0 if transitions.isEmpty() else settings.iterations):
        contrib_cols = (
            settings.damping * F.col(c) * F.col(f"{c}_share") for c in score_cols
        )
        contribs = join_lookup(
            transitions, scores, "host", "inner", spread_by="neighbour"
        ).select("neighbour", *contrib_cols)
        scores = materialize(
            base_scores.union(contribs)
            .groupBy("host")
            .agg(*(F.sum(c).alias(c) for c in score_cols))
        )
    return scores


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``, ``html``), including duplicate rows and null ids.

    Each host is seeded with the fractions of its pages that the rules allow and block. A page with no matching rule is
    blocked if its host's distrust is at least ``min_distrust`` and exceeds ``distrust_ratio`` times its trust. Other
    unmatched pages are allowed, including those without a host. Returns ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict``, ``trust`` and ``distrust``.
    """
    rule_results = apply_rules(pages, rules)
    seed_aggs = [
        (F.count_if(F.col("ruled") == verdict) / F.count("*")).alias(score_col)
        for score_col, verdict in (("trust", "allow"), ("distrust", "block"))
    ]
    hosts = materialize(rule_results.groupBy("host").agg(*seed_aggs))
    edges = build_host_edges(pages).union(
        build_domain_edges(hosts, settings.domain_weight)
    )
    scores = propagate_trust(edges, hosts.filter("trust > 0 OR distrust > 0"), settings)

    scored = join_lookup(
        rule_results, scores, "host", "left", spread_by="page_id"
    ).fillna(0.0, ["trust", "distrust"])
    trust = F.col("trust")
    distrust = F.col("distrust")
    is_distrusted = (distrust >= settings.min_distrust) & (
        distrust > settings.distrust_ratio * trust
    )
    verdict = F.coalesce("ruled", F.when(is_distrusted, "block").otherwise("allow"))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )
