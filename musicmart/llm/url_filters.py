"""Allow or block pages using URL rules, falling back to host scores from the link graph.

Trust propagates along links from allowed hosts (Gyongyi et al., "Combating web spam with TrustRank", 2004). Distrust
propagates along reversed links from blocked hosts (Krishnan and Raj, "Web spam detection with anti-trust rank", 2006).
Everything here runs in the JVM.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musicmart.llm.columns import pack_rows, unpack_rows
from musicmart.operators.frames import full_outer_join_all
from musicmart.operators.skew import (
    ROWS_PER_SALT,
    explode_salts,
    assign_salt,
    salt_count,
    salted_join,
)
from musicmart.storage.scratch import ScratchTables, checkpoint

RULE_SCHEMA = "host string, path string, verdict string"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_ITERATIONS_PER_CHECKPOINT = 5


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``, or an empty string."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Build the host link graph from ``url`` and ``html``, excluding self-links.

    Each edge has a ``source`` host, a ``target`` host and the number of linking pages as its ``weight``.
    """
    targets = F.array_distinct(
        F.transform(
            F.regexp_extract_all("html", F.lit(_HREF_HOST_PATTERN)), _ascii_lower
        )
    )
    return (
        pages.select(
            url_host(F.col("url")).alias("source"), F.explode(targets).alias("target")
        )
        .filter("source != '' AND source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame | None = None,
    threshold: float = 0.5,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule``, ``verdict``, ``trust`` and ``distrust`` for each ``url``.

    A rule (see ``RULE_SCHEMA``) matches URLs on its host and all subdomains by path prefix. The longest rule takes
    precedence, and ties go to ``block``. A host's seed weights are the fractions of its pages that rules allow or
    block. A page with no matching rule is blocked if its host's distrust exceeds its trust by more than ``threshold``;
    scores are scaled so that a uniform distribution gives each host 1. ``links`` defaults to
    :func:`extract_host_links` applied to ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Duplicate rows are each evaluated,
    and empty input gives empty output. Rules without a host or a valid verdict are ignored; a null rule path matches
    every path. URLs and pages are never truncated, and null HTML has no links. Other columns pass through regardless
    of name, except that those named like an output column are replaced.
    """
    urls = pack_rows(pages, host=url_host(F.col("url")), path=url_path(F.col("url")))
    matching_rules = F.filter(
        "rules", lambda rule: F.col("path").startswith(rule["path"])
    )
    best_rule = F.array_max(matching_rules)
    with ScratchTables(pages.sparkSession) as scratch:
        page_counts = scratch.save(urls.groupBy("host").count())
        host_rules = scratch.save(_rules_by_host(page_counts.select("host"), rules))
        seeds = (
            salted_join(urls.drop("row"), host_rules, ["host"], sizes=page_counts)
            .groupBy("host")
            .agg(
                (F.count_if(best_rule["verdict"] == "allow") / F.count("*")).alias(
                    "trust"
                ),
                (F.count_if(best_rule["verdict"] == "block") / F.count("*")).alias(
                    "distrust"
                ),
            )
        )
        seeds = page_counts.select("host").unionByName(seeds, allowMissingColumns=True)
        scores = propagate_trust(
            extract_host_links(pages) if links is None else links,
            seeds,
            damping,
            iterations,
        )
        hosts = checkpoint(
            full_outer_join_all(["host"], page_counts, host_rules, scores).filter(
                "count > 0"
            )
        )
    scored_urls = salted_join(urls, hosts, ["host"], sizes=hosts).withColumn(
        "rule", best_rule
    )
    fallback_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, "block"
    ).otherwise("allow")
    return unpack_rows(
        scored_urls,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", fallback_verdict),
        trust=F.col("trust"),
        distrust=F.col("distrust"),
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host`` as personalised PageRank, scaled by the number of hosts.

    ``seeds`` holds the seed weights in the same columns, with null treated as 0. Rank at dangling nodes is not
    redistributed. Links with a null field or a non-positive weight are ignored. Links of high-degree hosts are salted.
    """
    node_keys = ["kind", "host"]
    with ScratchTables(links.sparkSession) as scratch:
        edges = scratch.save(
            links.filter(
                "weight > 0 AND source IS NOT NULL AND target IS NOT NULL"
            ).selectExpr(
                "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, next)",
                "weight",
            )
        )
        nodes = scratch.save(
            seeds.selectExpr(
                "host",
                "stack(2, 'trust', double(trust), 'distrust', double(distrust)) AS (kind, seed)",
            )
            .unionByName(edges, allowMissingColumns=True)
            .unionByName(
                edges.selectExpr("kind", "next AS host"), allowMissingColumns=True
            )
            .groupBy(*node_keys)
            .agg(
                F.sum("seed").alias("seed"),
                F.sum("weight").alias("total"),
                F.count("next").alias("count"),
                F.greatest(salt_count(F.count("next"), rows_per_salt), F.lit(1)).alias(
                    "salts"
                ),
            )
        )
        transitions = scratch.save(
            salted_join(
                edges, nodes, node_keys, rows_per_salt=rows_per_salt, sizes=nodes
            ).select(
                *node_keys,
                assign_salt(F.col("salts"), "next").alias("salt"),
                "next",
                (damping * F.col("weight") / F.col("total")).alias("share"),
            )
        )
        means = dict(nodes.groupBy("kind").agg(F.avg(F.zeroifnull("seed"))).collect())
        mean = F.when(F.col("kind") == "trust", means.get("trust") or 1.0).otherwise(
            means.get("distrust") or 1.0
        )
        ranks = nodes.select(
            *node_keys, "salts", (F.zeroifnull("seed") / mean).alias("rank")
        )
        restarts = ranks.withColumn("rank", (1 - damping) * F.col("rank"))
        for iteration in range(1, iterations + 1):
            contribs = transitions.join(
                ranks.select("*", explode_salts(F.col("salts")).alias("salt")),
                [*node_keys, "salt"],
            )
            ranks = (
                contribs.selectExpr(
                    "kind", "next AS host", "1 AS salts", "rank * share AS rank"
                )
                .unionByName(restarts)
                .groupBy(*node_keys)
                .agg(F.max("salts").alias("salts"), F.sum("rank").alias("rank"))
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                ranks = scratch.save(ranks)
        scores = (
            F.sum(F.when(F.col("kind") == kind, F.col("rank"))).alias(kind)
            for kind in ("trust", "distrust")
        )
        return checkpoint(ranks.groupBy("host").agg(*scores))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, as structs whose maximum takes precedence."""
    domain = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(domain, path)
    rule = F.struct(
        F.length(name), "verdict", name.alias("name"), path.alias("path")
    ).alias("rule")
    valid_rules = rules.filter("host != '' AND verdict IN ('allow', 'block')").select(
        domain.alias("domain"), rule
    )
    max_depth = valid_rules.agg(F.max(_domain_depth("domain"))).first()[0] or 1
    depths = hosts.withColumn(
        "depth",
        F.explode(
            F.sequence(F.lit(1), F.least(_domain_depth("host"), F.lit(max_depth)))
        ),
    )
    domains = depths.selectExpr("host", "substring_index(host, '.', -depth) AS domain")
    return (
        salted_join(domains, valid_rules, ["domain"])
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _domain_depth(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
