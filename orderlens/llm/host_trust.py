"""URL filter: listed rules first, then trust that spreads over links between hosts.

Trust starts at the hosts of allowed pages and follows links; distrust starts at the
hosts of blocked pages and goes against the links, to those who link there. Both are
personalised PageRanks. A host is blocked if its distrust exceeds its trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import read_table, stored

DAMPING = 0.75
TOLERANCE = 1e-4
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# (host, path, verdict): a rule holds for the host and its subdomains, below the path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Name and verdict of the longest rule that fits; null if none does."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        named = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, named).otherwise(fitting)
    return fitting


def host_links(pages: DataFrame) -> DataFrame:
    """Pairs of different hosts (``source``, ``target``) with a link between their pages.

    ``pages`` has host and html. Links within a host, which most relative ones are,
    say nothing about other hosts.
    """
    address = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    found = pages.select(F.col("host").alias("source"), F.explode(address).alias("address"))
    target = url_host(F.regexp_replace("address", "^//", "http://"))
    return found.select("source", target.alias("target")).where("source != '' and target not in (source, '')").distinct()


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of each ``kind`` of trust: kind, host and score.

    ``links`` has kind, source and target; ``seeds`` kind and host, once each. A host's
    score goes to its targets in equal parts; what has no target is lost. Scores spread
    until a pass reaches no new host and changes none by more than ``tolerance``.
    """
    degrees = links.groupBy("kind", "source").agg(F.count(F.lit(1)).alias("degree"))
    links = stored(links.join(degrees, ["kind", "source"]))
    start = stored(seeds.select("kind", "host", F.lit(1 - damping).alias("score")))
    scores, settled = start, links.isEmpty()
    while not settled:
        passed = links.join(scores, (links.kind == scores.kind) & (links.source == scores.host)).select(
            links.kind, F.col("target").alias("host"), (F.lit(damping) * F.col("score") / F.col("degree")).alias("score")
        )
        known = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        summed = start.union(passed).unionByName(known, allowMissingColumns=True).groupBy("kind", "host")
        scores = stored(summed.agg(F.sum("score").alias("score"), F.sum("before").alias("before")))
        moved = F.col("before").isNull() | (F.abs(F.col("score") - F.col("before")) > tolerance)
        settled = scores.where(moved).isEmpty()
        scores = scores.drop("before")
    return scores


def judge_pages(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every row of ``pages``.

    ``pages`` has page_id, url and html. A null url, or one without ``://``, has an
    empty host and path and fits no rule; it is allowed, as is any host that no seed
    reaches. Null html has no links. Repeated rows are judged alike.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    named = named.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    links = host_links(named)
    both = links.select(F.lit("trust").alias("kind"), "source", "target").union(
        links.select(F.lit("distrust"), F.col("target"), F.col("source"))
    )
    kind = F.when(F.col("fit.verdict") == "allow", "trust").otherwise("distrust")
    seeds = named.where("fit is not null").select(kind.alias("kind"), "host").distinct()
    scores = spread(both, seeds)
    of = lambda kind: F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    by_host = scores.groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))
    judged = named.drop("html").join(by_host, "host", "left").fillna(0.0, ["trust", "distrust"])
    learned = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", learned).alias("verdict"), "trust", "distrust"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address may be used, and why."""
    return judge_pages(read_table(spark, tables_dir, "pages"))
