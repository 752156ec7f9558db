"""Web pages judged by the links between their hosts.

Editors' rules decide on some addresses. Their verdicts seed two walks over the
graph of hosts: trust flows along links from allowed hosts, since good sites
link to good ones, and distrust flows against them from blocked hosts, since
those who link to bad sites are suspect. A host that no rule fits is judged by
which of the two reaches it more strongly, and is blocked only if much of what
it links to is bad.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscan.session import checkpoint_root

#: Hosts with at least this share of all pages, a thousand at most, are judged without moving their pages.
LARGE_HOST = 0.001
#: Share of rank that follows links; the rest returns to the seeds.
DAMPING = 0.85
#: Rounds of propagation; what is still under way after them is below 4 percent.
ROUNDS = 20
#: Ranks are written to the shared checkpoint folder once in this many rounds.
ROUNDS_A_WRITE = 5
#: Only hosts with less than this share of trust in all that reached them are blocked,
TRUST_FROM = 0.5
#: and only from this exposure, which a host has if nearly half of its links lead straight to blocked pages.
EXPOSED_FROM = 0.4

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule whose host is the given one or a parent domain, and whose path begins the given one; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = (host == rule_host) | host.endswith("." + rule_host)
        found = F.when(fits & path.startswith(slash + rule_path), F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame, host: str = "host", html_column: str = "html") -> DataFrame:
    """Weighted links between different hosts: columns ``a``, ``b`` and ``weight``.

    Absolute links in the pages count once each. A host and its parent domain
    count as linked both ways, because one owner runs them; top-level domains
    are no hosts.
    """
    linked = pages.select(F.col(host).alias("a"), F.explode(F.regexp_extract_all(html_column, F.lit(_LINKED_HOST), 1)).alias("b"))
    linked = linked.withColumn("b", F.translate("b", _CAPITALS, _SMALL)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels) - 2), lambda i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    )
    names = linked.select(F.col("a").alias("host")).union(linked.select("b")).union(pages.select(host)).distinct()
    chain = names.filter(F.size(labels) > 2).select(F.explode(F.arrays_zip(F.concat(F.array("host"), parents).alias("a"), parents.alias("b"))).alias("up"))
    chain = chain.select("up.a", "up.b").filter("b is not null").distinct()
    owned = chain.union(chain.select("b", "a")).withColumn("weight", F.lit(1))
    return linked.union(owned).filter("a <> b and a <> '' and b <> ''").groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def propagated(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of trust and of reversed distrust: columns ``host``, ``trust``, ``distrust`` and ``exposure``.

    ``seeds`` holds ``host`` with weights ``trust`` and ``distrust`` from 0 to
    1. Only hosts that one of the two reaches are returned. Distrust is divided
    among all who link to a host, so it shrinks with their number. Exposure does
    not: it is the chance that a reader who starts at the host and follows links
    comes to a distrusted page before giving up, whatever the size of the graph.
    All walks share one table of steps, so a round is one join and one
    aggregation, which sums the shares of much-linked hosts before the shuffle.
    """
    checkpoint_root(links.sparkSession)
    steps = links.withColumn("kind", F.lit("trust")).union(links.select(F.col("b"), F.col("a"), "weight", F.lit("distrust")))
    leaving = steps.groupBy("kind", "a").agg(F.sum("weight").alias("all"))
    steps = steps.join(leaving, ["kind", "a"]).select("kind", "a", "b", (F.col("weight") / F.col("all")).alias("share"))
    onward = F.col("share") * (1 - F.coalesce("distrust", F.lit(0.0)))
    exposing = steps.filter("kind = 'trust'").join(seeds.select(F.col("host").alias("a"), "distrust"), "a", "left")
    steps = steps.union(exposing.select(F.lit("exposure"), "b", "a", onward)).checkpoint()
    seeds = seeds.withColumn("exposure", F.col("distrust"))
    seeds = seeds.unpivot("host", ["trust", "distrust", "exposure"], "kind", "weight").filter("weight > 0")
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("all"))
    share = F.when(F.col("kind") == "exposure", F.col("weight")).otherwise(F.col("weight") / F.col("all"))
    start = seeds.join(total, "kind").select("kind", "host", share.alias("rank")).checkpoint()
    ranks = start
    for number in range(1, ROUNDS + 1):
        moved = ranks.withColumnRenamed("host", "a").join(steps, ["kind", "a"])
        moved = moved.select("kind", F.col("b").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
        back = start.withColumn("rank", F.col("rank") * F.when(F.col("kind") == "exposure", 1.0).otherwise(1 - DAMPING))
        ranks = moved.union(back).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if number % ROUNDS_A_WRITE == 0 or number == ROUNDS:
            ranks = ranks.checkpoint()
    return ranks.groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust", "exposure")]
    )


def _with_ranks(pages: DataFrame, hosts: DataFrame, ranks: DataFrame, id_column: str) -> DataFrame:
    """Adds its host's ranks to every page. Those of large hosts go to all tasks, so no task gets all pages of one."""
    kinds = ("trust", "distrust", "exposure")
    least = hosts.agg((F.sum("pages") * LARGE_HOST).alias("least")).first().least or 0.0
    large = hosts.filter(F.col("pages") >= least).select("host").join(ranks, "host", "left")
    large = large.select("host", F.lit(True).alias("large"), *[F.col(kind).alias(f"large_{kind}") for kind in kinds])
    rows = pages.join(F.broadcast(large), "host", "left")  # at most 1 / LARGE_HOST hosts
    # Pages of large hosts are dealt out by their id; they match nothing in the join by host.
    rows = rows.withColumn("part", F.when(F.col("large"), F.xxhash64(id_column, "path").bitwiseOR(F.lit(1))).otherwise(0))
    rows = rows.join(ranks.withColumn("part", F.lit(0).cast("long")), ["host", "part"], "left")
    return rows.withColumns({kind: F.coalesce(kind, f"large_{kind}") for kind in kinds})


def judged(pages: DataFrame, rules: Mapping[str, str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """The verdict on every page: its id, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` maps addresses without a scheme, such as ``example.org/news/``, to
    ``allow`` or ``block``. The fitting rule decides on its pages and makes
    their host a seed, by their share of its pages. Other pages get the verdict
    of their host: ``block`` if less than TRUST_FROM of what reached it is
    trust, and its exposure to blocked pages is at least EXPOSED_FROM. Hosts that
    nothing reached, and addresses without a host, are allowed.
    """
    html = [c for c in ("html",) if c in pages.columns]
    pages = pages.select(
        F.col(id_column), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"), *html
    )
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    ruled = pages.withColumn("rule", rule).withColumn("ruled", verdicts[F.col("rule")])
    hosts = ruled.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        *[(F.count_if(F.col("ruled") == ruling) / F.count(F.lit(1))).alias(kind) for ruling, kind in (("allow", "trust"), ("block", "distrust"))]
    )
    checkpoint_root(pages.sparkSession)
    hosts = hosts.checkpoint()
    ranks = propagated(host_links(pages), hosts.drop("pages")).checkpoint()
    trusted = F.col("trust") >= TRUST_FROM * (F.col("trust") + F.col("distrust"))
    trusted = F.coalesce(trusted | (F.col("exposure") < EXPOSED_FROM), F.lit(True))
    return _with_ranks(ruled.drop(*html), hosts, ranks, id_column).select(
        id_column, "host", "path", "rule",
        F.coalesce("ruled", F.when(trusted, "allow").otherwise("block")).alias("verdict"), "trust", "distrust",
    )
