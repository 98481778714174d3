"""Filter URLs by rules and by trust that spreads over links between hosts.

Trust flows from hosts along their links, in proportion to the share of their
pages that rules allow; distrust flows back along the links that lead to a
host, in proportion to the share that rules block.  Both are personalised
PageRanks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """`verdict` (allow or block) for `host` and its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both are empty if it is null or has no ://."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def ruling(rules: tuple[UrlRule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[F.when(r.fits(host, path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered])


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and share, the part of the source's links."""
    address = F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    found = pages.select(url_parts(F.col("url"))[0].alias("source"), F.explode(address).alias("target"))
    links = found.select("source", F.translate("target", _UPPER, _LOWER).alias("target")).where("source <> '' and source <> target")
    counted = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    return counted.join(counted.groupBy("source").agg(F.sum("n").alias("all")), "source").select("source", "target", (F.col("n") / F.col("all")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, rounds: int = 20, settled: float = 1e-4) -> DataFrame:
    """Personalised PageRank of hosts: seeds (host, score) of sum 1 in, (host, score) out.

    It ends after `rounds`, or as soon as a round moves less than `settled` in
    all.  Each round is checkpointed.
    """
    base = seeds.select("host", (F.col("score") * (1 - damping)).alias("score"))
    scores = base.checkpoint()
    for _ in range(rounds):
        passed = scores.join(links, F.col("host") == F.col("source")).select(F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        after = base.union(passed).groupBy("host").agg(F.sum("score").alias("score")).checkpoint()
        moved = after.union(scores.select("host", -F.col("score"))).groupBy("host").agg(F.abs(F.sum("score")).alias("d")).agg(F.sum("d")).first()[0]
        scores = after
        if (moved or 0) < settled:
            break
    return scores


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], most_distrust: float = 0.5) -> DataFrame:
    """Give every page a verdict: its longest fitting rule's, else its host's.

    A host is blocked if distrust makes up more than `most_distrust` of the
    trust and distrust that its links bring; one that neither reaches is
    allowed.  Rules for some of a host's pages say nothing about its others, so
    what a host seeds itself doesn't count for it.  A host without pages is
    seeded by the rule for all of it, if any.  Returns page_id, host, path,
    rule, verdict.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    links = host_links(pages).checkpoint()
    is_ = lambda verdict: F.coalesce(F.col("r.verdict") == verdict, F.lit(False)).cast("double")
    crawled = rows.where("host <> ''").withColumn("r", ruling(rules, F.col("host"), F.col("path")))
    crawled = crawled.groupBy("host").agg(F.avg(is_("allow")).alias("allow"), F.avg(is_("block")).alias("block"))
    others = links.select(F.col("target").alias("host")).distinct().join(crawled, "host", "left_anti").withColumn("r", ruling(rules, F.col("host"), F.lit("/")))
    shares = crawled.union(others.select("host", is_("allow"), is_("block"))).checkpoint()
    backward = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    into = backward.groupBy("source").agg(F.sum("share").alias("all"))
    backward = backward.join(into, "source").select("source", "target", (F.col("share") / F.col("all")).alias("share"))
    totals = shares.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).first()
    reached = []
    for verdict, ways in (("allow", links), ("block", backward)):
        if total := totals[verdict]:
            seeds = shares.where(F.col(verdict) > 0).select("host", (F.col(verdict) / total).alias("score"))
            brought = spread(seeds, ways).join(ways, F.col("host") == F.col("source"))
            # back in pages' shares, so that trust and distrust compare
            reached.append(brought.select(F.col("target").alias("host"), (F.col("score") * F.col("share") * total).alias("score"), F.lit(verdict).alias("verdict")))
    ruled = rows.withColumn("r", ruling(rules, F.col("host"), F.col("path")))
    if reached:
        scores = reached[0] if len(reached) == 1 else reached[0].union(reached[1])
        distrust = F.coalesce(F.sum(F.when(F.col("verdict") == "block", F.col("score"))), F.lit(0.0))
        blocked = scores.groupBy("host").agg((distrust / F.sum("score")).alias("part")).where(F.col("part") > most_distrust).select("host", F.lit("block").alias("spread"))
        ruled = ruled.join(blocked, "host", "left")
    else:
        ruled = ruled.withColumn("spread", F.lit(None).cast("string"))
    return ruled.select("page_id", "host", "path", "r.rule", F.coalesce("r.verdict", "spread", F.lit("allow")).alias("verdict"))
