"""URL verdicts from rules, and for the other URLs from the trust of their hosts in the link graph.

Trust starts at hosts with pages that a rule allows and flows along links (a personalised PageRank). Distrust
starts at hosts with blocked pages and flows against them: who links to a bad host is suspect. A host where
distrust outweighs trust is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.spread import SENT_KEYS, crowd_size, spread_join
from crashlake.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The address of a link with a host of its own.
LINK = r"""(?i)href\s*=\s*["']?\s*((?:https?:)?//[^\s"'<>]+)"""


class Rule(NamedTuple):
    """A verdict on the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path behind the first ``://``; both empty for a null URL or one without it."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule], field: str) -> Column:
    """A field of the longest rule that fits, of equally long ones the first; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        found = F.when(rule.fits(host, path), F.lit(getattr(rule, field))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, from columns ``host`` and ``html``: (source, target, links)."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    target = split_url(F.regexp_replace("link", r"\A//", "http://"))[0]
    links = links.select(F.col("host").alias("source"), target.alias("target")).where("source != '' AND target != '' AND source != target")
    return links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def shares(links: DataFrame, host: str, to: str, kind: str, most: int) -> DataFrame:
    """What part of its score of a kind each ``host`` passes on to each host ``to``, by number of links."""
    totals = links.groupBy(host).agg(F.sum("links").alias("total"), F.count(F.lit(1)).alias("n"))
    shared = spread_join(links, totals, totals, [host], most, deal=to)
    return shared.select(F.col(host).alias("host"), F.lit(kind).alias("kind"), F.col(to).alias("to"), (F.col("links") / F.col("total")).alias("share"))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Trust and distrust per host, (host, kind, score), from ``seeds`` of the same columns.

    A host passes ``damping`` of its trust on to the hosts it links to, and of its distrust back to the hosts that link to it, by
    number of links. What a host receives waits until it exceeds ``tolerance`` of the host's score, so a first score never waits;
    then it counts and is passed on, once. It ends when all that is left waits. Late rounds thus move little, and while the hosts
    that pass something on are few, the links stay where they are.
    """
    most = crowd_size(2 * links.count())
    flows = shares(links, "source", "target", "trust", most).union(shares(links, "target", "source", "distrust", most)).checkpoint()
    state = seeds.select("host", "kind", F.lit(0.0).alias("score"), (F.col("score") * (1 - damping)).alias("waiting")).checkpoint()
    moves = F.col("waiting") > tolerance * F.col("score")
    while moving := state.where(moves).count():
        senders = state.where(moves).select("host", "kind", "waiting")
        if moving <= SENT_KEYS:
            sent = flows.join(F.broadcast(senders), ["host", "kind"])
        else:
            counts = flows.groupBy("host", "kind").agg(F.count(F.lit(1)).alias("n"))
            sent = spread_join(flows, senders, counts, ["host", "kind"], most, deal="to")
        received = sent.select(F.col("to").alias("host"), "kind", F.lit(0.0).alias("score"), (F.col("share") * F.col("waiting") * damping).alias("waiting"))
        counted = F.col("score") + F.when(moves, F.col("waiting")).otherwise(0.0)
        kept = state.select("host", "kind", counted.alias("score"), F.when(moves, 0.0).otherwise(F.col("waiting")).alias("waiting"))
        state = kept.union(received).groupBy("host", "kind").agg(F.sum("score").alias("score"), F.sum("waiting").alias("waiting")).checkpoint()
    return state.select("host", "kind", (F.col("score") + F.col("waiting")).alias("score"))


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Host, path, rule and verdict (allow or block) of every page.

    The longest fitting rule decides; without one, the page's host is blocked if its distrust exceeds its trust, and
    allowed otherwise, so also where nothing is known. A host's seeds are the numbers of its pages that rules
    allow and block. Null URLs have an empty host and are allowed; null keys and repeated pages are kept, a row each.
    """
    shared_dir(pages.sparkSession)
    host, path = split_url(F.col(url).cast("string"))
    parts = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), F.col(html).cast("string").alias("html"))
    ruled = parts.select(
        "key", "host", "path", *(matching_rule(F.col("host"), F.col("path"), rules, f).alias(a) for f, a in (("name", "rule"), ("verdict", "ruled")))
    )
    kind = F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind")
    seeds = ruled.where("ruled IS NOT NULL AND host != ''").groupBy("host", kind).agg(F.count(F.lit(1)).cast("double").alias("score"))
    scores = spread_trust(seeds, host_links(parts).checkpoint())
    balance = F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(-F.col("score")))
    bad = scores.groupBy("host").agg(balance.alias("balance")).where("balance < 0").select("host", F.lit("block").alias("method"))
    bad = bad.checkpoint()
    if bad.count() <= SENT_KEYS:
        judged = ruled.join(F.broadcast(bad), "host", "left")
    else:
        counts = ruled.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
        judged = spread_join(ruled, bad, counts, ["host"], crowd_size(ruled.count()), deal="key", how="left")
    judged = judged.withColumn("verdict", F.coalesce("ruled", "method", F.lit("allow")))
    return judged.select(F.col("key").alias(key), "host", "path", "rule", "verdict")
