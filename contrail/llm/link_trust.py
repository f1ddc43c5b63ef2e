"""Verdicts on page addresses from rules and from trust carried along links.

Pages that a rule settles are seeds for their hosts. Trust flows from hosts with
allowed pages to the hosts they link to, as in personalised PageRank; distrust
flows backwards, from hosts with blocked pages to those that link to them. What
arrives is divided among links, so it fades where they are many. It is therefore
set against what would arrive if every host were a seed: that share is the same for
one link and for a thousand. A host whose distrust exceeds its trust by a threshold
is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a score that comes over links, number of steps, and distrust beyond trust that blocks a host.
DAMPING, STEPS, THRESHOLD = 0.85, 8, 0.5
LINKED_HOST = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_address(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for null or without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return lower_ascii(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules ``host/path`` that fits an address, else null. A rule
    fits its host and subdomains, and paths that start with its own."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, at = rule[:rule.index("/")], rule[rule.index("/"):]
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(at), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target)``: distinct links between hosts. A host also links to the
    domain it belongs to, so that hosts of one site are connected."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))).alias("to"))
    links = links.select(F.col("host").alias("source"), lower_ascii(F.col("to")).alias("target"))
    owner = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    return links.union(pages.select("host", owner)).where("source != '' and target != '' and source != target").distinct()


def spread_trust(seeds: DataFrame, links: DataFrame, steps: int = STEPS) -> DataFrame:
    """``(host, trust, distrust)``, from 0 to 1, after some steps over the links.

    ``seeds`` has the same columns; the part of a host that its seeds leave open is
    filled over links. In each step a host passes on its own seed and what it received,
    the latter for its open part only, in equal parts to the hosts it links to (trust)
    or that link to it (distrust). The same flow with a seed of 1 at every host tells
    how much could arrive; the share of it that did, damped, fills the open part.
    """
    sent = links.groupBy("source").agg(F.count("*").alias("sent"))
    got = links.groupBy("target").agg(F.count("*").alias("got"))
    both, zero = links.join(sent, "source").join(got, "target"), F.lit(0.0)
    ways = (both.select(F.col("source").alias("host"), F.col("target").alias("to"), (1 / F.col("sent")).alias("on"), zero.alias("back"))
            .union(both.select("target", "source", zero, 1 / F.col("got")))
            .groupBy("host", "to").agg(F.sum("on").alias("on"), F.sum("back").alias("back")).checkpoint())
    hosts = seeds.select("host").union(ways.select("host")).distinct()
    own = hosts.join(seeds, "host", "left").select(
        "host", F.coalesce("trust", zero).alias("own_trust"), F.coalesce("distrust", zero).alias("own_distrust")).checkpoint()
    unsettled = F.greatest(zero, 1 - F.col("own_trust") - F.col("own_distrust"))
    flows = {"trust": ("own_trust", "on"), "all_trust": (F.lit(1.0), "on"),
             "distrust": ("own_distrust", "back"), "all_distrust": (F.lit(1.0), "back")}
    received = own.select("*", *(zero.alias(name) for name in flows))
    for _ in range(steps):
        held = received.select("host", *(((1 - DAMPING) * (F.col(seed) if isinstance(seed, str) else seed) + DAMPING * unsettled * F.col(name)).alias(name)
                                         for name, (seed, _) in flows.items()))
        moved = ways.join(held, "host").groupBy(F.col("to").alias("host")).agg(
            *(F.sum(F.col(name) * F.col(way)).alias(name) for name, (_, way) in flows.items()))
        received = own.join(moved, "host", "left").select(*own.columns, *(F.coalesce(name, zero).alias(name) for name in flows)).checkpoint()
    share = lambda name: F.when(F.col(f"all_{name}") > 0, F.col(name) / F.col(f"all_{name}")).otherwise(zero)
    return received.select("host", *((F.col(f"own_{name}") + DAMPING * unsettled * share(name)).alias(name) for name in ("trust", "distrust")))


def judge_pages(pages: DataFrame, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """Allow or block every page by the longest fitting rule, else by its host's trust and distrust.

    ``pages`` has ``page_id, url, html``; other columns are not looked at. Returns
    ``page_id, host, path, rule`` (null if none fits)``, verdict, trust, distrust``.
    A null or malformed address has an empty host, which has no links; its score
    comes from no seed, so it is allowed. Null ``html`` has no links. Every row is
    judged, so rows that share a ``page_id`` each get a verdict.
    """
    host, path = split_address(F.col("url"))
    known = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    ruled = known.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allow, *block]))
    share = lambda rules: F.avg(F.coalesce(F.col("rule").isin(*rules), F.lit(False)).cast("double"))
    seeds = ruled.groupBy("host").agg(share(allow).alias("trust"), share(block).alias("distrust"))
    scores = spread_trust(seeds, host_links(known))
    verdict = (F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isin(*block), "block")
               .when(F.col("distrust") - F.col("trust") > THRESHOLD, "block").otherwise("allow"))
    return ruled.drop("html").join(scores, "host").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
