"""Block and allow rules for urls, carried over to their aliases.

A rule names a host and the start of a path and fits the host, its subdomains
and every path that starts so; the longest fitting rule decides. Urls that
redirect or name a canonical address are aliases of one page: what no rule
decides is blocked when an alias is blocked, unless an alias is explicitly
allowed. Addresses that differ only in scheme, fragment or the case of the host
are one. Nulls and texts without ``://`` have an empty host and path, fit no
rule and are allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components

# Comments, and elements whose content holds no tags of the page itself; unclosed ones go on to the end.
INERT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(script|style|template|textarea|title)\b.*?(?:</\1|\Z)", re.I | re.S)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_address(url: Column) -> Column:
    """What urls of the same page have in common: host, path and query."""
    path, query = url_path(url), F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    address = F.concat(F.lit("//"), url_host(url), F.when(path == "", "/").otherwise(path), query)
    return F.when(F.contains(url, F.lit("://")), address).otherwise(url)


def linked_urls(url: str, html: str) -> list[str]:
    """Every address that a page names as a canonical one or forwards to; those that can't be parsed are left out."""
    linked = {}
    html = INERT.sub(" ", html)
    # Without what follows the last tag, every search for a tag's end succeeds.
    for tag in re.findall(r"<(?:link|meta)\b[^>]*>", html[: html.rfind(">") + 1], re.I):
        found = re.findall(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", tag)
        values = {name.lower(): unescape(a or b or c) for name, a, b, c in found}
        target = None
        if "canonical" in values.get("rel", "").lower().split():
            target = values.get("href")
        elif values.get("http-equiv", "").lower() == "refresh":
            target = (re.findall(r"""url\s*=\s*['"]?([^'"]+)""", values.get("content", ""), re.I) or [None])[0]
        if target:
            try:
                linked[urljoin(url, target.strip())] = True
            except ValueError:
                continue
    return list(linked)


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``url, alias`` from the canonical links and forwards in ``url, html`` rows."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(batch["url"].to_pylist(), batch["html"].to_pylist())
            found = [(url, alias) for url, html in pages for alias in linked_urls(url, html)]
            yield pa.RecordBatch.from_pydict({
                "url": pa.array([url for url, _ in found], pa.string()), "alias": pa.array([alias for _, alias in found], pa.string())
            })

    naming = pages.select("url", "html").where(F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|http-equiv"))
    return naming.mapInArrow(links, "url string, alias string")


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` for each distinct url that a rule fits, with the longest such rule.

    ``rules`` has ``host, path, verdict``. Urls meet rules on the host and its
    parent domains, up to the number of labels that the longest rule host has.
    Of equally long rules the one with the longer host counts, then allowing ones.
    """
    labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    parts = F.split(url_host(F.col("url")), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(1, labels)))), lambda n: F.array_join(F.slice(parts, -n, n), ".")
    )
    met = urls.select("url").distinct().select("url", F.explode(domains).alias("domain")).join(
        rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict"), "domain"
    ).where(F.startswith(url_path(F.col("url")), F.col("start")))
    rule = F.concat("domain", "start")
    best = F.max(F.struct(
        F.length(rule).alias("size"), F.length("domain").alias("host_size"), (F.col("verdict") == "allow").alias("allows"),
        rule.alias("rule"), "verdict",
    ))
    return met.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judged_urls(urls: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` for every distinct url of ``urls`` or ``links`` that a rule or an alias decides.

    ``links`` has ``url, alias``: redirects and canonical links.
    """
    every = urls.select("url").union(links.select("url")).union(links.select("alias")).where("url is not null").distinct()
    known = every.join(matched_rules(every, rules), "url", "left").withColumn("address", page_address(F.col("url")))
    edges = links.select(page_address(F.col("url")).alias("a"), page_address(F.col("alias")).alias("b"))
    groups = connected_components(edges, "a", "b").withColumnRenamed("node", "address")
    # Allowing counts before blocking, as it sorts first.
    decided = groups.join(known.where("verdict is not null"), "address").groupBy("component").agg(F.min("verdict").alias("shared"))
    aliases = groups.join(decided, "component").select("address", "shared")
    judged = known.join(aliases, "address", "left").select("url", "rule", F.coalesce("verdict", "shared").alias("verdict"))
    return judged.where("verdict is not null")
