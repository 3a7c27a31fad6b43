"""URL filters: block and allow rules for hosts and paths.

A URL expands into every suffix of its host combined with every prefix of its
path that a rule could name. Rules are found by a short prefix of the
expression's digest and confirmed by the full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.tables import saved

BROADCAST_RULES = 1_000_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host between :// and the path with A-Z lower-cased, and the path up to
    its query or fragment; both are empty if the URL is missing or has no ://."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def digest(expression: Column) -> list[Column]:
    """The digest and the short prefix by which it is looked up."""
    full = F.sha2(expression, 256)
    return [full.alias("digest"), F.conv(F.substring(full, 1, 8), 16, 10).cast("long").alias("short")]


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` of every row of ``pages``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's. The longest rule
    (host and path together) wins, then the one with the longer host, then a
    block. Where none fits, ``rule`` is NULL and the verdict is ``default``.
    """
    known = (rules.where("host is not null and path is not null")
             .groupBy("host", "path").agg(F.max("verdict").alias("rule_verdict"))  # block before allow
             .withColumn("rule", F.concat("host", "path")))
    # Rules that end within a path segment make their lengths worth trying, too.
    lengths = sorted(r.n for r in known.where("not endswith(path, '/')").select(F.length("path").alias("n")).distinct().collect())
    n_rules = known.count()
    known = known.select("host", "path", "rule", "rule_verdict", *digest(F.concat("host", F.lit(" "), "path")))
    known = F.broadcast(known.drop("host", "path")) if n_rules <= BROADCAST_RULES else known.drop("host", "path")

    host, path = host_and_path()
    named = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    steps = F.split("path", "/")
    folders = F.when(F.size(steps) > 1, F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda k: F.concat(F.array_join(F.slice(steps, 1, k), "/"), F.lit("/"))))
    tried = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    paths = F.array_distinct(F.concat(F.coalesce(folders, F.array().cast("array<string>")), F.transform(tried, lambda n: F.substring("path", F.lit(1), n))))
    distinct = named.select("host", "path").distinct()
    expanded = (distinct.withColumn("suffix", F.explode(hosts)).withColumn("prefix", F.explode(paths))
                .select("host", "path", F.length("suffix").alias("host_length"), *digest(F.concat("suffix", F.lit(" "), "prefix"))))
    matched = saved(expanded.join(known, ["short", "digest"])
                    .groupBy("host", "path").agg(F.max_by(F.struct("rule", "rule_verdict"), F.struct(
                        F.length("rule"), "host_length", "rule_verdict")).alias("best")), "url-rules")
    return (named.join(matched, ["host", "path"], "left")
            .select("page_id", "url", "host", "path", "best.rule", F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))
