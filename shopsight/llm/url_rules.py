"""Block and allow rules for URLs, looked up by hashed host-suffix and path-prefix expressions.

A URL's expressions are all combinations of the host's suffixes and the path's
prefixes.  Only suffixes with as many labels and prefixes with as many characters as
some rule has are made, since no other can equal a rule.  Expressions meet rules on the
first four bytes of their SHA-256; full digests then confirm a match, and the longest
rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.sizing import broadcast_if_small
from shopsight.llm.staging import Stages

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit("\n"), path), 256))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``action`` (``allow`` or ``block``), ``host`` and ``path``.  A rule fits
    its host and all subdomains if the URL's path starts with the rule's.  The longest
    fitting rule wins, then the one with the longer host, then ``block``.  ``rule`` is the
    winner's host and path, or null, where ``verdict`` is ``default``.  Null and repeated
    URLs are judged like others; rules with a null part fit nothing.
    """
    stages = Stages(pages.sparkSession, "url-rules")
    known = stages.write(rules.select("action", F.translate("host", UPPER, LOWER).alias("host"), "path").dropna().distinct().select(
        "*", _digest(F.col("host"), F.col("path")).alias("digest"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")))
    shape = known.agg(F.collect_set("labels"), F.collect_set("chars")).first()  # distinct lengths, not rules
    labels, chars = (F.array(*map(F.lit, sorted(x))).cast("array<int>") for x in shape)
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    sites = parts.select("host", "path").distinct()
    suffixes = F.transform(F.filter(labels, lambda n: n <= F.size(F.split("host", r"\."))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    prefixes = F.transform(F.filter(chars, lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    asked = (sites.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
             .select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("asked")))
    lookup = broadcast_if_small(known.select(
        F.substring("digest", 1, 4).alias("short"), "digest", "action", F.concat("host", "path").alias("rule"), F.length("host").alias("host_chars")))
    fits = asked.withColumn("short", F.substring("asked", 1, 4)).join(lookup, "short").where("asked = digest")
    best = F.max(F.struct(F.length("rule").alias("chars"), "host_chars", "action", "rule")).alias("best")
    judged = fits.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.action")
    return parts.join(stages.write(judged), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict"))
