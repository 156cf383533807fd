"""Allowing and blocking URLs by pattern rules, indexed by their rarest literal token.

A rule is a host with an optional path, such as ``example.com/de/``.  It fits
that host and its subdomains, where the path starts as the rule's does; ``*``
stands for any characters.  Each rule is filed under the one of its literal
tokens that is rarest among the URLs.  The tokens of a URL fetch the few rules
filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.exact_dedup import LOWER, UPPER

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to a slash, question mark or hash, with A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_table(df: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``rule, verdict, pattern, tokens`` of each rule; a rule without a whole literal token has the token ''."""
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules])
    table = df.sparkSession.range(1).select(F.inline(rows))
    escaped = F.regexp_replace("rule", r"([^A-Za-z0-9*/])", r"\\$1")
    pattern = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), F.replace(escaped, F.lit("*"), F.lit(".*")))
    # A token counts only where both of its ends are fixed by the rule.
    tokens = F.regexp_extract_all(F.translate("rule", UPPER, LOWER), F.lit("(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0)
    return table.select("rule", "verdict", pattern.alias("pattern"), F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(""))).alias("tokens"))


def filter_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` are pairs of a rule and its verdict, ``"allow"`` or ``"block"``.
    Returns ``id_col, host, path, rule, verdict`` with a row per input row.
    Where no rule fits, ``rule`` is null and the verdict is ``default``.  Of
    rules of equal length, the greater in order of code points wins.  A null
    URL, or one without ``://``, has an empty host and path.  Only the two
    named columns are read.
    """
    rows = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    targets = rows.select(F.concat("host", "path").alias("target")).distinct()
    words = F.array_distinct(F.regexp_extract_all(F.translate("target", UPPER, LOWER), F.lit("[a-z0-9]+"), 0))
    tokens = targets.select("target", F.explode(F.array_append(words, F.lit(""))).alias("token"))

    table = _rule_table(pages, rules)
    counts = tokens.groupBy("token").count()
    filed = table.select("rule", "verdict", "pattern", F.explode("tokens").alias("token")).join(counts, "token", "left")
    filed = filed.groupBy("rule", "verdict", "pattern").agg(
        F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")
    )
    fitting = tokens.join(filed, "token").where("target RLIKE pattern")
    best = fitting.groupBy("target").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    return rows.withColumn("target", F.concat("host", "path")).join(best, "target", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
