"""Allow and block rules for URLs, found through their rarest literal word.

Each rule is a regular expression with literal words that any matching URL
must hold as whole words.  A rule is filed under the one that is rarest among
the URLs at hand; a URL's words fetch the rules filed under them, and only
those few run their expression.  The cost per URL thus hardly grows with the
number of rules.  All of it is built-in column functions.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path; ``words`` are its literal words.

    Site rules (``is_site``) come before all others; among them the longest
    ``name`` wins.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    is_site: bool = False


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with its subdomains and the paths that start as given.

    ``site`` is ``host/path``, such as ``example.org/es/``.
    """
    host = site.split("/", 1)[0]
    words = [w for w in re.split("[^a-z0-9]+", site.lower()) if w]
    if re.search("[A-Za-z0-9]$", site) and len(words) > 1:
        words.pop()  # a longer word may continue it
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(site[len(host):])}", tuple(words), True)


def host_word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for hosts that hold ``word`` as a whole word."""
    return UrlRule(f"host word {word}", verdict, rf"^[^/]*(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word,))


SITE_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)
#: Words in host names of gambling, spam and advertising sites.
BLOCKED_HOST_WORDS = ("ads", "bets", "casino", "pills", "spam")
DEFAULT_RULES = (*SITE_RULES, *(host_word_rule("block", word) for word in BLOCKED_HOST_WORDS))


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few rows that belong to the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _with_words(urls: DataFrame) -> DataFrame:
    """A row for each distinct word of ``site`` and one with the empty word."""
    words = F.split(F.lower("site"), "[^a-z0-9]+")
    return urls.withColumn("word", F.explode(F.array_union(words, F.array(F.lit("")))))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES) -> DataFrame:
    """A row for each row of ``pages``, repeated ones too, with its verdict.

    ``host`` (A to Z lower-cased) and ``path`` are empty for a null URL or one
    without ``://``.  ``rule`` is the site rule that decided, if any.  Without
    one, ``verdict`` is block when another blocking rule matches, allow else;
    ``matched`` names the rule that decided, of whatever kind.  The number of
    times that each rule word occurs is collected; it is bounded by ``rules``.
    """
    spark = pages.sparkSession
    after = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        "url",
        F.translate(F.regexp_extract(url, after, 1), CAPITALS, SMALL).alias("host"),
        F.regexp_extract(url, after, 2).alias("path"),
    ).withColumn("site", F.concat("host", "path"))
    sought = _table(spark, [{"word": w} for w in sorted({w for r in rules for w in r.words})], "word:string")
    seen = {row["word"]: row["count"] for row in _with_words(urls).join(sought, "word").groupBy("word").count().collect()}
    filed = [
        {
            "word": min(rule.words, key=lambda w: (seen.get(w, 0), w)) if rule.words else "",
            "rule": rule.name, "rule_verdict": rule.verdict, "pattern": rule.pattern, "is_site": rule.is_site,
        }
        for rule in rules
    ]
    index = _table(spark, filed, "word:string,rule:string,rule_verdict:string,pattern:string,is_site:boolean")
    found = F.when(
        F.rlike("site", F.col("pattern")),
        F.struct("is_site", F.when(F.col("is_site"), F.length("rule")).otherwise(0).alias("length"),
                 (F.col("rule_verdict") == "block").alias("blocks"), "rule", "rule_verdict"),
    )
    best = (
        _with_words(urls)
        .join(index, "word", "left")
        .groupBy("row", "page_id", "url", "host", "path")
        .agg(F.max(found).alias("best"))
    )
    return best.select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.rule_verdict", F.lit("allow")).alias("verdict"),
        F.col("best.rule").alias("matched"),
        "url",
    )
