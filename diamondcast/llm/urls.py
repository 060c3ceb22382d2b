"""Allow and block rules for URLs, matched by hashed expressions.

A URL expands into one expression for every suffix of its host and every prefix
of its path that a rule could name. Expressions meet the rules in an equi-join
on a short hash prefix; the full digests are then compared, and the longest
rule that fits decides. Only distinct hosts and paths are expanded, and the
rules may be a table of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.llm.exact import lower_ascii

# Host and path together are a rule: it holds for the host, its subdomains and
# all paths that start with the path.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
# Verdict on a URL that no rule fits.
DEFAULT_VERDICT = "allow"


def host_and_path(url: str) -> tuple:
    """Columns for the host, A-Z in lower case, and the path of a URL column; empty without ``://``."""
    url = F.coalesce(F.col(url), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def _digest(expression):
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """The rule and verdict for every row: (page_id, host, path, rule, verdict).

    ``rules`` has ``rule``, a host followed by a path that starts with ``/``,
    and ``verdict``. Of several fitting rules the longest wins; a rule listed
    twice with different verdicts blocks. Null URLs and URLs without ``://``
    have an empty host and path, which no rule fits. Repeated rows stay.
    """
    host, path = host_and_path(url_col)
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))

    known = rules.where("rule LIKE '%/%'").groupBy("rule").agg(F.max("verdict").alias("verdict")).withColumn(
        "digest", _digest("rule")).withColumn("short", F.substring("digest", 1, 8))
    # Distinct lengths of the rules' paths: no more than the longest path has characters.
    length = F.length("rule") - F.instr("rule", "/") + 1
    lengths = sorted(r[0] for r in known.select(length).distinct().collect())

    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(
        F.slice(parts, i, F.size(parts)), "."))
    distinct = split.where("host != ''").select("host", "path").distinct()
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths or [0])), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    hosts = distinct.select("host", "path", prefixes.alias("prefixes"), F.explode(suffixes).alias("suffix"))
    expressions = hosts.select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
    hashed = expressions.select("host", "path", _digest(F.concat("suffix", "prefix")).alias("found")).withColumn(
        "short", F.substring("found", 1, 8))
    fits = hashed.join(known, "short").where("found = digest")
    best = fits.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best"))
    return split.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
