"""URL filter: explicit rules first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

import string

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm import trees
from revcast.llm.storage import as_row, stored

FEATURES = ("length", "host_length", "path_length", "host_labels", "depth", "digit_ratio", "hyphens", "entropy",
            "parameters", "longest_part", "suffix_share", "suffix_blocked")


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` ("host/path") that fits columns host and path, or null.

    A rule fits its host and all its subdomains if the path starts with the
    rule's. The rules become part of the plan, so they should be a few hundred at most.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    letters = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / F.length(url)
    entropy = F.aggregate(F.transform(F.filter(letters, lambda c: c != ""), share), F.lit(0.0),
                          lambda total, p: total - p * F.log2(p))
    return {
        "length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_labels": F.size(F.split(host, "\\.")), "depth": F.size(F.filter(F.split(path, "/"), lambda p: p != "")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.regexp_count(host, F.lit("-")), "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "longest_part": F.array_max(F.transform(F.split(host, "\\."), F.length)),
    }


def judge(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Verdict ``allow`` or ``block`` for every URL.

    ``rules`` maps "host/path" to a verdict, which labels the URLs: blocked, or
    not blocked so far. The trees learn from all of them and decide those
    without a rule: one is blocked if most URLs that look like it are.
    Statistics of the host's last label (its share of all URLs and how much of
    it is blocked) are features too. Returns ``page`` (the input row), host,
    path, rule, verdict and blocked_score (null where a rule decides). If all
    URLs have the same label, undecided ones get it.
    """
    host, path = parts(F.col(f"page.`{url}`"))
    judged = pages.select(as_row(pages, "page")).select("page", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(rules))
    said = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        said = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(said)
    judged = judged.withColumn("said", said)
    address = F.coalesce(F.col(f"page.`{url}`"), F.lit(""))
    judged = judged.withColumns(_lexical(address, F.col("host"), F.col("path"))).withColumn(
        "suffix", F.regexp_extract("host", "[^.]*$", 0))

    label = (F.coalesce("said", F.lit("allow")) == "block").cast("double")
    examples = stored(judged.select("suffix", label.alias("label"), *FEATURES[:-2]), "url-examples")
    n, blocked = examples.agg(F.count("*"), F.sum("label")).first()
    if not n or blocked in (0, n):
        only = "block" if n and blocked == n else "allow"  # an empty table has nothing to decide
        return judged.select("page", "host", "path", "rule", F.coalesce("said", F.lit(only)).alias("verdict"),
                             F.lit(None).cast("double").alias("blocked_score"))
    suffixes = stored(examples.groupBy("suffix").agg(
        (F.count("*") / n).alias("suffix_share"), ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked")),
        "url-suffixes")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def featured(frame: DataFrame) -> DataFrame:
        known = frame.join(suffixes, "suffix", "left")
        return vectors.transform(known.fillna({"suffix_share": 0.0, "suffix_blocked": 0.5}))

    model = trees.fit(featured(examples).select("features", "label"))
    scored = model.transform(featured(judged)).withColumn("score", vector_to_array("probability")[1])
    verdict = F.coalesce(F.col("said"), F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    return scored.select("page", "host", "path", "rule", verdict.alias("verdict"),
                         F.when(F.col("said").isNull(), F.col("score")).alias("blocked_score"))
