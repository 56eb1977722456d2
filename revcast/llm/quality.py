"""Quality rules for documents, with verdicts on the hosts they come from.

Every document is measured by simple text rules. Failures are then counted
per host, and each host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to them, so that a host with two documents is
not condemned for one bad page. The host verdict decides how strictly its
documents are judged. Everything is DataFrame expressions; no Python runs on
the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.storage import as_row, let, stored

#: White space that separates words: space and the ASCII control breaks.
SPACE = " \t\n\x0b\f\r"
SPACE_PATTERN = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def words_of(text: Column) -> Column:
    """Words of ``text`` between ASCII white space; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, SPACE_PATTERN)))


def _covered(hashes: Column) -> Column:
    """Words lying in windows whose hash occurs more than once; ``hashes`` are in text order."""
    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = let(by_hash, lambda s: F.filter(s, lambda e, i: (
        (e["h"] == F.get(s, i - 1)["h"]) | (e["h"] == F.get(s, i + 1)["h"]))))
    starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
    step = let(starts, lambda p: F.transform(p, lambda x, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))))
    return F.aggregate(step, F.lit(0), lambda total, x: total + x)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a five-word window found at least twice in the text."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    counted = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(h)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(counted).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the rule measures to each document.

    Returns ``doc`` (the input row) and the long columns n_words, word_chars,
    n_symbols, n_lines, n_dup_lines and n_repeat_words. A null text counts as
    empty. Lines are compared whole; lines without a word don't count.
    """
    body = F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    split_up = docs.select(as_row(docs)).withColumns({"_words": words_of(body), "_lines": lines})
    return split_up.select(
        "doc",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"))


def host_verdicts(failures: DataFrame, trusted_below: float = 0.05, rejected_above: float = 0.5) -> DataFrame:
    """One row per host: n_docs, n_failed, the shrunk failure ``rate`` and its ``verdict``.

    ``failures`` has a ``host`` and a boolean ``failed`` per document; rows
    without a host take no part. The beta prior has the mean of the hosts'
    rates and, by the method of moments, their spread beyond what sampling
    alone explains. Verdicts: ``trusted``, ``mixed`` or ``rejected``; a host is
    rejected only if its rate is above the limit by twice its ``doubt``, the
    rate's standard deviation.
    """
    hosts = (failures.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(rate).alias("variance"),
                       F.avg(1 / F.col("n_docs")).alias("per_doc"))
    noise = F.col("mean") * (1 - F.col("mean"))
    # Spread left after the binomial part, kept above zero so that the prior's weight stays finite.
    left = F.greatest(F.coalesce("variance", F.lit(0.0)) - noise * F.col("per_doc"), noise / 1000)
    prior = spread.select("mean", F.when(noise > 0, F.greatest(noise / left - 1, F.lit(2.0)))
                          .otherwise(2.0).alias("weight"))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    doubt = F.sqrt(shrunk * (1 - shrunk) / (F.col("n_docs") + F.col("weight") + 1))
    return (hosts.join(F.broadcast(prior))  # the prior is one row
            .select("host", "n_docs", "n_failed", shrunk.alias("rate"), doubt.alias("doubt"))
            .withColumn("verdict", F.when(F.col("rate") - 2 * F.col("doubt") > rejected_above, "rejected")
                        .when(F.col("rate") < trusted_below, "trusted").otherwise("mixed")))


def judge(docs: DataFrame, text: str = "text", host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Judge every document by its text and its host.

    A document fails the base rules with under 10 words or with over 20 % of
    its words in repeated windows; it is never kept. It fails the other rules
    with over one symbol in ten words or with over 30 % repeated lines.
    Documents of rejected hosts go, those of mixed hosts must pass every rule,
    and those of trusted hosts only the base rules. Documents without a host
    are judged like those of mixed hosts.

    Returns ``doc`` (the input row, or only its columns ``keep``), the
    measures, base_failed, host_rate and kept: one row per input row, repeated
    rows included. An empty table gives an empty result.
    """
    measured = measure(docs, text).withColumn("host", F.col(f"doc.`{host}`").cast("string"))
    if keep is not None:
        measured = measured.withColumn("doc", F.struct(*[F.col(f"doc.`{c}`") for c in keep]))
    measured = measured.withColumn("base_failed", (F.col("n_words") < 10)
                                   | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    measured = measured.withColumn("failed", F.col("base_failed") | (10 * F.col("n_symbols") > F.col("n_words"))
                                   | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines")))
    measured = stored(measured, "quality-measures")
    hosts = stored(host_verdicts(measured.select("host", "failed")).select("host", "rate", "verdict"), "quality-hosts")
    verdict = F.coalesce(F.col("verdict"), F.lit("mixed"))
    kept = (~F.col("base_failed") & (verdict != "rejected") & (~F.col("failed") | (verdict == "trusted")))
    return (measured.join(hosts, "host", "left")
            .select("doc", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                    "base_failed", F.col("rate").alias("host_rate"), kept.alias("kept")))
