"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text recognises every string
that occurs in it. A text is parsed greedily into the longest phrases each
automaton knows. Text in the automaton's own language needs few, long
phrases; the language with the lowest phrase rate wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.storage import as_row

#: Slices, by hash, in which a language's texts are ranked before all of it is.
SLICES = 64
UNDETERMINED = "und"
#: Letters are parsed in blocks of this length, all blocks of a batch side by side.
BLOCK = 256
#: Letters handled at once, which bounds a task's memory whatever a text's length.
CHUNK = 1 << 21
#: Set in a transition that starts a new phrase.
BREAK = 1 << 30


@dataclass
class Parser:
    """Letter classes and one transition table per language (see ``train``)."""

    languages: list[str]
    classes: np.ndarray
    tables: np.ndarray
    starts: np.ndarray
    weights: np.ndarray


def _automaton(text: np.ndarray, n_classes: int) -> np.ndarray:
    """Transition table of the suffix automaton of ``text``: states x classes, 0 where there is none."""
    follow, link, length = [{}], [-1], [0]
    last = 0
    for c in text.tolist():
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in follow[at]:
            follow[at][c] = new
            at = link[at]
        if at >= 0:
            to = follow[at][c]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                twin = len(follow)
                follow.append(dict(follow[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = link[new] = twin
                while at >= 0 and follow[at].get(c) == to:
                    follow[at][c] = twin
                    at = link[at]
        last = new
    table = np.zeros((len(follow), n_classes), np.int32)
    for state, edges in enumerate(follow):
        table[state, list(edges)] = list(edges.values())
    return table


def _letters(text: str, classes: np.ndarray) -> np.ndarray:
    """Letter classes of ``text``, with one 0 for each run of other characters between letters."""
    found = classes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    letter = found > 0
    return found[letter | np.concatenate(([False], letter[:-1]))]


def train(samples: list[tuple[str, str]], max_letters: int = 120, letters: int = 30_000) -> Parser:
    """Build the parser from (language, text) samples.

    At most ``letters`` letters are used per language. The ``max_letters``
    most frequent letters get a class each, case ignored; all other letters
    share one class.
    """
    texts: dict[str, dict[str, None]] = {}
    for language, text in samples:
        texts.setdefault(language, {})[text] = None
    joined = {k: " ".join(v) for k, v in sorted(texts.items())}
    counts = pd.Series(list("".join(joined.values()).lower())).value_counts() if joined else pd.Series(dtype=int)
    known = sorted((c for c in counts.index if c.isalpha()), key=lambda c: (-counts[c], c))[:max_letters]
    other = len(known) + 1
    classes = np.fromiter((other * chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
    for k, c in enumerate(known, 1):
        for form in {c, c.upper(), c.title()}:
            if len(form) == 1:
                classes[ord(form)] = k
    # All transitions must stay below BREAK; with very many languages each learns from less text.
    letters = min(letters, BREAK // (2 * (other + 1) * max(len(joined), 1)))
    tables, starts, weights = [np.zeros(0, np.int32)], [], []
    for text in joined.values():
        parsed = _letters(text, classes)[:letters]
        table = np.vstack((_automaton(parsed, other + 1), np.zeros((1, other + 1), np.int32)))
        outside, base = len(table) - 1, sum(map(len, tables))
        # A missing transition ends the phrase, and the letter starts the next one at the root. The last state
        # has no transitions: every parse begins there, and letters that the sample lacks lead back to it.
        start, broken = np.where(table[0] == 0, outside, table[0]), table == 0
        table = np.where(broken, start[None, :], table) * (other + 1) + base
        tables.append((table | np.where(broken, BREAK, 0)).astype(np.int32).ravel())
        starts.append(outside * (other + 1) + base)
        weights.append(np.log2(max(len(parsed), 2)))
    return Parser(list(joined), classes, np.concatenate(tables), np.array(starts, np.int32), np.array(weights))


def _phrases(parser: Parser, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of each text, and phrases it needs per language; a phrase also ends with its block."""
    letters = [_letters(t, parser.classes) for t in texts]
    sizes = np.array([len(x) for x in letters])
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    length = np.full(len(owner), BLOCK)
    ends = np.cumsum(blocks)
    partial = sizes % BLOCK > 0
    length[ends[partial] - 1] = sizes[partial] % BLOCK
    grid = np.zeros((len(owner), BLOCK), np.int32)
    grid[np.arange(BLOCK)[None, :] < length[:, None]] = np.concatenate(letters) if letters else 0
    order = np.argsort(-length, kind="stable")
    steps, length, owner = np.ascontiguousarray(grid[order].T), length[order], owner[order]
    state = np.repeat(parser.starts[:, None], len(owner), axis=1)
    count = np.zeros(state.shape, np.int64)
    active = np.searchsorted(-length, -np.arange(BLOCK), side="left")
    for k in range(BLOCK):
        n = active[k]
        if n == 0:
            break
        found = parser.tables[state[:, :n] + steps[k, :n]]
        count[:, :n] += found >> 30
        state[:, :n] = found & (BREAK - 1)
    totals = np.stack([np.bincount(owner, row, len(texts)) for row in count]) if len(count) else np.zeros((0, len(texts)))
    return sizes, totals


def predict(parser: Parser, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; ``und`` with score 0 for null and texts without a letter."""
    languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if not parser.languages:
        return languages, scores
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (size == 0 or size + len(texts[end] or "") <= CHUNK):
            size += len(texts[end] or "")
            end += 1
        sizes, phrases = _phrases(parser, [t or "" for t in texts[at:end]])
        rates = phrases * parser.weights[:, None] / np.maximum(sizes, 1)
        best = rates.argmin(axis=0)
        two = np.sort(rates, axis=0)[:2]
        margin = 1 - two[0] / np.maximum(two[-1], 1e-9) if len(two) > 1 else np.ones(len(sizes))
        for k in np.flatnonzero(sizes > 0):
            languages[at + k], scores[at + k] = parser.languages[best[k]], margin[k]
        at = end
    return languages, scores


def sample_labelled(labelled: DataFrame, texts: int = 150, chars: int = 1500) -> list[tuple[str, str]]:
    """A bounded training sample: for each ``lang``, ``chars`` characters of up to ``texts`` texts.

    Texts are chosen by their hash, so the sample is the same in every run, and
    copies of a text count once. Where a text is longer, the hash also sets
    where the piece starts.
    """
    hashed = labelled.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("lang", "text").alias("hash"))
    chosen = hashed.select("lang", "hash", F.pmod("hash", F.lit(SLICES)).alias("slice")).distinct()
    # The first of each slice, then of these few rows, so that no task ranks a whole language.
    for group in (["lang", "slice"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        chosen = chosen.withColumn("n", place).where(F.col("n") <= texts).drop("n")
    start = F.pmod("hash", F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    pieces = hashed.join(F.broadcast(chosen.drop("slice")), ["lang", "hash"]).select(
        "lang", "hash", F.substring(F.col("text"), start.cast("int"), F.lit(chars)).alias("text"))
    rows = pieces.groupBy("lang", "hash").agg(F.min("text").alias("text")).orderBy("lang", "hash").collect()
    return [(r.lang, r.text) for r in rows]


def identify(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    ``labelled`` has columns lang and text, from which a bounded sample is
    learned (``sample_labelled``). Returns ``doc`` (the input row), lang_pred
    and score, the relative lead over the second-best language (1 if only one
    is known). Null texts, texts without a letter, and all texts if nothing
    was learned get ``und`` with score 0. Ties go to the first language in
    alphabetical order.
    """
    parser = docs.sparkSession.sparkContext.broadcast(train(sample_labelled(labelled.select("lang", "text"))))

    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, scores = predict(parser.value, [None if t is None else str(t) for t in batch])
            yield pd.DataFrame({"lang_pred": pd.Series(found, dtype=object), "score": scores})

    # A filter on the result would be moved below it and parse every text again, in a second Python worker per task,
    # if the function counted as deterministic.
    found = docs.select(as_row(docs)).withColumn("found", languages.asNondeterministic()(F.col(f"doc.`{text}`")))
    return found.select("doc", "found.lang_pred", "found.score")
