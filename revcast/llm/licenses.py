"""License notices in documents, found through a positional index of rare words.

The templates are paragraphs of licenses. Each is indexed by its rarest words
in the corpus with their positions. All places of such words in a text are
looked up, and postings that agree on where a template would begin are
intersected: two of them make a candidate. It counts if its key phrase is
complete and enough of the template's weight stands in place. The index holds
so many words of a template that no match can have fewer than two of them, so
every notice of a text is found, however many it holds.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.license_texts import TEMPLATES
from revcast.llm.storage import as_row

#: Phrases that name a license wherever they stand, and the license's label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: A-Z become a-z and all other ASCII characters but digits and letters separate words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of ``text`` as UTF-8; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


class TemplateIndex:
    """The rarest words of each template with their positions, by the weight (IDF) of each word."""

    def __init__(self, weights: dict[bytes, float], least: float = 0.6):
        """A template matches where at least the share ``least`` of its weight stands in place."""
        self.weights, self.least = weights, least
        self.templates: list[tuple[str, list[bytes], int, int, float]] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, (label, text, phrase) in enumerate(TEMPLATES):
            words, key = text.encode().split(), phrase.encode().split()
            first = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            self.templates.append((label, words, first, first + len(key), sum(weights.get(w, 0.0) for w in words)))
            for at in self._rare(words):
                self.postings[words[at]].append((k, at))
        #: The rarest word of every phrase: a text without any of them has no notice.
        phrases = [phrase for _, _, phrase in TEMPLATES] + list(PHRASES)
        self.telling = {max(phrase.encode().split(), key=lambda w: weights.get(w, 0.0)) for phrase in phrases}

    def _rare(self, words: list[bytes]) -> list[int]:
        """Positions of the rarest words, so many that the others with one of them are too light for a match."""
        weight = [self.weights.get(w, 0.0) for w in words]
        order = sorted(range(len(words)), key=lambda i: -weight[i])
        left = sum(weight)
        most, enough = weight[order[0]], self.least * left
        for n, at in enumerate(order):
            if n > 1 and left + most < enough:
                return order[:n]
            left -= weight[at]
        return order

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Labels found and the share of their template's weight that stands in place."""
        votes = Counter((k, i - at) for i, word in enumerate(words) if word in self.postings for k, at in self.postings[word])
        found: dict[str, float] = {}
        for (k, start), agreeing in votes.items():
            label, template, first, last, total = self.templates[k]
            if agreeing < 2 or start + first < 0 or words[start + first:start + last] != template[first:last]:
                continue
            there = sum(self.weights.get(w, 0.0) for i, w in enumerate(template)
                        if 0 <= start + i < len(words) and words[start + i] == w)
            if there >= self.least * total:
                found[label] = max(found.get(label, 0.0), min(there / total, 1.0) if total else 1.0)
        return found


def phrase_places(words: list[bytes]) -> dict[str, list[int]]:
    """For each phrase that occurs in ``words``, the numbers of the words it starts at."""
    joined, found = b" ".join([b"", *words, b""]), {}
    for phrase in PHRASES:
        sought, places, at, seen, n = f" {phrase} ".encode(), [], 0, 0, 0
        while (at := joined.find(sought, at)) >= 0:
            n += joined.count(b" ", seen, at)
            places.append(n)
            seen, at = at, at + 1
        if places:
            found[phrase] = places
    return found


def word_weights(docs: DataFrame, text: str = "text") -> dict[bytes, float]:
    """IDF over all documents of each word in the templates; only those few counts reach the driver."""
    vocabulary = {w for words in [*PHRASES, *(words for _, words, _ in TEMPLATES)] for w in words.encode().split()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            found[""] += len(batch)
            for t in batch.iloc[:, 0]:
                found.update(w.decode() for w in vocabulary.intersection(words_of(t if isinstance(t, str) else None)))
        yield pd.DataFrame({"word": pd.Series(list(found), dtype=object), "n": list(found.values())})

    rows = docs.select(F.col(f"`{text}`")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {r.word: r.n for r in rows.collect()}
    total = counts.get("", 0)
    return {w: float(np.log1p((total - (n := counts.get(w.decode(), 0)) + 0.5) / (n + 0.5))) for w in vocabulary}


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """License notices of every whole text.

    Returns ``doc`` (the input row), n_words, n_base (places of ``PHRASES``),
    first_word and last_word (where the first and last of them start, else
    null), base_labels, labels (those and the templates') and score: the best
    template match, or 0.5 if there are phrases only. Labels are sorted and joined by
    commas; texts without any, null and empty ones included, get empty strings
    and score 0.
    """
    index = docs.sparkSession.sparkContext.broadcast(word_weights(docs, text))

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                  "score double")
    def notices(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        templates = TemplateIndex(index.value)
        for batch in batches:
            out = []
            for t in batch:
                words = words_of(t if isinstance(t, str) else None)
                if templates.telling.isdisjoint(words):
                    out.append((len(words), 0, None, None, "", "", 0.0))
                    continue
                found, matched = phrase_places(words), templates.matches(words)
                places = [p for at in found.values() for p in at]
                base = {PHRASES[p] for p in found}
                out.append((len(words), len(places), min(places, default=None), max(places, default=None),
                            ",".join(sorted(base)), ",".join(sorted(base | set(matched))),
                            max(matched.values(), default=0.5 if base else 0.0)))
            frame = pd.DataFrame(out, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                                               "score"], dtype=object)
            yield frame.astype({"n_words": "int64", "n_base": "int64", "first_word": "Int64", "last_word": "Int64",
                                "score": "float64"})

    found = docs.select(as_row(docs)).withColumn("found", notices(F.col(f"doc.`{text}`")))
    return found.select("doc", "found.*")
