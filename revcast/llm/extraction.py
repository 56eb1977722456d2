"""Main text of web pages: boosted trees judge every DOM node, and a page is decoded as a whole.

The trees learn from pages that mark their main text themselves (``article``
or ``main``). They see each node's text, links and tags, its place among its
siblings, and words in its attributes. For half of the training pages the
telling tags are hidden, so that pages without them can be judged too.
Decoding picks the likeliest set of nodes in which nothing inside a dropped
node is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm import trees
from revcast.llm.storage import as_row, stored

#: Elements that end a run of text; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("button datalist head iframe math noscript object option script select style svg template textarea title".split())
MAIN_TAGS = frozenset(("article", "main"))
OTHER_TAGS = frozenset("aside dialog footer form header menu nav".split())
#: Words in class, id and role that tell what a node is for.
MAIN_WORDS = frozenset("article body content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header login "
    "menu nav navbar navigation newsletter notice popup promo related replies reply search share sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
FEATURES = 20
#: Columns of the features that come from telling tags: own and inherited, main and other.
TAG_FEATURES = (0, 1, 4, 5)
#: Pages judged at once.
PAGES = 200


class Page(HTMLParser):
    """Nodes of a page in document order; node 0 is the page, and nodes with ``text`` are its runs of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.words = ["html"], [-1], [frozenset()]
        self.text: dict[int, str] = {}
        self.links: dict[int, int] = {}
        # Hidden elements that are open, each with the number of blocks around it.
        self.hidden: list[tuple[str, int]] = []
        self.open, self.run, self.linked, self.in_link = [0], [], 0, False
        self.feed(html)
        self.close()
        self._end_run()

    def _add(self, tag: str, words: frozenset) -> int:
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        self.words.append(words)
        return len(self.tag) - 1

    def _end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            node = self._add("", frozenset())
            self.text[node], self.links[node] = text, self.linked
        self.run, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN:
            self.hidden.append((tag, len(self.open)))
        elif tag in BLOCKS:
            self.hidden = [h for h in self.hidden if h[0] != "head"]  # a head that was never closed ends here
            self._end_run()
            while len(self.open) > 1 and self.tag[self.open[-1]] == "p":
                self.open.pop()
            if tag != "hr" and tag != "html":
                said = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
                self.open.append(self._add(tag, frozenset(re.split(r"[^a-z]+", said)) if said else frozenset()))
        elif tag == "br":
            self.run.append(" ")
        elif tag == "a":
            self.in_link = True

    def handle_startendtag(self, tag, attrs):
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in HIDDEN:
            names = [name for name, _ in self.hidden]
            if tag in names:
                del self.hidden[names.index(tag):]
        elif tag in BLOCKS:
            self._end_run()
            for k in range(len(self.open) - 1, 0, -1):
                if self.tag[self.open[k]] == tag:
                    del self.open[k:]
                    # Hidden elements without an end tag end with the block that holds them.
                    self.hidden = [h for h in self.hidden if h[1] <= k]
                    break
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data):
        if not self.hidden:
            self.run.append(data)
            self.linked += len(data) * self.in_link

    def features(self) -> np.ndarray:
        """One row per node; see the module's description."""
        n = len(self.tag)
        chars, linked, tags, kids = [0] * n, [0] * n, [1] * n, [0] * n
        for k, text in self.text.items():
            chars[k], linked[k] = len(text), self.links[k]
        for k in range(n - 1, 0, -1):
            up = self.parent[k]
            chars[up] += chars[k]
            linked[up] += linked[k]
            tags[up] += tags[k]
            kids[up] += 1
        rows, seen, before = np.zeros((n, FEATURES)), [0] * n, 0
        for k in range(n):
            up, tag, words = max(self.parent[k], 0), self.tag[k], self.words[k]
            own = (tag in MAIN_TAGS, tag in OTHER_TAGS, not MAIN_WORDS.isdisjoint(words), not OTHER_WORDS.isdisjoint(words))
            above = rows[up, 4:8]
            rows[k, :4] = own
            rows[k, 4:8] = np.maximum(above, own)
            rows[k, 8:] = (
                rows[up, 8] + 1, np.log1p(chars[k]), np.log1p(tags[k]), chars[k] / tags[k], linked[k] / max(chars[k], 1),
                kids[up], seen[up] / max(kids[up], 1), chars[k] / max(chars[up], 1), chars[k] / max(chars[0], 1),
                before / max(chars[0], 1), tag[:1] == "h" and tag[1:].isdigit(), tag == "")
            seen[up] += 1
            before += chars[k] * (k in self.text)
        return rows

    def labels(self) -> np.ndarray | None:
        """1 for nodes that hold main text, by the page's own marks; None if it has none."""
        if MAIN_TAGS.isdisjoint(self.tag):
            return None
        main, out = np.zeros(len(self.tag), bool), np.zeros(len(self.tag))
        for k in range(1, len(self.tag)):
            other = self.tag[k] in OTHER_TAGS or not OTHER_WORDS.isdisjoint(self.words[k])
            main[k] = (main[self.parent[k]] or self.tag[k] in MAIN_TAGS) and not other
        for k in range(len(self.tag) - 1, -1, -1):
            if (k in self.text and main[k]) or out[k]:
                out[k] = out[max(self.parent[k], 0)] = 1
        return out

    def decode(self, margins: np.ndarray) -> str:
        """Text of the kept nodes: the likeliest choice in which a dropped node has no kept descendant."""
        n = len(self.tag)
        keep, drop = margins.tolist(), (-margins).tolist()
        for k in range(n - 1, 0, -1):
            keep[self.parent[k]] += max(keep[k], drop[k])
            drop[self.parent[k]] += drop[k]
        kept = [keep[0] >= drop[0]]
        for k in range(1, n):
            kept.append(kept[self.parent[k]] and keep[k] >= drop[k])
        return " ".join(text for k, text in self.text.items() if kept[k])


def train(pages: DataFrame, html: str = "html", sample: int = 400) -> trees.Scorer | None:
    """Trees fitted to the nodes of at most ``sample`` pages that mark their main text, chosen by hash; None if none does."""
    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, source in enumerate(batch["html"]):
                page = Page(source)
                if (labels := page.labels()) is not None:
                    rows = page.features()
                    if number % 2:
                        rows[:, TAG_FEATURES] = 0
                    yield pd.DataFrame({"label": labels, "row": pd.Series(rows.tolist(), dtype=object)})

    chosen = (pages.select(F.col(f"`{html}`").cast("string").alias("html"))
              .where(F.col("html").rlike(f"(?i)<(?:{'|'.join(sorted(MAIN_TAGS))})[\\s/>]"))
              .withColumn("order", F.xxhash64("html")).orderBy("order").limit(sample))
    examples = stored(chosen.select("html").mapInPandas(nodes, "label double, row array<double>"), "page-nodes")
    if examples.select("label").distinct().count() < 2:
        return None
    return trees.Scorer(trees.fit(examples.select("label", array_to_vector("row").alias("features"))))


def main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Main text of every page: ``page`` (the input row) and ``text``.

    White space within a block becomes one space, and blocks are joined by one
    space in page order. Null and empty pages give an empty text. If no page
    marks its main text, all visible text is kept.
    """
    scorer = pages.sparkSession.sparkContext.broadcast(train(pages, html))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for at in range(0, len(batch), PAGES):
                group = [Page(h if isinstance(h, str) else "") for h in batch.iloc[at:at + PAGES]]
                rows = [page.features() for page in group]
                margins = scorer.value.margins(np.concatenate(rows)) if scorer.value else np.zeros(sum(map(len, rows)))
                ends = np.cumsum([len(r) for r in rows])
                out += [page.decode(part) for page, part in zip(group, np.split(margins, ends[:-1]))]
            yield pd.Series(out, dtype=object)

    return pages.select(as_row(pages, "page")).withColumn("text", extract(F.col(f"page.`{html}`")))
