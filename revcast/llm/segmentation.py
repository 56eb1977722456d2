"""Sampled SentencePiece segmentations: encoding and decoding.

A text has many segmentations into the pieces of a SentencePiece model. This
samples ``k`` different ones, each text's by its own key, as if drawn one by
one without replacement (Gumbel top-k). The set of all segmentations that
leave a given one within some span has a perturbed score, the maximum of its
members', which can be drawn without listing them. A best-first search over
these sets reaches the ``k`` highest segmentations: it takes the best one of
the best set and queues what is left of that set, in up to three parts.

Pieces never span a space, so texts are cut into words first, and the lattice
of each distinct word of a batch is built once. Long runs without a space are
cut as well, but only between characters that no piece holds side by side.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.storage import as_row

SPACE = "▁"
#: Words and line breaks.
_UNITS = re.compile(f"\n|{SPACE}?[^{SPACE}\n]+|{SPACE}")
#: Marks where a text is cut; no valid text holds it.
_CUT = "\ud800"
#: Characters from which on a word is cut where no piece spans.
LONG_WORD = 40
#: Characters handled at once, which bounds a task's memory.
CHUNK = 4_000_000
#: Power to which piece probabilities are raised; smaller values sample more unusual segmentations.
SMOOTHING = 0.3
#: Words that draw their pieces together; few enough for the processor's cache.
TOGETHER = 8_192
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Numbers drawn at once for the search in a text.
_DRAWN = 32


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64 bits of each counter."""
    x = x.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _uniform(seed: np.ndarray, counter: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, fixed by seed and counter."""
    return ((_mixed(seed ^ _mixed(counter)) >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def _block(seed: np.ndarray, block: int) -> np.ndarray:
    return _uniform(seed, np.arange(_DRAWN, dtype=np.uint64) + np.uint64((1 << 61) + block * _DRAWN))


def _numbers(seed: np.uint64, drawn: np.ndarray) -> Iterator[float]:
    """Endless numbers between 0 and 1 for the search in one text; ``drawn`` is their first block."""
    yield from drawn.tolist()
    for block in count(1):
        yield from _block(seed, block).tolist()


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Pieces:
    """The pieces of a model by length, with probabilities that fall with their rank in the vocabulary."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = processor.get_piece_size()
        self.spelled, normal = [b""] * n, []
        for i in range(n):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.spelled[i] = bytes([int(piece[3:5], 16)])
            elif not processor.is_control(i) and not processor.is_unknown(i):
                self.spelled[i] = piece.replace(SPACE, " ").encode()
                if SPACE not in piece[1:]:
                    normal.append((piece, i, processor.get_score(i)))
        self.letters = np.frombuffer(b"".join(self.spelled), np.uint8)
        self.sizes = np.fromiter(map(len, self.spelled), np.int32, n)
        self.begins = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.bytes = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.pairs = np.unique(np.concatenate([self._pairs(p) for p, _, _ in normal] or [np.zeros(0, np.uint64)]))
        self.n, self.tables = n, []
        ranks = 1 - np.array([s for _, _, s in normal])
        scores = -SMOOTHING * np.log(ranks + 100)
        self.fallback = scores.min() - 2.0
        for size in range(1, max((len(p) for p, _, _ in normal), default=0) + 1):
            # Beginnings of longer pieces are listed too (id -1), so that a search can end where no piece goes on.
            listed = dict.fromkeys((p[:size] for p, _, _ in normal if len(p) > size), (-1, 0.0))
            listed.update((p, (i, s)) for (p, i, _), s in zip(normal, scores) if len(p) == size)
            rows = [(p, i, s) for p, (i, s) in listed.items()]
            keys = np.zeros(len(rows), np.uint64)
            codes = np.array([[ord(c) for c in p] for p, _, _ in rows], np.uint64).reshape(len(rows), size)
            for column in codes.T:
                keys = (keys + column + np.uint64(1)) * _BASE
            order = np.argsort(keys)
            known = np.append(keys[order], ~np.uint64(0))  # the last row ends every search
            self.tables.append((known, np.searchsorted(known, np.arange(1 << 16, dtype=np.uint64) << np.uint64(48)),
                                np.append(np.array([r[1] for r in rows], np.int32)[order], np.int32(-1)),
                                np.append(np.array([r[2] for r in rows])[order], 0.0)))

    @staticmethod
    def _pairs(text: str) -> np.ndarray:
        """Each two neighbouring characters as one number."""
        codes = _codes(text).astype(np.uint64)
        return codes[:-1] << np.uint64(32) | codes[1:]

    def units(self, text: str) -> list[str]:
        """The parts of a text that no piece spans."""
        marked = SPACE + text.replace(" ", SPACE)
        if _CUT in marked:
            found = _UNITS.findall(marked)
        else:  # the same parts, several times faster
            parts = marked.replace(SPACE, _CUT + SPACE).replace("\n", f"{_CUT}\n{_CUT}").split(_CUT)
            found = list(filter(None, parts))
        if max(map(len, found)) <= LONG_WORD:
            return found
        out = []
        for unit in found:
            if len(unit) > LONG_WORD:
                cuts = [0, *(np.flatnonzero(~np.isin(self._pairs(unit), self.pairs)) + 1).tolist(), len(unit)]
                out += [unit[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            else:
                out.append(unit)
        return out

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """Ids with the bytes of characters that have no piece; numbers from ``n`` on stand for these characters."""
        at = np.flatnonzero(ids >= self.n)
        if not len(at):
            return ids
        codes = ids[at] - self.n
        text = codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        repeats = np.ones(len(ids), np.int64)
        repeats[at] += (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        out = np.repeat(ids, repeats)
        out[out >= self.n] = self.bytes[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation; SentencePiece's leading space is dropped."""
        sizes = self.sizes[ids]
        at = np.repeat(self.begins[ids] - np.cumsum(sizes, dtype=np.int32) + sizes, sizes)
        at += np.arange(len(at), dtype=np.int32)
        text = self.letters[at].tobytes().decode("utf-8", "surrogatepass")
        return text[1:] if text[:1] == " " else text


class Lattice:
    """All segmentations of some words. An edge is a piece at a place, with its probability given that place."""

    def __init__(self, words: list[str], pieces: Pieces):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = _codes("".join(words))
        ends = np.cumsum(sizes)
        self.start = ends - sizes
        left = (np.repeat(ends, sizes) - np.arange(len(codes))).astype(np.min_scalar_type(int(sizes.max(initial=0))))
        bare = place = np.arange(len(codes), dtype=np.int32)
        keys, found = np.zeros(len(codes), np.uint64), []
        count = np.zeros(len(codes), np.uint8)  # edges found at each place so far
        for size, (known, near, ids, scores) in enumerate(pieces.tables, 1):
            fits = left[place] >= size
            place, keys = place[fits], keys[fits]
            keys = (keys + codes[place + size - 1] + np.uint64(1)) * _BASE
            at = near[keys >> np.uint64(48)]
            before = np.flatnonzero(known[at] < keys)
            while len(before):
                at[before] += 1
                before = before[known[at[before]] < keys[before]]
            begun = known[at] == keys
            place, keys, at = place[begun], keys[begun], at[begun]
            whole = ids[at] >= 0
            ends_at, at = place[whole], at[whole]
            found.append((ends_at, size, ids[at], scores[at], count[ends_at]))
            count[ends_at] += 1
            if size == 1:
                bare = np.flatnonzero(count == 0)
        # Characters without a piece are spelled by bytes; the character stands in for them until the end.
        found.append((bare, 1, pieces.n + codes[bare].astype(np.int32), pieces.fallback, count[bare]))
        count[bare] += 1
        # Places nearest to their word's end come first, with all edges of a place together.
        places = np.argsort(left, kind="stable")
        counts = count[places].astype(np.int32)
        bounds = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        first = bounds[:-1]
        self.first = np.empty(len(codes), np.int32)
        self.first[places] = first
        self.next, self.id, score = np.empty(bounds[-1], np.int32), np.empty(bounds[-1], np.int32), np.empty(bounds[-1])
        for place, size, ids, scores, nth in found:
            at = self.first[place] + nth
            self.next[at] = np.where(size == left[place], -1, place + size)
            self.id[at], score[at] = ids, scores
        del found, keys
        total = np.zeros(len(codes) + 1)  # log of the summed weight from a place to its word's end; 0 at the end
        levels = np.searchsorted(left[places], np.arange(1, sizes.max(initial=0) + 2))
        for a, b in zip(levels[:-1], levels[1:]):
            if a < b:
                span = slice(bounds[a], bounds[b])
                score[span] += total[self.next[span]]
                total[places[a:b]] = np.logaddexp.reduceat(score[span], first[a:b] - bounds[a])
        self.log_p = np.minimum(score - np.repeat(total[places], counts), 0.0)
        chance = np.exp(self.log_p)
        share = np.cumsum(chance)
        self.upto = share - np.repeat(share[first] - chance[first], counts)
        self.last = bounds[1:] - 1
        self.upto[self.last] = 2.0

    def others(self, edge: int, tried: tuple[int, ...]) -> list[int]:
        """The edges at the place of ``edge``, without it and those ``tried``."""
        at = int(np.searchsorted(self.last, edge))
        first = int(self.last[at - 1]) + 1 if at else 0
        return [e for e in range(first, int(self.last[at]) + 1) if e != edge and e not in tried]

    def walk(self, words: np.ndarray, seeds: np.ndarray, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random segmentation of each word: its edges, all in order, and how many each word has."""
        parts = [self._walk(words[a:a + TOGETHER], seeds[a:a + TOGETHER], counters[a:a + TOGETHER])
                 for a in range(0, len(words), TOGETHER)]
        return np.concatenate([path for path, _ in parts]), np.concatenate([counts for _, counts in parts])

    def _walk(self, words: np.ndarray, seeds: np.ndarray, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active, at, steps = np.arange(len(words)), self.start[words], []
        while len(active):
            draw = _uniform(seeds[active], counters[active] + np.uint64(len(steps)))
            edge = self.first[at]
            more = np.flatnonzero(draw > self.upto[edge])
            later, wanted = edge[more], draw[more]
            while len(more):
                later += 1
                edge[more] = later
                left = np.flatnonzero(wanted > self.upto[later])
                more, later, wanted = more[left], later[left], wanted[left]
            steps.append((active, edge))
            at = self.next[edge]
            going = np.flatnonzero(at >= 0)
            active, at = active[going], at[going]
        counts = np.zeros(len(words), np.int64)
        for active, _ in steps:
            counts[active] += 1
        begin, path = np.cumsum(counts) - counts, np.zeros(counts.sum(), np.int32)
        for k, (active, edge) in enumerate(steps):
            path[begin[active] + k] = edge
        return path, counts


def _truncated(location: float, bound: float, draw: float) -> float:
    """A Gumbel number at ``location`` under the condition that it stays below ``bound``."""
    low, high = sorted((-bound, math.log(-math.log(draw)) - location))
    return -(high + math.log1p(math.exp(low - high)))


def _search(lattice: Lattice, walks: list[tuple[np.ndarray, np.ndarray]], numbers: Iterator[float], k: int):
    """The ``k`` best perturbed segmentations of one text: (edges, log probability, score), and the next score.

    ``walks`` holds a free segmentation of the whole text for each of the ``k``
    results, as edges and the number of edges before each word; ``numbers`` are
    random ones between 0 and 1.
    """
    found, queue, tie = [], [], count()

    def left(cost: np.ndarray, lo: int, hi: int, tried: tuple[int, ...]) -> float:
        """Share of the segmentations alike up to ``lo`` that leave a path before ``hi``, but not by ``tried``."""
        return -math.expm1(cost[lo] - cost[hi]) - sum(math.exp(lattice.log_p[e]) for e in tried)

    def offer(bound: float, path: np.ndarray, cost: np.ndarray, lo: int, hi: int, tried: tuple[int, ...] = ()) -> None:
        """Queue the segmentations that leave ``path`` at a place from ``lo`` to before ``hi``; at ``lo`` not by ``tried``."""
        if tried and not lattice.others(path[lo], tried):
            lo, tried = lo + 1, ()
        if lo < hi and (share := left(cost, lo, hi, tried)) > 1e-12:
            score = _truncated(math.log(share) - cost[lo], bound, next(numbers))
            heapq.heappush(queue, (-score, next(tie), path, cost, lo, hi, tried))

    heapq.heappush(queue, (math.log(-math.log(next(numbers))), next(tie), None, None, 0, 0, ()))
    while queue and len(found) < k:
        score, _, base, passed, lo, hi, tried = heapq.heappop(queue)
        score, (free, starts), at, seen = -score, walks[len(found)], 0, ()
        path = free
        if base is not None:
            # Where to leave the path: the cost up to a place says how many have left it by then.
            gone = sum(math.exp(lattice.log_p[e]) for e in tried) + next(numbers) * left(passed, lo, hi, tried)
            cost = passed[lo] - math.log(max(1 - gone, 1e-300))
            # None leaves where the cost stays the same, so the place is the nearest one at which it grows.
            reached = passed[min(lo + 1 + int(np.searchsorted(passed[lo + 1:hi + 1], cost)), hi)]
            if reached == passed[lo]:
                reached = passed[np.searchsorted(passed, reached, "right")]
            at = int(np.searchsorted(passed, reached)) - 1
            seen = (*(tried if at == lo else ()), int(base[at]))
            # Another piece there, then the rest of the word, then a free walk.
            options = lattice.others(base[at], seen)
            share = np.cumsum(np.exp(lattice.log_p[options]))
            fresh = [options[min(int(np.searchsorted(share, next(numbers) * share[-1])), len(options) - 1)]]
            while (node := lattice.next[fresh[-1]]) >= 0:
                edge, draw = int(lattice.first[node]), next(numbers)
                while draw > lattice.upto[edge]:
                    edge += 1
                fresh.append(edge)
            done = int(np.count_nonzero(lattice.next[base[:at]] < 0))  # whole words before this one
            path = np.concatenate([base[:at], np.array(fresh, np.int32), free[starts[done + 1]:]])
        cost = np.zeros(len(path) + 1)
        np.cumsum(-lattice.log_p[path], out=cost[1:])
        found.append((path, -float(cost[-1]), score))
        offer(score, path, cost, at, len(path), seen)
        if base is not None:
            offer(score, base, passed, lo, at, tried if at > lo else ())
            offer(score, base, passed, at + 1, hi)
    return found, -queue[0][0] if queue else -np.inf


def sample(texts: list[str | None], seeds: np.ndarray, pieces: Pieces, k: int) -> list[list[tuple]]:
    """For each text up to ``k`` samples: (ids, log probability, perturbed score, log inclusion probability)."""
    units = [pieces.units(t) if t else [] for t in texts]
    numbers, words = pd.factorize(np.array([u for part in units for u in part], dtype=object))
    if not len(words):
        return [[(np.zeros(0, np.int64), 0.0, 0.0, 0.0)] for _ in texts]
    lattice = Lattice(list(words), pieces)
    sizes = np.array([len(u) for u in units])
    ends = np.cumsum(sizes)
    # Each word draws by the place of its first character, so no two draws of a text share a number.
    place = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words))[numbers])))
    own = place[:-1] - np.repeat(place[ends - sizes], sizes)
    walks = []
    for j in range(k):
        path, counts = lattice.walk(numbers, np.repeat(seeds, sizes), own.astype(np.uint64) + np.uint64(j << 50))
        walks.append((path, np.concatenate(([0], np.cumsum(counts)))))
    out, drawn = [], _block(seeds[:, None], 0)
    for text, (size, end, seed) in enumerate(zip(sizes, ends, seeds)):
        if not size:
            out.append([(np.zeros(0, np.int64), 0.0, 0.0, 0.0)])
            continue
        mine = [(path[at[end - size]:at[end]], at[end - size:end + 1] - at[end - size]) for path, at in walks]
        found, bound = _search(lattice, mine, _numbers(seed, drawn[text]), k)
        rows = []
        for path, log_p, score in found:
            gap = log_p - bound
            rows.append((pieces.spell(lattice.id[path]), log_p, score, gap if gap < -30 else float(np.log(-np.expm1(-np.exp(min(gap, 700)))))))
        out.append(rows)
    return out


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def sampled_segmentations(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", k: int = 2) -> DataFrame:
    """Up to ``k`` different sampled segmentations of every whole text.

    ``model`` is a SentencePiece model whose pieces are listed by rank. Returns
    ``doc`` (the input row) and, one row per sample in order of perturbed
    score: sample (from 1), ids (little-endian unsigned 32-bit), n_pieces,
    log_prob, perturbed, log_inclusion (log of the chance to be among the
    samples) and decoded, whether decoding gives the text back. The samples
    depend on the row's ``key`` and text only. Null and empty texts have one
    sample without pieces; texts with fewer segmentations have fewer samples.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    row = "struct<sample:int,ids:binary,n_pieces:int,log_prob:double,perturbed:double,log_inclusion:double,decoded:boolean>"

    @F.pandas_udf(f"array<{row}>")
    def samples(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        pieces = _pieces(held.value)
        for texts, seeds in batches:
            texts, seeds = [t if isinstance(t, str) else None for t in texts], seeds.to_numpy().view(np.uint64)
            at = 0
            while at < len(texts):
                out, end, size = [], at, 0
                while end < len(texts) and (end == at or size + len(texts[end] or "") <= CHUNK):
                    size += len(texts[end] or "")
                    end += 1
                for text, rows in zip(texts[at:end], sample(texts[at:end], seeds[at:end], pieces, k)):
                    out.append([{"sample": n, "ids": ids.astype("<u4").tobytes(), "n_pieces": len(ids), "log_prob": log_p,
                                 "perturbed": score, "log_inclusion": inclusion,
                                 "decoded": pieces.decode(ids) == (text or "")}
                                for n, (ids, log_p, score, inclusion) in enumerate(rows, 1)])
                at = end
                yield pd.Series(out, dtype=object)  # a part of the batch at a time, as ids take much room

    seed = F.xxhash64(F.col(f"doc.`{key}`"), F.lit("segmentation"))
    found = docs.select(as_row(docs)).withColumn("found", F.explode(samples(F.col(f"doc.`{text}`"), seed)))
    return found.select("doc", "found.*")
