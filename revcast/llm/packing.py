"""Packing documents into training sequences with lexically related neighbours.

Documents are tokenised once, stored, and put in order of their weightiest
terms, so that related ones come together wherever they are stored. Full windows
of a long document become sequences of their own. What is left of each document
is packed shard by shard: a BM25 inverted index over the shard's remainders returns the unused
ones most like a seed document, and they fill its window in that order. The
last one is cut to fit, so windows have no padding; what a shard has left at
its end goes into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revcast.llm.storage import stored, stored_meanwhile

#: Words whose ids a worker remembers from one slice of texts to the next; those it met last, mostly rare ones, make room.
KNOWN_WORDS = 50_000
#: Runs of punctuation after words whose ids a worker remembers.
KNOWN_MARKS = 5_000
#: Bytes of text that are tokenised at once; bounds a task's memory.
SLICE_BYTES = 1 << 24
#: Remainders and tokens that share one inverted index; both bound a task's memory.
SHARD_DOCS, SHARD_TOKENS = 2_000, 8_000_000
PIECES = ("{key}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")


class WordTokenizer:
    """Encodes texts with a byte-level tokenizer that drops white space and case, and remembers each word's ids."""

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        if self.tokenizer.get_vocab_size() > 1 << 16 or end_id >= 1 << 16:
            raise ValueError("token ids must fit 16 bits")
        self.model, self.end = self.tokenizer.model, end_id.to_bytes(2, "little")
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        # Byte-level vocabularies write unprintable bytes as the characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.shown = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in shown)}

    def _whole(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}H", *ids)

    def _word(self, word: str) -> bytes:
        """Ids of one word. Plain western words go straight to the model, and are remembered without marks and capitals."""
        stem = word.rstrip(punctuation)
        if not stem.isalpha() or not stem.isascii() and max(stem) > "\xff":
            return self._whole(word)
        low = stem.lower()
        ids = self.known.get(low)
        if ids is None:
            tokens = self.model.tokenize(low if low.isascii() else low.encode().decode("latin-1").translate(self.shown))
            ids = self.known[low] = struct.pack(f"<{len(tokens)}H", *[token.id for token in tokens])
        if len(stem) == len(word):
            return ids
        mark = word[len(stem):]
        if mark not in self.marks:
            if len(self.marks) > KNOWN_MARKS:
                self.marks.clear()
            self.marks[mark] = self._whole(mark)
        return ids + self.marks[mark]

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Little-endian 16-bit ids of each text and the end id; null texts count as empty."""
        # Only ASCII white space parts words here; the tokenizer itself drops what else there is of it.
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        ids = pa.array([*map(self._word, words.dictionary.to_pylist()), self.end], pa.large_binary())
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(islice(self.known.items(), KNOWN_WORDS * 4 // 5))
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        # Each text's words and then the end id, all in a row: their bytes are those of the texts.
        row = ids.take(pa.array(np.insert(words.indices.to_numpy(), ends, len(ids) - 1)))
        at = np.frombuffer(row.buffers()[1], np.int64)[np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(at), row.buffers()[2]])

    def encode_slices(self, texts: pa.Array) -> pa.Array:
        """``encode_all`` in slices of about ``SLICE_BYTES`` of text, as binary values."""
        part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([self.encode_all(texts[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]).cast(pa.binary())

    def encode(self, text: str | None) -> bytes:
        """Ids of one text, as in ``encode_all``."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()


@lru_cache(maxsize=1)
def _tokenizer(definition: str, end_id: int) -> WordTokenizer:
    """The tokenizer of this Python worker, whose known words serve all of its tasks."""
    return WordTokenizer(definition, end_id)


def tokenised(docs: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key`` and ``ids``: each document's tokens as little-endian 16-bit ids, ending with ``end_id``."""
    held = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(held.value, end_id)
        for batch in batches:
            yield tokenizer.encode_slices(batch)
            # Workers live on through later stages, and Arrow would keep what a batch took.
            pa.default_memory_pool().release_unused()

    return docs.select(F.col(f"`{key}`").alias("key"), encode(F.col(f"`{text}`").cast("string")).alias("ids"))


def document_frequencies(tokens: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that hold each token id; at most 65,536 counts reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, last = np.zeros((1 << 16) + 1, np.int64), np.zeros(1 << 16, np.int64)
        for batch in batches:
            for data in batch.column(0):
                ids = np.frombuffer(data.as_buffer(), "<u2")
                place = np.arange(len(ids))
                last[ids] = place
                found[ids[last[ids] == place]] += 1  # each id counts once, at its last place
            found[-1] += batch.num_rows
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros((1 << 16) + 1, np.int64)
    for row in rows:
        counts[row.id] = row.n
    return int(counts[-1]), counts[:-1]


def leading_terms(ids: np.ndarray, idf: np.ndarray, mean: float, n: int = 3) -> bytes:
    """The ``n`` terms with the highest BM25 weights in a document, as big-endian 16-bit ids; terms without ``idf`` don't count."""
    ids = np.sort(ids)
    at = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    terms, times = ids[at], np.diff(at, append=len(ids))
    weights = idf[terms] * times / (times + 1.2 * (0.25 + 0.75 * len(ids) / mean))
    best = np.argsort(-weights, kind="stable")[:n]
    return terms[best[weights[best] > 0]].astype(">u2").tobytes()


class Index:
    """BM25 inverted index over the token ids of a shard's documents."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, k1: float = 1.2, b: float = 0.75):
        sizes = np.array([len(d) for d in docs])
        pairs = np.concatenate(docs).astype(np.int64) * len(docs) + np.repeat(np.arange(len(docs)), sizes)
        pairs, times = np.unique(pairs, return_counts=True)
        terms, self.docs = np.divmod(pairs, len(docs))
        norm = k1 * (1 - b + b * sizes / sizes.mean())
        self.weights = idf[terms] * times * (k1 + 1) / (times + norm[self.docs])
        self.at = np.searchsorted(terms, np.arange((1 << 16) + 1))
        order = np.lexsort((-self.weights, self.docs))
        self.own_terms, self.own_at = terms[order], np.searchsorted(self.docs[order], np.arange(len(docs) + 1))

    def neighbours(self, seed: int, free: np.ndarray, terms: int = 12) -> np.ndarray:
        """Free documents that share one of the seed's ``terms`` weightiest terms, best first, ties in order."""
        own = self.own_terms[self.own_at[seed]:min(self.own_at[seed] + terms, self.own_at[seed + 1])]
        spans = [slice(self.at[t], self.at[t + 1]) for t in own]
        scores = np.bincount(np.concatenate([self.docs[s] for s in spans]),
                             np.concatenate([self.weights[s] for s in spans]), len(free))
        found = np.flatnonzero((scores > 0) & free)
        return found[np.argsort(-scores[found], kind="stable")]


def pack_shard(sizes: np.ndarray, index: Index, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that use up ``sizes`` tokens of each document."""
    free, used = sizes > 0, np.zeros(len(sizes), np.int64)
    for seed in range(len(sizes)):
        while free[seed]:
            pieces, room = [], window

            def take(doc: int) -> None:
                nonlocal room
                length = min(room, int(sizes[doc] - used[doc]))
                pieces.append((doc, int(used[doc]), length))
                used[doc] += length
                room -= length
                free[doc] = used[doc] < sizes[doc]

            take(seed)
            if room:
                for doc in index.neighbours(seed, free):
                    take(doc)
                    if not room:
                        break
            while room and free.any():
                take(int(free.argmax()))  # nothing related is left: the next free document in order
            if not room:
                yield pieces
                continue
            left = window - room  # the shard's last tokens: one sequence for each power of two in their number
            while left:
                part, sequence = 1 << (left.bit_length() - 1), []
                left -= part
                while part:
                    doc, start, length = pieces.pop(0)
                    cut = min(part, length)
                    sequence.append((doc, start, cut))
                    part -= cut
                    if cut < length:
                        pieces.insert(0, (doc, start + cut, length - cut))
                yield sequence


def pack(docs: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text",
         window: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens (a power of two).

    ``definition`` is the JSON text of a tokenizer that drops white space.
    Returns one row per piece: ``key``, start (tokens of its document before
    it), length, ids (little-endian unsigned 32-bit), ids_crc32, doc_tokens
    (the end id counts), sequence_id and offset in the sequence. Every token is
    in one piece, and every sequence's length is a power of two, so none needs
    padding. Null and empty texts have the end id only. Repeated rows and keys
    are packed like any others.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    kind = docs.select(F.col(f"`{key}`").alias("key")).schema["key"].dataType
    with stored_meanwhile(tokenised(docs, definition, end_id, key, text), "packing-tokens") as tokens:
        total, counts = document_frequencies(tokens)
        weights = np.log1p((total - counts + 0.5) / (counts + 0.5))
        idf = docs.sparkSession.sparkContext.broadcast(weights)
        shared = docs.sparkSession.sparkContext.broadcast(np.where(counts > 1, weights, 0.0))  # a lone term relates nothing
        mean = tokens.agg(F.avg(F.length("ids") / 2)).first()[0] or 1.0

        @F.pandas_udf("binary")
        def leading(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([leading_terms(np.frombuffer(ids, "<u2"), shared.value, mean) for ids in batch], dtype=object)

        # Dealing out by range reads its input twice, so the terms are stored first.
        related = stored(tokens.withColumn("terms", leading("ids")), "packing-terms")
    # The row number tells equal documents apart, so a large group of them is dealt over several tasks.
    ordered = (related.withColumn("row", F.monotonically_increasing_id())
               .repartitionByRange("terms", "row").sortWithinPartitions("terms", "row").select("key", "ids"))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Numbers are the same when a lost task runs again, as its input has the same rows in the same order.
        number = TaskContext.get().partitionId() << 40

        def rows(keys: list, ids: list[np.ndarray]) -> pd.DataFrame:
            nonlocal number
            out, full = [], [len(x) // window * window for x in ids]

            def add(doc: int, start: int, length: int, offset: int) -> None:
                data = ids[doc][start:start + length].astype("<u4").tobytes()
                out.append((keys[doc], start, length, data, zlib.crc32(data), len(ids[doc]), number, offset))

            for doc, end in enumerate(full):
                for start in range(0, end, window):
                    add(doc, start, window, 0)
                    number += 1
            rest = [doc for doc, end in enumerate(full) if end < len(ids[doc])]
            if rest:
                parts = [ids[doc][full[doc]:] for doc in rest]
                for sequence in pack_shard(np.array([len(p) for p in parts]), Index(parts, idf.value), window):
                    offset = 0
                    for k, start, length in sequence:
                        add(rest[k], full[rest[k]] + start, length, offset)
                        offset += length
                    number += 1
            return pd.DataFrame(out, columns=["key", "start", "length", "ids", "ids_crc32", "doc_tokens",
                                              "sequence_id", "offset"])

        keys, ids, size = [], [], 0
        for batch in batches:
            for k, data in zip(batch["key"].astype(object).where(batch["key"].notna(), None), batch["ids"]):
                keys.append(k)
                ids.append(np.frombuffer(data, "<u2"))
                size += len(ids[-1])
                if len(ids) >= SHARD_DOCS or size >= SHARD_TOKENS:
                    yield rows(keys, ids)
                    keys, ids, size = [], [], 0
        if ids:
            yield rows(keys, ids)

    packed = ordered.mapInPandas(pieces, PIECES.format(key=f"key {kind.simpleString()}"))
    return packed.withColumnRenamed("key", key)
