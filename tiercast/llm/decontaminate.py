"""Find benchmark passages in documents, word edits included.

A random walk over a passage's words turns edit distance into Hamming distance:
it writes down the word it stands on and goes on by one or stays, as a hash of
the step and the word decides. Copies with a few words added, lost or changed
soon walk in step again, so a few sampled places of a walk are likely to agree.
Windows of the size of an item are hashed by many such samples, and every item
that shares one is compared with the words around the window by exact edit
distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.shared import documents, slices
from tiercast.session import read_table

#: Walks per window, places sampled from each, and benchmark items looked up in one pass.
WALKS, PLACES, BLOCK = 20, 2, 20_000
#: Pairs of neighbouring words are counted over runs of so many, to skip texts far from any item.
RUN = 24
#: Items with fewer words may be common phrases.
LEAST_WORDS = 8
PLAIN = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(PLAIN).split()


def edit_distances(a: list[int], b: list[int], anywhere: bool = False) -> list[int]:
    """Words to add, drop or change to turn ``a`` into the first 0, 1, 2, ... words of ``b``.

    With ``anywhere``, into the closest run of words that ends there. A column
    of the table is one pair of bit sets.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    up, down, distance, last, first = full, 0, len(a), 1 << len(a) >> 1, int(not anywhere)
    out = [distance]
    for word in b:
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & last) - bool(left & last)
        out.append(distance)
        right = (right << 1 | first) & full
        up, down = (left << 1 | ~(diagonal | right)) & full, right & diagonal
    return out


def edit_distance(a: list[int], b: list[int]) -> int:
    """Words to add, drop or change to turn ``a`` into ``b``."""
    return edit_distances(a, b)[-1]


def closest_run(item: list[int], words: list[int]) -> tuple[int, int]:
    """Edits between ``item`` and the run of ``words`` closest to it, and where that run starts."""
    distances = edit_distances(item, words, anywhere=True)
    edits = min(distances)
    end = distances.index(edits)
    back = edit_distances(item[::-1], words[max(0, end - len(item) - edits):end][::-1])
    # Of equally close runs, the one nearest to the item's size.
    return edits, end - min((i for i, d in enumerate(back) if d == edits), key=lambda i: abs(i - len(item)))


class PassageIndex:
    """Finds the passages of a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, least_words: int = LEAST_WORDS):
        self.known: dict[bytes, int] = {}
        self.ids, self.items = [], []
        for item_id, text in items:
            words = words_of(text or "")
            if len(words) >= max(1, least_words):
                self.ids.append(item_id)
                self.items.append([self.known.setdefault(w, len(self.known) + 1) for w in words])
        self.words = [frozenset(x) for x in self.items]
        self.sizes = np.array([len(x) for x in self.items], dtype=np.int64)
        self.allowed = ((1 - similarity) * self.sizes + 1e-9).astype(np.int64)
        self.limits = dict(zip(self.sizes.tolist(), self.allowed.tolist(), strict=True))
        flat = np.array([w for x in self.items for w in x], dtype=np.int64)
        #: For every hashed pair of neighbouring words, the item sizes that have it, as bits.
        self.pairs = np.zeros(1 << 22, dtype=np.uint64)
        self.bits = {n: np.uint64(i % 64) for i, n in enumerate(self.limits)}
        owners = np.repeat(np.array([self.bits[n] for n in self.sizes.tolist()], dtype=np.uint64), self.sizes)
        inside = np.ones(len(flat), dtype=bool)
        inside[np.cumsum(self.sizes) - 1] = False
        first = np.flatnonzero(inside)
        np.bitwise_or.at(self.pairs, self._pair(flat[first], flat[first + 1]), np.uint64(1) << owners[first])
        rng = np.random.default_rng(11)
        self.odd, self.plus = rng.integers(0, 1 << 64, (2, 2 * int(self.sizes.max(initial=1)), WALKS, 1), dtype=np.uint64)
        self.places = rng.random((PLACES, WALKS, 1))
        keys = self._keys(flat, np.cumsum(self.sizes) - self.sizes, self.sizes)
        #: For every walk the items in the order of their keys.
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, axis=1)

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 0x9E3779B1 + b * 0x85EBCA77) >> 7 & (1 << 22) - 1

    def _keys(self, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For every walk, a hash of the size of each window and of the sampled places of its path through it."""
        sampled = (self.places * 2 * sizes).astype(np.int64)
        at, key = np.zeros((WALKS, len(starts)), dtype=np.int64), np.tile(sizes, (WALKS, 1))
        for step in range(int(sampled.max(initial=-1)) + 1):
            word = np.where(at < sizes, flat[np.minimum(starts + at, len(flat) - 1)], 0)
            key = np.where((sampled == step).any(axis=0), key * 0x9E3779B97F4A7C1 + word, key)
            at += ((word.astype(np.uint64) * self.odd[step] + self.plus[step]) >> np.uint64(63)).astype(np.int64)
        return key

    def _windows(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and sizes of the windows that may match: the others lack words or pairs that every match keeps."""
        far = max(max(self.limits), RUN) + 1
        count = lambda is_known: np.concatenate([[0], np.cumsum(is_known, dtype=np.int32)])
        in_words = count(np.append(flat > 0, np.zeros(far, bool)))
        pairs = np.zeros(len(flat) + far, np.uint64)
        both = np.flatnonzero((flat[:-1] > 0) & (flat[1:] > 0))
        pairs[both] = self.pairs[self._pair(flat[both], flat[both + 1])]
        in_pairs = count(pairs > 0)
        # An edit breaks two pairs at most. Of a match's pairs, some run of RUN has at least its share.
        least = {n: max(0, n - 1 - 2 * allowed) for n, allowed in self.limits.items()}
        in_run = min(m if n <= RUN else -(-(m - (n - 1) % RUN) // ((n - 1) // RUN)) for n, m in least.items())
        dense = count(np.append(in_pairs[RUN:RUN + len(flat)] - in_pairs[:len(flat)] >= in_run, np.zeros(far, bool)))
        near = np.flatnonzero(dense[far:far + len(flat)] > dense[:len(flat)])
        starts = []
        for n, allowed in self.limits.items():
            own = count(pairs >> self.bits[n] & np.uint64(1)) if len(near) else in_pairs
            starts.append(near[(in_words[near + n] - in_words[near] >= n - allowed) & (own[near + n - 1] - own[near] >= least[n])])
        return np.concatenate(starts), np.repeat(list(self.limits), [len(x) for x in starts])

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, edits, first word) of the closest run of words for each text and item that it holds."""
        if not self.items:
            return
        parts = [words_of(t) for t in texts]
        lengths = np.array([len(p) for p in parts], dtype=np.int64)
        stops = np.cumsum(lengths + 1)
        flat = np.zeros(stops[-1], dtype=np.int64)
        get = self.known.get
        for words, stop in zip(parts, stops.tolist(), strict=True):
            flat[stop - 1 - len(words):stop - 1] = np.fromiter(map(get, words, repeat(0)), np.int64, len(words))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, low, high in self._stretches(flat, stops, lengths):
            words, allowed = flat[low:high].tolist(), int(self.allowed[item])
            # An edit takes away one of the item's words at most.
            if len(self.words[item].intersection(words)) < len(self.words[item]) - allowed:
                continue
            edits, first = closest_run(self.items[item], words)
            if edits <= allowed:
                found = (edits, low + first - int(stops[text]) + 1 + len(parts[text]))
                best[text, item] = min(best.get((text, item), found), found)
        for (text, item), (edits, first) in sorted(best.items()):
            yield text, item, edits, first

    def _stretches(self, flat: np.ndarray, stops: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, start, end) of the words around windows that share a key with an item; overlapping ones come as one."""
        every, sizes = self._windows(flat)
        for run in range(0, len(every), 20_000):
            starts = every[run:run + 20_000]
            at, item = [], []
            for keys, order, own in zip(self.keys, self.order, self._keys(flat, starts, sizes[run:run + 20_000]), strict=True):
                first = np.searchsorted(keys, own)
                n = np.searchsorted(keys, own, side="right") - first
                at.append(np.repeat(starts, n))
                item.append(order[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())])
            at, item = np.unique(np.stack([np.concatenate(at), np.concatenate(item)]), axis=1)
            text = np.searchsorted(stops, at, side="right")
            end, allowed = stops[text] - 1, self.allowed[item]
            low = np.maximum(at - allowed, end - lengths[text])
            high = np.minimum(at + self.sizes[item] + allowed, end)
            order = np.lexsort((low, item, text))
            text, item, low, high = (x[order] for x in (text, item, low, high))
            new = np.ones(len(text) + 1, dtype=bool)
            new[1:-1] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1])
            heads, tails = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
            yield from zip(text[heads].tolist(), item[heads].tolist(), low[heads].tolist(), high[tails].tolist(), strict=True)


def find_passages(df: DataFrame, benchmark: DataFrame, similarity: float = 0.8, least_words: int = LEAST_WORDS) -> DataFrame:
    """Benchmark items found in ``df`` (doc_id, text): doc_id, item_id, edits, similarity, first_word.

    An item is found where some run of words differs from it by at most
    ``1 - similarity`` of the item's words added, lost or changed; the closest
    run counts. Items go through the documents in blocks of bounded size, so a
    benchmark of any size fits. Null and empty texts hold nothing. Items with
    fewer than ``least_words`` words may be common phrases and are not sought.
    """
    spark = df.sparkSession
    schema = "doc_id long, item_id long, edits int, similarity double, first_word int"

    def one_block(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def search(batches):
            index = PassageIndex(shared.value, similarity, least_words)
            for batch in batches:
                ids, at = batch.column("doc_id").to_pylist(), 0
                for part in slices(batch.column("text")):
                    rows = [(ids[at + t], index.ids[i], edits, 1 - edits / len(index.items[i]), first)
                            for t, i, edits, first in index.search(part)]
                    at += len(part)
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), (
                                pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.int32()), strict=True)],
                            ["doc_id", "item_id", "edits", "similarity", "first_word"])

        return df.select("doc_id", "text").mapInArrow(search, schema)

    items = ((r["item_id"], r["text"]) for r in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator())
    found = [one_block(list(block)) for block in batched(items, BLOCK)]
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage that a document holds, exactly or with a few words added, lost or changed.

    Items of any size are reported; whether a copy of a short one matters is up
    to the reader of the result.
    """
    return find_passages(documents(spark, folder), read_table(spark, folder, "benchmark"), least_words=1)


def holds_passage(benchmark: DataFrame, text: Column, similarity: float = 0.8, least_words: int = LEAST_WORDS) -> Column:
    """Whether a text holds any item of ``benchmark``, as ``find_passages`` decides it; null texts hold none."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    context, held = benchmark.sparkSession.sparkContext, F.lit(False)
    for block in batched(((r["item_id"], r["text"]) for r in items), BLOCK):
        held |= _holds_any(context.broadcast(list(block)), similarity, least_words)(text)
    return held


def _holds_any(shared: Broadcast, similarity: float, least_words: int):
    index = []  # built once in each task and kept for its later batches

    @F.arrow_udf("boolean")
    def search(texts: pa.Array) -> pa.Array:
        if not index:
            index.append(PassageIndex(shared.value, similarity, least_words))
        out = []
        for part in slices(texts):
            found = {text for text, *_ in index[0].search(part)}
            out += [i in found for i in range(len(part))]
        return pa.array(out, pa.bool_())

    return search
