"""Count word pieces without building them.

The vocabulary becomes a trie whose nodes also know what to do when the next
byte does not fit: how many finished pieces that settles, and at which node to
go on with the bytes left over. Each byte of a word is then read once, in time
linear in its length, and only the number of greedy longest-match pieces is kept.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.shared import documents, read_text, slices, tokenizer_path, vocabulary_bytes

#: Words whose counts a worker remembers; beyond it starts afresh.
REMEMBERED = 500_000
ROOT, STUCK = 0, -1


class PieceCounter:
    """Greedy longest-match piece counts for words given as bytes."""

    def __init__(self, pieces):
        self.step: dict[int, int] = {}
        ends, parents = {ROOT: False}, [(ROOT, 0)]
        for piece in pieces:
            node = ROOT
            for byte in piece:
                key = node << 8 | byte
                if key not in self.step:
                    self.step[key] = len(parents)
                    parents.append((node, byte))
                node = self.step[key]
            ends[node] = node != ROOT
        self.back, self.popped = [STUCK] * len(parents), [0] * len(parents)
        level = [n for k, n in self.step.items() if k >> 8 == ROOT]
        below: dict[int, list[int]] = {}
        for node, (parent, _) in enumerate(parents[1:], 1):
            below.setdefault(parent, []).append(node)
        while level:
            for node in level:
                if ends.get(node):
                    self.back[node], self.popped[node] = ROOT, 1
                    continue
                parent, byte = parents[node]
                at, count = self.back[parent], self.popped[parent]
                while at != STUCK and (at << 8 | byte) not in self.step:
                    count += self.popped[at]
                    at = self.back[at]
                if at != STUCK:
                    self.back[node], self.popped[node] = self.step[at << 8 | byte], count
            level = [n for node in level for n in below.get(node, ())]
        self.known: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; a word that the vocabulary can't spell counts as one."""
        step, back, popped, node, n = self.step, self.back, self.popped, ROOT, 0
        for byte in word:
            while (after := step.get(node << 8 | byte)) is None:
                n += popped[node]
                node = back[node]
                if node == STUCK:
                    return 1
            node = after
        while node != ROOT:
            n += popped[node]
            node = back[node]
            if node == STUCK:
                return 1
        return n

    def count_text(self, text: str) -> tuple[int, int]:
        """Words and pieces of a text; words are runs without ASCII white space."""
        words = text.encode("utf-8", "replace").split()
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, total = self.known, 0
        for word, times in Counter(words).items():
            n = known.get(word)
            if n is None:
                n = known[word] = self.count(b" " + word)
            total += n * times
        return len(words), total


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PieceCounter:
    return PieceCounter(vocabulary_bytes(tokenizer_json))


def piece_counts(spark: SparkSession, text: Column, path: str) -> Column:
    """Struct of ``n_words`` and ``n_tokens`` for a text, by the vocabulary file at ``path``.

    Vocabulary entries that begin with a space start a word; the others go on
    with it. Null, empty and blank texts have neither words nor tokens.
    """
    config = spark.sparkContext.broadcast(read_text(path))

    @F.arrow_udf("struct<n_words:long,n_tokens:long>")
    def run(texts: pa.Array) -> pa.Array:
        counter = _counter(config.value)
        found = [counter.count_text(t) for part in slices(texts) for t in part]
        words, tokens = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["n_words", "n_tokens"])

    return run(text)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    counted = documents(spark, folder).select(
        "doc_id", piece_counts(spark, F.col("text"), tokenizer_path("byte_bpe_50k.json")).alias("c"))
    return counted.select("doc_id", "c.n_words", "c.n_tokens")
