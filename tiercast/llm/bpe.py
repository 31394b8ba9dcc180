"""Byte-pair encoding by speculation, and decoding.

A word's tokens are first guessed by greedy longest match. A guess is the true
encoding exactly if no merge would have joined two neighbouring tokens across
their border, so all neighbouring pairs of many words are tested at once with
array operations. Only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from tiercast.llm.pretokens import is_unsettled, splitter
from tiercast.llm.shared import byte_symbols, documents, read_text, sha256_hex, slices, tokenizer_path

#: Encodings of words that a worker remembers; beyond it starts afresh.
REMEMBERED = 400_000
NEVER = np.int64(1) << 40
#: Bytes from which a word is merged on its own.
LONG = 40


class WordEncoder:
    """Encodes single words of a BPE vocabulary with byte symbols and an optional word-end mark."""

    def __init__(self, model: dict):
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        back = {c: b for b, c in enumerate(byte_symbols())}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = max(vocab.values()) + 2  # with the blank that fills up rows
        self.rank = np.full(self.size, -1, dtype=np.int64)
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.merges: dict[tuple[int, int], int] = {}
        made_by = []
        for rank, (a, b) in enumerate(merges):
            made = vocab[(a[:-len(end)] if end and a.endswith(end) else a) + b]
            self.merges[vocab[a], vocab[b]] = rank
            made_by.append(made)
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, vocab[a], vocab[b]
        self.made = np.array(made_by, dtype=np.int64)
        keys = np.array([a * self.size + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.array([*self.merges.values()], dtype=np.int64)[order], NEVER)
        usable = self._usable()
        self.marked = bool(end)
        self.inner_of, self.final_of = np.zeros(256, dtype=np.int64), np.zeros(256, dtype=np.int64)
        #: A trie of token bytes; at each node the token that ends there, inside or at the end of a word.
        self.step: dict[int, int] = {}
        self.inner_at, self.final_at = [-1], [-1]
        for token, i in vocab.items():
            closes = self.marked and token.endswith(end) and token != end
            symbols = token[:-len(end)] if closes else token
            if not usable[i] or not all(c in back for c in symbols):
                continue
            node = 0
            for c in symbols:
                node = self.step.setdefault(node << 8 | back[c], len(self.inner_at))
                if node == len(self.inner_at):
                    self.inner_at.append(-1)
                    self.final_at.append(-1)
            if closes or not self.marked:
                self.final_at[node] = i
                if len(symbols) == 1:
                    self.final_of[back[symbols]] = i
            if not closes:
                self.inner_at[node] = i
                if len(symbols) == 1:
                    self.inner_of[back[symbols]] = i

    def _usable(self) -> np.ndarray:
        """Tokens whose own text encodes to themselves."""
        made = np.flatnonzero(self.rank >= 0)
        good = np.ones(self.size, dtype=bool)
        good[made] = self.apart(self.left[made], self.right[made], self.rank[made])
        for i in made[np.argsort(self.rank[made])]:
            good[i] &= good[self.left[i]] and good[self.right[i]]
        return good

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens a and b, side by side, stay two tokens (or do so until merge ``until``).

        Goes back in time from the finished tokens: at each moment the last
        part of a and the first part of b touch, and a merge of those two spoils
        the pair if it ranks before both parts were used up in their own tokens.
        Of equal merges the one further left comes first.
        """
        good = np.ones(len(a), dtype=bool)
        live = np.arange(len(a))
        x, y = a.astype(np.int64), b.astype(np.int64)
        x_used = np.full(len(a), NEVER) if until is None else until.copy()
        y_used = x_used - (until is not None)
        while len(live):
            joins = self._ranks(x, y)
            bad = (joins < x_used) & (joins <= y_used)
            good[live[bad]] = False
            rx, ry = self.rank[x], self.rank[y]
            back_x = rx > ry
            go = ~bad & ((rx >= 0) | (ry >= 0))
            x_used, y_used = np.where(back_x, rx, x_used)[go], np.where(back_x, y_used, ry)[go]
            x, y = np.where(back_x, self.right[x], x)[go], np.where(back_x, y, self.left[y])[go]
            live = live[go]
        return good

    def _guess(self, word: bytes, out: list[int]) -> None:
        """Append the greedy longest-match tokens of ``word``."""
        step, inner, final, n, at = self.step.get, self.inner_at, self.final_at, len(word), 0
        while at < n:
            node, i = 0, at
            while i < n and (node := step(node << 8 | word[i])) is not None:
                i += 1
                if inner[node] >= 0 and (i < n or not self.marked):
                    token, at = inner[node], i
            if node is not None and final[node] >= 0:
                token, at = final[node], n
            out.append(token)

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, NEVER where there is none."""
        key = a * self.size + b
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Exact ids of each word: merge the lowest rank first and, within a rank, from the left.

        All words take a step at once; each row of ``tokens`` is a word, filled up with a blank.
        """
        width, blank = max(map(len, words)) + 1, self.size - 1
        rows, last = np.arange(len(words)), np.array([len(w) - 1 for w in words])
        codes = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(-1, width)
        tokens = np.where(np.arange(width) <= last[:, None], self.inner_of[codes], blank)
        tokens[rows, last] = self.final_of[codes[rows, last]]
        merged, live = tokens, rows
        ranks = self._ranks(tokens[:, :-1], tokens[:, 1:])
        while len(live):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(live)), at]
            going = lowest < NEVER
            merged[live[~going]] = tokens[~going]
            live, tokens, ranks, at, lowest = live[going], tokens[going], ranks[going], at[going], lowest[going]
            rows = np.arange(len(live))
            tokens[rows, at] = self.made[lowest]
            beyond = np.arange(width - 1) > at[:, None]
            tokens[:, :-1] = np.where(beyond, tokens[:, 1:], tokens[:, :-1])
            ranks[:, :-1] = np.where(beyond[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[rows, at] = self._ranks(tokens[rows, at], tokens[rows, at + 1])
            rows, at = rows[at > 0], at[at > 0]
            ranks[rows, at - 1] = self._ranks(tokens[rows, at - 1], tokens[rows, at])
        real = merged != blank
        stops = np.cumsum(real.sum(axis=1) * 4).tolist()
        raw = merged[real].astype("<u4").tobytes()
        return [raw[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def _merge_long(self, word: bytes) -> bytes:
        """The same for one long word, with a queue of merges."""
        tokens = [*self.inner_of[list(word[:-1])].tolist(), int(self.final_of[word[-1]])]
        after, before, merges = [*range(1, len(tokens)), -1], [*range(-1, len(tokens) - 1)], self.merges
        queue = [(merges[pair], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:], strict=False)) if pair in merges]
        heapq.heapify(queue)
        while queue:
            lowest, i, (a, b) = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j < 0 or tokens[j] != b:
                continue  # one of the two has been merged meanwhile
            tokens[i], tokens[j], after[i] = int(self.made[lowest]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (pair := (tokens[k], tokens[after[k]])) in merges:
                    heapq.heappush(queue, (merges[pair], k, pair))
        return np.array([t for t in tokens if t >= 0], dtype="<u4").tobytes()

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as little-endian unsigned 32-bit integers."""
        guessed: list[int] = []
        ends = []
        for word in words:
            self._guess(word, guessed)
            ends.append(len(guessed))
        tokens, stops = np.array(guessed, dtype="<u4"), np.array(ends, dtype=np.int64)
        border = np.ones(len(tokens), dtype=bool)
        border[stops - 1] = False
        left = np.flatnonzero(border)
        wrong = left[~self.apart(tokens[left], tokens[left + 1])]
        raw = tokens.tobytes()
        out = [raw[4 * a:4 * b] for a, b in zip([0, *ends], ends, strict=False)]
        failing = sorted(np.unique(np.searchsorted(stops, wrong, side="right")).tolist(), key=lambda i: len(words[i]))
        for long, run in groupby(failing, lambda i: len(words[i]) > LONG):
            run = list(run)
            for at in range(0, len(run), 1 if long else 5000):
                part = run[at:at + (1 if long else 5000)]
                found = [self._merge_long(words[i]) for i in part] if long else self._merge([words[i] for i in part])
                for i, ids in zip(part, found, strict=True):
                    out[i] = ids
        return out


class TextEncoder:
    """Encodes and decodes whole texts for a vocabulary of lower-case words."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.words = WordEncoder(config["model"])
        self.split = splitter(keep_spaces=False)
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special = {s: np.array([i], dtype="<u4").tobytes() for s, i in special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        names = {i: t for t, i in (config["model"]["vocab"] | special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.known: dict[str, bytes] = {}
        self.library = Library.from_str(tokenizer_json)

    def newer(self, text: str) -> list[str]:
        """Pieces of a text that Unicode versions may cut differently, cut by the tokenizer library."""
        back = {c: b for b, c in enumerate(byte_symbols())}
        parts = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(back[c] for c in part).decode("utf-8") for part, _ in parts]

    def pieces(self, text: str) -> list[str]:
        if not text.isascii():
            if is_unsettled(text):
                return self.newer(text)
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.split(text.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        cut = []
        for text in texts:
            if self.marks and "<|" in text:
                parts = self.marks.split(text)
                cut.append([p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.pieces(part))])
            else:
                cut.append(self.pieces(text))
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        if not known:
            known.update(self.special)
        new = [w for w in set().union(*cut) if w not in known]
        if new:
            known.update(zip(new, self.words.encode([w.encode("utf-8", "replace") for w in new]), strict=True))
        return [b"".join(map(known.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


class Tokenizer:
    """Column functions that encode and decode with one vocabulary file."""

    def __init__(self, spark: SparkSession, path: str):
        self.config = spark.sparkContext.broadcast(read_text(path))

    def encode(self, text: Column) -> Column:
        """Token ids as binary (little-endian unsigned 32-bit); null and empty texts have none."""
        config = self.config

        @F.arrow_udf("binary")
        def run(texts: pa.Array) -> pa.Array:
            encoder = _encoder(config.value)
            return pa.array([ids for part in slices(texts) for ids in encoder.encode(part)], pa.binary())

        return run(text)

    def decode(self, ids: Column) -> Column:
        """The tokens' text, joined as the vocabulary's own decoder joins them."""
        config = self.config

        @F.arrow_udf("string")
        def run(ids: pa.Array) -> pa.Array:
            encoder = _encoder(config.value)
            return pa.array((encoder.decode(x.as_py() or b"") for x in ids), pa.string())

        return run(ids)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    tokenizer = Tokenizer(spark, tokenizer_path("word_bpe_49k.json"))
    encoded = documents(spark, folder).select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", tokenizer.decode(F.col("ids")).alias("decoded"))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), sha256_hex(F.col("decoded")).alias("decoded_sha256"))
