"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighing as often as it occurs. Every sample
draws one word with the help of gamma-distributed numbers that depend on the
word alone, so that two texts draw the same word, at the same level of its
weight, with a probability equal to their generalised Jaccard similarity: the
sum of the smaller weights over the sum of the larger ones. The share of equal
samples in two fingerprints therefore estimates it.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tiercast.llm.shared import documents, ordered_ranges

SAMPLES = 64
#: Distinct words whose random numbers are held at once.
WORDS = 1 << 15


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniforms(hashes: np.ndarray, stream: int) -> tuple[np.ndarray, np.ndarray]:
    """Two uniform numbers in (0, 1) for each word and sample."""
    steps = (np.arange(SAMPLES, dtype=np.uint64) + np.uint64(SAMPLES * stream + 1)) * np.uint64(0x9E3779B97F4A7C15)
    bits = _mixed(hashes[:, None] + steps)
    half = np.float32(2.0**-32)
    return (((bits >> np.uint64(32)).astype(np.float32) + np.float32(0.5)) * half,
            ((bits & np.uint64(0xFFFFFFFF)).astype(np.float32) + np.float32(0.5)) * half)


def _draws(hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rate, log of the draw, shift, and the value at weight one, for each word and sample."""
    out = tuple(np.empty((len(hashes), SAMPLES), dtype=np.float32) for _ in range(4))
    for at in range(0, len(hashes), 512):  # small enough for a processor's cache
        own = slice(at, at + 512)
        (a, b), (c, d), (shift, _) = (_uniforms(hashes[own], i) for i in range(3))
        rate, log_draw = -np.log(a * b), np.log(-np.log(c * d))
        for part, value in zip(out, (rate, log_draw, shift, log_draw - rate * (1 - shift)), strict=True):
            part[own] = value
    return out


def signatures(texts: list[str]) -> np.ndarray:
    """One row of 16-bit samples per text; a text without words has zeros."""
    known: dict[bytes, int] = {}
    bags = []
    for text in texts:
        counts = Counter(text.lower().encode("utf-8", "replace").split())
        words = np.array([known.setdefault(w, len(known)) for w in counts], dtype=np.int64)
        order = np.argsort(words)
        bags.append((words[order], np.array([*counts.values()], dtype=np.float32)[order]))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in known], dtype=np.uint64)
    least = np.full((len(texts), SAMPLES), np.inf, dtype=np.float32)
    found = np.zeros((len(texts), SAMPLES), dtype=np.uint64)
    sample = np.arange(SAMPLES)
    for start in range(0, len(hashes), WORDS):
        own = hashes[start:start + WORDS]
        rate, log_draw, shift, once = _draws(own)
        for i, (words, weights) in enumerate(bags):
            lo, hi = np.searchsorted(words, [start, start + WORDS])
            if lo == hi:
                continue
            at, weight = words[lo:hi] - start, weights[lo:hi]
            draws = once[at]
            more = np.flatnonzero(weight > 1)
            levels = np.floor(np.log(weight[more])[:, None] / rate[at[more]] + shift[at[more]])
            draws[more] = log_draw[at[more]] - rate[at[more]] * (levels - shift[at[more]] + 1)
            best = draws.argmin(axis=0)
            value = draws[best, sample]
            chosen = own[at[best]]
            if len(more):
                place = np.searchsorted(more, best)
                repeated = (place < len(more)) & (more[np.minimum(place, len(more) - 1)] == best)
                chosen = chosen + np.where(repeated, levels[np.minimum(place, len(more) - 1), sample], 0).astype(np.int64).astype(np.uint64)
            better = value < least[i]
            least[i][better], found[i][better] = value[better], chosen[better]
    return np.where(np.isinf(least), 0, _mixed(found) >> np.uint64(48)).astype(">u2")


def edited_text(text: str, other: str) -> str:
    """``text`` with its second half replaced by as many first characters of ``other``, or all it has."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def fingerprint_documents(df: DataFrame) -> DataFrame:
    """Fingerprint every text of ``df`` (doc_id, text) and an edited version of it.

    The second half of the edited text comes from the next document by id (for
    the last one, from the first). Returns doc_id, n_chars, edited_sha256, both
    fingerprints in hexadecimal, and the likeness, 0 to 1, of the text's
    fingerprint to that of its edited version and to that of the next document.
    Null texts count as empty; texts without words are alike.
    """
    rows, _ = ordered_ranges(df, "doc_id")

    def walk(batches):
        held: list[tuple[int, int, str]] = []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("range_id", "doc_id", "text")]
            for row in zip(*columns, strict=True):
                held.append((row[0], row[1], row[2] or ""))
                if len(held) > 250 or len(held) > 2 and sum(len(r[2]) for r in held[-3:]) > 1_000_000:
                    yield compare(held)
                    held = held[-1:]
        if len(held) > 1:
            yield compare(held)

    def compare(held: list[tuple[int, int, str]]) -> pa.RecordBatch:
        pairs = [i for i in range(len(held) - 1) if held[i][0] == held[i + 1][0]]
        edited = [edited_text(held[i][2], held[i + 1][2]) for i in pairs]
        found = signatures([r[2] for r in held] + edited)
        own, after, changed = found[pairs], found[[i + 1 for i in pairs]], found[len(held):]
        return pa.RecordBatch.from_pydict({
            "doc_id": [held[i][1] for i in pairs],
            "n_chars": [len(held[i][2]) for i in pairs],
            "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
            "fingerprint": [x.tobytes().hex() for x in own],
            "edited_fingerprint": [x.tobytes().hex() for x in changed],
            "near_edited": (own == changed).mean(axis=1),
            "near_next": (own == after).mean(axis=1),
        }, schema=pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in (
            "edited_sha256", "fingerprint", "edited_fingerprint")), ("near_edited", pa.float64()), ("near_next", pa.float64())]))

    return rows.select("range_id", "doc_id", "text").mapInArrow(
        walk, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and measure how far an edit of half its text moves the fingerprint."""
    return fingerprint_documents(documents(spark, folder))
