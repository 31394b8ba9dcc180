"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the usual notations. A character-level tagger, trained on
labelled windows of the corpus, adds what they miss, such as "name (at) host
dot com" or a phone number without its plus sign. It reads overlapping windows
around every digit and spelled-out sign; where spans from different windows
overlap, those with the highest total score over the whole text stay.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.shared import documents, sha256_hex, slices
from tiercast.llm.tagger import PAD, Tagger, character_ids

Span = tuple[int, int, int]  # start, rank of the kind, end

KINDS = ("email", "ip", "card", "phone")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: An address is sought from its @ sign, backwards over these.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Matches start where digits do; that finds the same ones and keeps long runs of digits linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Windows of the tagger, and how far each reaches into the next: the longest span it can add.
WINDOW, OVERLAP = 96, 48
#: Characters of a window to learn from.
LEARNT = 64
#: What no personal data of these kinds goes without.
SIGNS = re.compile(r"[0-9@]|(?i:\b(?:at|dot)\b)")
#: Spelled-out addresses: one word, an at sign, and words with dots between them.
SPELLED = re.compile(r"[\w.%+-]+[^\w@]*(?:@|\bat\b)\W*[\w-]+(?:\W*(?:\.|\bdot\b)\W*[\w-]+)+", re.I)
#: Pieces of text that the tagger learns from, at most, and windows made of them: it sees each piece again with other values.
SAMPLE, WINDOWS = 1_500, 18_000


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a match can belong to its kind, by its digits or, for e-mail addresses, its parts."""
    digits = _digits(text)
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return bool(SPELLED.fullmatch(text)) if kind == "email" else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, sorted by start, then kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at) if start < at else None
        if host:
            end = host.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for rank, pattern in enumerate((ADDRESS, CARD, PHONE), 1):
        found += [(m.start(), rank, m.end()) for m in pattern.finditer(text) if is_valid(KINDS[rank], m[0])]
    return sorted(found)


# ---------------------------------------------------------------- training windows

def made_up(kind: int, rng: random.Random) -> str:
    """An invented value of a kind, in a usual or an unusual notation."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda low, high: "".join(rng.choices("etaoinshrdlucmfwypvbgkjqxz", range(27, 1, -1), k=rng.randint(low, high)))
    if kind == 0:
        name = rng.choice([word(2, 9), f"{word(1, 8)}{rng.choice('._-')}{word(2, 9)}", f"{word(2, 8)}{rng.choice(['.', ''])}{digits(2)}"])
        at = rng.choice(["@", "@", " @ ", " at ", " AT ", "(at)", " (at) ", "[at]", " [at] ", "{at}"])
        dot = rng.choice([".", "."] if at == "@" else [".", " dot ", " dot ", "(dot)", " (dot) ", "[dot]", " [dot] ", " DOT "])
        host = [word(3, 9) + rng.choice(["", "", digits(1)]), rng.choice(["com", "org", "net", "de", "fr", "es", "io", "co", "info", "edu"])]
        value = name + at + dot.join([word(2, 5), *host] if rng.random() < 0.3 else host)
        return value.upper() if rng.random() < 0.1 else value
    if kind == 1:
        return rng.choice([".", ".", "[.]", "(.)", " . "]).join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == 2:
        return rng.choice(["", "", " ", "-", ".", "/", " - ", "_"]).join(digits(4) for _ in range(4))
    a, b, c = digits(3), digits(3), digits(4)
    return rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"({a}) {b} {c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"1-{a}-{b}-{c}", f"1 ({a}) {b}-{c}",
                       f"+{digits(2)} {a} {b}{c}", f"00{digits(2)} {a} {b}{c}", f"0{a} {b}{c}", f"0{digits(2)} / {b} {c}"])


def _harmless(rng: random.Random) -> str:
    """Numbers and words that look a little like personal data."""
    n = rng.randint
    return rng.choice([
        f"{n(1900, 2040)}-{n(1, 12):02}-{n(1, 28):02}", f"{n(1, 28)}.{n(1, 12)}.{n(1900, 2040)}", f"{n(0, 23)}:{n(0, 59):02}:{n(0, 59):02}",
        f"version {n(1, 9)}.{n(0, 20)}.{n(0, 9)}", f"{n(1, 999)},{n(0, 999):03},{n(0, 999):03}", f"${n(1, 9999)}.{n(0, 99):02}", f"{n(1, 900)}-{n(1, 999)}",
        f"token {n(1 << 60, 1 << 64):x}{n(1 << 60, 1 << 64):x}", f'"{n(0, 1 << 160):040x}"', f"{n(0, 1 << 64):016X}", f"{n(0, 1 << 128):x}.", f"({n(1900, 2030)})", str(n(0, 10**n(1, 8))), f"at {n(1, 12)} o'clock", "at the dot", "look at it",
        f"section {n(1, 20)}.{n(1, 20)}", f"{n(1, 99)} %", "meet at home", "a dot here", "@ home"])


def labelled_windows(texts: list[str], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Character ids and labels of windows cut from ``texts``.

    Values that the patterns find there are replaced by invented ones in all
    notations, and most texts without values get one, so that the tagger learns
    the notations and not the values. More values and harmless numbers join them.
    """
    rng = random.Random(seed)
    ids, labels = np.full((len(texts), LEARNT), PAD, np.int8), np.zeros((len(texts), LEARNT), np.int64)
    for row, text in enumerate(texts):
        parts, at = [], 0
        for start, kind, end in pattern_spans(text):
            if start >= at:
                kind = rng.choice((kind, 0, *range(len(KINDS))))
                parts += [(text[at:start], None), (made_up(kind, rng), kind)]
                at = end
        parts.append((text[at:], None))
        gap = text.find(" ", len(text) // 2)
        if len(parts) == 1 and gap >= 0 and rng.random() < 0.7:
            kind = rng.choice((0, *range(len(KINDS))))
            parts = [(text[:gap + 1], None), (made_up(kind, rng), kind), (text[gap:], None)]
        for _ in range(rng.randint(0, 2)):
            where = rng.choice([i for i, (_, kind) in enumerate(parts) if kind is None])
            plain = parts[where][0]
            gap = plain.find(" ", rng.randint(0, len(plain)))
            if gap >= 0:
                kind = rng.randrange(len(KINDS)) if rng.random() < 0.4 else None
                value = _harmless(rng) if kind is None else made_up(kind, rng)
                parts[where:where + 1] = [(plain[:gap + 1], None), (value, kind), (plain[gap:], None)]
        marks = np.concatenate([np.zeros(len(p), np.int64) if kind is None else np.array([2 * kind + 1] + [2 * kind + 2] * (len(p) - 1))
                                for p, kind in parts])
        text = "".join(p for p, _ in parts)
        # A window may cut a span; one that it enters midway is no span to it.
        middle = int(np.argmax(marks > 0)) if marks.any() else len(text) // 2
        start = max(0, middle - rng.randint(0, LEARNT - 10))
        own = marks[start:start + LEARNT].copy()
        first = 0
        while first < len(own) and own[first] and own[first] % 2 == 0:
            own[first] = 0
            first += 1
        ids[row, :len(own)], labels[row, :len(own)] = character_ids(text[start:start + LEARNT]), own
    return ids, labels


def training_texts(df: DataFrame, sample: int = SAMPLE, text: str = "text") -> list[str]:
    """Surroundings of values that the patterns find, and of a sign elsewhere in each text.

    At most ``sample`` different ones are chosen by hash over all of ``df``.
    """
    def look(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                found = []
                for t in part:
                    if SIGNS.search(t):
                        spans = [s for s in pattern_spans(t) if s[2] - s[0] <= OVERLAP]
                        free = next((m for m in SIGNS.finditer(t) if not any(s[0] <= m.start() < s[2] for s in spans[:100])), None)
                        around = [(s[0], s[2]) for s in spans] + ([free.span()] if free else [])
                        found += [t[max(0, start - WINDOW):end + WINDOW] for start, end in around]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["piece"])

    pieces = df.select(text).mapInArrow(look, "piece string")
    return [r["piece"] for r in pieces.distinct().orderBy(F.xxhash64("piece"), "piece").limit(sample).collect()]


def fit_tagger(texts: list[str]) -> Tagger | None:
    """A tagger that knows the surroundings in ``texts``; None if there are none."""
    if not texts:
        return None
    windows = [labelled_windows(texts, seed) for seed in range(-(-WINDOWS // len(texts)))]
    return Tagger(len(KINDS)).fit(*(np.concatenate(x) for x in zip(*windows, strict=True)))


# ---------------------------------------------------------------- search

def window_starts(text: str) -> Iterator[int]:
    """Overlapping windows that cover every sign of personal data, with room around it."""
    start = None
    for m in SIGNS.finditer(text):
        if start is None or m.start() + OVERLAP > start + WINDOW:
            low = max(0, m.start() - OVERLAP)
            start = low if start is None or low > start + WINDOW - OVERLAP else start + WINDOW - OVERLAP
            yield start
            while m.start() + OVERLAP > start + WINDOW:
                start += WINDOW - OVERLAP
                yield start


def best_spans(spans: list[tuple[int, int, int, float]]) -> list[Span]:
    """The spans (start, end, kind, score) with the highest total score of which no two overlap."""
    spans = sorted(set(spans), key=lambda s: (s[1], s))
    ends, best, taken = [s[1] for s in spans], [0.0], []
    for i, (start, _, _, score) in enumerate(spans):
        before = bisect_right(ends, start, 0, i)
        taken.append(before if best[before] + score > best[i] else None)
        best.append(max(best[i], best[before] + score))
    out, i = [], len(spans)
    while i:
        if taken[i - 1] is None:
            i -= 1
        else:
            start, end, kind, _ = spans[i - 1]
            out.append((start, kind, end))
            i = taken[i - 1]
    return out[::-1]


def tagged_spans(tagger: Tagger, texts: list[str], at_once: int = 512) -> list[list[Span]]:
    """What the tagger finds in each text, checked and without overlaps."""
    places = [(i, start) for i, text in enumerate(texts) for start in window_starts(text)]
    found: list[list] = [[] for _ in texts]
    for at in range(0, len(places), at_once):
        own = places[at:at + at_once]
        ids = np.full((len(own), WINDOW), PAD, np.int8)
        for row, (i, start) in enumerate(own):
            piece = character_ids(texts[i][start:start + WINDOW])
            ids[row, :len(piece)] = piece
        for (i, start), spans in zip(own, tagger.spans(ids), strict=True):
            size = len(texts[i])
            for first, end, kind, score in spans:
                # A span at a window's edge may be cut; the next window has it whole.
                is_cut = first == 0 and start > 0 or end == WINDOW and start + end < size
                first, end = start + first, min(start + end, size)
                is_whole = not texts[i][max(0, first - 1):first].isalnum() and not texts[i][end:end + 1].isalnum()
                if is_whole and not is_cut and score > 0 and is_valid(KINDS[kind], texts[i][first:end]):
                    found[i].append((first, end, kind, round(score, 3)))
    return [best_spans(spans) for spans in found]


def find_personal_data(df: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans`` to ``df``: arrays of (start, rank, end, kind), sorted by start, then kind.

    Positions count code points from 0, end exclusive. ``base_spans`` holds what
    the patterns find; ``spans`` holds that and what the tagger adds beside it.
    Null and empty texts have none; columns of ``df`` with these names are replaced.
    """
    span = "array<struct<start:int,rank:int,end:int,kind:string>>"
    shared = df.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf(f"struct<base_spans:{span},spans:{span}>")
    def search(column: pa.Array) -> pa.Array:
        rows = []
        for part in slices(column):
            signed = [t if SIGNS.search(t) else "" for t in part]
            base = [pattern_spans(t) for t in signed]
            added = tagged_spans(shared.value, signed) if shared.value else [[] for _ in part]
            for own, more in zip(base, added, strict=True):
                reach = np.maximum.accumulate([0, *(s[2] for s in own)]).tolist()
                starts = [s[0] for s in own]
                # No base span that starts before the new one's end may reach beyond its start.
                free = [s for s in more if reach[bisect_right(starts, s[2] - 1)] <= s[0]]
                listed = lambda spans: [{"start": s, "rank": k, "end": e, "kind": KINDS[k]} for s, k, e in spans]
                rows.append({"base_spans": listed(own), "spans": listed(sorted(own + free))})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        return pa.array(rows, pa.struct([("base_spans", kind), ("spans", kind)]))

    kept = df.drop("base_spans", "spans").columns
    return df.select(*kept, search(F.col(text)).alias("_found")).select(*kept, "_found.base_spans", "_found.spans")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Search every document: counts per kind of what patterns find, a digest of these spans, and all spans."""
    docs = documents(spark, folder)
    found = find_personal_data(docs, fit_tagger(training_texts(docs)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        sha256_hex(listed("base_spans")).alias("base_sha256"), listed("spans").alias("spans"))
