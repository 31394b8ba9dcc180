"""Phrases whose words occur together more often than chance, per language.

A phrase is frequent if enough suffixes of the texts begin with it. So every
word stands for the suffix that starts there, cut to the longest phrase. The
suffixes are dealt out by their leading words, in ranges, and each task sorts
its pointers by multikey three-way quicksort: the pointers equal to the pivot,
word after word, are the phrase's occurrences, and a partition with too few of
them is abandoned together with all longer phrases in it.

Equal suffixes are merged before they travel, and a range may end within the
suffixes of a frequent word or phrase, so none of these makes a large task.
Phrases that a range's borders cut are counted in parts, which are added up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.llm.shared import keep
from tiercast.session import read_table

LONGEST = 5
#: Bytes that end a piece of text; phrases never reach across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Stands for them among the words, as UTF-8 never has this byte.
BREAK = b"\xff"
TO_BREAK = bytes.maketrans(PIECE_ENDS, BREAK * len(PIECE_ENDS))
#: Words whose suffixes are merged at once, and suffixes in one range, about.
BLOCK, RANGE = 1_000_000, 2_000_000
#: A suffix is dealt by hashes of its first words, so many bits each.
ROUTED, BITS = 4, 15


def word_codes(batches, size: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Texts (columns: language, text) as numbers of words, 0 where a piece ends, in blocks of whole texts.

    Beside each block come its words by number, each after its language and a space.
    """
    def flush():
        names = [b""] * next(number)
        for language, own in known.items():
            for word, code in own.items():
                if code:
                    names[code] = language + b" " + word
        return names, np.concatenate(parts)

    known, number, parts, held = {}, count(1), [], 0
    for batch in batches:
        for language, text in zip(batch.column(0).cast(pa.binary()), batch.column(1).cast(pa.binary()), strict=True):
            language, text = language.as_py(), text.as_py()
            if language not in known:
                known[language] = defaultdict(number.__next__, {BREAK: 0})
            code, at = known[language].__getitem__, 0
            while at < len(text):  # a very long text becomes words bit by bit
                end = text.find(b" ", at + size)
                end = len(text) if end < 0 else end
                words = text[at:end].lower().translate(TO_BREAK).replace(BREAK, b" \xff ").split()
                parts.append(np.fromiter(map(code, words), np.int32, len(words)))
                held += len(words)
                at = end
            parts.append(np.zeros(1, np.int32))
            if held >= size:
                yield flush()
                known, number, parts, held = {}, count(1), [], 0
    if parts:
        yield flush()


def suffixes(codes: np.ndarray, start: int, size: int) -> np.ndarray:
    """One row for each word from ``start`` on: it and the words after it in its piece, then zeros."""
    part = np.concatenate([codes[start:start + size + LONGEST - 1], np.zeros(LONGEST - 1, np.int32)])
    n = min(size, len(codes) - start)
    rows = np.empty((n, LONGEST), np.int32)
    rows[:, 0] = part[:n]
    for k in range(1, LONGEST):
        rows[:, k] = np.where(rows[:, k - 1] > 0, part[k:k + n], 0)
    return rows[rows[:, 0] > 0]


def merged(rows: np.ndarray, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows, and how often each occurs."""
    bits = max(1, int(largest).bit_length())
    keys = []
    for k in range(0, LONGEST, 63 // bits):
        key = np.zeros(len(rows), np.int64)
        for column in rows.T[k:k + 63 // bits]:
            key = key << bits | column
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(new)
    return rows[order[starts]], np.diff(np.append(starts, len(rows)))


def route_marks(names: list[bytes]) -> np.ndarray:
    """The bits that each word adds to the route of a suffix."""
    return np.array([zlib.crc32(name) & (1 << BITS) - 1 if name else 0 for name in names], np.int64)


def routes(rows: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where suffixes go: those with equal leading words lie next to each other."""
    route = np.zeros(len(rows), np.int64)
    for k in range(ROUTED):
        route = route << BITS | marks[rows[:, k]]
    return route


def range_borders(texts: DataFrame, size: int = RANGE, sample: int = 20_000, step: int = 20) -> list[int]:
    """Routes that cut all suffixes into ranges of about ``size``, estimated from about ``sample`` texts.

    The estimate decides only which task counts what, never what is counted.
    """
    def look(batches):
        for names, codes in word_codes(batches, BLOCK):
            for at in range(0, len(codes), BLOCK):
                yield pa.RecordBatch.from_arrays([pa.array(routes(suffixes(codes, at, BLOCK), route_marks(names))[::step])], ["route"])

    rows = texts.count()
    share = min(1.0, sample / max(rows, 1))
    seen = texts.sample(share, seed=1).mapInArrow(look, "route long").persist()
    ranges = max(texts.sparkSession.sparkContext.defaultParallelism, int(seen.count() * step / share / size) + 1)
    cuts = seen.agg(F.percentile_approx("route", [i / ranges for i in range(1, ranges)] or [0.5], max(10_000, 20 * ranges))).first()[0]
    seen.unpersist()
    return sorted(set(cuts or []))


def deal(batches, borders: np.ndarray, block: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Merged suffixes of each range: its number, how many suffixes and bytes follow, and these bytes, compressed.

    They hold the suffixes as columns of word numbers, their counts, and the words.
    """
    for names, codes in word_codes(batches, block):
        marks = route_marks(names)
        for at in range(0, len(codes), block):
            rows, sizes = merged(suffixes(codes, at, block), len(names))
            home = np.searchsorted(borders, routes(rows, marks), side="right")
            order = np.argsort(home, kind="stable")
            ends = np.cumsum(np.bincount(home, minlength=len(borders) + 1))
            for k in np.unique(home).tolist():
                own = order[ends[k - 1] if k else 0:ends[k]]
                used = np.zeros(len(names), bool)
                used[rows[own]] = True
                used[0] = True
                number = (np.cumsum(used) - 1).astype(np.int32)
                numbers = np.vstack([number[rows[own].T], sizes[own].astype(np.int32)])
                content = numbers.tobytes() + BREAK.join(names[i] for i in np.flatnonzero(used))
                yield pa.RecordBatch.from_arrays([
                    pa.array([k], pa.int32()), pa.array([len(own)], pa.int32()), pa.array([len(content)], pa.int64()),
                    pa.array([pa.compress(content, "zstd", asbytes=True)], pa.binary())], ["range_id", "n", "size", "content"])


def frequent_prefixes(columns: np.ndarray, sizes: np.ndarray, least: int, cut: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Multikey three-way quicksort of pointers to suffixes: every prefix that occurs ``least`` times, and how often.

    ``cut`` tells for each suffix how many of its leading words also lead
    suffixes elsewhere; these prefixes are reported however rare they are here.
    """
    todo = [(np.arange(len(sizes)), ())]
    while todo:
        pointers, prefix = todo.pop()
        depth = len(prefix)
        words = columns[depth][pointers]
        few = np.sort(words[::len(words) // 9 + 1])
        pivot = few[len(few) // 2]
        for is_equal, part in ((False, words < pivot), (False, words > pivot), (True, words == pivot)):
            own = pointers[part]
            if is_equal and not pivot or not len(own):
                continue  # the suffixes end here
            size = int(sizes[own].sum())
            if size < least and not (cut[own] > depth).any():
                continue
            if not is_equal:
                todo.append((own, prefix))
                continue
            yield (*prefix, int(pivot)), size
            if depth + 1 < LONGEST:
                todo.append((own, (*prefix, int(pivot))))


def count_range(batches, borders: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    """Counts of the frequent phrases in each range of a task, and of all words per language as the empty phrase."""
    ranges = defaultdict(list)
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            k, n, size, content = (x.as_py() for x in row)
            ranges[k].append((n, size, content))
    for k in list(ranges):
        known: dict[bytes, int] = {}
        own, at = ranges.pop(k), 0
        columns = np.empty((LONGEST, sum(n for n, _, _ in own)), np.int32)
        sizes = np.empty(columns.shape[1], np.int64)
        while own:
            n, size, content = own.pop()
            content = pa.decompress(content, size, "zstd", asbytes=True)
            part = np.frombuffer(content, np.int32, n * (LONGEST + 1)).reshape(-1, n)
            number = np.array([known.setdefault(w, len(known)) for w in content[part.nbytes:].split(BREAK)], np.int32)
            columns[:, at:at + n], sizes[at:at + n] = number[part[:-1]], part[-1]
            at += n
        rows, names = columns.T, list(known)
        # A prefix is whole here if all routes that begin like its own are.
        route, cut = routes(rows, route_marks(names)), np.zeros(len(rows), np.int8)
        low, high = borders[k - 1] if k else 0, borders[k] if k < len(borders) else 1 << ROUTED * BITS
        for depth in range(1, ROUTED):
            rest = (ROUTED - depth) * BITS
            first = route >> rest << rest
            cut[(first < low) | (first + (1 << rest) > high)] = depth
        total = defaultdict(int)
        for name, n in zip(names, np.bincount(rows[:, 0], sizes, len(names)).tolist(), strict=True):
            total[name.rpartition(b" ")[0]] += int(n)
        found = [(language, b"", 0, n) for language, n in total.items() if n]
        for prefix, n in frequent_prefixes(columns, sizes, least, cut):
            words = [names[i].rpartition(b" ") for i in prefix]
            found.append((words[0][0], b" ".join(w[2] for w in words), len(prefix), n))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary()).cast(pa.string()) if i < 2 else pa.array(c, pa.int64())
             for i, c in enumerate(zip(*found, strict=True))], ["lang", "phrase", "n_words", "n"])


def phrase_counts(df: DataFrame, least: int = 100, lang: str = "lang", text: str = "text",
                  block: int = BLOCK, size: int = RANGE) -> DataFrame:
    """Phrases of one to five words that occur ``least`` times in a language: lang, phrase, n_words, n.

    The empty phrase stands for all words of a language. Letters A to Z are
    lower-cased. Null languages count as 'und', null texts as empty. Tasks merge
    the suffixes of ``block`` words at a time and count about ``size`` of them.
    """
    texts = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    borders = np.array(range_borders(texts, size), np.int64)
    dealt = texts.mapInArrow(lambda b: deal(b, borders, block), "range_id int, n int, size long, content binary")
    parts = (dealt.repartitionById(len(borders) + 1, F.col("range_id"))
             .mapInArrow(lambda b: count_range(b, borders, least), "lang string, phrase string, n_words long, n long"))
    return parts.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("n_words") == 0))


def collocations(df: DataFrame, least: int = 100, top: int = 2000, covered: int = 100, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than chance would have it.

    A phrase of two to five words that occurs a >= ``least`` times is cut in two
    in every way. With l and r the counts of its parts and n all words of the
    language, a cut scores 1000 * a * n / (l * r), rounded down, and the lowest
    cut counts, the earliest of equal ones. A phrase inside a longer one that
    has at least ``covered`` percent of its occurrences is left out. Columns:
    lang, rank, phrase, a, l, r, n, score.
    """
    counts = keep(phrase_counts(df, least, lang, text), "phrases")
    phrases = counts.where("n_words > 1").select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))
    join = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    n_words = F.size("words")

    # A longer phrase that covers one at some distance also covers it through the lengths between.
    longer = phrases.where(n_words > 2).select(
        "lang", "a", F.explode(F.array(join(1, n_words - 1), join(2, n_words - 1))).alias("phrase"))
    covering = longer.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    whole = (phrases.join(covering, ["lang", "phrase"], "left")
             .where(F.col("most").isNull() | (100 * F.col("most") < covered * F.col("a"))))

    cuts = (whole.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), n_words - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", join(1, F.col("k")).alias("first"), join(F.col("k") + 1, LONGEST).alias("rest")))
    parts = counts.where(F.col("n_words").between(1, LONGEST - 1))
    totals = counts.where("n_words = 0").select("lang", "n")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(totals, "lang")
              # Decimals of 38 digits hold every product.
              .withColumn("score", F.expr("(cast(1000 as decimal(38, 0)) * a * n) div (cast(l as decimal(38, 0)) * r)")))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
