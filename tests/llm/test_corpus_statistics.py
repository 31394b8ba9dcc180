"""Operators that count over all documents, against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from functools import partial

import pytest

from tiercast.llm import phrases, resample

SCHEMA = "doc_id long, text string"


def plain_draw(docs, target, percent=25, least=20):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        both = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in both]

    found = {i: features(text) for i, text in docs}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in features(text)[1])
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for i, (n_words, f) in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in f]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= least))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(order[:len(order) * percent // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_draw_equals_a_plain_one(spark):
    rng = random.Random(4)
    words = ["Alpha", "beta", "gämma", "DELTA9", "épsilon", "ÉTÉ", "x", "don't", "a_b", "中文"] + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " .,;\x00"), (1003, "long " * 50_000), (1004, docs[3][1]), (-5, docs[3][1])]
    target = [" ".join(rng.choices(words[:12], k=40)) for _ in range(20)] + [None]
    df = spark.createDataFrame([(*d, 0) for d in docs], SCHEMA + ", rank int").repartition(5)
    got = resample.resample(df, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:4]) == plain_draw(docs, target)


def test_draw_from_empty_tables_and_odd_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample.resample(none, none).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    twice = resample.resample(spark.createDataFrame([(None, text), (1, text), (1, text), (None, None)], SCHEMA), none, percent=100)
    assert sorted((r["rank"] or 0, r.n_features) for r in twice.collect()) == [(0, 0), (1, 59), (2, 59), (3, 59)]


def plain_collocations(docs, least, top, covered):
    found, total = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    key = lang, tuple(words[i:i + size])
                    found[key] = found.get(key, 0) + 1
    often = {k: n for k, n in found.items() if len(k[1]) > 1 and n >= least}
    hidden = {(lang, w[i:i + size]) for (lang, w), n in often.items() for size in range(2, len(w))
              for i in range(len(w) - size + 1) if 100 * n >= covered * often[lang, w[i:i + size]]}
    rows = {}
    for (lang, w), a in often.items():
        if (lang, w) not in hidden:
            n = total[lang]
            cuts = [(1000 * a * n // (found[lang, w[:k]] * found[lang, w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            rows.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), found[lang, w[:k]], found[lang, w[k:]], n))
    return sorted((lang, i, p.decode(), -a, l, r, n, -s) for lang, own in rows.items()
                  for i, (s, a, p, l, r, n) in enumerate(sorted(own)[:top], 1))


@pytest.mark.parametrize("covered", [100, 60])
def test_collocations_equal_plain_counts(spark, monkeypatch, covered):
    # Texts are cut into many blocks, and few suffixes fill a range.
    monkeypatch.setattr(phrases, "phrase_counts", partial(phrases.phrase_counts, block=700, size=500))
    rng = random.Random(6)
    words = ["The", "of", "été", "ÉTÉ", "don't", "\x1c", "中文"] + [f"w{i}" for i in range(20)]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(rng.choice(["en", "de x", None, ""]), "".join(w + rng.choice([" ", " ", "\t", "  ", ". ", "\n"]) for w in rng.choices(words, weights, k=rng.randint(0, 80))))
            for _ in range(300)]
    docs += [("en", "a copied line of many words that repeats everywhere")] * 60 + [("en", None), ("en", ""), ("en", " ,."), ("en", "the " * 3000)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "lang string, text string, phrase string").repartition(4)
    got = phrases.collocations(df, least=12, top=50, covered=covered)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(docs, 12, 50, covered)
    assert phrases.collocations(df.limit(0)).count() == 0
