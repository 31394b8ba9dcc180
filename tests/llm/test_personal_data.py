"""Personal data: patterns against plain ones, the tagger's gradient and held-out accuracy, choice of spans."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tiercast.llm import personal_data as pd
from tiercast.llm.tagger import KNOWN, Tagger

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    def good(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in match.split("."))
                or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15)

    return sorted((m.start(), k, m.end()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if good(k, m[0]))


def test_patterns_equal_plain_ones():
    rng = random.Random(2)
    parts = ["a.b", "@", "@", "x-1", ".", ".", "+", "4111 1111 1111 1111", "10", "255", "256", " ", " ", "-", "(", ")", "7", "٣", "é", "+1 (212) 555-0147", "000"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert pd.pattern_spans(text) == plain_spans(text), text
    assert pd.pattern_spans("1" * 1_000_000) == pd.pattern_spans("a" * 1_000_000 + "@") == []


def test_gradient_of_the_tagger():
    rng = np.random.default_rng(0)
    tagger = Tagger(2, hidden=5)
    weights = tagger.weights = {k: w.astype(float) for k, w in tagger.weights.items()}
    weights["follow"] = rng.normal(size=(5, 5))
    ids, labels = rng.integers(0, KNOWN, (3, 7)), rng.integers(0, 5, (3, 7))

    def loss():
        scores, total = tagger._read(ids)[0], 0
        for s, own in zip(scores, labels, strict=True):
            ahead = s[0]
            for x in s[1:]:
                ahead = np.log(np.exp(ahead[:, None] + weights["follow"]).sum(axis=0)) + x
            total += np.log(np.exp(ahead).sum()) - s[range(7), own].sum() - weights["follow"][own[:-1], own[1:]].sum()
        return total / 3

    slopes = tagger._gradient(ids, labels)
    for name, w in weights.items():
        for _ in range(5):
            at = tuple(rng.integers(0, n) for n in w.shape)
            at = (at[0], ids[0, at[2] % 7], at[2]) if name == "enter" else at
            old, sides = w[at], []
            for w[at] in (old + 1e-3, old - 1e-3):
                sides.append(loss())
            w[at] = old
            assert slopes[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-3, abs=1e-4)


def test_best_spans_have_the_highest_total():
    rng = random.Random(3)
    apart = lambda chosen: all(a[1] <= b[0] or b[1] <= a[0] for a, b in combinations(chosen, 2))
    for _ in range(200):
        spans = [(s := rng.randint(0, 20), s + rng.randint(1, 8), rng.randint(0, 3), float(rng.randint(1, 9))) for _ in range(rng.randint(0, 8))]
        found = pd.best_spans(spans)
        score = {(s, k, e): max(x[3] for x in spans if x[:3] == (s, e, k)) for s, e, k, _ in spans}
        want = max(sum(x[3] for x in c) for n in range(len(spans) + 1) for c in combinations(spans, n) if apart(c))
        assert sum(score[x] for x in found) == want and apart([(s, e) for s, _, e in found])


@pytest.fixture(scope="module")
def tagger(spark):
    return pd.fit_tagger(pd.training_texts(spark.read.parquet(f"{folder('sf0.01')}/documents.parquet")))


def test_held_out_spans_are_found(spark, tagger):
    texts = pd.training_texts(spark.read.parquet(f"{folder('sf0.001')}/documents.parquet"))
    ids, labels = pd.labelled_windows(texts, seed=1000)
    want = {(row, start) for row, start in zip(*np.nonzero(labels % 2 == 1))}
    found = {(row, s[0]) for row, spans in enumerate(tagger.spans(ids)) for s in spans}
    assert len(want & found) >= 0.9 * len(want) and len(want & found) >= 0.9 * len(found)


def test_spans_of_odd_rows(spark, tagger):
    # All addresses and numbers are made up.
    texts = [None, "", "plain words only", "write to jane.doe@example.org or jane.doe (at) example (dot) com, please", "\U0001f600 call +1 (212) 555-0147. " * 2000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = pd.find_personal_data(df, tagger).orderBy("doc_id").collect()
    for text, r in zip(texts, rows, strict=True):
        assert [(s.start, s.rank, s.end) for s in r.base_spans] == plain_spans(text or "")
        assert [s for s in r.spans if s in r.base_spans] == r.base_spans
    assert [texts[3][s.start:s.end] for s in rows[3].spans] == ["jane.doe@example.org", "jane.doe (at) example (dot) com"]
    assert [len(r.spans) for r in rows[:3]] == [0, 0, 0]
    assert pd.find_personal_data(df.limit(0), pd.fit_tagger(pd.training_texts(df.limit(0)))).count() == 0
    assert pd.find_personal_data(df, None).where(F.size("spans") != F.size("base_spans")).count() == 0
