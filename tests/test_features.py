"""Vocabulary, TF-IDF, chain features and level models against brute-force versions."""

import math
from collections import Counter

import numpy as np
import pytest
from tiercast.ml.vocabulary import  term_statistics, terms


def _brute_vocab(texts, max_terms=2000, min_df=4, max_df=0.9):
    df, count = Counter(), Counter()
    for found in texts:
        count.update(found)
        df.update(set(found))
    n = len(texts)
    kept = [t for t in df if min_df <= df[t] <= max_df * n]
    top = sorted(kept, key=lambda t: (-count[t], t))[:max_terms]
    vocab = sorted(top)
    return vocab, {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}


def test_repeated_terms_count_once_per_document(spark):
    docs = spark.createDataFrame([(1, "no no no yes"), (2, "yes no"), (2, "yes no"), (3, ""), (4, None)], "id int, text string")
    per_term, n_docs = term_statistics(docs, "id", "text")
    assert {r["term"]: (r["df"], r["count"]) for r in per_term.collect()} == {
        "no": (3, 5), "yes": (3, 3), "no no": (1, 2), "no yes": (1, 1), "yes no": (2, 2)}
    assert n_docs.first()["n"] == 5


def _dense(rows, size):
    x = np.zeros((len(rows), size))
    for i, r in enumerate(rows):
        for j, val in zip(r.indices, r.values):
            x[i, j] = val
    return x
