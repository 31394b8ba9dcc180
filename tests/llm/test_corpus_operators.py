"""Operators that compare, order or learn from documents, against brute force."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

import corpus_pipeline
from tests.conftest import folder
from tiercast.llm import decontaminate, fingerprints, quality, simhash, token_files, toxicity
from tiercast.llm.components import connected_components
from tiercast.llm.shared import documents, read_text, tokenizer_path
from tiercast.session import run_folder

SCHEMA = "doc_id long, text string"


def components(n, near):
    """Smallest member of every item's group."""
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if near(i, j) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_links_connect_like_all_pairs(spark):
    rng = np.random.default_rng(2)
    values = np.unique([int(b) ^ sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 5), replace=False))
                        for b in rng.integers(0, 1 << 63, 6) for _ in range(40)]).astype(np.uint64)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    want = components(len(values), lambda i, j: int(values[i] ^ values[j]).bit_count() <= 3)
    for tile in (8, 2048):  # groups cut into many tiles, and whole groups
        links = simhash.link_fingerprints(df, tile=tile).collect()
        at = {int(v): i for i, v in enumerate(values.view(np.int64))}
        pairs = {frozenset((at[r.a], at[r.b])) for r in links}
        assert components(len(values), lambda i, j: frozenset((i, j)) in pairs) == want


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base), (3, base + " tail"), (9, base.upper()), (7, None), (8, " \t"), (1, "other words here"), (1, "other words here"), (None, "x")]
    df = spark.createDataFrame([(*r, "z") for r in rows], SCHEMA + ", fp string")
    got = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect())
    assert got == Counter({(5, 3): 1, (3, 3): 1, (9, 3): 1, (7, 7): 1, (8, 7): 1, (1, 1): 2})
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 1 for i in range(1, 60)}


def test_fingerprints_estimate_generalised_jaccard():
    rng = random.Random(3)
    misses = []
    for _ in range(100):
        a = rng.choices(range(400), [1 / (i + 1) for i in range(400)], k=200)
        b = a[:rng.randint(0, 200)]
        b += rng.choices(range(400), k=200 - len(b))
        x, y = fingerprints.signatures([" ".join(map(str, t)) for t in (a, b)])
        a, b = Counter(a), Counter(b)
        misses.append((x == y).mean() - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(misses)) < 0.02 and np.std(misses) < 0.09


def test_every_document_meets_the_next_one(spark):
    rows = [(i * 7 - 50, None if i % 9 == 0 else f"text {i} " * (i % 5)) for i in range(60)]
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    texts = [t or "" for _, t in rows]
    for k, (doc_id, _) in enumerate(rows):
        edited = fingerprints.edited_text(texts[k], texts[(k + 1) % len(rows)])
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.fingerprint_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_token_files_round_trip(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Library.from_file(path)
    rows = [(i, None if i == 4 else f"Doc {i}!  It's\n\n number {i} <|endoftext|> " * (i * 40 % 700)) for i in range(40)]
    files = token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), read_text(path), run_folder(spark, "tokens"), end_id=0)
    at = 0
    for (doc_id, text), r in zip(rows, sorted(token_files.read_token_files(files).collect()), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(r) == (doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_edited_passages_are_found(spark):
    rng = random.Random(5)
    items = [(i, " ".join(f"w{rng.randint(0, 3000)}" for _ in range(rng.randint(15, 60)))) for i in range(60)] + [(99, "too short"), (98, None)]
    docs = []
    for i, text in items[:60]:
        words = text.split()
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, "before it " + " ".join(words) + " and after"))
    docs += [(200, None), (201, ""), (202, "too short"), (203, "w1 w2 w3 " * 30)]
    found = decontaminate.find_passages(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 0.9 * 60


@pytest.mark.parametrize("edits", ["add", "drop", "change", "add drop change"])
def test_passages_at_the_limit_are_found(edits):
    rng = random.Random(7)
    items = [(i, " ".join(f"w{rng.randint(0, 3000)}" for _ in range(rng.randint(8, 60)))) for i in range(200)]
    docs = []
    for _, text in items:
        words = text.split()
        for _ in range(len(words) // 5):
            at, edit = rng.randrange(1, len(words) - 1), rng.choice(edits.split())
            words[at:at + (edit != "add")] = [] if edit == "drop" else ["other"]
        docs.append("before it " + " ".join(words) + " and after" * 20)
    found = list(decontaminate.PassageIndex(items, 0.8).search(docs))
    assert all(text == item for text, item, _, _ in found) and len(found) >= 0.95 * 200
    # Words added after the first one can make a later run the closest.
    assert all(max(n, abs(first - 2)) <= len(items[i][1].split()) // 5 for _, i, n, first in found)


def test_items_of_all_sizes_follow_one_rule(spark, tmp_path):
    items = [(1, "What is two plus two?"), (2, "Yes"), (3, ""), (4, None), (5, "?!")]
    docs = [(10, "He asked: what is TWO plus two"), (11, "what is two plus three"), (12, "what is"), (13, "two, yes"), (14, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = decontaminate.contaminated_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(10, 1, 0, 1.0, 2), (11, 1, 1, 0.8, 0), (13, 2, 0, 1.0, 1)]
    df = documents(spark, str(tmp_path))
    left = [corpus_pipeline.drop_contaminated(spark, df, str(tmp_path), least_words=n).count() for n in (8, 2, 1)]
    assert left == [5, 3, 2]


def test_contaminated_rows_go_whatever_their_ids(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (7, f"see {item}"), (7, "clean"), (None, "clean"), (8, None)], SCHEMA)
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, left)) == Counter([(7, "clean"), (None, "clean"), (8, None)])


def test_blacked_out_rows_keep_their_other_columns(spark):
    docs = spark.createDataFrame([(1, "password=abcdefgh12345678", "mine", 3), (2, None, None, None)],  # made up
                                 SCHEMA + ", spans string, base_spans int")
    clean = corpus_pipeline.black_out_secrets(spark, docs, "")
    assert sorted(map(tuple, clean.collect())) == [(1, "[SECRET]", "mine", 3), (2, None, None, None)]


def test_passages_equal_an_exhaustive_search():
    rng = random.Random(8)
    items = [(i, " ".join(f"w{rng.randint(0, 60)}" for _ in range(rng.randint(5, 30)))) for i in range(40)]
    docs = []
    for _ in range(150):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, len(words) // 3)):
            at, edit = rng.randrange(len(words)), rng.choice(["add", "drop", "change"])
            words[at:at + (edit != "add")] = [] if edit == "drop" and len(words) > 1 else [f"w{rng.randint(0, 99)}"]
        docs.append(" ".join([*(f"w{rng.randint(0, 99)}" for _ in range(rng.randint(0, 9))), *words, *(f"w{rng.randint(0, 99)}" for _ in range(9))]))
    found = {(text, item): edits for text, item, edits, _ in decontaminate.PassageIndex(items, 0.8, 5).search(docs)}
    want = {}
    for t, doc in enumerate(docs):
        for i, (_, item) in enumerate(items):
            edits = min(decontaminate.edit_distances(item.split(), doc.split(), anywhere=True))
            if edits <= int(0.2 * len(item.split()) + 1e-9):
                want[t, i] = edits
    assert found.items() <= want.items() and len(found) >= 0.95 * len(want)


def test_edit_distance():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randint(1, 5) for _ in range(rng.randint(low, 70))] for low in (1, 0))
        assert decontaminate.edit_distance(a, b) == plain(a, b)


@pytest.mark.parametrize("job,label", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_held_out_recall_of_both_classes(spark, job, label):
    labels = spark.read.parquet(f"{folder('sf0.1')}/labels.parquet").select("doc_id", label)
    rows = job(spark, folder("sf0.1")).join(labels, "doc_id").where("held_out").collect()
    for wanted in (0, 1):
        assert np.mean([r.predicted == wanted for r in rows if r[label] == wanted]) >= 0.9


def test_models_without_labels_score_alike(spark):
    docs, labels = spark.createDataFrame([(1, "a"), (2, None)], SCHEMA), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    toxic = docs.select(toxicity.fit_toxicity(docs, labels).score(F.col("text")).alias("s")).collect()
    good = docs.select(quality.quality_score(spark, quality.fit_quality(docs, labels), F.col("text")).alias("s")).collect()
    assert [r.s for r in toxic] == [r.s for r in good] == [0.5, 0.5]


def test_one_row_of_each_group_of_copies_stays(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base), (3, base + " tail"), (3, base), (None, base), (None, "only null ids"), (None, "only null ids"), (8, "alone"), (8, "same id, other text")]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    assert Counter(r.doc_id for r in left) == Counter([3, None, 8, 8]) and len({r.text for r in left}) == 4


def test_stages_hand_long_texts_to_python_in_small_batches(spark):
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    given = spark.conf.get(size, None)
    spark.conf.unset(size)
    try:
        docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.col("id").cast("string"), F.lit(" word ")), 10_000).alias("text"))
        corpus_pipeline.drop_contaminated(spark, docs, folder("sf0.001"))

        @F.arrow_udf("long")
        def batch_bytes(texts: pa.Array) -> pa.Array:
            return pa.array([texts.nbytes] * len(texts), pa.int64())

        assert docs.coalesce(1).select(batch_bytes("text").alias("n")).agg(F.max("n")).first()[0] < 8 << 20
        spark.conf.set(size, "16m")
        corpus_pipeline.drop_contaminated(spark, docs, folder("sf0.001"))
        assert spark.conf.get(size) == "16m"
    finally:
        spark.conf.unset(size) if given is None else spark.conf.set(size, given)


def test_pipeline_stages(spark):
    docs = spark.read.parquet(f"{folder('sf0.001')}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, folder("sf0.001")), "test-stage")
        assert docs.columns == columns and 0.5 * before < docs.count() <= before, name
    assert decontaminate.find_passages(docs.select("doc_id", "text"), spark.read.parquet(f"{folder('sf0.001')}/benchmark.parquet")).count() == 0
    assert documents(spark, folder("sf0.001")).count() == before
