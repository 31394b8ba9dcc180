"""Text cleaning, reply splitting and tokens: worked examples per rule, and laws on whole tables."""

import re
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tiercast.functions import text as tx
from tiercast.ml.vocabulary import terms, tokens
from tiercast.operators.prepare import is_missing

RULES = tx.NoiseRules(support_vendor="Acme", phone_vendor="Brand")

#: One message per noise rule, in the rules' order; each fails if its rule is removed.
CONTENT = [
    ("AW fwd: invoice", "aw invoice"),
    ("pay[now]please", "pay now please"),
    ("acme support issue submit printer", "printer"),
    ("value null here nan", "value here"),
    ("from : bob subject : bill", "bob bill"),
    ("due in september again", "due in again"),
    ("due 3 oct again", "due again"),
    ("closed on friday night", "closed on night"),
    ("at 09:45 sharp", "at sharp"),
    ("write xxxxx@xxxx.com or *****(PHONE) soon", "write or soon"),
    ("dear user it broke", "it broke"),
    ("good morning team", "team"),
    ("thank you very kindly bye", "bye"),
    ("sent from my brand phone bye", "bye"),
    ("--- original message --- text", "text"),
    ("your customer support team wrote", "your wrote"),
    ("we apologize for the inconvenience caused", "caused"),
    ("order 12345x shipped", "order x shipped"),
    ("caf\u00e9 #latte!", "caf latte"),
]
#: Rules act in order, on whole words, ignoring case.
TOGETHER = [
    ("RE: [Urgent] Hello, I paid 12.50 on Monday 3 May", "urgent i paid on"),
    ("Hi there, thank you very much for your patience", "there for your patience"),
    ("Dear customer, caf\u00e9 r\u00e9sum\u00e9", "caf r sum"),
    ("mayor nancy said chill", "mayor nancy said chill"),
    ("tab\tand\r\nline", "tab and line"),
    ("\u017funday report: dotless \u0131 stays", "report dotless \u0131 stays"),
    (None, ""), ("", ""), (" \t ", ""),
]


def one(spark, raw, expression):
    return spark.createDataFrame([(raw,)], "t string").select(expression.alias("out")).first().out


@pytest.mark.parametrize("raw,expected", CONTENT + TOGETHER)
def test_content_rules(spark, raw, expected):
    assert one(spark, raw, tx.clean_content("t", RULES)) == expected


@pytest.mark.parametrize("raw,expected", [
    ("Fwd: [VIP] R\u00e9siliation #42", "vip r\u00e9siliation #42"), ("SV:  Two   spaces", "two spaces"), (None, ""), ("", "")])
def test_summary_rules(spark, raw, expected):
    assert one(spark, raw, tx.clean_summary("t")) == expected


@pytest.mark.parametrize("raw,expected", [
    ("Bye *****(PERSON) Customer Support team,", "Bye"), ("Bis bald *****(person) kundenservice", "Bis bald"), (" plain ", "plain"), (None, None)])
def test_sign_offs_are_removed(spark, raw, expected):
    assert one(spark, raw, tx.strip_boilerplate("t")) == expected


@pytest.mark.parametrize("raw,expected", [
    ("new On Tue, 3 March 2026 at 10:15, Bob Example wrote: old", ["new ", " old"]),
    ("new From : xxxxx@xxxx.com Sent : Tuesday, March 3, 2026 10:15 AM To: us Subject : old", ["new ", " old"]),
    ("new Re: older RE: oldest", ["new ", " older ", " oldest"]),
    ("new *****(PERSON) Support issue submit old", ["new ", " old"]),
    ("call me *****(PHONE) ", ["call me", ""]),
    ("no marker, re: in small letters", ["no marker, re: in small letters"]),
])
def test_reply_markers_cut(spark, raw, expected):
    assert list(one(spark, raw, tx.split_replies("t"))) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_laws_on_whole_tables(spark, scale):
    parts = [spark.read.parquet(f"{folder(scale)}/{t}.parquet").select("summary", "content")
             for t in ("store_interactions", "purchase_interactions", "inbound_messages")]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "summary", "content", tx.clean_content("content").alias("body"), tx.clean_summary("summary").alias("subject"),
        tx.scoring_text("summary", "content").alias("both")).collect()
    assert rows
    for r in rows:
        assert not re.search("[^a-z\u0131\u017f\u212a ]|  |^ | $", r.body)
        assert r.subject == " ".join(r.subject.split()) and "[" not in r.subject and "]" not in r.subject
        assert r.both == f"{r.subject} {r.body}".strip()


def test_fold_accents(spark):
    # The ligature, the superscript and accents fold; letters without a decomposition stay.
    df = spark.createDataFrame([("R\u00e9siliation",), ("\ufb01le\u00b2",), ("\u0142\u00f3d\u017a \u0111 \u00f8",), (None,)], "t string")
    got = [r.f for r in df.select(tx.fold_accents("t").alias("f")).collect()]
    assert got == ["Resiliation", "file2", "\u0142odz \u0111 \u00f8", None]


def test_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t ",), (" x ",)], "t string")
    assert [r.b for r in df.select(tx.is_blank("t").alias("b")).collect()] == [True, True, True, False]


@pytest.mark.parametrize("raw,expected", [
    ("D\u00e9j\u00e0 vu, a b-side x2", ["deja", "vu", "side", "x2"]), ("", []), ("one", ["one"])])
def test_tokens_and_pairs(spark, raw, expected):
    assert list(one(spark, raw, tokens("t"))) == expected
    pairs = [f"{a} {b}" for a, b in zip(expected, expected[1:])]
    assert list(one(spark, raw, terms("t"))) == expected + pairs


def test_trimming_takes_time_in_proportion_to_the_text(spark):
    # Made up for the test: a text with a very long gap.
    text = "a" + " " * 400_000 + "b"
    df = spark.createDataFrame([(f" {text}\n",)], "t string").repartition(1)
    start = time.monotonic()
    row = df.select(tx.strip_space(F.col("t")).alias("t"), is_missing(F.col("t")).alias("missing")).first()
    assert (row.t, row.missing) == (text, False)
    assert time.monotonic() - start < 20


def test_lower_cased_letters_that_equal_ascii_ones_still_match(spark):
    df = spark.createDataFrame([("Frıday ſunday Kı hiſ",)], "t string")
    assert df.select(tx.clean_content("t")).first()[0] == "kı hiſ"
