"""Find secrets in texts with DataFrame functions only.

Three pattern kinds find what looks like a secret by its form: values assigned
to a telling name, access keys, and long runs of hexadecimal digits. A fourth
step looks for randomness: it slides a window over long candidate strings and
reports the stretch whose Shannon entropy is high for its character class.
Everything is a row-local expression, so a scan has no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.shared import documents, sha256_hex

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kind, pattern, and what a match must satisfy. Their order ranks spans that start together.
PATTERNS: list[tuple[str, str, Callable[[Column], Column]]] = [
    ("assign", ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 12),
    ("access", "AKIA[A-Z0-9]+", lambda m: F.length(m) >= 18),
    ("hex", "[0-9a-f]+", lambda m: F.length(m) >= 16),
]
#: Runs too short to count are skipped by the pattern itself where that finds the same matches.
FASTER = {"access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}

WINDOW = 20
#: Character classes: kind, alphabet, candidate strings, least entropy of a window in bits per character.
CLASSES = [
    ("entropy_hex", "0123456789ABCDEF", rf"(?<![A-Za-z0-9])[0-9A-F]{{{WINDOW},}}(?![A-Za-z0-9])", 3.0),
    ("entropy_base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
     rf"[A-Za-z0-9+/_-]{{{WINDOW},}}", 3.8),
]
#: Candidates that are no secrets: no digit or no letter, and UUIDs.
ALLOWED = r"^[^0-9]*$|^[^A-Za-z]*$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
#: What paths of plain words and numbers never have: a digit beside a letter, or other signs.
#: Java's patterns recurse for each repeat of a group, so none is repeated without a bound here.
MIXED = "[A-Za-z][0-9]|[0-9][A-Za-z]|[^A-Za-z0-9/_-]"
#: Words that mark a made-up key when they stand inside it, and plain words beside a key.
PLACEHOLDER, PLAIN_WORD = "(?i:example|sample|placeholder|x{6})", "^([A-Z]?[a-z]+|[A-Z]+)$"

SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _blocks(items: Column) -> Column:
    """Items in blocks of about the square root of their number."""
    size = F.ceil(F.sqrt(F.size(items))).cast("int")
    return F.transform(F.sequence(F.lit(1), F.size(items), size), lambda i: F.slice(items, i, size))


def _scan(items: Column, first: Column, step: Callable[[Column, Column], Column], state: str) -> Column:
    """Array of running states, one after each of one or more items.

    Items go in blocks, so that growing the result copies little even for
    texts with very many matches.
    """
    def block(done: Column, part: Column) -> Column:
        before = F.coalesce(F.element_at(F.try_element_at(done, F.lit(-1)), -1), first)
        run = F.aggregate(part, F.array(before).cast(f"array<{state}>"),
                          lambda a, x: F.concat(a, F.array(step(F.element_at(a, -1), x).cast(state))))
        return F.concat(done, F.array(run))

    done = F.aggregate(_let(items, _blocks), F.array().cast(f"array<array<{state}>>"), block)
    return F.flatten(F.transform(done, lambda r: F.slice(r, 2, F.size(r) - 1)))


def _located(text: Column, pattern: str, matches: Column) -> Column:
    """Start and end of every match, from the lengths of the texts between matches."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), F.transform(matches, lambda m: F.length(m)),
                       lambda gap, size: F.struct(gap.alias("gap"), size.alias("size")))
    return _scan(steps, F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")),
                 lambda s, x: F.struct((s["end"] + x["gap"]).alias("start"),
                                       (s["end"] + x["gap"] + x["size"]).alias("end")), "struct<start:int,end:int>")


def _random_stretch(candidate: Column, alphabet: str, least: float) -> Column:
    """First and last position (1-based, inclusive) covered by windows of high entropy.

    The window's character counts are kept up to date as it slides: each step
    changes the count of the character that enters and of the one that leaves,
    and with them the sum of c * log2(c) that gives the entropy.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("first"), F.lit(0).alias("last"))

    def slide(s: Column, step: Column) -> Column:
        i, enters, leaves = step["i"], step["enters"], step["leaves"]
        gone = F.when(leaves > 0, F.element_at(s["counts"], F.greatest(leaves, F.lit(1)))).otherwise(F.lit(0))
        had = F.element_at(s["counts"], enters) - (enters == leaves).cast("int")
        total = s["total"] - weight(gone) + weight(gone - 1) - weight(had) + weight(had + 1)
        high = (i >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= least)
        counts = F.transform(s["counts"], lambda c, k: c + (k + 1 == enters).cast("int") - (k + 1 == leaves).cast("int"))
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.when(high & (s["first"] == 0), i - WINDOW + 1).otherwise(s["first"]).alias("first"),
                        F.when(high, i).otherwise(s["last"]).alias("last"))

    codes = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(alphabet), c))
    steps = _let(codes, lambda codes: F.zip_with(
        codes, F.concat(F.array_repeat(F.lit(0), WINDOW), F.slice(codes, 1, F.size(codes) - WINDOW)),
        lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves"))))
    steps = F.transform(steps, lambda c, i: F.struct((i + 1).alias("i"), c["enters"].alias("enters"), c["leaves"].alias("leaves")))
    return F.aggregate(steps, start, slide, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def _is_allowed(candidate: Column) -> Column:
    """Whether a candidate is no secret by its form, or a made-up key.

    Placeholder words count where they stand inside the key: its longest part
    that is no plain word. Names beside a key, as in ``data/sample/<key>``, say
    nothing about it, nor does one made-up key about another.
    """
    parts = F.filter(F.split(candidate, "[^A-Za-z0-9]+"), lambda p: ~p.rlike(PLAIN_WORD))
    longest = F.array_max(F.transform(parts, lambda p: F.struct(F.length(p).alias("size"), p.rlike(PLACEHOLDER).alias("marked"))))
    other = F.exists(parts, lambda p: (F.length(p) >= WINDOW) & ~p.rlike(PLACEHOLDER))
    return candidate.rlike(ALLOWED) | ~candidate.rlike(MIXED) | (candidate.rlike(PLACEHOLDER) & F.coalesce(longest["marked"], F.lit(True)) & ~other)


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans`` to ``df``: arrays of (start, rank, end, kind).

    Positions count code points from 0, end exclusive. ``base_spans`` holds the
    pattern kinds; ``spans`` holds those and the stretches of high entropy.
    Both are sorted by start, then kind. Null and empty texts have no spans;
    columns of ``df`` with these two names are replaced.
    """
    kept = df.drop("base_spans", "spans").columns
    whole = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    found, parts = df, []
    for rank, (kind, pattern, good) in enumerate(PATTERNS):
        pattern = FASTER.get(kind, pattern)
        hits, spans = f"_hits_{kind}", f"_spans_{kind}"
        found = found.withColumn(hits, F.regexp_extract_all(whole, F.lit(pattern), F.lit(0)))
        placed = F.zip_with(F.col(hits), _located(whole, pattern, F.col(hits)), lambda m, p: F.struct(
            p["start"].alias("start"), F.lit(rank).alias("rank"), p["end"].alias("end"),
            F.lit(kind).alias("kind"), good(m).alias("good")))
        found = found.withColumn(spans, F.when(F.size(hits) > 0, F.transform(
            F.filter(placed, lambda s: s["good"]), lambda s: s.dropFields("good")).cast(f"array<{SPAN}>")).otherwise(none))
        parts.append(spans)
    found = found.withColumn("base_spans", F.array_sort(F.concat(*parts)))
    extra = []
    for rank, (kind, alphabet, pattern, least) in enumerate(CLASSES, len(PATTERNS)):
        hits, spans = f"_hits_{kind}", f"_spans_{kind}"
        found = found.withColumn(hits, F.regexp_extract_all(whole, F.lit(pattern), F.lit(0)))
        suspicious = F.exists(F.col(hits), lambda c: ~_is_allowed(c))
        placed = F.zip_with(F.col(hits), _located(whole, pattern, F.col(hits)), lambda c, p: F.struct(
            p["start"].alias("at"),
            F.when(~_is_allowed(c), _random_stretch(c, alphabet, least)).alias("window")))
        found = found.withColumn(spans, F.when(suspicious, F.transform(
            F.filter(placed, lambda s: s["window"]["last"] > 0),
            lambda s: F.struct(
                (s["at"] + s["window"]["first"] - 1).alias("start"), F.lit(rank).alias("rank"),
                (s["at"] + s["window"]["last"]).alias("end"), F.lit(kind).alias("kind"))).cast(f"array<{SPAN}>")).otherwise(none))
        extra.append(spans)
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", *extra))).select(*kept, "base_spans", "spans")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    reach = _scan(spans, F.lit(0), lambda end, s: F.greatest(end, s["end"]), "int")
    earlier = _let(reach, lambda r: F.concat(F.array(F.lit(0)), F.slice(r, 1, F.size(r) - 1)))
    cuts = F.zip_with(spans, earlier,
                      lambda s, before: F.struct(before.alias("from"), s["start"].alias("to"),
                                                 F.greatest(before, s["end"]).alias("end")))
    def block(state: Column, part: Column) -> Column:
        base, rest = F.element_at(part, 1)["from"], state["rest"]
        length = F.element_at(part, -1)["end"] - base
        chunk = F.substring(rest, F.lit(1), length)
        clean = F.concat_ws("", F.transform(part, lambda c: F.when(
            (c["to"] >= c["from"]), F.concat(F.substring(chunk, c["from"] - base + 1, c["to"] - c["from"]), F.lit(mark)))
            .otherwise(F.lit(""))))
        return F.struct(F.concat(state["done"], F.array(clean)).alias("done"),
                        F.substring(rest, length + 1, F.length(rest)).alias("rest"))

    start = F.struct(F.array().cast("array<string>").alias("done"), text.alias("rest"))
    clean = F.aggregate(_let(cuts, _blocks), start, block, lambda s: F.concat(F.concat_ws("", s["done"]), s["rest"]))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document for secrets: counts per pattern kind, a digest of their spans, and all spans."""
    found = find_secrets(documents(spark, folder))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        sha256_hex(_listed(F.col("base_spans"))).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
