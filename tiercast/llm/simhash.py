"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other link their documents, exactly:
two fingerprints that differ in at most r bits agree on some choice of
``blocks - r`` out of ``blocks`` bit blocks, so comparing all fingerprints that
share such a choice finds every pair. Those groups are cut into tiles by bit
count, tile pairs whose bit counts differ beyond the radius are never formed,
and each tile pair is compared with NumPy exclusive-or and bit counts.

Equal fingerprints are merged before anything is compared, and a tile pair
reports a spanning forest of its links, never all its pairs; a large group of
copies therefore costs no more than its distinct fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.components import connected_components
from tiercast.llm.shared import documents, keep, slices

#: Fingerprints in one tile; a task compares at most two tiles with each other.
TILE = 2048
BLOCKS = 5
SEED = 42


def _fingerprint(text: str, words: int) -> int:
    """Bits set in over half the hashes of the text's word shingles, repeats included."""
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    digest = xxhash.xxh64_intdigest
    width = min(words, len(found))
    join = b" ".join
    ones, n = np.zeros(64, dtype=np.int64), len(found) - width + 1
    for at in range(0, n, 65536):
        part = found[at:at + 65536 + width - 1]
        shingles = zip(*(part[i:] for i in range(width)), strict=False)
        hashes = np.array([digest(join(s), SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of a text as a 64-bit integer.

    Words are runs without ASCII white space, with A-Z lower-cased. A text
    shorter than one shingle counts as one shingle; null and blank texts have 0.
    """
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        out = [_fingerprint(t, words) for run in slices(texts) for t in run]
        return pa.array(np.array(out, dtype=np.uint64).view(np.int64))

    return compute(text)


def _forest(values: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that connect ``values`` just as all pairs within ``radius`` would."""
    left, right = [], []
    rest = np.arange(len(values))
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(values[rest] ^ values[at]) <= radius
            if near.any():
                reached = rest[near]
                left += [at] * len(reached)
                right += reached.tolist()
                frontier += reached.tolist()
                rest = rest[~near]
    return left, right


def _compare(batches, radius: int):
    """Links within each run of rows that have the same ``tile``; runs may span batches."""
    def links(tiles: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1]])) if len(tiles) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(tiles)))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= radius]
        left, right = [values[two]], [values[two + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            own = values[start:start + size]
            a, b = _forest(own, radius)
            left.append(own[a])
            right.append(own[b])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)], ["a", "b"])

    tiles, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch.column("tile").to_numpy()])
        values = np.concatenate([values, batch.column("fp").to_numpy().view(np.uint64)])
        if len(tiles):
            whole = int(np.searchsorted(tiles, tiles[-1], side="left"))  # the last run may go on
            yield links(tiles[:whole], values[:whole])
            tiles, values = tiles[whole:], values[whole:]
    yield links(tiles, values)


def link_fingerprints(fingerprints: DataFrame, radius: int = 3, blocks: int = BLOCKS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``fp``) within ``radius`` bits.

    The links join the same fingerprints into the same groups as all pairs
    within the radius do, without listing those pairs.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = fingerprints.select(
        "fp", F.bit_count("fp").alias("ones"),
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "key"))
    counts = (keyed.groupBy("choice", "key", "ones").count()
              .groupBy("choice", "key").agg(F.sum("count").alias("n"), F.collect_list(F.struct("ones", "count")).alias("sizes"))
              .where("n > 1"))
    joined = keyed.join(counts, ["choice", "key"])
    # A group of one tile stays whole. A larger one has tiles for each bit count; a row goes
    # to the tile pairs in which its tile meets one whose bit count is within the radius.
    tiles_of = lambda s: F.ceil(s["count"] / tile).cast("int")
    own = F.element_at(F.filter("sizes", lambda s: s["ones"] == F.col("ones")), 1)
    mine = F.struct(F.col("ones").alias("ones"), F.pmod(F.xxhash64("fp"), tiles_of(own)).cast("int").alias("part"))
    others = F.flatten(F.transform(
        F.filter("sizes", lambda s: F.abs(s["ones"] - F.col("ones")) <= radius),
        lambda s: F.transform(F.sequence(F.lit(0), tiles_of(s) - 1), lambda i: F.struct(s["ones"].alias("ones"), i.alias("part")))))
    pairs = F.transform(others, lambda o: F.xxhash64("choice", "key", F.least(o, F.col("mine")), F.greatest(o, F.col("mine"))))
    whole = F.array(F.xxhash64("choice", "key"))
    dealt = (joined.withColumn("mine", mine)
             .select("fp", F.explode(F.when(F.col("n") <= tile, whole).otherwise(pairs)).alias("tile")))
    return (dealt.repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(lambda batches: _compare(batches, radius), "a long, b long"))


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` (fingerprint) and ``component_id``.

    ``component_id`` is the smallest id that a chain of links reaches, the
    document itself included. Documents without words share fingerprint 0 and
    link like any others. Rows with a null id are no documents and are left out;
    a repeated id comes back as often as it went in.
    """
    marked = keep(df.where(F.col(doc_id).isNotNull())
                  .select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words).alias("fp")), "simhash")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = keep(link_fingerprints(distinct.select("fp"), radius).distinct(), "simhash-links")
    # Groups are named after fingerprints first, then after the smallest document id in them.
    groups = connected_components(links)
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("group", F.coalesce("component", "fp"))
    least = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    classes = named.join(least, "group").select("fp", "component_id")
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name its class of near-duplicates."""
    found = near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
