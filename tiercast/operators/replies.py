"""Quoted-reply handling: cut messages at reply markers, drop repeated fragments.

Support threads quote earlier mails again and again. Within a ticket, a quoted
fragment is kept only where it first appears, which keeps each message's own
text and removes the echoes.

Scale: a ticket can hold a large share of all rows (bulk tickets), so nothing
here groups by ticket alone. First occurrences are found by an aggregate keyed
by (ticket, digest of the fragment) with map-side partial aggregation; only the
places of surviving fragments travel back, and each row rebuilds its message
from the fragments it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.text import Boilerplate, split_replies, strip_boilerplate
from tiercast.session import spread


def split_quoted_replies(df: DataFrame, key: str = "interaction_id", content: str = "content") -> DataFrame:
    """One row per fragment between reply markers: (key, position, fragment).

    Fragments keep their text unchanged and empty ones are kept; null content
    gives no rows.
    """
    return df.filter(F.col(content).isNotNull()).select(
        key, F.posexplode(split_replies(content)).alias("position", "fragment")
    ).withColumn("position", F.col("position").cast("int"))


def clean_fragments(content: Column | str, boilerplate: Boilerplate = Boilerplate()) -> Column:
    """The non-empty fragments of a message after sign-off removal and trimming."""
    parts = split_replies(content)
    cleaned = F.transform(parts, lambda p: strip_boilerplate(p, boilerplate))
    return F.filter(cleaned, lambda p: p != "")


def _ticket_key(ticket: str, row_uid: str) -> Column:
    """Ticket of a row; a row without ticket id is a ticket of its own."""
    return F.when(F.col(ticket).isNull(), F.struct(F.lit(True).alias("solo"), F.col(row_uid).alias("id"))).otherwise(
        F.struct(F.lit(False).alias("solo"), F.col(ticket).alias("id"))
    )


def _digest(fragment: Column | str) -> Column:
    """A short stand-in for a text in shuffles; equal only for equal texts."""
    return F.unhex(F.sha2(fragment, 256))


def _join_places(places: Column | str, fragments: str = "__frags") -> Column:
    """The fragments at ``places`` (0-based, in order) joined by one space; null without places."""
    return F.array_join(F.transform(places, lambda p: F.get(fragments, p)), " ")


def dedup_fragments(
    df: DataFrame,
    ticket: str = "ticket_id",
    order: str = "interaction_id",
    content: str = "content",
    boilerplate: Boilerplate = Boilerplate(),
) -> tuple[DataFrame, DataFrame]:
    """Find surviving fragments.

    Returns ``(rows, survivors)``: ``rows`` is ``df`` with a row uid, the ticket
    key and the cleaned fragment array; ``survivors`` has the row uid and position
    of each fragment that is the first of its text within its ticket, in the
    order of (``order``, row uid, position).
    """
    # The uid follows input order (it breaks ties between equal ``order``
    # values), so it is taken before a small input is spread over the cores.
    rows = spread(df.withColumn("__uid", F.monotonically_increasing_id())).withColumns(
        {
            "__ticket": _ticket_key(ticket, "__uid"),
            "__frags": F.when(F.col(content).isNull(), F.array().cast("array<string>")).otherwise(
                clean_fragments(content, boilerplate)
            ),
        }
    )
    exploded = rows.select(
        "__ticket",
        F.col(order).alias("__order"),
        "__uid",
        F.posexplode("__frags").alias("__pos", "__fragment"),
    )
    first = exploded.groupBy("__ticket", _digest("__fragment").alias("__digest")).agg(
        F.min(F.struct("__order", "__uid", "__pos")).alias("__first")
    )
    survivors = first.select(F.col("__first.__uid").alias("__uid"), F.col("__first.__pos").alias("__pos"))
    return rows, survivors


def dedup_interactions(
    df: DataFrame,
    ticket: str = "ticket_id",
    order: str = "interaction_id",
    content: str = "content",
    out: str = "content_dedup",
    boilerplate: Boilerplate = Boilerplate(),
    keep_stats: bool = False,
) -> DataFrame:
    """Rebuild each message from fragments not seen earlier in its ticket.

    Fragments are compared exactly after sign-off removal and trimming; empty
    ones are dropped. Survivors are joined by one space; when none survive the
    original content is kept unchanged. Row count is unchanged.
    """
    rows, survivors = dedup_fragments(df, ticket, order, content, boilerplate)
    kept = survivors.groupBy("__uid").agg(F.sort_array(F.collect_list("__pos")).alias("__places"))
    joined = rows.join(kept, "__uid", "left")
    result = joined.withColumn(out, F.coalesce(_join_places("__places"), F.col(content)))
    if keep_stats:
        result = result.withColumns(
            {"__n_fragments": F.size("__frags"), "__n_kept": F.when(F.col("__places").isNull(), 0).otherwise(F.size("__places"))}
        )
    return result.drop("__places", "__uid", "__ticket", "__frags")


def unseen_content(
    messages: DataFrame, history: DataFrame, out: str = "content_unseen", boilerplate: Boilerplate = Boilerplate()
) -> DataFrame:
    """Reduce new messages to the fragments that their tickets don't hold yet.

    ``messages`` has one row per ``message_id``; ``history`` holds earlier
    contents by ``ticket_id``. A fragment survives if it occurs neither in the
    history, nor in an earlier message of the ticket (by ``sent_at``, then
    ``message_id``), nor earlier in its own message. If none survive, the
    content stays as it is. Also adds ``known_ticket``: whether the history has
    the ticket. A message without ticket is a ticket of its own.
    """
    rows = messages.withColumns({
        "content": F.coalesce("content", F.lit("")), "__ticket": _ticket_key("ticket_id", "message_id"),
    }).withColumn("__frags", clean_fragments("content", boilerplate))
    # Only tickets with new messages matter, however long the history is.
    past = history.select("ticket_id", "content").join(messages.select("ticket_id").distinct(), "ticket_id", "left_semi")
    new = rows.select("__ticket", F.lit(True).alias("__new"), "sent_at", "message_id",
                      F.posexplode("__frags").alias("__pos", "__fragment"))
    old = past.select(_ticket_key("ticket_id", "ticket_id").alias("__ticket"),
                      F.explode(clean_fragments("content", boilerplate)).alias("__fragment")).withColumn("__new", F.lit(False))
    first = (
        new.unionByName(old, allowMissingColumns=True)
        .groupBy("__ticket", _digest("__fragment").alias("__digest"))
        .agg(F.min(F.struct("__new", "sent_at", "message_id", "__pos")).alias("first"))
    )
    kept = first.where("first.__new").groupBy("first.message_id").agg(
        F.sort_array(F.collect_list("first.__pos")).alias("__places"))
    known = past.select("ticket_id").distinct().withColumn("known_ticket", F.lit(True))
    return (
        rows.join(kept, "message_id", "left").join(known, "ticket_id", "left")
        .withColumns({out: F.coalesce(_join_places("__places"), F.col("content")),
                      "known_ticket": F.coalesce("known_ticket", F.lit(False))})
        .drop("__places", "__ticket", "__frags")
    )


def reply_dedup_stats(prepared: DataFrame, boilerplate: Boilerplate = Boilerplate()) -> DataFrame:
    """Per ticket: rows, fragments seen and kept, characters before and after."""
    d = dedup_interactions(prepared.filter(F.col("ticket_id").isNotNull()), boilerplate=boilerplate, keep_stats=True)
    return d.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.sum("__n_fragments").cast("bigint").alias("fragments"),
        F.sum("__n_kept").cast("bigint").alias("kept"),
        F.sum(F.length("content")).cast("bigint").alias("chars_before"),
        F.sum(F.length("content_dedup")).cast("bigint").alias("chars_after"),
    )


def reply_fragment_frequency(rows: DataFrame, top: int = 20, boilerplate: Boilerplate = Boilerplate()) -> DataFrame:
    """The ``top`` fragments found in most tickets, with their total occurrences.

    Ties: more occurrences first, then fragment text. The per-fragment counts
    come from two partial aggregates; only the final top-k is ordered.
    """
    withkey = rows.withColumn("__uid", F.monotonically_increasing_id()).withColumn(
        "__ticket", _ticket_key("ticket_id", "__uid")
    )
    frags = withkey.select("__ticket", F.explode(clean_fragments("content", boilerplate)).alias("fragment"))
    per_ticket = frags.groupBy("fragment", "__ticket").agg(F.count(F.lit(1)).alias("occ"))
    per_fragment = per_ticket.groupBy("fragment").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("occ").alias("occurrences")
    )
    top_rows = per_fragment.orderBy(F.desc("tickets"), F.desc("occurrences"), F.asc("fragment")).limit(top)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("tickets"), F.desc("occurrences"), F.asc("fragment"))
    return top_rows.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "fragment",
        F.col("tickets").cast("bigint"),
        F.col("occurrences").cast("bigint"),
    )
