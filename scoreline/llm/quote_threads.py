"""Rebuild conversations from messages that quote each other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.graph import connected_components
from scoreline.session import materialize

_MARKS = r"^(?:[ \t]*>)+"


def _parsed(text: Column) -> Column:
    """Lines of a message as (level, body): how often a line is quoted, and the line without quote marks."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))
    return F.transform(F.split(text, r"\r?\n"), lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, _MARKS + "[ \t]?", "").alias("body")))


def _passage(body: Column) -> Column:
    """Hash of a line, whatever its case, spacing and punctuation; null without a letter or digit."""
    plain = F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", F.xxhash64(plain))


def _origins(passages: DataFrame) -> DataFrame:
    """For each quoted passage the latest earlier message that wrote it: (message_id, level, writers, origin).

    ``writers`` counts all earlier messages that wrote the passage.  A passage that very many messages hold
    is cut by time: the latest writer of a cut and the count are carried on to the following ones, so no
    task gathers all of its rows.
    """
    span = passages.agg(F.min("sent"), F.max("sent"), F.count("*")).first()
    width = (span[1] - span[0]) // max(1, math.isqrt(span[2])) + 1 if span[2] else 1
    cut = passages.withColumn("cut", F.floor((F.col("sent") - F.lit(span[0] or 0)) / width))
    writer = F.when(F.col("level") == 0, F.struct("sent", "message_id"))
    earlier = Window.partitionBy("passage", "cut").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("passage").orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    latest = cut.groupBy("passage", "cut").agg(F.max(writer).alias("last"), F.count(writer).alias("n"))
    latest = latest.select("passage", "cut", F.max("last").over(before).alias("carried"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_carried"))
    found = cut.withColumns({"near": F.max(writer).over(earlier), "n_near": F.count(writer).over(earlier)}).where("level > 0").join(latest, ["passage", "cut"])
    writers = (F.col("n_near") + F.col("n_carried")).alias("writers")
    return found.select("message_id", "level", writers, F.coalesce("near", "carried").alias("origin")).where("origin is not null")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Order messages into conversations by what they quote, and take the quotes out.

    ``messages`` has message_id, sent (an integer that grows with time) and text, in which ``>`` marks
    quoted lines, twice for a quote in a quote.  Of the lines that a message quotes directly, the one that
    the fewest earlier messages wrote tells best where the quote is from: the message answers the latest of
    these.  Among equally rare lines, the latest writer counts.  If no earlier message wrote any of them, as
    in an archive with gaps, the next deeper quotes that have a known writer decide.

    Returns for each row message_id, sent, parent_id, conversation_id (the least message_id connected by
    answers), depth (deepest quote level) and text (lines that are neither quoted nor announce a quote),
    sorted by conversation and time, so that answers follow what they answer.

    A message that quotes nothing known starts a conversation.  A null text stays null.  Rows without
    message_id or sent take no part in linking and have no conversation.  Repeated rows are returned as often.
    """
    parsed = messages.select("message_id", "sent", _parsed(F.col("text")).alias("lines"))
    following = lambda i: F.coalesce(F.get(F.col("lines"), i + 1)["level"], F.lit(0))
    announces = lambda x, i: x["body"].rlike(r"(wrote|writes):\s*$") & (following(i) > x["level"])
    parsed = parsed.withColumn("lines", F.filter("lines", lambda x, i: ~announces(x, i)))
    parsed = materialize(parsed)
    passages = (
        parsed.where("message_id is not null and sent is not null")
        .select("message_id", "sent", F.explode("lines").alias("line"))
        .select("message_id", "sent", "line.level", _passage(F.col("line.body")).alias("passage")).where("passage is not null").distinct()
    )
    best = F.max(F.struct(-F.col("level"), -F.col("writers"), "origin"))
    parents = _origins(materialize(passages)).groupBy("message_id").agg(best["origin"]["message_id"].alias("parent_id"))
    parents = materialize(parents)
    parts = connected_components(parents.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    own = F.filter("lines", lambda x: x["level"] == 0)
    text = F.trim(F.array_join(F.transform(own, lambda x: x["body"]), "\n"), F.lit(" \t\r\n"))
    return (
        parsed.join(parents, "message_id", "left").join(parts.withColumnRenamed("node", "message_id"), "message_id", "left")
        .select(
            "message_id", "sent", "parent_id",
            F.coalesce("component", F.when(F.col("sent").isNotNull(), F.col("message_id"))).alias("conversation_id"),
            F.coalesce(F.array_max(F.transform("lines", lambda x: x["level"])), F.lit(0)).alias("depth"), text.alias("text"),
        )
        .orderBy("conversation_id", "sent", "message_id")
    )
