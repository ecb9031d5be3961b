"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.ordering import running_total
from scoreline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[float, ...], epochs: float, repeats: float) -> DataFrame:
    """One row for each source: stream (its place), source, source_size and target.

    The sources, by code point with null last, take the weights in turn.  They share ``epochs`` times
    the corpus; a target stops at ``repeats`` times its source, and the others share the rest by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    least_first = everything.orderBy("full_at", "stream").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("stream", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("stream") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * repeats)
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    # If all sources up to here were full, the rest would get this much for each unit of weight.
    left = F.sum("source_size").over(everything) * epochs - F.sum("most").over(least_first) + F.col("most")
    level = left / (F.sum("weight").over(everything) - F.sum("weight").over(least_first) + F.col("weight"))
    sources = sources.withColumn("level", level)
    # The first level that its own source can hold is the common one, also if several sources are full at once.
    final = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "stream", "level"))).over(everything)["level"]
    target = F.least(F.col("most"), F.coalesce(final, F.lit(math.inf)) * F.col("weight"))
    return sources.select("stream", "source", "source_size", target.alias("target"))


def schedule_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), epochs: float = 1.5, repeats: float = 2) -> DataFrame:
    """Decide how much of each document the mix takes, and when.

    A document's size is its number of words.  The documents of a source are shuffled and queue up, as
    often as its target needs; the virtual finish time of each is the source's words up to its end,
    divided by the source's target.  All queues are served at once, so the total budget runs out at time
    1, where the queues are cut.  Returns a row for each document and round through its source: doc_id,
    round, size, source_size, target, virtual_finish and taken (words taken, 0 after the cut; the document
    in service at the cut gives its first words).

    A null text has size 0 and a null source is a source.  Rows that repeat a doc_id are one document.
    Rows without doc_id are scheduled as one document for each distinct source and size.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = sized.groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.struct("source", "size")).alias("own")).agg(
        F.min(F.struct("source", "size")).alias("row")
    )
    sized = materialize(sized.select("doc_id", "row.*"))
    sources = materialize(source_targets(sized, weights, epochs, repeats))
    rounds = F.explode(F.sequence(F.lit(1), F.lit(math.ceil(repeats)))).alias("round")
    queued = (
        sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "stream", "source_size", "target", rounds)
    )
    queued = running_total(materialize(queued), ["stream", "round"], ["doc_id", "round", "size"], "size", "before")
    before = F.col("before") + (F.col("round") - 1) * F.col("source_size")
    taken = F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - before))
    return queued.select(
        "doc_id", "round", "size", "source_size", "target", ((before + F.col("size")) / F.nullif("target", F.lit(0.0))).alias("virtual_finish"), taken.alias("taken")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), epochs: float = 1.5, repeats: float = 2) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` in the order of their virtual finish times, repeats included.

    A document is in the mix as often as :func:`schedule_mix` takes words of it, and always whole, so a
    source may pass its target by part of one document.  Documents without words are left out.  Rows that repeat
    a doc_id are one document.  So are rows without doc_id that have the same source and text.
    """
    key = F.when(F.col("doc_id").isNull(), F.sha2(F.to_json(F.struct("source", "text")), 256)).otherwise(F.col("doc_id").cast("string"))
    once = docs.withColumn("_key", key).dropDuplicates(["_key"])
    items = schedule_mix(once.select(F.col("_key").alias("doc_id"), "source", "text"), weights, epochs, repeats)
    items = items.where("taken > 0").select(F.col("doc_id").alias("_key"), F.struct("virtual_finish", "round").alias("_served"))
    return once.join(items, "_key").orderBy("_served", "_key").select(*docs.columns)
