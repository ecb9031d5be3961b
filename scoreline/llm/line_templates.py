"""Drop lines that are filled-in templates, found with a fixed-depth log-template tree.

A line goes down the tree by its number of tokens and its first tokens; tokens with a digit count as
a variable field.  In the leaf it reaches, a token that many documents have at the same place is part
of the template, and any other is a variable field too.  Lines of very few tokens are compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.session import materialize

#: First tokens that lead to a leaf.
DEPTH = 3
#: Lines with fewer tokens have no variable fields: they recur only as they are.
LEAST_TOKENS = 4
_SPACE = r"[\x20\x09-\x0D]+"
_FIELD = "<*>"


def _tokens(line: Column) -> Column:
    """The tokens of a line, with variable fields for those that hold a digit."""
    masked = F.regexp_replace(line, r"(?<![^\x20\x09-\x0D])[^0-9\x20\x09-\x0D]*+[0-9][^\x20\x09-\x0D]*+", _FIELD)
    return F.array_remove(F.split(F.when(line.rlike("[0-9]"), masked).otherwise(line), _SPACE), "")


def _sources(lines: DataFrame) -> DataFrame:
    """What each document counts as: (doc_id, source).

    A line's first owner is the least document that has it.  If one document is the first owner of lines with
    at least four fifths of another's words, the other is a copy and counts as that document.
    """
    owners = lines.groupBy("leaf", "line").agg(F.min("doc_id").alias("owner"))
    shares = lines.join(owners, ["leaf", "line"]).groupBy("doc_id", "owner").agg(F.sum("n_tokens").alias("words"))
    most = shares.groupBy("doc_id").agg(F.sum("words").alias("all"), F.max(F.struct("words", "owner")).alias("most"))
    return most.select("doc_id", F.when(5 * F.col("most.words") >= 4 * F.col("all"), F.col("most.owner")).otherwise(F.col("doc_id")).alias("source"))


def _template_lines(texts: DataFrame, least_documents: int) -> DataFrame:
    """Numbers of the template lines of each document: (doc_id, dropped array<int>)."""
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line")).select("doc_id", "number", "line", _tokens(F.col("line")).alias("tokens"))
    whole = F.when(F.size("tokens") < LEAST_TOKENS, F.array_remove(F.split("line", _SPACE), "")).otherwise(F.col("tokens"))
    lines = materialize(
        lines.select(
            "doc_id", "number", F.size("tokens").alias("n_tokens"),
            F.xxhash64(F.size("tokens"), F.slice("tokens", 1, DEPTH)).alias("leaf"), F.xxhash64(whole).alias("line"),
        ).where("n_tokens > 0")
    )
    held = materialize(
        lines.join(_sources(lines), "doc_id").groupBy("leaf", "line", "source")
        .agg(F.min(F.struct("doc_id", "number")).alias("example"), F.first("n_tokens").alias("n_tokens"))
    )
    kinds = held.groupBy("leaf", "line").agg(F.count("*").alias("n"), F.min("example").alias("example"), F.first("n_tokens").alias("n_tokens"))
    busy = kinds.groupBy("leaf").agg(F.sum("n").alias("all")).where(F.col("all") >= least_documents).drop("all")
    kinds = materialize(kinds.join(busy, "leaf"))
    short = kinds.where((F.col("n_tokens") < LEAST_TOKENS) & (F.col("n") >= least_documents))
    kinds = kinds.where(F.col("n_tokens") >= LEAST_TOKENS)

    examples = kinds.groupBy(F.col("example.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("leaf", "line", "n", "example.number")).alias("examples"))
    words = (
        texts.join(examples.hint("merge"), "doc_id")  # grows with the documents: never broadcast
        .select(F.split("text", "\n").alias("lines"), F.explode("examples").alias("kind"))
        .select("kind.leaf", "kind.line", "kind.n", F.posexplode(_tokens(F.expr("lines[kind.number]"))).alias("place", "token"))
    )
    words = materialize(words.select("leaf", "line", "n", "place", F.when(F.col("token") != _FIELD, F.xxhash64("token")).alias("token")))
    fixed = words.where("token is not null").groupBy("leaf", "place", "token").agg(F.sum("n").alias("documents")).where(F.col("documents") >= least_documents)
    marked = words.join(fixed, ["leaf", "place", "token"], "left").withColumn("fixed", F.col("documents").isNotNull())
    shapes = marked.groupBy("leaf", "line").agg(
        F.avg(F.col("fixed").cast("int")).alias("share"),
        F.sum(F.when(F.col("fixed"), F.pmod(F.xxhash64("place", "token"), F.lit(1 << 40))).otherwise(0)).alias("template"),
    )
    shapes = materialize(shapes.where("3 * share >= 2").select("leaf", "line", "template"))
    recurring = (
        held.join(shapes, ["leaf", "line"]).select("leaf", "template", "source").distinct()
        .groupBy("leaf", "template").agg(F.count("*").alias("documents")).where(F.col("documents") >= least_documents)
    )
    found = shapes.join(recurring, ["leaf", "template"]).select("leaf", "line").unionByName(short.select("leaf", "line"))
    return materialize(lines.join(found, ["leaf", "line"]).groupBy("doc_id").agg(F.collect_set("number").alias("dropped")))


def drop_template_lines(docs: DataFrame, least_documents: int = 10) -> DataFrame:
    """Remove the lines whose template recurs in at least ``least_documents`` documents.

    Lines end at ``\\n``.  At least two thirds of a template's tokens must be fixed, and all
    tokens of a line with fewer than four.  The lines of a text that was copied often recur too, but they are no
    boilerplate: a document that shares four fifths of its words, in whole lines, with an earlier one counts
    as that one.  So copies stay, for a step that removes duplicate documents, and lose only lines that
    other texts have too.  Returns the rows of ``docs`` with all their columns and the shortened text.

    Null and empty texts, and rows without doc_id, stay as they are.  Rows that repeat a doc_id must
    repeat its text; they count as one document.
    """
    known = docs.where("doc_id is not null")
    dropped = _template_lines(known.select("doc_id", "text"), least_documents).withColumnsRenamed({"doc_id": "_doc_id", "dropped": "_dropped"})
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
    text = F.array_join(F.transform(left, lambda i: F.get(F.col("_lines"), i)), "\n")
    rows = known.join(dropped.hint("merge"), F.col("doc_id") == F.col("_doc_id"), "left").withColumn("_lines", lines)
    return rows.withColumn("text", F.when(F.size("_dropped") > 0, text).otherwise(F.col("text"))).select(*docs.columns).unionByName(docs.where("doc_id is null"))
