"""From raw documents to packed training sequences, in five stages.

Each stage takes (session, documents, data folder) and returns what the next one works on.
:func:`run` writes every stage's result as Parquet before the next one reads it, so a failure costs
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.line_templates import drop_template_lines
from scoreline.llm.mixing import mix_sources
from scoreline.llm.near_dedup import drop_near_duplicates
from scoreline.llm.packing import pack_documents
from scoreline.llm.quality import keep_good_documents, train_quality_model
from scoreline.llm.queries import read_table, tokenizer_file
from scoreline.session import materialize


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules and the classifier fitted on the folder's labels."""
    return keep_good_documents(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop template lines that recur across documents."""
    return drop_template_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights; some documents come twice, some not at all."""
    return mix_sources(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 1024 ids."""
    return pack_documents(docs, tokenizer_file())


STAGES = [("quality", quality), ("lines", lines), ("near_copies", near_copies), ("mixture", mixture), ("sequences", sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
