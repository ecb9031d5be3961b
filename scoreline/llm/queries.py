"""The text operators over the whole ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.bwt_dedup import drop_repeated_bytes
from scoreline.llm.collocations import collocations
from scoreline.llm.embedding_dedup import near_duplicate_vectors
from scoreline.llm.fingerprints import compare_with_edits
from scoreline.llm.line_templates import drop_template_lines
from scoreline.llm.mixing import schedule_mix
from scoreline.llm.near_dedup import near_duplicates
from scoreline.llm.packing import pack_documents
from scoreline.llm.quality import judge_quality, train_quality_model
from scoreline.llm.substring_dedup import drop_repeated_passages
from scoreline.llm.token_alignment import align_tokenizers


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 epochs takes, with sources weighted 3, 1, 2 in turn."""
    rounds = schedule_mix(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), epochs=1.5, repeats=2)
    return rounds.groupBy("doc_id").agg(*(F.first(c).alias(c) for c in ("size", "source_size", "target")), F.sum("taken").alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of three words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of 50 words that an earlier one has."""
    found = drop_repeated_passages(read_table(spark, data_dir, "documents"), length=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of each document, by a classifier fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of edited texts and of the next document."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    found = drop_repeated_bytes(read_table(spark, data_dir, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines whose template recurs in ten documents or more."""
    return drop_template_lines(read_table(spark, data_dir, "documents")).select("doc_id", F.size(F.split("text", "\n")).alias("n_lines"), "text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 1024 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), length=1024, with_ids=False)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary correspond in each document."""
    piece_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file(), piece_file)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"), least=30, covered=80, top=2000)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least=0.98)
