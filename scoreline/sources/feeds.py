"""Feed payload scans and JSON game-file readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.quality import json_array_items


def scan_feed_payloads(payloads: DataFrame, sports, start, end) -> DataFrame:
    """Stored fetches for the requested sports and inclusive date range, all columns.

    Both filters are on plain columns, so they reach the Parquet scan as pushed
    filters (and prune partitions when payloads are laid out by sport and date).
    """
    sports = list(sports)
    if not sports:
        return payloads.where(F.lit(False))
    return payloads.where(
        F.col("sport").isin(sports)
        & (F.col("feed_date") >= F.lit(start).cast("date"))
        & (F.col("feed_date") <= F.lit(end).cast("date"))
    )


def read_game_files(spark: SparkSession, folder: str) -> DataFrame:
    """The game files under ``folder``, as batches that :func:`read_game_json` takes.

    These are ``.json`` files in folders named after their sport, and what :func:`write_game_json` exported.
    A file's batch_id holds its name as a number, by which files are ordered, and its path; files
    with other names come last.
    """
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.{json,txt}").text(folder, wholetext=True)
    path = F.col("_metadata.file_path")
    exported = F.regexp_extract(path, "/sport=([^/]+)/game_date=[^/]+/[^/]+$", 1)
    number = F.regexp_extract("_metadata.file_name", r"^([0-9]+)\.json$", 1).try_cast("long")
    return files.select(
        F.struct(F.coalesce(number, F.lit(2**63 - 1)).alias("number"), F.col("_metadata.file_path").alias("path")).alias("batch_id"),
        F.when(exported != "", exported).otherwise(F.element_at(F.split(path, "/"), -2)).alias("sport"), F.col("value").alias("content"),
    )


def read_game_json(batches: DataFrame) -> DataFrame:
    """One row per record of each uploaded JSON array, keeping the record's compact text.

    Unreadable content (cut off, empty, not an array) gives one row with error
    'unreadable' so the file is listed rather than dropped.
    """
    items = batches.select(
        "batch_id", "sport", F.explode(json_array_items(F.col("content"), "unreadable")).alias("_it")
    )
    return items.select(
        "batch_id",
        "sport",
        F.col("_it.position").alias("position"),
        F.col("_it.record").alias("record"),
        F.col("_it.error").alias("error"),
    )


def game_json_documents(results: DataFrame) -> DataFrame:
    """One JSON array of game records per sport and date of stored results.

    Records are ordered by home team, away team and load time; ``game_id`` is
    written as JSON null when missing.  The array is built with
    ``sort_array(collect_list(struct))`` per sport-day, which is bounded by the
    games of one day.
    """
    record = F.struct(
        F.col("home_team").alias("_k1"),
        F.col("away_team").alias("_k2"),
        F.col("inserted_at").alias("_k3"),
        F.to_json(
            F.struct(
                F.date_format("game_date", "yyyy-MM-dd").alias("game_date"),
                "home_team",
                "away_team",
                "home_score",
                "away_score",
                "points_total",
                "location",
                "game_id",
            ),
            {"ignoreNullFields": "false"},
        ).alias("_json"),
    )
    docs = results.groupBy("sport", "game_date").agg(F.sort_array(F.collect_list(record)).alias("_recs"))
    return docs.select(
        "sport",
        "game_date",
        F.concat(F.lit("["), F.array_join(F.transform("_recs", lambda r: r["_json"]), ","), F.lit("]")).alias(
            "json"
        ),
    )


def write_game_json(results: DataFrame, folder: str) -> DataFrame:
    """Write one text file per sport and date under ``folder`` and return the documents.

    Files land in ``folder/sport=<s>/game_date=<d>/``; each holds one JSON array.
    """
    docs = game_json_documents(results)
    (
        docs.repartition("sport", "game_date")
        .write.mode("errorifexists")
        .partitionBy("sport", "game_date")
        .text(folder)
    )
    return docs
