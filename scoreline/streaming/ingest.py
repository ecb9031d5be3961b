"""Continuous loading of finished games from feed payloads as they land.

The payload folder is read as a Structured Streaming file source.  Each
micro-batch is handled by ``foreachBatch``: finished games are extracted,
names resolved to roster names, one row kept per canonical natural key (the
latest fetch that lists the game as finished), games already in the target
table are dropped by an anti join, and the rest are appended with their
forecast game id.

Exactly-once without transactions: the anti join makes every batch
idempotent, so a batch replayed after a failure, or a payload that arrives
twice or late, adds only games not seen before.  The stream's offsets live in a
checkpoint folder, so a restart resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.extract import extract_all_games, finished
from scoreline.operators.matching import stored_canonical_keys, with_matched_id
from scoreline.operators.teams import alias_map, with_canonical, with_official
from scoreline.schemas import RESULT_COLUMNS, RESULT_DDL
from scoreline.session import materialize
from scoreline.sources.results_table import RESULT_PARTITIONS
from scoreline.sources.store import TableStore
from scoreline.sources.tables import TABLE_COLUMNS

PAYLOAD_DDL = ", ".join(f"{n} {t}" for n, t in TABLE_COLUMNS["feed_payloads"])


def new_games(
    payloads: DataFrame, stored: DataFrame, roster: DataFrame, aliases: DataFrame, forecasts: DataFrame, load_time
) -> DataFrame:
    """Finished games in ``payloads`` that ``stored`` does not hold yet, as result rows."""
    games = extract_all_games(payloads.where(F.col("http_status") == 200), roster).where(finished())
    games = with_official(games, "home_team", "_home", roster, aliases)
    games = with_official(games, "away_team", "_away", roster, aliases)
    amap = alias_map(aliases)
    games = with_canonical(games, "_home", "_c_home", amap)
    games = with_canonical(games, "_away", "_c_away", amap)
    latest = games.groupBy(
        "sport", F.col("feed_date").alias("game_date"), "_c_home", "_c_away"
    ).agg(
        F.max(
            F.struct("fetched_at", "payload_id", "event_index", "_home", "_away", "home_score", "away_score", "location")
        ).alias("_g")
    )
    fresh = latest.join(
        stored_canonical_keys(stored, aliases), ["sport", "game_date", "_c_home", "_c_away"], "left_anti"
    ).select(
        "sport",
        "game_date",
        F.col("_g._home").alias("home_team"),
        F.col("_g._away").alias("away_team"),
        F.col("_g.home_score").alias("home_score"),
        F.col("_g.away_score").alias("away_score"),
        (F.col("_g.home_score") + F.col("_g.away_score")).alias("points_total"),
        F.col("_g.location").alias("location"),
        F.lit(load_time).cast("timestamp").alias("inserted_at"),
    )
    matched = with_matched_id(fresh, forecasts, aliases, own_dates=True)
    return matched.select(*[c for c in RESULT_COLUMNS if c != "game_id"], F.col("matched_id").alias("game_id"))


def _at(spark: SparkSession, path: str):
    """A path and its file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a stream has finished a micro-batch with this checkpoint folder."""
    commits, files = _at(spark, f"{checkpoint}/commits")
    return files.exists(commits)


def payload_stream(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Stream the Parquet file or folder at ``path``."""
    reader = spark.readStream.schema(ddl)
    source, files = _at(spark, path)
    if files.getFileStatus(source).isFile():  # a stream reads folders; of this one, only the file
        reader, path = reader.option("pathGlobFilter", source.getName()), source.getParent().toString()
    return reader.parquet(path)


def run_batches(stream: DataFrame, load_batch, checkpoint: str, available_now: bool):
    """Start ``load_batch`` on each micro-batch; with ``available_now``, wait until all present rows are done."""
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_feed_ingest(
    spark: SparkSession,
    payload_source: str,
    store: TableStore,
    roster: DataFrame,
    aliases: DataFrame,
    forecasts: DataFrame | Callable[[], DataFrame],
    checkpoint: str,
    target: str = "stream_results",
    available_now: bool = True,
):
    """Start (and with ``available_now`` run to completion) the ingest stream into ``target``.

    A function for ``forecasts`` is called for each micro-batch, so a long-running stream finds the ids of
    games whose forecasts came after it started.
    """
    if not store.exists(target) and has_progress(spark, checkpoint):
        raise RuntimeError(f"{checkpoint} has progress, but the table {target} is missing; its games would be lost")
    store.create(target, spark.createDataFrame([], RESULT_DDL), partition_by=RESULT_PARTITIONS)
    stream = payload_stream(spark, payload_source, PAYLOAD_DDL)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        # Worked out once per micro-batch, then tested for emptiness and appended.
        known = forecasts() if callable(forecasts) else forecasts
        rows = materialize(new_games(batch, store.read(target), roster, aliases, known, now))
        if not rows.isEmpty():
            store.append(target, rows)

    return run_batches(stream, load_batch, checkpoint, available_now)
