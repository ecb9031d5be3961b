"""Readers for the standard tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select columns by name and cast them to the layout the operators
expect, so older files with extra columns or a string ``game_date`` still work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_COLUMNS = {
    "game_results": (
        ("sport", "string"),
        ("game_date", "date"),
        ("home_team", "string"),
        ("away_team", "string"),
        ("home_score", "bigint"),
        ("away_score", "bigint"),
        ("points_total", "bigint"),
        ("location", "string"),
        ("inserted_at", "timestamp"),
        ("game_id", "string"),
    ),
    "forecasts": (
        ("forecast_id", "string"),
        ("sport", "string"),
        ("game_id", "string"),
        ("event_ticker", "string"),
        ("market_ticker", "string"),
        ("team_away", "string"),
        ("team_home", "string"),
        ("points_total_over", "double"),
        ("model_team_home_winner_bet", "bigint"),
        ("model_points_total_over_bet", "bigint"),
        ("market_team_home_winner_bet", "bigint"),
        ("market_points_total_over_bet", "bigint"),
        ("created_at", "timestamp"),
        ("model_version", "string"),
        ("model_home_win_prob", "double"),
        ("market_home_price", "double"),
        ("note", "string"),
        ("actual_team_away_points", "bigint"),
        ("actual_team_home_points", "bigint"),
        ("actual_points_total", "bigint"),
        ("actual_team_home_win", "bigint"),
        ("actual_points_total_over", "bigint"),
        ("model_bet_correct", "bigint"),
        ("market_bet_correct", "bigint"),
    ),
    "team_roster": (
        ("team_id", "bigint"),
        ("sport", "string"),
        ("code", "string"),
        ("team", "string"),
        ("venue", "string"),
        ("city", "string"),
        ("conference", "string"),
        ("founded", "bigint"),
    ),
    "team_aliases": (("alias", "string"), ("canonical", "string"), ("sport", "string")),
    "feed_payloads": (
        ("payload_id", "bigint"),
        ("sport", "string"),
        ("feed_date", "date"),
        ("fetched_at", "timestamp"),
        ("http_status", "bigint"),
        ("payload", "string"),
    ),
    "feed_responses": (
        ("response_id", "bigint"),
        ("payload_id", "bigint"),
        ("sport", "string"),
        ("feed_date", "date"),
        ("answered_at", "timestamp"),
        ("text", "string"),
        ("tokens", "bigint"),
    ),
    "game_batches": (
        ("batch_id", "bigint"),
        ("sport", "string"),
        ("file_name", "string"),
        ("uploaded_at", "timestamp"),
        ("content", "string"),
    ),
    "run_outcomes": (
        ("run_id", "bigint"),
        ("sport", "string"),
        ("feed_date", "date"),
        ("started_at", "timestamp"),
        ("status", "string"),
        ("inserted", "bigint"),
        ("skipped", "bigint"),
        ("errors", "bigint"),
    ),
    "settlement_log": (
        ("settlement_id", "bigint"),
        ("game_id", "string"),
        ("settled_at", "timestamp"),
        ("rows_changed", "bigint"),
    ),
}


def conform(df: DataFrame, table: str, keep_extra: bool = True) -> DataFrame:
    """Cast the known columns of ``table`` and keep unknown ones after them.

    Missing known columns are added as NULL, which is how an older results table
    without ``game_id`` reads.  ``game_date`` stored as text is parsed.  Columns
    that already have the expected type are passed through untouched, so a
    conforming file reads with a plain projection.
    """
    known = TABLE_COLUMNS[table]
    present = dict(df.dtypes)
    if [tuple(t) for t in df.dtypes[: len(known)]] == [tuple(k) for k in known]:
        return df
    cols = []
    for name, kind in known:
        if name not in present:
            cols.append(F.lit(None).cast(kind).alias(name))
        elif present[name] == kind:
            cols.append(F.col(name))
        elif kind == "date" and present[name] == "string":
            cols.append(F.try_to_date(F.col(name), "yyyy-M-d").alias(name))
        else:
            cols.append(F.col(name).cast(kind).alias(name))
    if keep_extra:
        names = {n for n, _ in known}
        cols.extend(F.col(c) for c in df.columns if c not in names)
    return df.select(*cols)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one standard table from a data folder with its expected layout."""
    df = spark.read.parquet(table_path(root, table))
    if table in TABLE_COLUMNS:
        return conform(df, table)
    return df


class Tables:
    """Lazy access to the standard tables of one folder: ``Tables(spark, root).forecasts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        # Read each table once per instance; DataFrames are immutable plans.
        df = read_table(self.spark, self.root, table)
        setattr(self, table, df)
        return df
