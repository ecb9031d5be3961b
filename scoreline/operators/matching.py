"""Linking stored results to forecast game ids.

The match key is (sport, date, canonical away team, canonical home team);
swapped sides do not match.  Forecasts are reduced to distinct games before
any join, so the large table is shuffled once, by partial aggregation, and the
join itself runs between two game-grain tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.expressions import ticker_date
from scoreline.functions.joins import bounded
from scoreline.operators.teams import alias_map, with_canonical
from scoreline.session import materialize

MATCH_KEY = ("sport", "game_date", "team_away", "team_home")


def _index_rows(forecasts: DataFrame, aliases: DataFrame, on_date=None, dates: DataFrame | None = None) -> DataFrame:
    """Distinct (sport, game_id, ticker date, canonical away, canonical home) of forecasts.

    ``dates`` (a one-column ``game_date`` DataFrame) limits the index to those
    days before anything is shuffled, so a load of a few days aggregates only
    their games however long the forecast history is.
    """
    # A stored index of forecast games has their dates already.
    day = ticker_date(F.col("event_ticker")) if "event_ticker" in forecasts.columns else F.col("game_date")
    games = (
        forecasts.select("sport", "game_id", day.alias("game_date"), "team_away", "team_home")
        .where(F.col("game_id").isNotNull())
        .where(F.col("game_date").isNotNull())
    )
    if on_date is not None:
        games = games.where(F.col("game_date") == F.lit(on_date).cast("date"))
    if dates is not None:
        games = games.join(bounded(dates.select("game_date").distinct()), "game_date", "left_semi")
    # Distinct on raw names first (partial aggregation on the map side): the alias
    # joins then run on game grain only, however many markets a game has.
    games = games.distinct()
    amap = alias_map(aliases)
    games = with_canonical(games, "team_away", "_away", amap)
    games = with_canonical(games, "team_home", "_home", amap)
    return games.select(
        "sport", "game_id", "game_date", F.col("_away").alias("team_away"), F.col("_home").alias("team_home")
    ).distinct()


def forecast_game_index(forecasts: DataFrame, aliases: DataFrame, on_date=None) -> DataFrame:
    """Distinct (sport, game_id, ticker date, canonical away, canonical home) of forecasts.

    ``candidates`` counts the distinct ids that share the row's match key; more
    than one means the forecasts disagree about which id a game has.  Rows are
    distinct, so counting rows per match key counts ids.
    """
    per_key = Window.partitionBy(*MATCH_KEY)
    return _index_rows(forecasts, aliases, on_date).withColumn(
        "candidates", F.count(F.lit(1)).over(per_key)
    )


def id_by_match_key(forecasts: DataFrame, aliases: DataFrame, on_date=None, dates=None) -> DataFrame:
    """One row per match key: the least game id and the number of distinct ids."""
    return (
        _index_rows(forecasts, aliases, on_date, dates)
        .groupBy(*MATCH_KEY)
        .agg(F.min("game_id").alias("matched_id"), F.count(F.lit(1)).alias("candidates"))
    )


def with_matched_id(
    games: DataFrame,
    forecasts: DataFrame,
    aliases: DataFrame,
    home_col: str = "home_team",
    away_col: str = "away_team",
    on_date=None,
    own_dates: bool = False,
) -> DataFrame:
    """Add ``matched_id`` and ``candidates`` to any game-grain DataFrame.

    The game's names are canonicalised for the lookup only; its own columns are
    returned unchanged.  Row count is unchanged (left join on a unique key).
    With ``own_dates`` the forecast index is built for the games' dates only,
    which is what a load of a few days needs.
    """
    keys = id_by_match_key(forecasts, aliases, on_date, games.select("game_date") if own_dates else None)
    amap = alias_map(aliases)
    g = with_canonical(games, home_col, "_m_home", amap)
    g = with_canonical(g, away_col, "_m_away", amap)
    k = keys.select(
        F.col("sport").alias("_k_sport"),
        F.col("game_date").alias("_k_date"),
        F.col("team_away").alias("_k_away"),
        F.col("team_home").alias("_k_home"),
        "matched_id",
        "candidates",
    )
    cond = (
        (g["sport"] == k["_k_sport"])
        & (g["game_date"] == k["_k_date"])
        & (g["_m_away"] == k["_k_away"])
        & (g["_m_home"] == k["_k_home"])
    )
    return (
        g.join(k, cond, "left")
        .withColumn("candidates", F.coalesce(F.col("candidates"), F.lit(0)).cast("long"))
        .drop("_k_sport", "_k_date", "_k_away", "_k_home", "_m_home", "_m_away")
    )


RESULT_OUT = (
    "sport",
    "game_date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "points_total",
    "location",
    "inserted_at",
)


def attach_game_ids(results: DataFrame, forecasts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Give every stored result the id its forecasts use, or NULL, with match tallies.

    Any id the row had is replaced.  ``matched_total`` and ``unmatched_total``
    repeat the table-wide counts on every row: the matched rows are
    materialised once, the two counts read from them and added as literals.
    """
    matched = with_matched_id(results, forecasts, aliases)
    out = materialize(matched.select(*RESULT_OUT, F.col("matched_id").alias("game_id"), "candidates"))
    tally = out.agg(
        F.count(F.col("game_id")).alias("matched_total"),
        F.count_if(F.col("game_id").isNull()).alias("unmatched_total"),
    ).first()
    return out.select(
        "*",
        F.lit(tally["matched_total"] or 0).cast("long").alias("matched_total"),
        F.lit(tally["unmatched_total"] or 0).cast("long").alias("unmatched_total"),
    )


def lookup_game_ids(keys: DataFrame, forecasts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Game id for each bare (sport, game_date, away_team, home_team) key, repeats kept."""
    matched = with_matched_id(keys, forecasts, aliases)
    return matched.select("sport", "game_date", "away_team", "home_team", F.col("matched_id").alias("game_id"))


def match_report(
    results: DataFrame, forecasts: DataFrame, aliases: DataFrame, start="2025-01-01", mode: str = "from"
) -> DataFrame:
    """Dry run of matching for stored games on (``mode='on'``) or from a date."""
    start_col = F.lit(start).cast("date")
    in_range = F.col("game_date") == start_col if mode == "on" else F.col("game_date") >= start_col
    games = results.where(in_range)
    matched = with_matched_id(games, forecasts, aliases)
    labelled = matched.select(
        "sport",
        "game_date",
        "home_team",
        "away_team",
        "inserted_at",
        "game_id",
        F.col("matched_id").alias("proposed_id"),
        F.when(F.col("matched_id").isNotNull(), "MATCHED").otherwise("NO MATCH").alias("status"),
    )
    labelled = materialize(labelled)
    tally = labelled.groupBy("status").agg(F.count(F.lit(1)).alias("status_count"))
    return labelled.join(F.broadcast(tally), "status").select(
        "sport", "game_date", "home_team", "away_team", "inserted_at", "game_id", "proposed_id", "status",
        "status_count",
    ).orderBy("game_date", "home_team", "away_team", "inserted_at")


def rebuild_game_ids(results: DataFrame, forecasts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every stored id recomputed; an unmatched game loses its old id."""
    matched = with_matched_id(results, forecasts, aliases)
    return matched.select(*RESULT_OUT, F.col("matched_id").alias("game_id"))


def merge_game_ids(results: DataFrame, forecasts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Update-only merge: a match overwrites the stored id, no match keeps it.

    ``changed`` flags rows whose id differs from the stored one (NULL-safe).
    """
    matched = with_matched_id(results, forecasts, aliases)
    new_id = F.coalesce(F.col("matched_id"), F.col("game_id"))
    return matched.select(
        *RESULT_OUT,
        new_id.alias("new_game_id"),
        (~new_id.eqNullSafe(F.col("game_id"))).alias("changed"),
    ).withColumnRenamed("new_game_id", "game_id")


def fill_game_ids(results: DataFrame, forecasts: DataFrame, aliases: DataFrame, on_date="2025-02-09") -> DataFrame:
    """Fill only missing ids, only on one date, from forecasts of that date."""
    day = F.lit(on_date).cast("date")
    matched = with_matched_id(results, forecasts, aliases, on_date=on_date)
    fill = (F.col("game_date") == day) & F.col("game_id").isNull()
    return matched.select(
        *RESULT_OUT, F.when(fill, F.col("matched_id")).otherwise(F.col("game_id")).alias("game_id")
    )


def drop_stored_games(records: DataFrame, results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Flag incoming valid records that are already stored or repeat an earlier record.

    ``records`` needs batch_id, position, sport, game_date, home_team, away_team.
    ``stored`` is true when results hold the canonical key; ``first_in_batch`` is
    true for the earliest record (batch_id, position) of its key.  Records to load
    are ``~stored & first_in_batch``.
    """
    amap = alias_map(aliases)
    r = with_canonical(records, "home_team", "_c_home", amap)
    r = with_canonical(r, "away_team", "_c_away", amap)
    key = ["sport", "game_date", "_c_home", "_c_away"]
    stored_keys = stored_canonical_keys(results, aliases)
    first = r.groupBy(*key).agg(F.min(F.struct("batch_id", "position")).alias("_first"))
    return (
        r.join(stored_keys, key, "left")
        .join(first, key, "left")
        .select(
            "batch_id",
            "position",
            F.coalesce(F.col("_stored"), F.lit(False)).alias("stored"),
            (F.struct("batch_id", "position") == F.col("_first")).alias("first_in_batch"),
        )
    )


def stored_canonical_keys(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct canonical natural keys of stored results, with a ``_stored`` marker."""
    amap = alias_map(aliases)
    keys = results.select("sport", "game_date", "home_team", "away_team").distinct()
    keys = with_canonical(keys, "home_team", "_c_home", amap)
    keys = with_canonical(keys, "away_team", "_c_away", amap)
    return keys.select("sport", "game_date", "_c_home", "_c_away").distinct().withColumn("_stored", F.lit(True))
