"""Flattening raw score feeds into game rows.

Payloads are parsed with ``from_json`` against a minimal schema that names only
the fields read, so Spark never materialises the rest of a document.  A payload
that is not valid JSON parses to NULL and yields no rows; a malformed event is
skipped on its own.  Basketball and football use the same scoreboard layout;
hockey lists team codes, which are resolved against the roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.expressions import is_state, json_integer_text

SCOREBOARD_SCHEMA = (
    "events array<struct<"
    "status: struct<type: struct<state: string>>, "
    "competitions: array<struct<"
    "venue: struct<fullName: string>, "
    "competitors: array<struct<homeAway: string, score: string, team: struct<displayName: string>>>"
    ">>>>"
)

HOCKEY_SCHEMA = (
    "games array<struct<"
    "gameState: string, venue: struct<default: string>, "
    "homeTeam: struct<abbrev: string, score: bigint>, "
    "awayTeam: struct<abbrev: string, score: bigint>"
    ">>"
)

UNKNOWN_VENUE = "Unknown Venue"

GAME_COLUMNS = (
    "payload_id",
    "event_index",
    "sport",
    "feed_date",
    "fetched_at",
    "state",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "location",
)

# Feed states that mean a game is over, per sport (hockey compares ignoring case).
FINISHED_STATES = {"nba": ("post",), "nfl": ("post",), "nhl": ("OFF", "FINAL")}


def _score(text):
    return F.when(json_integer_text(text), text.try_cast("long"))


def extract_scoreboard_games(payloads: DataFrame, sport: str) -> DataFrame:
    """One row per event of the sport's scoreboard payloads with both sides present."""
    docs = payloads.where(F.col("sport") == sport).select(
        "payload_id", "sport", "feed_date", "fetched_at", F.from_json("payload", SCOREBOARD_SCHEMA).alias("_doc")
    )
    events = docs.select(
        "payload_id", "sport", "feed_date", "fetched_at", F.posexplode("_doc.events").alias("_idx", "_e")
    )
    competition = F.get(F.col("_e.competitions"), 0)
    competitors = competition.getField("competitors")
    home = F.get(F.filter(competitors, lambda c: c["homeAway"] == "home"), 0)
    away = F.get(F.filter(competitors, lambda c: c["homeAway"] == "away"), 0)
    games = events.select(
        "payload_id",
        F.col("_idx").cast("long").alias("event_index"),
        "sport",
        "feed_date",
        "fetched_at",
        F.col("_e.status.type.state").alias("state"),
        home["team"]["displayName"].alias("home_team"),
        away["team"]["displayName"].alias("away_team"),
        _score(home["score"]).alias("home_score"),
        _score(away["score"]).alias("away_score"),
        F.coalesce(competition["venue"]["fullName"], F.lit(UNKNOWN_VENUE)).alias("location"),
    )
    return games.where(
        F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull()
        & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
    )


def extract_nba_games(payloads: DataFrame) -> DataFrame:
    """Basketball scoreboard payloads flattened to one row per event."""
    return extract_scoreboard_games(payloads, "nba")


def extract_nfl_games(payloads: DataFrame) -> DataFrame:
    """Football scoreboard payloads flattened to one row per event (same layout as basketball)."""
    return extract_scoreboard_games(payloads, "nfl")


def extract_nhl_games(payloads: DataFrame, roster: DataFrame) -> DataFrame:
    """Hockey payloads flattened to one row per game, team codes resolved to roster names.

    An unknown code stays as the code.  The venue defaults to the home team's
    roster venue, then to 'Unknown Venue'.
    """
    docs = payloads.where(F.col("sport") == "nhl").select(
        "payload_id", "sport", "feed_date", "fetched_at", F.from_json("payload", HOCKEY_SCHEMA).alias("_doc")
    )
    games = docs.select(
        "payload_id", "sport", "feed_date", "fetched_at", F.posexplode("_doc.games").alias("_idx", "_g")
    ).select(
        "payload_id",
        F.col("_idx").cast("long").alias("event_index"),
        "sport",
        "feed_date",
        "fetched_at",
        F.col("_g.gameState").alias("state"),
        F.col("_g.homeTeam.abbrev").alias("_home_code"),
        F.col("_g.awayTeam.abbrev").alias("_away_code"),
        F.col("_g.homeTeam.score").alias("home_score"),
        F.col("_g.awayTeam.score").alias("away_score"),
        F.col("_g.venue.default").alias("_venue"),
    )
    games = games.where(
        F.col("_home_code").isNotNull()
        & F.col("_away_code").isNotNull()
        & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
    )
    codes = roster.where(F.col("sport") == "nhl").groupBy("code").agg(F.min(F.struct("team", "venue")).alias("_t"))
    home = codes.select(F.col("code").alias("_hc"), F.col("_t.team").alias("_h_team"), F.col("_t.venue").alias("_h_venue"))
    away = codes.select(F.col("code").alias("_ac"), F.col("_t.team").alias("_a_team"))
    joined = games.join(home, games["_home_code"] == home["_hc"], "left").join(
        away, games["_away_code"] == away["_ac"], "left"
    )
    return joined.select(
        "payload_id",
        "event_index",
        "sport",
        "feed_date",
        "fetched_at",
        "state",
        F.coalesce(F.col("_h_team"), F.col("_home_code")).alias("home_team"),
        F.coalesce(F.col("_a_team"), F.col("_away_code")).alias("away_team"),
        "home_score",
        "away_score",
        F.coalesce(F.col("_venue"), F.col("_h_venue"), F.lit(UNKNOWN_VENUE)).alias("location"),
    )


def extract_all_games(payloads: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows of all three extractors, one schema."""
    return (
        extract_nba_games(payloads)
        .unionByName(extract_nfl_games(payloads))
        .unionByName(extract_nhl_games(payloads, roster))
    )


def finished(state_col="state", sport_col="sport"):
    """True when a feed state means the game is over for its sport."""
    cond = F.lit(False)
    for sport, states in FINISHED_STATES.items():
        if sport == "nhl":
            ok = is_state(F.col(state_col), *states)
        else:
            ok = F.col(state_col).isin(list(states))
        cond = F.when(F.col(sport_col) == sport, ok).otherwise(cond)
    return F.coalesce(cond, F.lit(False))


def completed_games(payloads: DataFrame, roster: DataFrame, as_of="2025-07-01") -> DataFrame:
    """Finished games dated before ``as_of``, one row per sport, date and teams.

    Each game comes from the latest fetch (fetched_at, then payload_id) that lists
    it as finished; a game finished in an early fetch and missing later still
    counts.  Only successful fetches (HTTP 200) are read.
    """
    ok = payloads.where((F.col("http_status") == 200) & (F.col("feed_date") < F.lit(as_of).cast("date")))
    games = extract_all_games(ok, roster).where(finished())
    latest = games.groupBy(
        "sport", F.col("feed_date").alias("game_date"), "home_team", "away_team"
    ).agg(
        F.max(
            F.struct("fetched_at", "payload_id", "event_index", "home_score", "away_score", "location")
        ).alias("_g")
    )
    return latest.select(
        "sport",
        "game_date",
        "home_team",
        "away_team",
        F.col("_g.home_score").alias("home_score"),
        F.col("_g.away_score").alias("away_score"),
        (F.col("_g.home_score") + F.col("_g.away_score")).alias("points_total"),
        F.col("_g.location").alias("location"),
        F.col("_g.payload_id").alias("payload_id"),
    )
