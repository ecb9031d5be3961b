"""The scores that each source gives for a game, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.extract import extract_all_games, finished
from scoreline.operators.quality import dedupe_results, parse_text_responses, with_validation
from scoreline.operators.teams import alias_map, with_canonical
from scoreline.sources.feeds import read_game_json

SOURCES = ("feed", "file", "response", "stored")


def _statements(games: DataFrame, source: str, *order) -> DataFrame:
    """What ``source`` says about games; of several statements on one the greatest ``order`` counts."""
    latest = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], "home_score", "away_score")
    return games.select("sport", "game_date", "home_team", "away_team", latest.alias(source))


def reconcile_sources(
    payloads: DataFrame, refetches: DataFrame, batches: DataFrame, responses: DataFrame,
    results: DataFrame, roster: DataFrame, aliases: DataFrame, as_of="2025-07-01",
) -> DataFrame:
    """One row per game that any source has, with the scores of each source's latest statement and a verdict.

    ``feed`` are finished games dated before ``as_of`` of both payload tables, ``file`` and ``response`` valid final
    records of uploads and text responses, ``stored`` the results.  The verdict is 'disputed' if two sources
    differ in a score, else 'unbacked' if only ``stored`` has the game, 'unstored' if it lacks it, and
    otherwise 'agreed'.

    Every source is reduced on its own before the games meet in one aggregation, so no source is joined.
    """

    def feed(fetches: DataFrame, again: bool) -> DataFrame:
        ok = fetches.where((F.col("http_status") == 200) & (F.col("feed_date") < F.lit(as_of).cast("date")))
        games = extract_all_games(ok, roster).where(finished()).withColumn("game_date", F.col("feed_date"))
        return _statements(games, "feed", F.col("fetched_at"), F.lit(again), F.col("payload_id"), -F.col("event_index"))

    def records(parsed: DataFrame, source: str, times: DataFrame, unit: str, at: str) -> DataFrame:
        checked = with_validation(parsed.where("record is not null")).where(F.col("valid") & (F.upper("game_status") == "FINAL"))
        return _statements(checked.join(times.select(unit, at), unit), source, F.col(at), F.col(unit), F.col("position"))

    said = [
        feed(payloads, False).unionByName(feed(refetches.withColumnRenamed("refetch_id", "payload_id"), True)),
        records(read_game_json(batches), "file", batches, "batch_id", "uploaded_at"),
        records(parse_text_responses(responses), "response", responses, "response_id", "answered_at"),
        _statements(dedupe_results(results, aliases), "stored"),
    ]
    together = said[0]
    for other in said[1:]:
        together = together.unionByName(other, allowMissingColumns=True)
    names = alias_map(aliases)
    named = with_canonical(with_canonical(together, "home_team", "_home", names), "away_team", "_away", names)
    games = named.groupBy("sport", "game_date", F.col("_home").alias("home_team"), F.col("_away").alias("away_team")).agg(
        *(F.max(s).alias(s) for s in SOURCES)
    )
    differ = F.lit(False)
    for team in ("home", "away"):
        scores = [F.col(f"{s}.{team}_score") for s in SOURCES]
        differ |= F.greatest(*scores) > F.least(*scores)
    backed = F.coalesce(*(F.col(f"{s}.home_score") for s in SOURCES[:-1])).isNotNull()
    verdict = F.when(differ, "disputed").when(~backed, "unbacked").when(F.col("stored").isNull(), "unstored").otherwise("agreed")
    return games.select(
        "sport", "game_date", "home_team", "away_team",
        *(F.col(f"{s}.{team}_score").alias(f"{s}_{team}") for s in SOURCES for team in ("home", "away")),
        verdict.alias("verdict"),
    )
