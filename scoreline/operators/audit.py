"""Check games reported in text responses against the payloads they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.extract import extract_all_games, finished
from scoreline.operators.quality import parse_text_responses, with_validation
from scoreline.operators.teams import alias_map, with_canonical

_GAME = ["game_date", "home", "away"]


def audit_text_responses(responses: DataFrame, payloads: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per response and finished game on either side, with a verdict.

    'invented' games are only in the response, 'missing' ones only in the payload; games on both sides are
    'same' or 'altered' by their scores.  All games are 'unchecked' if the payload is absent or cut off.
    Games match by date and canonical team names; of repeats the first listed counts.
    """
    names = alias_map(aliases)

    def first_listed(games: DataFrame, unit: str, place: str, side: str) -> DataFrame:
        named = with_canonical(with_canonical(games, "home_team", "home", names), "away_team", "away", names)
        return named.groupBy(unit, *_GAME).agg(F.min(F.struct(F.col(place).alias("place"), "home_score", "away_score")).alias(side))

    made_from = responses.select("response_id", "payload_id")
    readable = payloads.where(F.json_object_keys("payload").isNotNull())
    source = extract_all_games(readable, roster).where(finished()).withColumn("game_date", F.col("feed_date"))
    source = made_from.join(first_listed(source, "payload_id", "event_index", "source"), "payload_id").drop("payload_id")
    records = with_validation(parse_text_responses(responses).where("record is not null"))
    reported = first_listed(records.where(F.col("valid") & (F.upper("game_status") == "FINAL")), "response_id", "position", "reported")

    checked = made_from.join(readable.select("payload_id"), "payload_id", "left_semi").select("response_id", F.lit(True).alias("checked"))
    both = reported.join(source, ["response_id", *_GAME], "full").join(checked, "response_id", "left")
    same = (F.col("reported.home_score") == F.col("source.home_score")) & (F.col("reported.away_score") == F.col("source.away_score"))
    verdict = (
        F.when(F.col("checked").isNull(), "unchecked").when(F.col("source").isNull(), "invented")
        .when(F.col("reported").isNull(), "missing").when(same, "same").otherwise("altered")
    )
    return both.select(
        "response_id", "game_date", F.col("home").alias("home_team"), F.col("away").alias("away_team"),
        *(F.col(f"{side}.{team}_score").alias(f"{side}_{team}") for side in ("reported", "source") for team in ("home", "away")),
        verdict.alias("verdict"),
    )
