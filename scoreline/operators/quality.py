"""Recovering and checking game records: text responses, uploaded files, stored results.

Records are JSON objects with the keys of the game record layout.  They are
parsed twice against small schemas: once with every field as text, to tell a
missing or null field from a present one, and once with the numeric fields as
``bigint``, which yields NULL for anything that is not a JSON integer (strings,
booleans, ``1.0``).  Both are plain ``from_json`` calls, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.operators.teams import alias_map, with_canonical

TEXT_SCHEMA = (
    "game_date string, home_team string, away_team string, home_score string, away_score string, "
    "points_total string, location string, game_status string"
)
INTEGER_SCHEMA = "home_score bigint, away_score bigint, points_total bigint"

REQUIRED_FIELDS = ("game_date", "home_team", "away_team", "home_score", "away_score", "points_total", "location")

DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _json_values(depth: int) -> tuple[str, str]:
    """Patterns of a JSON string, and of any value with up to ``depth`` levels of objects and arrays, without white space."""
    text = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    inner = rf"(?:[^\[\]{{}}\"]++|{text})*+"
    for _ in range(depth - 1):
        inner = rf"(?:[^\[\]{{}}\"]++|{text}|\{{{inner}\}}|\[{inner}\])*+"
    return text, rf"(?:{text}|\{{{inner}\}}|\[{inner}\]|[^\[\]{{}}\",:]++)"


_JSON_TEXT, _JSON_VALUE = _json_values(4)


def json_array_texts(text: Column) -> Column:
    """The elements of the JSON array at the start of ``text`` as they are written, but for white space between tokens."""
    compact = F.regexp_replace(text, rf"({_JSON_TEXT})|\s++", "$1")
    array = F.regexp_extract(compact, rf"^\[(?:{_JSON_VALUE}(?:,{_JSON_VALUE})*+)?+\]", 0)
    return F.regexp_extract_all(F.substring(array, F.lit(2), F.length(array) - 2), F.lit(_JSON_VALUE), F.lit(0))


def json_array_items(text: Column, error: str) -> Column:
    """Array of (position, record, error) structs for a JSON array held in ``text``.

    Each element keeps its keys and values as they are written and loses the white space between
    them; a null element is the record ``null``.  Elements that hold more than four levels of objects,
    or text that is only nearly JSON, are written anew.  Text that does not start
    with a JSON array gives one item with NULL position and record and the
    given error; an empty array gives no items.
    """
    parsed = F.from_json(text, "array<string>")
    written = json_array_texts(text)
    kept = F.when(F.size(written) == F.size(parsed), written).otherwise(parsed)
    readable = text.rlike(r"^\s*\[") & parsed.isNotNull()
    items = F.transform(
        kept,
        lambda rec, i: F.struct(
            i.cast("long").alias("position"), F.coalesce(rec, F.lit("null")).alias("record"), F.lit(None).cast("string").alias("error")
        ),
    )
    failed = F.array(
        F.struct(
            F.lit(None).cast("long").alias("position"),
            F.lit(None).cast("string").alias("record"),
            F.lit(error).alias("error"),
        )
    )
    return F.when(F.coalesce(readable, F.lit(False)), items).otherwise(failed)


def response_json_text(text: Column) -> Column:
    """The part of a model response that should hold the JSON array.

    A ```json fence wins over a plain ``` fence; the text after the fence runs to
    the next fence or the end.  Everything before the first '[' is dropped;
    without a '[' nothing remains.
    """
    json_fence = F.locate("```json", text)
    plain_fence = F.locate("```", text)
    after = (
        F.when(json_fence > 0, F.expr("substring(text, locate('```json', text) + 7)"))
        .when(plain_fence > 0, F.expr("substring(text, locate('```', text) + 3)"))
        .otherwise(text)
    )
    body = F.when(plain_fence > 0, F.substring_index(after, "```", 1)).otherwise(after)
    return body


def parse_text_responses(responses: DataFrame) -> DataFrame:
    """One row per game record found in a free-text response; 'no_json' when none is found."""
    bodies = responses.select(
        "response_id", "sport", "feed_date", response_json_text(F.col("text")).alias("_body")
    )
    rest = F.expr("CASE WHEN locate('[', _body) > 0 THEN substring(_body, locate('[', _body)) END")
    items = bodies.select(
        "response_id", "sport", "feed_date", F.explode(json_array_items(rest, "no_json")).alias("_it")
    )
    return items.select(
        "response_id",
        "sport",
        "feed_date",
        F.col("_it.position").alias("position"),
        F.col("_it.record").alias("record"),
        F.col("_it.error").alias("error"),
    )


def with_parsed_record(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``_txt`` (fields as text), ``_int`` (numeric fields as integers) and ``_keys``."""
    rec = F.col(record_col)
    return df.withColumns(
        {
            "_txt": F.from_json(rec, TEXT_SCHEMA),
            "_int": F.from_json(rec, INTEGER_SCHEMA),
            "_keys": F.json_object_keys(rec),
        }
    )


def rejection_reason() -> Column:
    """First failed check of a parsed record, or NULL when it is valid."""
    missing = F.lit(False)
    for field in REQUIRED_FIELDS:
        missing = missing | F.col(f"_txt.{field}").isNull()
    date_text = F.col("_txt.game_date")
    parsed_date = F.when(date_text.rlike(DATE_TEXT), F.try_to_date(date_text, "yyyy-M-d"))
    return (
        F.when(F.col("_txt").isNull() | missing, "missing_field")
        .when(parsed_date.isNull(), "bad_date")
        .when(F.col("_int.home_score").isNull() | F.col("_int.away_score").isNull(), "bad_score")
        .when(F.col("_int.points_total").isNull(), "bad_total")
    )


def with_validation(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse and check records; adds the game columns, ``reason``, ``valid`` and ``total_mismatch``."""
    parsed = with_parsed_record(df, record_col).withColumn("reason", rejection_reason())
    valid = F.col("reason").isNull()
    home, away, total = F.col("_int.home_score"), F.col("_int.away_score"), F.col("_int.points_total")
    return parsed.withColumns(
        {
            "valid": valid,
            "total_mismatch": valid & (total != home + away),
            "game_date": F.when(valid, F.try_to_date(F.col("_txt.game_date"), "yyyy-M-d")),
            "home_team": F.col("_txt.home_team"),
            "away_team": F.col("_txt.away_team"),
            "home_score": home,
            "away_score": away,
            "points_total": total,
            "location": F.col("_txt.location"),
            "game_status": F.col("_txt.game_status"),
        }
    )


def validate_games(records: DataFrame) -> DataFrame:
    """Per record of an uploaded file: valid, first failure reason, wrong-total flag, date."""
    rows = records.where(F.col("record").isNotNull())
    return with_validation(rows).select("batch_id", "position", "valid", "reason", "total_mismatch", "game_date")


# Keys a response record must carry before its sport-day is accepted.
GATE_KEYS = ("game_date", "home_team", "away_team", "home_score", "away_score", "location")
# Sports whose records must also carry an integer total.
TOTAL_REQUIRED = ("nhl", "nfl")


def gate_failure() -> Column:
    """True when a parsed response record should reject its whole sport-day."""
    keys = F.col("_keys")
    lacks = F.lit(False)
    for k in GATE_KEYS:
        lacks = lacks | ~F.coalesce(F.array_contains(keys, k), F.lit(False))
    bad_score = F.col("_int.home_score").isNull() | F.col("_int.away_score").isNull()
    needs_total = F.col("sport").isin(list(TOTAL_REQUIRED))
    bad_total = needs_total & (
        ~F.coalesce(F.array_contains(keys, "points_total"), F.lit(False)) | F.col("_int.points_total").isNull()
    )
    return F.coalesce(lacks | bad_score | bad_total, F.lit(True))


def gate_batches(parsed_responses: DataFrame) -> DataFrame:
    """Per sport and feed date: records, failing records and whether the day passes."""
    rows = with_parsed_record(parsed_responses.where(F.col("record").isNotNull()))
    return (
        rows.groupBy("sport", "feed_date")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(gate_failure()).alias("failing"))
        .withColumn("passed", F.col("failing") == 0)
        .orderBy("sport", "feed_date")
    )


def dedupe_results(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """One stored result per canonical natural key, names canonical.

    The kept row is the latest load; ties go to a row with an id, then the
    greater home and away score.  ``duplicates`` counts the other rows of the key.
    Partial aggregation keeps a key that repeats very often cheap.
    """
    amap = alias_map(aliases)
    rows = with_canonical(results, "home_team", "_c_home", amap)
    rows = with_canonical(rows, "away_team", "_c_away", amap)
    best = rows.groupBy("sport", "game_date", "_c_home", "_c_away").agg(
        F.max(
            F.struct(
                "inserted_at",
                F.col("game_id").isNotNull().alias("has_id"),
                "home_score",
                "away_score",
                "points_total",
                "location",
                "game_id",
            )
        ).alias("_b"),
        (F.count(F.lit(1)) - 1).alias("duplicates"),
    )
    return best.select(
        "sport",
        "game_date",
        F.col("_c_home").alias("home_team"),
        F.col("_c_away").alias("away_team"),
        F.col("_b.home_score").alias("home_score"),
        F.col("_b.away_score").alias("away_score"),
        F.col("_b.points_total").alias("points_total"),
        F.col("_b.location").alias("location"),
        F.col("_b.inserted_at").alias("inserted_at"),
        F.col("_b.game_id").alias("game_id"),
        F.col("duplicates").cast("long").alias("duplicates"),
    )


__all__ = [
    "dedupe_results",
    "gate_batches",
    "parse_text_responses",
    "validate_games",
    "with_validation",
]
