"""Date ranges and season calendars.

Day ranges are generated with ``sequence`` from one row per sport, so they grow
with the length of the range only, never with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.schemas import SPORTS

# Regular-season windows as (first month-day, last month-day), bounds inclusive,
# with mid-season breaks and, for football, the weekdays games are played on.
# Month-days are written month * 100 + day.
SEASON_RULES = {
    "nba": {"start": 1015, "end": 415, "break": (212, 218), "weekdays": None},
    "nhl": {"start": 1007, "end": 420, "break": (206, 224), "weekdays": None},
    "nfl": {"start": 904, "end": 104, "break": None, "weekdays": ("Thursday", "Sunday", "Monday")},
}

# Spark's dayofweek numbering: Sunday is 1, Saturday is 7.
DAYOFWEEK = {"Sunday": 1, "Monday": 2, "Tuesday": 3, "Wednesday": 4, "Thursday": 5, "Friday": 6, "Saturday": 7}


def in_season(sport: Column, day: Column) -> Column:
    """True when regular-season games of ``sport`` can be played on ``day``."""
    md = F.month(day) * 100 + F.dayofmonth(day)
    expr = F.lit(False)
    for name, rule in SEASON_RULES.items():
        ok = (md >= rule["start"]) | (md <= rule["end"])
        if rule["break"]:
            lo, hi = rule["break"]
            ok = ok & ~md.between(lo, hi)
        if rule["weekdays"]:
            ok = ok & F.dayofweek(day).isin([DAYOFWEEK[d] for d in rule["weekdays"]])
        expr = F.when(sport == name, ok).otherwise(expr)
    return expr


def sport_days(spark: SparkSession, sports, start, end) -> DataFrame:
    """One row per sport and day from ``start`` to ``end`` inclusive; none if start > end."""
    sports = list(sports)
    if not sports:
        return spark.createDataFrame([], "sport string, day date")
    base = spark.createDataFrame([(s,) for s in sports], "sport string").select(
        "sport", F.lit(start).cast("date").alias("_s"), F.lit(end).cast("date").alias("_e")
    )
    return _explode_range(base, "_s", "_e", "day").select("sport", "day")


def _explode_range(df: DataFrame, start_col: str, end_col: str, out: str) -> DataFrame:
    s, e = F.col(start_col), F.col(end_col)
    days = F.when(s <= e, F.sequence(s, e, F.expr("interval 1 day")))
    return df.where(s.isNotNull() & e.isNotNull()).select("*", F.explode(days).alias(out))


def season_calendar(spark: SparkSession, payloads: DataFrame, start=None, end=None) -> DataFrame:
    """Every sport and day of a range with ``in_season`` by the calendar rules.

    The default range is the earliest to latest ``feed_date`` of the payloads.
    """
    if start is None or end is None:
        bounds = payloads.agg(F.min("feed_date").alias("s"), F.max("feed_date").alias("e")).first()
        start = bounds["s"] if start is None else start
        end = bounds["e"] if end is None else end
    if start is None or end is None:
        return spark.createDataFrame([], "sport string, day date, in_season boolean")
    days = sport_days(spark, SPORTS, start, end)
    return days.select("sport", "day", in_season(F.col("sport"), F.col("day")).alias("in_season"))


def catch_up_dates(
    spark: SparkSession, results: DataFrame, sports=SPORTS, as_of="2025-07-01", end=None
) -> DataFrame:
    """Per sport, the days after its last stored game up to the end (at most ``as_of - 1``)."""
    limit = F.date_sub(F.lit(as_of).cast("date"), 1)
    stop = limit if end is None else F.least(F.lit(end).cast("date"), limit)
    last = (
        results.where(F.col("sport").isin(list(sports)))
        .groupBy("sport")
        .agg(F.max("game_date").alias("_last"))
        .select("sport", F.date_add(F.col("_last"), 1).alias("_s"), stop.alias("_e"))
    )
    return _explode_range(last, "_s", "_e", "feed_date").select("sport", "feed_date")
