"""What earlier games say about a game: fitted team strengths, and forecast probabilities corrected by their record.

Each fit serves one sport and month and sees only games before that month.  Spark first reduces
those games to tallies per pair of teams, or per probability, so a fit holds no single games.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions.expressions import ticker_date
from scoreline.operators.quality import dedupe_results
from scoreline.operators.settlement import HAS_RESULT, RES_AWAY, RES_HOME, with_result
from scoreline.session import materialize

#: Ranges of probabilities in which records are pooled before the pools of a whole fit are joined.
RANGES = 16


def _before_each_month(games: DataFrame, tallies: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """``tallies`` (per sport, month and ``keys``) added up over the months before each month that has games."""
    # One row per sport and calendar month: small at any scale, so it may be broadcast.
    months = games.select("sport", F.col("month").alias("until")).distinct()
    earlier = tallies.join(F.broadcast(months), "sport").where("month < until")
    return earlier.groupBy("sport", "until", *keys).agg(*(F.sum(c).alias(c) for c in sums))


def fit_strengths(home: np.ndarray, away: np.ndarray, games: np.ndarray, won: np.ndarray, teams: int) -> np.ndarray:
    """Logarithms of the teams' strengths and, last, of the home factor, from tallies per pair of teams.

    Minimises the negative log-likelihood plus half the sum of their squares by Newton's method.  Each step is
    solved by conjugate gradients, which need memory for the pairs only, not for a matrix of all teams.
    """

    def spread(x: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(home, x, teams) - np.bincount(away, x, teams), x.sum())

    def lead(x: np.ndarray) -> np.ndarray:
        return x[home] - x[away] + x[-1]

    def loss(x: np.ndarray) -> float:
        return float((games * np.logaddexp(0, lead(x)) - won * lead(x)).sum() + x @ x / 2)

    fitted = np.zeros(teams + 1)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-lead(fitted)))
        slope = spread(games * chance - won) + fitted
        if np.abs(slope).max() < 1e-11 * (1 + games.sum()):
            break
        curve = games * chance * (1 - chance)
        step, rest = np.zeros_like(slope), -slope
        way, size = rest, rest @ rest
        for _ in range(4 * len(slope)):
            if size <= 1e-28 * (slope @ slope):
                break
            bent = spread(curve * lead(way)) + way
            length = size / (way @ bent)
            step, rest = step + length * way, rest - length * bent
            size, before = rest @ rest, size
            way = rest + size / before * way
        share, now = 1.0, loss(fitted)
        while share > 1e-6 and loss(fitted + share * step) > now + 1e-12 * abs(now):
            share /= 2
        fitted = fitted + share * step
    return fitted


def _fit_month(pairs: pd.DataFrame) -> pd.DataFrame:
    names, codes = np.unique(np.concatenate([pairs["home_team"], pairs["away_team"]]).astype(str), return_inverse=True)
    home, away = np.split(codes, 2)
    fitted = fit_strengths(home, away, pairs["games"].to_numpy(float), pairs["half_wins"].to_numpy(float) / 2, len(names))
    return pd.DataFrame({"sport": pairs["sport"].iloc[0], "month": pairs["until"].iloc[0], "team": [*names, None], "strength": np.exp(fitted)})


def predict_games(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Chance of a home win for every stored game, from the results before its month.

    The home team wins with probability h * s_home / (h * s_home + s_away).  The strengths s and the home
    factor h of a sport are fitted anew for each month; a tie counts as half a win.  A team without earlier
    games has strength 1, and without any earlier games h is 1.  Repeated loads of a game count once.
    """
    games = dedupe_results(results, aliases).select(
        "sport", "game_date", F.trunc("game_date", "month").alias("month"), "home_team", "away_team",
        (F.col("home_score") > F.col("away_score")).cast("long").alias("home_won"),
        (1 + F.signum(F.col("home_score") - F.col("away_score"))).cast("long").alias("half_wins"),
    )
    games = materialize(games)
    pairs = ["home_team", "away_team"]
    tallies = games.groupBy("sport", "month", *pairs).agg(F.count("*").alias("games"), F.sum("half_wins").alias("half_wins"))
    fitted = materialize(
        _before_each_month(games, tallies, pairs, ["games", "half_wins"])
        .groupBy("sport", "until").applyInPandas(_fit_month, "sport string, month date, team string, strength double")
    )
    factor = fitted.where("team is null").select("sport", "month", F.col("strength").alias("home_factor"))
    rated = games.join(F.broadcast(factor), ["sport", "month"], "left")  # one row per sport and month
    for side in ("home", "away"):
        strengths = fitted.where("team is not null").select("sport", "month", F.col("team").alias(f"{side}_team"), F.col("strength").alias(f"{side}_strength"))
        rated = rated.join(strengths, ["sport", "month", f"{side}_team"], "left")
    rated = rated.fillna(1.0, ["home_strength", "away_strength", "home_factor"])
    favour = F.col("home_factor") * F.col("home_strength")
    return rated.select(
        "sport", "game_date", "home_team", "away_team", "home_strength", "away_strength", "home_factor",
        (favour / (favour + F.col("away_strength"))).alias("home_win_prob"), "home_won",
    )


def pool_records(records: Iterable[tuple[float, int, int]]) -> Iterator[tuple[float, int, int]]:
    """Join neighbouring records (start, games, won), in ascending order, until the share won rises from each to the next.

    The result is the non-decreasing function with the least squared error.  Pooling parts of the range
    first, and then the pools, gives the same one.
    """
    pools: list[tuple[float, int, int]] = []
    for start, n, k in records:
        while pools and pools[-1][2] * n >= k * pools[-1][1]:
            start, more, wins = pools.pop()
            n, k = n + more, k + wins
        pools.append((start, n, k))
    yield from pools


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool each run of records with one sport, month and range; rows come sorted, and only pools are held."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (sport, until, _), records in groupby(rows, lambda row: row[:3]):
        pools = list(pool_records((start, games, won) for *_, start, games, won in records))
        start, games, won = zip(*pools)
        yield pa.RecordBatch.from_arrays(
            [pa.array([sport] * len(pools)), pa.array([until] * len(pools)), pa.array(start), pa.array(games), pa.array(won)],
            ["sport", "until", "start", "games", "won"],
        )


def _pooled(records: DataFrame, part: Column) -> DataFrame:
    """Records (sport, until, start, games, won) pooled within each sport, month and ``part`` of the range."""
    keys = ["sport", "until", "part"]
    placed = records.select("sport", "until", part.alias("part"), "start", "games", "won")
    return placed.repartition(*keys).sortWithinPartitions(*keys, "start").mapInArrow(_pool, "sport string, until date, start double, games long, won long")


def track_edges(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """For every game, what a bet at the market price was worth by the model's corrected probability.

    A game counts by its latest forecast with a usable price that was made before the game's date.
    ``fair_prob`` is the share of home wins that the model's probability stood for in the sport's games
    before the month, by the best non-decreasing fit; without such games it is the probability itself.
    ``home_value`` and ``away_value`` are what one unit staked on a side returns on average; above 1 the
    price was worth paying.  ``home_won`` is NULL for a game without a result.
    """
    price = F.col("market_home_price")
    dated = forecasts.withColumn("game_date", ticker_date(F.col("event_ticker")))
    usable = dated.where(F.col("game_id").isNotNull() & (price > 0) & (price < 100) & (F.col("created_at") < F.col("game_date").cast("timestamp")))
    last = F.max(F.struct("created_at", "forecast_id", "market_ticker", "sport", "game_date", F.col("model_home_win_prob").alias("model_prob"), "market_home_price"))
    games = with_result(usable.groupBy("game_id").agg(last.alias("last")).select("game_id", "last.*"), results)
    games = materialize(
        games.select(
            "game_id", "sport", "game_date", "model_prob", "market_home_price", F.trunc("game_date", "month").alias("month"),
            F.when(F.col(HAS_RESULT), (F.col(RES_HOME) > F.col(RES_AWAY)).cast("long")).alias("home_won"),
        )
    )
    tallies = (
        games.where("home_won is not null").groupBy("sport", "month", F.col("model_prob").alias("start"))
        .agg(F.count("*").alias("games"), F.sum("home_won").alias("won"))
    )
    earlier = _before_each_month(games, tallies, ["start"], ["games", "won"])
    pools = _pooled(_pooled(earlier, F.floor(F.col("start") * RANGES)), F.lit(0))
    steps = pools.groupBy("sport", F.col("until").alias("month")).agg(F.sort_array(F.collect_list(F.struct("start", (F.col("won") / F.col("games")).alias("share")))).alias("steps"))
    reached = F.filter("steps", lambda step: step["start"] <= F.col("model_prob"))
    share = F.coalesce(F.try_element_at(reached, F.lit(-1)), F.try_element_at("steps", F.lit(1)))["share"]
    cost = price / 100
    return (
        games.join(steps, ["sport", "month"], "left")
        .withColumn("fair_prob", F.coalesce(share, "model_prob"))
        .select(
            "game_id", "sport", "game_date", "model_prob", "fair_prob", "market_home_price",
            (F.col("fair_prob") / cost).alias("home_value"), ((1 - F.col("fair_prob")) / (1 - cost)).alias("away_value"), "home_won",
        )
    )
