"""Predictions from earlier games, against plain statements of the same rules, on small rows made up for the tests."""

import datetime as dt
import math
import random

import numpy as np

from scoreline.operators.predictions import fit_strengths, predict_games, track_edges
from scoreline.sources.tables import TABLE_COLUMNS

DDL = {table: ", ".join(f"{n} {t}" for n, t in TABLE_COLUMNS[table]) for table in ("game_results", "forecasts", "team_aliases")}
AT = dt.datetime(2024, 1, 1)


def _result(day, home, away, scores, game_id=None, at=AT):
    return ("nba", day, home, away, *scores, sum(scores), "Hall", at, game_id)


def _forecast(number, game_id, ticker, prob, price, at=AT):
    values = {
        "forecast_id": f"f{number:05}", "sport": "nba", "game_id": game_id, "event_ticker": ticker, "market_ticker": "m", "team_away": "Owls",
        "team_home": "Bears", "created_at": at, "model_home_win_prob": prob, "market_home_price": price,
    }
    return tuple(values.get(name) for name, _ in TABLE_COLUMNS["forecasts"])


def _loss(games, logs, factor):
    """The fitted sum, stated game by game."""
    total = (sum(x * x for x in logs.values()) + factor * factor) / 2
    for home, away, (own, other) in games:
        p = 1 / (1 + math.exp(-(factor + logs[home] - logs[away])))
        won = 0.5 if own == other else float(own > other)
        total -= won * math.log(p) + (1 - won) * math.log(1 - p)
    return total


def test_strengths_minimise_the_sum_over_earlier_games(spark):
    rng = random.Random(5)
    teams = ["Bears", "Owls", "Elks", "Crows"]
    played = [(*rng.sample(teams, 2), rng.choice([(90, 80), (70, 80), (80, 80), (99, 80)])) for _ in range(40)]
    rows = [_result(dt.date(2024, 1 + i // 25, 1 + i % 25), *game) for i, game in enumerate(played)]
    rows += [rows[3], _result(dt.date(2024, 3, 1), "Bears", "Newts", (1, 0)), _result(dt.date(2024, 3, 2), "Bears B.", "Owls", (0, 1))]
    aliases = spark.createDataFrame([("Bears B.", "Bears", "nba")], DDL["team_aliases"])
    found = predict_games(spark.createDataFrame(rows, DDL["game_results"]), aliases).collect()
    assert len(found) == 42
    assert all((r.home_strength, r.away_strength, r.home_factor, r.home_win_prob) == (1, 1, 1, 0.5) for r in found if r.game_date.month == 1)

    for month, games in ((2, played[:25]), (3, played)):
        now = [r for r in found if r.game_date.month == month]
        logs = {r[f"{side}_team"]: math.log(r[f"{side}_strength"]) for r in now for side in ("home", "away")}
        factor = math.log(now[0].home_factor)
        if month == 3:
            newts = next(r for r in now if r.away_team == "Newts")
            assert newts.away_strength == 1 and newts.home_won == 1
            assert math.isclose(newts.home_win_prob, newts.home_factor * newts.home_strength / (newts.home_factor * newts.home_strength + 1))
            continue  # two of the teams don't play in March
        least = _loss(games, logs, factor)
        for team in teams:
            for change in (-1e-3, 1e-3):
                assert _loss(games, logs | {team: logs[team] + change}, factor) > least
        assert min(_loss(games, logs, factor + x) for x in (-1e-3, 1e-3)) > least


def test_strengths_of_one_sided_records_are_finite():
    home, away = np.array([0, 0, 1]), np.array([1, 2, 2])
    games = np.array([1e6, 1e6, 1e6])
    x = fit_strengths(home, away, games, games.copy(), 3)
    chance = 1 / (1 + np.exp(-(x[home] - x[away] + x[-1])))
    slope = np.bincount(home, games * (chance - 1), 3) - np.bincount(away, games * (chance - 1), 3) + x[:3]
    assert np.isfinite(x).all() and np.abs(slope).max() < 1e-4


def _best_fit(points, at):
    """Value at ``at`` of the best non-decreasing fit, by its formula: the greatest over starts of the least average."""
    probs = sorted({p for p, _ in points})
    known = max((p for p in probs if p <= at), default=probs[0])
    def average(a, b):
        inside = [won for p, won in points if a <= p <= b]
        return sum(inside) / len(inside)
    return max(min(average(a, b) for b in probs if b >= known) for a in probs if a <= known)


def test_edges_follow_the_record_before_the_month(spark):
    rng = random.Random(8)
    names = ("JAN", "FEB", "MAR")
    forecasts, results, games = [], [], {}
    for i in range(120):
        month, day = 1 + i % 3, 2 + i % 20
        prob, price = rng.randint(1, 25) / 26, float(rng.randint(1, 99))
        won = None if i % 10 == 9 else int(rng.random() < prob)
        games[f"g{i}"] = (month, prob, price, won)
        ticker = f"NBA-24{names[month - 1]}{day:02}OWLBEA"
        start = dt.datetime(2024, month, day)
        forecasts += [
            _forecast(4 * i, f"g{i}", ticker, 0.99, 50.0, start - dt.timedelta(hours=9)),  # an older one
            _forecast(4 * i + 1, f"g{i}", ticker, prob, price, start - dt.timedelta(hours=1)),
            _forecast(4 * i + 2, f"g{i}", ticker, 0.01, 100.0, start - dt.timedelta(minutes=1)),  # no usable price
            _forecast(4 * i + 3, f"g{i}", ticker, 0.01, 50.0, start),  # on the day itself
        ]
        if won is not None:
            results.append(_result(start.date(), "Bears", "Owls", (won, 1 - won), f"g{i}"))
    forecasts += [forecasts[1], _forecast(999, None, "NBA-24JAN02OWLBEA", 0.5, 50.0), _forecast(998, "undated", "NBA", 0.5, 50.0)]
    found = track_edges(spark.createDataFrame(forecasts, DDL["forecasts"]), spark.createDataFrame(results, DDL["game_results"])).collect()
    assert sorted(r.game_id for r in found) == sorted(games)
    for r in found:
        month, prob, price, won = games[r.game_id]
        earlier = [(p, w) for m, p, _, w in games.values() if m < month and w is not None]
        fair = _best_fit(earlier, prob) if earlier else prob
        assert (r.model_prob, r.market_home_price, r.home_won) == (prob, price, won)
        assert math.isclose(r.fair_prob, fair, abs_tol=1e-12)
        assert math.isclose(r.home_value, fair * 100 / price, abs_tol=1e-9) and math.isclose(r.away_value, (1 - fair) / (1 - price / 100), abs_tol=1e-9)


def test_empty_tables_give_no_rows(spark):
    results, forecasts, aliases = (spark.createDataFrame([], DDL[t]) for t in ("game_results", "forecasts", "team_aliases"))
    assert predict_games(results, aliases).count() == 0
    assert track_edges(forecasts, results).count() == 0
