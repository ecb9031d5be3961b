"""Scores of all sources side by side, on rows made up for the test and against a plain-Python statement."""

import datetime as dt
import json
import os

from scoreline.operators.extract import extract_all_games, finished
from scoreline.operators.quality import dedupe_results, parse_text_responses, with_validation
from scoreline.operators.reconcile import reconcile_sources
from scoreline.runs import reconcile_sources as over_folder
from scoreline.sources.feeds import read_game_json
from scoreline.sources.tables import TABLE_COLUMNS, Tables

DAY = dt.date(2025, 1, 2)


def _frame(spark, table, rows, **renamed):
    ddl = ", ".join(f"{renamed.get(n, n)} {t}" for n, t in TABLE_COLUMNS[table])
    return spark.createDataFrame(rows, ddl)


def _payload(*games):
    """A made-up scoreboard document of finished games (home, away, home score, away score)."""
    sides = [[{"homeAway": s, "score": str(n), "team": {"displayName": t}} for s, t, n in (("home", h, x), ("away", a, y))] for h, a, x, y in games]
    return json.dumps({"events": [{"status": {"type": {"state": "post"}}, "competitions": [{"competitors": c}]} for c in sides]})


def _records(*games, status="Final"):
    return json.dumps(
        [
            {"game_date": "2025-1-2", "home_team": h, "away_team": a, "home_score": x, "away_score": y, "points_total": x + y, "location": "Hall", "game_status": status}
            for h, a, x, y in games
        ]
    )


def test_latest_statement_of_each_source_counts(spark):
    at = [dt.datetime(2025, 1, 3, hour) for hour in range(5)]
    payloads = _frame(spark, "feed_payloads", [(1, "nba", DAY, at[1], 200, _payload(("A", "B", 1, 2), ("C", "D", 5, 6))), (9, "nba", DAY, at[2], 200, _payload(("A", "B", 3, 2)))])
    refetches = _frame(spark, "feed_payloads", [(2, "nba", DAY, at[2], 200, _payload(("A", "B", 4, 2), ("A", "B", 7, 7))), (3, "nba", DAY, at[4], 503, _payload(("A", "B", 8, 8)))], payload_id="refetch_id")
    batches = _frame(spark, "game_batches", [(1, "nba", "x", at[1], _records(("a", "B", 4, 2))), (2, "nba", "y", at[1], _records(("E", "F", 1, 0), ("E", "F", 2, 0))), (3, "nba", "z", at[2], _records(("E", "F", 9, 9), status="In Progress"))])
    responses = _frame(spark, "feed_responses", [(1, 1, "nba", DAY, at[1], "Here: " + _records(("C", "D", 5, 7), status="FINAL"), 1), (2, 1, "nba", DAY, at[2], "none", 1)])
    results = _frame(spark, "game_results", [("nba", DAY, "A", "B", 4, 2, 6, "Hall", at[1], None), ("nba", DAY, "G", "H", 4, 2, 6, "Hall", at[1], None)])
    aliases = spark.createDataFrame([("a", "A", "nba")], "alias string, canonical string, sport string")
    roster = _frame(spark, "team_roster", [])
    got = {r.home_team: tuple(r)[4:] for r in reconcile_sources(payloads, refetches, batches, responses, results, roster, aliases).collect()}
    assert got == {
        "A": (4, 2, 4, 2, None, None, 4, 2, "agreed"),  # of equally late fetches the refetch, of its repeats the first
        "C": (5, 6, None, None, 5, 7, None, None, "disputed"),
        "E": (None, None, 2, 0, None, None, None, None, "unstored"),
        "G": (None, None, None, None, None, None, 4, 2, "unbacked"),
    }


def test_equals_plain_python(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, data_dir)
    names = {}
    for r in t.team_aliases.collect():
        names[r.alias] = min(r.canonical, names.get(r.alias, r.canonical))
    latest = {}

    def say(source, r, order):
        key = r.sport, r.game_date, names.get(r.home_team, r.home_team), names.get(r.away_team, r.away_team)
        said = latest.setdefault(key, {})
        said[source] = max(said.get(source, (order, r.home_score, r.away_score)), (order, r.home_score, r.away_score))

    for again, fetches in enumerate((t.feed_payloads, t.feed_refetches.withColumnRenamed("refetch_id", "payload_id"))):
        for r in extract_all_games(fetches.where("http_status = 200"), t.team_roster).where(finished()).withColumnRenamed("feed_date", "game_date").collect():
            say(0, r, (r.fetched_at, again, r.payload_id, -r.event_index))
    for source, parsed, table, unit, at in (
        (1, read_game_json(t.game_batches), t.game_batches, "batch_id", "uploaded_at"), (2, parse_text_responses(t.feed_responses), t.feed_responses, "response_id", "answered_at"),
    ):
        times = {r[unit]: r[at] for r in table.collect()}
        for r in with_validation(parsed.where("record is not null")).where("valid").collect():
            if (r.game_status or "").lower() == "final":
                say(source, r, (times[r[unit]], r[unit], r.position))
    for r in dedupe_results(t.game_results, t.team_aliases).collect():
        say(3, r, ())
    want = {}
    for key, said in latest.items():
        scores = {v[1:] for v in said.values()}
        verdict = "disputed" if len(scores) > 1 else "unbacked" if set(said) == {3} else "agreed" if 3 in said else "unstored"
        want[key] = (*(x for s in range(4) for x in (said[s][1:] if s in said else (None, None))), verdict)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in over_folder(spark, data_dir).collect()}
    assert got == want and len({v[-1] for v in want.values()}) > 2
