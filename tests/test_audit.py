"""Games of text responses against those of their payloads; all rows are made up for the test."""

import datetime as dt
import json

from scoreline.operators.audit import audit_text_responses
from scoreline.sources.tables import TABLE_COLUMNS

DAY = dt.date(2024, 1, 5)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {kind}" for c, kind in TABLE_COLUMNS[name]))


def _event(home, away, home_score, away_score, state="post"):
    sides = [("home", home, home_score), ("away", away, away_score)]
    competitors = [{"homeAway": s, "score": str(n), "team": {"displayName": t}} for s, t, n in sides]
    return {"status": {"type": {"state": state}}, "competitions": [{"competitors": competitors}]}


def _record(home, away, home_score, away_score, status="Final"):
    return {
        "game_date": str(DAY), "home_team": home, "away_team": away, "home_score": home_score, "away_score": away_score,
        "points_total": home_score + away_score, "location": "Hall", "game_status": status,
    }


def test_verdicts(spark):
    payload = json.dumps({"events": [
        _event("A", "B", 100, 90), _event("C", "D", 80, 70), _event("E", "F", 60, 50), _event("G", "H", 1, 2, "in"),
    ]})
    payloads = _table(spark, "feed_payloads", [
        (1, "nba", DAY, None, 200, payload), (2, "nba", DAY, None, 503, payload[:-20]),
    ])
    text = "Here you are: " + json.dumps([
        _record("alpha", "B", 100, 90), _record("C", "D", 81, 70, "FINAL"), _record("C", "D", 80, 70), _record("G", "H", 1, 2), _record("E", "F", 60, 50, "In Progress"),
    ])
    one = json.dumps([_record("A", "B", 100, 90)])
    responses = _table(spark, "feed_responses", [
        (10, 1, "nba", DAY, None, text, None), (11, 2, "nba", DAY, None, one, None), (12, 9, "nba", DAY, None, one, None), (13, 9, "nba", DAY, None, "none", None),
    ])
    aliases = _table(spark, "team_aliases", [("alpha", "A", "nba")])
    found = audit_text_responses(responses, payloads, _table(spark, "team_roster", []), aliases).collect()
    assert sorted((r.response_id, r.home_team, r.reported_home, r.source_home, r.verdict) for r in found if r.reported_home) == [
        (10, "A", 100, 100, "same"), (10, "C", 81, 80, "altered"), (10, "G", 1, None, "invented"), (11, "A", 100, None, "unchecked"), (12, "A", 100, None, "unchecked"),
    ]
    assert [tuple(r) for r in found if not r.reported_home] == [(10, DAY, "E", "F", None, None, 60, 50, "missing")]
