"""Parsing and checking queries against plain-Python statements of the same rules."""

import datetime as dt
import json
from collections import Counter

import pytest

from scoreline import runs
from tests import brute

FOLDERS = ["sf_dir", "odd_dir"]


def _record_obj(text):
    return None if text is None else json.loads(text)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_text_responses(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = Counter(
        (r.response_id, r.sport, r.feed_date, r.position, json.dumps(_record_obj(r.record), sort_keys=True), r.error)
        for r in runs.parse_text_responses(spark, data_dir).collect()
    )
    want = Counter(
        (rid, sport, fd, pos, json.dumps(rec, sort_keys=True), err)
        for rid, sport, fd, pos, rec, err in brute.parsed_responses(data_dir)
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_game_json(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = Counter(
        (r.batch_id, r.sport, r.position, json.dumps(_record_obj(r.record), sort_keys=True), r.error)
        for r in runs.read_game_json(spark, data_dir).collect()
    )
    want = Counter(
        (bid, sport, pos, json.dumps(rec, sort_keys=True), err)
        for bid, sport, pos, rec, err in brute.batch_records(data_dir)
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_games(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {
        (r.batch_id, r.position): (r.valid, r.reason, r.total_mismatch, r.game_date)
        for r in runs.validate_games(spark, data_dir).collect()
    }
    want = {}
    for bid, _sport, pos, rec, err in brute.batch_records(data_dir):
        if err:
            continue
        reason = brute.rejection(rec)
        valid = reason is None
        mismatch = valid and rec["points_total"] != rec["home_score"] + rec["away_score"]
        want[(bid, pos)] = (valid, reason, mismatch, brute.parse_date(rec["game_date"]) if valid else None)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_gate_batches(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.sport, r.feed_date): (r.records, r.failing, r.passed) for r in runs.gate_batches(spark, data_dir).collect()}
    tally = {}
    for _rid, sport, fd, _pos, rec, err in brute.parsed_responses(data_dir):
        if err:
            continue
        n, bad = tally.get((sport, fd), (0, 0))
        tally[(sport, fd)] = (n + 1, bad + int(brute.gate_fails(sport, rec)))
    want = {k: (n, bad, bad == 0) for k, (n, bad) in tally.items()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_drop_stored_games(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    amap = brute.alias_map(data_dir)

    def canon(name):
        return amap.get(name, name)

    stored = {
        (r.sport, r.game_date, canon(r.home_team), canon(r.away_team))
        for r in brute.table(data_dir, "game_results").itertuples()
    }
    valid = []
    for bid, sport, pos, rec, err in brute.batch_records(data_dir):
        if err is None and brute.rejection(rec) is None:
            key = (sport, brute.parse_date(rec["game_date"]), canon(rec["home_team"]), canon(rec["away_team"]))
            valid.append(((bid, pos), key))
    first = {}
    for order, key in sorted(valid):
        first.setdefault(key, order)
    want = {order: (key in stored, first[key] == order) for order, key in valid}
    got = {(r.batch_id, r.position): (r.stored, r.first_in_batch) for r in runs.drop_stored_games(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_text_responses_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    as_of = dt.date(2025, 7, 1)
    parsed = brute.parsed_responses(data_dir)
    failing = {}
    for _rid, sport, fd, _pos, rec, err in parsed:
        if err is None:
            failing[(sport, fd)] = failing.get((sport, fd), False) or brute.gate_fails(sport, rec)
    answered = {r.response_id: r.answered_at for r in brute.table(data_dir, "feed_responses").itertuples()}
    amap = brute.alias_map(data_dir)

    def canon(name):
        return amap.get(name, name)

    stored = {
        (r.sport, r.game_date, canon(r.home_team), canon(r.away_team))
        for r in brute.table(data_dir, "game_results").itertuples()
    }
    candidates = []
    for rid, sport, fd, pos, rec, err in parsed:
        if err is not None or failing.get((sport, fd), True) or fd >= as_of:
            continue
        status = rec.get("game_status") if isinstance(rec, dict) else None
        if not (isinstance(status, str) and status.upper() == "FINAL"):
            continue
        candidates.append(((answered[rid], rid, pos), sport, rec))
    seen = set()
    counts = {}
    for order, sport, rec in sorted(candidates, key=lambda c: c[0]):
        rid = order[1]
        n, ins, skip, errs = counts.get(rid, (0, 0, 0, 0))
        if brute.rejection(rec) is not None:
            counts[rid] = (n + 1, ins, skip, errs + 1)
            continue
        key = (sport, brute.parse_date(rec["game_date"]), canon(rec["home_team"]), canon(rec["away_team"]))
        if key in stored or key in seen:
            counts[rid] = (n + 1, ins, skip + 1, errs)
        else:
            seen.add(key)
            counts[rid] = (n + 1, ins + 1, skip, errs)
    want = {}
    for r in brute.table(data_dir, "feed_responses").itertuples():
        no_json = any(p[0] == r.response_id and p[5] == "no_json" for p in parsed)
        gate_failed = failing.get((r.sport, r.feed_date), False)
        n, ins, skip, errs = counts.get(r.response_id, (0, 0, 0, 0))
        status = "failed" if no_json or gate_failed else ("empty" if n == 0 else "loaded")
        want[r.response_id] = (n, ins, skip, errs, status)
    got = {
        r.response_id: (r.records, r.inserted, r.skipped, r.errors, r.status)
        for r in runs.load_text_responses(spark, data_dir).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_write_game_json_round_trip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = runs.write_game_json(spark, data_dir).collect()
    results = brute.table(data_dir, "game_results")
    assert len(docs) == len(results.groupby(["sport", "game_date"]))
    got = Counter()
    for d in docs:
        records = json.loads(d.json)
        order = [(r["home_team"], r["away_team"]) for r in records]
        assert order == sorted(order)
        for r in records:
            assert r["game_date"] == d.game_date.isoformat()
            got[(d.sport, r["game_date"], r["home_team"], r["away_team"], r["home_score"], r["away_score"],
                 r["points_total"], r["location"], r["game_id"])] += 1
    want = Counter(
        (r.sport, r.game_date.isoformat(), r.home_team, r.away_team, r.home_score, r.away_score, r.points_total,
         r.location, r.game_id)
        for r in results.itertuples()
    )
    assert got == want
