"""Late score corrections against a plain-Python statement of the same rules."""

import os

import pytest

from scoreline.operators.extract import completed_games
from scoreline.runs import snapshot_store
from scoreline.schemas import RESULT_COLUMNS, SETTLED_COLUMNS
from scoreline.sources.store import TableStore
from scoreline.sources.tables import Tables
from scoreline.streaming import corrections


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _expected(t, ids):
    """All result rows after the corrections, and the keys of changed games."""
    names = {}
    for r in t.team_aliases.collect():
        names[r.alias] = min(r.canonical, names.get(r.alias, r.canonical))

    def key(r):
        return r.sport, r.game_date, *(names.get(x, x) for x in (r.home_team, r.away_team))

    times = {r.refetch_id: r.fetched_at for r in t.feed_refetches.collect()}
    latest = {}
    for r in completed_games(t.feed_refetches.withColumnRenamed("refetch_id", "payload_id"), t.team_roster).collect():
        found = (times[r.payload_id], r.payload_id, r)
        latest[key(r)] = max(latest.get(key(r), found), found, key=lambda x: x[:2])
    stored = {}
    for r in t.game_results.collect():
        stored.setdefault(key(r), []).append(r)
    out, changed = [], set()
    for k, rows in stored.items():
        at, _, new = latest.get(k, (None, None, None))
        if new and at > max(r.inserted_at for r in rows):
            changed.add(k)
            rows = [(*r[:4], new.home_score, new.away_score, new.points_total, r.location, at, r.game_id) for r in rows]
        out += [tuple(r) for r in rows]
    for k, (at, _, new) in latest.items():
        if k not in stored:
            changed.add(k)
            out.append((*new[:8], at, ids.get(k)))
    return sorted(out, key=repr), changed


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_corrections_equal_plain_python_in_any_order(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = Tables(spark, data_dir)
    store = snapshot_store(spark, data_dir, "corrections")
    source, checkpoint = f"{data_dir}/feed_refetches.parquet", f"{store.root}/_checkpoint"
    corrections.stream_score_corrections(spark, source, store, t.team_roster, t.team_aliases, checkpoint)
    got = _rows(store.read("game_results"), RESULT_COLUMNS)

    index = corrections.with_matched_id(store.read(corrections.LISTINGS), t.forecasts, t.team_aliases)
    ids = {(r.sport, r.game_date, r._c_home, r._c_away): r.matched_id for r in index.collect()}
    expected, changed = _expected(t, ids)
    assert changed and got == expected

    # Run again with the same checkpoint, then with single batches that arrive late and twice.
    corrections.stream_score_corrections(spark, source, TableStore(spark, store.root), t.team_roster, t.team_aliases, checkpoint)
    assert _rows(store.read("game_results"), RESULT_COLUMNS) == expected
    if folder == "sf0.001":
        return
    other = snapshot_store(spark, data_dir, "corrections-late")
    half = t.feed_refetches.where("fetched_at > timestamp '2024-02-01'")
    t.feed_refetches.where("false").write.parquet(f"{other.root}/_none")
    corrections.stream_score_corrections(spark, f"{other.root}/_none", other, t.team_roster, t.team_aliases, f"{other.root}/_checkpoint")
    for batch in (half, t.feed_refetches.exceptAll(half), half):
        corrections.correct_results(other, batch, t.team_roster, t.team_aliases)
    assert _rows(other.read("game_results"), RESULT_COLUMNS) == expected
    columns = ["forecast_id", *SETTLED_COLUMNS]
    assert _rows(other.read("forecasts"), columns) == _rows(store.read("forecasts"), columns)
