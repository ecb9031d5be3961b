"""Jobs that write: loads, settlement, publishing and repairs, checked by their properties."""

import contextlib
import datetime as dt
import io
import json
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from scoreline import runs
from scoreline.operators import extract, settlement, teams
from scoreline.plans import loading, repairs
from scoreline.plans import settle as settle_plan
from scoreline.schemas import RESULT_COLUMNS, RESULT_DDL, SETTLED_COLUMNS
from scoreline.session import new_run_folder
from scoreline.sources import results_table
from scoreline.sources.store import CheckFailed, TableStore
from scoreline.sources.tables import Tables
from scoreline.streaming import ingest

LOAD_TIME = dt.datetime(2025, 7, 1, 6, 0)
DAYS = ["2023-10-22", "2022-12-16", "2023-01-04", "2023-04-26"]


def _empty_results_store(spark, data_dir, label):
    """A store with the folder's forecasts and an empty results table."""
    store = TableStore(spark, new_run_folder(spark, label))
    store.create("game_results", spark.createDataFrame([], RESULT_DDL), results_table.RESULT_PARTITIONS)
    t = Tables(spark, data_dir)
    store.adopt("forecasts", f"{data_dir}/forecasts.parquet", t.forecasts.schema)
    return store


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _load_day(spark, store, data_dir, day):
    t = Tables(spark, data_dir)
    return loading.daily_update(
        spark, store, t.feed_payloads, t.team_roster, t.team_aliases, f"{store.root}/_run_{uuid.uuid4().hex}", LOAD_TIME,
        day=day, as_of="2025-07-01",
    )


def test_daily_update_loads_once(spark, sf_dir):
    store = _empty_results_store(spark, sf_dir, "daily-twice")
    first = _load_day(spark, store, sf_dir, DAYS[0])
    rows = {r.sport: r for r in first.outcomes.collect()}
    assert set(rows) == {"nba", "nhl", "nfl"}
    assert sum(r.inserted for r in rows.values()) > 0
    assert store.read("game_results").count() == first.inserted
    second = _load_day(spark, store, sf_dir, DAYS[0])
    again = {r.sport: r for r in second.outcomes.collect()}
    assert all(r.inserted == 0 for r in again.values())
    assert sum(r.skipped for r in again.values()) == first.inserted
    assert store.read("game_results").count() == first.inserted


def test_daily_update_uses_latest_fetch(spark, sf_dir):
    store = _empty_results_store(spark, sf_dir, "daily-latest")
    result = _load_day(spark, store, sf_dir, DAYS[0])
    t = Tables(spark, sf_dir)
    day = F.lit(DAYS[0]).cast("date")
    ok = t.feed_payloads.where((F.col("http_status") == 200) & (F.col("feed_date") == day))
    latest = ok.groupBy("sport").agg(F.max(F.struct("fetched_at", "payload_id")).alias("l"))
    chosen = ok.join(latest.select("sport", F.col("l.payload_id").alias("payload_id")), ["sport", "payload_id"])
    games = extract.extract_all_games(chosen, t.team_roster).where(extract.finished())
    expected = games.select("sport", "home_team", "away_team").distinct().count()
    assert result.inserted == expected


def test_backfill_equals_day_by_day(spark, sf_dir):
    t = Tables(spark, sf_dir)
    one = _empty_results_store(spark, sf_dir, "backfill-one")
    loading.backfill(
        spark, one, t.feed_payloads, t.team_roster, t.team_aliases, f"{one.root}/_run", LOAD_TIME,
        "2022-12-12", "2022-12-20", as_of="2025-07-01",
    )
    daily = _empty_results_store(spark, sf_dir, "backfill-daily")
    day = dt.date(2022, 12, 12)
    while day <= dt.date(2022, 12, 20):
        _load_day(spark, daily, sf_dir, day.isoformat())
        day += dt.timedelta(days=1)
    cols = [c for c in RESULT_COLUMNS if c != "inserted_at"]
    assert _multiset(one.read("game_results"), cols) == _multiset(daily.read("game_results"), cols)
    assert _multiset(one.read("forecasts"), ["forecast_id", *SETTLED_COLUMNS]) == _multiset(
        daily.read("forecasts"), ["forecast_id", *SETTLED_COLUMNS]
    )


def test_settling_twice_changes_nothing(spark, sf_dir):
    store = runs.snapshot_store(spark, sf_dir, "settle-twice")
    before = store.read("forecasts").count()
    first = settle_plan.settle_and_publish(store)
    assert first.published_version is not None and first.filled_cells > 0
    settled = _multiset(store.read("forecasts"), ["forecast_id", *SETTLED_COLUMNS])
    second = settle_plan.settle_and_publish(store)
    assert second.published_version is None
    assert _multiset(store.read("forecasts"), ["forecast_id", *SETTLED_COLUMNS]) == settled
    assert store.read("forecasts").count() == before


def test_settlement_keeps_unknown_columns(spark, sf_dir):
    t = Tables(spark, sf_dir)
    # A made-up pass-through column, standing for any column the library does not know.
    extra = t.forecasts.withColumn("desk", F.lit("east"))
    out = settlement.settle_forecasts(extra, t.game_results)
    assert "desk" in out.columns and out.columns[-7:] == list(SETTLED_COLUMNS)
    assert out.count() == extra.count()


def test_publish_failed_check_keeps_old_rows(spark, sf_dir):
    store = runs.snapshot_store(spark, sf_dir, "publish-check")
    old = _multiset(store.read("game_results"), RESULT_COLUMNS)
    with pytest.raises(CheckFailed):
        store.publish("game_results", store.read("game_results").limit(3), check=lambda staged: staged.count() > 3)
    assert _multiset(store.read("game_results"), RESULT_COLUMNS) == old


def test_publish_from_itself(spark, sf_dir):
    store = runs.snapshot_store(spark, sf_dir, "publish-self")
    current = store.read("game_results")
    # Made-up new rows computed from the table itself: locations in capitals.
    store.publish("game_results", current.withColumn("location", F.upper("location")))
    assert store.read("game_results").where(F.col("location") != F.upper("location")).count() == 0


def test_load_game_files_counts_and_no_repeats(spark, sf_dir):
    t = Tables(spark, sf_dir)
    store = _empty_results_store(spark, sf_dir, "files")
    result = loading.load_game_files(spark, store, t.game_batches, t.team_aliases, f"{store.root}/_run", LOAD_TIME)
    rows = result.outcomes.collect()
    assert all(r.records == r.inserted + r.skipped + r.errors for r in rows)
    assert sum(r.inserted for r in rows) == result.inserted == store.read("game_results").count()
    amap = teams.alias_map(t.team_aliases)
    stored = teams.with_canonical(store.read("game_results"), "home_team", "h", amap)
    stored = teams.with_canonical(stored, "away_team", "a", amap)
    assert stored.groupBy("sport", "game_date", "h", "a").count().where("count > 1").count() == 0
    again = loading.load_game_files(spark, store, t.game_batches, t.team_aliases, f"{store.root}/_run2", LOAD_TIME)
    assert again.inserted == 0


def test_append_results_dispositions(spark, odd_dir):
    t = Tables(spark, odd_dir)
    store = runs.snapshot_store(spark, odd_dir, "append")
    before = store.read("game_results").count()
    result = loading.append_results(spark, store, t.game_batches, t.team_aliases, f"{store.root}/_run", LOAD_TIME)
    disp = result.outcomes.collect()
    records = runs.read_game_json(spark, odd_dir).where("record IS NOT NULL").count()
    assert len(disp) == records
    assert {r.disposition for r in disp} <= {"inserted", "skipped", "error"}
    assert all((r.reason is None) == (r.disposition != "error") for r in disp)
    inserted = sum(r.disposition == "inserted" for r in disp)
    assert store.read("game_results").count() == before + inserted
    keep_all = runs.snapshot_store(spark, odd_dir, "append-all")
    everything = loading.append_results(
        spark, keep_all, t.game_batches, t.team_aliases, f"{keep_all.root}/_run", LOAD_TIME, skip_duplicates=False
    )
    assert "skipped" not in {r.disposition for r in everything.outcomes.collect()}


def test_replace_dates_only_touches_listed_dates(spark, sf_dir):
    store = runs.snapshot_store(spark, sf_dir, "replace")
    old = store.read("game_results")
    listed = ["2025-02-09", "2024-01-01"]
    on = (F.col("sport") == "nfl") & F.col("game_date").isin([F.lit(d).cast("date") for d in listed])
    untouched = _multiset(old.where(~on), RESULT_COLUMNS)
    corrected = old.where((F.col("sport") == "nfl") & (F.col("game_date") == F.lit("2025-02-09").cast("date")))
    # A made-up correction of one stored game: its home score plus one.
    corrected = corrected.limit(1).withColumn("home_score", F.col("home_score") + 1)
    expected_new = _multiset(corrected, RESULT_COLUMNS)
    results_table.replace_dates_in_place(store, "nfl", listed, corrected)
    new = store.read("game_results")
    assert _multiset(new.where(~on), RESULT_COLUMNS) == untouched
    assert _multiset(new.where(on), RESULT_COLUMNS) == expected_new


def test_add_column_if_absent_twice(spark, sf_dir):
    folder = new_run_folder(spark, "older")
    older = Tables(spark, sf_dir).game_results.drop("game_id")
    older.write.parquet(f"{folder}/source")
    store = TableStore(spark, f"{folder}/store")
    store.adopt("game_results", f"{folder}/source", older.schema)
    assert results_table.add_column_if_absent(spark, store).first().added is True
    assert results_table.add_column_if_absent(spark, store).first().added is False
    table = store.read("game_results")
    assert table.columns[-1] == "game_id" and table.where("game_id IS NOT NULL").count() == 0
    assert table.count() == older.count()


def test_catch_up_dry_run_writes_nothing(spark, sf_dir):
    t = Tables(spark, sf_dir)
    store = runs.snapshot_store(spark, sf_dir, "catchup-dry")
    before = store.read("game_results").count()
    result = loading.catch_up(
        spark, store, t.feed_payloads, t.team_roster, t.team_aliases, f"{store.root}/_run", LOAD_TIME,
        as_of="2025-07-01", dry_run=True,
    )
    planned = runs.catch_up_dates(spark, sf_dir).count()
    assert result.outcomes.count() == planned
    assert store.read("game_results").count() == before


def test_fix_result_dates_resettles_only_listed(spark, sf_dir):
    t = Tables(spark, sf_dir)
    store = runs.snapshot_store(spark, sf_dir, "fix")
    out = repairs.fix_result_dates(store, t.game_batches, t.team_aliases, "nfl", ["2025-02-09"], LOAD_TIME)
    day = F.lit("2025-02-09").cast("date")
    kept = t.game_results.where(~((F.col("sport") == "nfl") & (F.col("game_date") == day)))
    assert _multiset(out.where(~((F.col("sport") == "nfl") & (F.col("game_date") == day))), RESULT_COLUMNS) == (
        _multiset(kept, RESULT_COLUMNS)
    )
    expected = settlement.resettle_dates(t.forecasts, out, ["2025-02-09"])
    assert _multiset(store.read("forecasts"), ["forecast_id", *SETTLED_COLUMNS]) == _multiset(
        expected, ["forecast_id", *SETTLED_COLUMNS]
    )


def test_repair_merge_reports_changes(spark, sf_dir):
    t = Tables(spark, sf_dir)
    store = runs.snapshot_store(spark, sf_dir, "merge")
    rows, changed = repairs.repair_game_ids(store, t.team_aliases, "merge")
    merged = runs.merge_game_ids(spark, sf_dir)
    assert changed == merged.where("changed").count()
    assert rows.count() == t.game_results.count()


@pytest.mark.parametrize("files", [1, 3])
def test_stream_equals_batch_and_restarts_cleanly(spark, sf_dir, files):
    t = Tables(spark, sf_dir)
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = TableStore(spark, f"{folder}/store")
    source = f"{sf_dir}/feed_payloads.parquet"
    if files > 1:
        t.feed_payloads.repartition(files).write.parquet(f"{folder}/feed_payloads.parquet")
        source = f"{folder}/feed_payloads.parquet"
    args = (spark, source, store, t.team_roster, t.team_aliases, t.forecasts, f"{folder}/checkpoint")
    ingest.stream_feed_ingest(*args)
    first = _multiset(store.read("stream_results"), [c for c in RESULT_COLUMNS if c != "inserted_at"])
    assert first
    store = TableStore(spark, f"{folder}/store")  # opened again over the same folder
    ingest.stream_feed_ingest(*args[:2], store, *args[3:])
    assert _multiset(store.read("stream_results"), [c for c in RESULT_COLUMNS if c != "inserted_at"]) == first
    with pytest.raises(RuntimeError, match="progress"):
        ingest.stream_feed_ingest(*args[:2], TableStore(spark, f"{folder}/other"), *args[3:])
    empty = spark.createDataFrame([], RESULT_DDL)
    batch = ingest.new_games(t.feed_payloads, empty, t.team_roster, t.team_aliases, t.forecasts, LOAD_TIME)
    assert first == _multiset(batch, [c for c in RESULT_COLUMNS if c != "inserted_at"])


def test_settlement_without_broadcast_matches(spark, sf_dir, monkeypatch):
    """Above the broadcast bound the settlement join shuffles; its result is the same."""
    from scoreline.functions import joins

    t = Tables(spark, sf_dir)
    cols = ["forecast_id", *SETTLED_COLUMNS]
    broadcast = _multiset(settlement.settle_forecasts(t.forecasts, t.game_results), cols)
    monkeypatch.setattr(joins, "GAME_BROADCAST_ROWS", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = settlement.settle_forecasts(t.forecasts, t.game_results)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            shuffled.explain()
        plan = buf.getvalue()
        assert "BroadcastHashJoin" not in plan
        assert _multiset(shuffled, cols) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_emptied_date_stays_empty(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    rows = spark.createDataFrame([(1, "nba", "2024-01-01"), (2, "nba", "2024-01-01"), (3, "nba", "2024-01-02")], "v int, sport string, day string")
    store.create("games", rows.where("false"), partition_by=("sport", "day"))
    store.append("games", rows)
    store.replace_partitions("games", rows.where("false"), [{"sport": "nba", "day": "2024-01-01"}])
    store.append("games", rows.where("v = 1"))
    assert sorted(r.v for r in store.read("games").collect()) == [1, 3]


def test_file_load_leaves_forecasts_alone_and_counts_null_records(spark, sf_dir):
    store = runs.snapshot_store(spark, sf_dir, "files")
    before = store.version("forecasts")
    game = '{"game_date": "2025-01-02", "home_team": "A", "away_team": "B", "home_score": 1, "away_score": 2, "points_total": 3, "location": "C", "game_status": "Final"}'
    files = [(1, "nba", "made-up.json", LOAD_TIME, f"\n [{game}, null]")]
    batches = spark.createDataFrame(files, "batch_id long, sport string, file_name string, uploaded_at timestamp, content string")
    result = loading.load_game_files(spark, store, batches, Tables(spark, sf_dir).team_aliases, new_run_folder(spark, "files"), LOAD_TIME)
    row = result.outcomes.first()
    assert (row.records, row.inserted, row.errors, row.status) == (2, 1, 1, "loaded")
    assert store.version("forecasts") == before


def test_load_game_folder(spark, tmp_path, sf_dir):
    """Made-up game files: each game once by file number, unreadable files listed, bad records kept aside."""
    def record(home, score, **other):
        return {"game_date": "2024-1-5", "home_team": home, "away_team": "B", "home_score": score, "away_score": 1, "points_total": score + 1, "location": "Hall"} | other

    files = {"10": [record("A", 3), record("C", 5)], "9": [record("A", 2), record("D", 4, game_id="x"), None], "11": [record("E", 1.5)]}
    (tmp_path / "nba").mkdir()
    for name, records in files.items():
        (tmp_path / "nba" / f"{name}.json").write_text("\n" + json.dumps(records, indent=1))
    (tmp_path / "nba" / "12.json").write_text('[{"game_date": "20')
    store = TableStore(spark, new_run_folder(spark, "folder"))
    t = Tables(spark, sf_dir)
    for inserted in (3, 0):  # a second load finds every game stored
        run = f"{store.root}/_run_{uuid.uuid4().hex}"
        result = loading.load_game_folder(spark, store, str(tmp_path), t.forecasts, t.team_aliases, run, LOAD_TIME)
        assert result.inserted == inserted
        assert [r.path.rsplit("/", 1)[1] for r in result.outcomes.collect()] == ["12.json"]
        assert sorted(r.reason for r in result.dispositions.where("disposition = 'error'").collect()) == ["bad_score", "missing_field"]
    rows = store.read("game_results").collect()
    assert sorted((r.sport, str(r.game_date), r.home_team, r.home_score, r.game_id) for r in rows) == [
        ("nba", "2024-01-05", "A", 2, None), ("nba", "2024-01-05", "C", 5, None), ("nba", "2024-01-05", "D", 4, None),
    ]


def test_retry_repeats_only_days_that_failed_again(spark, sf_dir):
    store = runs.snapshot_store(spark, sf_dir, "retry")
    t = Tables(spark, sf_dir)
    seen = []
    for _ in range(2):
        run = f"{store.root}/_run_{uuid.uuid4().hex}"
        result = loading.retry_failed_days(spark, store, t.feed_payloads, t.team_roster, t.team_aliases, run, LOAD_TIME)
        seen.append({(r.sport, r.feed_date): r.status for r in result.outcomes.collect()})
    first, second = seen
    assert set(second) == {day for day, status in first.items() if status == "failed"} < set(first)
    history = store.read("run_outcomes")
    assert history.count() == t.run_outcomes.count() + len(first) + len(second)
    assert history.select("run_id").distinct().count() == history.count()
