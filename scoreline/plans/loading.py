"""Loading games into the results table from feeds, uploaded files and model responses.

Every load follows the same plan:

1. Build one row per candidate game record with its parsed columns and a
   validation ``reason`` (NULL when valid).
2. Give every record a disposition: 'error' (invalid), 'skipped' (its
   canonical key is already stored, or an earlier record of the run has it)
   or 'inserted'; attach the forecast game id to valid records.
3. Write the dispositions once to the run folder, so the counts and the rows
   appended come from the same materialised data and later appends cannot
   change them, then append the inserted rows in one write.
4. Settle whatever forecasts have a result but lack values, also those that
   an earlier load left when it died.
5. Loads of feed days add their outcomes to the run history, once for each
   load time.

All steps are joins and aggregations on game grain: ids come from the stored
index of forecast games, not from the forecasts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.operators.calendar import catch_up_dates, sport_days
from scoreline.operators.extract import extract_all_games, finished
from scoreline.operators.matching import stored_canonical_keys, with_matched_id
from scoreline.operators.quality import gate_batches, parse_text_responses, with_validation
from scoreline.operators.reports import sport_freshness
from scoreline.operators.teams import alias_map, with_canonical, with_official
from scoreline.plans.settle import SettlementReport, settle_and_publish
from scoreline.schemas import RESULT_COLUMNS, SPORTS
from scoreline.session import materialize
from scoreline.sources.feeds import read_game_files, read_game_json
from scoreline.sources.forecasts_table import coverage_of_games, forecast_games
from scoreline.sources.results_table import create_results_table
from scoreline.sources.store import TableStore
from scoreline.sources.tables import TABLE_COLUMNS

RESULTS = "game_results"
RUN_OUTCOMES = "run_outcomes"
RUN_OUTCOMES_DDL = ", ".join(f"{n} {t}" for n, t in TABLE_COLUMNS[RUN_OUTCOMES])


@dataclass
class LoadResult:
    """What a load returns: per-unit outcomes, per-record dispositions, settlement."""

    outcomes: DataFrame
    dispositions: DataFrame
    inserted: int
    settlement: SettlementReport | None
    reports: dict | None = None


def dispositions(
    candidates: DataFrame,
    stored: DataFrame,
    forecasts: DataFrame,
    aliases: DataFrame,
    order: list[str],
    skip_duplicates: bool = True,
) -> DataFrame:
    """Label each candidate record 'error', 'skipped' or 'inserted' and attach game ids.

    ``candidates`` carries the result columns (``game_date`` parsed), a ``reason``
    column and the ``order`` columns that decide which of several records with
    the same canonical key comes first.
    """
    amap = alias_map(aliases)
    rows = with_canonical(candidates, "home_team", "_c_home", amap)
    rows = with_canonical(rows, "away_team", "_c_away", amap)
    # Parsing and checking run once: the branches below (stored keys, first
    # record per key, game ids for the records' dates) all read this copy.
    rows = materialize(rows)
    key = ["sport", "game_date", "_c_home", "_c_away"]
    valid = F.col("reason").isNull()
    stored_keys = stored_canonical_keys(stored, aliases)
    first = (
        rows.where(valid)
        .groupBy(*key)
        .agg(F.min(F.struct(*order)).alias("_first"))
    )
    rows = rows.join(stored_keys, key, "left").join(first, key, "left")
    is_first = F.coalesce(F.struct(*order) == F.col("_first"), F.lit(False))
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    if skip_duplicates:
        skip = is_stored | ~is_first
    else:
        skip = F.lit(False)
    disposition = F.when(~valid, "error").when(skip, "skipped").otherwise("inserted")
    rows = rows.withColumn("disposition", disposition).drop("_stored", "_first")
    matched = with_matched_id(rows, forecasts, aliases, own_dates=True)
    return matched.withColumn("game_id", F.when(valid, F.col("matched_id"))).drop(
        "matched_id", "candidates", "_c_home", "_c_away"
    )


def _materialise(spark: SparkSession, df: DataFrame, run_folder: str, name: str) -> DataFrame:
    path = f"{run_folder}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def apply_load(
    spark: SparkSession,
    store: TableStore,
    disp: DataFrame,
    run_folder: str,
    load_time,
    settle: bool = True,
    dry_run: bool = False,
    compat: bool = False,
):
    """Materialise dispositions, append inserted rows, settle; returns (dispositions, inserted, report)."""
    if dry_run:
        return disp, None, None
    disp = _materialise(spark, disp, run_folder, "dispositions")
    new_rows = disp.where(F.col("disposition") == "inserted").select(
        *[c for c in RESULT_COLUMNS if c not in ("inserted_at", "game_id")],
        F.lit(load_time).cast("timestamp").alias("inserted_at"),
        "game_id",
    )
    inserted = new_rows.count()
    report = None
    if inserted:
        store.append(RESULTS, new_rows.select(*RESULT_COLUMNS))
    if settle:
        report = settle_and_publish(store, compat)
    return disp, inserted, report


# --- feed payloads: daily update, backfill, catch-up ------------------------------------------


def feed_candidates(
    payloads: DataFrame, roster: DataFrame, aliases: DataFrame, planned: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Finished games of the latest usable fetch of each planned sport-day.

    Returns (candidates, fetch) where ``fetch`` has one row per planned sport-day
    that has a usable payload, with ``readable`` telling whether it parsed.
    """
    # The plan holds one row per sport and day of the requested range: its size is
    # known on the driver from the range, whatever the size of the payload table.
    ok = payloads.where(F.col("http_status") == 200).join(F.broadcast(planned), ["sport", "feed_date"], "left_semi")
    latest = ok.groupBy("sport", "feed_date").agg(F.max(F.struct("fetched_at", "payload_id")).alias("_l"))
    chosen = ok.join(
        latest.select("sport", "feed_date", F.col("_l.payload_id").alias("payload_id")),
        ["sport", "feed_date", "payload_id"],
        "left_semi",
    )
    fetch = chosen.select(
        "sport", "feed_date", "payload_id", F.json_object_keys("payload").isNotNull().alias("readable")
    )
    games = extract_all_games(chosen, roster).where(finished())
    games = with_official(games, "home_team", "_home", roster, aliases)
    games = with_official(games, "away_team", "_away", roster, aliases)
    per_game = games.groupBy(
        "sport", "feed_date", F.col("_home").alias("home_team"), F.col("_away").alias("away_team")
    ).agg(F.max(F.struct("event_index", "home_score", "away_score", "location", "payload_id")).alias("_g"))
    candidates = per_game.select(
        "sport",
        "feed_date",
        F.col("feed_date").alias("game_date"),
        "home_team",
        "away_team",
        F.col("_g.home_score").alias("home_score"),
        F.col("_g.away_score").alias("away_score"),
        (F.col("_g.home_score") + F.col("_g.away_score")).alias("points_total"),
        F.col("_g.location").alias("location"),
        F.col("_g.payload_id").alias("payload_id"),
        F.col("_g.event_index").alias("event_index"),
    )
    missing = F.lit(False)
    for c in ("game_date", "home_team", "away_team", "home_score", "away_score", "points_total", "location"):
        missing = missing | F.col(c).isNull()
    candidates = candidates.withColumn("reason", F.when(missing, "missing_field"))
    return candidates, fetch


def feed_outcomes(planned: DataFrame, fetch: DataFrame, disp: DataFrame) -> DataFrame:
    """One outcome per planned sport-day: failed, empty or loaded, with counts."""
    counts = disp.groupBy("sport", "feed_date").agg(
        F.count_if(F.col("disposition") == "inserted").alias("inserted"),
        F.count_if(F.col("disposition") == "skipped").alias("skipped"),
        F.count_if(F.col("disposition") == "error").alias("errors"),
        F.count(F.lit(1)).alias("_games"),
    )
    joined = planned.join(fetch, ["sport", "feed_date"], "left").join(counts, ["sport", "feed_date"], "left")
    status = (
        F.when(F.col("payload_id").isNull() | ~F.coalesce(F.col("readable"), F.lit(False)), "failed")
        .when(F.coalesce(F.col("_games"), F.lit(0)) == 0, "empty")
        .otherwise("loaded")
    )
    return joined.select(
        "sport",
        "feed_date",
        status.alias("status"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("inserted", "skipped", "errors")],
    ).orderBy("sport", "feed_date")


def record_runs(store: TableStore, outcomes: DataFrame, started_at) -> None:
    """Add one row for each sport-day of ``outcomes`` to the run history, which is created if absent.

    A run is known by its sport, day and start, so a job that is repeated after a failure records nothing twice.
    """
    store.create(RUN_OUTCOMES, store.spark.createDataFrame([], RUN_OUTCOMES_DDL))
    history, key = store.read(RUN_OUTCOMES), ["sport", "feed_date", "started_at"]
    new = outcomes.withColumn("started_at", F.lit(started_at).cast("timestamp")).join(history.select(*key), key, "left_anti")
    last = history.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("run_id")).first()["run_id"]
    # One row per sport and day: numbering them in one task is bounded by the calendar.
    number = F.row_number().over(Window.orderBy("sport", "feed_date"))
    store.append(RUN_OUTCOMES, materialize(new.withColumn("run_id", (number + F.lit(last)).cast("long"))))


def load_feed_days(
    spark: SparkSession,
    store: TableStore,
    payloads: DataFrame,
    roster: DataFrame,
    aliases: DataFrame,
    planned: DataFrame,
    run_folder: str,
    load_time,
    dry_run: bool = False,
    compat: bool = False,
    started_at=None,
) -> LoadResult:
    """Load the planned sport-days from feed payloads into results, settle once and record the runs."""
    candidates, fetch = feed_candidates(payloads, roster, aliases, planned)
    disp = dispositions(
        candidates, store.read(RESULTS), forecast_games(store), aliases, ["feed_date", "payload_id", "event_index"]
    )
    disp, inserted, report = apply_load(spark, store, disp, run_folder, load_time, dry_run=dry_run, compat=compat)
    outcomes = feed_outcomes(planned, fetch, disp)
    if not dry_run:
        outcomes = _materialise(spark, outcomes, run_folder, "run_outcomes")
        record_runs(store, outcomes, started_at or load_time)
    return LoadResult(outcomes, disp, inserted or 0, report)


def planned_days(spark: SparkSession, sports, start, end, as_of) -> DataFrame:
    """Sport-days from ``start`` to ``end``, never later than the day before ``as_of``."""
    last = min(dt.date.fromisoformat(str(end)), dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=1))
    return sport_days(spark, sports, start, last).withColumnRenamed("day", "feed_date")


def daily_update(
    spark, store, payloads, roster, aliases, run_folder, load_time, sports=SPORTS, day=None, as_of="2025-07-01"
) -> LoadResult:
    """Load one day (default the day before ``as_of``) for the chosen sports."""
    day = day or (dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=1)).isoformat()
    planned = planned_days(spark, sports, day, day, as_of)
    return load_feed_days(spark, store, payloads, roster, aliases, planned, run_folder, load_time)


def season_range(year: int) -> tuple[str, str]:
    """A season runs from 1 October of ``year`` to 30 June of the next year."""
    return f"{year}-10-01", f"{year + 1}-06-30"


def last_week(as_of) -> tuple[str, str]:
    """The seven days ending the day before ``as_of``."""
    end = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=1)
    return (end - dt.timedelta(days=6)).isoformat(), end.isoformat()


def backfill(
    spark, store, payloads, roster, aliases, run_folder, load_time, start, end, sports=SPORTS, as_of="2025-07-01"
) -> LoadResult:
    """Load every day of an inclusive range in one job; settlement runs once at the end."""
    planned = planned_days(spark, sports, start, end, as_of)
    return load_feed_days(spark, store, payloads, roster, aliases, planned, run_folder, load_time)


def catch_up(
    spark,
    store,
    payloads,
    roster,
    aliases,
    run_folder,
    load_time,
    sports=SPORTS,
    as_of="2025-07-01",
    end=None,
    dry_run: bool = False,
) -> LoadResult:
    """Per sport, load the days after its last stored game up to ``end`` (at most ``as_of - 1``)."""
    planned = catch_up_dates(spark, store.read(RESULTS), sports, as_of, end)
    planned = _materialise(spark, planned, run_folder, "planned") if not dry_run else planned
    result = load_feed_days(
        spark, store, payloads, roster, aliases, planned, run_folder, load_time, dry_run=dry_run
    )
    # The state after the run: how much of the forecasts is settled, how current each sport is.
    result.reports = {
        "settlement_coverage": coverage_of_games(forecast_games(store)),
        "sport_freshness": sport_freshness(store.read(RESULTS)),
    }
    return result


def days_to_retry(history: DataFrame, payloads: DataFrame, as_of) -> DataFrame:
    """Sport-days before ``as_of`` whose last recorded run failed, or that have payloads but no run."""
    last = history.groupBy("sport", "feed_date").agg(F.max(F.struct("started_at", "run_id", "status")).alias("run"))
    known = payloads.select("sport", "feed_date").distinct()
    due = F.col("run").isNull() | (F.lower("run.status") == "failed")
    return last.join(known, ["sport", "feed_date"], "full").where(due & (F.col("feed_date") < F.lit(as_of).cast("date"))).select("sport", "feed_date")


def retry_failed_days(spark, store, payloads, roster, aliases, run_folder, load_time, as_of="2025-07-01") -> LoadResult:
    """Load the days of :func:`days_to_retry`, settle once, and add the outcomes to the run history.

    The new runs start after all recorded ones, so that the next call retries only what failed again.
    """
    history = store.read(RUN_OUTCOMES)
    due = _materialise(spark, days_to_retry(history, payloads, as_of), run_folder, "due")
    later = F.max("started_at") + F.expr("INTERVAL 1 SECOND")
    started = history.agg(F.greatest(F.lit(load_time).cast("timestamp"), later)).first()[0]
    return load_feed_days(spark, store, payloads, roster, aliases, due, run_folder, load_time, started_at=started)


# --- uploaded JSON files ----------------------------------------------------------------------


def file_candidates(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated records of uploaded files, and one status row per file."""
    records = read_game_json(batches)
    per_batch = records.groupBy("batch_id").agg(
        F.max(F.col("error").isNotNull().cast("int")).alias("_unreadable"),
        F.count(F.col("record")).alias("_records"),
    )
    meta = batches.select("batch_id", "uploaded_at")
    rows = with_validation(records.where(F.col("record").isNotNull()).join(meta, "batch_id"))
    return _record_columns(rows, ["uploaded_at", "batch_id", "position"]), per_batch


def _record_columns(rows: DataFrame, keep: list[str]) -> DataFrame:
    return rows.select(
        *keep,
        "sport",
        "game_date",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        "points_total",
        "location",
        "game_status",
        "reason",
    )


def unit_outcomes(units: DataFrame, key: str, disp: DataFrame, failed: Column, records: Column) -> DataFrame:
    counts = disp.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("disposition") == "inserted").alias("inserted"),
        F.count_if(F.col("disposition") == "skipped").alias("skipped"),
        F.count_if(F.col("disposition") == "error").alias("errors"),
    )
    joined = units.join(counts, key, "left")
    n = F.coalesce(F.col("records"), F.lit(0))
    status = F.when(failed, "failed").when(n == 0, "empty").otherwise("loaded")
    return joined.select(
        key,
        n.cast("long").alias("records"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("inserted", "skipped", "errors")],
        status.alias("status"),
    ).orderBy(key)


def load_game_files(
    spark, store, batches, aliases, run_folder, load_time, dry_run: bool = False
) -> LoadResult:
    """Load uploaded JSON files: validate, skip stored and repeated games, append, count per file."""
    candidates, per_batch = file_candidates(batches)
    disp = dispositions(
        candidates, store.read(RESULTS), forecast_games(store), aliases, ["uploaded_at", "batch_id", "position"]
    )
    disp, inserted, report = apply_load(spark, store, disp, run_folder, load_time, settle=False, dry_run=dry_run)
    outcomes = unit_outcomes(
        batches.select("batch_id").join(per_batch, "batch_id", "left"),
        "batch_id",
        disp,
        F.coalesce(F.col("_unreadable") == 1, F.lit(False)),
        F.col("_records"),
    )
    return LoadResult(outcomes, disp, inserted or 0, report)


def load_game_folder(spark, store, folder, forecasts, aliases, run_folder, load_time) -> LoadResult:
    """Load every JSON game file under ``folder`` into the results table, which is created if absent.

    Each game is loaded once, from the first file that has it.  ``outcomes`` lists the files that can't be read;
    ``dispositions`` keeps every record, rejected ones with their reason.
    """
    create_results_table(spark, store)
    records = materialize(read_game_json(read_game_files(spark, folder)))
    rows = _record_columns(with_validation(records.where("record is not null")), ["batch_id", "position"])
    disp = dispositions(rows, store.read(RESULTS), forecasts, aliases, ["batch_id", "position"])
    disp, inserted, report = apply_load(spark, store, disp, run_folder, load_time, settle=False)
    return LoadResult(records.where("error is not null").select("batch_id.path", "error"), disp, inserted, report)


def append_results(
    spark, store, batches, aliases, run_folder, load_time, skip_duplicates: bool = True
) -> LoadResult:
    """Append uploaded records with per-record dispositions (order: batch_id, position)."""
    records = read_game_json(batches).where(F.col("record").isNotNull())
    rows = _record_columns(with_validation(records), ["batch_id", "position"])
    disp = dispositions(
        rows, store.read(RESULTS), forecast_games(store), aliases, ["batch_id", "position"], skip_duplicates
    )
    disp, inserted, report = apply_load(spark, store, disp, run_folder, load_time, settle=False)
    out = disp.select(
        "batch_id", "position", "disposition", "reason", F.when(F.col("reason").isNull(), F.col("game_id")).alias("game_id")
    ).orderBy("batch_id", "position")
    return LoadResult(out, disp, inserted or 0, report)


# --- stored model responses -------------------------------------------------------------------


def load_text_responses(
    spark, store, responses, aliases, run_folder, load_time, as_of="2025-07-01"
) -> LoadResult:
    """Load game records recovered from model responses whose sport-day passes the gate."""
    parsed = parse_text_responses(responses)
    gate = gate_batches(parsed).select("sport", "feed_date", "passed")
    meta = responses.select("response_id", "answered_at")
    records = (
        parsed.where(F.col("record").isNotNull())
        .join(gate, ["sport", "feed_date"], "left")
        .where(F.coalesce(F.col("passed"), F.lit(False)))
        .where(F.col("feed_date") < F.lit(as_of).cast("date"))
        .join(meta, "response_id")
    )
    rows = _record_columns(with_validation(records), ["answered_at", "response_id", "position", "feed_date"])
    rows = rows.where(F.upper(F.col("game_status")) == "FINAL")
    disp = dispositions(
        rows, store.read(RESULTS), forecast_games(store), aliases, ["answered_at", "response_id", "position"]
    )
    disp, inserted, report = apply_load(spark, store, disp, run_folder, load_time, settle=False)
    no_json = parsed.groupBy("response_id").agg(
        F.max((F.col("error") == "no_json").cast("int")).alias("_no_json")
    )
    units = (
        responses.select("response_id", "sport", "feed_date")
        .join(no_json, "response_id", "left")
        .join(gate, ["sport", "feed_date"], "left")
    )
    failed = F.coalesce(F.col("_no_json") == 1, F.lit(False)) | ~F.coalesce(F.col("passed"), F.lit(True))
    outcomes = unit_outcomes(units.select("response_id", "_no_json", "passed"), "response_id", disp, failed, None)
    return LoadResult(outcomes, disp, inserted or 0, report)
