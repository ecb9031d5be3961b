"""Each job run over a folder of the standard tables.

Every function here takes ``(spark, data_dir)``: it reads the tables it needs
from ``data_dir`` (one ``<table>.parquet`` per table) and returns the job's
result as a DataFrame.  Jobs that write (loads, repairs, settlement) first
take a snapshot of the tables they change into a fresh folder under the
session's ``spark.checkpoint.dir`` and work on that snapshot, so the source
folder is only ever read.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import (
    audit,
    calendar,
    coverage,
    evaluation,
    extract,
    matching,
    predictions,
    quality,
    reconcile,
    reports,
    settlement,
    standings,
    suggestions,
    teams,
)
from scoreline.plans import loading, repairs, unify
from scoreline.plans import settle as settle_plan
from scoreline.schemas import RESULT_COLUMNS, SPORTS
from scoreline.session import materialize, new_run_folder
from scoreline.sources import feeds, results_table
from scoreline.sources.results_table import RESULT_PARTITIONS
from scoreline.sources.store import TableStore
from scoreline.sources.tables import Tables, table_path
from scoreline.streaming import corrections, ingest, intake

RESULTS = "game_results"
FORECASTS = "forecasts"
FEED_PAYLOADS = "feed_payloads"

log = logging.getLogger(__name__)

# --- teams and matching ---------------------------------------------------------------


def canonicalize_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team spelling in forecasts and results with its canonical name."""
    t = Tables(spark, data_dir)
    return teams.canonicalize_teams(t.forecasts, t.game_results, t.team_aliases)


def forecast_game_index(spark: SparkSession, data_dir: str, on_date=None) -> DataFrame:
    """Distinct games the forecasts refer to, by id, ticker date and canonical names."""
    t = Tables(spark, data_dir)
    return matching.forecast_game_index(t.forecasts, t.team_aliases, on_date)


def attach_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results with the game id their forecasts use, and match tallies."""
    t = Tables(spark, data_dir)
    return matching.attach_game_ids(t.game_results, t.forecasts, t.team_aliases)


def match_report(spark: SparkSession, data_dir: str, start="2025-01-01", mode: str = "from") -> DataFrame:
    """Dry run of id matching for stored games from (or on) a date; writes nothing."""
    t = Tables(spark, data_dir)
    return matching.match_report(t.game_results, t.forecasts, t.team_aliases, start, mode)


def rebuild_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every stored id and republish the results."""
    store = snapshot_store(spark, data_dir, "rebuild")
    rows, _changed = repairs.repair_game_ids(store, Tables(spark, data_dir).team_aliases, "rebuild")
    return rows


def merge_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite matched ids, keep the others, republish; rows carry a ``changed`` flag."""
    store = snapshot_store(spark, data_dir, "merge")
    t = Tables(spark, data_dir)
    merged = materialize(matching.merge_game_ids(store.read(RESULTS), store.read(FORECASTS), t.team_aliases))
    repairs.publish_results(store, merged.drop("changed"))
    return merged


def fill_game_ids(spark: SparkSession, data_dir: str, on_date="2025-02-09") -> DataFrame:
    """Fill missing ids of one date from that date's forecasts and republish the results."""
    store = snapshot_store(spark, data_dir, "fill")
    rows, _changed = repairs.repair_game_ids(store, Tables(spark, data_dir).team_aliases, "fill", on_date)
    return rows


def resolve_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official roster name of every stored team spelling, flagged when off the roster."""
    t = Tables(spark, data_dir)
    return teams.resolve_team_names(t.game_results, t.team_roster, t.team_aliases)


def resolve_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored game's location against its home team's roster venue."""
    t = Tables(spark, data_dir)
    return teams.resolve_venues(t.game_results, t.team_roster, t.team_aliases)


# --- settlement -------------------------------------------------------------------------


def settle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows with scores copied from their game's result, stored values kept."""
    t = Tables(spark, data_dir)
    return settlement.settle_scores(t.forecasts, t.game_results)


def settle_outcomes(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Forecast rows with home-win and over flags from their game's result."""
    t = Tables(spark, data_dir)
    return settlement.settle_outcomes(t.forecasts, t.game_results, compat)


def grade_bets(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Both forecasters' grades per forecast row, stored grades kept."""
    t = Tables(spark, data_dir)
    return settlement.grade_bets(t.forecasts, t.game_results, compat)


def preview_settlement(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first unsettled rows that have a result, with proposed values."""
    t = Tables(spark, data_dir)
    return settlement.preview_settlement(t.forecasts, t.game_results, n)


def preview_grades(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Stored against recomputed grades for the first settled rows."""
    t = Tables(spark, data_dir)
    return settlement.preview_grades(t.forecasts, t.game_results, n)


# --- evaluation -------------------------------------------------------------------------


def accuracy_overall(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Bets, correct bets and percent correct over settled forecasts."""
    t = Tables(spark, data_dir)
    return evaluation.accuracy_overall(t.forecasts, t.game_results, compat)


def settle_by_sport(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Bets, correct bets and percent correct over settled forecasts of each sport."""
    t = Tables(spark, data_dir)
    return evaluation.settle_by_sport(t.forecasts, t.game_results, compat)


def accuracy_graded(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Per forecaster: correct, wrong and percent correct of graded rows."""
    t = Tables(spark, data_dir)
    return evaluation.accuracy_graded(t.forecasts, t.game_results, compat)


def accuracy_by_date(spark: SparkSession, data_dir: str, on_date=None, compat: bool = False) -> DataFrame:
    """accuracy_overall per result date, optionally for one date."""
    t = Tables(spark, data_dir)
    return evaluation.accuracy_by_date(t.forecasts, t.game_results, on_date, compat)


def accuracy_by_game(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Per game: settled markets, correct picks and model accuracy, best first."""
    t = Tables(spark, data_dir)
    return evaluation.accuracy_by_game(t.forecasts, t.game_results, compat)


def head_to_head(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Settled rows counted by which forecaster did better."""
    t = Tables(spark, data_dir)
    return evaluation.head_to_head(t.forecasts, t.game_results, compat)


def winner_accuracy(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Share of rows with a home-win flag whose winner pick equals it."""
    t = Tables(spark, data_dir)
    return evaluation.winner_accuracy(t.forecasts, t.game_results, compat)


def totals_accuracy(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Share of rows with an over flag whose over/under pick equals it."""
    t = Tables(spark, data_dir)
    return evaluation.totals_accuracy(t.forecasts, t.game_results, compat)


def winner_comparison(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Correct winner picks per forecaster among rows with a home-win flag."""
    t = Tables(spark, data_dir)
    return evaluation.winner_comparison(t.forecasts, t.game_results, compat)


def forecaster_gap(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Whether one forecaster is more accurate than the other, given that bets on a game go together."""
    t = Tables(spark, data_dir)
    return evaluation.forecaster_gap(t.forecasts, t.game_results, compat)


def simulate_bankroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit or loss per day of following the model's winner picks at market prices."""
    t = Tables(spark, data_dir)
    return evaluation.simulate_bankroll(t.forecasts, t.game_results)


def stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games loaded again since their forecasts were settled, with the scores and grades now wrong."""
    t = Tables(spark, data_dir)
    return settlement.stale_results(t.game_results, t.settlement_log, t.forecasts)


# --- coverage ---------------------------------------------------------------------------


def pending_settlement(spark: SparkSession, data_dir: str, mode: str = "full") -> DataFrame:
    """Forecast rows and games that have a result but lack scores or a grade."""
    t = Tables(spark, data_dir)
    return coverage.pending_settlement(t.forecasts, t.game_results, mode)


def settlement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct forecast games: all, with actuals and without."""
    return coverage.settlement_coverage(Tables(spark, data_dir).forecasts)


def matched_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement coverage of the forecast games that have a stored result."""
    t = Tables(spark, data_dir)
    return coverage.matched_coverage(t.forecasts, t.game_results)


def missing_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled rows and how many lack each forecaster's grade."""
    return coverage.missing_grades(Tables(spark, data_dir).forecasts)


def sync_health(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Forecast and settled rows for the latest stored games with an id, with a pass flag."""
    t = Tables(spark, data_dir)
    return coverage.sync_health(t.game_results, t.forecasts, n)


def forecast_rows_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game in both tables: forecast rows and whether it has actuals."""
    t = Tables(spark, data_dir)
    return coverage.forecast_rows_per_game(t.game_results, t.forecasts)


def markets_per_game(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Distinct market tickers per stored game with an id."""
    t = Tables(spark, data_dir)
    return coverage.markets_per_game(t.game_results, t.forecasts, dates)


def id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results with and without a game id."""
    return coverage.id_coverage(Tables(spark, data_dir).game_results)


# --- reports ----------------------------------------------------------------------------


def results_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range and distinct matchups of stored results, per sport and overall."""
    return reports.results_profile(Tables(spark, data_dir).game_results)


def forecasts_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and date range of distinct forecast games."""
    return reports.forecasts_profile(Tables(spark, data_dir).forecasts)


def sport_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sport: last stored date, rows and game days."""
    return reports.sport_freshness(Tables(spark, data_dir).game_results)


def daily_counts(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Per sport, games and latest load time for its most recent dates."""
    return reports.daily_counts(Tables(spark, data_dir).game_results, n)


def missing_dates(spark: SparkSession, data_dir: str, as_of="2025-03-01", mode: str = "weekdays") -> DataFrame:
    """Candidate days before as_of on which a sport stored no game."""
    return reports.missing_dates(spark, Tables(spark, data_dir).game_results, as_of, mode=mode)


def run_summary(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Runs, inserts, skips, errors and success per sport and overall, from load outcomes."""
    return reports.run_summary(Tables(spark, data_dir).run_outcomes, start, end)


def backfill_summary(spark: SparkSession, data_dir: str, start="2024-10-01", end="2025-04-30") -> DataFrame:
    """Days processed, successful, empty and failed per sport for a planned range."""
    return reports.backfill_summary(spark, Tables(spark, data_dir).run_outcomes, start=start, end=end)


def latest_results(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The latest stored games by date, ties to the later load."""
    return reports.latest_results(Tables(spark, data_dir).game_results, n)


def latest_matched_results(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The latest stored games that carry a game id."""
    return reports.latest_matched_results(Tables(spark, data_dir).game_results, n)


def settled_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first settled forecast rows by game id."""
    return reports.settled_sample(Tables(spark, data_dir).forecasts, n)


def games_by_date(spark: SparkSession, data_dir: str, on_date="2025-02-09", sport=None) -> DataFrame:
    """Every stored game of one date, ordered by home team."""
    return reports.games_by_date(Tables(spark, data_dir).game_results, on_date, sport)


def id_status_by_date(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Stored games on listed dates labelled as having an id or missing one."""
    return reports.id_status_by_date(Tables(spark, data_dir).game_results, dates)


def catch_up_dates(spark: SparkSession, data_dir: str, as_of="2025-07-01", end=None) -> DataFrame:
    """Per sport, the days after its last stored game up to the end date."""
    return calendar.catch_up_dates(spark, Tables(spark, data_dir).game_results, as_of=as_of, end=end)


def season_calendar(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Whether regular-season games can happen, per sport and day."""
    return calendar.season_calendar(spark, Tables(spark, data_dir).feed_payloads, start, end)


# --- feeds and quality ------------------------------------------------------------------

def scan_feed_payloads(
    spark: SparkSession, data_dir: str, sports=("nba", "nhl", "nfl"), start="2022-09-01", end="2025-06-30"
) -> DataFrame:
    """Stored fetches for the requested sports and date range."""
    return feeds.scan_feed_payloads(Tables(spark, data_dir).feed_payloads, sports, start, end)


def extract_nba_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basketball scoreboard payloads flattened to one row per event."""
    return extract.extract_nba_games(Tables(spark, data_dir).feed_payloads)


def extract_nfl_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Football scoreboard payloads flattened to one row per event."""
    return extract.extract_nfl_games(Tables(spark, data_dir).feed_payloads)


def extract_nhl_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hockey payloads flattened to one row per game, codes resolved to names."""
    t = Tables(spark, data_dir)
    return extract.extract_nhl_games(t.feed_payloads, t.team_roster)


def completed_games(spark: SparkSession, data_dir: str, as_of="2025-07-01") -> DataFrame:
    """Finished games before as_of from all feeds, one row per game."""
    t = Tables(spark, data_dir)
    return extract.completed_games(t.feed_payloads, t.team_roster, as_of)


def parse_text_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game records recovered from stored model text responses."""
    return quality.parse_text_responses(Tables(spark, data_dir).feed_responses)


def audit_text_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games that text responses invented, left out or altered, by the payloads they were made from."""
    t = Tables(spark, data_dir)
    return audit.audit_text_responses(t.feed_responses, t.feed_payloads, t.team_roster, t.team_aliases)


def reconcile_sources(spark: SparkSession, data_dir: str, as_of="2025-07-01") -> DataFrame:
    """Scores of feeds, uploaded files, text responses and stored results side by side, with a verdict per game."""
    t = Tables(spark, data_dir)
    return reconcile.reconcile_sources(
        t.feed_payloads, t.feed_refetches, t.game_batches, t.feed_responses, t.game_results, t.team_roster, t.team_aliases, as_of
    )


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings in results and forecasts that mean a team on the roster."""
    t = Tables(spark, data_dir)
    return suggestions.suggest_aliases(t.game_results, t.forecasts, t.team_roster, t.team_aliases)


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's record, points and place per sport and season."""
    t = Tables(spark, data_dir)
    return standings.season_standings(t.game_results, t.team_aliases)


def predict_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a home win for every stored game, from the results before its month."""
    t = Tables(spark, data_dir)
    return predictions.predict_games(t.game_results, t.team_aliases)


def track_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, whether the market price was worth paying by the model's corrected probability."""
    t = Tables(spark, data_dir)
    return predictions.track_edges(t.forecasts, t.game_results)


def gate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sport-day of response records: whether every record passes the gate."""
    return quality.gate_batches(quality.parse_text_responses(Tables(spark, data_dir).feed_responses))


def read_game_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of each uploaded JSON file; unreadable files listed."""
    return feeds.read_game_json(Tables(spark, data_dir).game_batches)


def validate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first failed check of every uploaded record, and wrong-total flags."""
    return quality.validate_games(feeds.read_game_json(Tables(spark, data_dir).game_batches))


def dedupe_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results reduced to one row per canonical natural key."""
    t = Tables(spark, data_dir)
    return quality.dedupe_results(t.game_results, t.team_aliases)


def drop_stored_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid uploaded records flagged as already stored or repeated."""
    t = Tables(spark, data_dir)
    records = quality.with_validation(feeds.read_game_json(t.game_batches).where("record IS NOT NULL"))
    valid = records.where("valid")
    return matching.drop_stored_games(valid, t.game_results, t.team_aliases)


# --- jobs that write: run on a snapshot of the tables -----------------------------------


def _load_time(as_of="2025-07-01") -> dt.datetime:
    """Default load time of a run: 06:00 UTC on ``as_of``."""
    return dt.datetime.combine(dt.date.fromisoformat(str(as_of)), dt.time(6, 0))


def snapshot_store(spark: SparkSession, data_dir: str, label: str) -> TableStore:
    """A fresh store whose results and forecasts start as the folder's tables (not copied)."""
    store = TableStore(spark, new_run_folder(spark, label))
    for name, partition_by in ((RESULTS, RESULT_PARTITIONS), (FORECASTS, ()), (loading.RUN_OUTCOMES, ())):
        path, rows = table_path(data_dir, name), getattr(Tables(spark, data_dir), name)
        if spark.read.parquet(path).dtypes == rows.dtypes:
            store.adopt(name, path, rows.schema, partition_by)
        else:  # an older layout is converted once
            store.create(name, rows, partition_by)
    return store


def _run_folder(store: TableStore) -> str:
    """Folder for one run's intermediate tables."""
    return f"{store.root}/_run"


def _log_report(name: str, report: DataFrame) -> None:
    """Log a report of a few rows, one for each sport at most."""
    for row in report.collect():
        log.info("%s: %s", name, row.asDict())


def settle_forecasts(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Settle the forecasts against the results and republish them; logs the coverage and returns the new forecasts."""
    store = snapshot_store(spark, data_dir, "settle")
    _log_report("settlement_coverage", settle_plan.settle_and_publish(store, compat).coverage)
    return store.read(FORECASTS)


def resettle_dates(spark: SparkSession, data_dir: str, dates=("2025-02-09",), compat: bool = False) -> DataFrame:
    """Recompute settlement for games whose result is on the dates; returns the new forecasts."""
    store = snapshot_store(spark, data_dir, "resettle")
    settle_plan.resettle_and_publish(store, list(dates), compat)
    return store.read(FORECASTS)


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the settled forecasts, checked to keep the row count; returns the visible rows."""
    store = snapshot_store(spark, data_dir, "publish")
    forecasts = store.read(FORECASTS)
    settled = settlement.settle_forecasts(forecasts, store.read(RESULTS))
    return results_table.publish_table(
        store, FORECASTS, settled, check=results_table.same_row_count(forecasts.count())
    )


def create_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the date-partitioned results table and load the folder's results into it."""
    store = TableStore(spark, new_run_folder(spark, "create"))
    results_table.create_results_table(spark, store)
    store.append(RESULTS, Tables(spark, data_dir).game_results.select(*RESULT_COLUMNS))
    return store.read(RESULTS)


def add_column_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a nullable game_id to the results table if it lacks one."""
    store = snapshot_store(spark, data_dir, "addcolumn")
    return results_table.add_column_if_absent(spark, store)


def write_game_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored results as one JSON array file per sport and date."""
    folder = f"{new_run_folder(spark, 'json')}/games"
    feeds.write_game_json(Tables(spark, data_dir).game_results, folder)
    return spark.read.text(folder).select("sport", "game_date", F.col("value").alias("json"))


def daily_update(spark: SparkSession, data_dir: str, day=None, as_of="2025-07-01", sports=SPORTS) -> DataFrame:
    """Load one day's finished games from the feeds, then settle; one outcome per sport."""
    store = snapshot_store(spark, data_dir, "daily")
    t = Tables(spark, data_dir)
    result = loading.daily_update(
        spark, store, t.feed_payloads, t.team_roster, t.team_aliases, _run_folder(store), _load_time(as_of),
        sports=sports, day=day, as_of=as_of,
    )
    return result.outcomes


def backfill(
    spark: SparkSession, data_dir: str, start=None, end=None, season=2024, as_of="2025-07-01", sports=SPORTS
) -> DataFrame:
    """Load every day of a range, a season or (``season=None``) the last week, settling once; one outcome per sport and day."""
    if start is None or end is None:
        start, end = loading.last_week(as_of) if season is None else loading.season_range(season)
    store = snapshot_store(spark, data_dir, "backfill")
    t = Tables(spark, data_dir)
    result = loading.backfill(
        spark, store, t.feed_payloads, t.team_roster, t.team_aliases, _run_folder(store), _load_time(as_of),
        start, end, sports=sports, as_of=as_of,
    )
    return result.outcomes


def catch_up(
    spark: SparkSession, data_dir: str, end=None, as_of="2025-07-01", dry_run: bool = False, sports=SPORTS
) -> DataFrame:
    """Load each sport's days after its last stored game, then settle; logs coverage and freshness, returns outcomes per day."""
    store = snapshot_store(spark, data_dir, "catchup")
    t = Tables(spark, data_dir)
    result = loading.catch_up(
        spark, store, t.feed_payloads, t.team_roster, t.team_aliases, _run_folder(store), _load_time(as_of),
        sports=sports, as_of=as_of, end=end, dry_run=dry_run,
    )
    for name, report in result.reports.items():
        _log_report(name, report)
    return result.outcomes


def load_game_files(spark: SparkSession, data_dir: str, as_of="2025-07-01") -> DataFrame:
    """Load uploaded JSON game files into results; counts per file."""
    store = snapshot_store(spark, data_dir, "files")
    t = Tables(spark, data_dir)
    result = loading.load_game_files(spark, store, t.game_batches, t.team_aliases, _run_folder(store), _load_time(as_of))
    return result.outcomes


def append_results(spark: SparkSession, data_dir: str, skip_duplicates: bool = True, as_of="2025-07-01") -> DataFrame:
    """Append uploaded records with a disposition per record."""
    store = snapshot_store(spark, data_dir, "append")
    t = Tables(spark, data_dir)
    result = loading.append_results(
        spark, store, t.game_batches, t.team_aliases, _run_folder(store), _load_time(as_of), skip_duplicates
    )
    return result.outcomes


def load_text_responses(spark: SparkSession, data_dir: str, as_of="2025-07-01") -> DataFrame:
    """Load game records from stored model responses; counts per response."""
    store = snapshot_store(spark, data_dir, "responses")
    t = Tables(spark, data_dir)
    result = loading.load_text_responses(
        spark, store, t.feed_responses, t.team_aliases, _run_folder(store), _load_time(as_of), as_of
    )
    return result.outcomes


def fix_result_dates(
    spark: SparkSession, data_dir: str, sport="nfl", dates=("2025-02-09",), compat: bool = False, as_of="2025-07-01"
) -> DataFrame:
    """Replace one sport's results on the dates with uploaded corrections and resettle."""
    store = snapshot_store(spark, data_dir, "fixdates")
    t = Tables(spark, data_dir)
    return repairs.fix_result_dates(store, t.game_batches, t.team_aliases, sport, list(dates), _load_time(as_of), compat)


def repair_game_ids(spark: SparkSession, data_dir: str, mode: str = "rebuild", on_date="2025-02-09") -> DataFrame:
    """Re-link stored results to forecast ids (rebuild, merge or fill) and republish."""
    store = snapshot_store(spark, data_dir, "repair")
    rows, _changed = repairs.repair_game_ids(store, Tables(spark, data_dir).team_aliases, mode, on_date)
    return rows


def unify_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give all forecasts and results of a game one id, then settle; logs the changes and returns the new forecasts."""
    store = snapshot_store(spark, data_dir, "unify")
    log.info("unify_game_ids: %s", unify.unify_game_ids(store, Tables(spark, data_dir).team_aliases))
    return store.read(FORECASTS)


def stream_forecast_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast intake over the folder's forecasts; returns the stored, settled forecasts."""
    store = TableStore(spark, new_run_folder(spark, "intake"))
    intake.stream_forecast_intake(
        spark, table_path(data_dir, FORECASTS), store, Tables(spark, data_dir).game_results, f"{store.root}/_checkpoint"
    )
    return store.read(FORECASTS)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed ingest stream over the folder's payloads; returns the loaded games."""
    folder = new_run_folder(spark, "stream")
    store = TableStore(spark, folder)
    t = Tables(spark, data_dir)
    ingest.stream_feed_ingest(
        spark, f"{data_dir}/{FEED_PAYLOADS}.parquet", store, t.team_roster, t.team_aliases, lambda: Tables(spark, data_dir).forecasts,
        f"{folder}/_checkpoint",
    )
    return store.read("stream_results")


def stream_score_corrections(spark: SparkSession, data_dir: str, as_of="2025-07-01") -> DataFrame:
    """Follow repeated fetches of loaded days and correct the results; returns the new results."""
    store = snapshot_store(spark, data_dir, "corrections")
    t = Tables(spark, data_dir)
    corrections.stream_score_corrections(
        spark, table_path(data_dir, "feed_refetches"), store, t.team_roster, t.team_aliases, f"{store.root}/_checkpoint", as_of
    )
    return store.read(RESULTS)


def replace_dates(
    spark: SparkSession, data_dir: str, sport="nfl", dates=("2025-02-09",), as_of="2025-07-01"
) -> DataFrame:
    """Replace the listed dates of one sport with the valid uploaded games for them."""
    store = snapshot_store(spark, data_dir, "replace")
    t = Tables(spark, data_dir)
    fresh = repairs.corrected_games(
        t.game_batches, t.team_aliases, store.read(FORECASTS), sport, list(dates), _load_time(as_of)
    )
    results_table.replace_dates_in_place(store, sport, list(dates), fresh)
    return store.read(RESULTS)
