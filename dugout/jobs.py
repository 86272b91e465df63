"""Ready-to-run jobs: each takes a session and the folder holding the tables.

The folder holds ``raw_games``, ``raw_batting``, ``raw_pitching``,
``schedule_files``, ``boxscore_files`` and ``player_versions`` as Parquet.
Every job reads only the columns it needs (the scans prune the rest) and
returns a lazy DataFrame; jobs that must write (new history, ingest runs,
published marts) write below a fresh folder of the session's shared folder
and return what they wrote.

Defaults: team 116, run time 2026-10-01 12:00 UTC, ingest window through
2026-10-01 with season start 2026-03-01, daily history runs from 2026-03-01
through 2026-08-16.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import audit, history, marts, quality, ratings, reports, staging, star
from dugout.operators.ingest import IngestParams, run_timestamp
from dugout.sources import landing
from dugout.session import apply_session_conf
from dugout.sources.tables import read_bodies, read_table, table_path

TEAM_ID = 116
RUN_TS = datetime(2026, 10, 1, 12, 0, 0)
AS_OF = "2026-10-01"
SEASON_START = "2026-03-01"
FIRST_DAILY_RUN = date(2026, 3, 1)
LAST_DAILY_RUN = date(2026, 8, 16)
ROSTER_MOMENT = datetime(2026, 7, 4, 0, 0, 0)
DAILY_RUNS = [datetime(2026, 8, 1, 12), datetime(2026, 10, 1, 12)]
SNAPSHOT_RUNS = [datetime(year, month, 1, 12) for year in range(2022, 2027) for month in (7, 10)]
LANDING_RANGE = ("2026-07-01", "2026-08-15")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    # Jobs rely on UTC and ANSI semantics whatever session they are given.
    apply_session_conf(spark)
    return read_table(spark, root, name)


def _bodies(spark: SparkSession, root: str, name: str) -> DataFrame:
    apply_session_conf(spark)
    return read_bodies(spark, root, name)


def ingest_params(lookback_days: int = 0) -> IngestParams:
    """The default ingest run: through 2026-10-01, run at 2026-10-01 12:00 UTC."""
    return IngestParams(as_of=AS_OF, run_ts=RUN_TS, season_start=SEASON_START, lookback_days=lookback_days)


# --------------------------------------------------------------------- staging

def stg_games(spark, root):
    """Raw games with typed dates, seasons and scores."""
    return staging.stg_games(_t(spark, root, "raw_games"))


def stg_batting(spark, root):
    """Raw batting lines with a typed date and snake_case statistics."""
    return staging.stg_batting(_t(spark, root, "raw_batting"))


def stg_pitching(spark, root):
    """Raw pitching lines with exact one-decimal innings and snake_case statistics."""
    return staging.stg_pitching(_t(spark, root, "raw_pitching"))


def strict_casts(spark, root):
    """Raw values that would make staging fail, listed before a build."""
    return staging.strict_casts(_t(spark, root, "raw_games"), _t(spark, root, "raw_batting"),
                                _t(spark, root, "raw_pitching"))


# ------------------------------------------------------------------------ star

def dim_game(spark, root):
    """One row per staged game with its date key and winning team."""
    return star.dim_game(stg_games(spark, root))


def dim_team(spark, root):
    """Team id and name pairs seen on either side of a game."""
    return star.dim_team(stg_games(spark, root))


def date_spine(spark, root):
    """Every day between the first and last game date."""
    return star.date_spine(stg_games(spark, root).select("game_date"))


def dim_date(spark, root):
    """Calendar attributes for every day of the game date span."""
    return star.dim_date(date_spine(spark, root))


def fact_batting(spark, root):
    """Every batting line with its keys and 19 measures."""
    return star.fact_batting(stg_batting(spark, root))


def fact_pitching(spark, root):
    """Every pitching line with its keys, innings and 17 counts."""
    return star.fact_pitching(stg_pitching(spark, root))


def join_team_at_game(spark, root):
    """Each batting line with its team's name as of that game."""
    return star.join_team_at_game(_t(spark, root, "raw_batting"), _t(spark, root, "raw_games"))


def join_fact_date(spark, root):
    """Each batting line with the calendar attributes of its day."""
    return star.join_fact_date(_t(spark, root, "raw_batting"), dim_date(spark, root))


def innings_to_outs(spark, root):
    """Each pitching line's innings read as outs."""
    from dugout.functions.expressions import innings_to_outs as to_outs, parse_innings
    p = _t(spark, root, "raw_pitching")
    ip = parse_innings("inningsPitched")
    return p.select("game_pk", "team_id", "player_id", ip.alias("innings_pitched"),
                    to_outs(ip).alias("outs"))


# --------------------------------------------------------------------- history

def player_appearances(spark, root):
    """All batting and pitching appearances in one table."""
    return history.player_appearances(_t(spark, root, "raw_batting"), _t(spark, root, "raw_pitching"))


def stg_player_current(spark, root):
    """Each player's name, team and position from the latest appearance."""
    return history.stg_player_current(_t(spark, root, "raw_batting"), _t(spark, root, "raw_pitching"))


def new_player_history(spark, root, run_ts: datetime = RUN_TS) -> DataFrame:
    """The snapshot run as a lazy frame (nothing written)."""
    current = stg_player_current(spark, root)
    return history.player_snapshot(_t(spark, root, "player_versions"), current, run_ts)


def player_snapshot(spark, root):
    """Run the snapshot and write the new history to a new folder.

    The previous history (the input folder) is never touched, so a bad run
    can be discarded by pointing readers back at it.
    """
    from dugout.session import new_run_dir
    out = f"{new_run_dir(spark, 'player_history')}/player_versions"
    new_player_history(spark, root).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def dim_player(spark, root):
    """Every history version with a dense surrogate key and a current flag."""
    return history.dim_player(_t(spark, root, "player_versions"))


def join_current_player(spark, root):
    """Each batting line with its player's current name."""
    return history.join_current_player(_t(spark, root, "raw_batting"), _t(spark, root, "player_versions"))


def join_player_at_game(spark, root):
    """Each batting line with the team and position its player was known to have that day."""
    return history.join_player_at_game(_t(spark, root, "raw_batting"), _t(spark, root, "player_versions"))


def team_change_impact(spark, root):
    """How hitters did with their new team and with the one before."""
    return history.team_change_impact(_t(spark, root, "raw_batting"))


def daily_snapshot_replay(spark, root):
    """The history that daily snapshot runs over the loaded lines would build."""
    return history.daily_snapshot_replay(_t(spark, root, "raw_batting"), _t(spark, root, "raw_pitching"),
                                         FIRST_DAILY_RUN, LAST_DAILY_RUN)


def roster_as_of(spark, root):
    """Who was on which team, and where, at one moment."""
    return history.roster_as_of(_t(spark, root, "player_versions"), ROSTER_MOMENT)


def player_team_stints(spark, root):
    """Each player's history collapsed into stints with one team."""
    return history.player_team_stints(_t(spark, root, "player_versions"))


def history_integrity(spark, root):
    """Players whose history has broken intervals."""
    return history.history_integrity(_t(spark, root, "player_versions"))


# ----------------------------------------------------------------------- marts

def batting_totals(spark, root):
    """Team batting totals per player (all loaded games)."""
    return marts.batting_totals(marts.filter_team(_t(spark, root, "raw_batting"), TEAM_ID))


def publish_with_checks(spark, df: DataFrame, model: str, player_versions: DataFrame) -> DataFrame:
    """Write a mart as a table, run its declared checks, and return the table.

    The check counts are written beside the table as ``_checks``; a failing
    check is reported there, not raised, so the published mart stays usable.
    """
    from functools import reduce
    from dugout.session import new_run_dir
    out = new_run_dir(spark, model)
    df.write.mode("errorifexists").parquet(f"{out}/{model}")
    published = spark.read.parquet(f"{out}/{model}")
    models = {model: published, "dim_player": player_versions.select("player_id")}
    checks = reduce(DataFrame.unionByName, quality.model_check_failures(models, model))
    checks.write.mode("errorifexists").parquet(f"{out}/_checks")
    return published


def mart_batting_season(spark, root):
    """The team's season batting mart, published as a table with its checks."""
    pv = _t(spark, root, "player_versions")
    mart = marts.mart_batting_season(_t(spark, root, "raw_batting"), pv, TEAM_ID)
    return publish_with_checks(spark, mart, "mart_batting_season", pv)


def pitching_totals(spark, root):
    """Team pitching totals per player, innings as outs."""
    return marts.pitching_totals(marts.filter_team(_t(spark, root, "raw_pitching"), TEAM_ID))


def mart_pitching_season(spark, root):
    """The team's season pitching mart, published as a table with its checks."""
    pv = _t(spark, root, "player_versions")
    mart = marts.mart_pitching_season(_t(spark, root, "raw_pitching"), pv, TEAM_ID)
    return publish_with_checks(spark, mart, "mart_pitching_season", pv)


def batting_by_team_season(spark, root):
    """Batting statistics per team, season and player."""
    return marts.batting_by_team_season(_t(spark, root, "raw_batting"), _t(spark, root, "raw_games"))


def pitching_by_team_season(spark, root):
    """Pitching statistics per team, season and pitcher."""
    return marts.pitching_by_team_season(_t(spark, root, "raw_pitching"), _t(spark, root, "raw_games"))


def player_career_totals(spark, root):
    """Career batting per player across teams and seasons."""
    return marts.player_career_totals(_t(spark, root, "raw_batting"))


def league_season_totals(spark, root):
    """League-wide batting per season with its rates."""
    return marts.league_season_totals(_t(spark, root, "raw_batting"), _t(spark, root, "raw_games"))


# --------------------------------------------------------------------- reports

def mart_team_games(spark, root):
    """The team's final games seen from its side."""
    return reports.mart_team_games(_t(spark, root, "raw_games"), TEAM_ID)


def team_record(spark, root):
    """The team's record per season."""
    return reports.team_record(_t(spark, root, "raw_games"), TEAM_ID)


def runs_per_game(spark, root):
    """The team's runs per game from its batting lines."""
    return reports.runs_per_game(_t(spark, root, "raw_batting"), TEAM_ID)


def cumulative_run_diff(spark, root):
    """The team's running run differential within each season."""
    return reports.cumulative_run_diff(_t(spark, root, "raw_games"), TEAM_ID)


def rolling_ops(spark, root):
    """Each of the team's hitters' OPS over their last ten lines."""
    return reports.rolling_ops(_t(spark, root, "raw_batting"), TEAM_ID)


def batting_leaderboard(spark, root):
    """The team's hitters ranked by OPS."""
    return reports.batting_leaderboard(_t(spark, root, "raw_batting"), _t(spark, root, "player_versions"), TEAM_ID)


def pitching_leaderboard(spark, root):
    """The team's pitchers ranked by ERA."""
    return reports.pitching_leaderboard(_t(spark, root, "raw_pitching"), _t(spark, root, "player_versions"),
                                        TEAM_ID)


def home_run_leaders(spark, root):
    """The team's top ten home-run hitters."""
    return reports.home_run_leaders(_t(spark, root, "raw_batting"), _t(spark, root, "player_versions"), TEAM_ID)


def game_log(spark, root):
    """The team's game log in date order."""
    return reports.game_log(_t(spark, root, "raw_games"), TEAM_ID)


def standings_by_season(spark, root):
    """Every team's record per season, ranked."""
    return reports.standings_by_season(_t(spark, root, "raw_games"))


def team_ratings(spark, root):
    """Every season's teams rated by run differential and strength of schedule."""
    return ratings.team_ratings(_t(spark, root, "raw_games"))


def head_to_head(spark, root):
    """Season series between every pair of teams."""
    return reports.head_to_head(_t(spark, root, "raw_games"))


def home_away_splits(spark, root):
    """The team's hitters split by home and away games."""
    return reports.home_away_splits(_t(spark, root, "raw_batting"), _t(spark, root, "raw_games"), TEAM_ID)


def weekend_splits(spark, root):
    """The team's record on weekends against weekdays."""
    return reports.weekend_splits(_t(spark, root, "raw_games"), TEAM_ID)


def monthly_team_runs(spark, root):
    """Runs for and against per team, season and month."""
    return reports.monthly_team_runs(_t(spark, root, "raw_games"))


def hitting_streaks(spark, root):
    """Each player's longest run of games with a hit."""
    return reports.hitting_streaks(_t(spark, root, "raw_batting"))


def player_game_log(spark, root):
    """Every player's games with running season AVG and OPS."""
    return reports.player_game_log(_t(spark, root, "raw_batting"), _t(spark, root, "raw_games"))


def team_win_streaks(spark, root):
    """Longest winning and losing streaks per team and season."""
    return reports.team_win_streaks(_t(spark, root, "raw_games"))


def rolling_win_pct(spark, root):
    """The team's win percentage over its last ten games."""
    return reports.rolling_win_pct(_t(spark, root, "raw_games"), TEAM_ID)


def approx_distinct_players(spark, root):
    """Approximate roster size per team."""
    return reports.approx_distinct_players(_t(spark, root, "raw_batting"), _t(spark, root, "raw_pitching"))


def approx_ops_quantiles(spark, root):
    """Approximate OPS quartiles per season."""
    return reports.approx_ops_quantiles(_t(spark, root, "raw_batting"), _t(spark, root, "raw_games"))


# --------------------------------------------------------------------- quality

def check_not_null(spark, root):
    """Batting lines without a player id."""
    return (quality.check_not_null(_t(spark, root, "raw_batting"), "player_id")
            .select("game_pk", "team_id", "player_name", "official_date"))


def check_unique(spark, root):
    """Game ids loaded more than once."""
    return quality.check_unique(_t(spark, root, "raw_games").select("game_pk"), "game_pk")


def check_relationships(spark, root):
    """Batting lines whose player has no history at all."""
    return (quality.check_relationships(_t(spark, root, "raw_batting"), "player_id",
                                        _t(spark, root, "player_versions"), "player_id")
            .select("game_pk", "team_id", "player_id"))


def score_reconciliation(spark, root):
    """Games whose official score and batting-line runs disagree."""
    return audit.score_reconciliation(_t(spark, root, "raw_games"), _t(spark, root, "raw_batting"))


def duplicate_game_loads(spark, root):
    """Games loaded more than once and their copies per table."""
    return audit.duplicate_game_loads(_t(spark, root, "raw_games"), _t(spark, root, "raw_batting"),
                                      _t(spark, root, "raw_pitching"))


def team_name_conflicts(spark, root):
    """Team ids seen under several names."""
    return audit.team_name_conflicts(_t(spark, root, "raw_games"))


def load_latency(spark, root):
    """How late games were loaded, per season."""
    return audit.load_latency(_t(spark, root, "raw_games"))


# --------------------------------------------------------------------- landing

def scan_schedule(spark, root):
    """Every game entry of every usable schedule body."""
    return landing.schedule_entries(_bodies(spark, root, "schedule_files"))


def quarantine_payloads(spark, root):
    """Rejected bodies, written to a quarantine folder and returned from it."""
    from dugout.session import new_run_dir
    out = f"{new_run_dir(spark, 'quarantine')}/rejected"
    (landing.quarantine_payloads(_bodies(spark, root, "schedule_files"), _bodies(spark, root, "boxscore_files"))
        .write.mode("errorifexists").parquet(out))
    return spark.read.parquet(out)


def final_regular_entries(spark, root):
    """Schedule entries of finished regular-season games."""
    return landing.final_regular_entries(scan_schedule(spark, root))


def dedupe_schedule_entries(spark, root):
    """The last listing of every game in the landing zone."""
    return landing.dedupe_schedule_entries(scan_schedule(spark, root))


def flatten_games(spark, root):
    """Raw game rows from the final regular-season listings."""
    return landing.flatten_games(scan_schedule(spark, root))


def scan_boxscores(spark, root):
    """The chosen box score of every game and what was landed for it."""
    return landing.scan_boxscores(_bodies(spark, root, "boxscore_files"))


def explode_players(spark, root):
    """Every roster entry of every chosen box score."""
    return landing.explode_players(_bodies(spark, root, "boxscore_files"))


def batting_lines(spark, root):
    """Batting lines from the chosen box scores."""
    return landing.batting_lines(_bodies(spark, root, "boxscore_files"))


def pitching_lines(spark, root):
    """Pitching lines from the chosen box scores."""
    return landing.pitching_lines(_bodies(spark, root, "boxscore_files"))


def boxscore_revisions(spark, root):
    """Batting statistics changed between successive box-score fetches."""
    return landing.boxscore_revisions(_bodies(spark, root, "boxscore_files"))


def stat_field_drift(spark, root):
    """Which statistics the box scores of each month carry."""
    return landing.stat_field_drift(_bodies(spark, root, "boxscore_files"))


def landing_vs_raw_diff(spark, root):
    """Games that differ between the landing zone and the raw table."""
    lo, hi = LANDING_RANGE
    return audit.landing_vs_raw_diff(_t(spark, root, "raw_games"), scan_schedule(spark, root), lo, hi)


def high_water_mark(spark, root):
    """The latest loaded game date, where the next ingest starts."""
    from dugout.sources.tables import high_water_mark_of
    return high_water_mark_of(spark, root)


def incremental_window(spark, root):
    """All schedule entries inside the next ingest window."""
    from dugout.operators import ingest
    entries = scan_schedule(spark, root)
    return (ingest.window_entries(entries, _t(spark, root, "raw_games"), ingest_params())
            .select("path", "date_index", "game_index", "game_pk", "official_date", "status", "game_type"))


def missing_boxscores(spark, root):
    """Games of the next ingest batch without a usable box score."""
    from dugout.operators import ingest
    batch = ingest.batch_entries(scan_schedule(spark, root), _t(spark, root, "raw_games"), ingest_params())
    return ingest.missing_boxscores(batch, _bodies(spark, root, "boxscore_files"))


# ---------------------------------------------------------------------- ingest
# An ingest job starts a new warehouse folder below the shared folder.  The given
# raw tables are read in place, the run's games are loaded beside them, and the job
# returns the table it was asked for.

RAW_TABLES = ("raw_games", "raw_batting", "raw_pitching")


def linked_warehouse(spark, root) -> str:
    """A new warehouse that starts from the given raw tables, read in place."""
    from dugout.plans.raw_store import link_tables
    from dugout.session import new_run_dir
    warehouse = new_run_dir(spark, "warehouse")
    link_tables(spark, warehouse, {t: table_path(spark, root, t) for t in RAW_TABLES})
    return warehouse


def ingest_over_tables(spark, root, lookback_days: int = 0, existing_tables: bool = True):
    """Run one ingest over the given raw tables; returns (warehouse, report)."""
    from dugout.plans.ingest_run import run_ingest
    from dugout.session import new_run_dir
    apply_session_conf(spark)
    warehouse = linked_warehouse(spark, root) if existing_tables else new_run_dir(spark, "warehouse")
    report = run_ingest(spark, warehouse, _bodies(spark, root, "schedule_files"), _bodies(spark, root, "boxscore_files"),
                        ingest_params(lookback_days))
    return warehouse, report


def _warehouse_table(spark, warehouse, table):
    from dugout.plans.raw_store import read_raw_tables
    return read_raw_tables(spark, warehouse)[table]


def incremental_ingest(spark, root):
    """The raw games table after one ingest run."""
    warehouse, _ = ingest_over_tables(spark, root)
    return _warehouse_table(spark, warehouse, "raw_games")


def replace_by_key(spark, root):
    """The raw batting table after one ingest run."""
    warehouse, _ = ingest_over_tables(spark, root)
    return _warehouse_table(spark, warehouse, "raw_batting")


def replace_pitching_lines(spark, root):
    """The raw pitching table after one ingest run."""
    warehouse, _ = ingest_over_tables(spark, root)
    return _warehouse_table(spark, warehouse, "raw_pitching")


def lookback_reingest(spark, root):
    """The raw games table after an ingest run with a three-day lookback."""
    warehouse, _ = ingest_over_tables(spark, root, lookback_days=3)
    return _warehouse_table(spark, warehouse, "raw_games")


def repair_raw_tables(spark, root):
    """The raw batting table after a repair of all raw tables: one row per key, lines without a player set aside."""
    from dugout.plans import repair_run
    apply_session_conf(spark)
    warehouse = linked_warehouse(spark, root)
    repair_run.repair_raw_tables(spark, warehouse)
    return _warehouse_table(spark, warehouse, "raw_batting")


def fill_player_ids(spark, root):
    """The lines loaded without a player id, and the ids found for them."""
    from dugout.plans import repair_run
    apply_session_conf(spark)
    return repair_run.fill_player_ids(spark, linked_warehouse(spark, root))


def reload_corrected_games(spark, root):
    """The loaded games that the source has corrected since, which are loaded again."""
    from dugout.plans import repair_run
    return repair_run.reload_corrected_games(
        spark, linked_warehouse(spark, root), _bodies(spark, root, "schedule_files"), _bodies(spark, root, "boxscore_files"), ingest_params())


def refresh_season_marts(spark, root):
    """The league's batting mart, brought up to date after an ingest that reads back 45 days."""
    from dugout.plans.ingest_run import run_ingest
    from dugout.plans.mart_refresh import read_mart, refresh_season_marts as refresh
    apply_session_conf(spark)
    warehouse = linked_warehouse(spark, root)
    refresh(spark, warehouse, f"{warehouse}/marts")
    run_ingest(spark, warehouse, _bodies(spark, root, "schedule_files"), _bodies(spark, root, "boxscore_files"), ingest_params(45))
    refresh(spark, warehouse, f"{warehouse}/marts")
    return read_mart(spark, f"{warehouse}/marts", "batting")


def create_or_append(spark, root):
    """The raw games table created by a first ingest run."""
    warehouse, _ = ingest_over_tables(spark, root, existing_tables=False)
    return _warehouse_table(spark, warehouse, "raw_games")


def load_audit(spark, root):
    """What one ingest run loaded and replaced per table."""
    _, report = ingest_over_tables(spark, root)
    return report


# ------------------------------------------------------------------ warehouse

def _raw_inputs(spark, root) -> dict:
    return {t: _t(spark, root, t) for t in ("raw_games", "raw_batting", "raw_pitching", "player_versions")}


def quality_report(spark, root):
    """Failure counts of all declared checks on freshly built models."""
    from dugout.plans import warehouse
    return warehouse.quality_report(_raw_inputs(spark, root), RUN_TS, TEAM_ID)


def build_warehouse(spark, root):
    """Rebuild every model into a new warehouse folder; returns the model statuses.

    The check report is written beside the models as ``_checks_report``.
    """
    from dugout.plans import warehouse
    from dugout.session import new_run_dir
    out = new_run_dir(spark, "warehouse")
    result = warehouse.build_warehouse(spark, _raw_inputs(spark, root), out, RUN_TS, TEAM_ID,
                                       run_label=RUN_TS.strftime("%Y%m%dT%H%M%S"))
    result.checks.write.mode("errorifexists").parquet(f"{out}/_checks_report")
    result.models.write.mode("errorifexists").parquet(f"{out}/_models_report")
    return spark.read.parquet(f"{out}/_models_report")


def daily_run(spark, root):
    """The player dimension after two daily runs: one on 1 August, one on 1 October 2026.

    Each run sees the files fetched by then.  A run whose ingest fails builds
    nothing, and the next day's run goes on from the tables as they stand.
    """
    from dugout.plans import daily_run as daily, warehouse
    from dugout.plans.ingest_run import MissingBoxScores
    from dugout.session import new_run_dir
    out = new_run_dir(spark, "daily")
    schedules, boxscores = _bodies(spark, root, "schedule_files"), _bodies(spark, root, "boxscore_files")
    for run_ts in DAILY_RUNS:
        params = IngestParams(as_of=run_ts.date().isoformat(), run_ts=run_ts, season_start=SEASON_START)
        landed = F.col("fetched_at") <= run_timestamp(run_ts)
        try:
            daily.daily_run(spark, out, schedules.where(landed), boxscores.where(landed), params, TEAM_ID)
        except MissingBoxScores as failed:
            logging.getLogger(__name__).warning("daily run of %s stopped: %s", run_ts, failed)
    published = warehouse.latest_version(spark, daily.models_dir(out), "dim_player")
    if published is None:
        raise RuntimeError("no daily run published the player dimension")
    return published


def snapshot_run_sequence(spark, root):
    """The history of ten half-yearly snapshot runs against the one derived from the lines in one pass."""
    from dugout.session import new_run_dir
    lines = _t(spark, root, "raw_batting"), _t(spark, root, "raw_pitching")
    return history.compare_histories(
        history.snapshot_runs(*lines, SNAPSHOT_RUNS, new_run_dir(spark, "snapshot-runs")),
        history.snapshot_runs_replay(*lines, SNAPSHOT_RUNS))


# ------------------------------------------------------------------ streaming

def stream_team_record(spark, root):
    """Standings from a stream over the raw games table, stopped and restarted.

    The first run processes what is there; the restart from the same
    checkpoint finds nothing new and leaves the standings unchanged.
    """
    from dugout.session import new_run_dir
    from dugout.sources.tables import table_path
    from dugout.streaming.team_record_stream import current_standings, start_team_record_stream
    _t(spark, root, "raw_games")
    run = new_run_dir(spark, "standings-stream")
    source = table_path(spark, root, "raw_games")
    for _ in range(2):
        q = start_team_record_stream(spark, source, f"{run}/updates", f"{run}/checkpoint")
        q.awaitTermination()
    return current_standings(spark, f"{run}/updates")
