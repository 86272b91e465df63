"""Rebuilding the warehouse models in dependency order, gated by their checks.

The models form a fixed graph: staging reads the raw tables; the star schema
and the player history read staging; the marts read the facts and the player
dimension.  ``build_warehouse`` walks the graph once.  A model is built only
if every model it reads was built and passed all of its checks; otherwise it
is skipped and its previously published version stays the latest.  Staging
models are published as temporary views, the others as Parquet tables in a
new folder per build, so earlier versions are kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import history, marts, quality, reports, staging, star
from dugout.schemas import PLAYER_VERSIONS
from dugout.sources.tables import committed_folders


@dataclass(frozen=True)
class Model:
    name: str
    reads: tuple
    build: Callable
    kind: str = "table"  # "view" for staging models


def model_graph(raw: dict, run_ts: datetime, team_id: int) -> list[Model]:
    """The warehouse models in dependency order.  ``raw`` holds the raw tables."""
    def pv():
        return raw["player_versions"]
    return [
        Model("stg_games", (), lambda m: staging.stg_games(raw["raw_games"]), "view"),
        Model("stg_batting", (), lambda m: staging.stg_batting(raw["raw_batting"]), "view"),
        Model("stg_pitching", (), lambda m: staging.stg_pitching(raw["raw_pitching"]), "view"),
        Model("dim_team", ("stg_games",), lambda m: star.dim_team(m["stg_games"])),
        Model("dim_date", ("stg_games",),
              lambda m: star.dim_date(star.date_spine(m["stg_games"].select("game_date")))),
        Model("dim_game", ("stg_games",), lambda m: star.dim_game(m["stg_games"])),
        Model("mart_team_games", ("dim_game",), lambda m: _team_games(m["dim_game"], team_id)),
        Model("fact_batting", ("stg_batting",), lambda m: star.fact_batting(m["stg_batting"])),
        Model("fact_pitching", ("stg_pitching",), lambda m: star.fact_pitching(m["stg_pitching"])),
        Model("stg_player_current", ("stg_batting", "stg_pitching"),
              lambda m: _player_current(m["stg_batting"], m["stg_pitching"])),
        Model("player_snapshot", ("stg_player_current",),
              lambda m: history.player_snapshot(pv(), m["stg_player_current"], run_ts)),
        Model("dim_player", ("player_snapshot",), lambda m: history.dim_player(m["player_snapshot"])),
        Model("mart_batting_season", ("fact_batting", "dim_player"),
              lambda m: _batting_mart(m["fact_batting"], m["dim_player"], team_id)),
        Model("mart_pitching_season", ("fact_pitching", "dim_player"),
              lambda m: _pitching_mart(m["fact_pitching"], m["dim_player"], team_id)),
    ]


def _team_games(dim_game: DataFrame, team_id: int) -> DataFrame:
    games = dim_game.select(
        "game_pk", F.date_format("game_date", "yyyy-MM-dd").alias("official_date"),
        F.col("season").cast("string").alias("season"), "status", "away_team_id", "away_team_name",
        "away_score", "home_team_id", "home_team_name", "home_score",
        F.lit(None).cast("timestamp").alias("loaded_at"))
    return reports.mart_team_games(games, team_id)


def _player_current(stg_batting: DataFrame, stg_pitching: DataFrame) -> DataFrame:
    cols = ["game_pk", F.date_format("game_date", "yyyy-MM-dd").alias("official_date"), "team_id",
            "player_id", "player_name", "position"]
    return history.stg_player_current(stg_batting.select(*cols), stg_pitching.select(*cols))


def _open_names(dim_player: DataFrame) -> DataFrame:
    return (dim_player.where("is_current")
            .select("player_id", "player_name", F.col("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")))


def _batting_mart(fact: DataFrame, dim_player: DataFrame, team_id: int) -> DataFrame:
    renamed = {"at_bats": "atBats", "hits": "hits", "walks": "baseOnBalls", "hit_by_pitch": "hitByPitch",
               "sac_flies": "sacFlies", "total_bases": "totalBases", "home_runs": "homeRuns", "rbi": "rbi",
               "runs": "runs", "strikeouts": "strikeOuts", "stolen_bases": "stolenBases"}
    lines = fact.select("game_pk", "team_id", "player_id", *[F.col(k).alias(v) for k, v in renamed.items()])
    return marts.mart_batting_season(lines, _open_names(dim_player), team_id)


def _pitching_mart(fact: DataFrame, dim_player: DataFrame, team_id: int) -> DataFrame:
    lines = fact.select("game_pk", "team_id", "player_id",
                        F.col("innings_pitched").cast("string").alias("inningsPitched"),
                        F.col("earned_runs").alias("earnedRuns"), F.col("walks").alias("baseOnBalls"),
                        "hits", F.col("strikeouts").alias("strikeOuts"), "wins", "losses", "saves")
    return marts.mart_pitching_season(lines, _open_names(dim_player), team_id)


def build_all(raw: dict, run_ts: datetime, team_id: int) -> dict:
    """Every model as a lazy frame, without gating (for the quality report)."""
    built = {}
    for m in model_graph(raw, run_ts, team_id):
        built[m.name] = m.build(built)
    return built


def quality_report(raw: dict, run_ts: datetime, team_id: int) -> DataFrame:
    """Failure counts of all declared checks on freshly built models."""
    return quality.quality_report(build_all(raw, run_ts, team_id))


def model_dir(out_root: str, model: str) -> str:
    """The folder that holds all published versions of a model."""
    return f"{out_root}/{'player_history' if model == 'player_snapshot' else model}"


def new_run_label(run_ts: datetime) -> str:
    """A label for one build: labels sort by run time, then by the moment they are made.

    A repeated run thus gets a folder of its own, which is newer than that of
    the run it repeats.
    """
    return f"{run_ts:%Y%m%dT%H%M%S}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"


def latest_label(spark: SparkSession, out_root: str, model: str) -> str | None:
    """The run label of a model's latest published version; None if it was never published."""
    return max(committed_folders(spark, model_dir(out_root, model)), default=None)


def latest_version(spark: SparkSession, out_root: str, model: str) -> DataFrame | None:
    """A model's latest published version; None if it was never published."""
    label = latest_label(spark, out_root, model)
    return None if label is None else spark.read.parquet(f"{model_dir(out_root, model)}/{label}")


@dataclass
class BuildResult:
    models: DataFrame
    checks: DataFrame
    published: dict = field(default_factory=dict)


def build_warehouse(spark: SparkSession, raw: dict, out_root: str, run_ts: datetime, team_id: int,
                    run_label: str) -> BuildResult:
    """Build, check and publish every model whose inputs are built and clean.

    ``out_root`` holds the published tables, one folder per build
    (``<out_root>/<model>/<run_label>``), and the player history versions
    (``<out_root>/player_history/<run_label>``).  Nothing is overwritten: a
    skipped model simply gets no new folder, so its previous version stays
    the latest one.  A check runs as soon as its
    model (and, for a relationship, its parent) is built; it is skipped when
    either was skipped.  The graph is fixed and small, so this loop is the
    driver's own bookkeeping; all data work happens in Spark jobs.
    """
    statuses: dict[str, str] = {}
    rows: dict[str, int | None] = {}
    built: dict[str, DataFrame] = {}
    published = {}
    results: dict[tuple, tuple] = {}

    def resolve_checks():
        pending = [c for c in quality.DECLARED_CHECKS if c[:3] not in results and c[0] in statuses
                   and (c[1] != "relationships" or c[3] in statuses)]
        runnable = []
        for c in pending:
            if statuses[c[0]] != "built" or (c[1] == "relationships" and statuses[c[3]] != "built"):
                results[c[:3]] = (None, "skipped")
            else:
                runnable.append(c)
        for model in dict.fromkeys(c[0] for c in runnable):
            own = [c for c in runnable if c[0] == model]
            for r in reduce(DataFrame.unionByName, quality.model_check_failures(built, model, own)).collect():
                results[(r["model"], r["check_type"], r["column_name"])] = (
                    r["failures"], "fail" if r["failures"] > 0 else "pass")

    def clean(model: str) -> bool:
        own = [c[:3] for c in quality.DECLARED_CHECKS if c[0] == model]
        return all(k in results and results[k][1] == "pass" for k in own)

    for m in model_graph(raw, run_ts, team_id):
        if any(statuses.get(r) != "built" or not clean(r) for r in m.reads):
            statuses[m.name], rows[m.name] = "skipped", None
            resolve_checks()
            continue
        df = m.build(built)
        if m.kind == "view":
            df.createOrReplaceTempView(m.name)
            published[m.name] = f"view:{m.name}"
        else:
            path = f"{model_dir(out_root, m.name)}/{run_label}"
            df.write.mode("errorifexists").parquet(path)
            df = spark.read.parquet(path)
            published[m.name] = path
        built[m.name] = df
        statuses[m.name] = "built"
        rows[m.name] = df.count()
        resolve_checks()
    for c in quality.DECLARED_CHECKS:
        results.setdefault(c[:3], (None, "skipped"))
    model_df = spark.createDataFrame(
        [(n, statuses[n], rows[n]) for n in statuses], "model string, status string, rows bigint")
    check_df = spark.createDataFrame(
        [(c[0], c[1], c[2], results[c[:3]][0], results[c[:3]][1]) for c in quality.DECLARED_CHECKS],
        "model string, check_type string, column_name string, failures bigint, result string")
    return BuildResult(models=model_df, checks=check_df, published=published)


def build_next(spark: SparkSession, raw_tables: dict, out_root: str, run_ts: datetime, team_id: int) -> BuildResult:
    """Build from the three raw tables, continuing the player history that the last build published.

    The statuses of models and checks are kept below ``<out_root>/_reports``.
    """
    label = new_run_label(run_ts)
    known = latest_version(spark, out_root, "player_snapshot")
    versions = spark.createDataFrame([], PLAYER_VERSIONS) if known is None else known
    result = build_warehouse(spark, raw_tables | {"player_versions": versions}, out_root, run_ts, team_id, label)
    result.models.write.mode("errorifexists").parquet(f"{out_root}/_reports/{label}/models")
    result.checks.write.mode("errorifexists").parquet(f"{out_root}/_reports/{label}/checks")
    return result
