"""Runs that mend the raw tables of a warehouse; each ends in a new version of the tables it mends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import ingest, quality, repair, staging
from dugout.operators.ingest import IngestParams
from dugout.plans.ingest_run import load_games
from dugout.plans.raw_store import commit_whole, load_dir, new_run_id, read_raw_tables, rewrite_tables
from dugout.sources import landing

KEYS = {"raw_games": repair.GAME_KEY, "raw_batting": repair.LINE_KEY, "raw_pitching": repair.LINE_KEY}


class FailedChecks(RuntimeError):
    """Mended tables that still fail checks of their staging models."""


def repair_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Leaves one row per key in every raw table; returns rows kept, dropped and quarantined per table.

    Lines without a player id go to the run's ``quarantine`` folder.  The
    tables change only if the result passes the checks of the staging models.
    Repairing mended tables changes nothing.
    """
    run = new_run_id()
    out, old = load_dir(root, run), read_raw_tables(spark, root)
    mended, counts = {}, []
    for table, key in KEYS.items():
        keyed = old[table].where(F.col(key[-1]).isNotNull())
        old[table].where(F.col(key[-1]).isNull()).write.mode("errorifexists").parquet(f"{out}/quarantine/{table}")
        repair.latest_rows(keyed, key).write.mode("errorifexists").parquet(f"{out}/{table}")
        mended[table] = spark.read.schema(old[table].schema).parquet(f"{out}/{table}")
        aside = spark.read.schema(old[table].schema).parquet(f"{out}/quarantine/{table}")
        parts = [df.select(F.lit(i).alias("part")) for i, df in enumerate((old[table], mended[table], aside))]
        rows = [F.count_if(F.col("part") == i) for i in range(3)]
        counts.append(reduce(DataFrame.unionAll, parts).agg(
            rows[1].alias("rows_kept"), (rows[0] - rows[1] - rows[2]).alias("rows_dropped"), rows[2].alias("rows_quarantined"))
            .select(F.lit(table).alias("table_name"), "*"))
    models = {"stg_games": staging.stg_games(mended["raw_games"]), "stg_batting": staging.stg_batting(mended["raw_batting"]),
              "stg_pitching": staging.stg_pitching(mended["raw_pitching"])}
    checks = [c for c in quality.DECLARED_CHECKS if c[0] in models]
    failed = quality.quality_report(models, checks).where("failures > 0").collect()
    if failed:
        raise FailedChecks(", ".join(f"{r.model}.{r.column_name} {r.check_type}: {r.failures}" for r in failed))
    reduce(DataFrame.unionAll, counts).write.mode("errorifexists").parquet(f"{out}/report")
    commit_whole(spark, root, run, {table: f"{out}/{table}" for table in mended})
    return spark.read.parquet(f"{out}/report")


def fill_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gives lines without a player id the one that their team, year and name point to.

    Returns one row per line without an id, with the number of candidates and
    the id found.  A line with no or several candidates stays as it is.
    """
    lines = {table: df for table, df in read_raw_tables(spark, root).items() if table != "raw_games"}
    out = load_dir(root, new_run_id())
    who = ["team_id", "official_date", "player_name", "player_id"]
    found = repair.player_candidates(reduce(DataFrame.unionAll, [df.select(*who) for df in lines.values()]))
    found.write.mode("errorifexists").parquet(f"{out}/candidates")
    candidates = spark.read.schema(found.schema).parquet(f"{out}/candidates")
    rewrite_tables(spark, root, {table: repair.with_found_ids(df, candidates) for table, df in lines.items()})
    return reduce(DataFrame.unionAll, [
        repair.with_candidates(df, candidates).select(
            F.lit(table).alias("table_name"), "game_pk", "team_id", "player_name", "candidates", F.col("found_id").alias("player_id"))
        for table, df in lines.items()])


def reload_corrected_games(spark: SparkSession, root: str, schedule_files: DataFrame, boxscore_files: DataFrame,
                           params: IngestParams) -> DataFrame:
    """Loads again the games, of any date, that landed bodies show otherwise than the raw tables.

    Returns these games with the number of rows that differed per table.  A
    game whose box score has no line of a kind keeps its old lines of that kind.
    """
    out = load_dir(root, new_run_id())
    raw = read_raw_tables(spark, root)
    entries = landing.last_listing_per_game(landing.final_regular_entries(
        landing.schedule_entries(schedule_files), params.state, params.game_type))
    loaded = entries.join(raw["raw_games"].select("game_pk"), "game_pk", "left_semi")
    boxscores = ingest.boxscore_lines(boxscore_files)
    boxscores.write.mode("errorifexists").parquet(f"{out}/landed")
    boxscores = spark.read.schema(boxscores.schema).parquet(f"{out}/landed")
    games = ingest.batch_game_rows(loaded, params).join(boxscores, "game_pk", "left_semi")
    games.write.mode("errorifexists").parquet(f"{out}/games")
    games = spark.read.schema(games.schema).parquet(f"{out}/games")
    landed = {"raw_games": games} | {f"raw_{kind}": ingest.batch_lines(boxscores, games, kind, params) for kind in ("batting", "pitching")}
    repair.corrected_games(raw, landed).write.mode("errorifexists").parquet(f"{out}/corrected")
    corrected = spark.read.parquet(f"{out}/corrected")
    load_games(spark, root, games.join(corrected, "game_pk", "left_semi"), boxscore_files, params)
    return corrected
