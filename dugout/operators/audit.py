"""Load audits over the raw tables: duplicates, conflicts, latency, scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.expressions import parse_int32, parse_iso_date
from dugout.operators.reports import latest_copy_per_game


def score_reconciliation(raw_games: DataFrame, raw_batting: DataFrame) -> DataFrame:
    """Games whose official score differs from the runs summed from batting lines.

    Copies are collapsed on both sides first: the latest load of each game,
    and one line per (game, team, player, batting order) with its greatest
    runs.  Then each side of each game is compared; equal non-NULL values
    agree, anything else is listed.
    """
    games = latest_copy_per_game(raw_games)
    lines = (raw_batting.groupBy("game_pk", "team_id", "player_id", "batting_order")
             .agg(F.max("runs").alias("runs")))
    team_runs = (lines.groupBy("game_pk", "team_id")
                 .agg(F.sum(F.col("runs").cast("bigint")).alias("line_runs")))
    sides = games.select(F.inline(F.array(
        F.struct("game_pk", F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                 F.col("home_score").alias("score")),
        F.struct("game_pk", F.lit("away").alias("side"), F.col("away_team_id").alias("team_id"),
                 F.col("away_score").alias("score")))))
    # A team playing itself would match both sides; its lines count for each.
    joined = sides.join(team_runs, ["game_pk", "team_id"], "left")
    agree = F.col("score").isNotNull() & F.col("line_runs").isNotNull() & (
        F.col("score").cast("bigint") == F.col("line_runs"))
    return (joined.where(~agree)
            .select("game_pk", "side", F.col("score").cast("int").alias("score"), "line_runs"))


def duplicate_game_loads(raw_games: DataFrame, raw_batting: DataFrame, raw_pitching: DataFrame) -> DataFrame:
    """Games loaded more than once, with the copies each raw table holds.

    The line tables are counted per game first and only then joined to the
    (few) duplicated games, so no line row is shuffled twice.
    """
    dups = (raw_games.where(F.col("game_pk").isNotNull()).groupBy("game_pk")
            .agg(F.count(F.lit(1)).alias("game_copies"), F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded"))
            .where(F.col("game_copies") > 1))
    bat = raw_batting.groupBy("game_pk").agg(F.count(F.lit(1)).alias("batting_rows"))
    pit = raw_pitching.groupBy("game_pk").agg(F.count(F.lit(1)).alias("pitching_rows"))
    return (dups.join(bat, "game_pk", "left").join(pit, "game_pk", "left")
            .select("game_pk", "game_copies",
                    F.coalesce("batting_rows", F.lit(0)).alias("batting_rows"),
                    F.coalesce("pitching_rows", F.lit(0)).alias("pitching_rows"),
                    "first_loaded", "last_loaded"))


def team_name_conflicts(raw_games: DataFrame) -> DataFrame:
    """Team ids seen under more than one name, with the names and date span."""
    pairs = raw_games.select(
        parse_iso_date("official_date").alias("d"),
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team_name").alias("name")),
            F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team_name").alias("name")))))
    pairs = pairs.where(F.col("team_id").isNotNull() & F.col("name").isNotNull())
    per_name = pairs.groupBy("team_id", "name").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    agg = per_name.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("name")).alias("names"),
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"))
    return agg.where(F.col("n") > 1).select("team_id", "names", "first_date", "last_date")


def load_latency(raw_games: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per season: rows loaded, rows loaded more than a week late, and the extremes."""
    days_late = F.datediff(F.to_date(F.col("loaded_at")), parse_iso_date("official_date"))
    df = raw_games.select(parse_int32("season").alias("season"), days_late.alias("days_late"))
    return df.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("days_late") > late_after_days).cast("bigint").alias("late_rows"),
        F.max("days_late").cast("int").alias("max_days_late"),
        F.min("days_late").cast("int").alias("min_days_late"))


def landing_vs_raw_diff(raw_games: DataFrame, entries: DataFrame, lo: str, hi: str) -> DataFrame:
    """Loaded games against the landing zone over an official_date range.

    Landed games are the last final regular-season listing per game across
    the whole landing zone; a game is compared when either side dates it in
    [lo, hi].  Rows: 'only_raw', 'only_landed' or 'changed' (some distinct
    raw row differs in date or either score; NULLs equal only each other).
    """
    from dugout.sources import landing
    landed = (landing.last_listing_per_game(landing.final_regular_entries(entries))
              .select("game_pk", F.col("official_date").alias("l_date"),
                      F.col("away_score").alias("l_away"), F.col("home_score").alias("l_home"),
                      F.lit(True).alias("l_present")))
    raw = (raw_games.select("game_pk", "official_date", "away_score", "home_score").distinct()
           .withColumn("r_present", F.lit(True)))
    j = raw.join(landed, "game_pk", "full_outer")
    in_range = lambda c: F.coalesce((F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi)), F.lit(False))
    differs = ~(F.col("official_date").eqNullSafe(F.col("l_date"))
                & F.col("away_score").eqNullSafe(F.col("l_away"))
                & F.col("home_score").eqNullSafe(F.col("l_home")))
    per = j.groupBy("game_pk").agg(
        F.max(F.coalesce(F.col("r_present"), F.lit(False))).alias("has_raw"),
        F.max(F.coalesce(F.col("l_present"), F.lit(False))).alias("has_landed"),
        F.max(in_range("official_date") | in_range("l_date")).alias("in_range"),
        F.max(F.coalesce(F.col("r_present") & F.col("l_present") & differs, F.lit(False))).alias("changed"))
    diff = (F.when(~F.col("has_landed"), F.lit("only_raw"))
            .when(~F.col("has_raw"), F.lit("only_landed"))
            .when(F.col("changed"), F.lit("changed")))
    return per.where(F.col("in_range")).select("game_pk", diff.alias("diff")).where(F.col("diff").isNotNull())
