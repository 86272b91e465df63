"""Star schema: game, team and date dimensions, the two facts and fact lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.expressions import date_key, is_weekend, parse_iso_date, weekday_name
from dugout.schemas import BATTING_FIELDS, PITCHING_FIELDS, snake_case


def dim_game(stg_games: DataFrame) -> DataFrame:
    """One row per staged game with its date key and winning team.

    The home team wins when it scored more; otherwise (a tie or a NULL score
    included) the away team is named.
    """
    home_won = F.col("home_score") > F.col("away_score")
    return stg_games.select(
        "game_pk", "game_date", date_key("game_date").alias("date_key"), "season",
        "game_type", "status",
        "away_team_id", "away_team_name", "away_score",
        "home_team_id", "home_team_name", "home_score",
        F.when(F.coalesce(home_won, F.lit(False)), F.col("home_team_id"))
         .otherwise(F.col("away_team_id")).alias("winning_team_id"),
    )


def dim_team(stg_games: DataFrame) -> DataFrame:
    """Distinct (team_id, team_name) pairs from both sides of every game.

    The sides are unpivoted with a generator rather than a union so the games
    are read once; ``distinct`` aggregates partially before its shuffle.
    """
    sides = F.array(
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team_name").alias("team_name")),
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team_name").alias("team_name")),
    )
    return stg_games.select(F.inline(sides)).distinct()


def date_spine(game_dates: DataFrame, date_col: str = "game_date") -> DataFrame:
    """Every day from the first to the last game date, both included.

    Only the two bounds are aggregated; the days are generated from them, so
    the spine costs one global min/max and never a join.  NULL bounds (no
    games) give no rows.
    """
    bounds = game_dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return (bounds.where(F.col("lo").isNotNull())
                  .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")))


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes for every day of the spine."""
    d = F.col("full_date")
    return spine.select(
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        weekday_name(d).alias("day_of_week"), is_weekend(d).alias("is_weekend"),
    )


def fact_batting(stg_batting: DataFrame) -> DataFrame:
    """Every staged batting line: keys, date key and the 19 measures."""
    return stg_batting.select(
        "game_pk", date_key("game_date").alias("date_key"), "team_id", "player_id",
        *[snake_case(f) for f in BATTING_FIELDS],
    )


def fact_pitching(stg_pitching: DataFrame) -> DataFrame:
    """Every staged pitching line: keys, date key, innings and 17 counts."""
    return stg_pitching.select(
        "game_pk", date_key("game_date").alias("date_key"), "team_id", "player_id",
        "innings_pitched", *[snake_case(f) for f in PITCHING_FIELDS[1:]],
    )


def join_team_at_game(raw_batting: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Name the team of each batting line as that team was named in that game.

    The lookup key is (game_pk, team_id): each game contributes its two sides.
    Duplicate loads of a game are collapsed to one name per side first so the
    join cannot fan out; when copies disagree the least name is taken.
    """
    sides = F.array(
        F.struct(F.col("game_pk"), F.col("home_team_id").alias("team_id"),
                 F.col("home_team_name").alias("team_name"), F.lit(0).alias("side_rank")),
        F.struct(F.col("game_pk"), F.col("away_team_id").alias("team_id"),
                 F.col("away_team_name").alias("team_name"), F.lit(1).alias("side_rank")),
    )
    names = (raw_games.select(F.inline(sides))
             .where(F.col("team_id").isNotNull())
             .groupBy("game_pk", "team_id")
             .agg(F.min(F.struct("side_rank", "team_name")).getField("team_name").alias("team_name")))
    return (raw_batting.select("game_pk", "team_id", "player_id")
            .join(names, ["game_pk", "team_id"], "left")
            .select("game_pk", "team_id", "player_id", "team_name"))


def join_fact_date(raw_batting: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Attach calendar attributes of the date dimension to every batting line.

    The date dimension has one row per day, so its size is bounded by the
    calendar span, not by the data volume; Spark broadcasts it when its
    measured size is under the broadcast threshold.
    """
    lines = raw_batting.select(
        "game_pk", "player_id",
        date_key(parse_iso_date("official_date")).alias("date_key"))
    days = dim_date_df.select("date_key", "year", "month", "day_of_week", "is_weekend")
    return (lines.join(days, "date_key", "left")
            .select("game_pk", "player_id", "date_key", "year", "month", "day_of_week", "is_weekend"))
