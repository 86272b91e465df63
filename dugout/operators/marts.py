"""Season marts: batting and pitching totals with exact rate statistics.

Totals are computed before any join (aggregate first, then attach names), and
every rate is one integer fraction rounded once, so results are exact at any
scale.  Sums skip NULLs and stay NULL when every value is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.expressions import (
    exact_rate, innings_to_outs, obp_slg_ops, outs_to_innings, parse_int32, parse_iso_date,
    parse_innings,
)
from dugout.functions.pieces import dealt_out, pieces_for

BATTING_SUMS = {
    "ab": "atBats", "h": "hits", "bb": "baseOnBalls", "hbp": "hitByPitch", "sf": "sacFlies",
    "tb": "totalBases", "hr": "homeRuns", "rbi": "rbi", "r": "runs", "so": "strikeOuts",
    "sb": "stolenBases",
}
PITCHING_SUMS = {
    "outs": "outs", "er": "earnedRuns", "bb": "baseOnBalls", "h": "hits", "so": "strikeOuts",
    "w": "wins", "l": "losses", "sv": "saves",
}


def filter_team(lines: DataFrame, team_id: int) -> DataFrame:
    """Lines played for one team, judged by the team on the line itself."""
    return lines.where(F.col("team_id") == F.lit(team_id))


def _sum(col: str, alias: str):
    return F.sum(F.col(col).cast("bigint")).alias(alias)


def batting_totals(raw_batting: DataFrame, keys=("player_id",), sums: dict | None = None) -> DataFrame:
    """Per group: distinct games ``g`` and the counting sums rates need."""
    sums = sums or BATTING_SUMS
    return raw_batting.groupBy(*keys).agg(
        F.countDistinct("game_pk").alias("g"),
        *[_sum(src, alias) for alias, src in sums.items()],
    )


def with_batting_rates(totals: DataFrame) -> DataFrame:
    rates = obp_slg_ops("h", "bb", "hbp", "sf", "ab", "tb")
    return totals.select("*", *[rates[k].alias(k) for k in ("avg", "obp", "slg", "ops")])


def current_names(player_versions: DataFrame) -> DataFrame:
    """player_id -> name of the open (valid_to NULL) version, one row per player.

    Filtered before any join so older versions never fan out a lookup.  If a
    broken history holds several open versions, the latest one is used.
    """
    return (player_versions.where(F.col("valid_to").isNull() & F.col("player_id").isNotNull())
            .groupBy("player_id")
            .agg(F.max(F.struct("valid_from", "player_name")).getField("player_name").alias("player_name")))


def join_current_name(df: DataFrame, player_versions: DataFrame, name_col: str = "player_name") -> DataFrame:
    """Left-join the current player name; unmatched or NULL ids get NULL."""
    names = current_names(player_versions).withColumnRenamed("player_name", name_col)
    return df.join(names, "player_id", "left")


def mart_batting_season(raw_batting: DataFrame, player_versions: DataFrame, team_id: int) -> DataFrame:
    """Season batting mart for one team: totals, exact AVG/OBP/SLG/OPS, current name."""
    totals = with_batting_rates(batting_totals(filter_team(raw_batting, team_id)))
    return join_current_name(totals, player_versions).select(
        "player_id", "player_name", "g", "ab", "h", "hr", "rbi", "r", "bb", "so", "sb",
        "avg", "obp", "slg", "ops")


def pitching_outs(raw_pitching: DataFrame) -> DataFrame:
    """Adds ``outs`` per line from the innings in baseball notation."""
    return raw_pitching.withColumn("outs", innings_to_outs(parse_innings("inningsPitched")))


def pitching_totals(raw_pitching: DataFrame, keys=("player_id",), sums: dict | None = None) -> DataFrame:
    """Per group: distinct games and sums, innings converted to outs first."""
    sums = sums or PITCHING_SUMS
    return pitching_outs(raw_pitching).groupBy(*keys).agg(
        F.countDistinct("game_pk").alias("g"),
        *[_sum(src, alias) for alias, src in sums.items()],
    )


def pitching_rates(outs="outs", er="er", bb="bb", h="h", so="so") -> dict:
    """ERA, WHIP and K/9 over outs, exact and rounded once to 2 places."""
    o = F.col(outs)
    return {
        "era": exact_rate(F.col(er) * 27, o, 2),
        "whip": exact_rate((F.col(bb) + F.col(h)) * 3, o, 2),
        "k9": exact_rate(F.col(so) * 27, o, 2),
    }


def mart_pitching_season(raw_pitching: DataFrame, player_versions: DataFrame, team_id: int) -> DataFrame:
    """Season pitching mart for one team: innings both ways, decisions and rates."""
    totals = pitching_totals(filter_team(raw_pitching, team_id))
    rates = pitching_rates()
    shaped = totals.select(
        "*",
        outs_to_innings("outs").alias("ip_display"),
        exact_rate(F.col("outs"), F.lit(3), 2).alias("true_ip"),
        *[rates[k].alias(k) for k in ("era", "whip", "k9")],
    )
    return join_current_name(shaped, player_versions).select(
        "player_id", "player_name", "g", "ip_display", "true_ip", "w", "l", "sv", "so", "bb", "er",
        "era", "whip", "k9")


def game_seasons(raw_games: DataFrame) -> DataFrame:
    """game_pk -> season, one row per game (copies of a game collapse).

    If copies of one game disagree, the least season is used.
    """
    return (raw_games.where(F.col("game_pk").isNotNull())
            .groupBy("game_pk").agg(F.min(parse_int32("season")).alias("season")))


def with_season(lines: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Attach the season of each line's game (NULL when the game is absent).

    Both tables are dealt out by game, and so are the lines returned: totals
    that count a group's games do so in pieces of bounded size.
    """
    pieces = pieces_for(lines)
    return dealt_out(lines, pieces, "game_pk").join(game_seasons(dealt_out(raw_games, pieces, "game_pk")), "game_pk", "left")


def batting_by_team_season(raw_batting: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Batting statistics per team, season and player for every team at once."""
    lines = with_season(raw_batting, raw_games)
    totals = batting_totals(lines, keys=("team_id", "season", "player_id"),
                            sums={k: BATTING_SUMS[k] for k in ("ab", "h", "hr", "bb", "hbp", "sf", "tb")})
    return with_batting_rates(totals).select(
        "team_id", "season", "player_id", "g", "ab", "h", "hr", "avg", "obp", "slg", "ops")


def pitching_by_team_season(raw_pitching: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Pitching statistics per team, season and pitcher for every team at once."""
    lines = with_season(raw_pitching, raw_games)
    totals = pitching_totals(lines, keys=("team_id", "season", "player_id"),
                             sums={k: PITCHING_SUMS[k] for k in ("outs", "er", "bb", "h", "so")})
    rates = pitching_rates()
    return totals.select("team_id", "season", "player_id", "g", "outs",
                         *[rates[k].alias(k) for k in ("era", "whip", "k9")])


def player_career_totals(raw_batting: DataFrame) -> DataFrame:
    """Career batting per player across all teams and seasons."""
    lines = raw_batting.where(F.col("player_id").isNotNull()).withColumn(
        "game_date", parse_iso_date("official_date"))
    totals = lines.groupBy("player_id").agg(
        F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"),
        F.countDistinct("team_id").alias("teams"),
        F.countDistinct("game_pk").alias("g"),
        *[_sum(BATTING_SUMS[k], k) for k in ("ab", "h", "hr", "rbi")],
    )
    return totals.select("player_id", "first_date", "last_date", "teams", "g", "ab", "h", "hr", "rbi",
                         exact_rate(F.col("h"), F.col("ab"), 3).alias("avg"))


def league_season_totals(raw_batting: DataFrame, raw_games: DataFrame) -> DataFrame:
    """League-wide batting per season with the four rates."""
    lines = with_season(raw_batting, raw_games)
    totals = lines.groupBy("season").agg(
        F.count(F.lit(1)).alias("lines"),
        *[_sum(BATTING_SUMS[k], k) for k in ("ab", "h", "hr", "bb", "hbp", "sf", "tb")],
    )
    return with_batting_rates(totals).select("season", "lines", "ab", "h", "hr", "avg", "obp", "slg", "ops")
