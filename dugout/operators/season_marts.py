"""Season marts that are kept up to date from the games that changed.

A mart's state holds only numbers that can be added and subtracted: lines, games,
and for every statistic its sum and how many lines have it.  When games are
reloaded, their old lines are subtracted and their new lines added; no other
game is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators import marts

KEYS = ("team_id", "season", "player_id")
BATTING = {k: marts.BATTING_SUMS[k] for k in ("ab", "h", "hr", "bb", "hbp", "sf", "tb")}
PITCHING = {k: marts.PITCHING_SUMS[k] for k in ("outs", "er", "bb", "h", "so")}


def batting_state(raw_batting: DataFrame, raw_games: DataFrame) -> DataFrame:
    """The state of the batting mart of every team, season and player."""
    return _state(marts.with_season(raw_batting, raw_games), BATTING)


def pitching_state(raw_pitching: DataFrame, raw_games: DataFrame) -> DataFrame:
    """The state of the pitching mart of every team, season and player."""
    return _state(marts.with_season(marts.pitching_outs(raw_pitching), raw_games), PITCHING)


def _state(lines: DataFrame, sums: dict[str, str]) -> DataFrame:
    return lines.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("game_pk").alias("g"),
        *[total for name, column in sums.items() for total in (
            F.coalesce(F.sum(F.col(column).cast("bigint")), F.lit(0)).alias(name), F.count(column).alias(f"{name}_lines"))],
        F.lit(False).alias("touched"))


def updated(state: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The state with the changed games' old part taken out and their new part put in.

    ``before`` and ``after`` are states over the changed games alone; rows of
    either are ``touched``.  Rows left without lines disappear.
    """
    numbers = [c for c in state.columns if c not in (*KEYS, "touched")]
    parts = [df.select(*KEYS, *[(F.col(c) * sign).alias(c) for c in numbers], F.lit(changed).alias("touched"))
             for df, sign, changed in ((state, 1, False), (before, -1, True), (after, 1, True))]
    return (reduce(DataFrame.unionAll, parts).groupBy(*KEYS)
            .agg(*[F.sum(c).alias(c) for c in numbers], F.max("touched").alias("touched")).where("lines > 0"))


def _totals(state: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Sums that are null where no line has the statistic."""
    return state.select(*KEYS, "g", *[F.when(F.col(f"{name}_lines") > 0, F.col(name)).alias(name) for name in sums], "touched")


def batting_mart(state: DataFrame) -> DataFrame:
    """The batting mart of a state: games, counts and exact rates."""
    return marts.with_batting_rates(_totals(state, BATTING)).select(
        *KEYS, "g", "ab", "h", "hr", "avg", "obp", "slg", "ops", "touched")


def pitching_mart(state: DataFrame) -> DataFrame:
    """The pitching mart of a state: games, outs and exact rates."""
    rates = marts.pitching_rates()
    return _totals(state, PITCHING).select(*KEYS, "g", "outs", *[rates[k].alias(k) for k in ("era", "whip", "k9")], "touched")
