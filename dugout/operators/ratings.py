"""Team ratings by run differential, adjusted for the strength of opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.expressions import parse_int32


def season_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season's teams from their games and run differentials per opponent.

    A team's rating is its average run differential plus its opponents' average
    rating.  Times its games, that is one linear equation per team.  Ratings
    may be shifted within a group of teams that play each other; the solution
    of least length is the one whose groups average zero.
    """
    teams, own = np.unique(pairs["team_id"], return_inverse=True)
    games = np.zeros((len(teams), len(teams)))
    np.add.at(games, (own, np.searchsorted(teams, pairs["opponent_id"])), pairs["games"])
    played, runs = games.sum(axis=1), np.bincount(own, pairs["runs"])
    rating = np.linalg.lstsq(np.diag(played) - games, runs, rcond=None)[0]
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team_id": teams, "games": played.astype("int64"),
                         "run_diff": runs / played, "schedule": games @ rating / played, "rating": rating})


def team_ratings(raw_games: DataFrame) -> DataFrame:
    """Every season's teams with their run differential, the strength of their schedule and their rating.

    Only final games between two teams with both scores count.  Games are
    totalled per pair of teams first; a task then solves one season.
    """
    diff = F.col("home_score").cast("bigint") - F.col("away_score")
    sides = F.array(*[F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{other}_team_id").alias("opponent_id"), runs.alias("runs"))
                      for own, other, runs in (("home", "away", diff), ("away", "home", -diff))])
    pairs = (raw_games.where((F.col("status") == "Final") & (F.col("home_team_id") != F.col("away_team_id")) & diff.isNotNull())
             .select(parse_int32("season").alias("season"), F.inline(sides))
             .groupBy("season", "team_id", "opponent_id").agg(F.count(F.lit(1)).alias("games"), F.sum("runs").alias("runs")))
    return pairs.groupBy("season").applyInPandas(
        season_ratings, "season int, team_id bigint, games bigint, run_diff double, schedule double, rating double")
