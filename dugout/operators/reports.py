"""Dashboard reports: team games, records, standings, trends and leaderboards.

Team-level reports start from one row per final game and unpivot it into the
home and the away team's view with a generator (``inline``), which needs no
shuffle.  Running series of teams and players are totalled by day first, so
no window holds all rows of a team or player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.numbering import number_rows
from dugout.functions.pieces import dealt_out, pieces_for
from dugout.functions.running import running_by_day
from dugout.functions.expressions import (
    date_key, exact_rate, is_weekend, obp_slg_ops, parse_int32, parse_iso_date,
)
from dugout.operators.marts import (
    batting_by_team_season, mart_batting_season, mart_pitching_season, BATTING_SUMS,
    current_names, filter_team, game_seasons,
)

FINAL = "Final"


def final_games(raw_games: DataFrame) -> DataFrame:
    return raw_games.where(F.col("status") == F.lit(FINAL))


def _view(side: str, other: str):
    return F.struct(
        F.col("game_pk"), F.col("official_date"), F.col("season"), F.col("loaded_at"),
        F.col(f"{side}_team_id").alias("team_id"),
        F.col(f"{other}_team_id").alias("opponent_id"),
        F.col(f"{other}_team_name").alias("opponent"),
        F.lit(side).alias("home_away"),
        F.col(f"{side}_score").alias("team_runs"),
        F.col(f"{other}_score").alias("opponent_runs"),
    )


def team_views(raw_games: DataFrame) -> DataFrame:
    """Each final game twice: once from the home and once from the away side."""
    views = final_games(raw_games).select(F.inline(F.array(_view("home", "away"), _view("away", "home"))))
    return _with_outcome(views)


def one_team_views(raw_games: DataFrame, team_id: int) -> DataFrame:
    """A team's final games from its side, one row per raw games row.

    The OR filter on both team columns is pushed to the Parquet scan.
    """
    t = F.lit(team_id)
    games = final_games(raw_games).where((F.col("home_team_id") == t) | (F.col("away_team_id") == t))
    home = F.col("home_team_id") == t
    view = F.when(home, _view("home", "away")).otherwise(_view("away", "home"))
    return _with_outcome(games.select(view.alias("v")).select("v.*"))


def _with_outcome(views: DataFrame) -> DataFrame:
    tr, orr = F.col("team_runs"), F.col("opponent_runs")
    return views.select(
        "*",
        parse_iso_date("official_date").alias("game_date"),
        parse_int32("season").alias("season_int"),
        F.coalesce(tr > orr, F.lit(False)).alias("won"),
        F.coalesce(tr < orr, F.lit(False)).alias("lost"),
        (tr - orr).alias("run_diff"),
    ).drop("season").withColumnRenamed("season_int", "season")


def mart_team_games(raw_games: DataFrame, team_id: int) -> DataFrame:
    """One team's final games from its side: opponent, runs, win flag, run differential."""
    v = one_team_views(raw_games, team_id)
    return v.select(
        "game_pk", "game_date", date_key("game_date").alias("date_key"), "opponent", "home_away",
        F.col("team_runs").cast("int").alias("team_runs"),
        F.col("opponent_runs").cast("int").alias("opponent_runs"),
        F.col("won").cast("int").alias("is_win"),
        F.col("run_diff").cast("int").alias("run_diff"),
        F.lit(team_id).cast("bigint").alias("team_id"), "season",
    )


def _record_aggs():
    return [
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("won").cast("bigint")).alias("wins"),
        F.sum(F.col("team_runs").cast("bigint")).alias("runs_for"),
        F.sum(F.col("opponent_runs").cast("bigint")).alias("runs_against"),
    ]


def team_record(raw_games: DataFrame, team_id: int) -> DataFrame:
    """A team's record per season: games, wins, losses, win %, runs and differential."""
    agg = one_team_views(raw_games, team_id).groupBy("season").agg(*_record_aggs())
    return agg.select(
        F.lit(team_id).cast("bigint").alias("team_id"), "season", "games", "wins",
        (F.col("games") - F.col("wins")).alias("losses"),
        exact_rate(F.col("wins"), F.col("games"), 3).alias("win_pct"),
        "runs_for", "runs_against",
        (F.col("runs_for") - F.col("runs_against")).alias("run_diff"),
    )


def standings_by_season(raw_games: DataFrame) -> DataFrame:
    """Every team's record per season, ranked within the season.

    The ranking window is partitioned by season and holds one row per team,
    so its size is the number of teams, not the number of games.
    """
    agg = team_views(raw_games).groupBy("team_id", "season").agg(*_record_aggs())
    rec = agg.select(
        "season", "team_id", "games", "wins", (F.col("games") - F.col("wins")).alias("losses"),
        exact_rate(F.col("wins"), F.col("games"), 3).alias("win_pct"),
        "runs_for", "runs_against", (F.col("runs_for") - F.col("runs_against")).alias("run_diff"),
    )
    w = Window.partitionBy("season").orderBy(F.desc("win_pct"), F.desc_nulls_last("run_diff"),
                                             F.asc("team_id"))
    return rec.withColumn("place", F.row_number().over(w))


def head_to_head(raw_games: DataFrame) -> DataFrame:
    """Season series between every pair of teams, from each team's side."""
    return (team_views(raw_games)
            .groupBy("season", "team_id", "opponent_id")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.sum(F.col("won").cast("bigint")).alias("wins"),
                 F.sum(F.col("team_runs").cast("bigint")).alias("runs_for"),
                 F.sum(F.col("opponent_runs").cast("bigint")).alias("runs_against")))


def monthly_team_runs(raw_games: DataFrame) -> DataFrame:
    """Runs scored and allowed per team, season and calendar month."""
    return (team_views(raw_games)
            .withColumn("month", F.month("game_date"))
            .groupBy("team_id", "season", "month")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.sum(F.col("team_runs").cast("bigint")).alias("runs_for"),
                 F.sum(F.col("opponent_runs").cast("bigint")).alias("runs_against")))


def weekend_splits(raw_games: DataFrame, team_id: int) -> DataFrame:
    """A team's record on weekend days against weekdays."""
    v = one_team_views(raw_games, team_id).withColumn("is_weekend", is_weekend("game_date"))
    agg = v.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("won").cast("bigint")).alias("wins"),
        F.sum(F.col("run_diff").cast("bigint")).alias("run_diff"))
    return agg.select("is_weekend", "games", "wins",
                      exact_rate(F.col("wins"), F.col("games"), 3).alias("win_pct"), "run_diff")


def cumulative_run_diff(raw_games: DataFrame, team_id: int) -> DataFrame:
    """Running run differential of a team within each season, game by game.

    Copies of one game follow each other, the earlier load first.  The
    running sum is computed per day and across days (see
    ``functions.running``), so a team's season never sits in one task.
    """
    v = one_team_views(raw_games, team_id).withColumn("run_diff", F.col("run_diff").cast("bigint"))
    run = running_by_day(v, ["season"], "game_date", ["game_pk", "loaded_at"],
                         {"cum_run_diff": F.col("run_diff")})
    return run.select(F.lit(team_id).cast("bigint").alias("team_id"), "season", "game_pk", "game_date",
                      F.col("run_diff").cast("int").alias("run_diff"), "cum_run_diff")


def game_log(raw_games: DataFrame, team_id: int) -> DataFrame:
    """A team's game log: date, opponent, W or L and the score with its runs first.

    ``row_no`` is the position by date, then game (copies of one game in
    load order), numbered per day and across days.
    """
    v = one_team_views(raw_games, team_id)
    v = running_by_day(v, [], "game_date", ["game_pk", "loaded_at"], {}, pos_col="row_no")
    score = F.when(F.col("team_runs").isNotNull() & F.col("opponent_runs").isNotNull(),
                   F.concat_ws("-", F.col("team_runs").cast("string"), F.col("opponent_runs").cast("string")))
    return v.select(F.col("row_no").cast("int").alias("row_no"), "game_pk", "game_date", "opponent",
                    F.when(F.col("won"), F.lit("W")).otherwise(F.lit("L")).alias("result"),
                    score.alias("score"))


def latest_copy_per_game(raw_games: DataFrame) -> DataFrame:
    """One row per game_pk: the copy with the greatest loaded_at.

    Chosen with a partial aggregate (max of a struct), not a window, so a
    game loaded many times never skews a task.
    """
    cols = [c for c in raw_games.columns if c not in ("game_pk", "loaded_at")]
    best = (raw_games.where(F.col("game_pk").isNotNull())
            .groupBy("game_pk")
            .agg(F.max(F.struct("loaded_at", *cols)).alias("b")))
    return best.select("game_pk", *[F.col(f"b.{c}").alias(c) for c in cols], F.col("b.loaded_at").alias("loaded_at"))


def team_win_streaks(raw_games: DataFrame) -> DataFrame:
    """Longest winning and losing streak of every team in every season.

    Copies of a final game count once (the latest load).  Ties and NULL scores end
    both kinds of streak.  Every game that is not a win starts a new
    win-group (a running count of non-wins); the wins of a group form one
    streak, and likewise for losses.
    """
    v = team_views(latest_copy_per_game(final_games(raw_games)))
    v = running_by_day(v, ["team_id", "season"], "game_date", ["game_pk"],
                       {"win_grp": F.when(F.col("won"), 0).otherwise(1),
                        "loss_grp": F.when(F.col("lost"), 0).otherwise(1)})
    def longest(flag: str, grp: str, name: str) -> DataFrame:
        per_group = (v.groupBy("team_id", "season", grp)
                     .agg(F.sum(F.col(flag).cast("int")).alias("n")))
        return per_group.groupBy("team_id", "season").agg(F.max("n").cast("int").alias(name))
    wins = longest("won", "win_grp", "longest_win_streak")
    losses = longest("lost", "loss_grp", "longest_loss_streak").withColumnRenamed("team_id", "l_team") \
        .withColumnRenamed("season", "l_season")
    both = wins.join(losses, F.col("team_id").eqNullSafe(F.col("l_team"))
                     & F.col("season").eqNullSafe(F.col("l_season")))
    return both.select("team_id", "season", "longest_win_streak", "longest_loss_streak")


def rolling_win_pct(raw_games: DataFrame, team_id: int, window_games: int = 10) -> DataFrame:
    """A team's win percentage over its last ``window_games`` games of the season.

    Of the team's final games, a game loaded more than once counts once (the
    latest load).  Positions and running wins come from ``running_by_day``; the wins of the
    last n games are the running wins minus those n games earlier, found by
    an equi-join on (season, position - n).
    """
    of_team = final_games(raw_games).where((F.col("home_team_id") == team_id) | (F.col("away_team_id") == team_id))
    v = one_team_views(latest_copy_per_game(of_team), team_id)
    run = running_by_day(v, ["season"], "game_date", ["game_pk"], {"cum_wins": F.col("won").cast("int")})
    run = run.select("season", "game_pk", "game_date", "pos", "cum_wins")
    earlier = run.select(F.col("season").alias("e_season"), (F.col("pos") + window_games).alias("e_pos"),
                         F.col("cum_wins").alias("e_wins"))
    j = run.join(earlier, F.col("season").eqNullSafe(F.col("e_season")) & (F.col("pos") == F.col("e_pos")), "left")
    games = F.least(F.col("pos"), F.lit(window_games)).cast("int")
    wins = (F.col("cum_wins") - F.coalesce(F.col("e_wins"), F.lit(0))).cast("int")
    return j.select("season", "game_pk", "game_date", games.alias("games_in_window"),
                    wins.alias("wins_in_window"),
                    exact_rate(wins, games, 3).alias("win_pct"))


def runs_per_game(raw_batting: DataFrame, team_id: int) -> DataFrame:
    """A team's runs per game summed from its batting lines, with the date."""
    lines = filter_team(raw_batting, team_id)
    agg = lines.groupBy("game_pk").agg(
        F.min(parse_iso_date("official_date")).alias("game_date"),
        F.sum(F.col("runs").cast("bigint")).alias("runs"))
    return agg.select(F.lit(team_id).cast("bigint").alias("team_id"), "game_pk", "game_date",
                      date_key("game_date").alias("date_key"), "runs")


def rolling_ops(raw_batting: DataFrame, team_id: int, window_lines: int = 10) -> DataFrame:
    """Each hitter's OPS over their last ``window_lines`` lines, at every line.

    Ties in (date, game) among a player's duplicated lines are broken by the
    line's own statistics so that the order is total and the result
    deterministic.  The sums of the last n lines are the running sums minus
    those n lines earlier; a sum is NULL when all its values are.
    """
    lines = (filter_team(raw_batting, team_id).where(F.col("player_id").isNotNull())
             .withColumn("game_date", parse_iso_date("official_date")))
    order = ["game_pk", "loaded_at", "batting_order", "hits", "atBats", "totalBases",
             "baseOnBalls", "hitByPitch", "sacFlies"]
    stats = {k: F.col(BATTING_SUMS[k]).cast("bigint") for k in ("h", "bb", "hbp", "sf", "ab", "tb")}
    known = {f"n_{k}": v.isNotNull().cast("int") for k, v in stats.items()}
    run = running_by_day(lines, ["player_id"], "game_date", order, stats | known, pieces=pieces_for(lines))
    run = run.select("player_id", "game_pk", "game_date", "pos", *stats, *known)
    earlier = run.select(F.col("player_id").alias("e_player"), (F.col("pos") + window_lines).alias("e_pos"),
                         *[F.col(k).alias(f"e_{k}") for k in (*stats, *known)])
    both = run.join(earlier, (F.col("player_id") == F.col("e_player")) & (F.col("pos") == F.col("e_pos")), "left")
    since = {k: F.col(k) - F.coalesce(F.col(f"e_{k}"), F.lit(0)) for k in (*stats, *known)}
    df = both.select("player_id", "game_pk", "game_date",
                     F.least("pos", F.lit(window_lines)).cast("int").alias("lines_in_window"),
                     *[F.when(since[f"n_{k}"] > 0, since[k]).alias(k) for k in stats])
    ops = obp_slg_ops("h", "bb", "hbp", "sf", "ab", "tb")["ops"]
    return df.select("player_id", "game_pk", "game_date", "lines_in_window", ops.alias("ops"))


def player_game_log(raw_batting: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Every player's games in order, with running season AVG and OPS, for a player page.

    A player's lines in one game are summed first (a partial aggregate, so a
    hot player or game is combined before the shuffle).  The season comes
    from the game (NULL when the game is absent) and the running totals are
    taken over the player's games of that season in (date, game) order, by
    ``running_by_day``.
    Lines of every team count, so a traded player's season continues.
    """
    pieces = pieces_for(raw_batting)
    per_game = (dealt_out(raw_batting.where(F.col("player_id").isNotNull()), pieces, "game_pk")
                .groupBy("player_id", "game_pk")
                .agg(F.min(parse_iso_date("official_date")).alias("game_date"),
                     *[F.sum(F.col(BATTING_SUMS[k]).cast("bigint")).alias(k)
                       for k in ("ab", "h", "hr", "rbi", "bb", "hbp", "sf", "tb")]))
    games = per_game.join(game_seasons(dealt_out(raw_games, pieces, "game_pk")), "game_pk", "left")
    df = running_by_day(games, ["player_id", "season"], "game_date", ["game_pk"],
                        {f"season_{k}": F.col(k) for k in ("ab", "h", "bb", "hbp", "sf", "tb")}, pos_col="game_of_season",
                        pieces=pieces)
    df = df.withColumn("game_of_season", F.col("game_of_season").cast("int"))
    rates = obp_slg_ops("season_h", "season_bb", "season_hbp", "season_sf", "season_ab", "season_tb")
    return df.select("player_id", "season", "game_pk", "game_date", "game_of_season",
                     "ab", "h", "hr", "rbi", "season_ab", "season_h",
                     rates["avg"].alias("season_avg"), rates["ops"].alias("season_ops"))


def hitting_streaks(raw_batting: DataFrame) -> DataFrame:
    """Each player's longest run of consecutive games with a hit, and its dates.

    A player's games are the distinct games of their lines, with the greatest
    hits value among a game's lines.  Every game without a hit opens a new
    group; the hits of a group form one streak.  The earliest longest streak
    is reported; 0 and NULL dates when the player never had a hit.
    """
    games = (raw_batting.where(F.col("player_id").isNotNull())
             .groupBy("player_id", "game_pk")
             .agg(F.min(parse_iso_date("official_date")).alias("game_date"),
                  F.max("hits").alias("hits")))
    hit = F.coalesce(F.col("hits") > 0, F.lit(False))
    games = running_by_day(games.select("player_id", "game_pk", "game_date", hit.alias("hit")), ["player_id"],
                           "game_date", ["game_pk"], {"grp": F.when(F.col("hit"), 0).otherwise(1)},
                           pieces=pieces_for(raw_batting))
    streaks = (games.groupBy("player_id", "grp")
               .agg(F.sum(F.col("hit").cast("int")).alias("len"),
                    F.min(F.when(F.col("hit"), F.struct("game_date", "game_pk"))).alias("first"),
                    F.min(F.when(F.col("hit"), F.col("game_date"))).alias("s"),
                    F.max(F.when(F.col("hit"), F.col("game_date"))).alias("e")))
    best = (streaks.groupBy("player_id")
            .agg(F.min(F.struct((-F.col("len")).alias("neg"), "first", "s", "e")).alias("b")))
    return best.select("player_id", (-F.col("b.neg")).cast("int").alias("longest_streak"),
                       F.col("b.s").alias("streak_start"), F.col("b.e").alias("streak_end"))


def home_away_splits(raw_batting: DataFrame, raw_games: DataFrame, team_id: int) -> DataFrame:
    """One team's hitters split by home and away games."""
    t = F.lit(team_id)
    sides = (raw_games.where((F.col("home_team_id") == t) | (F.col("away_team_id") == t))
             .groupBy("game_pk")
             .agg(F.max((F.col("home_team_id") == t).cast("int")).alias("is_home"),
                  F.max((F.col("away_team_id") == t).cast("int")).alias("is_away")))
    lines = filter_team(raw_batting, team_id).join(sides, "game_pk", "left")
    # A team listed on both sides of one game counts as home, as the home
    # test comes first; absent games give a NULL split.
    lines = lines.withColumn(
        "split", F.when(F.col("is_home") == 1, F.lit("home")).when(F.col("is_away") == 1, F.lit("away")))
    totals = lines.groupBy("player_id", "split").agg(
        F.countDistinct("game_pk").alias("g"),
        *[F.sum(F.col(BATTING_SUMS[k]).cast("bigint")).alias(k) for k in ("ab", "h", "bb", "hbp", "sf", "tb")])
    rates = obp_slg_ops("h", "bb", "hbp", "sf", "ab", "tb")
    return totals.select("player_id", "split", "g", "ab", "h", rates["avg"].alias("avg"),
                         rates["ops"].alias("ops"))


# --------------------------------------------------------------- leaderboards
# A leaderboard ranks one team's players.  Ranks come from range-partitioned
# numbering (``functions.numbering``), since a team's roster over all loaded
# seasons grows with the data.

def batting_leaderboard(raw_batting: DataFrame, player_versions: DataFrame, team_id: int) -> DataFrame:
    """Batting leaderboard for one team ranked by OPS."""
    mart = mart_batting_season(raw_batting, player_versions, team_id)
    ranked = number_rows(mart, [F.desc_nulls_last("ops"), F.asc_nulls_last("player_id")], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "player_id", "player_name", "g", "ab",
                         "h", "hr", "rbi", "avg", "obp", "slg", "ops")


def pitching_leaderboard(raw_pitching: DataFrame, player_versions: DataFrame, team_id: int) -> DataFrame:
    """Pitching leaderboard for one team ranked by ERA."""
    mart = mart_pitching_season(raw_pitching, player_versions, team_id)
    w_l = F.when(F.col("w").isNotNull() & F.col("l").isNotNull(),
                 F.concat_ws("-", F.col("w").cast("string"), F.col("l").cast("string")))
    ranked = number_rows(mart, [F.asc_nulls_last("era"), F.asc_nulls_last("player_id")], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "player_id", "player_name",
                         F.col("ip_display").alias("ip"), w_l.alias("w_l"), "sv", "era", "whip", "k9")


def home_run_leaders(raw_batting: DataFrame, player_versions: DataFrame, team_id: int, n: int = 10) -> DataFrame:
    """Top ``n`` home-run hitters of one team; ties at the cut go to the lower id.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps its best ``n`` and only those reach the final merge.
    """
    totals = (filter_team(raw_batting, team_id).groupBy("player_id")
              .agg(F.sum(F.col("homeRuns").cast("bigint")).alias("hr")))
    top = totals.orderBy(F.desc_nulls_last("hr"), F.asc_nulls_last("player_id")).limit(n)
    w = Window.orderBy(F.desc_nulls_last("hr"), F.asc_nulls_last("player_id"))
    named = top.join(current_names(player_versions), "player_id", "left")
    return named.select(F.row_number().over(w).alias("rank"), "player_id", "player_name", "hr")


# ---------------------------------------------------------------- approximate

def approx_distinct_players(raw_batting: DataFrame, raw_pitching: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per team (HyperLogLog++, ~1% relative error)."""
    apps = (raw_batting.select("team_id", "player_id")
            .unionByName(raw_pitching.select("team_id", "player_id"))
            .where(F.col("player_id").isNotNull()))
    return (apps.groupBy("team_id")
            .agg(F.approx_count_distinct("player_id", rsd).cast("double").alias("distinct_players")))


def approx_ops_quantiles(raw_batting: DataFrame, raw_games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of player OPS per season (Greenwald-Khanna sketch)."""
    vals = batting_by_team_season(raw_batting, raw_games).where(F.col("ops").isNotNull())
    q = F.percentile_approx("ops", [0.25, 0.5, 0.75], accuracy)
    return (vals.groupBy("season").agg(q.alias("q"))
            .select("season", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))
