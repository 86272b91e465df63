"""Hand-worked results on an invented game, and edge cases of each rule."""

from __future__ import annotations

import datetime as dt

import pytest

from dugout.operators import history, marts, quality, reports, star, staging
from tests import rows as R


def _game(spark):
    # An invented game: home team 32 beats away team 31 by 7 to 2.
    g = R.games(spark, [{"game_pk": 70, "home_score": 7, "away_score": 2}])
    b = R.batting(spark, [
        dict(player_id=12, team_id=32, position="2B", atBats=5, runs=3, hits=2, totalBases=4),
        dict(player_id=11, team_id=32, position="LF", atBats=3, runs=4, hits=1, homeRuns=1, baseOnBalls=2, totalBases=4),
        dict(player_id=21, team_id=31, position="C", atBats=4, runs=2, hits=1, totalBases=2),
    ])
    p = R.pitching(spark, [
        dict(player_id=31, team_id=32, inningsPitched="8.1", hits=5, earnedRuns=2, baseOnBalls=1, strikeOuts=10),
        dict(player_id=22, team_id=31, inningsPitched="4.0", hits=9, earnedRuns=6),
    ])
    return g, b, p


def test_marts_of_one_game(spark):
    g, b, p = _game(spark)
    current = history.stg_player_current(b, p)
    hist = history.player_snapshot(R.versions(spark, []), current, dt.datetime(2026, 6, 2, 12))
    bat = {r.player_id: r for r in marts.mart_batting_season(b, hist, 32).collect()}
    assert (bat[12].avg, bat[12].obp, bat[12].slg, bat[12].ops) == (0.4, 0.4, 0.8, 1.2)
    assert (bat[11].avg, bat[11].obp, bat[11].slg, bat[11].ops) == (0.333, 0.6, 1.333, 1.933)
    r = marts.mart_pitching_season(p, hist, 32).collect()[0]
    assert (str(r.ip_display), r.true_ip, r.era, r.whip, r.k9) == ("8.1", 8.33, 2.16, 0.72, 10.8)
    assert [r.player_id for r in history.dim_player(hist).orderBy("player_key").collect()] == [11, 12, 21, 22, 31]
    tg = reports.mart_team_games(g, 32).collect()[0]
    assert (tg.home_away, tg.team_runs, tg.opponent_runs, tg.is_win, tg.run_diff) == ("home", 7, 2, 1, 5)
    assert reports.runs_per_game(b, 32).collect()[0].runs == 7
    assert star.dim_team(staging.stg_games(g)).count() == 2


def test_a_game_counts_by_its_latest_final_copy_of_the_team(spark):
    loads = [dt.datetime(2026, 6, 2), dt.datetime(2026, 6, 3)]
    g = R.games(spark, [
        {"game_pk": 1, "home_score": 3, "away_score": 1, "loaded_at": loads[0]},
        {"game_pk": 1, "home_team_id": 105, "home_score": 0, "away_score": 1, "loaded_at": loads[1]},
        {"game_pk": 2, "home_score": 4, "away_score": 1, "loaded_at": loads[0]},
        {"game_pk": 2, "status": "Suspended", "home_score": 0, "away_score": 1, "loaded_at": loads[1]}])
    got = [(r.game_pk, r.wins_in_window, r.win_pct) for r in reports.rolling_win_pct(g, 32).orderBy("game_pk").collect()]
    assert got == [(1, 1, 1.0), (2, 2, 1.0)]
    streaks = {r.team_id: (r.longest_win_streak, r.longest_loss_streak) for r in reports.team_win_streaks(g).collect()}
    assert streaks == {32: (1, 0), 105: (0, 1), 31: (1, 1)}


def test_final_line_breaks_are_no_part_of_a_value(spark):
    g = R.games(spark, [{"game_pk": 1, "season": "2026\n"}])
    p = R.pitching(spark, [dict(player_id=1, inningsPitched="6.2\n")])
    assert staging.strict_casts(g, R.batting(spark, [dict(player_id=1)]), p).count() == 2


def test_rate_edge_cases(spark):
    b = R.batting(spark, [
        dict(player_id=1, atBats=3, hits=1, totalBases=1),
        dict(player_id=2, atBats=0, baseOnBalls=1),
    ])
    got = {r.player_id: r for r in marts.mart_batting_season(b, R.versions(spark, []), 32).collect()}
    assert (got[1].obp, got[1].slg, got[1].ops) == (0.333, 0.333, 0.667)
    assert (got[2].obp, got[2].avg, got[2].slg, got[2].ops) == (1.0, None, None, None)
    p = R.pitching(spark, [
        dict(player_id=1, inningsPitched="2.2", earnedRuns=1),
        dict(player_id=2, inningsPitched="0.0", earnedRuns=2),
        dict(player_id=3, inningsPitched="5.2", game_pk=1), dict(player_id=3, inningsPitched="1.2", game_pk=2),
    ])
    got = {r.player_id: r for r in marts.mart_pitching_season(p, R.versions(spark, []), 32).collect()}
    assert got[1].era == 3.38
    assert (got[2].era, got[2].whip, got[2].k9) == (None, None, None)
    assert (str(got[3].ip_display), got[3].true_ip) == ("7.1", 7.33)


def test_tie_and_null_scores(spark):
    g = R.games(spark, [{"game_pk": 1, "home_score": 4, "away_score": 4},
                        {"game_pk": 2, "home_score": None, "away_score": 2}])
    dg = {r.game_pk: r.winning_team_id for r in star.dim_game(staging.stg_games(g)).collect()}
    assert dg == {1: 31, 2: 31}
    wins = [r.is_win for r in reports.mart_team_games(g, 32).collect()]
    assert wins == [0, 0]
    rec = reports.team_record(g, 32).collect()[0]
    assert (rec.games, rec.wins, rec.losses, rec.win_pct) == (2, 0, 2, 0.0)


def test_spine_covers_days_off(spark):
    g = R.games(spark, [{"game_pk": 1, "official_date": "2026-06-05"}, {"game_pk": 2, "official_date": "2026-06-08"}])
    dd = star.dim_date(star.date_spine(staging.stg_games(g).select("game_date"))).collect()
    assert len(dd) == 4 and sum(d.is_weekend for d in dd) == 2


def test_renamed_team_gives_two_rows(spark):
    g = R.games(spark, [{"game_pk": 1, "home_team_name": "Old Name"}, {"game_pk": 2, "home_team_name": "New Name"}])
    teams = star.dim_team(staging.stg_games(g))
    assert teams.where("team_id = 32").count() == 2
    assert quality.check_unique(teams, "team_id").collect()[0].occurrences == 2


def test_null_keys_fail_only_not_null(spark):
    b = R.batting(spark, [dict(player_id=None), dict(player_id=None), dict(player_id=5)])
    parent = R.versions(spark, [dict(player_id=5, current_team_id=32, valid_from=dt.datetime(2026, 1, 1))])
    assert quality.check_not_null(b, "player_id").count() == 2
    assert quality.check_unique(b.where("player_id is null"), "player_id").count() == 0
    assert quality.check_relationships(b, "player_id", parent, "player_id").count() == 0


def test_latest_appearance_breaks_same_day_ties(spark):
    b = R.batting(spark, [dict(player_id=9, game_pk=10, position="1B"), dict(player_id=9, game_pk=11, position="SS"),
                          dict(player_id=9, game_pk=9, position="C", official_date="2026-08-20")])
    p = R.pitching(spark, [dict(player_id=9, game_pk=12, position="P", official_date="2026-08-17")])
    row = history.stg_player_current(b, p).collect()[0]
    assert row.position == "C"
    row = history.stg_player_current(b.where("official_date = '2026-08-19'"), p).collect()[0]
    assert row.position == "SS"


def test_strict_casts_lists_bad_values(spark):
    g = R.games(spark, [{"game_pk": 1, "official_date": "2026-6-1"}, {"game_pk": 2, "season": "20x6"}])
    b = R.batting(spark, [dict(player_id=1)])
    p = R.pitching(spark, [dict(player_id=1, inningsPitched="6.25")])
    got = sorted(tuple(r) for r in staging.strict_casts(g, b, p).collect())
    assert got == [("raw_games", 1, "official_date", "2026-6-1"), ("raw_games", 2, "season", "20x6"),
                   ("raw_pitching", 70, "inningsPitched", "6.25")]
    with pytest.raises(Exception):
        staging.stg_games(g).collect()
