"""Physical-plan properties that matter at scale.

* no Python UDF anywhere (everything stays in the JVM and in codegen);
* scans read only the columns a job needs, and team filters reach the scan;
* fact-sized data never goes through a single-partition exchange.
"""

from __future__ import annotations

import pytest

from dugout import jobs
from dugout.operators import marts

ROW_JOBS = ["batting_totals", "pitching_totals", "batting_by_team_season", "standings_by_season",
            "stg_player_current", "join_current_player", "score_reconciliation", "rolling_ops",
            "hitting_streaks", "batting_lines", "scan_schedule", "daily_snapshot_replay", "team_win_streaks",
            "landing_vs_raw_diff", "duplicate_game_loads", "player_career_totals", "league_season_totals",
            "player_game_log"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_JOBS)
def test_no_python_and_no_single_partition_exchange(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_team_mart_prunes_columns_and_pushes_the_team_filter(spark, data_dir):
    root = str(data_dir / "sf0.001")
    mart = marts.mart_batting_season(jobs._t(spark, root, "raw_batting"), jobs._t(spark, root, "player_versions"), 116)
    plan = _plan(mart)
    scan = [line for line in plan.splitlines() if "raw_batting" in line and "FileScan" in line][0]
    assert "EqualTo(team_id,116)" in scan
    for unused in ("doubles", "caughtStealing", "leftOnBase", "player_name", "loaded_at"):
        assert unused not in scan.split("ReadSchema")[1]


def test_one_team_games_push_the_or_filter(spark, data_dir):
    plan = _plan(jobs.mart_team_games(spark, str(data_dir / "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "Or(EqualTo(home_team_id,116),EqualTo(away_team_id,116))" in scan


def test_one_player_page_pushes_the_player_filter(spark, data_dir):
    log = jobs.player_game_log(spark, str(data_dir / "sf0.001")).where("player_id = 7")
    plan = _plan(log)
    scan = [line for line in plan.splitlines() if "raw_batting" in line and "FileScan" in line][0]
    assert "EqualTo(player_id,7)" in scan
    for unused in ("doubles", "caughtStealing", "player_name", "loaded_at"):
        assert unused not in scan.split("ReadSchema")[1]
