"""Check-gated warehouse build and the quality report."""

from __future__ import annotations

import datetime as dt
import tempfile

from dugout.plans import warehouse
from dugout.operators import quality
from tests import rows as R

RUN = dt.datetime(2026, 10, 1, 12)


def _raw(spark, duplicate_game=False, null_player=False):
    games = [{"game_pk": 70}] + ([{"game_pk": 70}] if duplicate_game else [])
    return {
        "raw_games": R.games(spark, games),
        "raw_batting": R.batting(spark, [dict(player_id=None if null_player else 1), dict(player_id=2, team_id=31)]),
        "raw_pitching": R.pitching(spark, [dict(player_id=3)]),
        "player_versions": R.versions(spark, []),
    }


def _build(spark, raw):
    out = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    result = warehouse.build_warehouse(spark, raw, out, RUN, 32, run_label="r1")
    return {r.model: (r.status, r.rows) for r in result.models.collect()}, result


def test_clean_input_builds_everything(spark):
    status, result = _build(spark, _raw(spark))
    assert all(s == "built" for s, _ in status.values()), status
    assert status["dim_player"][1] == 3 and status["fact_batting"][1] == 2
    checks = result.checks.collect()
    assert len(checks) == 36 and all(c.result == "pass" for c in checks)
    assert result.published["player_snapshot"].endswith("/player_history/r1")


def test_failed_check_skips_everything_downstream(spark):
    status, result = _build(spark, _raw(spark, duplicate_game=True))
    assert status["stg_games"] == ("built", 2)
    for m in ("dim_team", "dim_date", "dim_game", "mart_team_games"):
        assert status[m] == ("skipped", None)
    # fact_batting reads staging only, but its relationship checks need the
    # skipped game and date dimensions, so the batting mart is skipped too.
    assert status["fact_batting"][0] == "built"
    assert status["mart_batting_season"][0] == "skipped"
    assert status["dim_player"][0] == "built"
    skipped = [c for c in result.checks.collect() if c.result == "skipped"]
    assert any(c.model == "fact_batting" and c.column_name == "game_pk" for c in skipped)


def test_quality_report_counts_failures(spark):
    rep = {(r.model, r.check_type, r.column_name): r.failures
           for r in warehouse.quality_report(_raw(spark, duplicate_game=True, null_player=True), RUN, 32).collect()}
    assert len(rep) == 36
    assert rep[("stg_games", "unique", "game_pk")] == 1
    assert rep[("dim_game", "unique", "game_pk")] == 1
    assert rep[("stg_batting", "not_null", "player_id")] == 1
    assert rep[("mart_batting_season", "not_null", "player_id")] == 1
    assert rep[("fact_batting", "relationships", "player_id")] == 0
    assert len(quality.DECLARED_CHECKS) == 36


def test_mart_job_publishes_table_and_check_counts(spark, data_dir):
    from pathlib import Path
    from dugout import jobs
    mart = jobs.mart_batting_season(spark, str(data_dir / "sf0.001"))
    folder = Path(mart.inputFiles()[0].replace("file:", "")).parent
    checks = spark.read.parquet(str(folder.parent / "_checks"))
    got = sorted((r.check_type, r.failures) for r in checks.collect())
    assert got == [("not_null", 0), ("relationships", 0), ("unique", 0)]
    assert mart.count() == 44
