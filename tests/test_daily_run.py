"""Daily runs one after another, and which published version a reader gets."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from dugout.operators import history
from dugout.plans import warehouse
from dugout.plans.daily_run import daily_run, models_dir
from tests import rows as R

DAY_1, DAY_2 = dt.datetime(2026, 4, 2, 12), dt.datetime(2026, 4, 3, 12)


def test_skipped_model_keeps_its_version(spark):
    out = tempfile.mkdtemp(prefix="models-", dir="/tmp")
    raw = {"raw_games": R.games(spark, [{"game_pk": 1}]), "raw_batting": R.batting(spark, [dict(game_pk=1, player_id=1)]),
           "raw_pitching": R.pitching(spark, [dict(game_pk=1, player_id=2)])}
    assert warehouse.latest_version(spark, out, "dim_game") is None
    warehouse.build_next(spark, raw, out, DAY_1, 32)
    twice = raw | {"raw_games": raw["raw_games"].unionAll(raw["raw_games"])}
    second = warehouse.build_next(spark, twice, out, DAY_2, 32)
    assert {r.model: r.status for r in second.models.collect()}["dim_game"] == "skipped"
    assert warehouse.latest_label(spark, out, "dim_game").startswith("20260402")
    assert warehouse.latest_version(spark, out, "dim_game").count() == 1
    assert warehouse.latest_label(spark, out, "dim_player").startswith("20260403")


def test_snapshot_runs_equal_their_replay(spark):
    batting = R.batting(spark, [
        dict(player_id=1, official_date="2026-04-01", position="SS"),
        dict(player_id=1, official_date="2026-04-05", position="2B"),
        dict(player_id=1, official_date=None, position="C"),     # older than any dated line
        dict(player_id=2, official_date="2026-04-02", position=None),
        dict(player_id=3, official_date=None, position="CF"),    # seen by the last run only
        dict(player_id=None, official_date="2026-04-01")])
    runs = [dt.datetime(2026, 4, day, 12) for day in (2, 4, 6)]
    lines = batting, R.pitching(spark, [])
    from_runs = history.snapshot_runs(*lines, runs, tempfile.mkdtemp(prefix="runs-", dir="/tmp"))
    found = history.compare_histories(from_runs, history.snapshot_runs_replay(*lines, runs)).collect()
    assert {r.found_in for r in found} == {"both"}
    assert sorted((r.player_id, r.position, r.valid_from.day) for r in found if r.position) == [
        (1, "2B", 6), (1, "SS", 2), (3, "CF", 6)]
    assert len(found) == 4
