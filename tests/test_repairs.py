"""Mending the raw tables: repeated loads, missing player ids, corrected games, marts kept up to date."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from dugout import jobs
from dugout.operators import marts
from dugout.operators.ratings import team_ratings
from dugout.plans.mart_refresh import refresh_season_marts
from dugout.plans.repair_run import fill_player_ids, reload_corrected_games, repair_raw_tables
from dugout.schemas import BATTING_FIELDS, BOXSCORE_FILES
from dugout.sources import landing
from tests import brute_force as ref
from tests import rows as R
from tests.compare import canon_rows, spark_rows

EARLY, LATE = dt.datetime(2026, 8, 20), dt.datetime(2026, 8, 21)


def _rebuilt(tables, kind):
    build = {"batting": marts.batting_by_team_season, "pitching": marts.pitching_by_team_season}[kind]
    return canon_rows(spark_rows(build(tables[f"raw_{kind}"], tables["raw_games"])))


def test_stat_field_drift_counts_every_block(spark, data_dir):
    folder = str(data_dir / "odd")
    blocks, present = defaultdict(int), defaultdict(int)
    fields = {"batting": ref.BATTING, "pitching": ["inningsPitched", *ref.PITCHING]}
    for r in ref.rows(folder, "boxscore_files"):
        doc, reason = ref.parse(r["body"])
        if reason is None:
            month = r["fetched_at"].date().replace(day=1)
            for _, _, _, p in ref.players(doc):
                for kind in fields:
                    block = ref._get(p, "stats", kind)
                    if block:
                        blocks[month, kind] += 1
                        for f in {*block, *fields[kind]}:
                            present[month, kind, f] += block.get(f) is not None
    wanted = {(*key, key[2] in fields[key[1]], blocks[key[:2]], n) for key, n in present.items()}
    assert {tuple(r) for r in jobs.stat_field_drift(spark, folder).collect()} == wanted


def test_stat_field_drift_parses_each_body_once(spark, data_dir):
    plan = jobs.stat_field_drift(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count("parseJson") == 1


def test_stat_field_drift_on_odd_files(spark):
    # Made-up fetches: repeated, without a time or a body, an error answer, an empty block, a null value, a field that is not loaded.
    march, april = dt.datetime(2026, 3, 31, 23), dt.datetime(2026, 4, 1)
    body = json.dumps({"teams": {"home": {"players": {
        "ID1": {"stats": {"batting": {"hits": 1, "runs": None, "newStat": 2}, "pitching": {}}}, "ID2": {"stats": {"batting": {"hits": 0}}}, "ID3": {}}}}})
    files = spark.createDataFrame([
        ("a", 1, march, body), ("a", 1, march, body), ("b", None, None, body), ("c", 2, april, None),
        ("d", 3, april, '{"message": "not found"}'), ("e", 4, april, body + "x"), ("f", 5, april, "{\"teams\": {}, \"copyright\": \"\"}")], BOXSCORE_FILES)
    rows = {r.field: (r.month, r.block, r.is_loaded, r.blocks, r.present) for r in landing.stat_field_drift(files).collect()}
    present = {"hits": 4, "newStat": 2}
    assert rows == {f: (march.date().replace(day=1), "batting", f != "newStat", 4, present.get(f, 0)) for f in [*BATTING_FIELDS, "newStat"]}


def test_ratings_hold_for_all_teams_at_once(spark):
    games = R.games(spark, [
        dict(game_pk=1, home_team_id=1, away_team_id=2, home_score=6, away_score=4),
        dict(game_pk=2, home_team_id=3, away_team_id=2, home_score=0, away_score=4),
        dict(game_pk=3, home_team_id=8, away_team_id=9, home_score=1, away_score=2),
        dict(game_pk=4, home_team_id=8, away_team_id=8), dict(game_pk=5, home_team_id=1, away_team_id=2, home_score=None),
        dict(game_pk=6, home_team_id=1, away_team_id=2, home_score=90, status="Suspended")])
    found = {r.team_id: r for r in team_ratings(games.unionAll(games)).collect()}
    ratings = {1: 8 / 3, 2: 2 / 3, 3: -10 / 3, 8: -0.5, 9: 0.5}
    assert {t: r.rating for t, r in found.items()} == pytest.approx(ratings, abs=1e-9)
    assert (found[2].games, found[2].run_diff, found[2].schedule) == pytest.approx((4, 1, -1 / 3), abs=1e-9)
