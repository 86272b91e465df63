"""Landing-zone and ingest queries against brute-force results."""

from __future__ import annotations

import pytest

from dugout import jobs
from tests import brute_force as ref
from tests.compare import canon_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


def assert_same(df, expected):
    got, want = canon_rows(spark_rows(df)), canon_rows(expected)
    assert got == want, (f"spark {sum(got.values())} rows, brute force {sum(want.values())}\n"
                         f"only spark: {list((got - want).elements())[:3]}\n"
                         f"only brute force: {list((want - got).elements())[:3]}")


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_scan_schedule(spark, folder):
    assert_same(jobs.scan_schedule(spark, folder), [tuple(e[c] for c in ref.ENTRY_COLS) for e in ref.entries(folder)])


def test_quarantine_payloads(spark, folder):
    assert_same(jobs.quarantine_payloads(spark, folder), ref.quarantine(folder))


def test_final_regular_entries(spark, folder):
    want = [tuple(e[c] for c in ref.ENTRY_COLS) for e in ref.final_regular(ref.entries(folder))]
    assert_same(jobs.final_regular_entries(spark, folder), want)


def test_dedupe_schedule_entries(spark, folder):
    cols = ["game_pk", "path", "official_date", "status", "game_type", "away_team_id", "away_score",
            "home_team_id", "home_score"]
    want = [tuple(e[c] for c in cols) for e in ref.last_per_game(ref.entries(folder))]
    assert_same(jobs.dedupe_schedule_entries(spark, folder), want)


def test_flatten_games(spark, folder):
    want = [tuple(e[c] for c in ref.GAME_COLS) for e in ref.last_per_game(ref.final_regular(ref.entries(folder)))]
    assert_same(jobs.flatten_games(spark, folder), want)


def test_scan_boxscores(spark, folder):
    want = []
    for game_pk, (path, fetched, doc, nv, ni) in ref.chosen_boxscores(folder).items():
        n = len(ref._get(doc, "teams", "away", "players") or {}) + len(ref._get(doc, "teams", "home", "players") or {})
        want.append((game_pk, path, fetched, ref._get(doc, "teams", "away", "team", "id"),
                     ref._get(doc, "teams", "home", "team", "id"), n, nv, ni))
    assert_same(jobs.scan_boxscores(spark, folder), want)


def test_explode_players(spark, folder):
    want = []
    for game_pk, (_, _, doc, _, _) in ref.chosen_boxscores(folder).items():
        for side, key, team_id, p in ref.players(doc):
            want.append((game_pk, side, key, team_id, ref._get(p, "person", "id"), ref._get(p, "person", "fullName"),
                         ref._get(p, "position", "abbreviation"), p.get("battingOrder"),
                         bool(ref._get(p, "stats", "batting")), bool(ref._get(p, "stats", "pitching"))))
    assert_same(jobs.explode_players(spark, folder), want)


def test_batting_lines(spark, folder):
    assert_same(jobs.batting_lines(spark, folder), ref.lines(ref.chosen_boxscores(folder), "batting"))


def test_pitching_lines(spark, folder):
    assert_same(jobs.pitching_lines(spark, folder), ref.lines(ref.chosen_boxscores(folder), "pitching"))


def test_incremental_ingest_tables(spark, folder):
    games, bat, pit, report = ref.ingest(folder)
    warehouse, rep = jobs.ingest_over_tables(spark, folder)
    assert_same(jobs._warehouse_table(spark, warehouse, "raw_games"), games)
    assert_same(jobs._warehouse_table(spark, warehouse, "raw_batting"), bat)
    assert_same(jobs._warehouse_table(spark, warehouse, "raw_pitching"), pit)
    assert_same(rep, report)


def test_lookback_reingest(spark, folder):
    games, _, _, _ = ref.ingest(folder, lookback_days=3)
    assert_same(jobs.lookback_reingest(spark, folder), games)


def test_create_or_append(spark, folder):
    games, _, _, _ = ref.ingest(folder, existing=False)
    assert_same(jobs.create_or_append(spark, folder), games)
