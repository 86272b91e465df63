"""More landing-zone queries against brute force, and the approximate reports."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from dugout import jobs
from dugout.schemas import BOXSCORE_FILES
from dugout.sources import landing
from tests import brute_force as ref
from tests.test_landing import assert_same

REV = ["atBats", "runs", "hits", "doubles", "triples", "homeRuns", "rbi", "baseOnBalls", "strikeOuts", "totalBases"]


def _brute_revisions(box_rows):
    per = {}
    for r in box_rows:
        doc, reason = ref.parse(r["body"])
        if reason is None:
            per.setdefault(r["game_pk"], []).append((r["path"], doc))
    out = []
    for game_pk, bodies in per.items():
        bodies.sort(key=lambda x: x[0])
        for (_, old), (path, new) in zip(bodies, bodies[1:]):
            def blocks(doc):
                got = {}
                for _, _, _, p in ref.players(doc):
                    pid, bat = ref._get(p, "person", "id"), ref._get(p, "stats", "batting")
                    if pid is not None and bat and pid not in got:
                        got[pid] = bat
                return got
            ob, nb = blocks(old), blocks(new)
            for pid in set(ob) & set(nb):
                for s in REV:
                    a, b = ref._int(ob[pid].get(s)), ref._int(nb[pid].get(s))
                    if a != b:
                        out.append((game_pk, path, pid, s, a, b))
    return out


def test_boxscore_revisions_on_built_rows(spark):
    # Made-up bodies: a scoring change for player 1, an error envelope in between.
    def body(hits):
        return json.dumps({"teams": {"home": {"team": {"id": 116}, "players": {
            "ID1": {"person": {"id": 1}, "stats": {"batting": {"hits": hits, "atBats": 4}}},
            "ID2": {"person": {"id": 2}, "stats": {"batting": {}}}}}, "away": {"team": {"id": 147}}}})
    t = dt.datetime(2026, 9, 1)
    rows = [("b/7/1.json", 7, t, body(1)), ("b/7/2.json", 7, t, '{"message": "x"}'),
            ("b/7/3.json", 7, t, body(2)), ("b/7/4.json", 7, t, body(2))]
    df = spark.createDataFrame(rows, BOXSCORE_FILES)
    got = [tuple(r) for r in landing.boxscore_revisions(df).collect()]
    assert got == [(7, "b/7/3.json", 1, "hits", 1, 2)]
    assert sorted(got) == sorted(_brute_revisions([dict(zip(BOXSCORE_FILES.fieldNames(), r)) for r in rows]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_boxscore_revisions_match_brute_force(spark, data_dir, folder):
    root = str(data_dir / folder)
    assert_same(jobs.boxscore_revisions(spark, root), _brute_revisions(ref.rows(root, "boxscore_files")))


def _brute_diff(root, lo="2026-07-01", hi="2026-08-15"):
    landed = {e["game_pk"]: e for e in ref.last_per_game(ref.final_regular(ref.entries(root)))}
    raw = {}
    for g in ref.rows(root, "raw_games"):
        raw.setdefault(g["game_pk"], set()).add((g["official_date"], g["away_score"], g["home_score"]))
    inr = lambda d: d is not None and lo <= d <= hi
    out = []
    for k in set(landed) | set(raw):
        if not (any(inr(r[0]) for r in raw.get(k, ())) or (k in landed and inr(landed[k]["official_date"]))):
            continue
        if k not in landed:
            out.append((k, "only_raw"))
        elif k not in raw:
            out.append((k, "only_landed"))
        else:
            e = landed[k]
            if any(r != (e["official_date"], e["away_score"], e["home_score"]) for r in raw[k]):
                out.append((k, "changed"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_vs_raw_diff(spark, data_dir, folder):
    root = str(data_dir / folder)
    assert_same(jobs.landing_vs_raw_diff(spark, root), _brute_diff(root))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_window_and_missing_boxscores(spark, data_dir, folder):
    root = str(data_dir / folder)
    mark = max(g["official_date"] for g in ref.rows(root, "raw_games"))
    es = [e for e in ref.entries(root) if e["official_date"] is not None and mark <= e["official_date"] <= "2026-10-01"]
    want = [(e["path"], e["date_index"], e["game_index"], e["game_pk"], e["official_date"], e["status"], e["game_type"])
            for e in es]
    assert_same(jobs.incremental_window(spark, root), want)
    batch = ref.last_per_game(ref.final_regular(es))
    chosen = ref.chosen_boxscores(root)
    counts = {}
    for r in ref.rows(root, "boxscore_files"):
        counts[r["game_pk"]] = counts.get(r["game_pk"], 0) + 1
    want_missing = [(e["game_pk"], e["official_date"], counts.get(e["game_pk"], 0)) for e in batch
                    if e["game_pk"] not in chosen]
    assert_same(jobs.missing_boxscores(spark, root), want_missing)


def test_high_water_mark_of_missing_table_is_null(spark, tmp_path):
    assert [tuple(r) for r in jobs.high_water_mark(spark, str(tmp_path)).collect()] == [(None,)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_players_within_five_percent(spark, data_dir, folder):
    root = str(data_dir / folder)
    exact = {}
    for t in ("raw_batting", "raw_pitching"):
        for r in pq.read_table(f"{root}/{t}.parquet", columns=["team_id", "player_id"]).to_pylist():
            if r["player_id"] is not None:
                exact.setdefault(r["team_id"], set()).add(r["player_id"])
    got = {r.team_id: r.distinct_players for r in jobs.approx_distinct_players(spark, root).collect()}
    assert set(got) == set(exact)
    for team, ids in exact.items():
        assert abs(got[team] - len(ids)) <= 0.05 * len(ids), (team, got[team], len(ids))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_ops_quartiles_within_rank_error(spark, data_dir, folder):
    root = str(data_dir / folder)
    vals = {}
    for r in jobs.batting_by_team_season(spark, root).where("ops is not null").collect():
        vals.setdefault(r.season, []).append(r.ops)
    got = {r.season: r for r in jobs.approx_ops_quantiles(spark, root).collect()}
    assert set(got) == set(vals)
    for season, vs in vals.items():
        vs.sort()
        n = len(vs)
        for q, v in ((0.25, got[season].q25), (0.5, got[season].q50), (0.75, got[season].q75)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            # A rank is a whole position, so allow at least one position of slack.
            assert ranks and any(abs(rk - q * n) <= max(0.01 * n, 1) for rk in ranks), (season, q, v)
