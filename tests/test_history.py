"""Type-2 history: snapshot rules, the replay of daily runs, integrity checks."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from dugout import jobs
from dugout.operators import history
from tests import rows as R
from tests.compare import canon_rows, spark_rows

T0 = dt.datetime(2026, 3, 1, 12)
RUN = dt.datetime(2026, 6, 3, 12)


def _current(spark, rows):
    return spark.createDataFrame(rows, "player_id long, player_name string, current_team_id long, position string")


def test_snapshot_rules(spark):
    hist = R.versions(spark, [
        dict(player_id=1, player_name="A", current_team_id=116, position="SS", valid_from=T0),
        dict(player_id=2, player_name="B", current_team_id=116, position=None, valid_from=T0),
        dict(player_id=3, player_name="C", current_team_id=116, position="C", valid_from=T0),
        dict(player_id=4, player_name="D", current_team_id=101, position="P", valid_from=T0),
        dict(player_id=5, player_name="E", current_team_id=101, position="P",
             valid_from=dt.datetime(2025, 3, 1, 12), valid_to=T0),
        dict(player_id=5, player_name="E", current_team_id=102, position="P", valid_from=T0),
    ])
    cur = _current(spark, [
        (1, "A", 147, "SS"),      # team change
        (2, "B", 116, "1B"),      # position from NULL to a value
        (3, "C renamed", 116, "C"),  # name only: untouched
        (6, "F", 116, "LF"),      # new player
        (5, "E", 102, "P"),       # unchanged
    ])                            # 4 is absent: untouched
    out = {(r.player_id, r.valid_from): r for r in history.player_snapshot(hist, cur, RUN).collect()}
    assert out[(1, T0)].valid_to == RUN and out[(1, RUN)].current_team_id == 147
    assert out[(2, T0)].valid_to == RUN and out[(2, RUN)].position == "1B"
    assert out[(3, T0)].valid_to is None and out[(3, T0)].player_name == "C" and (3, RUN) not in out
    assert out[(4, T0)].valid_to is None
    assert out[(6, RUN)].valid_to is None and out[(6, RUN)].player_name == "F"
    assert out[(5, dt.datetime(2025, 3, 1, 12))].valid_to == T0 and out[(5, T0)].valid_to is None
    assert len(out) == 9


def test_snapshot_rejects_run_not_after_open_version(spark):
    hist = R.versions(spark, [dict(player_id=1, player_name="A", current_team_id=116, position="SS", valid_from=RUN)])
    with pytest.raises(Exception):
        history.player_snapshot(hist, _current(spark, [(1, "A", 147, "SS")]), RUN).collect()


def test_new_version_for_lowest_id_moves_every_key(spark):
    hist = R.versions(spark, [
        dict(player_id=1, player_name="A", current_team_id=116, position="SS", valid_from=T0),
        dict(player_id=2, player_name="B", current_team_id=116, position="C", valid_from=T0),
    ])
    before = {r.player_id: r.player_key for r in history.dim_player(hist).collect()}
    after_hist = history.player_snapshot(hist, _current(spark, [(1, "A", 147, "SS")]), RUN)
    after = history.dim_player(after_hist).collect()
    assert before == {1: 1, 2: 2}
    assert sorted((r.player_id, r.player_key, r.is_current) for r in after) == [(1, 1, False), (1, 2, True), (2, 3, True)]


def test_dim_player_keys_are_dense_over_many_partitions(spark, data_dir):
    hist = jobs._t(spark, str(data_dir / "sf0.01"), "player_versions")
    keyed = history.dim_player(hist, num_partitions=7).collect()
    ordered = sorted(keyed, key=lambda r: (r.player_id, r.valid_from))
    assert [r.player_key for r in ordered] == list(range(1, len(ordered) + 1))


def _brute_replay(folder, first=dt.date(2026, 3, 1), last=dt.date(2026, 8, 16)):
    apps = []
    for t in ("raw_batting", "raw_pitching"):
        for r in pq.read_table(f"{folder}/{t}.parquet",
                               columns=["player_id", "player_name", "team_id", "position", "official_date",
                                        "game_pk"]).to_pylist():
            if r["player_id"] is not None:
                apps.append(r)

    def key(a):
        nl = lambda v: (v is None, v if v is not None else 0)
        return (-dt.date.fromisoformat(a["official_date"]).toordinal(), -a["game_pk"],
                nl(a["team_id"]), (a["position"] is None, a["position"] or ""),
                (a["player_name"] is None, a["player_name"] or ""))

    by_player = {}
    for a in apps:
        by_player.setdefault(a["player_id"], []).append(a)
    out = []
    for pid, rows in by_player.items():
        rows.sort(key=lambda a: a["official_date"])
        open_v = None
        day = first
        while day <= last:
            seen = [a for a in rows if dt.date.fromisoformat(a["official_date"]) < day]
            run = dt.datetime.combine(day, dt.time(12))
            if seen:
                s = min(seen, key=key)
                state = (s["team_id"], s["position"])
                if open_v is None or (open_v[2], open_v[3]) != state:
                    if open_v is not None:
                        out.append(open_v[:5] + (run,))
                    open_v = (pid, s["player_name"], s["team_id"], s["position"], run)
            day += dt.timedelta(days=1)
        if open_v is not None:
            out.append(open_v + (None,))
    return out


def test_daily_replay_matches_day_by_day_runs(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = canon_rows(spark_rows(jobs.daily_snapshot_replay(spark, folder)))
    want = canon_rows(_brute_replay(folder))
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replayed_history_is_clean(spark, data_dir, folder):
    hist = jobs.daily_snapshot_replay(spark, str(data_dir / folder))
    assert history.history_integrity(hist).count() == 0
    assert hist.where("valid_to is null").groupBy("player_id").count().where("count <> 1").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_adds_no_integrity_problem(spark, data_dir, folder):
    root = str(data_dir / folder)
    before = {(r.player_id, r.problem) for r in
              history.history_integrity(jobs._t(spark, root, "player_versions")).collect()}
    after = {(r.player_id, r.problem) for r in history.history_integrity(jobs.new_player_history(spark, root)).collect()}
    assert after <= before


def test_integrity_finds_planted_faults(spark):
    d = lambda day: dt.datetime(2026, 5, day, 12)
    hist = R.versions(spark, [
        dict(player_id=1, current_team_id=1, valid_from=d(1), valid_to=d(5)),   # no open version
        dict(player_id=2, current_team_id=1, valid_from=d(1)), dict(player_id=2, current_team_id=2, valid_from=d(3)),
        dict(player_id=3, current_team_id=1, valid_from=d(4), valid_to=d(4)), dict(player_id=3, current_team_id=1, valid_from=d(5)),
        dict(player_id=4, current_team_id=1, valid_from=d(1), valid_to=d(6)), dict(player_id=4, current_team_id=2, valid_from=d(5)),
        dict(player_id=5, current_team_id=1, valid_from=d(1), valid_to=d(5)), dict(player_id=5, current_team_id=2, valid_from=d(5)),
    ])
    got = sorted((r.player_id, r.problem, r.versions) for r in history.history_integrity(hist).collect())
    assert got == [(1, "no_open_version", 1), (2, "overlap", 2), (2, "several_open_versions", 2),
                   (3, "empty_interval", 2), (4, "overlap", 2)]


def test_stints_split_on_team_changes_only(spark):
    d = lambda day: dt.datetime(2026, 5, day, 12)
    hist = R.versions(spark, [
        dict(player_id=1, current_team_id=1, position="C", valid_from=d(1), valid_to=d(2)),
        dict(player_id=1, current_team_id=1, position="1B", valid_from=d(2), valid_to=d(3)),
        dict(player_id=1, current_team_id=2, position="1B", valid_from=d(3), valid_to=d(4)),
        dict(player_id=1, current_team_id=1, position="1B", valid_from=d(4)),
    ])
    got = sorted(tuple(r) for r in history.player_team_stints(hist).collect())
    assert got == [(1, 1, d(1), d(3), 2), (1, 1, d(4), None, 1), (1, 2, d(3), d(4), 1)]
