"""Large tables are dealt to tasks by rows, and the results stay the same."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dugout.functions import pieces
from dugout.operators import ingest, marts, reports, season_marts
from tests.rows import batting, games


@pytest.fixture
def tables(spark):
    """Made-up lines of 12 players in 100 games, some loaded twice, and the games but for the last ten."""
    lines = [{"game_pk": g, "player_id": p or None, "team_id": 31 + p % 2, "official_date": f"2026-{4 + g // 25:02}-{1 + g % 25:02}",
              "atBats": 4, "hits": (g * p) % 5, "totalBases": (g * p) % 7}
             for g in range(100) for p in range(12) for _ in range(1 + (g % 9 == 0))]
    return batting(spark, lines), games(spark, [{"game_pk": g, "season": str(2025 + g % 2)} for g in range(90)])


@pytest.mark.parametrize("query", [marts.with_season, marts.batting_by_team_season, season_marts.batting_state, reports.player_game_log])
def test_pieces_change_no_result(query, tables, monkeypatch):
    whole = sorted(map(str, query(*tables).collect()))
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 100)
    assert sorted(map(str, query(*tables).collect())) == whole


@pytest.mark.parametrize("query", [marts.with_season, reports.player_game_log])
def test_no_task_gets_many_times_its_share(query, tables, monkeypatch):
    monkeypatch.setattr(pieces, "ROWS_PER_PIECE", 100)
    sizes = query(*tables).groupBy(F.spark_partition_id().alias("piece")).count()
    assert sizes.agg(F.max("count")).first()[0] < 5 * 100


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_replacing_games_sorts_no_old_lines(spark, tables, monkeypatch, broadcast_keys):
    monkeypatch.setattr(pieces, "BROADCAST_KEYS", broadcast_keys)
    old, _ = tables
    batch = batting(spark, [{"game_pk": g, "hits": 9} for g in (3, 3, 5, 200)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the batch were large
    try:
        now = ingest.replace_by_key(old, batch, 3)
        assert "SortMergeJoin" not in now._jdf.queryExecution().executedPlan().toString()
        found = sorted(map(str, now.collect()))
        replaced = ingest.replaced_rows({"raw_batting": old}, {"raw_batting": batch}, 3)
        assert "SortMergeJoin" not in replaced._jdf.queryExecution().executedPlan().toString()
        assert [r.rows_replaced for r in replaced.collect()] == [24]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == sorted(map(str, [r for r in old.collect() if r.game_pk not in (3, 5)] + batch.collect()))
