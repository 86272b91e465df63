"""Player page report on rows built for the test: trades, split lines and empty games."""

from __future__ import annotations

from dugout.operators import reports
from tests import rows


def test_player_game_log_on_built_rows(spark):
    g = rows.games(spark, [
        {"game_pk": 1, "official_date": "2026-04-01", "season": "2026"},
        {"game_pk": 2, "official_date": "2026-04-02", "season": "2026"},
        {"game_pk": 3, "official_date": "2026-04-03", "season": "2026"},
        {"game_pk": 9, "official_date": "2025-09-30", "season": "2025"},
    ])
    b = rows.batting(spark, [
        # Player 7 plays for two teams in 2026 (a trade) and once in 2025.
        {"game_pk": 9, "official_date": "2025-09-30", "player_id": 7, "team_id": 116, "atBats": 4, "hits": 4,
         "totalBases": 4},
        {"game_pk": 2, "official_date": "2026-04-02", "player_id": 7, "team_id": 147, "atBats": 4, "hits": 1,
         "totalBases": 4, "homeRuns": 1, "rbi": 2},
        {"game_pk": 1, "official_date": "2026-04-01", "player_id": 7, "team_id": 116, "atBats": 3, "hits": 1,
         "totalBases": 1, "baseOnBalls": 1},
        # Two lines for one game (a substitution) are one game on the page.
        {"game_pk": 3, "official_date": "2026-04-03", "player_id": 7, "team_id": 147, "atBats": 1, "hits": 1,
         "totalBases": 1},
        {"game_pk": 3, "official_date": "2026-04-03", "player_id": 7, "team_id": 147, "atBats": 2, "hits": 0},
        # A game without at-bats gives no rate yet.
        {"game_pk": 1, "official_date": "2026-04-01", "player_id": 8, "atBats": 0},
        # Lines without a player belong to no page.
        {"game_pk": 1, "official_date": "2026-04-01", "player_id": None, "atBats": 5, "hits": 5},
    ])
    got = [(r.player_id, r.season, r.game_pk, r.game_of_season, r.ab, r.h, r.season_ab, r.season_h,
            r.season_avg, r.season_ops)
           for r in reports.player_game_log(b, g).orderBy("player_id", "season", "game_of_season").collect()]
    assert got == [
        (7, 2025, 9, 1, 4, 4, 4, 4, 1.0, 2.0),
        # OBP 2/4, SLG 1/3: OPS 0.8333 rounds to 0.833.
        (7, 2026, 1, 1, 3, 1, 3, 1, 0.333, 0.833),
        # 2 of 7 at-bats, OBP 3/8 and SLG 5/7: 1.0892857 -> 1.089.
        (7, 2026, 2, 2, 4, 1, 7, 2, 0.286, 1.089),
        # 3 of 10, OBP 4/11 and SLG 6/10: 0.9636 -> 0.964.
        (7, 2026, 3, 3, 3, 1, 10, 3, 0.3, 0.964),
        (8, 2026, 1, 1, 0, 0, 0, 0, None, None),
    ]
