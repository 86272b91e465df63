"""Reading a landing folder of raw JSON files."""

from __future__ import annotations

import json
import os

import pytest

from dugout.sources import landing


def test_landed_files_read_whole_with_game_ids_from_folders(spark, tmp_path):
    # Made-up landed bodies: one usable schedule, one truncated, and two box
    # score fetches of one game, one of them an error envelope.
    sched = tmp_path / "schedule" / "fetch_date=2026-07-04"
    sched.mkdir(parents=True)
    (sched / "a.json").write_text(json.dumps({"dates": [{"games": [{"gamePk": 7, "officialDate": "2026-07-03"}]}]}))
    (sched / "b.json").write_text('{"dates": [')
    box = tmp_path / "boxscore" / "game_pk=7"
    box.mkdir(parents=True)
    (box / "1.json").write_text('{"message": "later"}')
    (box / "2.json").write_text(json.dumps({"teams": {"home": {"team": {"id": 116}}}}))
    s = landing.read_landed_schedules(spark, str(tmp_path / "schedule"))
    assert s.count() == 2
    assert [r.game_pk for r in landing.schedule_entries(s).collect()] == [7]
    b = landing.read_landed_boxscores(spark, str(tmp_path / "boxscore"))
    rows = sorted((os.path.basename(r.path), r.game_pk) for r in b.collect())
    assert rows == [("1.json", 7), ("2.json", 7)]
    chosen = landing.boxscore_choice(b).collect()
    assert [(c.game_pk, os.path.basename(c.path), c.valid_files, c.invalid_files) for c in chosen] == [(7, "2.json", 1, 1)]


def test_only_one_strict_json_object_is_usable(spark):
    # Bodies broken on purpose for the test.
    from dugout.sources.landing import body_reason
    game = '{"dates":[]}'
    bodies = {game: None, f" {game}\n": None, '{"a":1,"a":2}': None, "{}": "error_envelope", '{"message":"x"}': "error_envelope",
              game + game: "unparseable", game + "," + game: "unparseable", game + ",0": "unparseable", game + ",0]": "unparseable", game + ",0] more": "unparseable", game + "]": "unparseable", '{"a":1} }': "unparseable",
              "{'a':1}": "unparseable", '{"a":"x\ny"}': "unparseable", "[]": "unparseable", "": "unparseable",
              '{"a":': "unparseable", None: "unparseable"}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.reason for r in df.select("body", body_reason().alias("reason")).collect()} == bodies


def test_scores_given_as_text_are_read_and_broken_ones_fail(spark):
    # Made-up schedule bodies.
    def entries(*scores):
        games = [{"gamePk": i, "teams": {"away": {"score": s}}} for i, s in enumerate(scores)]
        files = spark.createDataFrame([("a", None, json.dumps({"dates": [{"games": games}]}))], "path string, fetched_at timestamp, body string")
        return landing.schedule_entries(files).orderBy("game_pk").collect()

    assert [r.away_score for r in entries(7, "12", None)] == [7, 12, None]
    for broken in (5.5, "5.5", "many"):
        with pytest.raises(Exception, match="cannot read integer"):
            entries(broken)
