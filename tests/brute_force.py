"""Brute-force results for the landing-zone and ingest queries.

Plain Python over the stored rows (json module, dicts and sorting), written
independently of the Spark code so the two can be compared row for row.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

ENVELOPE = {"messageNumber", "message", "timestamp", "traceId"}
BATTING = ["atBats", "runs", "hits", "doubles", "triples", "homeRuns", "rbi", "baseOnBalls",
           "intentionalWalks", "strikeOuts", "hitByPitch", "stolenBases", "caughtStealing",
           "groundIntoDoublePlay", "plateAppearances", "totalBases", "leftOnBase", "sacBunts", "sacFlies"]
PITCHING = ["hits", "runs", "earnedRuns", "homeRuns", "baseOnBalls", "intentionalWalks", "strikeOuts",
            "hitByPitch", "battersFaced", "numberOfPitches", "strikes", "balls", "wins", "losses", "saves",
            "holds", "blownSaves"]
RUN_TS = dt.datetime(2026, 10, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse(body):
    """(document, reason): reason is None for a usable body."""
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None, "unparseable"
    if not isinstance(doc, dict):
        return None, "unparseable"
    if set(doc) <= ENVELOPE:
        return None, "error_envelope"
    return doc, None


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def quarantine(folder):
    out = []
    for source, table in (("schedule", "schedule_files"), ("boxscore", "boxscore_files")):
        for r in rows(folder, table):
            _, reason = parse(r["body"])
            if reason:
                out.append((source, r["path"], r["fetched_at"], reason))
    return out


def entries(folder):
    out = []
    for r in rows(folder, "schedule_files"):
        doc, reason = parse(r["body"])
        if reason:
            continue
        for di, d in enumerate(doc.get("dates") or []):
            for gi, g in enumerate((d or {}).get("games") or []):
                out.append({
                    "path": r["path"], "date_index": di, "game_index": gi,
                    "game_pk": _get(g, "gamePk"), "official_date": _get(g, "officialDate"),
                    "season": _get(g, "season"), "game_type": _get(g, "gameType"),
                    "status": _get(g, "status", "detailedState"),
                    "away_team_id": _get(g, "teams", "away", "team", "id"),
                    "away_team_name": _get(g, "teams", "away", "team", "name"),
                    "away_score": _get(g, "teams", "away", "score"),
                    "home_team_id": _get(g, "teams", "home", "team", "id"),
                    "home_team_name": _get(g, "teams", "home", "team", "name"),
                    "home_score": _get(g, "teams", "home", "score"),
                })
    return out


ENTRY_COLS = ["path", "date_index", "game_index", "game_pk", "official_date", "season", "game_type", "status",
              "away_team_id", "away_team_name", "away_score", "home_team_id", "home_team_name", "home_score"]
GAME_COLS = ["game_pk", "official_date", "season", "game_type", "status", "away_team_id", "away_team_name",
             "away_score", "home_team_id", "home_team_name", "home_score"]


def final_regular(es):
    return [e for e in es if e["status"] == "Final" and e["game_type"] == "R"]


def last_per_game(es):
    best = {}
    for e in es:
        k = e["game_pk"]
        if k not in best or (e["path"], e["date_index"], e["game_index"]) > (
                best[k]["path"], best[k]["date_index"], best[k]["game_index"]):
            best[k] = e
    return list(best.values())


def chosen_boxscores(folder, keys=None):
    """game_pk -> (path, fetched_at, doc, valid_files, invalid_files)."""
    per = {}
    for r in rows(folder, "boxscore_files"):
        if keys is not None and r["game_pk"] not in keys:
            continue
        doc, reason = parse(r["body"])
        slot = per.setdefault(r["game_pk"], [None, 0, 0])
        if reason:
            slot[2] += 1
        else:
            slot[1] += 1
            if slot[0] is None or r["path"] > slot[0][0]:
                slot[0] = (r["path"], r["fetched_at"], doc)
    return {k: (v[0][0], v[0][1], v[0][2], v[1], v[2]) for k, v in per.items() if v[0] is not None}


def players(doc):
    for side in ("home", "away"):
        team = _get(doc, "teams", side) or {}
        team_id = _get(team, "team", "id")
        for key, p in (team.get("players") or {}).items():
            yield side, key, team_id, p or {}


def _int(v):
    return None if v is None else int(v)


def lines(chosen, kind):
    out = []
    for game_pk, (_, _, doc, _, _) in chosen.items():
        for side, key, team_id, p in players(doc):
            block = _get(p, "stats", kind)
            if not block:
                continue
            row = [game_pk, team_id, _get(p, "person", "id"), _get(p, "person", "fullName"),
                   _get(p, "position", "abbreviation")]
            if kind == "batting":
                row.append(p.get("battingOrder"))
                row += [_int(block.get(f)) for f in BATTING]
            else:
                ip = block.get("inningsPitched")
                row.append(None if ip is None else str(ip))
                row += [_int(block.get(f)) for f in PITCHING]
            out.append(tuple(row))
    return out


def ingest(folder, lookback_days=0, existing=True, as_of="2026-10-01", season_start="2026-03-01"):
    """(games, batting, pitching, report) after one ingest run."""
    old_g = rows(folder, "raw_games") if existing else []
    old_b = rows(folder, "raw_batting") if existing else []
    old_p = rows(folder, "raw_pitching") if existing else []
    marks = [g["official_date"] for g in old_g if g["official_date"] is not None]
    start = max(marks) if marks else season_start
    if lookback_days:
        start = (dt.date.fromisoformat(start) - dt.timedelta(days=lookback_days)).isoformat()
    es = [e for e in entries(folder)
          if e["official_date"] is not None and start <= e["official_date"] <= as_of]
    batch = last_per_game(final_regular(es))
    keys = {e["game_pk"] for e in batch}
    chosen = chosen_boxscores(folder, keys)
    missing = keys - set(chosen)
    if missing:
        raise RuntimeError(f"missing box scores {sorted(missing)[:5]}")
    dates = {e["game_pk"]: e["official_date"] for e in batch}
    games = [tuple(e[c] for c in GAME_COLS) + (RUN_TS,) for e in batch]
    bat = [r[:1] + (dates[r[0]],) + r[1:] + (RUN_TS,) for r in lines(chosen, "batting")]
    pit = [r[:1] + (dates[r[0]],) + r[1:] + (RUN_TS,) for r in lines(chosen, "pitching")]

    def replace(old, new):
        ks = {r[0] for r in new}
        kept = [tuple(r.values()) for r in old if r["game_pk"] not in ks]
        return kept + new, len(old) - len(kept)

    out = {}
    report = []
    for name, old, new in (("games", old_g, games), ("batting", old_b, bat), ("pitching", old_p, pit)):
        table, replaced = replace(old, new)
        out[name] = table
        report.append((name, len(new), len({r[0] for r in new}), replaced, RUN_TS))
    return out["games"], out["batting"], out["pitching"], report
