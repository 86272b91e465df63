"""The landing zone: fetched schedule and box-score bodies as text.

Bodies are parsed with declared schemas, never inferred ones, where they are
read; only the fields taken from them are shuffled.  A body is usable when it is one JSON object that is not an API error envelope
(an object whose keys are all among messageNumber, message, timestamp and
traceId, ``{}`` included).  Entries keep their 0-based array positions so
that "the last listing" is well defined: by file path, then date position,
then game position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dugout.functions.expressions import parse_int32
from dugout.schemas import (
    BATTING_FIELDS, BOX_DOC, ERROR_ENVELOPE_KEYS, PITCHING_FIELDS, SCHEDULE_DOC,
)


def read_landed_schedules(spark, landing_dir: str) -> DataFrame:
    """Landed schedule files (one JSON body per file) as (path, fetched_at, body).

    ``fetched_at`` is the file's modification time.  Files are read whole
    and nothing is parsed yet, so unusable bodies can still be quarantined.
    """
    raw = (spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True)
           .load(landing_dir))
    return raw.select(F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_modification_time").alias("fetched_at"),
                      F.col("value").alias("body"))


def read_landed_boxscores(spark, landing_dir: str) -> DataFrame:
    """Landed box-score files stored as ``<dir>/game_pk=<id>/<fetch>.json``.

    The game id comes from the folder name (partition discovery), never
    from the body, so a body that names another game cannot be misfiled.
    """
    raw = (spark.read.format("text").option("wholetext", True).option("basePath", landing_dir)
           .load(landing_dir))
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("game_pk").cast("bigint").alias("game_pk"),
                      F.col("_metadata.file_modification_time").alias("fetched_at"),
                      F.col("value").alias("body"))


def _parsed(body: str) -> Column:
    """The body as the first of two elements of an array, the second being its own hash.

    A body of several documents, or with text after the document, cannot end
    in the right hash.
    """
    b = F.col(body)
    return F.try_parse_json(F.concat(F.lit("["), b, F.lit(","), F.xxhash64(b).cast("string"), F.lit("]")))


def _reason(parsed: Column, body: str) -> Column:
    keys = F.map_keys(F.try_variant_get(parsed, "$[0]", "map<string,variant>"))
    whole = keys.isNotNull() & F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(body))
    envelope = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in ERROR_ENVELOPE_KEYS]))) == 0
    return F.when(~whole, F.lit("unparseable")).when(envelope, F.lit("error_envelope"))


def body_reason(body: str = "body") -> Column:
    """NULL for a usable body, else 'unparseable' or 'error_envelope'."""
    return F.get(F.transform(F.array(_parsed(body)), lambda p: _reason(p, body)), F.lit(0))


def usable_doc(schema: StructType, body: str = "body") -> Column:
    """The fields of ``schema`` of a usable body; NULL for any other body.

    Reading them with ``from_json`` takes half as long as casting the value
    that the check has parsed.
    """
    return F.when(body_reason(body).isNull(), F.from_json(body, schema))


def quarantine_payloads(schedule_files: DataFrame, boxscore_files: DataFrame) -> DataFrame:
    """Landed files of either kind whose body is rejected, with the reason.

    Reasons are exploded, not filtered: Spark would move a filter below the
    join that chose a run's files and parse all the others too.
    """
    def rejected(df, source):
        return df.select(F.lit(source).alias("source"), "path", "fetched_at",
                         F.explode(F.array_compact(F.array(body_reason()))).alias("reason"))
    return rejected(schedule_files, "schedule").unionByName(rejected(boxscore_files, "boxscore"))


# ------------------------------------------------------------------ schedules

def schedule_entries(schedule_files: DataFrame) -> DataFrame:
    """One row per dates[].games[] element of every usable schedule body.

    Nothing is filtered or deduplicated; absent scores are NULL.  A score may be
    a number or text, and one that is not an integer fails the job.
    """
    doc = schedule_files.select("path", usable_doc(SCHEDULE_DOC).alias("doc"))
    dates = doc.select("path", F.posexplode("doc.dates").alias("date_index", "d"))
    games = dates.select("path", "date_index", F.posexplode("d.games").alias("game_index", "g"))
    g = lambda f: F.col(f"g.{f}")
    return games.select(
        "path", F.col("date_index").cast("int"), F.col("game_index").cast("int"),
        g("gamePk").alias("game_pk"), g("officialDate").alias("official_date"), g("season").alias("season"),
        g("gameType").alias("game_type"), g("status.detailedState").alias("status"),
        g("teams.away.team.id").alias("away_team_id"), g("teams.away.team.name").alias("away_team_name"),
        parse_int32(g("teams.away.score")).alias("away_score"),
        g("teams.home.team.id").alias("home_team_id"), g("teams.home.team.name").alias("home_team_name"),
        parse_int32(g("teams.home.score")).alias("home_score"),
    )


def final_regular_entries(entries: DataFrame, state: str = "Final", game_type: str = "R") -> DataFrame:
    """Entries of finished games of one type; exact, case- and space-sensitive."""
    return entries.where((F.col("status") == F.lit(state)) & (F.col("game_type") == F.lit(game_type)))


def in_window(entries: DataFrame, start, end) -> DataFrame:
    """Entries whose officialDate lies in [start, end], compared as ISO text."""
    s = start if not isinstance(start, str) else F.lit(start)
    e = end if not isinstance(end, str) else F.lit(end)
    return entries.where((F.col("official_date") >= s) & (F.col("official_date") <= e))


def last_listing_per_game(entries: DataFrame) -> DataFrame:
    """The last listing of each gamePk by path, then date and game position.

    A max-of-struct aggregate: partial aggregation keeps one listing per game
    per task before the shuffle, so repeated listings cost little.
    """
    payload = [c for c in entries.columns if c not in ("game_pk",)]
    order = ["path", "date_index", "game_index"]
    rest = [c for c in payload if c not in order]
    best = entries.groupBy("game_pk").agg(F.max(F.struct(*order, *rest)).alias("b"))
    return best.select("game_pk", *[F.col(f"b.{c}").alias(c) for c in order + rest])


def dedupe_schedule_entries(entries: DataFrame) -> DataFrame:
    """Latest known state of every game across overlapping schedule fetches."""
    last = last_listing_per_game(entries)
    return last.select("game_pk", "path", "official_date", "status", "game_type",
                       "away_team_id", "away_score", "home_team_id", "home_score")


GAME_ROW_COLUMNS = ["game_pk", "official_date", "season", "game_type", "status",
                    "away_team_id", "away_team_name", "away_score",
                    "home_team_id", "home_team_name", "home_score"]
REQUIRED_GAME_FIELDS = ["game_pk", "official_date", "season", "game_type", "status",
                        "away_team_id", "away_team_name", "home_team_id", "home_team_name"]


def game_rows(entries: DataFrame) -> DataFrame:
    """Raw game rows from chosen entries; a missing required field fails the job."""
    cols = []
    for c in GAME_ROW_COLUMNS:
        if c in REQUIRED_GAME_FIELDS:
            cols.append(F.when(F.col(c).isNull(),
                               F.raise_error(F.concat(F.lit(f"schedule entry without {c}: "),
                                                      F.coalesce(F.col("path"), F.lit("?")))))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return entries.select(*cols)


def flatten_games(entries: DataFrame) -> DataFrame:
    """One raw game row per final regular-season game of the landing zone."""
    return game_rows(last_listing_per_game(final_regular_entries(entries)))


# ----------------------------------------------------------------- box scores

def boxscore_choice(boxscore_files: DataFrame, **wanted: Column) -> DataFrame:
    """Per game_pk: the usable box score with the greatest path, and file counts.

    The game id is the ``game_pk`` column, never anything in the body.  Each
    body is parsed where it is read; only the ``wanted`` columns, made of its
    ``doc``, are shuffled.
    """
    parsed = boxscore_files.select("game_pk", "path", "fetched_at", usable_doc(BOX_DOC).alias("doc"))
    valid = F.col("doc").isNotNull()
    kept = parsed.select("game_pk", valid.alias("valid"), F.when(valid, F.col("path")).alias("order"),
                         F.struct("path", "fetched_at", *[c.alias(name) for name, c in wanted.items()]).alias("fetch"))
    agg = kept.groupBy("game_pk").agg(
        F.max_by("fetch", "order").alias("best"),
        F.count_if("valid").cast("bigint").alias("valid_files"),
        F.count_if(~F.col("valid")).cast("bigint").alias("invalid_files"))
    return agg.where(F.col("valid_files") > 0).select("game_pk", "best.*", "valid_files", "invalid_files")


def scan_boxscores(boxscore_files: DataFrame) -> DataFrame:
    """One row per game with a usable box score, summarising what was landed."""
    return boxscore_choice(boxscore_files, away_team_id=F.col("doc.teams.away.team.id"),
                           home_team_id=F.col("doc.teams.home.team.id"), player_entries=F.size(_roster(lambda e: e["key"])))


def _nonempty(m: Column) -> Column:
    return F.coalesce(F.size(m) > 0, F.lit(False))


def _roster(row: Callable[[dict[str, Column]], Column], where: Callable[[Column], Column] | None = None) -> Column:
    """``row`` of every entry (side, team_id, key, value) of both players maps of ``doc``."""
    def side(name: str) -> Column:
        team = F.col(f"doc.teams.{name}")
        entries = F.coalesce(F.map_entries(team["players"]), F.array())
        if where is not None:
            entries = F.filter(entries, lambda e: where(e["value"]))
        return F.transform(entries, lambda e: row({"side": F.lit(name), "team_id": team["team"]["id"], "key": e["key"], "value": e["value"]}))
    return F.concat(side("home"), side("away"))


def _identity(p: Column) -> list[Column]:
    return [p["person"]["id"].alias("player_id"), p["person"]["fullName"].alias("player_name"),
            p["position"]["abbreviation"].alias("position")]


def roster_rows() -> Column:
    """Identity fields of every roster entry of ``doc``, with flags for non-empty statistics."""
    return _roster(lambda e: F.struct(
        e["side"].alias("side"), e["key"].alias("entry_key"), e["team_id"].alias("team_id"), *_identity(e["value"]),
        e["value"]["battingOrder"].alias("batting_order"), _nonempty(e["value"]["stats"]["batting"]).alias("has_batting"),
        _nonempty(e["value"]["stats"]["pitching"]).alias("has_pitching")))


def _stat(block: Column, key: str) -> Column:
    """A statistic by exact key; an absent key gives NULL."""
    return F.try_element_at(block, F.lit(key))


def batting_rows() -> Column:
    """A line per player of ``doc`` whose batting block has at least one key."""
    return _roster(lambda e: F.struct(
        e["team_id"].alias("team_id"), *_identity(e["value"]), e["value"]["battingOrder"].alias("batting_order"),
        *[_stat(e["value"]["stats"]["batting"], f).cast("int").alias(f) for f in BATTING_FIELDS]),
        where=lambda p: _nonempty(p["stats"]["batting"]))


def pitching_rows() -> Column:
    """A line per player of ``doc`` whose pitching block has at least one key."""
    return _roster(lambda e: F.struct(
        e["team_id"].alias("team_id"), *_identity(e["value"]),
        _stat(e["value"]["stats"]["pitching"], "inningsPitched").alias("inningsPitched"),
        *[_stat(e["value"]["stats"]["pitching"], f).cast("int").alias(f) for f in PITCHING_FIELDS[1:]]),
        where=lambda p: _nonempty(p["stats"]["pitching"]))


def _chosen_rows(boxscore_files: DataFrame, rows: Column) -> DataFrame:
    return boxscore_choice(boxscore_files, rows=rows).select("game_pk", F.inline("rows"))


def explode_players(boxscore_files: DataFrame) -> DataFrame:
    """Every roster entry of each game's chosen box score."""
    return _chosen_rows(boxscore_files, roster_rows())


def batting_lines(boxscore_files: DataFrame) -> DataFrame:
    """The batting lines of each game's chosen box score."""
    return _chosen_rows(boxscore_files, batting_rows())


def pitching_lines(boxscore_files: DataFrame) -> DataFrame:
    """The pitching lines of each game's chosen box score."""
    return _chosen_rows(boxscore_files, pitching_rows())


REVISION_STATS = ["atBats", "runs", "hits", "doubles", "triples", "homeRuns", "rbi",
                  "baseOnBalls", "strikeOuts", "totalBases"]


def boxscore_revisions(boxscore_files: DataFrame) -> DataFrame:
    """Batting statistics that changed between successive usable fetches of a game.

    Each body is parsed once, into its players' statistics, and set beside
    those of the fetch before it (a game has only a handful of fetches).  A
    player listed twice in one body keeps one block.
    """
    doc = boxscore_files.select("game_pk", "path", usable_doc(BOX_DOC).alias("doc")).where("doc is not null")
    blocks = F.flatten(F.array_compact(F.array(*[F.map_values(f"doc.teams.{s}.players") for s in ("home", "away")])))
    batted = F.filter(blocks, lambda p: _nonempty(p["stats"]["batting"]) & p["person"]["id"].isNotNull())
    stats = F.transform(batted, lambda p: F.struct(p["person"]["id"].alias("player_id"), *[
        F.try_element_at(p["stats"]["batting"], F.lit(f)).cast("int").alias(f) for f in REVISION_STATS]))
    fetches = doc.select("game_pk", "path", stats.alias("new"))
    before = F.lag("new").over(Window.partitionBy("game_pk").orderBy("path"))
    pairs = (fetches.withColumn("old", before).where(F.col("old").isNotNull())
             .withColumn("player_id", F.explode(F.array_distinct(F.transform("new", lambda n: n["player_id"])))))
    block = lambda side: F.array_min(F.filter(side, lambda b: b["player_id"] == F.col("player_id")))
    pairs = (pairs.select("game_pk", "path", "player_id", block("old").alias("o"), block("new").alias("n"))
             .where(F.col("o").isNotNull()))
    diffs = pairs.select("game_pk", "path", "player_id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("stat"), F.col(f"o.{f}").alias("old_value"), F.col(f"n.{f}").alias("new_value"))
        for f in REVISION_STATS])))
    return diffs.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def stat_field_drift(boxscore_files: DataFrame) -> DataFrame:
    """How many statistics blocks of each month carry each field.

    Covers the fields that are loaded, found or not, and all others found in
    the blocks.  A field that the source renames drops to zero ``present`` and
    its new name appears with ``is_loaded`` false.
    """
    loaded = {"batting": BATTING_FIELDS, "pitching": PITCHING_FIELDS}
    blocks = _roster(lambda e: F.array(*[
        F.struct(F.lit(kind).alias("block"), e["value"]["stats"][kind].alias("fields")) for kind in loaded]))
    # A rejected body has no roster, so no filter on the parsed body is needed; it would parse every body again.
    found = (boxscore_files.where("fetched_at is not null")
             .select(F.trunc("fetched_at", "month").alias("month"), usable_doc(BOX_DOC).alias("doc"))
             .select("month", F.inline(F.flatten(blocks))).where(_nonempty(F.col("fields"))))
    # Every block has one first entry, so one pass over the bodies counts both the fields and the blocks.
    counts = (found.select("month", "block", F.posexplode("fields").alias("place", "field", "value")).groupBy("month", "block", "field")
              .agg(F.count("value").alias("present"), F.count_if(F.col("place") == 0).alias("first")))
    blocks_of_month = F.sum("first").over(Window.partitionBy("month", "block"))
    expected = F.create_map(*[x for kind, fields in loaded.items() for x in (F.lit(kind), F.array(*map(F.lit, fields)))])
    every = F.concat(F.array(F.struct("field", "present")), F.transform(
        expected[F.col("block")], lambda f: F.struct(f.alias("field"), F.lit(0).cast("bigint").alias("present"))))
    return (counts.withColumn("blocks", blocks_of_month).select("month", "block", "blocks", F.inline(every))
            .groupBy("month", "block", "field", "blocks").agg(F.sum("present").alias("present"))
            .select("month", "block", "field", F.array_contains(expected[F.col("block")], F.col("field")).alias("is_loaded"), "blocks", "present"))
