"""Type-2 player history: current state, snapshots, dimension and checks.

The history tracks each player's team and position.  A run compares every
player's latest appearance with the open version (``valid_to`` NULL): a new
player opens a version, a changed team or position closes the open version at
the run time and opens another, and anything else is left alone.  Versions
cover the half-open interval ``[valid_from, valid_to)``.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.expressions import obp_slg_ops, parse_iso_date, preference_key
from dugout.functions.numbering import number_rows
from dugout.operators.marts import BATTING_SUMS
from dugout.schemas import PLAYER_VERSIONS

HISTORY_COLUMNS = ["player_id", "player_name", "current_team_id", "position", "valid_from", "valid_to"]


def player_appearances(raw_batting: DataFrame, raw_pitching: DataFrame) -> DataFrame:
    """Batting and pitching appearances together (duplicates kept)."""
    cols = ["player_id", "player_name", "team_id", "position",
            parse_iso_date("official_date").alias("game_date"), "game_pk"]
    return raw_batting.select(*cols).unionByName(raw_pitching.select(*cols))


def _latest_state(appearances: DataFrame, extra_keys=()) -> DataFrame:
    """Per player (and extra keys): name, team and position of the latest appearance.

    Latest means the greatest date, then the greatest game_pk, then the least
    team, position and name with NULLs last.  Computed as the minimum of a
    preference struct, a partial aggregate that stays balanced under skew.
    """
    key = preference_key(
        (F.unix_date("game_date"), "desc"), (F.col("game_pk"), "desc"),
        (F.col("team_id"), "asc"), (F.col("position"), "asc"), (F.col("player_name"), "asc"))
    payload = F.struct(key.alias("k"), F.col("player_name"), F.col("team_id"), F.col("position"))
    best = appearances.groupBy("player_id", *extra_keys).agg(F.min(payload).alias("b"))
    return best.select("player_id", *extra_keys, F.col("b.player_name").alias("player_name"),
                       F.col("b.team_id").alias("current_team_id"), F.col("b.position").alias("position"))


def stg_player_current(raw_batting: DataFrame, raw_pitching: DataFrame) -> DataFrame:
    """Each player's name, team and position from their latest appearance."""
    return _latest_state(player_appearances(raw_batting, raw_pitching))


def player_snapshot(history: DataFrame, current: DataFrame, run_ts: datetime) -> DataFrame:
    """One snapshot run: the whole new history after comparing with ``current``.

    ``current`` has one row per player (player_id, player_name,
    current_team_id, position).  Team and position are compared NULL-safely;
    name changes alone are not tracked.  Closed versions pass through
    untouched.  A change for a player whose open version does not start
    before ``run_ts`` fails the job.  Only the open versions and the current
    rows are joined; both are keyed by player, so the join fans out nowhere.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    # The open version compared is the latest one; in a broken history with
    # several open versions the others pass through untouched (and remain
    # visible to history_integrity).
    latest = F.max("valid_from").over(Window.partitionBy("player_id"))
    known = (history.where(F.col("valid_to").isNull())
             .select("player_id", F.col("valid_from").eqNullSafe(latest).alias("latest"), F.struct(*HISTORY_COLUMNS).alias("old")))
    seen = (current.where(F.col("player_id").isNotNull())
            .select("player_id", F.lit(True).alias("latest"),
                    F.struct("player_id", "player_name", "current_team_id", "position", ts.alias("valid_from"),
                             F.lit(None).cast("timestamp_ntz").alias("valid_to")).alias("new")))
    changed = (F.col("new").isNotNull()
               & ~(F.col("old.current_team_id").eqNullSafe(F.col("new.current_team_id"))
                   & F.col("old.position").eqNullSafe(F.col("new.position"))))
    too_late = F.raise_error(F.concat(F.lit("run time is not later than the open version of player "),
                                      F.col("old.player_id").cast("string")))
    closed_now = F.col("old").withField(
        "valid_to", F.when(F.col("old.valid_from") >= ts, too_late.cast("timestamp_ntz")).otherwise(ts))
    versions = (F.when(F.col("old").isNull(), F.array("new"))
                .when(changed, F.array(closed_now, F.col("new")))
                .otherwise(F.array("old")))
    updated = known.join(seen, ["player_id", "latest"], "full_outer").select(F.inline(versions))
    return history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS).unionByName(updated)


def dim_player(history: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every version with a dense surrogate key ordered by (player_id, valid_from).

    The key is a global row number computed by ``functions.numbering``
    (range partitions plus per-partition offsets), never a single-partition
    window.
    """
    keyed = number_rows(history, [F.col("player_id").asc(), F.col("valid_from").asc()], "player_key",
                        num_partitions)
    return keyed.select(
        "player_key", "player_id", "player_name", F.col("current_team_id").alias("team_id"), "position",
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def join_current_player(raw_batting: DataFrame, player_versions: DataFrame) -> DataFrame:
    """Every batting line with its player's current name (no history fan-out)."""
    from dugout.operators.marts import current_names
    names = current_names(player_versions).withColumnRenamed("player_name", "current_name")
    return (raw_batting.select("game_pk", "team_id", "player_id")
            .join(names, "player_id", "left")
            .select("game_pk", "team_id", "player_id", "current_name"))


def daily_snapshot_replay(raw_batting: DataFrame, raw_pitching: DataFrame,
                          first_run: date, last_run: date, run_time: time = time(12, 0)) -> DataFrame:
    """The history that daily snapshot runs from ``first_run`` to ``last_run`` build.

    Each run at day D sees the appearances dated before D.  Rather than
    replaying one job per day, the replay is solved in closed form: a line
    dated d is first seen by the run on d + 1 (or by the first run, for
    older lines), and the state a run sees is the latest appearance of the
    latest date it sees, which equals the best appearance on that date.  So
    per player and run-with-news the state is one partial aggregate; a
    version opens at the first run and wherever team or position differ from
    the previous observed state (``lag``), and closes where the next opens
    (``lead``).  Windows are per player, bounded by a career.
    """
    apps = player_appearances(raw_batting, raw_pitching).where(F.col("player_id").isNotNull())
    apps = apps.where(F.col("game_date") < F.lit(last_run))
    seen_by = F.greatest(F.date_add("game_date", 1), F.lit(first_run))
    apps = apps.withColumn("run_date", seen_by)
    return _versions_of_runs(apps, run_time)


def _versions_of_runs(apps: DataFrame, run_time: time) -> DataFrame:
    """Versions from appearances that carry ``run_date``, the day of the first run that sees them."""
    states = _latest_state(apps, extra_keys=("run_date",))
    w = Window.partitionBy("player_id").orderBy("run_date")
    prev_team = F.lag("current_team_id").over(w)
    prev_pos = F.lag("position").over(w)
    first = F.row_number().over(w) == 1
    states = states.withColumn(
        "_opens", first | ~(prev_team.eqNullSafe(F.col("current_team_id")) & prev_pos.eqNullSafe(F.col("position"))))
    versions = states.where("_opens")
    start = F.make_timestamp_ntz(F.year("run_date"), F.month("run_date"), F.dayofmonth("run_date"),
                                 F.lit(run_time.hour), F.lit(run_time.minute), F.lit(run_time.second))
    versions = versions.withColumn("valid_from", start)
    w2 = Window.partitionBy("player_id").orderBy("valid_from")
    return versions.select("player_id", "player_name", "current_team_id", "position", "valid_from",
                           F.lead("valid_from").over(w2).alias("valid_to"))


def snapshot_runs(raw_batting: DataFrame, raw_pitching: DataFrame, runs: list[datetime], folder: str) -> DataFrame:
    """The history after snapshot runs at the given times, each continuing the one before.

    A run sees the lines dated before its day, the last run all lines.  Every
    run's history is written to ``folder`` and stays there.
    """
    spark = raw_batting.sparkSession
    known = spark.createDataFrame([], PLAYER_VERSIONS)
    for run_ts in runs:
        seen = F.lit(True) if run_ts == runs[-1] else F.col("official_date") < run_ts.date().isoformat()
        path = f"{folder}/{run_ts:%Y%m%dT%H%M%S}"
        current = stg_player_current(raw_batting.where(seen), raw_pitching.where(seen))
        player_snapshot(known, current, run_ts).write.mode("errorifexists").parquet(path)
        known = spark.read.parquet(path)
    return known


def snapshot_runs_replay(raw_batting: DataFrame, raw_pitching: DataFrame, runs: list[datetime]) -> DataFrame:
    """The history that ``snapshot_runs`` builds, derived from the lines in one pass.

    All runs are at the same time of day.  Lines without a date are seen by
    the last run and count only for players without a dated line.
    """
    apps = player_appearances(raw_batting, raw_pitching).where(F.col("player_id").isNotNull())
    dated = apps.where(F.col("game_date").isNotNull())
    undated = apps.where(F.col("game_date").isNull()).join(dated.select("player_id"), "player_id", "left_anti")
    days = [F.when(F.col("game_date") < F.lit(r.date()), F.lit(r.date())) for r in runs[:-1]]
    first_seen = F.coalesce(*days, F.lit(runs[-1].date()))
    return _versions_of_runs(dated.unionByName(undated).withColumn("run_date", first_seen), runs[0].time())


def compare_histories(from_runs: DataFrame, from_lines: DataFrame) -> DataFrame:
    """Every version of either history with ``found_in``: both, runs or lines."""
    sides = (from_runs.select(*HISTORY_COLUMNS, F.lit("runs").alias("side"))
             .unionByName(from_lines.select(*HISTORY_COLUMNS, F.lit("lines").alias("side"))))
    found = F.when(F.min("side") == F.max("side"), F.min("side")).otherwise("both")
    return sides.groupBy(*HISTORY_COLUMNS).agg(found.alias("found_in"))


def roster_as_of(history: DataFrame, at: datetime) -> DataFrame:
    """Versions valid at moment ``at``: one row per player on a team's roster."""
    t = F.lit(at).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.where(valid).select(F.col("current_team_id").alias("team_id"), "player_id",
                                       "player_name", "position")


def player_team_stints(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive versions with the same team, per player."""
    w = Window.partitionBy("player_id").orderBy("valid_from")
    new_stint = ~F.coalesce(F.lag("current_team_id").over(w).eqNullSafe(F.col("current_team_id")), F.lit(False))
    df = history.withColumn("_new", F.when(F.row_number().over(w) == 1, True).otherwise(new_stint))
    df = df.withColumn("_stint", F.sum(F.col("_new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    agg = df.groupBy("player_id", "_stint").agg(
        F.min(F.struct("valid_from", "current_team_id")).alias("first"),
        F.max(F.struct("valid_from", "valid_to")).alias("last"),
        F.count(F.lit(1)).alias("versions"))
    return agg.select("player_id", F.col("first.current_team_id").alias("team_id"),
                      F.col("first.valid_from").alias("stint_start"),
                      F.col("last.valid_to").alias("stint_end"), "versions")


def history_integrity(history: DataFrame) -> DataFrame:
    """Broken intervals per player: open-version count, empty intervals, overlaps.

    Overlap is found in one ordered pass: sorted by start, a non-empty
    interval overlaps an earlier one exactly when it starts before the
    furthest end reached by the earlier non-empty intervals.
    """
    far = F.lit(datetime(9999, 12, 31)).cast("timestamp_ntz")
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    end = F.when(nonempty, F.coalesce(F.col("valid_to"), far))
    w = (Window.partitionBy("player_id").orderBy("valid_from", F.asc_nulls_last("valid_to"))
         .rowsBetween(Window.unboundedPreceding, -1))
    df = history.select("player_id", "valid_from", "valid_to",
                        F.max(end).over(w).alias("_reach"), nonempty.alias("_nonempty"))
    per = df.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("valid_to").isNull().cast("int")).alias("open"),
        F.max((~F.col("_nonempty")).cast("int")).alias("empty"),
        F.max((F.col("_nonempty") & (F.col("valid_from") < F.col("_reach"))).cast("int")).alias("overlap"))
    problems = F.array(
        F.when(F.col("open") == 0, F.lit("no_open_version")),
        F.when(F.col("open") > 1, F.lit("several_open_versions")),
        F.when(F.col("empty") == 1, F.lit("empty_interval")),
        F.when(F.col("overlap") == 1, F.lit("overlap")))
    return (per.select("player_id", "versions", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull())
            .select("player_id", "problem", "versions"))


def join_player_at_game(raw_batting: DataFrame, player_versions: DataFrame) -> DataFrame:
    """Every batting line with the player version in force when its day began.

    A player's versions (one per change of team or position) are gathered
    first, so the join keeps exactly one row per line.  Of several versions in
    force the one that began last counts.
    """
    known = F.struct("valid_from", "valid_to", F.col("current_team_id").alias("team_id"), "position")
    versions = (player_versions.where("player_id is not null").groupBy("player_id").agg(F.collect_set(known).alias("versions")))
    lines = raw_batting.select("game_pk", parse_iso_date("official_date").alias("game_date"), "team_id", "player_id")
    day = F.col("game_date").cast("timestamp_ntz")
    in_force = F.array_max(F.filter("versions", lambda v: (v["valid_from"] <= day) & F.coalesce(day < v["valid_to"], F.lit(True))))
    return lines.join(versions, "player_id", "left").withColumn("known", in_force).select(
        "game_pk", "game_date", "team_id", "player_id", F.col("known.team_id").alias("known_team_id"),
        F.col("known.position").alias("known_position"), F.col("known.valid_from").alias("valid_from"),
        (F.col("team_id") == F.col("known.team_id")).alias("team_agrees"))


def team_change_impact(raw_batting: DataFrame) -> DataFrame:
    """Games, at-bats and OPS of every stint with a team beside those of the player's stint before.

    Lines are first totalled per game, so a player's windows hold one row per
    game played.
    """
    sums = {k: BATTING_SUMS[k] for k in ("h", "bb", "hbp", "sf", "ab", "tb")}
    games = (raw_batting.where("player_id is not null").groupBy("player_id", "official_date", "game_pk", "team_id")
             .agg(*[F.sum(F.col(column).cast("bigint")).alias(k) for k, column in sums.items()]))
    career = Window.partitionBy("player_id").orderBy("official_date", "game_pk", "team_id")
    moved = ~F.col("team_id").eqNullSafe(F.lag("team_id").over(career))
    stint = F.sum(F.col("moved").cast("int")).over(career.rowsBetween(Window.unboundedPreceding, 0))
    stints = (games.withColumn("moved", moved).withColumn("stint", stint).groupBy("player_id", "stint", "team_id")
              .agg(F.countDistinct("game_pk").alias("g"), F.min(F.struct("official_date", "game_pk")).alias("first"),
                   *[F.sum(k).alias(k) for k in sums]))
    shown = stints.select("player_id", "stint", "team_id", "first", F.struct(
        "g", "ab", obp_slg_ops("h", "bb", "hbp", "sf", "ab", "tb")["ops"].alias("ops")).alias("after"))
    before = F.lag(F.struct("team_id", "after")).over(Window.partitionBy("player_id").orderBy("stint"))
    return shown.withColumn("last", before).where("last is not null").select(
        "player_id", parse_iso_date("first.official_date").alias("moved_on"), F.col("first.game_pk").alias("first_game_pk"),
        F.col("last.team_id").alias("from_team_id"), F.col("team_id").alias("to_team_id"),
        *[F.col(f"{source}.{c}").alias(f"{side}_{c}") for side, source in (("before", "last.after"), ("after", "after")) for c in ("g", "ab", "ops")])
