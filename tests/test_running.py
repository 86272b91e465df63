"""Two-level running totals equal a plain ordered window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dugout.functions.running import running_by_day


def test_running_by_day_equals_window(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        rows.append((rng.choice([1, 2, None]), dt.date(2026, 4, 1) + dt.timedelta(days=rng.randrange(40)),
                     i, rng.choice([None, -2, 0, 1, 3])))
    df = spark.createDataFrame(rows, "g int, d date, k int, v int")
    got = running_by_day(df, ["g"], "d", ["k"], {"s": F.col("v")})
    w = Window.partitionBy("g").orderBy("d", "k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("g", "d", "k", "v", F.count(F.lit(1)).over(w).alias("pos"), F.sum("v").over(w).alias("s"))
    assert sorted(map(tuple, got.select("g", "d", "k", "v", "pos", "s").collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)


def test_running_by_day_in_pieces(spark):
    rows = [(g, dt.date(2026, 4, 1 + i % 9), i) for i in range(90) for g in (None, 1, 2)]
    df = spark.createDataFrame(rows, "g int, d date, k int")
    whole, dealt = [running_by_day(df, ["g"], "d", ["k"], {"s": F.col("k")}, pieces=n).collect() for n in (1, 7)]
    assert len(whole) == len(rows) and sorted(map(str, whole)) == sorted(map(str, dealt))


def test_running_by_day_without_groups(spark):
    df = spark.createDataFrame([(dt.date(2026, 4, d % 5 + 1), d) for d in range(20)], "d date, k int")
    got = {r.k: r.pos for r in running_by_day(df, [], "d", ["k"], {}).collect()}
    order = sorted(range(20), key=lambda k: (k % 5, k))
    assert got == {k: i + 1 for i, k in enumerate(order)}


def test_number_rows_matches_sorted_positions(spark):
    from dugout.functions.numbering import number_rows
    rng = random.Random(3)
    # Many equal and NULL leading values, so ranges split runs of equal keys.
    rows = [(rng.choice([None, 0.5, 0.5, 0.75, 1.0]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "ops double, player_id int")
    got = {r.player_id: r.rank for r in
           number_rows(df, [F.desc_nulls_last("ops"), F.asc_nulls_last("player_id")], "rank", num_partitions=7).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert got == {pid: i + 1 for i, (_, pid) in enumerate(order)}
