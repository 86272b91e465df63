"""Running positions and sums over a team's games without a hot window.

A running total over "all earlier games of the season" is usually a window
partitioned by team and season, which puts a whole team-season into one
task; a team that plays in a large share of all games makes that task as
large as its share of the data.  Games are ordered by date first, so the
total splits in two levels:

* within one (group, day): a window over a handful of rows (a team plays at
  most a few games a day);
* across days: per-day totals aggregated (partially, before the shuffle),
  then a prefix over days, which has one row per calendar day.

Both windows are bounded by the calendar, not by the data volume; the
row-level result is an equi-join of the two on (group, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.pieces import dealt_out


def running_by_day(df: DataFrame, group_cols: list[str], day_col: str, within: list, sums: dict[str, Column],
                   pos_col: str = "pos", pieces: int = 1) -> DataFrame:
    """Adds ``pos_col`` (1-based position in the group) and running sums.

    Rows are ordered by ``day_col`` then ``within`` inside each group.  Each
    entry of ``sums`` becomes a column holding the NULL-skipping sum of that
    expression over the row and all earlier rows of its group (NULL while
    every value so far is NULL).  With many groups, ``pieces`` is the number
    of partitions that bounds the rows of a task.
    """
    # A struct equals another one with NULL in the same fields, so it joins as one key.
    base = dealt_out(df.select("*", F.struct(*group_cols, day_col).alias("_day"), *[c.alias(f"_v_{k}") for k, c in sums.items()]),
                     pieces, "_day")
    # The plain keys are named too, so that a filter on them reaches the scan.
    w_in = Window.partitionBy("_day", *group_cols, day_col).orderBy(*within).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.select("*", F.count(F.lit(1)).over(w_in).alias("_lpos"),
                        *[F.sum(f"_v_{k}").over(w_in).alias(f"_l_{k}") for k in sums])
    days = local.groupBy("_day").agg(F.max("_lpos").alias("_dn"),
                                     *[F.max_by(f"_l_{k}", "_lpos").alias(f"_d_{k}") for k in sums])
    days = dealt_out(days.select("*", F.struct(F.lit(0), *[f"_day.{c}" for c in group_cols]).alias("_group")), pieces, "_group")
    w_days = Window.partitionBy("_group").orderBy(f"_day.{day_col}").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("_day", F.coalesce(F.sum("_dn").over(w_days), F.lit(0)).alias("_on"),
                          *[F.sum(f"_d_{k}").over(w_days).alias(f"_o_{k}") for k in sums])
    joined = local.join(dealt_out(offsets, pieces, "_day"), "_day")
    out = joined.select(
        *df.columns,
        (F.col("_on") + F.col("_lpos")).alias(pos_col),
        *[F.when(F.col(f"_o_{k}").isNull() & F.col(f"_l_{k}").isNull(), F.lit(None))
           .otherwise(F.coalesce(F.col(f"_o_{k}"), F.lit(0)) + F.coalesce(F.col(f"_l_{k}"), F.lit(0)))
           .alias(k) for k in sums])
    return out
