"""Column expressions: exact rounding, innings arithmetic, strict casts."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dugout.functions.expressions import (
    exact_rate, innings_to_outs, is_innings_text, is_int32_text, is_iso_date_text, outs_to_innings,
    parse_innings, parse_iso_date,
)


def expected_rate(n, d, places):
    if d == 0:
        return None
    exact = Fraction(n, d)
    scaled = exact * 10 ** places
    rounded = int(scaled + Fraction(1, 2)) if scaled >= 0 else -int(-scaled + Fraction(1, 2))
    return float(Decimal(rounded) / Decimal(10 ** places))


@pytest.mark.parametrize("places", [2, 3])
def test_exact_rate_grid(spark, places):
    grid = spark.range(0, 90).select(F.col("id").alias("n")).crossJoin(
        spark.range(0, 60).select(F.col("id").alias("d")))
    got = {(r.n, r.d): r.v for r in grid.select("n", "d", exact_rate(F.col("n"), F.col("d"), places).alias("v")).collect()}
    for (n, d), v in got.items():
        assert v == expected_rate(n, d, places), (n, d, v)


def test_exact_rate_halves_and_signs(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, -8), (5, 1000), (None, 3), (3, None)], "n long, d long")
    out = [r.v for r in df.select(exact_rate(F.col("n") * 27, F.col("d"), 2).alias("v")).collect()]
    # 27/8 = 3.375 rounds away from zero; NULL parts give NULL.
    assert out == [3.38, -3.38, -3.38, 0.14, None, None]


def test_innings_and_outs(spark):
    df = spark.createDataFrame([("6.2",), ("7.0",), ("0.1",), ("1.3",), (None,), ("0.0",)], "ip string")
    outs = [r.o for r in df.select(innings_to_outs(parse_innings("ip")).alias("o")).collect()]
    assert outs == [20, 21, 1, 6, None, 0]
    back = spark.createDataFrame([(22,), (20,), (0,), (None,)], "outs long")
    shown = [r.i for r in back.select(outs_to_innings("outs").alias("i")).collect()]
    assert [str(x) if x is not None else None for x in shown] == ["7.1", "6.2", "0.0", None]
    assert dict(back.select(outs_to_innings("outs")).dtypes)[back.select(outs_to_innings("outs")).columns[0]] == "decimal(21,1)"


def test_text_validity(spark):
    df = spark.createDataFrame(
        [("2026-06-01", "2026", "6.2"), ("2026-6-1", " 2026", "6.25"), ("2026-02-30", "99999999999", "abc"),
         ("2026-06-01 ", "-12", "-.5"), (None, None, None)], "d string, s string, ip string")
    rows = df.select(is_iso_date_text("d").alias("d"), is_int32_text("s").alias("s"),
                     is_innings_text("ip").alias("ip")).collect()
    assert [tuple(r) for r in rows] == [(True, True, True), (False, False, False), (False, False, False),
                                        (False, True, True), (False, False, False)]


def test_strict_date_fails_the_job(spark):
    df = spark.createDataFrame([("2026-13-01",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_iso_date("d")).collect()
