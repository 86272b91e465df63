"""Properties: round trips and incremental loads."""

from __future__ import annotations

import dataclasses
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from dugout.functions.expressions import innings_to_outs, outs_to_innings


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**9), min_size=1, max_size=50))
def test_outs_survive_innings_round_trip(spark, outs):
    df = spark.createDataFrame([(o,) for o in outs], "outs long")
    back = df.select("outs", innings_to_outs(outs_to_innings("outs").cast("decimal(12,1)")).alias("again"))
    assert all(r.outs == r.again for r in back.collect())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10**15), st.integers(min_value=1, max_value=10**15)),
                min_size=1, max_size=40))
def test_exact_rate_at_large_magnitudes(spark, pairs):
    from decimal import Decimal
    from fractions import Fraction
    from dugout.functions.expressions import exact_rate
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(exact_rate(F.col("n"), F.col("d"), 3).alias("v")).collect()]
    want = [float(Decimal(int(Fraction(n, d) * 1000 + Fraction(1, 2))) / Decimal(1000)) for n, d in pairs]
    assert got == want
