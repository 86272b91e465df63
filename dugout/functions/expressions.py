"""Scalar column expressions: strict casts, innings arithmetic, exact rates.

Every function here returns a native ``Column`` so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_PATTERN = r"^[+-]?[0-9]+\z"
INNINGS_PATTERN = r"^[+-]?([0-9]+\.?[0-9]?|\.[0-9])\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- strict casts

def is_iso_date_text(c) -> Column:
    """True when the text is a real calendar date written YYYY-MM-DD."""
    c = _col(c)
    return c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def is_int32_text(c) -> Column:
    """True when the text is an optional sign and digits that fit 32 bits."""
    c = _col(c)
    return c.rlike(INT_PATTERN) & c.try_cast("int").isNotNull()


def is_innings_text(c) -> Column:
    """True when the text is a number with at most one decimal below 100000."""
    c = _col(c)
    return c.rlike(INNINGS_PATTERN) & c.try_cast("decimal(6,1)").isNotNull()


def _strict(c: Column, ok: Column, value: Column, what: str) -> Column:
    return (F.when(c.isNull(), None)
            .when(ok, value)
            .otherwise(F.raise_error(F.concat(F.lit(f"cannot read {what}: '"), c, F.lit("'")))))


def parse_iso_date(c) -> Column:
    """Read YYYY-MM-DD text as a date; NULL stays NULL, malformed text fails the job."""
    c = _col(c)
    return _strict(c, is_iso_date_text(c), F.to_date(c, "yyyy-MM-dd"), "date").cast("date")


def parse_int32(c) -> Column:
    """Read integer text; NULL stays NULL, malformed text fails the job."""
    c = _col(c)
    return _strict(c, is_int32_text(c), c.cast("int"), "integer").cast("int")


def parse_innings(c) -> Column:
    """Read innings text as decimal(6,1) in baseball notation (6.2 stays 6.2)."""
    c = _col(c)
    return _strict(c, is_innings_text(c), c.cast("decimal(6,1)"), "innings").cast("decimal(6,1)")


# ------------------------------------------------------------------- calendar

def date_key(d) -> Column:
    """A date as the integer yyyymmdd, such as 20260601."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(d) -> Column:
    """Full English weekday name, such as Monday."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d) -> Column:
    """Saturday or Sunday."""
    return F.weekday(_col(d)) >= 5


# -------------------------------------------------------------------- innings

def innings_to_outs(ip) -> Column:
    """Outs from innings in baseball notation: 3 x whole part + tenths digit.

    6.2 gives 20 and 7.0 gives 21.  The notation is not validated, so 1.3
    gives 6.
    """
    ip = _col(ip)
    whole = F.floor(ip)
    return (whole * 3 + F.round((ip - whole) * 10)).cast("int")


def outs_to_innings(outs) -> Column:
    """Outs back to baseball notation for display: 22 outs is 7.1."""
    outs = _col(outs).cast("bigint")
    return (F.call_function("div", outs, F.lit(3)).cast("decimal(20,0)")
            + (outs % 3).cast("decimal(2,0)") * F.lit(0.1).cast("decimal(1,1)")).cast("decimal(21,1)")


# ---------------------------------------------------------------------- rates

def exact_rate(numerator, denominator, places: int) -> Column:
    """numerator / denominator rounded once to ``places``, halves away from zero.

    Both sides are integer-valued columns.  The quotient is computed with exact
    decimal integer division, so no intermediate is rounded; the result is the
    nearest double to the rounded decimal.  A NULL part or a zero denominator
    gives NULL.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    scale = 10 ** places
    q = F.call_function("div", F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    value = q.cast("double") / F.lit(float(scale))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative & (q != 0), -value).otherwise(value))


def _add(cols) -> Column:
    cols = [_col(c).cast("decimal(38,0)") for c in cols]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def obp_slg_ops(h, bb, hbp, sf, ab, tb, places: int = 3) -> dict:
    """AVG, OBP, SLG and OPS from counting sums, each exact and rounded once.

    OPS adds the unrounded OBP and SLG: both fractions are combined over a
    common denominator before the single rounding.
    """
    on_base = _add([h, bb, hbp])
    pa = _add([ab, bb, hbp, sf])
    ab_d = _col(ab).cast("decimal(38,0)")
    tb_d = _col(tb).cast("decimal(38,0)")
    h_d = _col(h).cast("decimal(38,0)")
    return {
        "avg": exact_rate(h_d, ab_d, places),
        "obp": exact_rate(on_base, pa, places),
        "slg": exact_rate(tb_d, ab_d, places),
        "ops": exact_rate(on_base * ab_d + tb_d * pa, pa * ab_d, places),
    }


# ------------------------------------------------------------------- ordering

def preference_key(*parts) -> Column:
    """A struct whose minimum is the preferred row of a group.

    Each part is ``(column, direction)``.  ``"desc"`` means the greatest value
    wins and needs a numeric column (pass ``F.unix_date(d)`` for a date);
    ``"asc"`` means the least value wins, for any orderable type.  NULLs lose
    in both directions.  Used with ``F.min`` this turns "pick one row per key"
    into an ordinary aggregate with map-side partial aggregation, so a hot key
    never has to be sorted whole in one task.
    """
    fields = []
    for i, (c, direction) in enumerate(parts):
        c = _col(c)
        fields.append(c.isNull().alias(f"_n{i}"))
        if direction == "desc":
            fields.append((-c).alias(f"_v{i}"))
        elif direction == "asc":
            fields.append(c.alias(f"_v{i}"))
        else:
            raise ValueError(f"unknown direction {direction!r}")
    return F.struct(*fields)
