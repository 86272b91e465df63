"""Dealing large tables to tasks by their number of rows.

Adaptive execution joins shuffle partitions by their compressed bytes.  Lines
of statistics compress so well that a few megabytes hold millions of rows,
and an aggregate or sort over them takes gigabytes in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PIECE = 250_000
BROADCAST_KEYS = 1_000_000


def pieces_for(rows: DataFrame) -> int:
    """The number of partitions in which ``rows`` have about ``ROWS_PER_PIECE`` each."""
    return max(1, -(-rows.count() // ROWS_PER_PIECE))


def dealt_out(df: DataFrame, pieces: int, *keys: str) -> DataFrame:
    """``df`` in ``pieces`` partitions by ``keys``; a single piece is left as it is."""
    return df.repartition(pieces, *keys) if pieces > 1 else df


def looked_up(keys: DataFrame, at_most: int) -> DataFrame:
    """Short ``keys``, ``at_most`` so many, for a join that reads the other table past them without sorting it.

    Tasks hold the keys alone, however many rows of the other table they read.
    """
    return F.broadcast(keys) if at_most <= BROADCAST_KEYS else keys.hint("shuffle_hash")
