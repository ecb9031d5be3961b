"""Join helpers that broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Game-grain sides (one row per game id) are broadcast only up to this many rows;
# a row of them is a few dozen bytes, so the bound keeps a broadcast near 10 MB.
GAME_BROADCAST_ROWS = 200_000


def fits(df: DataFrame, rows_of: DataFrame | None = None, max_rows: int | None = None) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (default ``GAME_BROADCAST_ROWS``).

    ``rows_of`` may name a cheaper DataFrame that has at least as many rows as
    ``df`` (its input before an aggregation, say); counting it proves the same
    bound without running the aggregation.  The count stops after
    ``max_rows + 1`` rows, so the check stays cheap when the input is large.
    """
    max_rows = GAME_BROADCAST_ROWS if max_rows is None else max_rows
    probe = df if rows_of is None else rows_of
    return probe.limit(max_rows + 1).count() <= max_rows


def bounded(df: DataFrame, rows_of: DataFrame | None = None, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when :func:`fits` proves it small, else unmarked.

    A large side is joined by a shuffle, with adaptive execution splitting
    skewed partitions.
    """
    return F.broadcast(df) if fits(df, rows_of, max_rows) else df


def salted_left_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, salts: int, salt_of) -> DataFrame:
    """Left join ``big`` to ``small`` (unique on ``small_key``), spreading every key over ``salts`` tasks.

    Each row of ``big`` gets a deterministic salt from ``salt_of`` (a column
    expression over its own values, so a recomputed task sees the same
    salt); ``small`` is repeated once per salt.  A key holding a third of all
    rows then lands in ``salts`` partitions instead of one, at the cost of
    ``salts`` copies of the small side.
    """
    left = big.withColumn("_salt", F.pmod(salt_of, F.lit(salts)))
    right = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = (left[big_key] == right[small_key]) & (left["_salt"] == right["_salt"])
    return left.join(right, cond, "left").drop(left["_salt"]).drop(right["_salt"])
