"""Joins whose small side is broadcast only after its size is measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.workspace import checkpoint_dir

# Largest small side, in bytes of payload, that is shipped to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def measured_bytes(df: DataFrame, size: Column) -> int:
    """Sum of ``size`` over ``df`` (one small aggregate job)."""
    row = df.agg(F.coalesce(F.sum(size), F.lit(0)).alias("b")).first()
    return int(row["b"])


def join_small_side(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    size: Column | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its measured size is at
    most ``max_broadcast_bytes``; beyond that, a shuffle join whose skewed keys adaptive
    execution splits.

    ``small`` is materialised once, so measuring it and joining it do not compute it twice
    (it is often an aggregate over the big side's input). ``size`` estimates one row of
    ``small`` in bytes (default 64).
    """
    small = _materialised(small)
    if measured_bytes(small, F.lit(64) if size is None else size) <= max_broadcast_bytes:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)


def _materialised(df: DataFrame) -> DataFrame:
    """``df`` written to the session's reliable checkpoint folder, lineage cut; unchanged when
    no checkpoint folder is set."""
    if checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)
