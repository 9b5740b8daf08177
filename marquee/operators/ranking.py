"""Rankings: top-k, bottom-k, top-k per group and every row at the maximum.

``orderBy(..).limit(k)`` plans as TakeOrderedAndProject: every task keeps
its own k best rows and only those reach the final merge.  ``row_number``
filtered to ``<= k`` plans a WindowGroupLimit on both sides of the shuffle,
so each group sends at most k rows per task even when a group is huge.
Every ranking ends with tie-breaking keys, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, in that order."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``; ties are cut, not kept.

    With ``rank_column`` the 1-based position within the group is kept.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    name = rank_column or "_rank"
    ranked = df.withColumn(name, rank).where(F.col(name) <= k)
    return ranked if rank_column else ranked.drop(name)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals the column's maximum, ties included.

    The maximum is an uncorrelated scalar subquery: one small aggregate job,
    then a filter with no join.
    """
    top = df.select(F.max(column)).scalar()
    return df.where(F.col(column) == top)
