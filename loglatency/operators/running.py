"""Running totals along an order, for groups too large for one task.

A window function keeps one group in one task.  Here rows are cut into stretches
of the order: totals run within each stretch, and each stretch then adds what the
stretches before it came to, which is one row per stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, keys: list[str], stretch: str, order: str, totals: dict[str, str]) -> DataFrame:
    """Adds, for each column of ``totals``, its sum up to and including each
    row, under the name given for it.

    Rows of one group (``keys``) differ in ``order``, and ``stretch`` rises with
    it.  Neither keys nor stretches are null.
    """
    group = [*keys, stretch]
    earlier = Window.partitionBy(*(keys or [F.lit(0)])).orderBy(stretch)
    before = rows.groupBy(*group).agg(*[F.sum(c).alias(c) for c in totals]).select(
        *group, *[(F.sum(c).over(earlier) - F.col(c)).alias(f"_before_{c}") for c in totals])
    within = Window.partitionBy(*group).orderBy(order)
    summed = rows.withColumns({name: F.sum(c).over(within) for c, name in totals.items()}).join(before, group)
    return summed.withColumns({name: F.col(name) + F.col(f"_before_{c}") for c, name in totals.items()}).select(
        *rows.columns, *totals.values())
