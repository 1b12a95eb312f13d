"""Exact quantiles of groups of any size.

``percentile`` keeps every value of a group in one task.  Here equal values are
counted first; the counts are then summed per range of values, which tells in
which range a quantile lies, and only that range is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_number(value: Column) -> Column:
    """Numbers ranges of values in ascending order; a range spans about 0.2%
    of its values' size, so any column has tens of thousands at most."""
    size = F.floor(F.log1p(F.abs(value.cast("double"))) * 512)
    return F.when(value < 0, -size).otherwise(size)


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, permille: dict[str, int]) -> DataFrame:
    """``keys..., n_rows`` and one column for each entry of ``permille``.

    With a group's n non-null values in ascending order and counted from 1, the
    quantile of p permille is the one at position n * p / 1000, rounded up: a
    value that occurs, never interpolated.  ``n_rows`` also counts null values;
    the quantiles are null in a group that has no others.
    """
    kind = rows.schema[value].dataType
    counts = rows.select(F.struct(*keys).alias("group"), F.col(value).alias("value")).groupBy("group", "value").agg(
        F.count(F.lit(1)).alias("n"))
    ranged = counts.where("value IS NOT NULL").withColumn("range", range_number(F.col("value")))

    group = Window.partitionBy("group")
    ranges = ranged.groupBy("group", "range").agg(F.sum("n").alias("n")).select(
        "group", "range", "n", F.sum("n").over(group).alias("total"),
        (F.sum("n").over(group.orderBy("range")) - F.col("n")).alias("before"))
    wanted = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), (F.expr(f"(total * {p} + 999) div 1000") - F.col("before")).alias("position"))
        for name, p in permille.items()]))
    sought = ranges.select("group", "range", "n", wanted.alias("q")).where("q.position BETWEEN 1 AND n").select(
        "group", "range", "q.name", "q.position")

    upto = F.sum("n").over(Window.partitionBy("group", "range", "name").orderBy("value"))
    found = ranged.join(sought, ["group", "range"]).withColumn("upto", upto).where(
        "position BETWEEN upto - n + 1 AND upto")
    both = counts.select("group", "n", F.lit(None).cast("string").alias("name"), F.lit(None).cast(kind).alias("value")).unionAll(
        found.select("group", F.lit(0).cast("long").alias("n"), "name", "value"))
    return both.groupBy("group").agg(
        F.sum("n").alias("n_rows"), *[F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in permille]
    ).select("group.*", "n_rows", *permille)
