"""Exact nearest-rank percentiles of many groups, however large one of them is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(df: DataFrame, by: list[str], value: str, percents: list[int], bin_width: int = 1 << 20) -> DataFrame:
    """Per group of ``by`` and each of ``percents``: the smallest ``value`` that at least so many percent don't exceed.

    ``value`` is an integer column without nulls. The built-in percentile functions keep all
    distinct values of a group in one task. Here equal values are counted first, and counts
    of bins of ``bin_width`` values show which bin holds the wanted rank. Only that bin is
    then put in order, so no task sorts more than ``bin_width`` rows of a group. Null group
    keys are values like any other. Returns ``by``, ``percent`` and ``value``.
    """
    counts = df.groupBy(*by, value).agg(F.count("*").alias("_n")).withColumn("_bin", F.floor(F.col(value) / bin_width))
    group = Window.partitionBy(*by)
    bins = (counts.groupBy(*by, "_bin").agg(F.sum("_n").alias("_n"))
            .withColumns({"_below": F.sum("_n").over(group.orderBy("_bin")) - F.col("_n"), "_all": F.sum("_n").over(group)})
            .withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
            .withColumn("_rank", F.ceil(F.col("_all") * F.col("percent") / 100) - F.col("_below"))
            .where((F.col("_rank") >= 1) & (F.col("_rank") <= F.col("_n"))))
    wanted = bins.select(*[F.col(name).alias(f"_{name}") for name in by], F.col("_bin").alias("_wanted"), "percent", "_rank")
    same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in by],
                  F.col("_bin") == F.col("_wanted"))
    up_to = F.sum("_n").over(Window.partitionBy(*by, "percent").orderBy(value))
    return (counts.join(wanted, same).withColumn("_up_to", up_to)
            .where((F.col("_up_to") >= F.col("_rank")) & (F.col("_up_to") - F.col("_n") < F.col("_rank")))
            .select(*by, "percent", value))
