"""Listing statistics: counts, means and exact medians per group.

The exact median never gathers a group in one task, so a group holding a
third of all rows (one state, one saved search without filters) costs no more
per task than a small one:

1. count each distinct (group, value) pair, with a map-side partial
   aggregate (a hot group spreads over many tasks because its values differ);
2. cut each group into slices of values within a thousandth of one another,
   and total each slice, which tells the ranks that it holds;
3. sort only the one or two slices that hold the middle ranks
   ``(n + 1) // 2`` and ``n // 2 + 1``; the mean of the values there is the
   median.

A slice follows from the value alone, so a stage that runs twice agrees with itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of values per factor e: values in one slice lie within 0.1 % of one another.
SLICES_PER_E = 1000
STAT_COLUMNS = ("listings", "mean_price", "median_price", "mean_discount")


def _group_key(group_cols: Sequence[str]) -> Column:
    """One text key per group; null members stay distinct from any value."""
    if not group_cols:
        return F.lit("{}")
    return F.to_json(F.struct(*[F.col(c) for c in group_cols]))


def _median_from_counts(counted: DataFrame) -> DataFrame:
    """(``_gk``, median) from distinct (``_gk``, ``_v``, ``_c``) value counts."""
    value = F.col("_v")
    counted = counted.withColumn("_slice", F.floor(F.signum(value) * F.log1p(F.abs(value)) * SLICES_PER_E))
    by_group = Window.partitionBy("_gk")
    slices = counted.groupBy("_gk", "_slice").agg(F.sum("_c").alias("_slice_n")).select(
        "_gk", "_slice", "_slice_n",
        (F.sum("_slice_n").over(by_group.orderBy("_slice")) - F.col("_slice_n")).alias("_start"),
        F.sum("_slice_n").over(by_group).alias("_n"))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    holding = slices.where((F.col("_start") < hi_rank) & (F.col("_start") + F.col("_slice_n") >= lo_rank))
    in_slice = Window.partitionBy("_gk", "_slice").orderBy("_v") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.join(holding, ["_gk", "_slice"]).withColumn(
        "_upto", F.col("_start") + F.sum("_c").over(in_slice))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("_c") < rank) & (rank <= F.col("_upto")), value))

    return ranked.groupBy("_gk").agg(((at(lo_rank) + at(hi_rank)) / 2).alias("median"))


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Per group: its columns, ``rows``, ``values`` and the exact ``median``.

    ``values`` counts those neither null nor NaN. The median of an even number
    is the mean of the two middle values, that of none is null.
    """
    value = F.nanvl(F.col(value_col).cast("double"), F.lit(None).cast("double"))
    counted = (df.select(_group_key(group_cols).alias("_gk"), *group_cols, value.alias("_v"))
               .groupBy("_gk", *group_cols, "_v").agg(F.count(F.lit(1)).alias("_c")))
    known = F.col("_v").isNotNull()
    groups = counted.groupBy("_gk", *group_cols).agg(
        F.sum("_c").alias("rows"), F.sum(F.when(known, F.col("_c")).otherwise(0)).alias("values"))
    medians = _median_from_counts(counted.where(known).select("_gk", "_v", "_c"))
    return groups.join(medians, "_gk", "left").select(*group_cols, "rows", "values", "median")


def listing_stats(df: DataFrame, group_cols: Sequence[str],
                  exact_median_method: str = "distributed") -> DataFrame:
    """Per group: rows, mean and exact median price, mean discount.

    Nulls are skipped by the means and the median; a statistic with no values
    is null. Everything is derived from one table of (group, price) counts,
    so the input is read once. ``exact_median_method="buffer"`` uses Spark's
    ``median`` aggregate instead, which is faster on small data but holds each
    group's distinct prices in one task.
    """
    group_cols = list(group_cols)
    if exact_median_method == "buffer":
        return df.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("preco").alias("mean_price"),
            F.median("preco").cast("double").alias("median_price"),
            F.avg("desconto").alias("mean_discount"))
    counted = (df.select(_group_key(group_cols).alias("_gk"), *group_cols,
                         F.col("preco").cast("double").alias("_v"), "desconto")
               .groupBy("_gk", *group_cols, "_v").agg(
                   F.count(F.lit(1)).alias("_c"),
                   F.count("desconto").alias("_dc"),
                   F.sum("desconto").alias("_ds")))
    priced = F.col("_v").isNotNull()
    base = counted.groupBy("_gk", *group_cols).agg(
        F.sum("_c").alias("listings"),
        F.try_divide(F.sum(F.when(priced, F.col("_v") * F.col("_c"))),
                     F.sum(F.when(priced, F.col("_c")))).alias("mean_price"),
        F.try_divide(F.sum("_ds"), F.sum("_dc")).alias("mean_discount"))
    medians = _median_from_counts(counted.where(priced).select("_gk", "_v", "_c"))
    out = base.join(medians, "_gk", "left")
    return out.select(*group_cols, F.col("listings").cast("bigint"), "mean_price",
                      F.col("median").alias("median_price"), "mean_discount")
