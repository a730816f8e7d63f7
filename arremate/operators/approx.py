"""Approximate statistics for very large archives.

Each uses a bounded-memory sketch aggregated map-side (quantile summaries for
``percentile_approx``, HyperLogLog++ for ``approx_count_distinct``), so a
state holding a third of all rows costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.functions.text import strip_space

# Quantile sketch accuracy: the rank error is at most n / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation requested from HyperLogLog++.
DISTINCT_RSD = 0.01
DECILES = tuple(k / 10.0 for k in range(1, 10))


def approx_median_price_by_state(rows: DataFrame) -> DataFrame:
    """Per state as stored: count of prices and an approximate median price."""
    per = rows.groupBy("uf").agg(
        F.count("preco").alias("prices"),
        F.percentile_approx("preco", 0.5, ACCURACY).alias("approx_median"))
    return per.where(F.col("prices") > 0).select(
        "uf", F.col("prices").cast("bigint"), F.col("approx_median").cast("double"))


def approx_distinct_assets_by_state(rows: DataFrame) -> DataFrame:
    """Per trimmed state: approximate number of distinct assets ever listed."""
    return rows.groupBy(strip_space(F.col("uf")).alias("uf")).agg(
        F.approx_count_distinct(S.KEY, DISTINCT_RSD).cast("bigint").alias("assets"))


def approx_discount_deciles(latest: DataFrame) -> DataFrame:
    """Per sale stage: approximate deciles of discount."""
    per = latest.groupBy("modalidade").agg(
        F.count("desconto").alias("_n"),
        F.percentile_approx("desconto", list(DECILES), ACCURACY).alias("_q"))
    return per.where(F.col("_n") > 0).select(
        "modalidade", F.posexplode("_q").alias("_i", "decile_value")
    ).select("modalidade", ((F.col("_i") + 1) / F.lit(10.0)).alias("q"),
             F.col("decile_value").cast("double"))
