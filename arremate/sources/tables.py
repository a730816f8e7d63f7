"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name: ``feed_files``,
``feed_sources``, ``search_specs``, ``snapshots``, ``price_history`` and
``asset_meta``. Archived tables are read with explicit schemas so that a typo
in a column name fails at planning time, and reads stay lazy: Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arremate import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def missing_numbers_as_null(df: DataFrame, columns) -> DataFrame:
    """A floating NaN in money or discount means "missing": make it null.

    Null-safe equality treats NaN and null as different values, so change
    detection would otherwise log a change between two missing prices.
    """
    return df.select(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)
                       if c in S.DOUBLE_COLUMNS else F.col(c) for c in columns])


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived snapshots: one row per asset per run (copies possible)."""
    return missing_numbers_as_null(read_table(spark, data_dir, "snapshots"),
                                    S.SNAPSHOT_COLUMNS)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored change log, as delivered (copies possible)."""
    return missing_numbers_as_null(read_table(spark, data_dir, "price_history"),
                                    S.LOG_COLUMNS)


def asset_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored asset registry."""
    return read_table(spark, data_dir, "asset_meta").select(*S.REGISTRY_COLUMNS)


def feed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources (states) in fetch order, with their region."""
    return read_table(spark, data_dir, "feed_sources").select(
        "source", F.col("source_ord").cast("int").alias("source_ord"), "region")


def search_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved listing filters."""
    return read_table(spark, data_dir, "search_specs")


def feed_files(spark: SparkSession, data_dir: str, supplements: bool = False) -> DataFrame:
    """The download manifest with file bodies; with ``supplements``, also the lists that followed later."""
    names = ["feed_files", *["feed_supplements"] * supplements]
    return spark.read.parquet(*[table_path(data_dir, name) for name in names])
