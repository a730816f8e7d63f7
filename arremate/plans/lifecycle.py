"""Lifecycle, quality and market questions over the log and the archive, as
``(spark, data_dir)`` queries.

The full log these read is the stored change log plus the rows that the
archived runs append to it (see ``plans.history.full_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arremate import schema as S
from arremate.operators import approx as A
from arremate.operators import browse as B
from arremate.operators import lifecycle as L
from arremate.operators import quality as Q
from arremate.operators import snapshots as snap
from arremate.plans.history import full_log
from arremate.sources import tables


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged change of sale stage, with the stage before and after."""
    return L.stage_transitions(full_log(spark, data_dir))


def first_entered_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each asset first became a direct sale, and from which stage."""
    return L.first_entered_stage(full_log(spark, data_dir))


def price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fall in asking price, against the previous and the first logged price."""
    return L.price_drops(full_log(spark, data_dir))


def appraisal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of appraised value, with old and new value."""
    return L.appraisal_revisions(full_log(spark, data_dir))


def stage_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often assets move from each stage to each other stage."""
    return L.stage_transition_matrix(stage_transitions(spark, data_dir))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stint of an asset in one stage and the runs until the next one began."""
    runs = (tables.price_history(spark, data_dir).select("observed_at")
            .unionByName(tables.snapshots(spark, data_dir).select("observed_at")))
    return L.stage_durations(full_log(spark, data_dir), runs)


def asset_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: first and last date, runs listed and missed, first and last stage."""
    return L.asset_lifespans(tables.snapshots(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two newest runs compared asset by asset on the tracked fields."""
    previous, newest = snap.newest_two_runs(tables.snapshots(spark, data_dir))
    return L.snapshot_diff(previous, newest)


def delisted_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets absent from the newest run, their last sighting and a source-outage flag."""
    return L.delisted_assets(tables.snapshots(spark, data_dir),
                             tables.asset_meta(spark, data_dir))


def new_listings_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: new assets, assets returning after an absence, assets gone."""
    return L.new_listings_per_run(tables.snapshots(spark, data_dir),
                                  tables.price_history(spark, data_dir),
                                  tables.asset_meta(spark, data_dir))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per state in every run against the run before, to expose failed sources."""
    return Q.source_coverage(tables.snapshots(spark, data_dir),
                             tables.feed_sources(spark, data_dir)) \
        .select("observed_at", "source", "row_count", "prev_row_count", "missing")


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, repeated rows and keys, null prices, the word nan, missing states."""
    return Q.validate_snapshots(tables.snapshots(spark, data_dir),
                                tables.feed_sources(spark, data_dir))


def history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets where the stored log and registry disagree or the log holds repeats."""
    return Q.history_consistency(tables.price_history(spark, data_dir),
                                 tables.asset_meta(spark, data_dir))


def clean_archived_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived snapshots with the word 'nan' turned into null, each row once."""
    return Q.clean_archived_text(tables.snapshots(spark, data_dir))


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved search, listings of the newest run cheaper than at their previous run."""
    return B.price_drop_alerts(tables.snapshots(spark, data_dir),
                               tables.search_specs(spark, data_dir))


def approx_median_price_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median asking price per state over the whole archive."""
    return A.approx_median_price_by_state(snap.distinct_rows(
        tables.snapshots(spark, data_dir), [S.KEY, "observed_at", "uf", "preco"]))


def approx_distinct_assets_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct assets ever listed per state."""
    return A.approx_distinct_assets_by_state(tables.snapshots(spark, data_dir))


def approx_discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate discount deciles per sale stage in the latest snapshot."""
    return A.approx_discount_deciles(
        snap.latest_snapshot(tables.snapshots(spark, data_dir), ["modalidade", "desconto"]))


def _listed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from arremate.operators.history import distinct_log
    latest = snap.latest_snapshot(tables.snapshots(spark, data_dir), []).select(S.KEY)
    log = distinct_log(tables.price_history(spark, data_dir)).join(latest, S.KEY, "left_semi")
    w = Window.partitionBy(S.KEY).orderBy("observed_at")
    return log.select(S.KEY, F.row_number().over(w).cast("int").alias("seq"), "observed_at",
                      "observed_date", "preco", "valor_avaliacao", "desconto", "modalidade")


def asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log of every currently listed asset, numbered in time order."""
    return _listed_log(spark, data_dir).drop("observed_at")


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and appraisal of every listed asset at its logged change points."""
    return _listed_log(spark, data_dir).select(
        S.KEY, "observed_at", "observed_date", "preco", "valor_avaliacao")
