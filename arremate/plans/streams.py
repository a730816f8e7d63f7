"""Streaming jobs as ``(spark, data_dir)`` queries.

Each lands the archived input of ``data_dir`` in a landing area below the
shared folder, in several commits, then runs the stream over it until
everything has been processed (``availableNow``) and returns what the
stream wrote. The same functions in ``arremate.streaming`` run continuously
on a real landing area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators.browse import ALERT_COLUMNS, run_price_alerts
from arremate.plans.history import open_store
from arremate.plans.ingest import ingest_runs
from arremate.session import fresh_dir
from arremate.sources import tables
from arremate.sources.store import ListingStore, run_label, run_time
from arremate.streaming.feeds import start_feed_stream
from arremate.streaming.history import start_history_stream

# Runs landed per commit when replaying an archive through a stream.
RUNS_PER_LANDING = 16
# Fetch days that land together when replaying feed files.
FEED_DAYS_PER_LANDING = 3


def land_snapshots(spark: SparkSession, snapshots: DataFrame,
                   runs_per_commit: int = RUNS_PER_LANDING) -> ListingStore:
    """A landing store holding ``snapshots``, committed a few runs at a time in run order."""
    landing = ListingStore(spark, fresh_dir(spark, "landing"))
    labels = sorted(r[0] for r in snapshots.select(run_label(F.col("observed_at")))
                    .distinct().collect())
    for i in range(0, len(labels), runs_per_commit):
        chunk = [run_time(x) for x in labels[i:i + runs_per_commit]]
        landing.write_snapshots(snapshots.where(F.col("observed_at").isin(*chunk)),
                                every_run=True)
    return landing


def _run_history_stream(spark: SparkSession, data_dir: str, side_outputs=None) -> ListingStore:
    landing = land_snapshots(spark, tables.snapshots(spark, data_dir))
    target = open_store(spark, data_dir)
    query = start_history_stream(spark, landing, target, fresh_dir(spark, "checkpoint"),
                                 max_files_per_trigger=1, side_outputs=side_outputs)
    query.awaitTermination()
    return target


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows appended by streaming every archived run into the stored log."""
    return _run_history_stream(spark, data_dir).appended_log()


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts emitted per saved search while streaming the archived runs."""
    specs = tables.search_specs(spark, data_dir)
    target = _run_history_stream(
        spark, data_dir,
        side_outputs={"alerts": lambda rows, state: run_price_alerts(rows, state, specs)})
    alerts = target.outputs("alerts")
    if alerts is None:
        return spark.createDataFrame([], "spec_id bigint, numero_imovel string, "
                                     "observed_at timestamp_ntz, old_price double, "
                                     "new_price double")
    return alerts.select(*ALERT_COLUMNS)


def landings(feed_files: DataFrame, days: int = FEED_DAYS_PER_LANDING) -> list[DataFrame]:
    """``feed_files`` in the order of arrival, a few fetch days at a time."""
    fetched = F.unix_micros("fetched_at")
    spans = sorted(tuple(r) for r in feed_files.groupBy(F.to_date("fetched_at").alias("_day")).agg(
        F.min(fetched).alias("_from"), F.max(fetched).alias("_to")).select("_from", "_to").collect())
    groups = [spans[i:i + days] for i in range(0, len(spans), days)]
    # Times as literals let the scan skip the bodies of other days.
    return [feed_files.where(F.col("fetched_at").between(*[F.timestamp_micros(F.lit(t)) for t in (g[0][0], g[-1][1])]))
            for g in groups]


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots kept current by streaming the feed files in arrival order.

    The stream is taken up again from its saved progress after each landing and gets that
    landing as one batch. So a run is ingested once for each landing that holds files of
    it, however many data files the landing was written in.
    """
    feed_files = tables.feed_files(spark, data_dir)
    store = ListingStore(spark, fresh_dir(spark, "store"))
    landing, checkpoint = fresh_dir(spark, "feed-landing"), fresh_dir(spark, "checkpoint")
    for landed in landings(feed_files):
        landed.write.mode("append").parquet(landing)
        start_feed_stream(
            spark, landing, feed_files.schema, tables.feed_sources(spark, data_dir), store, checkpoint,
            ingest=lambda ff, src, st: ingest_runs(
                spark, ff, src, st, fail_on_empty=False, every_run=True)).awaitTermination()
    return store.snapshots(every_run=True).select(*S.SNAPSHOT_COLUMNS)
