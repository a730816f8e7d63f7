"""Structured Streaming: apply snapshots to the change log as they are committed.

The stream reads the store's commit log, a folder of small JSON entries, as a
file source. An entry names one finished, dated snapshot folder, so every
micro-batch hands over whole runs and never part of one. ``foreachBatch``
reads the named folders and applies their runs with ``ListingStore.apply_runs``:
in time order, skipping runs already applied. A run older than one applied is
recorded as rejected, and the stream goes on. Progress lives in the stream checkpoint and the store's own
commit log; a batch replayed after a stop therefore changes nothing, and a
stop between the two leaves the next batch to finish the work.

Per-asset state is the change log itself and never expires: an asset may
come back after any gap, so no watermark applies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arremate import schema as S
from arremate.sources.store import COMMIT_SCHEMA, ListingStore


def snapshot_commits(spark: SparkSession, landing: ListingStore,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of snapshot commit entries of ``landing``."""
    reader = spark.readStream.schema(COMMIT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing._commit_dir()).where(F.col("kind") == "snapshot")


def apply_committed_snapshots(target: ListingStore,
                              side_outputs: dict[str, Callable] | None = None
                              ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function applying the snapshot folders named in a batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        entries = sorted(batch.select("observed_date", "snapshot_path").collect())
        if not entries:
            return
        rows = target.spark.read.schema(S.SNAPSHOT_SCHEMA).parquet(
            *[e.snapshot_path for e in entries])
        target.apply_runs(rows, side_outputs=side_outputs, set_stale_aside=True)

    return process


def start_history_stream(spark: SparkSession, landing: ListingStore, target: ListingStore,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         side_outputs: dict[str, Callable] | None = None) -> StreamingQuery:
    """Start applying ``landing``'s committed snapshots to ``target``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and picks up each new commit.
    """
    writer = (snapshot_commits(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(apply_committed_snapshots(target, side_outputs))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()
