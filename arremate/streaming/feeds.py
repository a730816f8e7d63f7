"""Structured Streaming: ingest downloaded feed files as they land.

The source is a landing folder of manifest rows with bodies (the columns of
``feed_files``), read in arrival order. Each micro-batch is first appended to
an archive in the store, partitioned by run (so nothing is lost if the job
stops), then every run the batch touches is ingested again from all archived
files of that run and its snapshot is rewritten. A file that lands days late therefore still changes
its own run, and deduplication keeps choosing by source order, chunk and
record number, never by arrival. A replayed batch archives copies of the
same manifest rows, which the ingest counts once, so the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from arremate.sources.store import ListingStore


def archive_and_ingest(store: ListingStore, sources: DataFrame,
                       ingest: Callable[[DataFrame, DataFrame, ListingStore], DataFrame]
                       ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: archive the batch, re-ingest the runs it touches."""

    archive = f"{store.root}/feeds"

    def process(batch: DataFrame, batch_id: int) -> None:
        # One archive partitioned by run (epoch microseconds, independent of
        # the session time zone): appending a batch adds files to its runs'
        # folders, and re-reading a run prunes every other folder. A batch
        # replayed after a stop only appends copies, which ingest counts once.
        touched = [r[0] for r in batch.select(F.unix_micros("run_at")).distinct().collect()]
        if not touched:
            return
        (batch.withColumn("_run_us", F.unix_micros("run_at"))
         .write.mode("append").partitionBy("_run_us").parquet(archive))
        runs = (store.spark.read.parquet(archive)
                .where(F.col("_run_us").isin(*touched)).drop("_run_us"))
        ingest(runs, sources, store)

    return process


def start_feed_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                      sources: DataFrame, store: ListingStore, checkpoint: str,
                      ingest: Callable[[DataFrame, DataFrame, ListingStore], DataFrame],
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing_dir).writeStream
              .foreachBatch(archive_and_ingest(store, sources, ingest))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()
