"""Ingest jobs and queries: downloaded feed files to snapshots, as ``(spark, data_dir)``.

``ingest_runs`` is the job: it parses every accepted file once, writes the
parsed records to a staging folder below the store (cutting the lineage and
surviving lost executors), then derives from that table the snapshot rows,
the quarantined records and the ingest report. The store keeps the last two
with each run and publishes the snapshots. The named queries expose each stage of the same plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.functions.clock import brasilia_wall_clock
from arremate.operators import ingest as I
from arremate.operators import snapshots as snap
from arremate.operators.large_files import large_file_snapshots
from arremate.plans.history import catch_up, open_store
from arremate.session import fresh_dir
from arremate.sources import tables
from arremate.sources.store import FOLDER_FORMAT, ListingStore, run_folder, run_label

# Chunks from this number on are lists that a source published after its main file.
FIRST_SUPPLEMENT = 100


@dataclass
class FeedStages:
    """The lazy stages of one ingest plan over a manifest and its sources."""

    feed_files: DataFrame
    sources: DataFrame

    def __post_init__(self):
        self.accepted = I.accepted_downloads(self.feed_files, self.sources)
        self.files = I.file_bodies(I.accepted_content(self.feed_files, self.accepted))
        self.records = I.feed_records(self.files)
        self.keyed = I.keyed_records(self.records)
        self.first = I.first_per_asset(self.keyed)

    def snapshot_rows(self) -> DataFrame:
        return I.snapshot_rows(self.first)

    def report(self) -> DataFrame:
        return I.ingest_report(self.feed_files, self.sources, self.files)

    def quarantine(self) -> DataFrame:
        return I.quarantine(self.records, self.keyed)


def stages(spark: SparkSession, data_dir: str) -> FeedStages:
    """The lazy ingest stages over the feed tables of ``data_dir``."""
    return FeedStages(tables.feed_files(spark, data_dir), tables.feed_sources(spark, data_dir))


class EmptyRunError(RuntimeError):
    """Every offered run yielded no snapshot row; nothing was published."""


REPORT = ("run_at timestamp, source string, chunk int, status string, fetch_id bigint, attempts int, "
          "kept_rows bigint, records bigint")
QUARANTINE = "run_at timestamp, source string, chunk int, fetch_id bigint, record_no int, reason string, raw string"


def ingest_runs(spark: SparkSession, feed_files: DataFrame, sources: DataFrame,
                store: ListingStore, fail_on_empty: bool = True, every_run: bool = False,
                utf8: bool = False, prefer: tuple[Column, ...] = ()) -> DataFrame:
    """Ingest every run of ``feed_files`` into ``store``; return the snapshot rows.

    The store keeps the newest run of each date, or all with ``every_run``. It also keeps
    the report and the quarantined records of each run (``ingest_output``) and whether the
    run succeeded (``ingest_outcomes``): a run that yields no row has failed and is not
    published, the others are. If no run yields a row the job fails, unless
    ``fail_on_empty`` is off.

    With ``utf8``, files in UTF-8 are read as such. ``prefer`` names what decides between
    records of one asset before the order of sources does (see ``first_per_asset``).
    """
    staging = store._new_dir("staging")
    accepted = I.accepted_downloads(feed_files, sources)
    # Parse once: the per-file table (records nested, body dropped) is written
    # and every output reads it back.
    I.file_bodies(I.accepted_content(feed_files, accepted), utf8).drop("body_text").write.parquet(f"{staging}/files")
    files = spark.read.parquet(f"{staging}/files")
    records = I.feed_records(files)
    keyed = I.keyed_records(records)
    I.snapshot_rows(I.first_per_asset(keyed, *prefer)).write.parquet(f"{staging}/snapshots")
    written = spark.read.schema(S.SNAPSHOT_SCHEMA).parquet(f"{staging}/snapshots")
    run = run_folder(brasilia_wall_clock(F.col("run_at")))
    filled = {r[0] for r in written.select(run_label("observed_at")).distinct().collect()}
    offered = {r[0] for r in I.stamp_runs(feed_files).select(run_label("observed_at")).collect()}
    store.record_ingest({r: r in filled for r in offered}, {
        "report": I.ingest_report(feed_files, sources, files).withColumn("_run", run),
        "quarantine": I.quarantine(records, keyed, *prefer).withColumn("_run", run)})
    if filled:
        store.write_snapshots(written, every_run=every_run)
    elif fail_on_empty:
        raise EmptyRunError("no run yielded a snapshot row; nothing was published")
    return written


def ingest_large_lists(spark: SparkSession, folder: str, store_root: str) -> DataFrame:
    """Ingest list files that hold all states at once, one per run in a folder ``run=<yyyyMMdd-HHmmss-SSSSSS>``.

    Each file is read in as many parts as its size asks for. Returns the stored snapshots.
    """
    store = ListingStore(spark, store_root)
    store.write_snapshots(large_file_snapshots(spark, folder, FOLDER_FORMAT), every_run=True)
    return store.snapshots(every_run=True)


# ------------------------------------------------------------------ queries

def scan_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, source and chunk: the accepted download."""
    return stages(spark, data_dir).accepted


def decode_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted body decoded to text (Windows-1252, or Latin-1 throughout)."""
    return stages(spark, data_dir).files.select("fetch_id", "body_text")


def locate_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header line of each accepted file among its first 15 lines."""
    return stages(spark, data_dir).files.select("fetch_id", "header_line", "found")


def parse_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data records of each accepted file as text fields, padded to the header."""
    return stages(spark, data_dir).records.where(~F.col("too_many")) \
        .select("fetch_id", F.col("record_no").cast("int"), "fields")


def canonicalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header label with its canonical column and the file's rejection flag."""
    files = stages(spark, data_dir).files
    return files.select("fetch_id", "rejected", F.posexplode(
        F.arrays_zip("labels", "canonical")).alias("_i", "_z")).select(
        "fetch_id", (F.col("_i") + 1).cast("int").alias("position"),
        F.col("_z.labels").alias("label"), F.col("_z.canonical").alias("canonical"),
        "rejected")


def require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a usable, trimmed asset number."""
    return stages(spark, data_dir).keyed.select(
        "fetch_id", F.col("record_no").cast("int"), S.KEY)


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and appraisal text of keyed records parsed into numbers."""
    return I.money_values(stages(spark, data_dir).keyed).withColumn("record_no", F.col("record_no").cast("int"))


def normalize_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount text of keyed records parsed into percentage points."""
    keyed = stages(spark, data_dir).keyed
    return keyed.where(F.col("pos_desconto") > 0).select(
        "fetch_id", F.col("record_no").cast("int"),
        F.get(F.col("fields"), F.col("pos_desconto") - 1).alias("raw"), "desconto")


def backfill_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of each keyed record, filled from the source when a file lacks it."""
    return stages(spark, data_dir).keyed.select(
        "fetch_id", F.col("record_no").cast("int"), "uf")


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six descriptive text fields of keyed records, trimmed."""
    return stages(spark, data_dir).keyed.select(
        "fetch_id", F.col("record_no").cast("int"), "cidade", "bairro", "endereco",
        "modalidade", "link", "descricao")


def stamp_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation time and date of each run in Brasilia wall-clock time."""
    return I.stamp_runs(tables.feed_files(spark, data_dir))


def project_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed records shaped into the 13 snapshot columns."""
    return I.project_snapshot(stages(spark, data_dir).keyed) \
        .withColumn("record_no", F.col("record_no").cast("int"))


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All keyed records of all runs with the order that decides duplicates."""
    return I.union_feeds(stages(spark, data_dir).keyed) \
        .withColumn("record_no", F.col("record_no").cast("int"))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record kept per asset and run, and how many copies there were."""
    return stages(spark, data_dir).first.select(
        S.KEY, "observed_at", "fetch_id", F.col("record_no").cast("int"),
        F.col("copies").cast("bigint"))


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets listed more than once in a run, with sources and winner."""
    return I.cross_source_duplicates(stages(spark, data_dir).keyed)


def quarantine_feed_rows(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Data records that give no snapshot row, with the reason, as kept beside the snapshots."""
    store = ListingStore(spark, store_root or fresh_dir(spark, "store"))
    ingest_runs(spark, tables.feed_files(spark, data_dir), tables.feed_sources(spark, data_dir), store, fail_on_empty=False)
    return store.ingest_output("quarantine", QUARANTINE)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, source and chunk: failed, rejected, or how many keyed rows."""
    return stages(spark, data_dir).report().drop("records")


def run_outcomes(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """What became of every file and record of each run, later lists included, read from what the store kept."""
    store = ListingStore(spark, store_root or fresh_dir(spark, "store"))
    ingest_runs(spark, tables.feed_files(spark, data_dir, supplements=True), tables.feed_sources(spark, data_dir),
                store, fail_on_empty=False)
    return outcomes_of(store)


def outcomes_of(store: ListingStore) -> DataFrame:
    """Per run, source and chunk of a store's ingests: the download, and its records by what became of them."""
    reasons = ("file_rejected", "too_many_fields", "no_key", "duplicate")
    left_out = store.ingest_output("quarantine", QUARANTINE).groupBy("fetch_id").agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    ok = [r for r, outcome in store.ingest_outcomes().items() if outcome == "ok"]
    counts = [F.coalesce(r, F.lit(0)).alias(r) for r in reasons]
    return (store.ingest_output("report", REPORT)
            .where((F.col("chunk") < FIRST_SUPPLEMENT) | (F.col("attempts") > 0))
            .join(left_out, "fetch_id", "left")
            .select("run_at", "source", "chunk", "status", "attempts", "fetch_id", "records", *counts,
                    run_label(brasilia_wall_clock(F.col("run_at"))).isin(*ok).alias("run_ok"))
            .withColumn("published", F.col("records") - sum((F.col(r) for r in reasons), F.lit(0)))
            .select("run_at", "source", "chunk", "status", "attempts", "fetch_id", "records", "published", *reasons, "run_ok"))


def reprocess_feeds(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest all runs again with later lists, UTF-8 read as such and the highest discount winning; return what changes."""
    root = store_root or fresh_dir(spark, "store")
    sources = tables.feed_sources(spark, data_dir)
    old = ingest_runs(spark, tables.feed_files(spark, data_dir), sources, ListingStore(spark, f"{root}/before"),
                      fail_on_empty=False)
    new = ingest_runs(spark, tables.feed_files(spark, data_dir, supplements=True), sources,
                      ListingStore(spark, f"{root}/after"), fail_on_empty=False, utf8=True, prefer=(-F.col("desconto"),))
    return I.compare_snapshots(old, new)


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose header labels differ from the same source's previous file."""
    return I.header_drift(stages(spark, data_dir).files)


def ingest_feed_snapshots(spark: SparkSession, data_dir: str, store_root: str | None = None
                          ) -> DataFrame:
    """Ingest every landed run into a store; return one row per asset per run."""
    store = ListingStore(spark, store_root or fresh_dir(spark, "store"))
    return ingest_runs(spark, tables.feed_files(spark, data_dir),
                       tables.feed_sources(spark, data_dir), store)


def write_snapshot(spark: SparkSession, data_dir: str, store_root: str | None = None
                   ) -> DataFrame:
    """Store the archived runs by date in a store and read the stored table back."""
    store = ListingStore(spark, store_root or fresh_dir(spark, "store"))
    store.write_snapshots(tables.snapshots(spark, data_dir))
    return store.snapshots()


def daily_run(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Catch up on archived runs, ingest the landed runs and apply them.

    Returns the log rows appended for the landed runs.
    """
    store = open_store(spark, data_dir, store_root)
    catch_up(store, tables.snapshots(spark, data_dir))
    landed = ingest_runs(spark, tables.feed_files(spark, data_dir),
                         tables.feed_sources(spark, data_dir), store)
    return store.apply_runs(landed)


def late_file_corrections(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Log the runs with the files that were there in time, then correct the log for files and lists that came later.

    Only runs with late files are parsed again. Returns the corrections made to the
    stored log; a rerun on the same store makes and returns none.
    """
    store = open_store(spark, data_dir, store_root)
    sources, files = tables.feed_sources(spark, data_dir), tables.feed_files(spark, data_dir)
    punctual = I.in_time(files)
    catch_up(store, tables.snapshots(spark, data_dir))
    if not store.ingest_outcomes():
        ingest_runs(spark, punctual, sources, store, fail_on_empty=False, every_run=True)
        store.apply_runs(store.snapshots(every_run=True))
    return correct_late_files(store, tables.feed_files(spark, data_dir, supplements=True), punctual, sources)


def correct_late_files(store: ListingStore, files: DataFrame, known: DataFrame, sources: DataFrame) -> DataFrame:
    """Ingest the runs again that ``files`` holds more downloads of than ``known``, and correct the log from the first on."""
    late_runs = files.join(known.select("fetch_id"), "fetch_id", "left_anti").select(F.col("run_at").alias("_run")).distinct()
    first = late_runs.agg(F.min(run_label(brasilia_wall_clock(F.col("_run"))))).first()[0]
    if first is None:
        return store.correct_runs(store.snapshots().limit(0), "9999")
    ingest_runs(store.spark, files.join(late_runs, F.col("run_at") == F.col("_run"), "left_semi"), sources, store, fail_on_empty=False, every_run=True)
    failed = [r for r, outcome in store.ingest_outcomes().items() if outcome == "failed"]
    return store.correct_runs(store.snapshots(every_run=True).where(~run_label(F.col("observed_at")).isin(*failed)), first)


def published_snapshot(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish the newest archived run as a store's latest snapshot and read it back; no rows without a run."""
    store = ListingStore(spark, store_root or fresh_dir(spark, "store"))
    newest = snap.latest_snapshot(tables.snapshots(spark, data_dir))
    return store.latest_snapshot() if store.write_snapshots(newest) else newest


def latest_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest run among the landed feed files, as a snapshot."""
    return snap.latest_snapshot(stages(spark, data_dir).snapshot_rows())
