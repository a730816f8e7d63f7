"""Change-log and registry jobs, as ``(spark, data_dir)`` queries and store jobs.

The daily history job applies the newest snapshot to the change log and the
registry (``update_history``); catching up on many archived runs works out their
changes in one pass and commits them one by one (``replay_history_daily``).
Jobs that write use a ``ListingStore`` below the session's shared folder
(``spark.checkpoint.dir``) that starts from the stored log and registry of
``data_dir`` without modifying them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators import history as H
from arremate.operators import snapshots as snap
from arremate.operators.periods import add_run, listing_periods
from arremate.session import fresh_dir
from arremate.sources import tables
from arremate.sources.store import RUNS_PER_PASS, ListingStore


def open_store(spark: SparkSession, data_dir: str, root: str | None = None) -> ListingStore:
    """A store seeded with ``data_dir``'s change log and registry."""
    return ListingStore(
        spark, root or fresh_dir(spark, "store"),
        base_log=tables.table_path(data_dir, "price_history"),
        base_registry=tables.table_path(data_dir, "asset_meta"))


def catch_up(store: ListingStore, snapshots: DataFrame, runs_per_pass: int = RUNS_PER_PASS) -> DataFrame:
    """Apply every run of ``snapshots`` not yet in the store, oldest first.

    Each run gets its own log rows, registry version and commit, so a stop part-way
    resumes at the first run not yet committed. Returns the log rows appended by this call.
    """
    return store.apply_runs(snapshots, runs_per_pass=runs_per_pass)


# ------------------------------------------------------------------ queries

def last_known_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest logged values of every asset in the change log."""
    return H.last_known_state(tables.price_history(spark, data_dir))


def attach_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset of the newest run with its last logged values and a ``seen`` marker."""
    latest = snap.latest_snapshot(tables.snapshots(spark, data_dir), S.TRACKED)
    state = H.last_known_state(tables.price_history(spark, data_dir))
    return H.attach_previous(latest.select(S.KEY, *S.TRACKED), state)


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets of the newest run that are new to the log or changed, with the changed fields."""
    latest = snap.latest_snapshot(tables.snapshots(spark, data_dir), S.LOG_COLUMNS)
    changes = H.detect_changes(latest, tables.price_history(spark, data_dir))
    return changes.select(S.KEY, "observed_at", "kind", "changed_fields")


def update_history(spark: SparkSession, data_dir: str, store_root: str | None = None
                   ) -> DataFrame:
    """Apply the newest archived snapshot to a store; return the log rows appended."""
    store = open_store(spark, data_dir, store_root)
    latest = snap.latest_snapshot(tables.snapshots(spark, data_dir))
    return store.apply_runs(latest)


def append_history(spark: SparkSession, data_dir: str, store_root: str | None = None
                   ) -> DataFrame:
    """The whole change log after the newest run is applied, each row once."""
    store = open_store(spark, data_dir, store_root)
    store.apply_runs(snap.latest_snapshot(tables.snapshots(spark, data_dir)))
    return H.distinct_log(store.log())


def upsert_assets(spark: SparkSession, data_dir: str, store_root: str | None = None
                  ) -> DataFrame:
    """The registry version written after the newest run is applied."""
    store = open_store(spark, data_dir, store_root)
    store.apply_runs(snap.latest_snapshot(tables.snapshots(spark, data_dir)))
    return store.registry()


def rebuild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log of the archived period from the snapshots alone."""
    rows = snap.distinct_rows(tables.snapshots(spark, data_dir), S.LOG_COLUMNS)
    return H.changes_in_sequence(rows)


def replay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that applying every archived run to the stored log appends (pure)."""
    rows = snap.distinct_rows(tables.snapshots(spark, data_dir), S.LOG_COLUMNS)
    state = H.last_known_state(tables.price_history(spark, data_dir))
    return H.changes_in_sequence(rows, state)


def replay_history_daily(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Bring a store up to date with every archived run; return the rows appended."""
    return catch_up(open_store(spark, data_dir, store_root), tables.snapshots(spark, data_dir))


def replay_registry(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the registry as it stood after every archived run; return the newest version."""
    store = open_store(spark, data_dir, store_root)
    catch_up(store, tables.snapshots(spark, data_dir))
    return store.registry()


def registry_as_of(spark: SparkSession, data_dir: str, day: str = "2026-01-02", store_root: str | None = None) -> DataFrame:
    """The registry as it stood on ``day``, read from the version kept for that day's newest run."""
    store = open_store(spark, data_dir, store_root)
    catch_up(store, tables.snapshots(spark, data_dir))
    return store.registry(day)


def registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after every archived run, worked out without writing anything."""
    rows = snap.distinct_rows(tables.snapshots(spark, data_dir), [
        S.KEY, "observed_at", "observed_date", *S.REGISTRY_ATTRS])
    return H.upsert_many(tables.asset_meta(spark, data_dir), rows)


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log without copies and without rows repeating the previous values."""
    return H.compact_history(tables.price_history(spark, data_dir))


def state_as_of(spark: SparkSession, data_dir: str, day: str = "2025-09-30") -> DataFrame:
    """Each asset's logged values as they stood on ``day``."""
    return H.state_as_of(tables.price_history(spark, data_dir), day)


def full_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored log rows (each once) plus those the archived runs append."""
    stored = H.distinct_log(tables.price_history(spark, data_dir))
    return stored.unionByName(replay_rows(spark, data_dir))


def archive_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive as periods of unchanged listings, add its newest run to them, and return them."""
    snapshots = tables.read_table(spark, data_dir, "snapshots")
    newest, root = snap.newest_run_time(snapshots), fresh_dir(spark, "periods")
    earlier = listing_periods(snapshots.where(F.col("observed_at") < newest))
    earlier.write.parquet(f"{root}/before")
    stored = spark.read.schema(earlier.schema).parquet(f"{root}/before")
    add_run(stored, snapshots.where(F.col("observed_at") == newest)).write.parquet(f"{root}/after")
    return spark.read.schema(earlier.schema).parquet(f"{root}/after")
