"""Versioned Parquet store for snapshots, the change log and the asset registry.

No table format with transactions is assumed, so every write goes to a new
folder and becomes visible only through an entry appended to a small commit
log (``_commits``, JSON). Readers follow committed entries only, so they see
a table either before or after a write, never half of it; a job that stops
between writes leaves unreferenced folders behind and its rerun simply
writes new ones. Nothing is ever deleted or overwritten.

Layout below ``root``::

    snapshots/<write id>/_part=<date or run>/part-*.parquet  one folder per date
    log/<write id>/_run=<run>/part-*.parquet              log rows of one applied run
    registry/<write id>/_run=<run>/part-*.parquet         the registry after that run
    state/<write id>/part-*.parquet                       last logged values per asset
    ingest/<write id>/<report or quarantine>/_run=<run>/  what became of a run's files
    _commits/part-*.json                                  commit entries

The store may start from an existing change log and registry (``base_log``,
``base_registry``): these are read, never written. A single writer is
assumed; concurrent writers need an external lock.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arremate.sources.tables import missing_numbers_as_null
from arremate import schema as S
from arremate.operators import history as H

_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
FOLDER_FORMAT = "yyyyMMdd-HHmmss-SSSSSS"

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("runs", T.ArrayType(T.StringType())),
    T.StructField("observed_date", T.StringType()),
    T.StructField("log_path", T.StringType()),
    T.StructField("registry_path", T.StringType()),
    T.StructField("snapshot_path", T.StringType()),
    T.StructField("outputs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("state_path", T.StringType()),
    T.StructField("status", T.StringType()),
])

# Runs whose changes are worked out together. Each is committed by itself.
RUNS_PER_PASS = 64

STATE_SCHEMA = T.StructType([f for f in S.LOG_SCHEMA.fields if f.name != "observed_date"])


class StaleRunError(ValueError):
    """A run older than one already applied was offered to the store."""


def run_label(c) -> F.Column:
    """Run time as sortable text, independent of the session time zone."""
    return F.date_format(c, _TS_FORMAT)


def run_folder(c) -> F.Column:
    """Run time as the name of the folder that holds the run's rows."""
    return F.date_format(c, FOLDER_FORMAT)


def _folder_of(label: str) -> str:
    """The folder name for a run label: ``2026-01-02 08:00:00.000000`` is ``20260102-080000-000000``."""
    return label.replace("-", "").replace(":", "").replace(" ", "-").replace(".", "-")


def run_time(label: str) -> F.Column:
    return F.lit(label).cast("timestamp_ntz")


@dataclass
class ListingStore:
    spark: SparkSession
    root: str
    base_log: str | None = None
    base_registry: str | None = None
    _commit_cache: list | None = field(default=None, init=False, repr=False)
    _base_runs: set | None = field(default=None, init=False, repr=False)

    # ------------------------------------------------------------ commit log

    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def commits(self, kind: str | None = None) -> list:
        """Committed entries in commit order (a small control table).

        Read once per store object and refreshed by its own commits; a single
        writer is assumed.
        """
        if self._commit_cache is None:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).json(self._commit_dir()).collect()
            except AnalysisException:
                rows = []
            self._commit_cache = sorted(rows, key=lambda r: r.seq)
        return [c for c in self._commit_cache if kind is None or c.kind == kind]

    def _commit(self, entries: list[dict]) -> None:
        seq0 = time.time_ns()
        rows = [dict(e, seq=seq0 + i) for i, e in enumerate(entries)]
        full = [{f.name: r.get(f.name) for f in COMMIT_SCHEMA.fields} for r in rows]
        (self.spark.createDataFrame(full, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").json(self._commit_dir()))
        if self._commit_cache is not None:
            self._commit_cache += [Row(**r) for r in full]

    def _new_dir(self, kind: str) -> str:
        return f"{self.root}/{kind}/{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"

    # ------------------------------------------------------------- snapshots

    def write_snapshots(self, rows: DataFrame, every_run: bool = False) -> list[str]:
        """Store runs, one folder per date holding only that date's newest run.

        With ``every_run`` each run gets its own folder instead (a landing area
        for streams, where no run may be dropped). Returns the dates written.
        Rows are deduplicated per asset and run. Once everything is written, one commit makes the
        runs visible and, if the newest stored run is among them, publishes it as the latest snapshot.
        """
        target = self._new_dir("snapshots")
        self._by_folder(rows, every_run).write.partitionBy("_part").parquet(target, compression="zstd")
        per_part = (self.spark.read.parquet(target)
                    .select(F.col("_part").cast("string").alias("_part"), "observed_date", "observed_at").distinct()
                    .groupBy("_part")
                    .agg(F.date_format(F.max("observed_date"), "yyyy-MM-dd").alias("_d"),
                         F.array_sort(F.collect_set(run_label(F.col("observed_at"))))
                         .alias("_runs"))
                    .collect())
        entries = [{"kind": "snapshot", "observed_date": r._d, "runs": list(r._runs),
                    "snapshot_path": f"{target}/_part={r._part}"}
                   for r in sorted(per_part, key=lambda r: r._runs[0])]
        if entries:
            newest = max(entries, key=lambda e: e["runs"][-1])
            published = self.commits("latest")
            if not published or newest["runs"][-1] >= published[-1].runs[-1]:
                entries.append(dict(newest, kind="latest"))
            self._commit(entries)
        return sorted({e["observed_date"] for e in entries})

    @staticmethod
    def _by_folder(rows: DataFrame, every_run: bool) -> DataFrame:
        """The rows to store, each once, with their folder ``_part``, in the order in which they are written."""
        rows = rows.select(*S.SNAPSHOT_COLUMNS)
        if every_run:
            part = run_folder("observed_at")
        else:
            newest_per_date = F.broadcast(rows.groupBy("observed_date").agg(  # one row for each date
                F.max("observed_at").alias("observed_at")))
            rows = rows.join(newest_per_date, ["observed_date", "observed_at"], "left_semi")
            part = F.date_format("observed_date", "yyyy-MM-dd")
        # Range partitioning by (date, asset) spreads one run over many tasks
        # (a plain repartition by date would write a whole run from one task)
        # and leaves each file sorted by asset, so lookups skip row groups. Copies
        # of a row meet in one range and are dropped there: rows are moved once, and
        # no task keeps a whole input split to look for copies in it.
        return (rows.withColumn("_part", part).repartitionByRange("_part", S.KEY).distinct()
                .sortWithinPartitions("_part", S.KEY))

    def snapshot_paths(self, every_run: bool = False) -> list[str]:
        """Folders of the newest run of each date, or of every run, as last written."""
        newest: dict[str, tuple] = {}
        for c in self.commits("snapshot"):
            key, of = (max(c.runs), c.seq), max(c.runs) if every_run else c.observed_date
            if of not in newest or key > newest[of][0]:
                newest[of] = (key, c.snapshot_path)
        return [newest[d][1] for d in sorted(newest)]

    def snapshots(self, every_run: bool = False) -> DataFrame:
        """The stored snapshots: the newest run of each date, or every run that was stored."""
        paths = self.snapshot_paths(every_run)
        if not paths:
            return self.spark.createDataFrame([], S.SNAPSHOT_SCHEMA)
        return self.spark.read.schema(S.SNAPSHOT_SCHEMA).parquet(*paths)

    def latest_snapshot(self) -> DataFrame:
        """The published snapshot; raises when the store holds none."""
        published = self.commits("latest")
        if not published:
            raise FileNotFoundError(f"no snapshot published under {self.root}")
        return self.spark.read.schema(S.SNAPSHOT_SCHEMA).parquet(published[-1].snapshot_path)

    # ---------------------------------------------------------------- ingest

    def record_ingest(self, outcomes: dict[str, bool], outputs: dict[str, DataFrame]) -> None:
        """Keep what became of each run's files: ``outcomes`` tells for every run label whether it gave rows.

        ``outputs`` are tables with a column ``_run`` naming the run's folder, such as the ingest report.
        """
        paths = {}
        for name, df in outputs.items():
            paths[name] = f"{self._new_dir('ingest')}/{name}"
            df.write.partitionBy("_run").parquet(paths[name])
        self._commit([{"kind": "ingest", "runs": [run], "status": "ok" if ok else "failed", "outputs": paths}
                      for run, ok in sorted(outcomes.items())])

    def ingest_outcomes(self) -> dict[str, str]:
        """``ok`` or ``failed`` for every run label, as last ingested."""
        return {c.runs[0]: c.status for c in self.commits("ingest")}

    def ingest_output(self, name: str, schema: str) -> DataFrame:
        """A table kept by :meth:`record_ingest`, with the rows of every run as last ingested."""
        newest = {c.runs[0]: c.outputs[name] for c in self.commits("ingest") if name in c.outputs}
        out = self.spark.createDataFrame([], schema)
        for path in dict.fromkeys(newest.values()):
            folders = [_folder_of(run) for run, p in newest.items() if p == path]
            stored = self.spark.read.schema(f"{schema}, _run string").parquet(path)
            out = out.unionByName(stored.where(F.col("_run").isin(*folders)).drop("_run"))
        return out

    # ------------------------------------------------------- log and registry

    def log(self) -> DataFrame:
        """The change log: the base log plus the rows of every applied run."""
        return self._with_base(self.appended_log())

    def _with_base(self, appended: DataFrame) -> DataFrame:
        if not self.base_log:
            return appended
        return missing_numbers_as_null(self.spark.read.parquet(self.base_log), S.LOG_COLUMNS).unionByName(appended)

    def appended_log(self) -> DataFrame:
        """Log rows appended through this store (the base log excluded)."""
        return self._log_of(self._applied())

    def _applied(self, before: str | None = None) -> list:
        """The newest commit of every applied run, or of those earlier than ``before``, in run order."""
        newest = {c.runs[0]: c for c in self.commits("runs")}
        return [newest[r] for r in sorted(newest) if before is None or r < before]

    def registry(self, day: str | None = None, before: str | None = None) -> DataFrame:
        """The newest registry version, or the one after the newest run on or before ``day`` ('YYYY-MM-DD').

        With ``before``, only runs earlier than that run label count. Without any run it is the base registry.
        """
        versions = [c.registry_path for c in self._applied(before)
                    if c.registry_path and (day is None or c.observed_date <= day)]
        if versions:
            return self.spark.read.schema(S.REGISTRY_SCHEMA).parquet(versions[-1])
        if self.base_registry:
            return self.spark.read.parquet(self.base_registry).select(*S.REGISTRY_COLUMNS)
        return self.spark.createDataFrame([], S.REGISTRY_SCHEMA)

    def last_state(self, before: str | None = None) -> DataFrame:
        """Each asset's last logged values, or those before the run labelled ``before``.

        The last run of every pass stores this small table (one row per asset), so a
        daily run reads it instead of scanning the whole log. Log rows committed after
        it, by a pass that was stopped, are added; before the first commit it is
        derived from the base log.
        """
        runs = self._applied(before)
        stored = [i for i, c in enumerate(runs) if c.state_path]
        if not stored:
            return H.last_known_state(self._with_base(self._log_of(runs)))
        state = self.spark.read.schema(STATE_SCHEMA).parquet(runs[stored[-1]].state_path)
        later = [c for c in runs[stored[-1] + 1:] if c.log_path]
        if not later:
            return state
        return H.last_known_state(state.unionByName(self._log_of(later).drop("observed_date")))

    def _log_of(self, entries: list) -> DataFrame:
        """Log rows that the given commits made visible."""
        paths = [c.log_path for c in entries if c.log_path]
        if not paths:
            return self.spark.createDataFrame([], S.LOG_SCHEMA)
        return self.spark.read.schema(S.LOG_SCHEMA).parquet(*paths)

    def applied_runs(self) -> set[str]:
        """Labels of runs present in the log or committed to the store."""
        labels = {r for c in self.commits("runs") for r in (c.runs or [])}
        if self.base_log:
            if self._base_runs is None:
                base = self.spark.read.parquet(self.base_log)
                self._base_runs = {r[0] for r in base.select(run_label(F.col("observed_at")))
                                   .distinct().collect()}
            labels |= self._base_runs
        return labels

    def outputs(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Union of a named side output over all committed runs (None if never written)."""
        paths = [c.outputs[name] for c in self.commits("runs")
                 if c.outputs and c.outputs.get(name)]
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def rejected_runs(self) -> list[str]:
        """Labels of runs that came too late to be applied and were set aside."""
        return sorted({r for c in self.commits("rejected") for r in c.runs})

    def apply_runs(self, rows: DataFrame, side_outputs: dict | None = None,
                   set_stale_aside: bool = False, runs_per_pass: int = RUNS_PER_PASS) -> DataFrame:
        """Apply snapshot runs in time order: append their changes, write the registry after each.

        ``rows`` may hold one or many runs. Runs already applied are skipped, so
        a rerun changes nothing; a run older than the newest applied one is
        rejected: with ``set_stale_aside`` it is recorded (``rejected_runs``) and the
        others are applied, else nothing is and the call fails. The changes of
        ``runs_per_pass`` runs are worked out together and written in a folder per run;
        then each run is committed by itself, oldest first, so that after a stop the
        rerun goes on with the first run that is missing. Returns the log rows
        appended by this call, read back from the store.

        ``side_outputs`` maps a name to a function of (snapshot rows of the runs as given, copies
        included, and prior log state); the rows it returns for each run, told by their ``observed_at``,
        are committed with that run, so a rerun after a stop neither loses nor repeats them.
        """
        dates = {r.run: r.day for r in rows.groupBy(run_label(F.col("observed_at")).alias("run")).agg(
            F.max(F.col("observed_date").cast("string")).alias("day")).collect()}
        applied = self.applied_runs()
        newest = max(applied) if applied else None
        pending = [r for r in sorted(dates) if r not in applied]
        stale = [r for r in pending if newest is not None and r < newest]
        if stale and set_stale_aside:
            if new := sorted(set(stale) - set(self.rejected_runs())):
                self._commit([{"kind": "rejected", "runs": new}])
            pending = [r for r in pending if r not in stale]
        elif stale:
            raise StaleRunError(f"runs older than the newest applied run {newest}: {stale}")
        for i in range(0, len(pending), runs_per_pass):
            self._apply(rows, {r: dates[r] for r in pending[i:i + runs_per_pass]}, side_outputs or {})
        return self._log_of([c for c in self.commits("runs") if c.runs[0] in pending])

    def correct_runs(self, rows: DataFrame, since: str) -> DataFrame:
        """Work out again what the runs from the label ``since`` on changed, from ``rows``, all their snapshot rows.

        Log rows, registry versions and last values of these runs are replaced by one
        commit, so readers see all corrections or none. Returns the log rows that were
        inserted, updated or deleted; if there are none, nothing is committed.
        """
        rows = rows.where(F.col("observed_at") >= run_time(since))
        dates = {c.runs[0]: c.observed_date for c in self._applied() if c.runs[0] >= since}
        old = self._log_of([c for c in self._applied() if c.runs[0] >= since])
        dates |= {r.run: r.day for r in rows.groupBy(run_label(F.col("observed_at")).alias("run")).agg(
            F.max(F.col("observed_date").cast("string")).alias("day")).collect()}
        if not dates:
            return H.log_corrections(old, old)
        entries = self._write_runs(rows, dict(sorted(dates.items())), {}, before=since)
        corrections = H.log_corrections(old, self._log_of([Row(**e) for e in entries]))
        if corrections.take(1):
            self._commit(entries)
        return corrections

    def _apply(self, rows: DataFrame, runs: dict[str, str], side_outputs: dict) -> None:
        """Write the log rows and registry versions of ``runs`` (label to date) in one pass, then commit each."""
        for entry in self._write_runs(rows, runs, side_outputs):
            self._commit([entry])

    def _write_runs(self, rows: DataFrame, runs: dict[str, str], side_outputs: dict, before: str | None = None) -> list[dict]:
        """Write what ``runs`` change after all applied runs, or after those before ``before``; return the commit entries."""
        batch = rows.where(F.col("observed_at").isin(*[run_time(r) for r in runs]))
        state, registry = self.last_state(before), self.registry(before=before)
        log_dir, registry_dir, state_dir = (self._new_dir(kind) for kind in ("log", "registry", "state"))
        logged = self._write_by_run(H.changes_in_sequence(batch, state), log_dir)
        written = self.spark.read.schema(S.LOG_SCHEMA).parquet(log_dir)
        if len(runs) == 1:
            versions = H.upsert_many(registry, batch).withColumn("_run", F.lit(_folder_of(*runs)))
        else:
            versions = H.registry_versions(registry, batch, run_folder("observed_at"), [_folder_of(r) for r in runs])
        versions.write.partitionBy("_run").parquet(registry_dir, compression="zstd")  # versions repeat most of one another
        H.last_known_state(state.unionByName(written.select(*STATE_SCHEMA.names))).write.parquet(state_dir)
        outputs = {}
        for name, build in side_outputs.items():
            path = self._new_dir(name)
            for folder in self._write_by_run(build(batch.select(*S.SNAPSHOT_COLUMNS), state), path):
                outputs.setdefault(folder, {})[name] = f"{path}/_run={folder}"
        return [{"kind": "runs", "runs": [run], "observed_date": day,
                 "log_path": f"{log_dir}/_run={folder}" if folder in logged else None,
                 "registry_path": f"{registry_dir}/_run={folder}",
                 "state_path": state_dir if run == max(runs) else None, "outputs": outputs.get(folder)}
                for run, day in runs.items() for folder in [_folder_of(run)]]

    def _write_by_run(self, df: DataFrame, path: str) -> set[str]:
        """Write a folder for each ``observed_at``; return the names of those that hold rows."""
        df.withColumn("_run", run_folder("observed_at")).write.partitionBy("_run").parquet(path)
        return {r[0] for r in self.spark.read.schema("_run string").parquet(path).distinct().collect()}
