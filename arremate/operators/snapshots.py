"""Run selection over archived snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arremate import schema as S


def distinct_rows(snapshots: DataFrame, columns=None) -> DataFrame:
    """Each stored row once, over ``columns`` (default: all).

    Callers name only the columns they need (always including the asset and
    the run), so the long text columns are neither read nor hashed when not
    used. ``distinct`` plans as a hash aggregate with a map-side partial step,
    then one shuffle.
    """
    return snapshots.select(*(columns or snapshots.columns)).distinct()


_RUN_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def newest_runs(snapshots: DataFrame, n: int = 1) -> list:
    """The ``n`` newest run times, newest first, as ``TIMESTAMP_NTZ`` literals.

    One small job reads only the ``observed_at`` column and returns at most
    ``n`` values. Filtering with the returned literals lets Parquet skip row
    groups (and a date-partitioned store skip folders) of older runs, which a
    subquery filter would not.
    """
    top = (snapshots.select("observed_at").distinct()
           .orderBy(F.col("observed_at").desc()).limit(n)
           .select(F.date_format("observed_at", _RUN_FORMAT)).collect())
    return [F.lit(r[0]).cast("timestamp_ntz") for r in top]


def newest_run_time(snapshots: DataFrame):
    """The newest run time as a literal (a never-matching null when there is none)."""
    runs_ = newest_runs(snapshots, 1)
    return runs_[0] if runs_ else F.lit(None).cast("timestamp_ntz")


def latest_snapshot(snapshots: DataFrame, columns=None) -> DataFrame:
    """Rows of the newest run, each once; no rows when there is no run.

    ``columns`` names what is needed besides the asset and the run (default:
    every column), so that other columns are not even read.
    """
    newest = snapshots.where(F.col("observed_at") == newest_run_time(snapshots))
    return distinct_rows(newest, columns if columns is None else
                         list(dict.fromkeys([S.KEY, "observed_at", *columns])))


def runs(snapshots: DataFrame) -> DataFrame:
    """Distinct runs (``observed_at``, ``observed_date``) of an archive."""
    return snapshots.select("observed_at", "observed_date").distinct()


def newest_two_runs(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(previous run rows, newest run rows), each deduplicated."""
    top = newest_runs(snapshots, 2) + [F.lit(None).cast("timestamp_ntz")] * 2
    newest, previous = top[0], top[1]
    cols = [S.KEY, "observed_at", *S.TRACKED]
    b = distinct_rows(snapshots.where(F.col("observed_at") == newest), cols)
    a = distinct_rows(snapshots.where(F.col("observed_at") == previous), cols)
    return a, b
