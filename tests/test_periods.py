"""Periods of unchanged listings: built at once, run by run, and turned back into runs."""

from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators.periods import add_run, listing_periods, restore_run
from arremate.plans.history import archive_periods
from arremate.sources import tables

from conftest import sf_dir
from test_history import day, snapshot_rows


def test_periods_end_with_any_change_or_absence(spark):
    rows = snapshot_rows(spark, [("a", 1, 1.0, {}), ("a", 2, 1.0, {}), ("a", 3, 2.0, {}), ("a", 4, 1.0, {}),
                                 ("gap", 1, None, {}), ("gap", 3, None, {}), ("gap", 4, None, {}),
                                 ("nan", 3, float("nan"), {}), ("nan", 4, float("nan"), {}), ("nan", 4, float("nan"), {})])
    want = [("a", 1, 2, 2), ("a", 3, 3, 1), ("a", 4, 4, 1), ("gap", 1, 1, 1), ("gap", 3, 4, 2), ("nan", 3, 4, 2)]

    def short(df):
        return sorted((r.numero_imovel, r.valid_from.day, r.valid_to.day, r.runs) for r in df.collect())

    assert short(listing_periods(rows)) == want
    grown = listing_periods(rows.limit(0))
    for d in (1, 2, 3, 4):
        grown = add_run(grown, rows.where(F.col("observed_at") == F.lit(day(d))))
    assert short(grown) == want


def test_every_run_can_be_restored(spark):
    d = sf_dir("odd")
    archive = tables.read_table(spark, d, "snapshots").select(*S.SNAPSHOT_COLUMNS)
    periods = archive_periods(spark, d)
    runs = sorted(r[0] for r in archive.select("observed_at").distinct().collect())
    for run in (runs[0], runs[len(runs) // 2], runs[-1]):
        time = F.lit(run).cast("timestamp_ntz")
        got = restore_run(periods, time).select(*S.SNAPSHOT_COLUMNS)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, archive.where(F.col("observed_at") == time).distinct().collect()))
    assert sorted(map(repr, periods.collect())) == sorted(map(repr, listing_periods(archive).collect()))
    assert periods.agg(F.sum("runs")).first()[0] == archive.distinct().count() and periods.count() < archive.count() / 2
