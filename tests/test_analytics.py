"""Approximate statistics against exact brute force, and the snapshot store's date rule."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators import approx as A
from arremate.operators.snapshots import distinct_rows, latest_snapshot
from arremate.plans import ingest as PI
from arremate.sources import tables
from arremate.sources.store import ListingStore

from conftest import sf_dir


def _rank_ok(values, got, target):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    slack = 0.01 * n + 1
    return any(abs(r - target * n) <= slack for r in ranks)


def test_approx_median_within_rank_bound(spark):
    rows = distinct_rows(tables.snapshots(spark, sf_dir("sf0.01")),
                         [S.KEY, "observed_at", "uf", "preco"])
    exact = {}
    for r in rows.where("preco is not null").collect():
        exact.setdefault(r.uf, []).append(r.preco)
    got = {r.uf: r for r in A.approx_median_price_by_state(rows).collect()}
    assert set(got) == set(exact)
    for uf, values in exact.items():
        assert got[uf].prices == len(values)
        assert _rank_ok(values, got[uf].approx_median, 0.5)


def test_approx_distinct_within_error(spark):
    snaps = tables.snapshots(spark, sf_dir("sf0.01"))
    exact = {}
    for r in snaps.select(F.regexp_replace("uf", r"(?U)^\s+|\s+$", "").alias("uf"),
                          S.KEY).distinct().collect():
        exact[r.uf] = exact.get(r.uf, 0) + 1
    got = {r.uf: r.assets for r in A.approx_distinct_assets_by_state(snaps).collect()}
    assert set(got) == set(exact)
    for uf, n in exact.items():
        assert abs(got[uf] - n) <= 0.06 * n + 1


def test_approx_deciles_within_rank_bound(spark):
    latest = latest_snapshot(tables.snapshots(spark, sf_dir("sf0.01")))
    exact = {}
    for r in latest.where("desconto is not null").collect():
        exact.setdefault(r.modalidade, []).append(r.desconto)
    got = A.approx_discount_deciles(latest).collect()
    assert len(got) == 9 * len(exact)
    for r in got:
        assert _rank_ok(exact[r.modalidade], r.decile_value, r.q)


def test_same_date_rerun_replaces_the_date(spark):
    store = ListingStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    base = latest_snapshot(tables.snapshots(spark, sf_dir("sf0.001")))
    morning = base.withColumn("observed_at", F.lit(dt.datetime(2024, 3, 1, 8, 0)).cast(
        "timestamp_ntz")).withColumn("observed_date", F.lit(dt.date(2024, 3, 1)))
    evening = morning.limit(3).withColumn("observed_at", F.lit(dt.datetime(2024, 3, 1, 20, 0))
                                          .cast("timestamp_ntz"))
    store.write_snapshots(morning)
    store.write_snapshots(morning.unionByName(morning))
    assert store.snapshots().count() == base.count()
    store.write_snapshots(evening)
    stored = store.snapshots().collect()
    assert len(stored) == 3 and {r.observed_at.hour for r in stored} == {20}
    assert store.latest_snapshot().count() == 3


def test_header_drift_reports_changed_layouts(spark):
    files = PI.stages(spark, sf_dir("sf0.01")).files
    drift = PI.feed_header_drift(spark, sf_dir("sf0.01")).collect()
    per_source = {}
    for r in files.select("source", "chunk", "run_at", "labels").collect():
        per_source.setdefault((r.source, r.chunk), []).append((r.run_at, r.labels))
    want = set()
    for key, seq in per_source.items():
        seq.sort(key=lambda x: x[0])
        for (_, prev), (at, cur) in zip(seq, seq[1:]):
            if cur != prev:
                want.add((key[0], at))
    assert {(r.source, r.run_at) for r in drift} == want
