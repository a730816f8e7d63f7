"""Change capture and the versioned store: semantics, reruns, crashes, streams."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators import history as H
from arremate.plans import history as PH
from arremate.plans import streams
from arremate.sources import tables
from arremate.sources.store import ListingStore, StaleRunError
from arremate.streaming.history import start_history_stream

from compare import assert_same_rows, spark_rows
from conftest import sf_dir


def day(d):
    return dt.datetime(2024, 1, d, 8, 0, 0)


def snapshot_rows(spark, cells):
    """Snapshot rows from (asset, day, price) cells; other fields constant."""
    rows = []
    for asset, d, price, extra in cells:
        r = {c: None for c in S.SNAPSHOT_COLUMNS}
        r.update(numero_imovel=asset, uf="SP", cidade="Santos", bairro="Centro",
                 endereco="Rua A", preco=price, valor_avaliacao=100.0, desconto=10.0,
                 modalidade="1º Leilão", descricao="Casa", link="x",
                 observed_at=day(d), observed_date=day(d).date())
        r.update(extra)
        rows.append(tuple(r[c] for c in S.SNAPSHOT_COLUMNS))
    return spark.createDataFrame(rows, S.SNAPSHOT_SCHEMA)


# Worked history cases: cells are prices, None = listed without
# price, absent = not listed.
CASES = [
    ("steady", 1, 100.0, {}), ("steady", 2, 100.0, {}), ("steady", 3, 100.0, {}),
    ("reverts", 1, 100.0, {}), ("reverts", 2, 80.0, {}), ("reverts", 3, 100.0, {}),
    ("late", 2, 100.0, {}), ("late", 3, 100.0, {}),
    ("delisted", 1, 100.0, {}),
    ("gap", 1, 100.0, {}), ("gap", 3, 100.0, {}),
    ("loses", 1, 100.0, {}), ("loses", 2, None, {}), ("loses", 3, None, {}),
    ("address", 1, 100.0, {}), ("address", 2, 100.0, {"endereco": None}),
    ("address", 3, 100.0, {"endereco": None}),
    ("allnull", 1, None, {"desconto": None, "modalidade": None}),
    ("allnull", 2, None, {"desconto": None, "modalidade": None}),
    ("allnull", 3, None, {"desconto": None, "modalidade": None}),
]
LOGGED = {"steady": [1], "reverts": [1, 2, 3], "late": [2], "delisted": [1], "gap": [1],
          "loses": [1, 2], "address": [1], "allnull": [1]}
SEEN = {"steady": (1, 3), "reverts": (1, 3), "late": (2, 3), "delisted": (1, 1),
        "gap": (1, 3), "loses": (1, 3), "address": (1, 3), "allnull": (1, 3)}


def fresh_store(spark):
    return ListingStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def logged_days(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.numero_imovel, []).append(r.observed_at.day)
    return {k: sorted(v) for k, v in out.items()}


def test_one_pass_history_matches_the_cases(spark):
    rows = snapshot_rows(spark, CASES)
    assert logged_days(H.changes_in_sequence(rows.select(*S.LOG_COLUMNS))) == LOGGED


def test_run_by_run_equals_one_pass_and_registry(spark):
    rows = snapshot_rows(spark, CASES)
    store = fresh_store(spark)
    for d in (1, 2, 3):
        store.apply_runs(rows.where(F.col("observed_at") == F.lit(day(d))))
    assert logged_days(store.log()) == LOGGED
    reg = {r.numero_imovel: r for r in store.registry().collect()}
    assert {k: (r.first_seen.day, r.last_seen.day) for k, r in reg.items()} == SEEN
    assert reg["address"].endereco is None
    batch = fresh_store(spark)
    batch.apply_runs(rows)
    assert logged_days(batch.log()) == LOGGED
    assert sorted(batch.registry().collect()) == sorted(store.registry().collect())


def test_rerun_is_idempotent_and_stale_runs_are_rejected(spark):
    rows = snapshot_rows(spark, CASES)
    store = fresh_store(spark)
    store.apply_runs(rows.where(F.col("observed_at") <= F.lit(day(2))))
    before = sorted(store.log().collect())
    assert store.apply_runs(rows.where(F.col("observed_at") == F.lit(day(2)))).count() == 0
    assert sorted(store.log().collect()) == before
    store.apply_runs(rows.where(F.col("observed_at") == F.lit(day(3))))
    with pytest.raises(StaleRunError):
        store.apply_runs(snapshot_rows(spark, [("x", 1, 5.0, {})]).withColumn(
            "observed_at", F.lit(dt.datetime(2024, 1, 2, 9, 0, 0))))


def test_crash_between_log_and_registry_is_repaired_by_a_rerun(spark, monkeypatch):
    rows = snapshot_rows(spark, CASES)
    store = fresh_store(spark)
    store.apply_runs(rows.where(F.col("observed_at") == F.lit(day(1))))
    calls = {"n": 0}
    real = H.upsert_many

    def crash(*args, **kwargs):
        calls["n"] += 1
        raise RuntimeError("stopped between the two writes")

    monkeypatch.setattr(H, "upsert_many", crash)
    with pytest.raises(RuntimeError):
        store.apply_runs(rows.where(F.col("observed_at") == F.lit(day(2))))
    monkeypatch.setattr(H, "upsert_many", real)
    assert logged_days(store.log()) == {k: [d for d in v if d == 1] for k, v in LOGGED.items()
                                        if 1 in v}
    store.apply_runs(rows.where(F.col("observed_at") == F.lit(day(2))))
    store.apply_runs(rows.where(F.col("observed_at") == F.lit(day(3))))
    assert logged_days(store.log()) == LOGGED
    assert calls["n"] == 1


def test_no_change_writes_no_log_rows(spark):
    rows = snapshot_rows(spark, [("steady", 1, 100.0, {}), ("steady", 2, 100.0, {})])
    store = fresh_store(spark)
    store.apply_runs(rows.where(F.col("observed_at") == F.lit(day(1))))
    assert store.apply_runs(rows.where(F.col("observed_at") == F.lit(day(2)))).count() == 0
    assert [c.log_path for c in store.commits("runs")][-1] is None


def test_catch_up_run_by_run_equals_one_pass_on_real_tables(spark):
    d = sf_dir("sf0.001")
    one_pass = PH.replay_rows(spark, d)
    store = PH.open_store(spark, d)
    appended = PH.catch_up(store, tables.snapshots(spark, d), runs_per_pass=7)
    got, cols = spark_rows(appended)
    want, _ = spark_rows(one_pass.select(*cols))
    assert_same_rows(got, want)
    assert sorted(store.registry().collect()) == sorted(PH.registry_rows(spark, d).collect())


def test_stream_survives_a_restart(spark):
    d = sf_dir("sf0.001")
    snaps = tables.snapshots(spark, d)
    runs = sorted(r[0] for r in snaps.select("observed_at").distinct().collect())
    landing = ListingStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    target = PH.open_store(spark, d, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"
    half = runs[len(runs) // 2]
    landing.write_snapshots(snaps.where(F.col("observed_at") <= F.lit(half)), every_run=True)
    start_history_stream(spark, landing, target, checkpoint).awaitTermination()
    first = target.appended_log().count()
    landing.write_snapshots(snaps.where(F.col("observed_at") > F.lit(half)), every_run=True)
    start_history_stream(spark, landing, target, checkpoint).awaitTermination()
    got, cols = spark_rows(target.appended_log())
    want, _ = spark_rows(PH.replay_rows(spark, d).select(*cols))
    assert 0 < first < len(want)
    assert_same_rows(got, want)


def test_stream_alerts_match_batch_alerts(spark):
    from arremate.operators.browse import run_price_alerts
    from arremate.operators.snapshots import distinct_rows
    d = sf_dir("sf0.001")
    rows = distinct_rows(tables.snapshots(spark, d))
    state = H.last_known_state(tables.price_history(spark, d))
    batch = run_price_alerts(rows, state, tables.search_specs(spark, d))
    got, cols = spark_rows(streams.stream_price_drop_alerts(spark, d))
    want, _ = spark_rows(batch.select(*cols))
    assert_same_rows(got, want)


def test_daily_run_equals_one_pass_and_reruns_append_nothing(spark):
    from arremate.operators.snapshots import distinct_rows
    from arremate.plans import ingest as PI
    d = sf_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    appended = PI.daily_run(spark, d, store_root=root)
    landed = PI.stages(spark, d).snapshot_rows()
    archived = distinct_rows(tables.snapshots(spark, d), S.LOG_COLUMNS)
    rows = archived.unionByName(landed.select(*S.LOG_COLUMNS))
    state = H.last_known_state(tables.price_history(spark, d))
    landed_runs = landed.select("observed_at").distinct()
    want_df = H.changes_in_sequence(rows, state).join(landed_runs, "observed_at", "left_semi")
    got, cols = spark_rows(appended)
    want, _ = spark_rows(want_df.select(*cols))
    assert len(got) > 0
    assert_same_rows(got, want)
    assert PI.daily_run(spark, d, store_root=root).count() == 0


def test_stream_sets_late_runs_aside_and_goes_on(spark):
    landing, target = fresh_store(spark), fresh_store(spark)
    for d in (3, 2, 4, 5):
        landing.write_snapshots(snapshot_rows(spark, [("a", d, 100.0 + d, {})]), every_run=True)
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"
    start_history_stream(spark, landing, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert logged_days(target.log()) == {"a": [3, 4, 5]}
    assert [r[:10] for r in target.rejected_runs()] == ["2024-01-02"]


def test_runs_of_one_date_are_all_kept_when_asked_for(spark):
    store, rows = fresh_store(spark), snapshot_rows(spark, [("a", 1, 1.0, {}), ("b", 1, 2.0, {})])
    later = rows.where("numero_imovel = 'a'").withColumn("observed_at", F.lit(dt.datetime(2024, 1, 1, 18, 0, 0)).cast("timestamp_ntz"))
    store.write_snapshots(rows.unionByName(later), every_run=True)
    store.write_snapshots(later.withColumn("preco", F.lit(5.0)), every_run=True)
    assert store.snapshots().count() == 1
    assert sorted((r.numero_imovel, r.preco) for r in store.snapshots(every_run=True).collect()) == [
        ("a", 1.0), ("a", 5.0), ("b", 2.0)]


def test_a_stopped_catch_up_goes_on_with_the_first_missing_run(spark, monkeypatch):
    rows = snapshot_rows(spark, CASES)
    store = fresh_store(spark)
    commit, done = ListingStore._commit, []

    def stop_after_two(self, entries):
        if len(done) == 2:
            raise RuntimeError("stopped between two commits")
        done.append(entries)
        commit(self, entries)

    monkeypatch.setattr(ListingStore, "_commit", stop_after_two)
    with pytest.raises(RuntimeError):
        store.apply_runs(rows)
    monkeypatch.setattr(ListingStore, "_commit", commit)
    again = ListingStore(spark, store.root)
    assert [c.runs[0][:10] for c in again.commits("runs")] == ["2024-01-01", "2024-01-02"]
    assert all(r.observed_at.day == 3 for r in again.apply_runs(rows).collect())
    assert [len(c.runs) for c in again.commits("runs")] == [1, 1, 1]
    assert logged_days(again.log()) == LOGGED
    reg = {r.numero_imovel: r for r in again.registry().collect()}
    assert {k: (r.first_seen.day, r.last_seen.day) for k, r in reg.items()} == SEEN


def test_every_stored_registry_version_equals_applying_the_runs_up_to_it(spark):
    rows = snapshot_rows(spark, CASES)
    store, daily = fresh_store(spark), fresh_store(spark)
    store.apply_runs(rows.unionByName(rows))
    for d in (1, 2, 3):
        daily.apply_runs(rows.where(F.col("observed_at") == F.lit(day(d))))
        assert sorted(store.registry(f"2024-01-0{d}").collect()) == sorted(daily.registry().collect())
    assert sorted(store.registry("2024-12-31").collect()) == sorted(store.registry().collect())
    assert store.registry("2023-12-31").count() == 0


def test_registry_as_of_a_day_ignores_later_runs(spark):
    for folder in ("sf0.001", "odd"):
        d = sf_dir(folder)
        kept = tables.snapshots(spark, d).where("observed_date <= date'2026-01-02'")
        want = H.upsert_many(tables.asset_meta(spark, d), kept)
        assert sorted(PH.registry_as_of(spark, d).collect(), key=repr) == sorted(want.collect(), key=repr)


def test_a_row_stored_twice_alerts_once(spark):
    from arremate.operators.browse import run_price_alerts
    rows = snapshot_rows(spark, [("a", 1, 200.0, {}), ("a", 2, 100.0, {}), ("a", 2, 100.0, {})])
    specs = tables.search_specs(spark, sf_dir()).limit(1).withColumns({
        "ufs": F.array().cast("array<string>"), "cidades": F.array().cast("array<string>"),
        "modalidades": F.array().cast("array<string>"), "preco_min": F.lit(0.0), "preco_max": F.lit(None).cast("double"),
        "desconto_min": F.lit(0), "busca": F.lit(None).cast("string")})
    assert [(r.observed_at, r.old_price, r.new_price) for r in run_price_alerts(rows, None, specs).collect()] == [(day(2), 200.0, 100.0)]


def test_registry_versions_are_stored_densely(spark, tmp_path):
    store = ListingStore(spark, f"{tmp_path}/store")
    store.apply_runs(snapshot_rows(spark, [("a", 1, 200.0, {}), ("a", 2, 100.0, {}), ("b", 2, 1.0, {})]))
    files = list(tmp_path.glob("store/registry/*/*/*.parquet"))
    assert files and all(".zstd." in f.name for f in files)
    assert store.registry().count() == 2 and store.registry("2024-01-01").count() == 1
