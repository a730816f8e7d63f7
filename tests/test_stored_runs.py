"""What a store keeps of each ingested run, and ingesting runs again. All feed files are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators.ingest import in_time
from arremate.plans import ingest as PI
from arremate.sources import tables
from arremate.sources.store import ListingStore
from test_ingest import FEED_SCHEMA

from conftest import sf_dir

DAYS = [dt.datetime(2024, 1, d, 11, tzinfo=dt.timezone.utc) for d in (2, 3, 4)]
VALUES = ("observed_date", "preco", "valor_avaliacao", "desconto", "modalidade")
HEAD = "Lista de imoveis de teste" + " " * 200 + "\r\nNumero do imovel;UF;Cidade;Preco;Desconto\r\n"


def body(*lines, encoding="cp1252"):
    return (HEAD + "\r\n".join(lines) + "\r\n").encode(encoding)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    files = [
        (1, DAYS[0], "SP", 0, 1, body("1;SP;Santos;100,00;10,00", "2;SP;Santos;200,00;40,00", "1;SP;Santos;90,00;20,00",
                                      ";SP;Santos;1,00;1,00", "3;SP;Santos;1,00;1,00;x;y")),
        (2, DAYS[0], "RJ", 0, 1, body("2;RJ;Niterói;150,00;30,00", "4;RJ;Niterói;150,00;")),
        (3, DAYS[1], "SP", 0, 1, body(";SP;Santos;100,00;10,00")),                      # a run without any keyed record
        (4, DAYS[2], "SP", 0, 1, None),                                                 # a failed attempt
        (5, DAYS[2], "SP", 0, 2, b"\xef\xbb\xbf" + body("1;SP;São Paulo;100,00;10,00", encoding="utf-8")),
        (6, DAYS[2], "RJ", 0, 1, b"x" * 300),
    ]
    later = [(7, DAYS[2], "SP", 100, 1, body("1;SP;Santos;80,00;25,00", "9;SP;Santos;70,00;1,00"))]
    for name, rows in (("feed_files", files), ("feed_supplements", later)):
        full = [(i, run, source, chunk, attempt, run, 200 if content else 500, f"{i}.csv", len(content) if content else None, content)
                for i, run, source, chunk, attempt, content in rows]
        spark.createDataFrame(full, FEED_SCHEMA).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    tables.feed_sources(spark, sf_dir()).where("source in ('SP', 'RJ')").write.parquet(f"{root}/feed_sources.parquet")
    return root


def test_an_empty_run_fails_alone_and_everything_can_be_read_back(spark, folder, tmp_path):
    root = f"{tmp_path}/store"
    PI.ingest_feed_snapshots(spark, folder, root)
    store = ListingStore(spark, root)  # opened anew, as a later job does
    assert {run[:10]: outcome for run, outcome in store.ingest_outcomes().items()} == {
        "2024-01-02": "ok", "2024-01-03": "failed", "2024-01-04": "ok"}
    assert sorted(str(r[0]) for r in store.snapshots().select("observed_date").distinct().collect()) == ["2024-01-02", "2024-01-04"]
    assert {(r.fetch_id, r.record_no): r.reason for r in store.ingest_output("quarantine", PI.QUARANTINE).collect()} == {
        (1, 3): "duplicate", (1, 4): "no_key", (1, 5): "too_many_fields", (1, 2): "duplicate", (3, 1): "no_key"}
    report = store.ingest_output("report", PI.REPORT)
    assert sorted(report.drop("records").collect()) == sorted(PI.ingest_report(spark, folder).collect())
    with pytest.raises(PI.EmptyRunError):
        PI.ingest_runs(spark, tables.feed_files(spark, folder).where("fetch_id = 3"), tables.feed_sources(spark, folder), store)
    assert len(store.snapshot_paths()) == 2


def test_a_run_ingested_again_replaces_what_was_kept(spark, folder, tmp_path):
    store = ListingStore(spark, f"{tmp_path}/store")
    feed, sources = tables.feed_files(spark, folder), tables.feed_sources(spark, folder)
    PI.ingest_runs(spark, feed.where("fetch_id = 1"), sources, store)
    PI.ingest_runs(spark, feed.where("fetch_id <= 2"), sources, store)
    reasons = store.ingest_output("quarantine", PI.QUARANTINE).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in reasons} == {"duplicate": 2, "no_key": 1, "too_many_fields": 1}


def test_quarantine_moves_the_records_once(spark, folder):
    def joins(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")

    feeds = PI.stages(spark, folder)
    # The records, the records that are kept, and one join of the two.
    assert joins(feeds.quarantine()) == joins(feeds.records) + joins(feeds.keyed) + 1


def test_outcomes_of_files_and_records(spark, folder):
    got = {(r.run_at.day, r.source, r.chunk): tuple(r)[3:] for r in PI.run_outcomes(spark, folder).collect()}
    assert got == {
        (2, "SP", 0): ("ok", 1, 1, 5, 1, 0, 1, 1, 2, True), (2, "RJ", 0): ("ok", 1, 2, 2, 2, 0, 0, 0, 0, True),
        (3, "SP", 0): ("ok", 1, 3, 1, 0, 0, 0, 1, 0, False), (3, "RJ", 0): ("failed", 0, None, 0, 0, 0, 0, 0, 0, False),
        (4, "SP", 0): ("ok", 2, 5, 1, 1, 0, 0, 0, 0, True), (4, "RJ", 0): ("no_key", 1, 6, 0, 0, 0, 0, 0, 0, True),
        (4, "SP", 100): ("ok", 1, 7, 2, 1, 0, 0, 0, 1, True)}


def test_reprocessing_lists_what_changes(spark, folder):
    got = {(r.observed_at.day, r.numero_imovel): r for r in PI.reprocess_feeds(spark, folder).collect()}
    assert {k: (r.change, r.changed_fields) for k, r in got.items()} == {
        (2, "1"): ("changed", ["preco", "desconto"]), (2, "2"): ("changed", ["uf", "cidade", "preco", "desconto"]),
        (4, "1"): ("changed", ["cidade", "preco", "desconto"]), (4, "9"): ("added", [])}
    assert (got[2, "2"].cidade, got[2, "2"].desconto, got[4, "1"].cidade) == ("Santos", 40.0, "Santos")


def test_utf8_files_lose_their_mark(spark, folder, tmp_path):
    feed = tables.feed_files(spark, folder).where("fetch_id = 5")
    rows = PI.ingest_runs(spark, feed, tables.feed_sources(spark, folder), ListingStore(spark, f"{tmp_path}/s"), utf8=True)
    assert [r.cidade for r in rows.collect()] == ["São Paulo"]


def test_a_stopped_write_leaves_the_published_snapshot(spark, folder, tmp_path, monkeypatch):
    store = ListingStore(spark, f"{tmp_path}/store")
    first = tables.snapshots(spark, sf_dir("sf0.001")).where("observed_date < date'2025-12-05'")
    store.write_snapshots(first)
    before = sorted(store.latest_snapshot().collect(), key=repr)
    second = first.withColumn("observed_at", F.expr("observed_at + interval 30 days")).withColumn("observed_date", F.to_date("observed_at"))

    def stop(*_):
        raise RuntimeError("stopped after the files were written")

    with monkeypatch.context() as patch:
        patch.setattr(ListingStore, "_commit", stop)
        with pytest.raises(RuntimeError):
            store.write_snapshots(second)
    assert sorted(ListingStore(spark, store.root).latest_snapshot().collect(), key=repr) == before
    store.write_snapshots(second)
    store.write_snapshots(first)  # an older run written again is not published
    assert {str(r.observed_date)[:7] for r in ListingStore(spark, store.root).latest_snapshot().collect()} == {"2026-01"}


def test_late_files_correct_the_log(spark, folder, tmp_path):
    # The second file of the first run arrives a day late, and a list of the last run after everything else.
    late = F.when(F.col("fetch_id") == 2, F.lit(DAYS[1])).otherwise(F.col("fetched_at"))
    tables.feed_files(spark, folder).withColumn("fetched_at", late).write.parquet(f"{tmp_path}/feed_files.parquet")
    spark.read.parquet(f"{folder}/feed_supplements.parquet").write.parquet(f"{tmp_path}/feed_supplements.parquet")
    sources = tables.feed_sources(spark, folder)
    known, files = in_time(tables.feed_files(spark, str(tmp_path))), tables.feed_files(spark, str(tmp_path), supplements=True)
    assert {r.fetch_id for r in known.select("fetch_id").collect()} == {1, 3, 4, 5, 6}

    def logged(store):
        return {tuple(r)[:2]: tuple(r) for r in store.log().select("numero_imovel", "observed_at", *VALUES).collect()}

    store, whole = ListingStore(spark, f"{tmp_path}/store"), ListingStore(spark, f"{tmp_path}/whole")
    store.apply_runs(PI.ingest_runs(spark, known, sources, store, every_run=True))
    before = logged(store)
    corrections = PI.correct_late_files(store, files, known, sources)
    changes = [(r.change, tuple(r[c] for c in ("numero_imovel", "observed_at", *VALUES))) for r in corrections.collect()]
    whole.apply_runs(PI.ingest_runs(spark, files, sources, whole, every_run=True))
    reopened = ListingStore(spark, f"{tmp_path}/store")
    assert logged(reopened) == logged(whole) != before
    assert sorted(reopened.registry().collect()) == sorted(whole.registry().collect())
    assert sorted(reopened.last_state().collect()) == sorted(whole.last_state().collect())
    for change, row in changes:
        assert (row[:2] in before) == (change != "insert")
        if change == "delete":
            assert before.pop(row[:2]) == row
        else:
            before[row[:2]] = row
    assert before == logged(whole)
    commits = len(reopened.commits("runs"))
    assert PI.correct_late_files(reopened, files, known, sources).count() == 0
    assert len(reopened.commits("runs")) == commits


def test_a_landing_is_ingested_once_however_many_files_it_has(spark, folder, tmp_path, monkeypatch):
    from arremate.plans import streams
    calls = []
    monkeypatch.setattr(streams, "ingest_runs", lambda *a, **k: calls.append(1) or PI.ingest_runs(*a, **k))
    tables.feed_files(spark, folder).repartition(6, "fetch_id").write.parquet(f"{tmp_path}/feed_files.parquet")
    tables.feed_sources(spark, folder).write.parquet(f"{tmp_path}/feed_sources.parquet")
    got = streams.stream_ingest_feeds(spark, str(tmp_path)).collect()
    assert sorted(got, key=repr) == sorted(PI.stages(spark, folder).snapshot_rows().collect(), key=repr)
    assert len(calls) == 1  # three fetch days land together


def test_stored_snapshots_are_moved_once_and_copies_dropped(spark, tmp_path):
    row = ("1", "SP", "Santos", None, None, 1.0, 2.0, 3.0, None, None, None, DAYS[0].replace(tzinfo=None), DAYS[0].date())
    rows = spark.createDataFrame([row, row, ("2", *row[1:])], S.SNAPSHOT_SCHEMA).repartition(3)
    store = ListingStore(spark, f"{tmp_path}/store")
    plan = store._by_folder(rows, every_run=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
    store.write_snapshots(rows)
    assert sorted(r[0] for r in store.snapshots().select(S.KEY).collect()) == ["1", "2"]
