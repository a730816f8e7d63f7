"""Property tests of change capture on random run sequences."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators import history as H
from arremate.sources.store import ListingStore

VALUES = st.one_of(st.none(), st.sampled_from([10.0, 20.0, 0.0, -1.0]))
STAGES = st.one_of(st.none(), st.sampled_from(["1º Leilão", "2º Leilão", "nan"]))
# (asset, run, preco, valor, desconto, modalidade); absent (asset, run) = not listed.
CELL = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 6), VALUES, VALUES, VALUES,
                 STAGES)


def at(run):
    return dt.datetime(2024, 2, run, 8, 0, 0)


def to_rows(cells):
    seen, rows = set(), []
    for asset, run, p, v, d, m in cells:
        if (asset, run) in seen:
            continue
        seen.add((asset, run))
        rows.append((asset, "SP", "x", "y", "z", p, v, d, m, "desc", "link", at(run),
                     at(run).date()))
    return rows


def expected(rows, prior):
    """Plain Python: a row is logged when new or any tracked field differs from the last logged."""
    last = dict(prior)
    out = set()
    for r in sorted(rows, key=lambda r: (r[11], r[0])):
        tracked = (r[5], r[6], r[7], r[8])
        if r[0] not in last or last[r[0]] != tracked:
            out.add((r[0], r[11]))
            last[r[0]] = tracked
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(CELL, min_size=1, max_size=25),
       st.dictionaries(st.sampled_from(["a", "b"]), st.tuples(VALUES, VALUES, VALUES, STAGES),
                       max_size=2))
def test_one_pass_matches_python(spark, cells, prior):
    rows = to_rows(cells)
    df = spark.createDataFrame(rows, S.SNAPSHOT_SCHEMA).select(*S.LOG_COLUMNS)
    state = None
    if prior:
        state = spark.createDataFrame(
            [(k, dt.datetime(2024, 1, 1), *v) for k, v in prior.items()],
            "numero_imovel string, observed_at timestamp_ntz, preco double, "
            "valor_avaliacao double, desconto double, modalidade string")
    got = {(r.numero_imovel, r.observed_at) for r in H.changes_in_sequence(df, state).collect()}
    assert got == expected(rows, prior)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(CELL, min_size=1, max_size=20))
def test_store_run_by_run_equals_one_pass_and_reruns_do_nothing(spark, cells):
    rows = to_rows(cells)
    df = spark.createDataFrame(rows, S.SNAPSHOT_SCHEMA)
    store = ListingStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for run in sorted({r[11] for r in rows}):
        store.apply_runs(df.where(F.col("observed_at") == F.lit(run)))
    logged = {(r.numero_imovel, r.observed_at) for r in store.log().collect()}
    assert logged == expected(rows, {})
    assert store.apply_runs(df).count() == 0
    assert {(r.numero_imovel, r.observed_at) for r in store.log().collect()} == logged


def test_results_do_not_depend_on_partitioning(spark):
    rows = to_rows([(a, r, float(r % 3), 1.0, None, "1º Leilão" if r < 4 else "2º Leilão")
                    for a in "abcdefgh" for r in range(1, 7)])
    base = spark.createDataFrame(rows, S.SNAPSHOT_SCHEMA).select(*S.LOG_COLUMNS)
    results = []
    for parts in (1, 3, 11):
        df = base.repartition(parts)
        results.append(sorted(H.changes_in_sequence(df).collect()))
    assert results[0] == results[1] == results[2]
