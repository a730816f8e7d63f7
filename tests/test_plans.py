"""Skewed inputs keep exact results, and plans keep the intended shape."""

import contextlib
import io
import random
import statistics

from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators import ingest as I
from arremate.operators.stats import listing_stats
from arremate.plans import browse, history, ingest, lifecycle

from conftest import sf_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_hot_group_statistics_are_exact(spark):
    rng = random.Random(3)
    rows = [("HOT", float(rng.randint(1, 5000)), float(rng.randint(0, 90))) for _ in range(6000)]
    rows += [("HOT", None, None)] * 50
    rows += [(f"S{i}", float(rng.randint(1, 100)), None) for i in range(40)]
    rows += [(None, 7.0, 1.0), (None, 9.0, None), ("EMPTY", None, None)]
    df = spark.createDataFrame(rows, "uf string, preco double, desconto double").repartition(7)
    got = {r.uf: r for r in listing_stats(df, ["uf"]).collect()}
    groups = {}
    for uf, p, d in rows:
        groups.setdefault(uf, []).append((p, d))
    assert set(got) == set(groups)
    for uf, vals in groups.items():
        prices = [p for p, _ in vals if p is not None]
        discounts = [d for _, d in vals if d is not None]
        g = got[uf]
        assert g.listings == len(vals)
        assert g.median_price == (statistics.median(prices) if prices else None)
        if prices:
            assert abs(g.mean_price - statistics.fmean(prices)) < 1e-6
        assert (g.mean_discount is None) == (not discounts)


def test_many_copies_of_one_asset_keep_the_first(spark):
    # Made-up records: one asset repeated across sources, chunks and lines.
    rows = []
    for i in range(3000):
        rows.append((f"fetch{i % 5}", i, "HOT", 3 - (i % 3), i % 2, float(i)))
    rows += [("fetchX", 1, "COLD", 9, 0, 1.0)]
    cols = ["fetch_id", "record_no", S.KEY, "source_ord", "chunk", "desconto"]
    df = spark.createDataFrame(rows, cols).withColumn("observed_at", F.lit(None).cast(
        "timestamp_ntz"))
    for c in S.SNAPSHOT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    first = {r.numero_imovel: r for r in I.first_per_asset(df).collect()}
    want = min((so, ch, rn, fid) for fid, rn, k, so, ch, _ in rows if k == "HOT")
    hot = first["HOT"]
    assert (hot.source_ord, hot.chunk, hot.record_no, hot.fetch_id) == want
    assert hot.copies == 3000 and first["COLD"].copies == 1
    some = df.withColumn("desconto", F.when(F.col("desconto") != 2999, F.col("desconto")))
    best = {r.numero_imovel: r for r in I.first_per_asset(some, -F.col("desconto")).collect()}
    assert best["HOT"].desconto == 2998 and best["HOT"].copies == 3000


def test_latest_run_filter_reaches_the_scan(spark):
    text = plan_text(browse.latest_snapshot(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(observed_at), EqualTo(observed_at," in text


def test_default_paths_run_no_python(spark):
    d = sf_dir("sf0.01")
    for df in (ingest.stages(spark, d).snapshot_rows(), browse.listing_kpis(spark, d),
               history.replay_rows(spark, d), lifecycle.price_drops(spark, d)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_projection_is_pruned_at_the_scan(spark):
    text = plan_text(lifecycle.stage_transitions(spark, sf_dir("sf0.01")))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert scans and all("descricao" not in line for line in scans)


def test_long_texts_are_not_read_unless_needed(spark):
    d = sf_dir("sf0.001")
    for query in (browse.snapshot_summary, browse.filter_in, browse.filter_price_range, browse.filter_min_discount,
                  browse.search_address, browse.filter_listings, browse.listing_kpis, browse.listing_view,
                  browse.kpis_by_state, browse.kpis_by_stage, browse.kpis_by_region, browse.top_cities,
                  lifecycle.asset_history, lifecycle.price_series, history.attach_previous, history.detect_changes,
                  lifecycle.approx_discount_quantiles):
        assert "descricao" not in plan_text(query(spark, d)), query.__name__


def test_parsing_tasks_grow_with_the_files(spark):
    files = spark.createDataFrame([(10 << 30,), (54 << 30,)], "length long")
    assert I.parse_tasks(files) == 1024
    assert I.parse_tasks(files.limit(0)) == spark.sparkContext.defaultParallelism


def test_an_unclosed_quote_runs_to_the_end(spark):
    # Made-up records.
    rows = spark.createDataFrame([(1, '1;"Casa; 2 qtos'), (2, ';a;"b;""c""";'), (3, "")], "n int, r string")
    got = [r[0] for r in rows.orderBy("n").select(I.split_fields(F.col("r"))).collect()]
    assert got == [["1", "Casa; 2 qtos"], ["", "a", 'b;"c"', ""], [""]]
