"""Browsing: saved-search matching against a brute-force evaluation, KPIs, export."""

import glob
import os
import re
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators import browse as B
from arremate.operators.snapshots import latest_snapshot
from arremate.operators.stats import listing_stats
from arremate.plans import browse as PB
from arremate.plans import lifecycle
from arremate.sources import tables
from arremate.sources.export import plain_decimal

from conftest import sf_dir


def brute_force(rows, specs):
    """Per spec: kept asset numbers, evaluated row by row in Python."""
    prices = [r.preco for r in rows if r.preco is not None]
    hi = max(prices) if prices and max(prices) > 0 else 0.0
    out = {}
    for s in specs:
        if s.busca:
            pattern = s.busca.strip().lower()
            try:
                rx = re.compile(pattern)
            except re.error:
                out[s.spec_id] = None
                continue
        else:
            rx = None
        kept = []
        for r in rows:
            if s.ufs and r.uf not in s.ufs:
                continue
            if s.cidades and r.cidade not in s.cidades:
                continue
            if s.modalidades and r.modalidade not in s.modalidades:
                continue
            top = s.preco_max if s.preco_max is not None else hi
            if hi > 0 and r.preco is not None and not (s.preco_min <= r.preco <= top):
                continue
            if s.desconto_min > 0 and (r.desconto or 0.0) < s.desconto_min:
                continue
            if rx is not None and not rx.search(
                    ((r.bairro or "") + " " + (r.endereco or "")).lower()):
                continue
            kept.append(r)
        out[s.spec_id] = kept
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def browse_case(spark, request):
    d = sf_dir(request.param)
    latest = latest_snapshot(tables.snapshots(spark, d))
    specs = tables.search_specs(spark, d)
    return d, latest, specs, brute_force(latest.collect(), specs.collect())


def test_filter_listings_matches_brute_force(spark, browse_case):
    d, latest, specs, want = browse_case
    got = {}
    for r in B.filter_listings(latest, specs).collect():
        got.setdefault(r.spec_id, set()).add(r.numero_imovel)
    for spec_id, kept in want.items():
        expected = set() if kept is None else {r.numero_imovel for r in kept}
        assert got.get(spec_id, set()) == expected, spec_id


def test_listing_kpis_match_brute_force(spark, browse_case):
    d, latest, specs, want = browse_case
    got = {r.spec_id: r for r in B.listing_kpis(latest, specs).collect()}
    assert set(got) == set(want)
    for spec_id, kept in want.items():
        g = got[spec_id]
        if kept is None:
            assert g.valid is False and g.listings is None
            continue
        prices = [r.preco for r in kept if r.preco is not None]
        discounts = [r.desconto for r in kept if r.desconto is not None]
        assert g.valid and g.listings == len(kept)
        assert g.mean_price == (pytest.approx(statistics.fmean(prices)) if prices else None)
        assert g.median_price == (pytest.approx(statistics.median(prices)) if prices else None)
        assert g.mean_discount == (
            pytest.approx(statistics.fmean(discounts)) if discounts else None)


def test_invalid_patterns_are_flagged_not_raised(spark):
    specs = spark.createDataFrame(
        [(1, [], [], [], 0.0, None, 0, "("), (2, [], [], [], 0.0, None, 0, "*"),
         (3, [], [], [], 0.0, None, 0, "   "), (4, [], [], [], 0.0, None, 0, None)],
        "spec_id bigint, ufs array<string>, cidades array<string>, modalidades array<string>, "
        "preco_min double, preco_max double, desconto_min int, busca string")
    latest = latest_snapshot(tables.snapshots(spark, sf_dir("sf0.001")))
    n = latest.count()
    got = {r.spec_id: (r.valid, r.listings) for r in B.listing_kpis(latest, specs).collect()}
    positives = latest.where("preco is null or preco >= 0").count()
    assert got[1] == (False, None) and got[2] == (False, None)
    assert got[3] == (True, positives) and got[4] == (True, positives)
    assert positives <= n


def test_kpis_of_worked_example(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (4.0, 1.0), (10.0, None), (None, 3.0)],
                               "preco double, desconto double")
    r = listing_stats(df.withColumn("g", F.lit(1)), ["g"]).first()
    assert (r.listings, r.mean_price, r.median_price, r.mean_discount) == (5, 4.25, 3.0, 3.0)


def test_price_and_discount_filter_examples(spark):
    df = spark.createDataFrame([("a", 9.0, -1.0), ("b", 10.0, None), ("c", 20.0, 5.0),
                                ("d", None, 0.0)], "numero_imovel string, preco double, desconto double")
    kept = {r.numero_imovel for r in B.filter_price_range(df, 10, 20).collect()}
    assert kept == {"b", "c", "d"}
    assert B.filter_min_discount(df, 0).count() == 4
    assert {r.numero_imovel for r in B.filter_min_discount(df, 5).collect()} == {"c"}


def test_search_address_examples(spark):
    df = spark.createDataFrame([("1", "Centro", "Rua A"), ("2", "São", "x")],
                               "numero_imovel string, bairro string, endereco string")
    assert [r.numero_imovel for r in B.search_address(df, "centro rua").collect()] == ["1"]
    assert [r.numero_imovel for r in B.search_address(df, "r.a").collect()] == ["1"]
    assert B.search_address(df, "sao").count() == 0
    assert B.search_address(df, "  ").count() == 2
    assert B.search_address(df, "(", literal=True).count() == 0


def test_export_round_trip(spark):
    d = sf_dir("odd")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    back = PB.export_csv(spark, d, out_dir=folder, single_file=True)
    view = B.default_listing_view(latest_snapshot(tables.snapshots(spark, d)))
    assert sorted(back.collect()) == sorted(view.select(*S.SNAPSHOT_COLUMNS).collect())
    parts = glob.glob(os.path.join(folder, "part-*"))
    assert len(parts) == 1
    with open(parts[0], "rb") as fh:
        head = "\ufeffnumero_imovel;".encode("utf-8")
        assert fh.read(len(head)) == head


def test_price_drop_alerts_match_brute_force(spark):
    d = sf_dir("sf0.01")
    snaps = tables.snapshots(spark, d)
    latest = latest_snapshot(snaps)
    newest = latest.first().observed_at
    previous = {}
    for r in snaps.where(F.col("observed_at") < F.lit(newest)).select(
            S.KEY, "observed_at", "preco").collect():
        if r.numero_imovel not in previous or r.observed_at > previous[r.numero_imovel][0]:
            previous[r.numero_imovel] = (r.observed_at, r.preco)
    kept = brute_force(latest.collect(), tables.search_specs(spark, d).collect())
    want = set()
    for spec_id, rows in kept.items():
        for r in rows or []:
            old = previous.get(r.numero_imovel, (None, None))[1]
            if old is not None and r.preco is not None and r.preco < old:
                want.add((spec_id, r.numero_imovel, old, r.preco))
    got = {(r.spec_id, r.numero_imovel, r.old_price, r.new_price)
           for r in lifecycle.price_drop_alerts(spark, d).collect()}
    assert got == want and len(want) > 0


def test_listing_view_labels_and_text(spark):
    df = spark.createDataFrame(
        [("1", "SP", "c", "b", "e", 1234.5, 2000.0, 38.5, "m", "l"),
         ("2", "SP", "c", "b", "e", None, 2000.4, None, "m", "l")],
        "numero_imovel string, uf string, cidade string, bairro string, endereco string, "
        "preco double, valor_avaliacao double, desconto double, modalidade string, link string")
    rows = B.listing_view(df).collect()
    assert list(rows[0].asDict()) == [label for _, label in B.LISTING_LABELS]
    assert (rows[0]["Preço (R$)"], rows[0]["Desconto (%)"]) == ("R$ 1234", "38%")
    assert (rows[1]["Preço (R$)"], rows[1]["Avaliação (R$)"]) == (None, "R$ 2000")


def test_filter_spec_equals_saved_search(spark):
    latest = latest_snapshot(tables.snapshots(spark, sf_dir("sf0.01")))
    spec = B.FilterSpec(ufs=("SP", "MG"), modalidades=("Venda Direta Online",),
                        price_range=(50000.0, 250000.0), min_discount=30, search="rua")
    one = {r.numero_imovel for r in B.filter_listings_by(latest, spec).collect()}
    saved = spark.createDataFrame(
        [(1, ["SP", "MG"], [], ["Venda Direta Online"], 50000.0, 250000.0, 30, "rua")],
        "spec_id bigint, ufs array<string>, cidades array<string>, modalidades array<string>, "
        "preco_min double, preco_max double, desconto_min int, busca string")
    many = {r.numero_imovel for r in B.filter_listings(latest, saved).collect()}
    assert one == many and len(one) > 0


def test_single_asset_lookups(spark):
    d = sf_dir("sf0.01")
    latest = latest_snapshot(tables.snapshots(spark, d))
    some = latest.first().numero_imovel
    assert [r.numero_imovel for r in B.asset_record(latest, some).collect()] == [some]
    log = tables.price_history(spark, d)
    asset = log.first().numero_imovel
    rows = B.asset_log(log, asset).collect()
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    assert [r.observed_at for r in rows] == sorted(r.observed_at for r in rows)


def test_kpi_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 1234, 2.5, 123456.5, 38.5), (2, 0, None, None, None)],
                               "spec_id int, listings bigint, mean_price double, "
                               "median_price double, mean_discount double")
    rows = {r.spec_id: r for r in B.kpi_text(df).collect()}
    assert (rows[1].listings_text, rows[1].mean_price_text, rows[1].median_price_text,
            rows[1].mean_discount_text) == ("1,234", "R$ 2", "R$ 123,456", "38%")
    assert rows[2].mean_price_text is None and rows[2].listings_text == "0"


def test_repeated_choices_keep_one_row_per_listing(spark):
    latest = PB.latest_snapshot(spark, sf_dir())
    columns = ("spec_id long, ufs array<string>, cidades array<string>, modalidades array<string>, "
               "preco_min double, preco_max double, desconto_min int, busca string")
    specs = spark.createDataFrame([(1, ["SP", "SP"], [], [], 0.0, None, 0, None), (2, ["SP"], [], [], 0.0, None, 0, None)], columns)
    rows = B.match_specs(latest, specs).groupBy("spec_id").count().collect()
    assert len({r["count"] for r in rows}) == 1 and len(rows) == 2


def test_exported_numbers_are_plain_and_exact(spark):
    values = [1e21, 1e-7, -2.5, 0.1, 0.0, 15000000.0, 1.7976931348623157e308, 5e-324]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", plain_decimal(F.col("x")).alias("t")).collect()
    assert all(float(r.t) == r.x and "E" not in r.t for r in rows)
    assert rows[0].t == "1" + "0" * 21
