"""Market questions on small made-up listings."""

import math
import re

import pytest

from arremate.operators import browse as B
from arremate.operators import market as M
from arremate.operators.stats import exact_median

from test_history import day, snapshot_rows


def by(df, *names):
    return {tuple(r[n] for n in names) if len(names) > 1 else r[names[0]]: r for r in df.collect()}


def sources(spark):
    return spark.createDataFrame([("SP", 1, "Sudeste"), ("MG", 2, "Sudeste")], "source string, source_ord int, region string")


# MG's file is missing on days 3 and 4; asset "moved" is listed by SP on day 4.
CELLS = [("a", 1, 100.0, {}), ("a", 2, 110.0, {}), ("a", 3, 99.0, {}), ("a", 4, 99.0, {}),
         ("m", 1, 50.0, {"uf": "MG"}), ("m", 2, 60.0, {"uf": " MG"}),
         ("moved", 2, 70.0, {"uf": "MG"}), ("moved", 4, 65.0, {}), ("old", 1, 10.0, {})]


def test_outages_are_bridged_from_the_last_good_run(spark):
    rows = snapshot_rows(spark, CELLS + CELLS[:1])
    got = by(M.fill_outages(rows, sources(spark)), "numero_imovel", "observed_at")
    assert len(got) == len(CELLS) + 3
    assert got["m", day(3)].carried_from == got["m", day(4)].carried_from == day(2)
    assert got["m", day(4)].observed_date == day(4).date() and got["m", day(4)].uf == " MG"
    assert got["moved", day(3)].preco == 70.0
    assert got["moved", day(4)].carried_from is None and got["moved", day(4)].preco == 65.0


def test_waiting_is_judged_by_the_first_lower_price(spark):
    filled = M.fill_outages(snapshot_rows(spark, CELLS), sources(spark))
    row, = M.wait_or_buy(filled).collect()
    assert (row.entries, row.cheaper, row.gone, row.still_open) == (4, 2, 1, 1)
    assert row.median_runs == 2.0  # "a" on day 3, "moved" on day 4
    assert row.median_drop_pct == pytest.approx((1.0 + 100 * 5 / 70) / 2)


def test_price_index_compares_each_asset_with_itself(spark):
    got = by(M.asking_price_index(snapshot_rows(spark, CELLS + [("none", 2, None, {}), ("zero", 2, 0.0, {})])),
             "uf", "observed_at")
    assert got["SP", day(1)].price_index == 100 and got["SP", day(1)].matched == 0
    assert got["SP", day(2)].price_index == pytest.approx(110)
    assert got["SP", day(3)].price_index == pytest.approx(99)
    assert got["SP", day(4)].matched == 2  # "moved" came from another state
    assert got["SP", day(4)].change == pytest.approx(math.sqrt(65 / 70))
    assert got["MG", day(2)].price_index == pytest.approx(120)


def test_price_per_area_reads_the_first_stated_area(spark):
    def text(t):
        return {"descricao": t}
    rows = snapshot_rows(spark, [
        ("a", 1, 615.0, text("Casa, 2 dorm., área útil 61.50 m², terreno 200.00 m²")),
        ("b", 1, 300.0, text("ÁREA ÚTIL 10 M²")), ("c", 1, 90.0, text("área útil 0 m²")),
        ("d", 1, 90.0, text("area util 10 m²")), ("e", 1, None, text("área útil 10 m²")), ("f", 1, 1.0, text(None))])
    got = by(M.price_per_area(rows), "numero_imovel")
    assert set(got) == {"a", "b"}
    assert got["a"].price_m2 == 10 and got["a"].city_median == 20 and got["a"].comparables == 2
    assert got["a"].below_median_pct == 50


def test_each_recipient_hears_of_an_asset_once(spark):
    alerts = spark.createDataFrame([(1, "a", 9.0, 8.0, 11.1), (2, "a", 9.0, 8.0, 11.1), (3, "a", 9.0, 8.0, 11.1)],
                                   "spec_id long, numero_imovel string, old_price double, new_price double, drop_pct double")
    # Made-up recipients.
    people = spark.createDataFrame(
        [(1, "mail", " Ana@x.example ", True), (2, "mail", "ana@x.example", True), (2, "mail", "ana@x.example", True),
         (3, "mail", "ana@x.example", False), (3, "chat", " ", True), (3, "chat", None, True), (9, "chat", "b", True)],
        "spec_id long, channel string, address string, active boolean")
    row, = M.price_drop_digests(alerts, people, snapshot_rows(spark, [("a", 1, 8.0, {})])).collect()
    assert (row.channel, row.address, row.spec_ids, row.new_price) == ("mail", "ana@x.example", [1, 2], 8.0)


def test_median_is_exact_however_often_a_stage_is_computed(spark):
    reuse = spark.conf.get("spark.sql.exchange.reuse", "true")
    try:
        for setting in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", setting)
            rows = spark.range(200_001).selectExpr("'x' g", "100000 + (id * 7919 % 200001) * 3.37 v")
            row, = exact_median(rows, ["g"], "v").collect()
            assert row["values"] == 200_001 and row["median"] == pytest.approx(100000 + 100_000 * 3.37)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)


def test_median_of_odd_values(spark):
    rows = spark.createDataFrame([("a", -5.0), ("a", 2.0), ("a", 0.0), ("a", 1e300), ("a", None), ("a", float("nan")),
                                  (None, 3.0), ("none", None)], "g string, v double")
    got = by(exact_median(rows, ["g"], "v"), "g")
    assert (got["a"]["rows"], got["a"]["values"], got["a"]["median"]) == (6, 4, 1.0)
    assert got[None]["median"] == 3.0 and got["none"]["median"] is None


def test_display_text_rounds_half_to_even(spark):
    kpis = spark.createDataFrame([(1, 12345, 1234567.5, -1234.0, -0.3), (2, 0, None, None, None), (3, 1, 2.5, 3.5, 1234.0)],
                                 "spec_id long, listings long, mean_price double, median_price double, mean_discount double")
    got = [tuple(r) for r in B.kpi_text(kpis).orderBy("spec_id").collect()]
    assert got == [(1, "12,345", "R$ 1,234,568", "R$ -1,234", "-0%"), (2, "0", None, None, None),
                   (3, "1", "R$ 2", "R$ 4", "1234%")]


def test_facts_tell_how_a_listing_got_where_it_is(spark):
    from arremate.operators import history as H
    from arremate.operators import lifecycle as L
    from arremate import schema as S
    rows = snapshot_rows(spark, [
        ("a", 1, 200.0, {"modalidade": "1º Leilão"}), ("a", 2, 150.0, {"modalidade": "2º Leilão"}),
        ("a", 4, 100.0, {"modalidade": "2º Leilão", "uf": "SP "}), ("b", 4, None, {"uf": None}), ("gone", 1, 5.0, {})])
    log = H.changes_in_sequence(rows.select(*S.LOG_COLUMNS))
    latest = rows.where("observed_date = date'2024-01-04'")
    registry = H.upsert_many(spark.createDataFrame([], "numero_imovel string, uf string, cidade string, bairro string, "
                                                   "endereco string, descricao string, link string, first_seen date, last_seen date"), rows)
    got = by(M.listing_facts(latest, registry, log, L.price_drops(log), L.stage_durations(log, rows.select("observed_at")),
                             sources(spark)), "numero_imovel")
    assert set(got) == {"a", "b"}
    a, b = got["a"], got["b"]
    assert (a.region, a.days_listed, a.first_price, a.price_change_pct, a.price_cuts, a.stage_since) == (
        "Sudeste", 3, 200.0, -50.0, 2, day(2))
    assert (b.region, b.days_listed, b.first_price, b.price_change_pct, b.price_cuts, b.stage_since) == (None, 0, None, None, 0, day(4))


def test_alternatives_with_many_equal_prices(spark):
    rows = snapshot_rows(spark, [(f"{i:03}", 1, 100.0, {"descricao": "Casa, 2 dorm."}) for i in range(40)]
                         + [("x", 1, 90.0, {"descricao": '"CASA"'}), ("y", 1, 110.0, {"descricao": "casa"}), ("z", 1, 100.0, {"descricao": "Loja"}),
                            ("n", 1, float("nan"), {"descricao": "Casa"})])
    got = {}
    for r in M.similar_listings(rows).orderBy("numero_imovel", "position").collect():
        got.setdefault(r.numero_imovel, []).append(r.similar)
    assert set(got) == {f"{i:03}" for i in range(40)} | {"x", "y"}
    assert got["000"] == ["001", "002", "003", "004", "005"] and got["030"] == got["x"] == ["000", "001", "002", "003", "004"]


def test_run_health_adds_up_the_report(spark):
    from arremate.plans import ingest, market
    from conftest import sf_dir
    report = {}
    for r in ingest.ingest_report(spark, sf_dir("odd")).collect():
        sums = report.setdefault(r.run_at, [0, 0, 0, 0])
        for i, n in enumerate((r.attempts, r.status == "failed", r.status in ("no_key", "duplicate_column"), r.kept_rows)):
            sums[i] += n
    assert {r.run_at: list(r)[1:] for r in market.run_health(spark, sf_dir("odd")).collect()} == report


def test_outages_are_filled_without_moving_all_columns_again(spark):
    def grouped_texts(*columns):
        filled = M.fill_outages(snapshot_rows(spark, CELLS), sources(spark), *columns)
        return len(re.findall(r"Aggregate \[[^\]]*descricao", filled._jdf.queryExecution().optimizedPlan().toString()))

    assert grouped_texts() == 1
    assert grouped_texts(["modalidade", "preco"]) == 0
