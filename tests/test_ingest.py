"""Ingest: decoding, header search, record splitting, naming, typing, dedup.

All feed files here are made up for the tests.
"""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arremate import schema as S
from arremate.functions.encoding import decode_cp1252, decode_text
from arremate.functions.headers import canonical_name
from arremate.functions.money import parse_money, parse_percent
from arremate.operators import ingest as I
from arremate.operators.snapshots import latest_snapshot
from arremate.plans.ingest import FeedStages, ingest_runs
from arremate.sources import tables
from arremate.sources.store import ListingStore

from conftest import sf_dir

FEED_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("run_at", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("chunk", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])
RUN = dt.datetime(2024, 1, 2, 11, 0, 0, tzinfo=dt.timezone.utc)


def feed_frame(spark, rows):
    """Write manifest rows to Parquet and read them back (ingest needs a file scan)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = []
    for i, r in enumerate(rows):
        body = r.get("content")
        full.append((r.get("fetch_id", i + 1), r.get("run_at", RUN), r["source"],
                     r.get("chunk", 0), r.get("attempt", 1), r.get("fetched_at", RUN),
                     r.get("http_status", 200), f"landing/{r['source']}.csv",
                     len(body) if body is not None else None, body))
    spark.createDataFrame(full, FEED_SCHEMA).write.parquet(folder + "/feed")
    return spark.read.parquet(folder + "/feed")


def sources(spark):
    return tables.feed_sources(spark, sf_dir())


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


# --------------------------------------------------------------- functions

@pytest.mark.parametrize("raw, want", [
    ("R$ 123.456,78", 123456.78), ("1234,5", 1234.5), ("38,27%", 38.27), (",5", 0.5),
    ("(10)", 10.0), ("-5,5", -5.5), ("1.234", 1.234), ("1.234.567", None),
    ("1,234.56", 1.23456), ("1,2,3", None), ("1e5", 15.0), ("abc", None), ("-", None),
    ("", None), (None, None),
])
def test_money(spark, raw, want):
    assert one(spark, parse_money(F.lit(raw).cast("string"))) == want


@pytest.mark.parametrize("raw, want", [
    ("38,27%", 38.27), ("45,5%", 45.5), ("38.27", 38.27), ("10%", 10.0), ("", None),
    ("-3,0", -3.0), (None, None)])
def test_percent(spark, raw, want):
    assert one(spark, parse_percent(F.lit(raw).cast("string"))) == want


def test_decode_windows_1252_and_latin1_fallback(spark):
    df = spark.createDataFrame([(bytearray(b"\x93\xe9\x94"),), (bytearray(b"\x93\xe9\x94\x81"),),
                                (bytearray("ã".encode("utf-8")),)], "c binary")
    got = [r.t for r in df.select(decode_cp1252(F.col("c")).alias("t")).collect()]
    assert got == ["“é”", "\x93é\x94\x81", "Ã£"]
    got = [r.t for r in df.select(decode_text(F.col("c"), utf8=True).alias("t")).collect()]
    assert got == ["“é”", "\x93é\x94\x81", "ã"]


@pytest.mark.parametrize("label, want", [
    ("N° do imóvel", "numero_imovel"), (" UF ", "uf"), ("Cidade ", "cidade"),
    ("Endereço do imóvel", "numero_imovel"), ("Endereço", "endereco"),
    ("Preço (R$)", "preco"), ("Valor de avaliação", "valor_avaliacao"),
    ("Desconto (%)", "desconto"), ("Modalidade de venda", "modalidade"),
    ("Link de acesso", "link"), ("Descrição", "descricao"), ("Financiamento", None),
    ("Link do imóvel", "numero_imovel"), ("imovél", None)])
def test_header_rules(spark, label, want):
    assert one(spark, canonical_name(F.lit(label))) == want


# ------------------------------------------------------------- whole files

HEADER = "N° do imóvel;UF;Cidade;Bairro;Endereço;Preço;Valor de avaliação;Desconto;Descrição;Modalidade de venda;Link de acesso"


LONG_TITLE = "Lista de bens à venda;;;Gerada em 01/01/2024 " + "." * 200


def body(lines, preamble=(LONG_TITLE, "")):
    return ("\r\n".join([*preamble, *lines]) + "\r\n").encode("cp1252")


def test_file_edge_cases(spark):
    lines = [
        HEADER,
        ' 0000000000001 ;SP;São Paulo ;Centro;Rua A, 10;R$ 123.456,78;200.000,00;38,27%;"Casa; 2 qtos";1º Leilão;https://example.invalid/1',
        "0000000000002;SP;Santos;;Av. B, 5;;90.000,00;;Terreno;Venda Direta",
        "",
        '0000000000003;SP;Santos;NA;"Rua ""C""";1,00;2,00;3;"linha 1\r\nlinha 2";2º Leilão;x;EXTRA',
        '0000000000004;SP;Santos;N/A;"Rua ""C""";1,00;2,00;3;"linha 1\r\nlinha 2";2º Leilão;x',
        "   ;SP;Santos;Centro;Rua;1;2;3;d;m;l",
        "   ",
    ]
    feed = feed_frame(spark, [{"source": "SP", "content": body(lines)}])
    st = FeedStages(feed, sources(spark))
    f = st.files.first()
    assert (f.header_line, f.found, f.rejected, f.n_fields) == (2, True, False, 11)
    recs = {r.record_no: r for r in st.records.collect()}
    assert sorted(recs) == [1, 2, 3, 4, 5]
    assert recs[3].too_many and not recs[4].too_many
    assert recs[2].fields[-1] is None
    assert recs[4].fields[4] == 'Rua "C"' and recs[4].fields[8] == "linha 1\r\nlinha 2"
    assert recs[4].fields[3] is None
    assert recs[4].raw.endswith("2º Leilão;x")
    keyed = {r.numero_imovel: r for r in st.keyed.collect()}
    assert sorted(keyed) == ["0000000000001", "0000000000002", "0000000000004"]
    a = keyed["0000000000001"]
    assert (a.preco, a.valor_avaliacao, a.desconto, a.cidade, a.descricao, a.uf) == (
        123456.78, 200000.0, 38.27, "São Paulo", "Casa; 2 qtos", "SP")
    assert keyed["0000000000002"].bairro is None and keyed["0000000000002"].preco is None
    assert a.observed_at == dt.datetime(2024, 1, 2, 8, 0, 0)
    assert a.observed_date == dt.date(2024, 1, 2)
    reasons = {r.record_no: r.reason for r in st.quarantine().collect()}
    assert reasons == {3: "too_many_fields", 5: "no_key"}


def test_header_depth_and_rejections(spark):
    deep14 = [f"titulo {i}" for i in range(14)]
    deep15 = [f"titulo {i}" for i in range(15)]
    row = "7;SP;c;b;e;1;2;3;d;m;l"
    two_keys = HEADER.replace("Endereço", "Endereço do imóvel")
    feed = feed_frame(spark, [
        {"fetch_id": 1, "source": "SP", "content": body([HEADER, row], deep14)},
        {"fetch_id": 2, "source": "RJ", "content": body([HEADER, row], deep15)},
        {"fetch_id": 3, "source": "MG", "content": body([two_keys, row])},
        {"fetch_id": 4, "source": "BA",
         "content": body(["Cidade;UF;Preço"] + [f"cidade {i};BA;{i}" for i in range(20)])},
    ])
    st = FeedStages(feed, sources(spark))
    files = {r.fetch_id: r for r in st.files.collect()}
    assert (files[1].header_line, files[1].found) == (14, True)
    assert (files[2].header_line, files[2].found) == (0, False)
    assert files[2].rejected and files[3].rejected and files[4].rejected
    report = {r.source: r.status for r in st.report().collect()
              if r.source in ("SP", "RJ", "MG", "BA", "AC")}
    assert report == {"SP": "ok", "RJ": "no_key", "MG": "duplicate_column", "BA": "no_key",
                      "AC": "failed"}
    assert [r.numero_imovel for r in st.keyed.collect()] == ["7"]


def test_scan_picks_first_accepted_attempt(spark):
    good = body([HEADER] + [f"{k};SP;c;b;e;1;2;3;d;m;l" for k in range(1, 11)])
    feed = feed_frame(spark, [
        {"fetch_id": 10, "source": "SP", "attempt": 1, "http_status": 503, "content": b"x" * 300},
        {"fetch_id": 11, "source": "SP", "attempt": 2, "http_status": 200, "content": b"down" * 10},
        {"fetch_id": 12, "source": "SP", "attempt": 3, "content": good},
        {"fetch_id": 12, "source": "SP", "attempt": 3, "content": good},
        {"fetch_id": 13, "source": "SP", "attempt": 4, "content": good},
        {"fetch_id": 14, "source": "XX", "attempt": 1, "content": good},
    ])
    st = FeedStages(feed, sources(spark))
    assert [(r.source, r.fetch_id, r.attempt) for r in st.accepted.collect()] == [("SP", 12, 3)]
    assert st.keyed.count() == 10
    rep = [r for r in st.report().collect() if r.source == "SP"]
    assert (rep[0].attempts, rep[0].kept_rows, rep[0].fetch_id) == (4, 10, 12)


def test_backfill_and_first_source_wins(spark):
    no_uf = "N° do imóvel;Cidade;Desconto"
    empty_uf = "N° do imóvel;UF;Cidade;Desconto"
    feed = feed_frame(spark, [
        # Without a UF label the header is not searched for: it must be line 0.
        {"fetch_id": 1, "source": "AM",
         "content": body([no_uf, "1;Manaus;50", "2;Manaus;5", LONG_TITLE], preamble=())},
        {"fetch_id": 2, "source": "AP", "content": body([empty_uf, "1;;Macapá;10", "3;;x;1"])},
        {"fetch_id": 3, "source": "ES", "content": body([empty_uf, "4;ES ;Vitória;1", "5;;V;1"])},
    ])
    st = FeedStages(feed, sources(spark))
    rows = {r.numero_imovel: r for r in I.snapshot_rows(st.first).collect()}
    assert rows["1"].uf == "AP" and rows["1"].desconto == 10.0
    assert rows["2"].uf == "AM" and rows["3"].uf == "AP"
    assert rows["4"].uf == "ES " and rows["5"].uf is None
    dup = st.first.where("numero_imovel = '1'").first()
    assert dup.copies == 2
    reasons = {(r.fetch_id, r.record_no): r.reason for r in st.quarantine().collect()}
    assert reasons == {(1, 1): "duplicate", (1, 3): "too_many_fields"}
    cross = I.cross_source_duplicates(st.keyed).first()
    assert (cross.sources, cross.winner_source, cross.discount_spread) == (["AP", "AM"], "AP", 40.0)


# ---------------------------------------------------------- round trip

def _money(v):
    if v is None:
        return random.choice(["", "NA", "N/A", "NULL"])
    s = f"{v:,.2f}".replace(",", "X").replace(".", ",").replace("X", ".")
    return random.choice([f"R$ {s}", s])


def _text(v):
    if v is None:
        return ""
    if ";" in v or '"' in v or "\n" in v or v != v.strip():
        return '"' + v.replace('"', '""') + '"'
    return v


def render(rows, source, rng):
    """One source file for snapshot rows: a random preamble and column order."""
    cols = ["numero_imovel", "uf", "cidade", "bairro", "endereco", "preco", "valor_avaliacao",
            "desconto", "modalidade", "descricao", "link"]
    labels = {"numero_imovel": "N° do imóvel", "uf": "UF", "cidade": "Cidade",
              "bairro": "Bairro", "endereco": "Endereço", "preco": "Preço (R$)",
              "valor_avaliacao": "Valor de avaliação", "desconto": "Desconto (%)",
              "modalidade": "Modalidade de venda", "descricao": "Descrição",
              "link": "Link de acesso"}
    rng.shuffle(cols)
    out = [f"Lista {source};;;Gerada"] + ["Sujeito a alteração"] * rng.randint(0, 5)
    out.append(";".join(labels[c] for c in cols) + ";Aceita FGTS")
    for r in rows:
        vals = []
        for c in cols:
            v = r[c]
            if c in ("preco", "valor_avaliacao"):
                vals.append(_money(v))
            elif c == "desconto":
                vals.append("" if v is None else f"{v:.2f}".replace(".", ",") + "%")
            else:
                vals.append(_text(v))
        out.append(";".join(vals) + ";Sim")
    return ("\r\n".join(out) + "\r\n").encode("cp1252", errors="replace")


def test_round_trip_of_a_real_snapshot(spark):
    random.seed(7)
    rng = random.Random(7)
    snap = latest_snapshot(tables.snapshots(spark, sf_dir("sf0.001")))
    clean = (snap.where(F.col("uf").isin("SP", "RJ", "MG", "BA", "PR"))
             .where(F.col("numero_imovel").rlike("^[0-9]+$")))
    rows = [r.asDict() for r in clean.collect()]
    for r in rows:
        for c in S.TEXT_COLUMNS:
            if r[c] is not None and (r[c] == "nan" or r[c] != r[c].strip() or r[c] == ""):
                r[c] = None
        if r["desconto"] is not None:
            r["desconto"] = round(r["desconto"], 2)
    by_source = {}
    for r in rows:
        by_source.setdefault(r["uf"], []).append(r)
    feed = feed_frame(spark, [{"fetch_id": i + 1, "source": s, "content": render(rs, s, rng)}
                              for i, (s, rs) in enumerate(sorted(by_source.items()))])
    store = ListingStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = {r.numero_imovel: r.asDict() for r in
           ingest_runs(spark, feed, sources(spark), store).collect()}
    assert set(got) == {r["numero_imovel"] for r in rows}
    for r in rows:
        g = got[r["numero_imovel"]]
        for c in ("uf", "cidade", "bairro", "endereco", "modalidade", "descricao", "link",
                  "preco", "valor_avaliacao", "desconto"):
            want = r[c]
            if isinstance(want, str):
                want = want.encode("cp1252", errors="replace").decode("cp1252")
            if isinstance(want, float):
                assert g[c] == pytest.approx(round(want, 2)), (c, r, g)
            else:
                assert g[c] == want, (c, r, g)
    assert store.snapshots().count() == len(rows)


def test_streamed_feeds_equal_batch_ingest(spark):
    from arremate.plans import ingest as PI
    from arremate.plans import streams
    d = sf_dir("sf0.001")
    got = sorted(streams.stream_ingest_feeds(spark, d).collect(), key=repr)
    want = sorted(PI.stages(spark, d).snapshot_rows().collect(), key=repr)
    assert len(got) > 0 and got == want


def test_folder_of_downloaded_files_ingests_like_the_manifest(spark):
    from arremate.sources.feeds import read_feed_folder
    rng = random.Random(11)
    snap = latest_snapshot(tables.snapshots(spark, sf_dir("sf0.001")))
    rows = [r.asDict() for r in snap.where(F.col("uf").isin("SP", "RJ")).collect()]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bodies = {}
    for src in ("SP", "RJ"):
        bodies[src] = render([r for r in rows if r["uf"] == src], src, rng)
        with open(f"{folder}/Lista_imoveis_{src}.csv", "wb") as fh:
            fh.write(bodies[src])
    with open(f"{folder}/notes.csv", "wb") as fh:
        fh.write(b"not a state list")
    from_folder = read_feed_folder(spark, folder, RUN)
    assert sorted(r.source for r in from_folder.select("source").collect()) == ["RJ", "SP"]
    manifest_rows = feed_frame(spark, [{"fetch_id": i + 1, "source": s, "content": bodies[s]}
                                       for i, s in enumerate(("SP", "RJ"))])
    got = sorted(FeedStages(from_folder, sources(spark)).snapshot_rows().collect(), key=repr)
    want = sorted(FeedStages(manifest_rows, sources(spark)).snapshot_rows().collect(), key=repr)
    assert len(got) == len(rows) and got == want


def test_feed_stream_resumes_after_a_stop(spark):
    from arremate.plans import ingest as PI
    from arremate.streaming.feeds import start_feed_stream
    d = sf_dir("sf0.001")
    feed = tables.feed_files(spark, d)
    days = sorted(r[0] for r in feed.select(F.to_date("fetched_at").cast("string"))
                  .distinct().collect())
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    store = ListingStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"

    def ingest(ff, src, st):
        return ingest_runs(spark, ff, src, st, fail_on_empty=False)

    def land(selected):
        for day in selected:
            (feed.where(F.to_date("fetched_at") == F.lit(day).cast("date")).coalesce(1)
             .write.mode("append").parquet(landing))

    def run_stream():
        start_feed_stream(spark, landing, feed.schema, sources(spark), store, checkpoint,
                          ingest=ingest, max_files_per_trigger=3).awaitTermination()

    half = len(days) // 2
    land(days[:half])
    run_stream()
    land(days[half:])
    run_stream()
    got = sorted(store.snapshots().collect(), key=repr)
    want = sorted(PI.stages(spark, d).snapshot_rows().collect(), key=repr)
    assert len(days) > 1 and got == want
