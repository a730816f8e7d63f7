"""What buyers ask of the archive: bargains, price trends, outages bridged, and whether to wait."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.functions.text import strip_space
from arremate.operators.lifecycle import run_index
from arremate.operators.quality import source_coverage
from arremate.operators.snapshots import distinct_rows, newest_run_time
from arremate.operators.stats import exact_median

# The usable floor area as descriptions state it; accents matter, case does not.
AREA_PATTERN = r"(?iu)área útil ([0-9]+(?:\.[0-9]+)?) m²"


def price_per_area(latest: DataFrame) -> DataFrame:
    """Price per square metre of each listing that states its area, against its city's exact median."""
    area = F.regexp_extract("descricao", AREA_PATTERN, 1)
    rows = (latest.withColumn("area_m2", F.when(area != "", area).cast("double"))
            .where((F.col("area_m2") > 0) & F.col("preco").isNotNull())
            .select(S.KEY, "uf", "cidade", "area_m2", (F.col("preco") / F.col("area_m2")).alias("price_m2")))
    cities = exact_median(rows, ["uf", "cidade"], "price_m2").select(
        F.col("uf").alias("_uf"), F.col("cidade").alias("_cidade"),
        F.col("values").alias("comparables"), F.col("median").alias("city_median"))
    same_city = F.col("uf").eqNullSafe(F.col("_uf")) & F.col("cidade").eqNullSafe(F.col("_cidade"))
    return rows.join(cities, same_city).drop("_uf", "_cidade").withColumn(
        "below_median_pct", F.try_divide(100 * (F.col("city_median") - F.col("price_m2")), "city_median"))


def asking_price_index(snapshots: DataFrame) -> DataFrame:
    """Per state and run: a price index from the same assets' prices, 100 in the state's first run.

    Each price is compared with the asset's previous one, so listings that come
    or go do not move the index.
    """
    priced = distinct_rows(snapshots.where("preco > 0"), [S.KEY, "observed_at", "uf", "preco"])
    before = F.lag("preco").over(Window.partitionBy(S.KEY).orderBy("observed_at"))
    moves = priced.select(strip_space(F.col("uf")).alias("uf"), "observed_at",
                          F.log(F.col("preco") / before).alias("_move"))
    runs = moves.groupBy("uf", "observed_at").agg(
        F.count("_move").alias("matched"), F.coalesce(F.avg("_move"), F.lit(0.0)).alias("_change"))
    state = Window.partitionBy("uf").orderBy("observed_at")
    since_first = F.sum("_change").over(state) - F.first("_change").over(state)
    return runs.select("uf", "observed_at", "matched", F.exp("_change").alias("change"),
                       (100 * F.exp(since_first)).alias("price_index"))


def fill_outages(snapshots: DataFrame, sources: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Every run, completed with the last good listings of states whose file is missing.

    ``carried_from`` is the run that a carried row comes from, null for a run's own rows.
    ``columns`` names what is needed besides asset, run and state (default: every column).
    """
    columns = [c for c in S.SNAPSHOT_COLUMNS if not columns or c in (S.KEY, "observed_at", "observed_date", "uf", *columns)]
    # Dealt out by key first, so that no task keeps a whole input split to look for copies in it.
    own = snapshots.select(*columns).repartition(S.KEY, "observed_at").distinct()
    last_good = F.last(F.when(~F.col("missing"), F.col("observed_at")), ignorenulls=True).over(
        Window.partitionBy("source").orderBy("observed_at"))
    gaps = (source_coverage(snapshots, sources).withColumn("carried_from", last_good)
            .where("missing and carried_from is not null")
            .select("source", "carried_from", F.col("observed_at").alias("_run")))
    dates = snapshots.select(F.col("observed_at").alias("_run"), F.col("observed_date").alias("_date")).distinct()
    copied = [c for c in columns if c not in (S.KEY, "observed_at", "observed_date")]
    # There is one gap at most for each run and source. Copies of a carried row are one in the aggregate, and
    # the anti join asks only for keys, so all columns of all rows are moved just once, for ``own``.
    carried = (snapshots.join(F.broadcast(gaps.join(dates, "_run")), (strip_space(F.col("uf")) == F.col("source"))
                              & (F.col("observed_at") == F.col("carried_from")))
               .groupBy(S.KEY, "_run", "_date")
               .agg(F.max_by(F.struct("carried_from", *copied), "carried_from").alias("_r"))
               .select(S.KEY, "_r.*", F.col("_run").alias("observed_at"), F.col("_date").alias("observed_date"))
               .join(snapshots.select(S.KEY, "observed_at"), [S.KEY, "observed_at"], "left_anti"))
    columns = [*columns, "carried_from"]
    return (own.withColumn("carried_from", F.lit(None).cast("timestamp_ntz")).select(*columns)
            .unionByName(carried.select(*columns)))


def wait_or_buy(filled: DataFrame) -> DataFrame:
    """Per sale stage: how many listings got cheaper after entering it, left first, or are still open.

    ``filled`` has no gaps from failed files (:func:`fill_outages`). The medians
    are over the listings that got cheaper: runs waited, and percent saved.
    """
    rows = filled.select(S.KEY, "observed_at", "modalidade", "preco")
    entries = (rows.where("preco > 0").groupBy(S.KEY, "modalidade")
               .agg(F.min(F.struct("observed_at", "preco")).alias("_e"))
               .select(S.KEY, "modalidade", F.col("_e.observed_at").alias("_from"), F.col("_e.preco").alias("_price")))
    # An asset has a handful of stages and one row per run, so few pairs meet here.
    later = rows.select(S.KEY, "observed_at", "preco")
    cheaper = (entries.join(later, S.KEY).where("observed_at > _from and preco < _price")
               .groupBy(S.KEY, "modalidade", "_from", "_price").agg(F.min(F.struct("observed_at", "preco")).alias("_c")))
    numbers = run_index(rows)
    first = numbers.select(F.col("observed_at").alias("_from"), F.col("run_no").alias("_a"))
    found = (cheaper.withColumn("_to", F.col("_c.observed_at")).join(first, "_from")
             .join(numbers.select(F.col("observed_at").alias("_to"), F.col("run_no").alias("_b")), "_to")
             .select(F.col(S.KEY).alias("_key"), F.col("modalidade").alias("_stage"), (F.col("_b") - F.col("_a")).alias("_runs"),
                     (100 * (F.col("_price") - F.col("_c.preco")) / F.col("_price")).alias("_pct")))
    listed = (rows.where(F.col("observed_at") == newest_run_time(filled)).select(F.col(S.KEY).alias("_now")).distinct())
    outcome = (entries.join(found, (F.col(S.KEY) == F.col("_key")) & F.col("modalidade").eqNullSafe(F.col("_stage")), "left")
               .join(listed, F.col(S.KEY) == F.col("_now"), "left"))
    got, open_ = F.col("_key").isNotNull(), F.col("_now").isNotNull()
    counts = outcome.groupBy("modalidade").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(got).alias("cheaper"),
        F.count_if(~got & ~open_).alias("gone"), F.count_if(~got & open_).alias("still_open"))
    for column, name in (("_runs", "median_runs"), ("_pct", "median_drop_pct")):
        median = exact_median(found, ["_stage"], column).select("_stage", F.col("median").alias(name))
        counts = counts.join(median, F.col("modalidade").eqNullSafe(F.col("_stage")), "left").drop("_stage")
    return counts


def price_drop_digests(alerts: DataFrame, subscriptions: DataFrame, latest: DataFrame) -> DataFrame:
    """Each price fall once per recipient (channel and address), with the searches that report it."""
    address = F.lower(strip_space(F.col("address")))
    wanted = (subscriptions.where("active").select("spec_id", "channel", address.alias("address"))
              .where("address <> ''").distinct())
    facts = ["old_price", "new_price", "drop_pct"]
    told = (alerts.join(wanted, "spec_id").groupBy("channel", "address", S.KEY)
            .agg(F.sort_array(F.collect_set("spec_id")).alias("spec_ids"), *[F.max(c).alias(c) for c in facts]))
    return told.join(latest.select(S.KEY, "uf", "cidade", "link"), S.KEY).select(
        "channel", "address", S.KEY, "spec_ids", *facts, "uf", "cidade", "link")


def similar_listings(listings: DataFrame, count: int = 5) -> DataFrame:
    """For every priced listing the ``count`` closest in price among those of its city and kind.

    The kind is the first word of the description. Listings of one price level stand together, and only
    the first few of a level can be among the closest; so a listing is compared with a few neighbouring
    levels, however many listings its city has. Equal gaps are ordered by asset number.
    """
    kind = F.nullif(F.lower(F.regexp_extract("descricao", r"(\p{L}+)", 1)), F.lit(""))
    group = ["uf", "cidade", "kind"]
    priced = (listings.where(F.abs("preco") < float("inf"))
              .select(S.KEY, "uf", "cidade", kind.alias("kind"), "preco", "link"))
    same_price = Window.partitionBy(*group, "preco").orderBy(S.KEY)
    first = priced.withColumn("_n", F.row_number().over(same_price)).where(F.col("_n") <= count + 1)
    levels = first.groupBy(*group, "preco").agg(F.collect_list(F.struct(
        F.col(S.KEY).alias("similar"), F.col("preco").alias("similar_preco"), F.col("link").alias("similar_link"))).alias("_level"))
    around = Window.partitionBy(*group).orderBy("preco").rowsBetween(-count, count)
    levels = levels.withColumn("_near", F.flatten(F.collect_list("_level").over(around)))
    own, near = priced.alias("own"), levels.alias("near")
    same = [F.col(f"own.{c}").eqNullSafe(F.col(f"near.{c}")) for c in (*group, "preco")]
    others = F.filter("near._near", lambda x: x["similar"] != F.col(f"own.{S.KEY}"))
    ranked = F.slice(F.array_sort(F.transform(others, lambda x: F.struct(
        F.abs(x["similar_preco"] - F.col("own.preco")).alias("price_gap"), x["similar"].alias("similar"),
        x["similar_preco"].alias("similar_preco"), x["similar_link"].alias("similar_link")))), 1, count)
    return (own.join(near, same).select(f"own.{S.KEY}", "own.kind", "own.preco", F.posexplode(ranked).alias("_at", "_s"))
            .select(S.KEY, (F.col("_at") + 1).cast("int").alias("position"), "kind", "preco", "_s.similar",
                    "_s.similar_preco", "_s.price_gap", "_s.similar_link"))


def listing_facts(latest: DataFrame, registry: DataFrame, full_log: DataFrame, drops: DataFrame, stints: DataFrame,
                  sources: DataFrame) -> DataFrame:
    """The latest listings, each with its region, time on offer, price path and current stage's start."""
    first_price = full_log.where(F.col("preco").isNotNull()).groupBy(S.KEY).agg(F.min_by("preco", "observed_at").alias("first_price"))
    cuts = drops.groupBy(S.KEY).agg(F.count(F.lit(1)).alias("price_cuts"))
    since = stints.groupBy(S.KEY).agg(F.max("started_at").alias("stage_since"))
    facts = latest.withColumn("source", strip_space(F.col("uf"))).join(sources.select("source", "region"), "source", "left")
    for known in (registry.select(S.KEY, "first_seen"), first_price, cuts, since):
        facts = facts.join(known, S.KEY, "left")
    change = F.when(F.col("first_price") != 0, 100 * (F.col("preco") - F.col("first_price")) / F.col("first_price"))
    return facts.select(
        S.KEY, "uf", "region", "cidade", "bairro", "preco", "valor_avaliacao", "desconto", "modalidade", "link", "first_seen",
        F.date_diff("observed_date", "first_seen").alias("days_listed"), "first_price", change.alias("price_change_pct"),
        F.coalesce("price_cuts", F.lit(0)).alias("price_cuts"), "stage_since")
