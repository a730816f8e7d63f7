"""Browsing queries over a snapshot: facets, filters, saved searches, KPIs.

Every function takes the snapshot to browse (usually the latest one, see
``operators.snapshots.latest_snapshot``) and returns a lazy DataFrame.

Saved searches are matched with an equi-join instead of pairing every search
with every listing: each listing emits the eight (state, city, stage) keys it
can satisfy, where a dimension is either its own value or the wildcard, and
each search emits the keys its lists allow (the wildcard for an empty list).
Only listings passing the membership filters meet a search; price, discount
and address search are then checked on those pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.functions.text import strip_space
from arremate.operators.stats import listing_stats


_WILDCARD = "*"
_MEMBER = "="


def snapshot_summary(latest: DataFrame) -> DataFrame:
    """When the snapshot was taken, how many assets it lists, in how many states."""
    return latest.agg(
        F.max("observed_at").alias("last_update"),
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("uf").alias("states"),
    )


def facet_values(latest: DataFrame, facets: Sequence[str] = ("uf", "modalidade")) -> DataFrame:
    """Distinct non-null values per facet column, ranked by code point order."""
    parts = [
        latest.where(F.col(c).isNotNull())
        .select(F.lit(c).alias("facet"), F.col(c).alias("facet_value"))
        .distinct()
        for c in facets
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    w = Window.partitionBy("facet").orderBy("facet_value")
    return values.withColumn("position", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- price bounds

def price_bound_hi(latest: DataFrame) -> Column:
    """Scalar: the highest price if above zero, else zero."""
    return latest.select(
        F.coalesce(F.greatest(F.max("preco"), F.lit(0.0)), F.lit(0.0))).scalar()


def price_bounds(latest: DataFrame) -> DataFrame:
    """Default price range (0, highest price) and whether the filter is on."""
    hi = F.coalesce(F.greatest(F.max("preco"), F.lit(0.0)), F.lit(0.0))
    return latest.agg(
        F.lit(0.0).alias("lo"), hi.alias("hi"), (hi > 0).alias("active"))


# ------------------------------------------------------------ single filters

def in_list(c: Column, values: Sequence[str]) -> Column | None:
    """Exact membership, or None (no filter) for an empty list."""
    return c.isin(*values) if values else None


def price_in_range(price: Column, lo, hi, active: Column | bool = True) -> Column:
    """Inclusive range that keeps missing prices; everything when inactive."""
    if not isinstance(active, Column):
        active = F.lit(bool(active))
    return ~active | price.isNull() | price.between(lo, hi)


def discount_at_least(discount: Column, minimum) -> Column:
    """Missing discount counts as 0; a minimum of 0 keeps every row."""
    if not isinstance(minimum, Column):
        minimum = F.lit(minimum)
    return (minimum <= 0) | (F.coalesce(discount, F.lit(0.0)) >= minimum)


def search_pattern(text: Column) -> Column:
    """The search text trimmed and lower-cased, used as a regular expression."""
    return F.lower(strip_space(text))


def search_subject() -> Column:
    """Lower-cased neighbourhood and address, joined by a space."""
    return F.lower(F.concat(
        F.coalesce(F.col("bairro"), F.lit("")), F.lit(" "),
        F.coalesce(F.col("endereco"), F.lit(""))))


def is_valid_pattern(pattern: Column) -> Column:
    """Whether Java's regex engine accepts the pattern (null stays null)."""
    return F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def filter_in(latest: DataFrame, ufs: Sequence[str] = (), cidades: Sequence[str] = (),
              modalidades: Sequence[str] = ()) -> DataFrame:
    conds = [c for c in (in_list(F.col("uf"), ufs), in_list(F.col("cidade"), cidades),
                         in_list(F.col("modalidade"), modalidades)) if c is not None]
    out = latest
    for c in conds:
        out = out.where(c)
    return out


def filter_price_range(latest: DataFrame, lo: float, hi: float) -> DataFrame:
    """Rows priced in [lo, hi] or unpriced; all rows when the snapshot has no positive price."""
    active = price_bound_hi(latest) > 0
    return latest.where(price_in_range(F.col("preco"), F.lit(lo), F.lit(hi), active))


def filter_min_discount(latest: DataFrame, minimum: float) -> DataFrame:
    return latest.where(discount_at_least(F.col("desconto"), minimum))


def search_address(latest: DataFrame, text: str, literal: bool = False) -> DataFrame:
    """Rows whose ``bairro + " " + endereco`` contains the lower-cased pattern.

    The pattern uses Java's regex dialect; an invalid one raises. With
    ``literal=True`` the text is matched as plain text instead.
    """
    pattern = text.strip().lower()
    if literal:
        return latest.where(search_subject().contains(pattern))
    return latest.where(F.regexp_like(search_subject(), F.lit(pattern)))


@dataclass(frozen=True)
class FilterSpec:
    """One set of browsing filters; empty lists and None mean "off"."""

    ufs: tuple[str, ...] = ()
    cidades: tuple[str, ...] = ()
    modalidades: tuple[str, ...] = ()
    price_range: tuple[float, float] | None = None
    min_discount: float = 0
    search: str | None = None

    def predicate(self, price_active: Column | bool = True) -> Column:
        """The AND of the active filters as one Column."""
        conds = [c for c in (in_list(F.col("uf"), self.ufs),
                             in_list(F.col("cidade"), self.cidades),
                             in_list(F.col("modalidade"), self.modalidades)) if c is not None]
        if self.price_range is not None:
            lo, hi = self.price_range
            conds.append(price_in_range(F.col("preco"), F.lit(lo), F.lit(hi), price_active))
        if self.min_discount:
            conds.append(discount_at_least(F.col("desconto"), self.min_discount))
        if self.search:
            conds.append(F.regexp_like(search_subject(), F.lit(self.search.strip().lower())))
        out = F.lit(True)
        for c in conds:
            out = out & c
        return out


def filter_listings_by(latest: DataFrame, spec: FilterSpec) -> DataFrame:
    """Rows of the snapshot passing one filter spec (the default price range when unset)."""
    hi = price_bound_hi(latest)
    if spec.price_range is None:
        spec = FilterSpec(spec.ufs, spec.cidades, spec.modalidades, (0.0, None),
                          spec.min_discount, spec.search)
    lo, given_hi = spec.price_range
    upper = F.lit(given_hi) if given_hi is not None else hi
    rest = FilterSpec(spec.ufs, spec.cidades, spec.modalidades, None,
                      spec.min_discount, spec.search)
    return latest.where(rest.predicate()
                        & price_in_range(F.col("preco"), F.lit(lo), upper, hi > 0))


def default_listing_view(latest: DataFrame) -> DataFrame:
    """Rows kept by the default filters: only the default price range applies."""
    return filter_listings_by(latest, FilterSpec())


# --------------------------------------------------------- saved searches

def _spec_keys(values: Column) -> Column:
    members = F.transform(F.filter(F.coalesce(values, F.array().cast("array<string>")),
                                   lambda v: v.isNotNull()),
                          lambda v: F.concat(F.lit(_MEMBER), v))
    return F.when(F.size(F.coalesce(values, F.array())) > 0, F.array_distinct(members)) \
        .otherwise(F.array(F.lit(_WILDCARD)))


def prepare_specs(specs: DataFrame) -> DataFrame:
    """Saved searches with their derived pattern and validity flags."""
    busca = F.col("busca")
    search_on = busca.isNotNull() & (busca != "")
    pattern = search_pattern(busca)
    return specs.select(
        "spec_id", "ufs", "cidades", "modalidades", "preco_min", "preco_max",
        "desconto_min",
        search_on.alias("search_on"),
        F.when(search_on, pattern).alias("pattern"),
        (~search_on | is_valid_pattern(pattern)).alias("valid"),
    )


def _listing_keys(df: DataFrame) -> DataFrame:
    dims = [F.concat(F.lit(_MEMBER), F.col(c)) for c in ("uf", "cidade", "modalidade")]
    wild = F.lit(_WILDCARD)
    combos = [F.struct(a.alias("k_uf"), b.alias("k_cidade"), c.alias("k_mod"))
              for a in (dims[0], wild) for b in (dims[1], wild) for c in (dims[2], wild)]
    return df.select("*", F.inline(F.array(*combos)))


def _spec_key_rows(prepared: DataFrame) -> DataFrame:
    return (prepared.where("valid")
            .select("spec_id", "preco_min", "preco_max", "desconto_min", "search_on",
                    "pattern",
                    F.explode(_spec_keys(F.col("ufs"))).alias("k_uf"),
                    F.col("cidades"), F.col("modalidades"))
            .select("*", F.explode(_spec_keys(F.col("cidades"))).alias("k_cidade"))
            .select("*", F.explode(_spec_keys(F.col("modalidades"))).alias("k_mod"))
            .drop("cidades", "modalidades"))


def match_specs(latest: DataFrame, specs: DataFrame,
                carry: Sequence[str] = ("preco", "desconto"),
                bound_hi: Column | None = None) -> DataFrame:
    """(spec_id, numero_imovel, *carry) for every listing each valid search keeps.

    Price bounds come from ``latest`` itself: the upper bound of a search
    without one is the snapshot's highest price, and the price filter is off
    when that is not positive. ``bound_hi`` may name a per-row column holding
    that highest price instead (for rows of several runs). A search with an
    invalid pattern keeps nothing.
    """
    hi = price_bound_hi(latest) if bound_hi is None else bound_hi
    extra = [] if bound_hi is None else [c for c in latest.columns if c.startswith("_")]
    cols = list(dict.fromkeys([S.KEY, "uf", "cidade", "modalidade", "preco", "desconto",
                               "bairro", "endereco", *carry, *extra]))
    listings = _listing_keys(latest.select(*cols))
    keys = _spec_key_rows(prepare_specs(specs))
    pairs = listings.join(keys, ["k_uf", "k_cidade", "k_mod"])
    upper = F.coalesce(F.col("preco_max"), hi)
    keep = (price_in_range(F.col("preco"), F.col("preco_min"), upper, hi > 0)
            & discount_at_least(F.col("desconto"), F.col("desconto_min"))
            & F.when(~F.col("search_on"), F.lit(True))
               .otherwise(F.regexp_like(search_subject(), F.col("pattern"))))
    return pairs.where(keep).select("spec_id", *dict.fromkeys([S.KEY, *carry]))


def run_price_bounds(rows: DataFrame) -> DataFrame:
    """(observed_at, _run_hi): the highest price of each run if above zero, else zero."""
    return rows.groupBy("observed_at").agg(
        F.coalesce(F.greatest(F.max("preco"), F.lit(0.0)), F.lit(0.0)).alias("_run_hi"))


def filter_listings(latest: DataFrame, specs: DataFrame) -> DataFrame:
    """Every (saved search, listing) pair where the listing passes the search."""
    return match_specs(latest, specs, carry=()).select("spec_id", S.KEY)


def listing_kpis(latest: DataFrame, specs: DataFrame) -> DataFrame:
    """Per saved search: validity, kept rows, mean and median price, mean discount."""
    kept = match_specs(latest, specs)
    stats = listing_stats(kept, ["spec_id"])
    prepared = prepare_specs(specs).select("spec_id", "valid")
    out = prepared.join(stats, "spec_id", "left")
    valid = F.col("valid")
    return out.select(
        "spec_id", "valid",
        F.when(valid, F.coalesce(F.col("listings"), F.lit(0))).cast("bigint").alias("listings"),
        F.when(valid, F.col("mean_price")).alias("mean_price"),
        F.when(valid, F.col("median_price")).alias("median_price"),
        F.when(valid, F.col("mean_discount")).alias("mean_discount"),
    )


def dependent_facet(latest: DataFrame, specs: DataFrame) -> DataFrame:
    """Per saved search, the distinct cities within its selected states, ranked."""
    pairs = (latest.where(F.col("cidade").isNotNull())
             .select("uf", "cidade").distinct())
    keyed = pairs.select("cidade", F.explode(F.array(
        F.concat(F.lit(_MEMBER), F.col("uf")), F.lit(_WILDCARD))).alias("k_uf"))
    spec_keys = specs.select("spec_id", F.explode(_spec_keys(F.col("ufs"))).alias("k_uf"))
    spec_keys = spec_keys
    cities = keyed.join(spec_keys, "k_uf").select("spec_id", "cidade").distinct()
    w = Window.partitionBy("spec_id").orderBy("cidade")
    return cities.withColumn("position", F.row_number().over(w).cast("int"))


# ------------------------------------------------------------ other views

def asset_detail(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Every registered or listed asset with its current record, or not listed."""
    current = latest.select(
        S.KEY, F.lit(True).alias("_listed"), "uf", "cidade", "bairro", "endereco",
        "modalidade", "preco", "valor_avaliacao", "desconto", "descricao", "link")
    keys = registry.select(S.KEY).distinct()
    out = keys.join(current, S.KEY, "full_outer")
    return out.select(
        S.KEY, F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        "uf", "cidade", "bairro", "endereco", "modalidade", "preco",
        "valor_avaliacao", "desconto", "descricao", "link")


def top_cities(latest: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` cities with most listings per state (ties by city name)."""
    counts = (latest.where(F.col("uf").isNotNull() & F.col("cidade").isNotNull())
              .groupBy("uf", "cidade").agg(F.count(F.lit(1)).alias("listings")))
    w = Window.partitionBy("uf").orderBy(F.desc("listings"), F.asc("cidade"))
    ranked = counts.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= n)


def stats_by(latest: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Listing statistics per group of the snapshot (null is a group)."""
    return listing_stats(latest, group_cols)


def stats_by_region(latest: DataFrame, sources: DataFrame) -> DataFrame:
    """Listing statistics per region of the state each listing names."""
    regions = sources.select(F.col("source").alias("_src"), "region")
    tagged = latest.join(regions, strip_space(F.col("uf")) == F.col("_src"), "left")
    return listing_stats(tagged, ["region"])


def price_drop_alerts(snapshots: DataFrame, specs: DataFrame) -> DataFrame:
    """Per saved search, listings of the newest run cheaper than at their previous run.

    The previous price is the asset's price at its latest earlier run, however
    long ago. It comes from a partial aggregate over the archive, so only one
    row per asset crosses the shuffle.
    """
    from arremate.operators.snapshots import distinct_rows, newest_run_time
    newest = newest_run_time(snapshots)
    latest = distinct_rows(snapshots.where(F.col("observed_at") == newest), [
        S.KEY, "uf", "cidade", "modalidade", "preco", "desconto", "bairro", "endereco"])
    before = (snapshots.where(F.col("observed_at") < newest)
              .groupBy(S.KEY).agg(F.max_by("preco", "observed_at").alias("old_price")))
    drops = (latest.select(S.KEY, F.col("preco").alias("new_price")).join(before, S.KEY)
             .where(F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
                    & (F.col("new_price") < F.col("old_price"))))
    # Only cheaper listings meet the searches; the default price bound is still the whole run's.
    out = match_specs(latest.join(drops, S.KEY), specs, carry=("old_price", "new_price"),
                      bound_hi=price_bound_hi(latest))
    return out.select(
        "spec_id", S.KEY, "old_price", "new_price",
        F.when(F.col("old_price") != 0,
               F.lit(100.0) * (F.col("old_price") - F.col("new_price")) / F.col("old_price"))
        .alias("drop_pct"))


ALERT_COLUMNS = ("spec_id", S.KEY, "observed_at", "old_price", "new_price")


def run_price_alerts(rows: DataFrame, prior_state: DataFrame | None,
                     specs: DataFrame) -> DataFrame:
    """Alerts for runs as they are applied to the change log.

    A row appended to the log alerts when its price and the price of the
    element before it (the asset's last logged state or its previous appended
    row) are both known and the new one is lower. It is reported for every
    saved search that keeps the asset in that run, the run's own rows serving
    as the browsed snapshot. What the searches look at goes along with each row while
    prices are compared, so the rows are moved once. Copies of a row alert once.
    """
    from arremate.operators.history import changes_in_sequence
    changes = changes_in_sequence(rows, prior_state, with_previous_price=True,
                                  carry=("uf", "cidade", "bairro", "endereco"))
    falls = changes.where(F.col("prev_preco").isNotNull() & F.col("preco").isNotNull()
                          & (F.col("preco") < F.col("prev_preco")))
    pairs = match_specs(falls.join(F.broadcast(run_price_bounds(rows)), "observed_at"), specs,
                        carry=("observed_at", "prev_preco", "preco"), bound_hi=F.col("_run_hi"))
    return pairs.select(
        "spec_id", S.KEY, "observed_at", F.col("prev_preco").alias("old_price"),
        F.col("preco").alias("new_price"))


# Display labels of the listing table, in screen order.
LISTING_LABELS = (
    ("numero_imovel", "Nº"), ("uf", "UF"), ("cidade", "Cidade"), ("bairro", "Bairro"),
    ("endereco", "Endereço"), ("preco", "Preço (R$)"), ("valor_avaliacao", "Avaliação (R$)"),
    ("desconto", "Desconto (%)"), ("modalidade", "Modalidade"), ("link", "Link"),
)


def listing_view(filtered: DataFrame) -> DataFrame:
    """The listing table: ten columns under display labels, numbers as whole-number text.

    Money reads ``R$ 123457`` and discounts ``38%``, rounded half to even;
    a missing number stays null.
    """
    def whole(c: Column) -> Column:
        return F.bround(c, 0).cast("decimal(38,0)").cast("string")

    shown = {
        "preco": F.concat(F.lit("R$ "), whole(F.col("preco"))),
        "valor_avaliacao": F.concat(F.lit("R$ "), whole(F.col("valor_avaliacao"))),
        "desconto": F.concat(whole(F.col("desconto")), F.lit("%")),
    }
    return filtered.select(*[shown.get(c, F.col(c)).alias(label) for c, label in LISTING_LABELS])


# ------------------------------------------------------------ one asset

def asset_record(latest: DataFrame, asset_id: str) -> DataFrame:
    """The current record of one asset (the filter reaches the scan)."""
    return latest.where(F.col(S.KEY) == F.lit(asset_id))


def asset_log(log: DataFrame, asset_id: str) -> DataFrame:
    """One asset's logged rows, each once, in time order, numbered from 1."""
    rows = log.where(F.col(S.KEY) == F.lit(asset_id)).select(*S.LOG_COLUMNS).distinct()
    w = Window.partitionBy(S.KEY).orderBy("observed_at")
    return rows.withColumn("seq", F.row_number().over(w).cast("int")).orderBy("seq")


def kpi_text(kpis: DataFrame) -> DataFrame:
    """Display text of listing statistics: ``1,234`` listings, ``R$ 123,457``, ``38%``.

    Numbers are rounded half to even, and a negative one that rounds to 0 keeps
    its sign. Only money and counts have thousands separators. A statistic
    without values stays null.
    """
    def whole(c: str) -> Column:
        return F.format_number(F.col(c), 0)

    extra = [c for c in kpis.columns if c not in ("listings", "mean_price", "median_price",
                                                  "mean_discount")]
    return kpis.select(
        *extra,
        F.format_number(F.col("listings"), 0).alias("listings_text"),
        F.concat(F.lit("R$ "), whole("mean_price")).alias("mean_price_text"),
        F.concat(F.lit("R$ "), whole("median_price")).alias("median_price_text"),
        F.concat(F.replace(whole("mean_discount"), F.lit(","), F.lit("")), F.lit("%")).alias("mean_discount_text"))
