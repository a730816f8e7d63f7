"""Browsing queries over the latest archived snapshot, as ``(spark, data_dir)`` jobs.

These are what the listing screen asks: headline, filter choices, filtered
listings, saved-search results and statistics. Each reads the tables of
``data_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arremate import schema as S
from arremate.operators import browse as B
from arremate.operators import snapshots as snap
from arremate.sources import tables
from arremate.sources.export import export_csv_folder, read_export


# What saved searches look at.
SEARCHED = ("uf", "cidade", "modalidade", "preco", "desconto", "bairro", "endereco")


def _latest(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return snap.latest_snapshot(tables.snapshots(spark, data_dir), columns)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest run's rows, each once: the input of every browsing query."""
    return _latest(spark, data_dir)


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the latest snapshot was taken, how many assets it lists, in how many states."""
    return B.snapshot_summary(_latest(spark, data_dir, ["uf"]))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices for state and sale stage: distinct values, in code point order."""
    return B.facet_values(_latest(spark, data_dir, ["uf", "modalidade"]))


def dependent_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved search, the city choices within its selected states."""
    return B.dependent_facet(_latest(spark, data_dir, ["uf", "cidade"]), tables.search_specs(spark, data_dir))


def price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default price range (0 to the highest price) and whether the filter is on."""
    return B.price_bounds(_latest(spark, data_dir, ["preco"]))


def filter_in(spark: SparkSession, data_dir: str,
              ufs: Sequence[str] = ("SP", "MG"), cidades: Sequence[str] = (),
              modalidades: Sequence[str] = ("2º Leilão", "Venda Direta Online")) -> DataFrame:
    """Listings in the chosen states, cities and stages (empty list = any)."""
    return B.filter_in(_latest(spark, data_dir, ["uf", "cidade", "modalidade"]), ufs, cidades, modalidades) \
        .select(S.KEY, "uf", "modalidade")


def filter_price_range(spark: SparkSession, data_dir: str,
                       lo: float = 100000.0, hi: float = 300000.0) -> DataFrame:
    """Listings priced within [lo, hi], keeping those without a price."""
    return B.filter_price_range(_latest(spark, data_dir, ["preco"]), lo, hi).select(S.KEY, "preco")


def filter_min_discount(spark: SparkSession, data_dir: str, minimum: float = 40) -> DataFrame:
    """Listings whose discount reaches ``minimum`` (missing counts as 0)."""
    return B.filter_min_discount(_latest(spark, data_dir, ["desconto"]), minimum).select(S.KEY, "desconto")


def search_address(spark: SparkSession, data_dir: str, search: str = " Jardim ") -> DataFrame:
    """Listings whose neighbourhood and address match the lower-cased search pattern."""
    return B.search_address(_latest(spark, data_dir, ["bairro", "endereco"]), search).select(S.KEY)


def filter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (saved search, listing) pair where the listing passes all active filters."""
    return B.filter_listings(_latest(spark, data_dir, SEARCHED), tables.search_specs(spark, data_dir))


def listing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved search: validity, kept listings, mean and exact median price, mean discount."""
    return B.listing_kpis(_latest(spark, data_dir, SEARCHED), tables.search_specs(spark, data_dir))


def kpi_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of every saved search as the screen shows them."""
    return B.kpi_text(listing_kpis(spark, data_dir).drop("valid"))


def kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing statistics of the latest snapshot per state as stored."""
    return B.stats_by(_latest(spark, data_dir, ["uf", "preco", "desconto"]), ["uf"])


def kpis_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing statistics of the latest snapshot per sale stage."""
    return B.stats_by(_latest(spark, data_dir, ["modalidade", "preco", "desconto"]), ["modalidade"])


def kpis_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing statistics of the latest snapshot per region of the country."""
    return B.stats_by_region(_latest(spark, data_dir, ["uf", "preco", "desconto"]), tables.feed_sources(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cities with most listings in each state."""
    return B.top_cities(_latest(spark, data_dir, ["uf", "cidade"])).select("uf", "cidade", "listings", "position")


def asset_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record of every registered or listed asset, or marked not listed."""
    return B.asset_detail(_latest(spark, data_dir), tables.asset_meta(spark, data_dir))


def daily_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archived run and state: listings, mean and median price, mean discount."""
    rows = snap.distinct_rows(tables.snapshots(spark, data_dir), [
        S.KEY, "observed_at", "observed_date", "uf", "preco", "desconto"])
    stats = B.stats_by(rows, ["observed_at", "observed_date", "uf"])
    return stats.select(
        "observed_at", "observed_date", "uf",
        "listings", "mean_price", "median_price", "mean_discount")


def export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               single_file: bool = False) -> DataFrame:
    """Write the default listing view as a ``;`` text export and read it back."""
    from arremate.session import fresh_dir
    target = out_dir or fresh_dir(spark, "export")
    view = B.default_listing_view(_latest(spark, data_dir))
    export_csv_folder(view.select(*S.SNAPSHOT_COLUMNS), target, single_file=single_file)
    return read_export(spark, target)


def listing_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest listings kept by the default filters, as the listing table shows them."""
    return B.listing_view(B.default_listing_view(_latest(spark, data_dir, [c for c, _ in B.LISTING_LABELS])))
