"""Market questions over the archive, as ``(spark, data_dir)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators import browse as B
from arremate.operators import market as M
from arremate.operators.snapshots import latest_snapshot
from arremate.operators.stats import exact_median
from arremate.plans import history, ingest, lifecycle
from arremate.session import fresh_dir
from arremate.sources import tables


def asset_lookup(spark: SparkSession, data_dir: str, asset: str | None = None) -> DataFrame:
    """One asset's current record (seq 0) and its change log (seq 1 and up).

    Without ``asset``, the listed one that was logged at the most different prices.
    """
    snapshots, log = tables.snapshots(spark, data_dir), tables.price_history(spark, data_dir)
    if asset is None:
        prices = log.groupBy(S.KEY).agg(F.countDistinct("preco").alias("_n"))
        top = (latest_snapshot(snapshots, []).join(prices, S.KEY, "left")
               .orderBy(F.coalesce("_n", F.lit(0)).desc(), S.KEY).select(S.KEY).first())
        asset = top[0] if top else None
    record = B.asset_record(latest_snapshot(snapshots), asset).withColumn("seq", F.lit(0))
    rows = record.unionByName(B.asset_log(log, asset), allowMissingColumns=True)
    return rows.select(S.KEY, "seq", "observed_at", "observed_date", *S.TRACKED,
                       "uf", "cidade", "bairro", "endereco", "descricao", "link")


def median_asking_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median asking price of the early sightings in each state, however large."""
    return exact_median(tables.read_table(spark, data_dir, "early_prices"), ["uf"], "preco").select(
        "uf", F.col("rows").alias("sightings"), F.col("values").alias("prices"), F.col("median").alias("median_price"))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed run: download attempts, failed and rejected files, rows kept."""
    status = F.col("status")
    return ingest.ingest_report(spark, data_dir).groupBy("run_at").agg(
        F.sum("attempts").alias("attempts"), F.count_if(status == "failed").alias("failed"),
        F.count_if(status.isin("no_key", "duplicate_column")).alias("rejected"), F.sum("kept_rows").alias("kept_rows"))


def price_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bargains: price per square metre of the latest listings against their city's median."""
    return M.price_per_area(latest_snapshot(tables.snapshots(spark, data_dir), ["uf", "cidade", "preco", "descricao"]))


def asking_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How asking prices of the same assets moved from run to run in each state."""
    return M.asking_price_index(tables.snapshots(spark, data_dir))


def fill_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived run, with a state's last good listings where its file failed."""
    return M.fill_outages(tables.snapshots(spark, data_dir), tables.feed_sources(spark, data_dir))


def wait_or_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often waiting paid in each sale stage."""
    target = fresh_dir(spark, "filled")  # read several times, so worked out once
    filled = M.fill_outages(tables.snapshots(spark, data_dir), tables.feed_sources(spark, data_dir),
                            ["modalidade", "preco"]).select(S.KEY, "observed_at", "modalidade", "preco")
    filled.write.parquet(target)
    return M.wait_or_buy(spark.read.schema(filled.schema).parquet(target))


def price_drop_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's price falls per recipient, written as one file for each and read back."""
    digests = M.price_drop_digests(
        lifecycle.price_drop_alerts(spark, data_dir), tables.read_table(spark, data_dir, "alert_subscriptions"),
        latest_snapshot(tables.snapshots(spark, data_dir), ["uf", "cidade", "link"]))
    target = fresh_dir(spark, "digests")
    recipient = F.sha1(F.concat_ws(":", "channel", "address"))  # a name without special characters
    (digests.withColumn("recipient", recipient).repartition("recipient").sortWithinPartitions("recipient", S.KEY)
     .write.partitionBy("recipient").parquet(target))
    return spark.read.schema(digests.schema).parquet(target).select(*digests.columns)


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternatives for a buyer: the five listings of the same kind and city closest in price."""
    return M.similar_listings(latest_snapshot(tables.snapshots(spark, data_dir), ["uf", "cidade", "preco", "descricao", "link"]))


def listing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per latest listing, written as Parquet files for reporting tools and read back."""
    facts = M.listing_facts(
        latest_snapshot(tables.snapshots(spark, data_dir), [c for c in S.SNAPSHOT_COLUMNS if c not in ("endereco", "descricao")]),
        history.registry_rows(spark, data_dir), history.full_log(spark, data_dir), lifecycle.price_drops(spark, data_dir),
        lifecycle.stage_durations(spark, data_dir), tables.feed_sources(spark, data_dir))
    target = fresh_dir(spark, "listing-facts")
    facts.write.parquet(target)
    return spark.read.schema(facts.schema).parquet(target)
