"""Data-quality checks and repairs for archived snapshots and the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.functions.text import nan_word_to_null, strip_space
from arremate.operators.history import distinct_log
from arremate.operators.snapshots import distinct_rows

# Text columns where older runs stored the word 'nan' for a missing value.
NAN_TEXT_COLUMNS = ("cidade", "bairro", "endereco", "modalidade", "descricao", "link")


def clean_archived_text(snapshots: DataFrame) -> DataFrame:
    """Each stored row once, with the word 'nan' in text columns turned into null."""
    rows = distinct_rows(snapshots)
    return rows.select(*[nan_word_to_null(F.col(c)).alias(c) if c in NAN_TEXT_COLUMNS
                         else F.col(c) for c in S.SNAPSHOT_COLUMNS])


def source_grid(run_times: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per (run, source): each run row gets the fixed source list and explodes it.

    The source list is a scalar subquery over the small sources table, so no
    join pairs the two tables.
    """
    listed = sources.select(F.array_sort(F.collect_list(F.struct("source_ord", "source"))))
    return run_times.select(
        "observed_at", F.inline(listed.scalar()))


def source_coverage(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows per state per run against the run before; ``missing`` when zero."""
    rows = distinct_rows(snapshots, [S.KEY, "observed_at", "uf"])
    counts = (rows.select("observed_at", strip_space(F.col("uf")).alias("source"))
              .where(F.col("source").isNotNull())
              .groupBy("observed_at", "source").agg(F.count(F.lit(1)).alias("_n")))
    grid = source_grid(rows.select("observed_at").distinct(), sources)
    out = grid.join(counts, ["observed_at", "source"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    w = Window.partitionBy("source").orderBy("observed_at")
    return out.select(
        "observed_at", "source", "source_ord", n.alias("row_count"),
        F.lag(n).over(w).alias("prev_row_count"), (n == 0).alias("missing"))


def validate_snapshots(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Per run: rows, repeated rows and keys, null prices, 'nan' text, missing states.

    Distinct rows are told apart by asset, run and a 64-bit hash of the whole
    row, so the long text columns are not shuffled.
    """
    nan_any = F.lit(False)
    for c in NAN_TEXT_COLUMNS:
        nan_any = nan_any | F.coalesce(F.col(c) == "nan", F.lit(False))
    tagged = snapshots.select(
        S.KEY, "observed_at", F.xxhash64(*S.SNAPSHOT_COLUMNS).alias("_h"),
        F.col("preco").isNull().alias("_null_price"), nan_any.alias("_nan"))
    totals = tagged.groupBy("observed_at").agg(F.count(F.lit(1)).alias("row_count"))
    distinct = tagged.dropDuplicates([S.KEY, "observed_at", "_h"])
    per_key = distinct.groupBy("observed_at", S.KEY).agg(F.count(F.lit(1)).alias("_c"))
    rep_keys = per_key.groupBy("observed_at").agg(
        F.sum(F.when(F.col("_c") > 1, 1).otherwise(0)).alias("repeated_keys"))
    per_run = distinct.groupBy("observed_at").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.col("_null_price").cast("int")).alias("null_price"),
        F.sum(F.col("_nan").cast("int")).alias("nan_text"))
    coverage = source_coverage(snapshots, sources)
    missing = (coverage.where("missing").groupBy("observed_at")
               .agg(F.array_sort(F.collect_list(F.struct("source_ord", "source"))).alias("_m")))
    out = (totals.join(per_run, "observed_at").join(rep_keys, "observed_at")
           .join(missing, "observed_at", "left"))
    return out.select(
        "observed_at", F.col("row_count").cast("bigint"),
        (F.col("row_count") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
        F.col("repeated_keys").cast("bigint"), F.col("null_price").cast("bigint"),
        F.col("nan_text").cast("bigint"),
        F.coalesce(F.transform("_m", lambda s: s["source"]),
                   F.array().cast("array<string>")).alias("missing_sources"))


def history_consistency(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Assets where the log and registry disagree or the log holds repeats."""
    counts = log.groupBy(S.KEY).agg(F.count(F.lit(1)).alias("_rows"))
    dl = distinct_log(log)
    w = Window.partitionBy(S.KEY).orderBy("observed_at")
    prev = F.lag(F.struct(*S.TRACKED)).over(w)
    seq = dl.withColumn("_p", prev)
    same = F.lit(True)
    for c in S.TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"_p.{c}"))
    per = seq.groupBy(S.KEY).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("_p").isNotNull() & same, 1).otherwise(0)).alias("repeats"),
        F.max("observed_date").alias("_max_date"))
    logged = counts.join(per, S.KEY).withColumn("_in_log", F.lit(True))
    reg = registry.select(S.KEY, "first_seen", "last_seen", F.lit(True).alias("_in_reg"))
    j = logged.join(reg, S.KEY, "full_outer")
    in_log, in_reg = F.col("_in_log").isNotNull(), F.col("_in_reg").isNotNull()
    backwards = in_reg & (F.coalesce(F.col("last_seen") < F.col("_max_date"), F.lit(False))
                          | F.coalesce(F.col("last_seen") < F.col("first_seen"), F.lit(False)))
    out = j.select(
        S.KEY, (in_log & ~in_reg).alias("no_registry"), (in_reg & ~in_log).alias("no_log"),
        F.coalesce(F.col("_rows") - F.col("_distinct"), F.lit(0)).cast("bigint")
        .alias("stored_twice"),
        F.coalesce(F.col("repeats"), F.lit(0)).cast("bigint").alias("repeats"),
        backwards.alias("seen_backwards"))
    return out.where(F.col("no_registry") | F.col("no_log") | (F.col("stored_twice") > 0)
                     | (F.col("repeats") > 0) | F.col("seen_backwards"))
