"""Asset lifecycle analytics over the change log and the archived runs.

Per-asset windows are partitioned by the asset number: one asset's rows are at
most one per run, so no window partition grows with the number of assets.
Tables of runs (one row per run) are small and bounded by the calendar; they
are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators.history import changed_fields
from arremate.operators.snapshots import distinct_rows, newest_run_time


# Stage test of a direct sale.
DIRECT_SALE_TEXT = "venda direta"


def _asset_window():
    return Window.partitionBy(S.KEY).orderBy("observed_at")


def _pct(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator != 0, F.lit(100.0) * numerator / denominator)


def stage_transitions(full_log: DataFrame) -> DataFrame:
    """Each logged change of sale stage, with the stage before and after."""
    w = _asset_window()
    seq = full_log.select(
        S.KEY, "observed_at", "observed_date", "modalidade",
        F.lag("modalidade").over(w).alias("from_stage"),
        F.row_number().over(w).alias("_n"))
    return seq.where((F.col("_n") > 1) & ~F.col("modalidade").eqNullSafe(F.col("from_stage"))) \
        .select(S.KEY, "observed_at", "observed_date", "from_stage",
                F.col("modalidade").alias("to_stage"))


def first_entered_stage(full_log: DataFrame, test: Column | None = None) -> DataFrame:
    """When each asset first passed the stage test (default: a direct sale).

    ``entered_from`` is the stage of the row before, null when the asset was
    listed that way from its first row.
    """
    if test is None:
        test = F.lower(F.col("modalidade")).contains(DIRECT_SALE_TEXT)
    w = _asset_window()
    seq = full_log.select(
        S.KEY, "observed_at", "observed_date", "modalidade",
        F.lag("modalidade").over(w).alias("_before"),
        F.row_number().over(w).alias("_n"))
    hits = seq.where(F.coalesce(test, F.lit(False)))
    first = hits.groupBy(S.KEY).agg(F.min(F.struct(
        "observed_at", "observed_date", F.when(F.col("_n") > 1, F.col("_before")).alias("f")
    )).alias("_s"))
    return first.select(S.KEY, F.col("_s.observed_at").alias("first_at"),
                        F.col("_s.observed_date").alias("first_date"),
                        F.col("_s.f").alias("entered_from"))


def price_drops(full_log: DataFrame) -> DataFrame:
    """Each fall in asking price against the previous logged price and the first one."""
    w = _asset_window()
    seq = full_log.select(
        S.KEY, "observed_at", "preco",
        F.lag("preco").over(w).alias("prev_price"),
        F.first("preco", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("first_price"))
    drops = seq.where(F.col("preco").isNotNull() & F.col("prev_price").isNotNull()
                      & (F.col("preco") < F.col("prev_price")))
    amount = F.col("prev_price") - F.col("preco")
    return drops.select(
        S.KEY, "observed_at", "prev_price", "preco", amount.alias("drop_amount"),
        _pct(amount, F.col("prev_price")).alias("drop_pct"), "first_price",
        _pct(F.col("first_price") - F.col("preco"), F.col("first_price")).alias("total_drop_pct"))


def appraisal_revisions(full_log: DataFrame) -> DataFrame:
    """Each change of appraised value, with old and new value."""
    w = _asset_window()
    seq = full_log.select(S.KEY, "observed_at", F.col("valor_avaliacao").alias("new_value"),
                          F.lag("valor_avaliacao").over(w).alias("old_value"))
    rev = seq.where(F.col("old_value").isNotNull() & F.col("new_value").isNotNull()
                    & (F.col("old_value") != F.col("new_value")))
    return rev.select(S.KEY, "observed_at", "old_value", "new_value",
                      _pct(F.col("new_value") - F.col("old_value"), F.col("old_value"))
                      .alias("change_pct"))


def stage_transition_matrix(transitions: DataFrame) -> DataFrame:
    """How often assets move between each pair of stages (null is a stage)."""
    return transitions.groupBy("from_stage", "to_stage").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct(S.KEY).alias("assets"))


def run_index(run_times: DataFrame) -> DataFrame:
    """(observed_at, run_no) numbering the distinct runs from 1 in time order.

    The input holds one row per run; the global window runs over that small
    table only.
    """
    distinct = run_times.select("observed_at").distinct()
    return distinct.withColumn(
        "run_no", F.row_number().over(Window.orderBy("observed_at")).cast("int"))


def stage_durations(full_log: DataFrame, run_times: DataFrame) -> DataFrame:
    """Each stint of an asset in one stage and the runs until the next stage began."""
    w = _asset_window()
    seq = full_log.select(
        S.KEY, "observed_at", "modalidade",
        F.lag("modalidade").over(w).alias("_before"),
        F.row_number().over(w).alias("_n"))
    starts = seq.where((F.col("_n") == 1) | ~F.col("modalidade").eqNullSafe(F.col("_before")))
    ws = Window.partitionBy(S.KEY).orderBy("observed_at")
    stints = starts.select(S.KEY, F.col("observed_at").alias("started_at"),
                           F.col("modalidade").alias("stage"),
                           F.lead("observed_at").over(ws).alias("ended_at"))
    idx = run_index(run_times)
    s_idx = idx.select(F.col("observed_at").alias("started_at"), F.col("run_no").alias("_s"))
    e_idx = idx.select(F.col("observed_at").alias("ended_at"), F.col("run_no").alias("_e"))
    out = stints.join(s_idx, "started_at", "left").join(e_idx, "ended_at", "left")
    return out.select(S.KEY, "started_at", "stage", "ended_at",
                      F.when(F.col("ended_at").isNotNull(), F.col("_e") - F.col("_s"))
                      .cast("int").alias("runs"))


def asset_lifespans(snapshots: DataFrame) -> DataFrame:
    """Per asset: first and last date, runs listed and missed, first and last stage."""
    rows = distinct_rows(snapshots, [S.KEY, "observed_at", "observed_date", "modalidade"])
    idx = run_index(rows)
    numbered = rows.join(idx, "observed_at")
    per = numbered.groupBy(S.KEY).agg(
        F.min("observed_date").alias("first_date"),
        F.max("observed_date").alias("last_date"),
        F.count(F.lit(1)).alias("_listed"),
        F.min("run_no").alias("_lo"), F.max("run_no").alias("_hi"),
        F.min_by("modalidade", "observed_at").alias("first_stage"),
        F.max_by("modalidade", "observed_at").alias("last_stage"))
    return per.select(
        S.KEY, "first_date", "last_date", F.col("_listed").cast("int").alias("runs_listed"),
        (F.col("_hi") - F.col("_lo") + 1 - F.col("_listed")).cast("int").alias("runs_missed"),
        "first_stage", "last_stage")


def snapshot_diff(previous: DataFrame, newest: DataFrame) -> DataFrame:
    """Assets new, removed, changed or unchanged between two runs."""
    a = previous.select(S.KEY, *[F.col(c).alias(c + "_prev") for c in S.TRACKED],
                        F.lit(True).alias("_in_a"))
    b = newest.select(S.KEY, *S.TRACKED, F.lit(True).alias("_in_b"))
    j = a.join(b, S.KEY, "full_outer")
    diff = changed_fields()
    in_a, in_b = F.col("_in_a").isNotNull(), F.col("_in_b").isNotNull()
    status = (F.when(~in_a, F.lit("new")).when(~in_b, F.lit("removed"))
              .when(F.size(diff) > 0, F.lit("changed")).otherwise(F.lit("unchanged")))
    empty = F.array().cast("array<string>")
    return j.select(S.KEY, status.alias("status"),
                    F.when(in_a & in_b, diff).otherwise(empty).alias("changed_fields"))


def delisted_assets(snapshots: DataFrame, registry: DataFrame,
                    sources: DataFrame | None = None) -> DataFrame:
    """Assets absent from the newest run, with last sighting and outage flag.

    ``source_outage`` is true when no row of the newest run names the asset's
    state (compared after trimming), i.e. that state's file is missing.
    """
    from arremate.functions.text import strip_space
    newest_at = newest_run_time(snapshots)
    in_newest = snapshots.where(F.col("observed_at") == newest_at).select(S.KEY).distinct()
    per = snapshots.groupBy(S.KEY).agg(
        F.max(F.struct("observed_at", "observed_date", "uf")).alias("_s"))
    archived = per.select(S.KEY, F.col("_s.observed_date").alias("_a_last"),
                          F.col("_s.uf").alias("_a_uf"), F.lit(True).alias("_arch"))
    assets = archived.join(registry.select(S.KEY, "last_seen", "uf"), S.KEY, "full_outer")
    gone = assets.join(in_newest, S.KEY, "left_anti")
    picked = gone.select(
        S.KEY,
        F.when(F.col("_arch").isNotNull(), F.col("_a_last")).otherwise(F.col("last_seen"))
        .alias("last_seen"),
        F.when(F.col("_arch").isNotNull(), F.col("_a_uf")).otherwise(F.col("uf")).alias("uf"))
    present = (snapshots.where(F.col("observed_at") == newest_at)
               .select(strip_space(F.col("uf")).alias("_u")).where(F.col("_u").isNotNull())
               .distinct().withColumn("_present", F.lit(True)))
    flagged = picked.join(present, strip_space(F.col("uf")) == F.col("_u"), "left")
    return flagged.select(
        S.KEY, "last_seen", "uf",
        F.when(F.col("uf").isNotNull(), F.col("_present").isNull()).alias("source_outage"))


def new_listings_per_run(snapshots: DataFrame, log: DataFrame, registry: DataFrame) -> DataFrame:
    """Per run: assets never seen before, assets returning after an absence, assets gone."""
    rows = distinct_rows(snapshots, [S.KEY, "observed_at", "observed_date"])
    idx = run_index(rows)
    numbered = rows.join(idx, "observed_at")
    known = (log.select(S.KEY).unionByName(registry.select(S.KEY)).distinct()
             .withColumn("_known", F.lit(True)))
    w = Window.partitionBy(S.KEY).orderBy("run_no")
    seq = (numbered.join(known, S.KEY, "left")
           .withColumn("_prev_no", F.lag("run_no").over(w))
           .withColumn("_next_no", F.lead("run_no").over(w)))
    known_before = F.col("_known").isNotNull() | F.col("_prev_no").isNotNull()
    absent_last_run = F.col("_prev_no").isNull() | (F.col("_prev_no") < F.col("run_no") - 1)
    per_run = seq.groupBy("run_no").agg(
        F.sum(F.when(~known_before, 1).otherwise(0)).alias("new_assets"),
        F.sum(F.when(known_before & absent_last_run, 1).otherwise(0)).alias("returning_assets"))
    # An asset whose next sighting is not the following run is gone in that run.
    gone = (seq.where(F.col("_next_no").isNull() | (F.col("_next_no") > F.col("run_no") + 1))
            .groupBy((F.col("run_no") + 1).alias("run_no")).agg(F.count(F.lit(1)).alias("gone")))
    out = (idx.join(per_run, "run_no", "left").join(gone, "run_no", "left")
           .join(rows.select("observed_at", "observed_date").distinct(), "observed_at"))
    first = F.col("run_no") == 1
    return out.select(
        "observed_at", "observed_date",
        F.coalesce(F.col("new_assets"), F.lit(0)).cast("bigint").alias("new_assets"),
        F.when(~first, F.coalesce(F.col("returning_assets"), F.lit(0))).cast("bigint")
        .alias("returning_assets"),
        F.when(~first, F.coalesce(F.col("gone"), F.lit(0))).cast("bigint").alias("gone_assets"),
    )
