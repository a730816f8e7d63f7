"""The archive as periods: one row per asset and unbroken run of equal listings.

Most listings repeat unchanged from run to run. A period states the values once, with
its first and last run, and any run can be restored exactly from the periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.operators.lifecycle import run_index

VALUES = tuple(c for c in S.SNAPSHOT_COLUMNS if c not in (S.KEY, "observed_at", "observed_date"))
PERIOD_COLUMNS = (S.KEY, *VALUES, "valid_from", "valid_to", "runs")


def listing_periods(snapshots: DataFrame) -> DataFrame:
    """Longest stretches of consecutive runs that list an asset with equal values.

    Null equals null and NaN equals NaN. An asset missing from a single run starts a new period on its return.
    """
    rows = snapshots.select(S.KEY, "observed_at", F.struct(*VALUES).alias("_values")).distinct()
    numbered = rows.join(run_index(rows), "observed_at")
    order = Window.partitionBy(S.KEY).orderBy("run_no")
    goes_on = (F.col("_values").eqNullSafe(F.lag("_values").over(order))
               & (F.col("run_no") == F.lag("run_no").over(order) + 1))
    return (numbered.withColumn("_begins", F.when(goes_on, 0).otherwise(1))
            .withColumn("_period", F.sum("_begins").over(order)).groupBy(S.KEY, "_period")
            .agg(F.first("_values").alias("_values"), F.min("observed_at").alias("valid_from"),
                 F.max("observed_at").alias("valid_to"), F.count(F.lit(1)).cast("int").alias("runs"))
            .select(S.KEY, "_values.*", "valid_from", "valid_to", "runs"))


def add_run(periods: DataFrame, run: DataFrame) -> DataFrame:
    """The periods after one more run, which must be newer than all of them.

    Only periods that lasted until the newest run so far can go on; the others are passed through.
    """
    newest = periods.select(F.max("valid_to")).scalar()
    new = run.select(S.KEY, *VALUES, F.col("observed_at").alias("valid_from"), F.col("observed_at").alias("valid_to"),
                     F.lit(1).alias("runs")).distinct()
    whole = F.struct(*PERIOD_COLUMNS)
    last = periods.where(F.col("valid_to") == newest).select(S.KEY, whole.alias("_last"))
    both = last.join(new.select(S.KEY, whole.alias("_new")), S.KEY, "full_outer")
    same = F.col("_last").isNotNull() & F.col("_new").isNotNull()
    for c in VALUES:
        same = same & F.col(f"_last.{c}").eqNullSafe(F.col(f"_new.{c}"))
    longer = F.struct(*[F.col(f"_last.{c}").alias(c) for c in (S.KEY, *VALUES, "valid_from")],
                      F.col("_new.valid_to").alias("valid_to"), (F.col("_last.runs") + 1).alias("runs"))
    after = F.when(same, F.array(longer)).otherwise(F.array_compact(F.array("_last", "_new")))
    return periods.where(F.col("valid_to") < newest).select(*PERIOD_COLUMNS).unionByName(both.select(F.inline(after)))


def restore_run(periods: DataFrame, run: Column) -> DataFrame:
    """The listings of one archived run, given by its observation time."""
    return (periods.where(run.between(F.col("valid_from"), F.col("valid_to")))
            .select(S.KEY, *VALUES, run.alias("observed_at"), F.to_date(run).alias("observed_date")))
