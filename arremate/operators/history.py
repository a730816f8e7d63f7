"""Change capture: the change log and the asset registry.

The change log holds one row per asset per run in which the asset was new or
any tracked field (price, appraisal, discount, stage) differed from its last
logged row; null equals null and numbers compare exactly. The registry holds
one row per asset ever seen with its latest descriptive attributes and the
dates it was first and last seen.

Two equivalent ways of computing log rows are offered:

* ``detect_changes`` compares one run with the last logged state of each asset
  (a partial aggregate of the log, then one join), as a daily job does;
* ``changes_in_sequence`` handles any number of runs in one pass: each asset's
  rows are ordered by run time and compared with the row before. Comparing
  with the previous row equals comparing with the last *logged* row, because an
  unlogged row always equals the logged row before it. Catching up on many
  runs therefore costs one shuffle instead of one join per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arremate import schema as S

_PREV = "_prev"


def distinct_log(log: DataFrame) -> DataFrame:
    """Each stored log row once."""
    return log.select(*S.LOG_COLUMNS).distinct()


def last_known_state(log: DataFrame) -> DataFrame:
    """The newest logged row of every asset, all-null rows included.

    ``max`` over a struct led by ``observed_at`` is a partial aggregate: each
    task reduces its rows per asset before the shuffle, so no asset's whole
    history is gathered in one place.
    """
    newest = F.max(F.struct("observed_at", *S.TRACKED)).alias("_s")
    return log.groupBy(S.KEY).agg(newest).select(
        S.KEY, *[F.col(f"_s.{c}").alias(c) for c in ("observed_at", *S.TRACKED)])


def changed_fields(tracked: Sequence[str] = S.TRACKED, suffix: str = _PREV) -> Column:
    """Names of tracked fields that differ from their ``<name><suffix>`` column."""
    flags = [F.when(~F.col(c).eqNullSafe(F.col(c + suffix)), F.lit(c)) for c in tracked]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def attach_previous(current: DataFrame, state: DataFrame) -> DataFrame:
    """Pair each current asset with its last logged values (suffix ``_prev``).

    ``seen`` is true when the asset has a logged state, even an all-null one.
    """
    prev = state.select(S.KEY, *[F.col(c).alias(c + _PREV) for c in S.TRACKED],
                        F.lit(True).alias("seen"))
    joined = current.join(prev, S.KEY, "left")
    return joined.withColumn("seen", F.coalesce(F.col("seen"), F.lit(False)))


def detect_changes(current: DataFrame, log: DataFrame) -> DataFrame:
    """Assets of one run that are new to the log or changed since their last state.

    Adds ``kind`` ('new' or 'changed') and ``changed_fields`` (empty for new
    assets) to the current run's columns.
    """
    paired = attach_previous(current, last_known_state(log))
    diff = changed_fields()
    kind = F.when(~F.col("seen"), F.lit("new")).when(F.size(diff) > 0, F.lit("changed"))
    out = paired.withColumn("kind", kind).where(F.col("kind").isNotNull())
    return out.withColumn(
        "changed_fields",
        F.when(F.col("kind") == "new", F.array().cast("array<string>")).otherwise(diff))


def changes_in_sequence(rows: DataFrame, prior_state: DataFrame | None = None,
                        with_previous_price: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Log rows for any number of runs at once.

    ``rows`` holds one row per asset and run (log columns); a copy of a row repeats its
    values and so is never returned. ``prior_state``,
    if given, is each asset's last logged state; it precedes the rows and is
    never returned. A row is returned if it is its asset's first or a tracked
    field differs from the row before. Rows at the same time as the prior state
    count as already applied. With ``with_previous_price`` the price of the
    element before each returned row is added as ``prev_preco``. Columns of ``rows``
    named in ``carry`` are returned too.
    """
    seq = rows.select(*S.LOG_COLUMNS, *carry, F.lit(False).alias("_prior"))
    if prior_state is not None:
        seq = seq.unionByName(prior_state.select(
            S.KEY, "observed_at", F.lit(None).cast("date").alias("observed_date"),
            *S.TRACKED, F.lit(True).alias("_prior")), allowMissingColumns=True)
    w = Window.partitionBy(S.KEY).orderBy(F.col("observed_at"), F.col("_prior").desc())
    prev = F.lag(F.struct(*S.TRACKED)).over(w)
    seq = seq.withColumn("_p", prev)
    differs = F.lit(False)
    for c in S.TRACKED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_p.{c}"))
    keep = ~F.col("_prior") & (F.col("_p").isNull() | differs)
    extra = [F.col("_p.preco").alias("prev_preco")] if with_previous_price else []
    return seq.where(keep).select(*S.LOG_COLUMNS, *carry, *extra)


def log_corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the log rows ``old`` into ``new``: rows to insert, update (new values) or delete (old values)."""
    values = ["observed_date", *S.TRACKED]
    key = [S.KEY, "observed_at"]
    both = (old.select(*key, F.struct(*values).alias("_old"))
            .join(new.select(*key, F.struct(*values).alias("_new")), key, "full"))
    change = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update"))
    return (both.where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(*key, change.alias("change"), F.coalesce("_new", "_old").alias("_v")).select(*key, "change", "_v.*"))


def compact_history(log: DataFrame) -> DataFrame:
    """Drop stored copies and rows repeating the asset's previous logged values."""
    return changes_in_sequence(distinct_log(log))


def upsert_assets(registry: DataFrame, current: DataFrame) -> DataFrame:
    """Registry after one run: insert new assets, overwrite listed ones, keep others.

    Listed assets take the run's attributes, nulls included, and its date as
    ``last_seen``; ``first_seen`` is only set for new assets.
    """
    cur = current.select(
        S.KEY, *[F.col(c).alias("_n_" + c) for c in S.REGISTRY_ATTRS],
        F.col("observed_date").alias("_n_date"), F.lit(True).alias("_listed"))
    j = registry.join(cur, S.KEY, "full_outer")
    listed = F.col("_listed").isNotNull()
    return j.select(
        S.KEY,
        *[F.when(listed, F.col("_n_" + c)).otherwise(F.col(c)).alias(c)
          for c in S.REGISTRY_ATTRS],
        F.when(listed, F.coalesce(F.col("first_seen"), F.col("_n_date")))
         .otherwise(F.col("first_seen")).alias("first_seen"),
        F.when(listed, F.col("_n_date")).otherwise(F.col("last_seen")).alias("last_seen"),
    )


def upsert_many(registry: DataFrame, rows: DataFrame) -> DataFrame:
    """Registry after applying many runs in time order, in one pass.

    Equals ``upsert_assets`` run by run: attributes come from each asset's
    newest row, ``last_seen`` is its newest date, ``first_seen`` its stored one
    or else its earliest date.
    """
    per_asset = rows.groupBy(S.KEY).agg(
        F.max(F.struct("observed_at", *S.REGISTRY_ATTRS)).alias("_s"),
        F.min("observed_date").alias("_first"),
        F.max_by("observed_date", "observed_at").alias("_last"),
    ).select(S.KEY, *[F.col(f"_s.{c}").alias("_n_" + c) for c in S.REGISTRY_ATTRS],
             "_first", "_last", F.lit(True).alias("_listed"))
    j = registry.join(per_asset, S.KEY, "full_outer")
    listed = F.col("_listed").isNotNull()
    return j.select(
        S.KEY,
        *[F.when(listed, F.col("_n_" + c)).otherwise(F.col(c)).alias(c)
          for c in S.REGISTRY_ATTRS],
        F.when(listed, F.coalesce(F.col("first_seen"), F.col("_first")))
         .otherwise(F.col("first_seen")).alias("first_seen"),
        F.when(listed, F.col("_last")).otherwise(F.col("last_seen")).alias("last_seen"),
    )


def registry_versions(registry: DataFrame, rows: DataFrame, run: Column, runs: Sequence[str]) -> DataFrame:
    """The registry after each of several runs, in one pass: the registry columns and ``_run``.

    ``run`` names the run of a row, ``runs`` all of them in time order. Each version equals
    ``upsert_assets`` applied run by run: an asset's record stands from the run that lists it
    until the next one that does.
    """
    names = F.array(*[F.lit(r) for r in runs])
    stored = registry.select(*S.REGISTRY_COLUMNS, F.lit(0).alias("_at"))
    listed = rows.select(S.KEY, *S.REGISTRY_ATTRS, F.col("observed_date").alias("first_seen"),
                         F.col("observed_date").alias("last_seen"),
                         F.array_position(names, run).cast("int").alias("_at"))
    order = Window.partitionBy(S.KEY).orderBy("_at")
    until = F.coalesce(F.lead("_at").over(order), F.lit(len(runs) + 1)) - 1
    first = F.first("first_seen", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    since = F.greatest("_at", F.lit(1))
    # Of rows stored twice, all but the last stand for no run.
    return (stored.unionByName(listed).withColumns({"_until": until, "first_seen": first})
            .where(F.col("_until") >= since)
            .select(*S.REGISTRY_COLUMNS, F.explode(F.sequence(since, F.col("_until"))).alias("_at"))
            .withColumn("_run", F.get(names, F.col("_at") - 1)).drop("_at"))


def state_as_of(log: DataFrame, day) -> DataFrame:
    """Each asset's last logged values on or before ``day`` (a date or 'YYYY-MM-DD')."""
    return last_known_state(log.where(F.col("observed_date") <= F.lit(day).cast("date")))
