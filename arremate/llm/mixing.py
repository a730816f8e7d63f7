"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an Efraimidis-Spirakis key: an exponential variable divided
by the document's quality weight, so that ascending keys within a source are a
weighted random order. A source first contributes as many complete epochs as
its word target holds, then the documents with the smallest keys until the
running sum of words reaches the rest of the target.

The running sum never orders a source in one task: words are first summed over
key ranges, then over the documents of the one range in which the target is
met. What selects documents is therefore one small row per source, and the
texts themselves are not shuffled. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arremate.llm.common import WORD, apart, stage, table

KEY_RANGES = 4096


def word_count(text: str = "text") -> Column:
    """Words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(size: Column, text: str = "text") -> Column:
    """Weight in (0, 1]: highest for texts whose words have a usual length.

    Texts of symbols, glued words or single letters lie far from six
    characters a word, white space included.
    """
    mean = F.coalesce(F.length(text), F.lit(0)) / F.greatest(size, F.lit(1))
    return 1 / (1 + F.abs(mean - 6) / 3)


def sampling_key(weight: Column, seed: int, *identity: str) -> Column:
    """-ln(u) / weight, with u in (0, 1) drawn by hashing the identifying columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    return -F.log((bits + 0.5) / float(2 ** 53)) / weight


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    return (docs.withColumn("_size", word_count())
            .withColumn("_key", sampling_key(quality_weight(F.col("_size")), seed, "doc_id", "text")))


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float,
                   max_epochs: float) -> DataFrame:
    """Word target per source: (source, source_size) -> + target.

    The sources share ``budget`` times all words by weight. No target exceeds
    ``max_epochs`` times its source; the excess is shared again among the rest.
    In order of cap per weight, the common level at which exactly the budget is
    handed out is the largest of (budget left) / (weight left).
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes
              .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", F.element_at(cycle, ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(max_epochs)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * float(budget)
            - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("level", left / weight_left)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def selection(measured: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
              max_epochs: float = 2.0) -> DataFrame:
    """One row per source: what decides which of its documents are taken.

    ``measured`` has ``source``, ``_size`` and ``_key``. Returns ``source``,
    ``source_size``, ``target``, ``epochs`` (complete passes), ``cut`` (keys
    below it are taken once more) and ``share`` (of the words that the
    documents at exactly ``cut`` still contribute).
    """
    cell = F.floor(F.lit(KEY_RANGES) * (1 - F.exp(-F.col("_key")))).cast("int")
    cells = measured.groupBy("source", cell.alias("cell")).agg(F.sum("_size").alias("words"))
    targets = source_targets(
        measured.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, budget, max_epochs)
    targets = (targets
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
               .withColumnRenamed("source", "of"))
    before = F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    met = (cells.withColumn("before", before)
           .join(targets, F.col("source").eqNullSafe(F.col("of")))
           .where("before < rest and before + words >= rest")
           .select("of", "cell", "before", "rest"))
    last = (measured.select("source", "_key", "_size", cell.alias("at"))
            .join(F.broadcast(met), F.col("source").eqNullSafe(F.col("of")) & (F.col("at") == F.col("cell")))
            .groupBy("of", "before", "rest", "_key").agg(F.sum("_size").alias("words"))
            .withColumn("start", F.col("before") + F.coalesce(F.sum("words").over(
                Window.partitionBy("of").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .where("start < rest and start + words >= rest")
            .select(F.col("of").alias("met_of"), F.col("_key").alias("cut"),
                    ((F.col("rest") - F.col("start")) / F.col("words")).alias("share")))
    # Written out, its size is known when the documents are joined, and a small table spares them a shuffle.
    return stage(targets.join(last, F.col("of").eqNullSafe(F.col("met_of")), "left")
                 .select(F.col("of").alias("source"), "source_size", "target", "epochs", "cut", "share"), "mixing")


def _with_selection(measured: DataFrame, chosen: DataFrame) -> DataFrame:
    names = {c: f"_s_{c}" for c in chosen.columns}
    chosen = chosen.withColumnsRenamed(names)
    return measured.join(chosen, F.col("source").eqNullSafe(F.col("_s_source")))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
        max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """Words that a mix of sources takes from each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; further columns are
    ignored. ``weights`` go to the sources in code point order (null last) and
    repeat. Returns one row per input row: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken``. Null and empty texts have size 0
    and contribute nothing; rows that are equal share what is taken from them
    evenly; an empty table gives no rows. The result depends on the rows and
    ``seed`` only.
    """
    measured = stage(_measured(docs.select("doc_id", "text", "source"), seed)
                     .select("doc_id", "source", "_size", "_key"), "mixing")
    once_more = (F.when(F.col("_key") < F.col("_s_cut"), F.col("_size"))
                 .when(F.col("_key") == F.col("_s_cut"), F.round(F.col("_size") * F.col("_s_share")))
                 .otherwise(0))
    return (_with_selection(measured, selection(measured, weights, budget, max_epochs))
            .select("doc_id", "source", F.col("_size").alias("size"),
                    F.col("_s_source_size").alias("source_size"), F.col("_s_target").alias("target"),
                    (F.col("_s_epochs") * F.col("_size") + once_more).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
                    max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """The mix itself: each document as often as it is taken, all columns kept.

    A document of which only a part is needed to meet the target is taken
    whole, so texts are never cut. Documents without words are left out, as
    they add nothing to any target.
    """
    measured = stage(_measured(docs.select("doc_id", "text", "source"), seed)
                     .select("source", "_size", "_key"), "mixing")
    chosen = selection(measured, weights, budget, max_epochs)
    times = (F.col("_s_epochs") + F.coalesce(F.col("_key") <= F.col("_s_cut"), F.lit(False)).cast("int"))
    return apart(docs, ["doc_id", "text", "source"], lambda d: (
        _with_selection(_measured(d, seed), chosen)
        .where("_size > 0")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times.cast("int"))))
        .select(*[F.col(f"`{c}`") for c in d.columns])))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a 3:1:2 mix of the sources takes from every document."""
    return mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
