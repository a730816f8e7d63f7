"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arremate.session import fresh_dir

#: White space that separates words: space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

#: White space as the tokenizers see it, which leaves out the ASCII separators 28 to 31.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A run of Latin letters that white space, common punctuation or the end of the text follows. Word patterns
#: of byte-pair tokenizers always end a piece there, so such runs can be encoded by themselves.
PLAIN_WORD = f"[A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u024f]+(?=[{SPACE}.,;:!?|%*#$&()\"]|\\Z)"


def ascii_lower(text: str) -> str:
    """Lower-case A-Z and nothing else."""
    return text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    This cuts the lineage: later jobs read files that survive lost executors
    instead of computing the rows again.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apart(docs: DataFrame, used: Iterable[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``change`` makes of ``docs``, while all columns but ``used`` carry names that clash with no working column."""
    names = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in set(used)}
    return change(docs.withColumnsRenamed(names)).withColumnsRenamed({new: old for old, new in names.items()})


def by_size(texts: Iterable[str | None], characters: int = 3_000_000) -> Iterator[list[str]]:
    """Texts in lists of about so many characters, to bound what is split into words at once; null is empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def usable_vector(column: str):
    """Whether an array column is a non-zero vector of finite numbers only."""
    c = F.col(column)
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(c.isNotNull() & (F.size(c) > 0) & finite
                      & F.exists(c, lambda x: x != 0), F.lit(False))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an edge list (``a``, ``b`` long).

    Returns ``id`` and ``component``, the smallest id reachable, for every id
    that stands in an edge between two different ids. Alternates the large-star
    and small-star steps of Kiveris et al. (2014): each step hangs neighbours
    on the smallest id known nearby, so the number of edges never grows and
    the number of rounds is logarithmic in the longest path. Minima are partial
    aggregates, and the joins can be split when one id has very many edges.
    """
    def hang(e: DataFrame, both: bool) -> DataFrame:
        e = e.select("a", "b")  # a > b
        near = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else e
        low = near.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("k"), F.least("a", "low").alias("low"))
        if both:  # every larger neighbour of k moves to the smallest id around k
            moved = e.join(low, e["b"] == low["k"]).select("a", F.col("low").alias("b"))
        else:  # k and its smaller neighbours move to the smallest of them
            moved = (e.join(low, e["a"] == low["k"])
                     .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")))
        return moved.where("a <> b").distinct()

    now = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a <> b").distinct(), "components")
    while True:
        # Done when every id hangs on one smaller id that hangs on nothing.
        inner = now.select("a").distinct()
        several = now.groupBy("a").count().where("count > 1").limit(1)
        chained = now.join(inner.select(F.col("a").alias("b")), "b", "left_semi").select(
            "a", F.lit(1).cast("long").alias("count")).limit(1)
        if not several.union(chained).take(1):
            break
        now = stage(hang(hang(now, True), False), "components")
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def each_group(names: list[str], function: Callable[[pd.DataFrame], pd.DataFrame | None]):
    """For ``mapInPandas`` over sorted partitions: apply ``function`` to each group of two rows or more.

    Groups are runs of rows with equal values in ``names``. At most one group
    is carried from batch to batch, and groups of one row cost nothing.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the batches of the group that is still open
        for rows in batches:
            if not len(rows):
                continue
            keys = rows[names]
            if held and not (keys.iloc[0].to_numpy() == held[-1][names].iloc[-1].to_numpy()).all():
                last, held = pd.concat(held, ignore_index=True), []
                if len(last) > 1 and (found := function(last)) is not None:
                    yield found
            changed = np.zeros(len(rows) - 1, bool)
            for name in names:
                column = keys[name].to_numpy()
                changed |= column[1:] != column[:-1]
            cuts = np.r_[0, np.flatnonzero(changed) + 1, len(rows)]
            if len(cuts) > 2 and held:
                held.append(rows.iloc[:cuts[1]])
                found = function(pd.concat(held, ignore_index=True))
                held, cuts = [], cuts[1:]
                if found is not None:
                    yield found
            done = np.flatnonzero(np.diff(cuts[:-1]) > 1)
            parts = [f for k in done if (f := function(rows.iloc[cuts[k]:cuts[k + 1]])) is not None]
            if parts:
                yield pd.concat(parts, ignore_index=True)
            held.append(rows.iloc[cuts[-2]:])
        if sum(map(len, held)) > 1 and (found := function(pd.concat(held, ignore_index=True))) is not None:
            yield found

    return run


def spread(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row of a symmetric link matrix reaches."""
    root, none = ids, np.iinfo(np.int64).max
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], none).min(1))
        if (lower == root).all():
            return root
        root = lower
