"""Exact Jaccard similarity join of documents on word n-grams.

Jaccard distance is a metric, but whole texts that share nothing all lie at
distance 1 from one another, so pivots can only part texts that are already
close. The join therefore narrows down in two steps that lose no link (for very
large sets: none but one in 10**8, see :func:`size_class`):

1. Each shingle set is cut by hashing into so many slices that linked sets
   agree on a slice entirely. The contents of a slice
   are the pivots of that part of the space and the texts that hold just these
   contents its region. Linked sets agree on more slices than one, so each text
   leaves the regions that most texts share, such as those of a passage that
   many texts quote, and linked texts still meet in the rarest one they have in
   common. Sets whose size lies near the border of a size class are replicated
   into the class below.
2. Within the groups that regions connect, pivots are chosen among the texts:
   every text belongs to its nearest pivot, and by the triangle inequality it
   is replicated to each pivot that is at most twice the threshold further.
   Regions are joined recursively until comparing all their sets is cheap.

Texts with equal sets are collapsed first, and large groups are cut into blocks
that meet pair by pair in tasks of bounded size.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arremate.llm.common import WORD, apart, ascii_lower, components, each_group, spread, stage, table

WORDS = re.compile(WORD)
REMEMBERED = 600_000
BAND = 1.3  # largest by smallest size of a size class
HEAVY = 3  # shingles from which a slice tells texts apart that merely share a passage
SURE, LEFT = 32, 5
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 1_500_000
PIVOTS, SMALL = 8, 128

_seen: dict[str, int] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``n`` words; of all its words if it has fewer."""
    words = WORDS.findall(ascii_lower(text or ""))
    if not words:
        return np.empty(0, np.uint64)
    if len(_seen) > REMEMBERED:
        _seen.clear()
    for w in set(words).difference(_seen):
        _seen[w] = xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass"))
    one = np.fromiter(map(_seen.__getitem__, words), np.uint64, len(words))
    size = min(n, len(words))
    run = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        run = mixed(run * np.uint64(0x9E3779B97F4A7C15) + one[k:len(words) - size + 1 + k])
    return np.unique(run)


@lru_cache(maxsize=4096)
def size_class(first: int, percent: int) -> tuple[int, int, int, int]:
    """(last size, slices, lightest slice used, slices that may be left) of the class that begins at ``first``.

    Two linked sets differ in at most (100 - percent) / percent of the smaller
    one's size, and each differing shingle spoils one slice at most. All slices
    beyond that number are equal, and all but one of these may be left. Large sets
    need fewer slices: differing shingles often fall into the same one. Their number
    is the smallest that leaves ``SURE`` equal slices of ``HEAVY`` shingles and more
    to be expected at the threshold, so the chance that no more than ``LEFT`` are
    equal is below one in 10**8.
    """
    last = int(first * BAND)
    differ = last * (100 - percent) // percent

    def equal_heavy(slices: int, size: int) -> float:
        full = size * percent / 100 / slices
        heavy = 1 - math.exp(-full) * sum(full ** i / math.factorial(i) for i in range(HEAVY))
        return slices * heavy * math.exp(-size * (100 - percent) / percent / slices)

    for slices in range(max(1, differ // 3), differ + 1):
        if min(equal_heavy(slices, first), equal_heavy(slices, last)) >= SURE:
            return last, slices, HEAVY, LEFT
    left = differ // 2 + 2 if differ else 0
    return last, differ + 1 + left, 1, left


def slice_digests(hashes: np.ndarray, percent: int) -> list[np.ndarray]:
    """For each size class of the set: how many slices may be left, then what each slice holds, as one number."""
    out, first = [], 1
    while first <= len(hashes):
        last, slices, lightest, left = size_class(first, percent)
        if len(hashes) * percent <= 100 * last:  # else too large to be linked with a set of this class
            at = (mixed(hashes + np.uint64(1)) % np.uint64(slices)).astype(np.int64)
            count = np.bincount(at, minlength=slices)
            total = np.zeros(slices, np.uint64)
            np.add.at(total, at, mixed(hashes + np.uint64(2)))
            digest = mixed(total + mixed(np.arange(slices, dtype=np.uint64) + np.uint64(first << 32)))
            light = count < lightest
            if lightest == 1:  # empty slices may be among the equal ones
                left -= int(light.sum())
            if left >= 0:
                digest = digest[~light]
            out.append(np.r_[np.uint64(max(left, 0)), digest].view(np.int64))
        first = last + 1
    return out


def _describe(n: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingles(t, n) for t in rows["text"]]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                "one": [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "two": [int(mixed(s + np.uint64(3)).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "slices": [slice_digests(s, percent) for s in sets]})
        _seen.clear()  # an idle worker keeps nothing

    return run


def shared(rows: np.ndarray, columns: np.ndarray, n: int, others: np.ndarray) -> np.ndarray:
    """Common elements of each of ``n`` sets with each of the sets ``others``; sets as (row, column) pairs."""
    out = np.zeros((n, len(others)), np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    width = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [start, start + width])
        held = np.zeros((n, width), np.float32)
        held[rows[a:b], columns[a:b] - start] = 1
        out += held @ held[others].T
    return out


def _join(percent: int):
    """Links within a group of sets: each text with the smallest id it reaches in some region."""
    far = 1 - percent / 100

    def within(group: pd.DataFrame) -> pd.DataFrame | None:
        group = group.drop_duplicates("rep")
        ids, found = group["rep"].to_numpy(), []
        sets = [np.frombuffer(b, np.uint64) for b in group["shingles"]]
        size = np.array([len(s) for s in sets], np.int64)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, common = np.repeat(np.arange(len(sets)), size), count[column] > 1
        number = np.cumsum(count > 1) - 1  # only shingles of two sets and more can be shared
        row, column = row[common], number[column[common]]

        def compare(members: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """(shared, united) sizes between members and some of them."""
            place = np.full(len(ids), -1)
            place[members] = np.arange(len(members))
            here = place[row] >= 0
            both = shared(place[row[here]], column[here], len(members), others).astype(np.int64)
            return both, size[members][:, None] + size[members[others]][None, :] - both

        def region(members: np.ndarray) -> None:
            if len(members) > SMALL:
                pivots = np.linspace(0, len(members) - 1, PIVOTS).astype(int)
                both, united = compare(members, pivots)
                away = 1 - both / united
                near = away <= away.min(1, keepdims=True) + 2 * far + 1e-9
                if near.sum(0).max() < 0.7 * len(members):
                    for k in range(PIVOTS):
                        if near[:, k].sum() > 1:
                            region(members[near[:, k]])
                    return
            both, united = compare(members, np.arange(len(members)))
            linked = 100 * both >= percent * united
            np.fill_diagonal(linked, False)
            some = linked.any(1)
            if some.any():
                found.append(pd.DataFrame({"rep": ids[members[some]],
                                           "root": spread(linked[np.ix_(some, some)], ids[members[some]])}))

        region(np.argsort(size, kind="stable"))
        return pd.concat(found, ignore_index=True) if found else None

    return within


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``n``-word shingles are linked.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A-Z count
    as a-z. Two texts link when 100 * shared >= ``percent`` * united shingles. A
    text with fewer than ``n`` words is one shingle; one without words, or a
    null, links with nothing. Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    Rows with a null id stay alone; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = stage(texts.mapInPandas(
        _describe(n, percent), "doc_id long, n_shingles long, one long, two long, slices array<array<long>>"), "near-documents")
    usable = described.where("n_shingles > 0 and doc_id is not null")
    held = (usable.groupBy("one", "two").agg(F.min("doc_id").alias("rep"), F.any_value("slices").alias("slices"))
            .select("rep", F.posexplode("slices").alias("class", "slices"))
            .select("rep", "class", F.col("slices")[0].cast("int").alias("left"),
                    F.explode(F.slice("slices", 2, F.size("slices"))).alias("slice"))
            .withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("slice"))).where("texts > 1"))
    most_shared = Window.partitionBy("rep", "class").orderBy(F.desc("texts"), "slice")
    regions = (held.withColumn("place", F.row_number().over(most_shared)).where("place > left")
               .withColumn("low", F.min("rep").over(Window.partitionBy("slice"))))
    groups = stage(components(regions.where("rep <> low").select(F.col("rep").alias("a"), F.col("low").alias("b"))),
                   "near-documents")
    blocks = (groups.join(described.select("doc_id", "n_shingles"), F.col("id") == F.col("doc_id"))
              .groupBy("component").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS),
                                                   F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")))

    def with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"rep": rows["doc_id"], "component": rows["component"],
                                "shingles": [shingles(t, n).tobytes() for t in rows["text"]]})
        _seen.clear()

    cell = ["component", "row", "col"]
    # Both sides grow with the corpus, so this is a shuffled join at any size.
    sets = (texts.join(groups.hint("merge"), F.col("doc_id") == F.col("id")).select("doc_id", "text", "component")
            .mapInPandas(with_shingles, "rep long, component long, shingles binary")
            .join(blocks, "component")
            .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("rep", "shingles", "component", F.least("block", "other").alias("row"),
                    F.greatest("block", "other").alias("col")))
    linked = (sets.repartition(*cell).sortWithinPartitions(*cell)
              .mapInPandas(each_group(cell, _join(percent)), "rep long, root long"))
    reached = components(linked.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    equal = (usable.groupBy("one", "two").agg(F.min("doc_id").alias("rep"))
             .join(reached, F.col("rep") == F.col("id"), "left")
             .select("one", "two", F.coalesce("component", "rep").alias("component")))
    same = stage(equal, "near-documents")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("one"))
    return (described.select("doc_id", "n_shingles", own.alias("one"), "two").join(same, ["one", "two"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates, all columns kept.

    Rows with a null id are kept. Where several rows carry the id that stays, all of them do.
    """
    gone = (link_documents(docs, n, percent).where("component_id <> doc_id")
            .select(F.col("doc_id").alias("_gone")).distinct())
    return apart(docs, ["doc_id"], lambda d: d.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_documents(table(spark, folder, "documents"), n=3, percent=90)
