"""Embedding near-duplicates by p-stable hashing and exact cosine checks.

Vectors are normalised, projected on random Gaussian directions and cut into
steps of fixed width; equal steps put two vectors into one bucket of a table.
Each table gives close vectors another chance to meet, and every pair that
meets is checked exactly, in the first table where it meets. With the default
sizes a pair at cosine 0.93 meets with probability 0.994, one at 0.96 with
0.9996.

Equal vectors are collapsed first. Large buckets are cut into blocks that meet
pair by pair in tasks of bounded size; tasks return link counts and a spanning
forest, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from arremate.llm.common import components, each_group, spread, stage, table, usable_vector

COSINE = 0.93
TABLES, PROJECTIONS, WIDTH = 16, 8, 2.0
BLOCK = 1500


def _hash(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the bucket of each table; the directions depend on the number of dimensions only."""
    for rows in batches:
        size = rows["embedding"].map(len).to_numpy()
        buckets = np.zeros((len(rows), TABLES), np.int64)
        for d in np.unique(size):
            rng = np.random.default_rng([7, d])
            directions = rng.standard_normal((d, TABLES * PROJECTIONS))
            shift = rng.uniform(0, WIDTH, TABLES * PROJECTIONS)
            mixer = rng.integers(1, 1 << 62, PROJECTIONS) | 1
            at = np.flatnonzero(size == d)
            unit = unit_rows(np.stack(rows["embedding"].to_numpy()[at]))
            steps = np.floor((unit @ directions + shift) / WIDTH).astype(np.int64)
            buckets[at] = (steps.reshape(len(at), TABLES, PROJECTIONS) * mixer).sum(2)  # wraps around
        yield rows.assign(buckets=list(buckets))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow."""
    v = vectors.astype(np.float64)
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _links(cosine: float):
    """Links within sorted buckets: per vector, how many others it meets and links with here, and a root."""
    names = ["label", "dims", "at", "bucket", "row", "col"]

    def within(group: pd.DataFrame) -> pd.DataFrame | None:
        unit = unit_rows(np.stack(group["embedding"].to_numpy()))
        linked = unit @ unit.T >= cosine
        np.fill_diagonal(linked, False)
        buckets, at = np.stack(group["buckets"].to_numpy()), int(group["at"].iloc[0])
        if linked.any():
            for t in range(at):  # such pairs were counted in table t
                linked &= buckets[:, None, t] != buckets[None, :, t]
            if group["row"].iloc[0] != group["col"].iloc[0]:  # two blocks of one bucket: only pairs between them
                block = group["block"].to_numpy()
                linked &= block[:, None] != block[None, :]
        some = linked.any(1)
        if not some.any():
            return None
        linked, ids = linked[np.ix_(some, some)], group["rep"].to_numpy()[some]
        return pd.DataFrame({"rep": ids, "links": linked @ group["copies"].to_numpy()[some], "root": spread(linked, ids)})

    return each_group(names, within)


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Near-duplicates among the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two rows link when their labels are equal and not null and their cosine is
    ``cosine`` or more. Returns one row per input row: ``vec_id``, ``n_links``,
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept``, true for the one row that stands for its component. Vectors that
    are null, empty, zero or hold null or non-finite components, vectors of
    different length and rows with a null label link with nothing. Further
    columns are ignored; an empty table gives no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    usable = usable_vector("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Equal vectors count once from here on.
    distinct = (vectors.where(usable).groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    hashed = stage(distinct.mapInPandas(_hash, StructType([*distinct.schema, StructField("buckets", ArrayType(LongType()))])), "near-vectors")
    hashed_in = (hashed.withColumn("dims", F.size("embedding"))
                 .select("*", F.posexplode("buckets").alias("at", "bucket")))
    key = ["label", "dims", "at", "bucket"]
    shared = (hashed_in.groupBy(*key).count().where("count > 1")
              .select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    cells = (hashed_in.join(shared, key).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("row", F.least("block", "other")).withColumn("col", F.greatest("block", "other")))
    cell = [*key, "row", "col"]
    found = stage(cells.repartition(*cell).sortWithinPartitions(*cell)
                  .select(*cell, "block", "rep", "copies", "embedding", "buckets")
                  .mapInPandas(_links(cosine), "rep long, links long, root long"), "near-vectors")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    known = stage(hashed.select("label", "embedding", "rep", "copies")
                  .join(links, "rep", "left").join(reached, F.col("rep") == F.col("id"), "left")
                  .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "rep").alias("component")), "near-vectors")
    component = F.coalesce("component", "vec_id")
    return (vectors.withColumn("label", F.when(usable, F.col("label")))
            .join(known, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept")))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with equal labels."""
    return link_vectors(table(spark, folder, "embeddings"))
