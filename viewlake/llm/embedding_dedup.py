"""Group near-equal vectors by the signs of random projections.

Vectors that point the same way fall on the same side of most random planes.
Each of several tables gives a vector a bucket from the signs of its own
planes; only vectors with the same label that share a bucket are compared, by
their exact cosine.  A pair that meets in several tables is counted in the first.

Equal vectors are compared once for all of them.  A large bucket is cut into
blocks, and pairs of blocks go to different tasks, so any bucket is compared
whole with bounded memory.  A task reports each vector's number of links and
one link to the smallest vector of its group there, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from viewlake.llm.staging import staged
from viewlake.operators.components import connected_components

#: Planes per table.  With 8, a pair at a cosine of 0.93 shares a bucket of one
#: table with a chance of 0.36, and of any of 12 tables with one of 0.995.
PLANES, TABLES = 8, 12
#: Vectors of a bucket that one task compares with as many others.
BLOCK = 2048
#: Vectors sent to one call, which handles many small buckets.
BUNDLE = 16_384


def _signs(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed + dimensions).standard_normal((dimensions, TABLES * PLANES))


def _buckets(seed: int):
    """A function from vectors to the bucket numbers of all tables."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def buckets(vectors: Iterator[pd.Series]) -> Iterator[pd.Series]:
        planes: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(PLANES)
        for batch in vectors:
            out = []
            for v in batch:
                if len(v) not in planes:
                    planes[len(v)] = _signs(len(v), seed)
                out.append(((v @ planes[len(v)] > 0).reshape(TABLES, PLANES) @ powers).astype(np.int32))
            yield pd.Series(out)

    return buckets


def _links(vectors, buckets, weight, left, right, table: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of links and smallest group members, as places in the arrays.

    ``left`` and ``right`` are the places of two blocks, or of one block twice.
    """
    links, pairs = np.zeros(len(vectors), np.int64), []
    for start in range(0, len(left), 256):
        part = left[start : start + 256]
        i, j = np.nonzero(vectors[part] @ vectors[right].T >= threshold)
        i, j = part[i], right[j]
        new = (i < j) if left is right else np.ones(len(i), bool)
        if table:
            new &= (buckets[i, :table] != buckets[j, :table]).all(1)
        i, j = i[new], j[new]
        links += np.bincount(i, weight[j], len(vectors)).astype(np.int64) + np.bincount(j, weight[i], len(vectors)).astype(np.int64)
        pairs.append((i, j))
    i, j = (np.concatenate(x) for x in zip(*pairs))
    head, before = np.arange(len(vectors)), None
    while before is None or (head != before).any():
        before = head.copy()
        np.minimum.at(head, i, before[j])
        np.minimum.at(head, j, before[i])
        head = head[head]
    return links, head


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """``id, links`` and ``head``, the smallest vector of its group, for every
    vector that has links in one of the buckets or pairs of blocks in ``rows``."""
    place = ["label", "table", "bucket", "low", "high"]
    rows = rows.sort_values([*place, "id"], ignore_index=True)
    ids, weight, block, low, high, table = (rows[c].to_numpy() for c in ("id", "copies", "block", "low", "high", "table"))
    vectors, buckets = np.stack(rows["vector"].to_list()), np.stack(rows["buckets"].to_list())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    starts = np.flatnonzero(~rows.duplicated(place).to_numpy())
    links, head = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for a, b in zip(starts, [*starts[1:], len(rows)]):
        left = np.flatnonzero(block[a:b] == low[a])
        right = left if low[a] == high[a] else np.flatnonzero(block[a:b] == high[a])
        if len(left) and len(right):
            links[a:b], own = _links(vectors[a:b], buckets[a:b], weight[a:b], left, right, table[a], threshold)
            head[a:b] = a + own
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "head": ids[head[found]]})


def near_vectors(
    vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label", seed: int = 7
) -> DataFrame:
    """``key, n_links, component_id`` of every row.

    Rows link when their labels are equal and not null and their cosine is at
    least ``threshold``.  Null, empty and zero vectors, and vectors that hold
    nulls, infinities or NaN, link with nothing.  ``n_links`` counts directly
    linked other rows and ``component_id`` is the smallest key reachable.
    Vectors of different lengths are never compared.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    classes = staged(
        rows.where(usable)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("buckets", _buckets(seed)("vector")),
        "vector_classes",
    )
    dealt = classes.select("*", F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    bucket = ["label", "size", "table", "bucket"]
    full = dealt.groupBy(*bucket).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK).cast("int")
    pairs = (
        dealt.join(full, bucket)
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select(*bucket, "low", "high", "block", "id", "copies", "vector", "buckets")
    )
    bundles = 1 + classes.count() * TABLES // BUNDLE
    pairs = pairs.withColumn("bundle", F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(bundles)))
    found = staged(
        pairs.groupBy("bundle", "size").applyInPandas(lambda p: _compare(p, threshold), "id long, links long, head long"), "vector_links"
    )
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("head").alias("b")))
    linked = (
        classes.select("label", "vector", "id", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return (
        rows.withColumn("label", F.when(usable, F.col("label")))
        .join(linked, ["label", "vector"], "left")
        .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    )
