"""Clustering of vectors by Lloyd's algorithm, with the dimensions dealt to shards.

Vectors are stored in chunks, each with one column for every block of
dimensions.  In a round, the tasks of a shard read only its column and add up
squared differences to its slice of the centroids.  The sums of all shards
meet by chunk, which gives exact distances and the nearest centroid.  Every
shard then moves its own slice to the mean of the vectors assigned.  No task
needs whole vectors, and what is exchanged are small integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from shopstream.session import run_dir, run_name, table_path

#: Vectors in a chunk, and dimensions of a shard.
CHUNK, WIDTH = 8192, 16


def _packed(values: np.ndarray) -> bytes:
    """Integers in as few bytes each as hold them all; the first byte tells how many."""
    low, high = int(values.min(initial=0)), int(values.max(initial=0))
    size = next(n for n in (1, 2, 4, 8) if -(1 << 8 * n - 1) <= low and high < 1 << 8 * n - 1)
    return bytes([size]) + values.astype(f"<i{size}").tobytes()


def _unpacked(packed: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(packed, f"<i{packed[0]}", offset=1).reshape(-1, columns).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], dims: int, width: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first in range(0, batch.num_rows, CHUNK):
            part = batch.slice(first, CHUNK)
            vectors = part.column("vector").flatten().to_numpy().reshape(-1, dims)
            blocks = [pa.array([_packed(vectors[:, d:d + width])], pa.binary()) for d in range(0, dims, width)]
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id"))
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), ids, *blocks],
                                             ["chunk", "ids", *(f"block_{k}" for k in range(len(blocks)))])
            number += 1


def partial_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all centroids, over some of the dimensions."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for k, centre in enumerate(centroids):
        apart = vectors - centre
        out[:, k] = np.einsum("ij,ij->i", apart, apart)
    return out


def _partials(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, block in zip(*(batch.column(c).to_pylist() for c in ("chunk", "block"))):
            partial = partial_distances(_unpacked(block, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([_packed(partial)], pa.binary())],
                                             ["chunk", "partial"])


def _nearest(rows: pa.Table, k: int) -> pa.Table:
    """Add up the partial distances of a chunk; of equally near centroids the first counts."""
    total = reduce(np.add, (_unpacked(x.as_py(), k) for x in rows.column("partial")))
    cluster = total.argmin(axis=1)
    return pa.table({"chunk": rows.column("chunk")[:1], "clusters": pa.array([_packed(cluster)], pa.binary()),
                     "distances": pa.array([_packed(total[np.arange(len(total)), cluster])], pa.binary())})


def _sums(batches: Iterator[pa.RecordBatch], shard: int, width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Per centroid, number and sum of the vectors of this task, over the shard's dimensions."""
    count, total = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
    for batch in batches:
        for block, clusters in zip(*(batch.column(c).to_pylist() for c in ("block", "clusters"))):
            cluster = _unpacked(clusters, 1)[:, 0]
            order = np.argsort(cluster, kind="stable")
            used, first = np.unique(cluster[order], return_index=True)
            total[used] += np.add.reduceat(_unpacked(block, width)[order], first)
            count += np.bincount(cluster, minlength=k)
    place = np.arange(k * width)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(place), shard)), pa.array(place), pa.array(total.ravel()), pa.array(np.repeat(count, width))],
        ["shard", "place", "total", "members"])


def _assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            clusters, distances = (_unpacked(batch.column(c)[row].as_py(), 1)[:, 0] for c in ("clusters", "distances"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids")[row].values, pa.array(clusters, pa.int32()), pa.array(distances)],
                ["id", "cluster", "distance"])


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """Vectors with ``dims`` finite components as integers: floor(``scale`` * component).

    Components are held within the range in which squared distances fit 64 bits.
    """
    limit = isqrt((1 << 62) // dims) // 2
    vector = F.col(vector_col).cast("array<double>")
    fine = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(float(-limit)), F.least(F.lit(float(limit)), x * scale))))
    return vectors.where(fine).select(F.col(id_col).alias("id"), scaled.alias("vector"))


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64,
                    scale: int = 64, k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Assign vectors to ``k`` centroids after ``rounds`` rounds of Lloyd's algorithm, in exact integers.

    Components become floor(``scale`` * x).  Vectors that are null, have
    another number of components, or a null or non-finite one are left out.
    The first centroids are the vectors whose ids have the smallest sha256
    with ``seed``; fewer vectors than ``k`` give fewer centroids.  Equally
    near centroids: the smaller number.  Means are rounded down; a centroid
    without vectors stays.  Returns (id column, ``cluster``, ``distance``
    squared) for each remaining row, repeated ones included, and the final
    centroids.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "centroids")
    kept = whole_vectors(vectors, id_col, vector_col, dims, scale)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    first = kept.orderBy(F.sha2(name, 256), "vector").limit(k).collect()
    if not first:
        return kept.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = np.array([row.vector for row in first], np.int64)
    k = len(centroids)

    shards = range(-(-dims // WIDTH))
    schema = StructType([StructField("chunk", LongType()), StructField("ids", ArrayType(kept.schema["id"].dataType)),
                         *(StructField(f"block_{s}", BinaryType()) for s in shards)])
    table = f"vectors_{run_name(folder)}"
    # Bucketed by chunk, so that joining the assignments moves only these.
    (kept.mapInArrow(lambda b: _chunks(b, dims, WIDTH), schema).write
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "chunk").option("path", f"{folder}/vectors")
     .saveAsTable(table))
    chunks = spark.table(table)

    def block(shard: int) -> DataFrame:
        return chunks.select("chunk", F.col(f"block_{shard}").alias("block"))

    def own(shard: int) -> slice:
        return slice(shard * WIDTH, min((shard + 1) * WIDTH, dims))

    nearest = "chunk long, clusters binary, distances binary"
    for step in range(rounds + 1):
        partials = reduce(DataFrame.union, (
            block(s).mapInArrow(lambda b, c=centroids[:, own(s)]: _partials(b, c), "chunk long, partial binary") for s in shards))
        partials.groupBy("chunk").applyInArrow(lambda t: _nearest(t, k), nearest).write.parquet(f"{folder}/round-{step}")
        assigned = spark.read.schema(nearest).parquet(f"{folder}/round-{step}")
        if step == rounds:
            break
        sums = reduce(DataFrame.union, (
            block(s).join(assigned.select("chunk", "clusters"), "chunk").select("block", "clusters").mapInArrow(
                lambda b, s=s, w=centroids[:, own(s)].shape[1]: _sums(b, s, w, k), "shard long, place long, total long, members long")
            for s in shards))
        moved = (sums.groupBy("shard", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
                 .where("members > 0").collect())
        centroids = centroids.copy()
        for row in moved:
            centroids[:, own(row.shard)].flat[row.place] = row.total // row.members
    out = StructType([StructField("id", kept.schema["id"].dataType)]).add("cluster", "integer").add("distance", "long")
    result = chunks.select("chunk", "ids").join(assigned, "chunk").mapInArrow(_assigned, out)
    return result.withColumnRenamed("id", id_col), centroids.tolist()


def cluster_report(spark, data_dir: str) -> DataFrame:
    """Cluster of every vector, with the spread of its cluster and of all, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    spread = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    fits = lambda total: int(total) if total < 1 << 63 else None
    # One row for each centroid.
    clusters = spark.createDataFrame(
        [(k, fits(own), fits(sum(spread.values())), sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
         for k, own in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
