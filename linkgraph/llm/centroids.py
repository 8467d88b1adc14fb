"""Lloyd's clustering in exact integers, with the dimensions dealt to shards.

Vectors are stored in chunks, and each chunk as column blocks.  The tasks of a block
know only their slice of the centroids: they give partial distances, which are added
over the blocks of a chunk to find the nearest centroid.  The choice goes back to the
blocks, and each updates its own slice.  The driver sees centroids only.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.shipping import ship_by_value
from linkgraph.llm.vectors import finite_vectors, fixed_point
from linkgraph.session import scratch_path
from linkgraph.sources.tables import write_table

ship_by_value(__name__)

OUTPUT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _largest(dims: int) -> int:
    """Components below this keep squared distances within 64 bits."""
    return int((2**61 / dims) ** 0.5)


def _in_blocks(dims: int, width: int, scale: int):
    """Chunks of vectors as (chunk, vec_ids, blocks); a block is a matrix of `width` columns."""

    def cut(batches):
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(batches):
            if batch.num_rows:
                x = fixed_point(batch["embedding"], scale, _largest(dims))
                small = x.astype(np.int16) if abs(x).max() < 2**15 else x.astype(np.int32)
                blocks = [small[:, at:at + width].tobytes() for at in range(0, dims, width)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first + i]), pa.array([batch["vec_id"].to_pylist()], pa.list_(pa.int64())), pa.array([blocks], pa.list_(pa.binary()))],
                    ["chunk", "vec_ids", "blocks"],
                )

    return cut


def _partial_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances over the columns of one block, a column for each centroid."""
    return np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)


def _nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, of equals the first, and the distance."""
    return distances.argmin(1), distances.min(1)


def _sums(x: np.ndarray, nearest: np.ndarray, k: int) -> np.ndarray:
    """For each cluster the sums of its columns, and its number of vectors in one more column."""
    out = np.zeros((k, x.shape[1] + 1), np.int64)
    np.add.at(out, nearest, np.column_stack([x, np.ones(len(x), np.int64)]))
    return out


def _assign(blocks: RDD, centroids: np.ndarray, width: int) -> RDD:
    """(chunk, (nearest centroid, distance)) with the partial distances of all blocks added."""

    def partial(row):
        (chunk, block), x = row
        return chunk, _partial_distances(x, centroids[:, block * width:block * width + x.shape[1]])

    return blocks.map(partial).reduceByKey(np.add).mapValues(_nearest)


def _move(blocks: RDD, assigned: RDD, centroids: np.ndarray, width: int, partitions: int) -> np.ndarray:
    """Each block's slice of the centroids as the floor of its vectors' means; empty clusters stay."""
    k, starts = len(centroids), range(0, centroids.shape[1], width)
    chosen = assigned.flatMap(lambda row: [((row[0], b), row[1][0]) for b in range(len(starts))]).partitionBy(partitions)

    def moved(row):
        block, sums = row
        old = centroids[:, block * width:(block + 1) * width]
        count = sums[:, -1:]
        return block, np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), old)

    slices = blocks.join(chosen, partitions).map(lambda row: (row[0][1], _sums(*row[1], k))).reduceByKey(np.add).map(moved)
    return np.concatenate([part for _, part in sorted(slices.collect(), key=lambda s: s[0])], 1)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: str = "3", dims: int = 64, scale: int = 1024, width: int = 16
) -> DataFrame:
    """The cluster of every vector after `rounds` rounds of Lloyd's algorithm.

    `vectors` has vec_id (long) and embedding (array of numbers); other columns are
    ignored.  Rows whose vector is null, holds nulls or non-finite numbers, or hasn't
    `dims` components are left out.  Components count as floor(scale * x).  The first
    centroids are the vectors with the least SHA-256 of `seed:vec_id`, so fewer
    vectors than `k` give fewer clusters.  Ties go to the smaller cluster number;
    repeated rows and null ids are clustered like any others; an empty table gives
    an empty result.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256, the hash of the centroid's components joined by commas.
    """
    spark = vectors.sparkSession
    kept = finite_vectors(vectors).where(F.size("embedding") == dims)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "embedding").limit(k).collect()
    if not first:
        return spark.createDataFrame([], OUTPUT)
    centroids = fixed_point(pa.array([r.embedding for r in first], pa.list_(pa.float64())), scale, _largest(dims))

    stored = write_table(
        kept.mapInArrow(_in_blocks(dims, width, scale), "chunk long, vec_ids array<long>, blocks array<binary>"), scratch_path(spark, "vector-blocks")
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def unpacked(row):
        for b, data in enumerate(row.blocks):
            columns = min(width, dims - b * width)
            kind = np.int16 if len(data) == 2 * columns * row.n else np.int32
            yield (row.chunk, b), np.frombuffer(data, kind).reshape(-1, columns).astype(np.int64)

    blocks = stored.select("chunk", F.size("vec_ids").alias("n"), "blocks").rdd.flatMap(unpacked).partitionBy(partitions)
    for _ in range(rounds):
        centroids = _move(blocks, _assign(blocks, centroids, width), centroids, width, partitions)

    last = _assign(blocks, centroids, width).map(lambda row: (row[0], row[1][0].tolist(), row[1][1].tolist()))
    assigned = write_table(spark.createDataFrame(last, "chunk long, cluster array<int>, distance array<long>"), scratch_path(spark, "vector-clusters"))
    rows = stored.select("chunk", "vec_ids").join(assigned, "chunk").select(F.inline(F.arrays_zip("vec_ids", "cluster", "distance")))
    sizes = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    clusters = [(c, size, sum(sizes.values()), digest(centroids[c])) for c, size in sizes.items()]
    described = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.withColumnRenamed("vec_ids", "vec_id").join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
