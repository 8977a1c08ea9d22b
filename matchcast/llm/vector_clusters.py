"""Clusters of vectors around centroids, in exact integer arithmetic on bit planes.

Components become integers, floor(scale * x). A vector of 64 of them is stored as bit planes in
two's complement: plane b is one 64-bit number that holds bit b of every component. The dot
product of two vectors is the sum, over all pairs of their planes, of the number of common
ones times the planes' weights, so squared distances are exact and ties are real ties.

Every round assigns all vectors in their own tasks and brings back sums: at most k * 64
numbers a task, added up before the exchange. Only centroids reach the driver. The packed
vectors are written once to the shared folder, and rounds read them from there.

Rows count one by one, also when ids or vectors repeat. Vectors that are null, hold null or
non-finite components or have another length are left out, and so are those with a component
of 2^27 or more after scaling, whose distances could pass 64 bits. With fewer than k vectors,
each starts a cluster of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.tables import written

COMPONENTS = 64
LIMIT = 1 << 27
ROWS = 2048  # vectors compared at a time


def pack(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes (rows x bits) of integers (rows x 64) that fit `bits` bits with their sign."""
    ones = (values[:, None, :] >> np.arange(bits)[:, None] & 1).astype(np.uint8)
    return np.packbits(ones, axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights(bits: int) -> np.ndarray:
    """Value of each plane; the last holds the sign."""
    found = 1 << np.arange(bits, dtype=np.int64)
    found[-1] *= -1
    return found


def unpack(planes: np.ndarray) -> np.ndarray:
    """The integers behind bit planes."""
    ones = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little")
    return np.einsum("rbc,b->rc", ones.reshape(len(planes), -1, COMPONENTS), weights(planes.shape[1]))


def dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of planes, which lie along the last axis; the other axes are broadcast."""
    return sum(np.bitwise_count(left[..., i] & right[..., j]) * (high * low)
               for i, high in enumerate(weights(left.shape[-1])) for j, low in enumerate(weights(right.shape[-1])))


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of equals) and the squared distance."""
    clusters, distances = [], []
    for at in range(0, len(planes), ROWS):
        part = planes[at:at + ROWS]
        far = dots(part, part)[:, None] - 2 * dots(part[:, None], centroids) + dots(centroids, centroids)
        clusters.append(far.argmin(axis=1))
        distances.append(far.min(axis=1))
    return np.concatenate(clusters), np.concatenate(distances)


def _packed(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> tuple[DataFrame, int]:
    """Usable vectors as vec_id and planes, and the number of planes."""
    usable = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"),
                            F.col(vector_col).cast("array<double>").alias("x")).filter(
        (F.size("x") == COMPONENTS) & F.forall("x", lambda x: F.coalesce(F.abs(F.floor(x * scale)) < LIMIT, F.lit(False)) & ~F.isnan(x)))
    largest = usable.agg(F.max(F.greatest(F.abs(F.array_max("x")), F.abs(F.array_min("x"))))).first()[0] or 0
    bits = int(largest * scale + 1).bit_length() + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            planes = pack(np.floor(x * scale).astype(np.int64), bits)
            yield pa.record_batch([batch.column("vec_id"), pa.array([p.tobytes() for p in planes], pa.binary())],
                                  names=["vec_id", "planes"])

    return written(usable.mapInArrow(run, "vec_id bigint, planes binary"), "vector_planes"), bits


def _read(batch: pa.RecordBatch, bits: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("planes").to_pylist()), "<u8").reshape(-1, bits)


def _means(packed: DataFrame, bits: int, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        sums, counts = np.zeros((k, COMPONENTS), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            planes = _read(batch, bits)
            if len(planes):
                clusters, _ = nearest(planes, centroids)
                np.add.at(sums, clusters, unpack(planes))
                counts += np.bincount(clusters, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.record_batch([np.repeat(used, COMPONENTS), np.tile(np.arange(COMPONENTS), len(used)),
                               sums[used].ravel(), np.repeat(counts[used], COMPONENTS)],
                              names=["cluster", "component", "total", "n"])

    found = packed.select("planes").mapInArrow(run, "cluster bigint, component bigint, total bigint, n bigint")
    means = unpack(centroids)
    for row in found.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        means[row.cluster, row.component] = row.total // row.n
    return pack(means, bits)


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 40,
                    rounds: int = 5, seed: int = 2, scale: int = 256) -> DataFrame:
    """Each usable vector's vec_id, cluster and distance, with facts on its cluster.

    The start is a fixed draw: the k vectors whose hash of seed and id is smallest. Distances
    are squared and in scaled units. cluster_inertia and inertia are their sums over the
    cluster and over all vectors; centroid lists the components of the cluster's final centroid.
    """
    packed, bits = _packed(vectors, id_col, vector_col, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = packed.orderBy(draw.asc_nulls_last(), "planes").limit(k).collect()
    result = "vec_id bigint, cluster int, distance bigint"
    if not start:
        return packed.sparkSession.createDataFrame(
            [], f"{result}, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    centroids = np.frombuffer(b"".join(row.planes for row in start), "<u8").reshape(-1, bits)
    for _ in range(rounds):
        centroids = _means(packed, bits, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                clusters, distances = nearest(_read(batch, bits), centroids)
                yield pa.record_batch([batch.column("vec_id"), pa.array(clusters, pa.int32()), pa.array(distances)],
                                      names=["vec_id", "cluster", "distance"])

    assigned = written(packed.mapInArrow(run, result), "vector_clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # k rows at most
    facts = [(inertia.get(i, 0), [int(x) for x in values]) for i, values in enumerate(unpack(centroids))]
    return assigned.select(
        "*", F.get(F.array(*[F.lit(n).cast("bigint") for n, _ in facts]), F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.split(F.get(F.array(*[F.lit(",".join(map(str, c))) for _, c in facts]), F.col("cluster")), ",").cast(
            "array<bigint>").alias("centroid"))
