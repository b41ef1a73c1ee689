"""Cluster vectors of 64 components around centroids, with exact integer distances.

Components are whole numbers.  Bit b of all 64 components of a vector is packed
into one 64-bit word, the vector's bit plane b.  The dot product of two vectors
is then a sum over pairs of planes: the number of ones in ``plane_a AND
plane_b``, times the weights of both planes.  A dozen words hold a vector, and
all distances are exact, so that ties and results are the same on any cluster.

Each round is one pass over the packed vectors: tasks add up what they assign
to each centroid, and only those sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm.corpus import read_table, saved
from adflow.llm.vectors import matrix, summed, units, usable

SIZE = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = "3"
# Vectors must be shorter than this many units, so that every squared distance fits 64 bits.
MAX_LENGTH = 1 << 30


def pack(rows: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of integer vectors: one row per plane, one word per vector.

    Negative numbers are in two's complement, so the last plane holds the signs.
    """
    words = [
        np.packbits(((rows >> b) & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64)[:, 0] for b in range(planes)
    ]
    return np.array(words)


def weights(planes: int) -> np.ndarray:
    """What a one in each plane adds to a number."""
    values = 1 << np.arange(planes, dtype=np.int64)
    values[-1] *= -1
    return values


def dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of packed vectors, vector by vector or all with one."""
    values = weights(len(left))
    total = np.int64(0)
    for a, plane in enumerate(left):
        total = total + values[a] * sum(
            np.bitwise_count(plane & other).astype(np.int64) * values[b] for b, other in enumerate(right)
        )
    return total


def plane_sums(packed: np.ndarray) -> np.ndarray:
    """Sum of packed vectors in each component."""
    ones = [
        np.unpackbits(np.ascontiguousarray(plane).view(np.uint8), bitorder="little").reshape(-1, SIZE).sum(axis=0, dtype=np.int64)
        for plane in packed
    ]
    return weights(len(packed)) @ np.array(ones)


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance to it; ties go to the smaller number."""
    own = pack(centroids, len(packed))
    # The squared length of the vector itself is the same for all centroids.
    differences = np.array([int(c @ c) - 2 * dots(packed, own[:, k]) for k, c in enumerate(centroids)])
    cluster = differences.argmin(axis=0)
    return cluster, np.take_along_axis(differences, cluster[None], axis=0)[0] + dots(packed, packed)


def _planes(batch: pa.RecordBatch) -> np.ndarray:
    columns = [name for name in batch.schema.names if name.startswith("plane")]
    return np.array([batch.column(name).to_numpy().view(np.uint64) for name in columns])


def packed_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the bit planes ``plane0``, ``plane1``, .. of all usable vectors, saved."""
    vector = vectors[f"`{vector_col}`"]
    whole = vectors.where((F.size(vector) == SIZE) & usable(vector, scale)).select(
        vectors[f"`{id_col}`"].alias("vec_id"), units(vector, scale).alias("x")
    )
    squares = F.aggregate("x", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    whole = whole.where(squares < float(MAX_LENGTH) ** 2)
    largest = whole.agg(F.max(F.greatest(F.array_max("x"), -F.array_min("x")))).first()[0] or 0
    # One more plane for the signs.
    planes = int(largest).bit_length() + 1
    id_type = whole.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pack(matrix(batch.column("x"), SIZE), planes).view(np.int64)
            columns = {f"plane{b}": plane for b, plane in enumerate(packed)}
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id")} | columns)

    schema = ", ".join([f"vec_id {id_type}"] + [f"plane{b} bigint" for b in range(planes)])
    return saved(whole.mapInArrow(run, schema), "bit-planes")


def first_centroids(packed: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose ids hash lowest; repeated ids are ordered by their vectors."""
    planes = [name for name in packed.columns if name != "vec_id"]
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = packed.select(hashed.alias("hash"), *planes).orderBy(F.asc_nulls_last("hash"), *planes).limit(clusters).collect()
    words = np.array([row[1:] for row in rows], np.int64).reshape(-1, len(planes)).T
    return np.array([plane_sums(words[:, k : k + 1]) for k in range(len(rows))]).reshape(-1, SIZE)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: str = SEED,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign every vector to one of the centroids that ``rounds`` rounds of k-means find.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in units of
    ``1 / scale``), ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all) and ``centroid`` (its 64 components).

    Vectors that are null, have another length than 64, hold null, infinite or
    NaN entries, or are longer than a million give no rows.  Repeated rows all
    count and all get a row.  With fewer vectors than clusters, each starts
    one.  An empty cluster keeps its centroid.
    """
    packed = packed_vectors(vectors, id_col, vector_col, scale)
    centroids = first_centroids(packed, clusters, seed)

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        """By centroid: component sums, number of vectors and summed distances."""
        planes = _planes(batch)
        cluster, distance = nearest(planes, centroids)
        result = np.zeros((len(centroids), SIZE + 2), np.int64)
        for k in np.unique(cluster):
            chosen = cluster == k
            result[k] = [*plane_sums(planes[:, chosen]), chosen.sum(), distance[chosen].sum()]
        return result

    inertia = np.zeros(0, np.int64)
    if len(centroids):
        shape = (len(centroids), SIZE + 2)
        for _ in range(rounds):
            found = summed(packed, totals, shape)
            filled = found[:, SIZE] > 0
            centroids = centroids.copy()
            centroids[filled] = found[filled, :SIZE] // found[filled, SIZE : SIZE + 1]
        inertia = summed(packed, totals, shape)[:, SIZE + 1]
    id_type = packed.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_planes(batch), centroids)
                yield pa.RecordBatch.from_pydict(
                    {"vec_id": batch.column("vec_id"), "cluster": cluster.astype(np.int32), "distance": distance}
                )

    spark = vectors.sparkSession
    found = spark.createDataFrame(
        [(k, int(inertia[k]), int(inertia.sum()), [int(c) for c in centroid]) for k, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    assigned = packed.mapInArrow(run, f"vec_id {id_type}, cluster int, distance bigint")
    return assigned.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embedding table; centroids are given as a digest of their components."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    listed = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(listed, 256)).drop("centroid")
