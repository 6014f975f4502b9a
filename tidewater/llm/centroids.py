"""Cluster vectors around centroids, exactly, with dictionaries of subvectors.

The components of a vector are cut into blocks of ``WIDTH``.  Rows are packed ``PACK`` at a time,
and in a pack every block is stored as codes into the dictionary of its distinct subvectors, so
nothing is lost.  In a round, the distance of each distinct subvector to each centroid's block is
computed once per pack; a vector's distance is the sum of those that its codes name.  The same
codes, counted by cluster, give the sums for the next centroids.  Only centroids and their sums
pass through the driver: their size does not depend on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.sampling import first_by_hash
from tidewater.llm.vectors import as_matrix, whole_vectors
from tidewater.session import new_location

#: Components in a block, and vectors that share dictionaries.
WIDTH = 2
PACK = 16384
_PACKS = "vec_ids binary, codes array<binary>, subvectors array<binary>"
_SUMS = "cluster int, component int, total bigint, vectors bigint, inertia bigint"
_NEAREST = "vec_id bigint, cluster int, distance bigint"

Batches = Iterator[pa.RecordBatch]


def _encode(table: pa.Table) -> pa.RecordBatch:
    """One row with the codes and dictionaries of all blocks of some vectors."""
    matrix = as_matrix(table["vector"]).astype(np.int32)
    codes, subvectors = [], []
    for start in range(0, matrix.shape[1], WIDTH):
        found, code = np.unique(matrix[:, start : start + WIDTH], axis=0, return_inverse=True)
        codes.append(code.astype(np.int32).tobytes())
        subvectors.append(found.tobytes())
    lists = pa.list_(pa.binary())
    columns = [pa.array([table["vec_id"].to_numpy().tobytes()]), pa.array([codes], lists), pa.array([subvectors], lists)]
    return pa.RecordBatch.from_arrays(columns, ["vec_ids", "codes", "subvectors"])


def _pack(batches: Batches) -> Batches:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= PACK:
            yield _encode(pa.Table.from_batches(waiting))
            waiting = []
    if sum(map(len, waiting)):
        yield _encode(pa.Table.from_batches(waiting))


class _Assigned:
    """The vectors of a pack with their nearest centroids; of equally near ones, the first."""

    def __init__(self, pack: dict, centroids: np.ndarray):
        distances, self.blocks = 0, []
        for start, codes, subvectors in zip(range(0, centroids.shape[1], WIDTH), pack["codes"], pack["subvectors"]):
            part = centroids[:, start : start + WIDTH]
            distinct = np.frombuffer(subvectors, np.int32).reshape(-1, part.shape[1]).astype(np.int64)
            code = np.frombuffer(codes, np.int32)
            distances = distances + ((distinct[:, None] - part) ** 2).sum(axis=2)[code]
            self.blocks.append((start, distinct, code))
        self.vec_ids = np.frombuffer(pack["vec_ids"], np.int64)
        self.cluster = distances.argmin(axis=1)
        self.distance = distances.min(axis=1)

    def sums(self, clusters: int) -> np.ndarray:
        """The componentwise sums of each cluster's vectors."""
        out = []
        for _, distinct, code in self.blocks:
            uses = np.bincount(self.cluster * len(distinct) + code, minlength=clusters * len(distinct))
            out.append(uses.reshape(clusters, -1) @ distinct)
        return np.concatenate(out, axis=1)


def _totals(packs: DataFrame, centroids: np.ndarray) -> list[Row]:
    """(cluster, component, total, vectors, inertia) over all vectors, as exact numbers."""
    count, size = centroids.shape

    def add(batches: Batches) -> Batches:
        sums, vectors, inertia = np.zeros((count, size), np.int64), np.zeros(count, np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for pack in batch.to_pylist():
                found = _Assigned(pack, centroids)
                sums += found.sums(count)
                vectors += np.bincount(found.cluster, minlength=count)
                np.add.at(inertia, found.cluster, found.distance)
        cluster, component = np.divmod(np.arange(count * size, dtype=np.int32), np.int32(size))
        columns = [cluster, component, sums.ravel(), vectors[cluster], inertia[cluster]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "component", "total", "vectors", "inertia"])

    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "vectors", "inertia")]
    return packs.mapInArrow(add, _SUMS).groupBy("cluster", "component").agg(*exact).collect()


def first_centroids(vectors: DataFrame, count: int, salt: str) -> np.ndarray:
    """The ``count`` vectors with the smallest hashes of ``salt`` and id; all, if there are fewer.

    Rows that repeat both id and vector count once.
    """
    hashed = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256)
    return np.array([r["vector"] for r in first_by_hash(vectors, hashed, count, "vector")], np.int64)


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> DataFrame:
    """Assign every vector after some rounds that move the centroids to their vectors' means.

    ``vectors`` comes from ``whole_vectors`` with a size, which the centroids share.  Means are
    rounded down; a centroid without vectors stays.  Repeated rows count as often as they occur.
    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid): the squared distance,
    its sums over the cluster and over all vectors, and the cluster's last centroid.  Without
    vectors the result is empty.
    """
    spark = vectors.sparkSession
    nearest, packed = new_location(spark, "nearest-centroids"), new_location(spark, "packs")
    result = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    if not len(centroids):
        return spark.createDataFrame([], result)
    vectors.select("vec_id", "vector").mapInArrow(_pack, _PACKS).write.parquet(packed)
    # A pack is one large row: hand Python one at a time.
    by_row = spark.newSession()
    by_row.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    packs = by_row.read.parquet(packed)
    for _ in range(rounds):
        moved = centroids.copy()
        for r in _totals(packs, centroids):
            if r["vectors"]:
                moved[r["cluster"], r["component"]] = int(r["total"]) // int(r["vectors"])
        centroids = moved

    def assign(batches: Batches) -> Batches:
        for batch in batches:
            for pack in batch.to_pylist():
                found = _Assigned(pack, centroids)
                columns = [found.vec_ids, found.cluster.astype(np.int32), found.distance]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vec_id", "cluster", "distance"])

    packs.mapInArrow(assign, _NEAREST).write.parquet(nearest)
    assigned = spark.read.parquet(nearest)
    inertia = {r[0]: int(r[1]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    clusters = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia]
    about = spark.createDataFrame(clusters, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # One row per cluster, so the broadcast is as small as the centroids.
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of 64 components in 16 clusters after three rounds."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 64, size=64)
    found = cluster_vectors(vectors, first_centroids(vectors, 16, "1:"), 3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
