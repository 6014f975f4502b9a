"""Exact search for the nearest vectors by inner product.

Queries are dealt into blocks and candidates into shards.  One task multiplies a block with a
shard, a tile of the whole product, and selects each query's best candidates of the tile.  The
lists of a query's tiles are then merged as a tree, ``FAN`` lists at a time, so that no task
sees more than a tile or a few short lists, however many vectors there are.

Scores are exact.  Equal scores are ordered by the smaller id.  Where vectors differ in length,
the missing components count as zero.  A query never finds rows with its own id; a row that
occurs twice is found twice, and a query that occurs twice is answered twice.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.vectors import as_matrix, whole_vectors

#: Queries in a block, and candidates in a shard.
BLOCK = 8192
#: Lists of one query that are merged at a time.
FAN = 16
#: Scores of a tile that are looked at together.
SCORES = 2**22

#: Masks of the candidates that may enter each of a query's lists, for some of a tile's queries.
Choice = Callable[[pa.Table, pa.Table, np.ndarray], Iterator[np.ndarray]]
_LISTS = "query bigint, query_id bigint, part bigint, list int, top array<struct<minus bigint, vec_id bigint>>"
_TOP = pa.list_(pa.struct([("minus", pa.int64()), ("vec_id", pa.int64())]))
_COLUMNS = [("query", pa.int64()), ("query_id", pa.int64()), ("part", pa.int64()), ("list", pa.int32()), ("top", _TOP)]


def _each(count: int) -> Column:
    """One row for every number from 0 up to ``count``, without it."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact inner products of all rows of two matrices of whole numbers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width].astype(np.float64), b[:, :width].astype(np.float64)
    # No partial sum exceeds the product of the norms, so floating point is exact below its limit.
    most = np.sqrt((a * a).sum(axis=1).max(initial=0) * (b * b).sum(axis=1).max(initial=0)) * 1.001
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def best_of_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """A mask of the k highest allowed scores of every row; of equal ones the leftmost."""
    least = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
    scores = np.where(allowed, scores, least)
    if scores.shape[1] <= k:
        return allowed
    bound = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > bound
    equal = (scores == bound) & allowed
    equal &= np.cumsum(equal, axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    return above | equal


def others(queries: pa.Table, shard: pa.Table, scores: np.ndarray) -> Iterator[np.ndarray]:
    """One list for each query: every candidate with another id."""
    yield queries["vec_id"].to_numpy()[:, None] != shard["vec_id"].to_numpy()


def best_candidates(queries: DataFrame, candidates: DataFrame, k: int, choice: Choice = others) -> DataFrame:
    """The k best candidates of every list that ``choice`` defines for a query.

    Both tables come from ``whole_vectors``, the queries with a unique number in a further column
    ``query``.  Returns (query, query_id, list, top), with ``top`` sorted and holding minus the score and the
    candidate's id.  A list without candidates may be missing.
    """
    blocks = -(-queries.count() // BLOCK) or 1
    shards = -(-candidates.count() // BLOCK) or 1
    tiles = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    schema = pa.schema(_COLUMNS)

    def tile(queries: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        left, right, ids = as_matrix(queries["vector"]), as_matrix(shard["vector"]), shard["vec_id"].to_numpy()
        out = []
        step = max(1, SCORES // max(1, len(ids)))
        for start in range(0, len(left) if len(ids) else 0, step):
            some = queries.slice(start, step)
            scores = inner_products(left[start : start + step], right)
            for number, allowed in enumerate(choice(some, shard, scores)):
                picked = best_of_rows(scores, allowed, k)
                row, column = np.nonzero(picked)
                pairs = pa.StructArray.from_arrays([-scores[row, column].astype(np.int64), ids[column]], ["minus", "vec_id"])
                ends = np.concatenate([[0], np.cumsum(picked.sum(axis=1))]).astype(np.int32)
                part, which = np.full(len(some), shard["part"][0].as_py()), np.full(len(some), number, np.int32)
                lists = [some["query"], some["vec_id"], part, which, pa.ListArray.from_arrays(ends, pairs)]
                out.append(pa.table(lists, schema.names))
        return pa.concat_tables(out).cast(schema) if out else schema.empty_table()

    left = queries.withColumn("block", F.pmod("query", F.lit(blocks))).withColumn("part", _each(shards))
    # New names for all columns: cogroup confuses those that both sides have from one table.
    right = candidates.select(*[F.col(c).alias(c) for c in candidates.columns]).withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))
    right = right.withColumn("block", _each(blocks))
    left, right = (side.repartition(tiles, "block", "part").groupBy("block", "part") for side in (left, right))
    lists = left.cogroup(right).applyInArrow(tile, _LISTS)
    while True:
        shards = -(-shards // FAN)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k)
        lists = lists.groupBy("query", "query_id", "list", F.floor(F.col("part") / FAN).alias("part")).agg(merged.alias("top"))
        if shards == 1:
            return lists.select("query", "query_id", "list", "top")


def numbered(vectors: DataFrame) -> DataFrame:
    """Queries with a unique number each; the rows must come straight from stored files."""
    return vectors.withColumn("query", F.monotonically_increasing_id())


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products, fewer if there are fewer.

    Both tables come from ``whole_vectors``.
    """
    found = best_candidates(numbered(queries), candidates, k)
    places = found.select("query_id", F.posexplode("top").alias("place", "hit"))
    return places.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector of the embeddings."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 64)
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
