"""Mine hard negatives: for an anchor and one of its positives, the closest rows of other labels.

An anchor's positives are its nearest rows of the same label.  Each positive opens a window of
scores that ends at, or at a share of, its own score; the negatives wanted are the highest in
it.  The windows of an anchor overlap, so they are not searched one by one: their upper limits
cut the scores into disjoint slots, each task keeps the best few rows of every slot, and
joining the slots from the lowest upward gives the best rows below every limit at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.nearest import best_candidates, numbered
from tidewater.llm.vectors import as_matrix
from tidewater.session import materialize

_HITS = "array<struct<minus bigint, vec_id bigint>>"
_BELOW_ALL = -(2**63)


def _same_label(anchors: pa.Table, shard: pa.Table, scores: np.ndarray) -> Iterator[np.ndarray]:
    own = anchors["vec_id"].to_numpy()[:, None] == shard["vec_id"].to_numpy()
    yield (anchors["label"].to_numpy()[:, None] == shard["label"].to_numpy()) & ~own


def _slots(anchors: pa.Table, shard: pa.Table, scores: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of other labels by slot: above the next limit, up to this one."""
    other = anchors["label"].to_numpy()[:, None] != shard["label"].to_numpy()
    hundredfold = scores.astype(np.int64) * 100
    limits = as_matrix(anchors["limits"])[:, :, None]
    for slot in range(limits.shape[1] - 1):
        yield other & (hundredfold <= limits[:, slot]) & (hundredfold > limits[:, slot + 1])


def hard_negatives(
    anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """The hardest negatives of every anchor and positive, hardest first.

    Both tables come from ``whole_vectors`` and keep a column ``label``; rows without a label take
    no part.  A negative's score lies between ``low`` and ``high`` percent of the positive's; a
    negative positive score leaves no room if ``low`` is below ``high``.  Equal scores are ordered
    by the smaller id.  A row that occurs twice counts twice, and rows with an anchor's own id are
    never its positives.  Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score), without rows for a positive that has no such negative.
    """
    vectors = vectors.where("label is not null")
    asked = materialize(numbered(anchors.where("label is not null")), "anchors")
    liked = best_candidates(asked, vectors, positives, _same_label).select("query", F.col("top").alias("positives"))
    limits = F.transform("positives", lambda hit: -hit["minus"] * high)
    unused = F.array_repeat(F.lit(_BELOW_ALL), positives + 1 - F.size("positives"))
    asked = materialize(asked.join(liked, "query").withColumn("limits", F.concat(limits, unused)), "anchors")

    slots = best_candidates(asked, vectors, negatives, _slots)
    none = F.array().cast(_HITS)
    by_slot = F.map_from_entries(F.collect_list(F.struct("list", "top")))
    found = slots.groupBy("query").agg(by_slot.alias("slots")).join(asked.select("query", "vec_id", "positives"), "query")
    upward = F.transform(F.sequence(F.lit(positives - 1), F.lit(0)), lambda i: F.coalesce(F.try_element_at("slots", i), none))
    best_below = F.aggregate(
        upward,
        F.array().cast(f"array<{_HITS}>"),
        lambda done, slot: F.concat(F.array(F.slice(F.concat(slot, F.coalesce(F.get(done, F.lit(0)), none)), 1, negatives)), done),
    )
    pairs = found.select("vec_id", best_below.alias("below"), F.posexplode("positives").alias("place", "positive"))
    window = F.filter(F.get("below", F.col("place")), lambda hit: hit["minus"] * 100 <= F.col("positive.minus") * low)
    return pairs.select("vec_id", "positive", F.posexplode(window).alias("place", "hit")).select(
        F.col("vec_id").alias("anchor_id"),
        F.col("positive.vec_id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("hit.vec_id").alias("negative_id"),
        (-F.col("positive.minus")).alias("positive_score"),
        (-F.col("hit.minus")).alias("negative_score"),
    )
