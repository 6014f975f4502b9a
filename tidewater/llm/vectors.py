"""Embedding vectors as whole numbers, so that sums and products are exact in any order.

A component x becomes floor(scale * x).  A vector takes no part if it or one of its components
is null, a component is not finite, or one lies beyond ``LIMIT`` after scaling, where exact
results would no longer fit 64 bits.  Rows without an id take no part either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize

#: Largest scaled component: squared distances over 500 dimensions fit 64 bits.
LIMIT = 2**26


def whole_vectors(rows: DataFrame, scale: int, *keep: str, size: int | None = None) -> DataFrame:
    """Store (vec_id, vector, columns to keep) of all usable rows and read them back.

    With ``size``, only vectors of exactly that many components are kept.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    usable = F.col("vec_id").isNotNull() & F.forall("scaled", lambda x: x.isNotNull() & (F.abs(x) <= LIMIT))
    if size is not None:
        usable &= F.size("scaled") == size
    found = rows.select(F.col("vec_id").cast("bigint"), *keep, scaled.alias("scaled")).where(usable)
    vector = F.transform("scaled", lambda x: F.floor(x).cast("int"))
    return materialize(found.select("vec_id", *keep, vector.alias("vector")), "vectors")


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A column of vectors as the rows of a matrix, shorter ones filled up with zeros."""
    column = vectors.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
