"""Score document quality with a factorisation machine over words and text structure.

Every feature has a weight, and every two features interact through the product of their short
factor vectors.  The sum over all pairs is half the difference between the squared sum and the
sum of squares of the factors, so a text is scored in time linear in its distinct words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import utf8, word_hashes

#: Hash buckets for words; the structure features follow them.
BUCKETS = 4096
FACTORS = 8
#: At most so many labelled documents are used for training, chosen by the hash of their id.
MOST_LABELLED = 5000
#: Texts are turned into features so many rows at a time.
ROWS = 500

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "blank": b" \t\n\x0b\x0c\r",
    "stop": b".,;:",
    "shout": b"!?",
    "mark": b"#*$%&<>=_~^{}[]\\/@",
    "bar": b"|",
}
_TABLE = np.array([[b in chars for b in range(256)] for chars in _CLASSES.values()], np.float32)
#: Length, lines, word length, distinct words, doubled words, and the shares of the character classes.
STRUCTURE = 5 + len(_CLASSES)
SIZE = BUCKETS + STRUCTURE


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of texts: text number, feature and value, sorted by text."""
    data, at = utf8(texts)
    words, first = word_hashes(texts)
    n, counts = len(texts), np.diff(first)
    owner = np.repeat(np.arange(n), counts)
    cell, times = np.unique(owner * BUCKETS + (words >> np.uint64(52)).astype(np.int64), return_counts=True)
    value = np.log1p(times)
    norm = np.sqrt(np.bincount(cell // BUCKETS, value**2, n))
    distinct = np.bincount(cell // BUCKETS, minlength=n)
    doubled = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=n)

    size = np.maximum(np.diff(at), 1)
    shares = np.zeros((n, len(_CLASSES)))
    for i in range(n):
        shares[i] = _TABLE @ np.bincount(data[at[i] : at[i + 1]], minlength=256)
    lines = np.array([np.count_nonzero(data[at[i] : at[i + 1]] == 10) for i in range(n)])
    some = np.maximum(counts, 1)
    structure = np.column_stack(
        [np.log1p(counts) / 5, np.log1p(lines) / 3, size / some / 10, distinct / some, 3 * doubled / some, 3 * shares / size[:, None]]
    )
    text = np.concatenate([cell // BUCKETS, np.repeat(np.arange(n), STRUCTURE)])
    feature = np.concatenate([cell % BUCKETS, np.tile(np.arange(BUCKETS, SIZE), n)])
    value = np.concatenate([value / norm[cell // BUCKETS], structure.ravel()])
    order = np.argsort(text, kind="stable")
    return text[order], feature[order], value[order].astype(np.float32)


class FactorisationMachine:
    """Weights and factors of all features, fitted by stochastic gradient steps on the log loss."""

    def __init__(self, seed: int = 0):
        self.bias = np.zeros(1, np.float32)
        self.weights = np.zeros(SIZE, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (SIZE, FACTORS)).astype(np.float32)

    def score(self, text: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The probability of good quality for each text; every text has at least one feature."""
        start = np.flatnonzero(np.diff(text, prepend=-1))
        part = self.factors[feature] * value[:, None]
        total = np.add.reduceat(part, start)
        squares = np.add.reduceat((part**2).sum(1), start)
        line = np.add.reduceat(self.weights[feature] * value, start)
        return 1 / (1 + np.exp(-(self.bias + line + ((total**2).sum(1) - squares) / 2).astype(np.float64)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 25, speed: float = 0.1) -> None:
        """Learn from sparse rows (features, values) with labels 0 or 1, by Adagrad."""
        chance = np.random.default_rng(1)
        params = [self.bias, self.weights, self.factors]
        seen = [np.full_like(p, 1e-3) for p in params]
        for _ in range(epochs):
            order = chance.permutation(len(rows))
            for part in np.array_split(order, max(1, len(rows) // 128)):
                x = np.zeros((len(part), SIZE), np.float32)
                for k, i in enumerate(part):
                    x[k, rows[i][0]] = rows[i][1]
                total = x @ self.factors
                pairs = ((total**2).sum(1) - (x**2) @ (self.factors**2).sum(1)) / 2
                wrong = (1 / (1 + np.exp(-(self.bias + x @ self.weights + pairs))) - labels[part]) / len(part)
                by = x * wrong[:, None]
                steps = [
                    wrong.sum(keepdims=True),
                    by.sum(0) + 1e-5 * self.weights,
                    by.T @ total - self.factors * (x * by).sum(0)[:, None] + 1e-5 * self.factors,
                ]
                for p, s, step in zip(params, seen, steps):
                    s += step**2
                    p -= speed * step / np.sqrt(s)


def _featured(docs: DataFrame) -> DataFrame:
    """(y, features, values) of labelled rows (text, y)."""

    def convert(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                text, feature, value = features(part.column(0))
                cuts = np.flatnonzero(np.diff(text)) + 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array(np.split(feature, cuts), pa.list_(pa.int64())), pa.array(np.split(value, cuts), pa.list_(pa.float32()))],
                    ["y", "features", "values"],
                )

    return docs.mapInArrow(convert, "y int, features array<long>, values array<float>")


def train(docs: DataFrame, labels: DataFrame, quality: Column) -> FactorisationMachine:
    """Fit a model to documents (doc_id, text) whose ``quality`` in ``labels`` is 0 or 1.

    Null labels are ignored.  Of more than ``MOST_LABELLED`` labelled documents only the first
    by hash are used.  Without any, every text scores about one half.
    """
    chosen = (
        labels.select("doc_id", quality.cast("int").alias("y")).where("y in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(MOST_LABELLED)
    )
    rows = _featured(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y")).toArrow()
    model = FactorisationMachine()
    if len(rows):
        # A fixed order, so that training does not depend on how the rows arrive.
        found = sorted(zip(*(rows[c].to_pylist() for c in ("features", "values", "y"))))
        model.fit([(np.array(f), np.array(v, np.float32)) for f, v, _ in found], np.array([y for *_, y in found], np.float32))
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the chance of good quality.

    Only the text is looked at.  Null and empty texts are scored by their structure features,
    repeated rows each get a row, and other columns are ignored.
    """

    def convert(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(*features(part.column(1))))], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        convert, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score a folder's documents, holding out a fifth of the labels by id."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(docs, train(docs, labels.where(~held_out), F.col("quality")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
