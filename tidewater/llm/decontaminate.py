"""Find benchmark passages in training documents, also with words replaced.

Spaced seeds: a mask over a window of words says which positions count.  A document and a
benchmark item that agree in the counted positions get the same hash, whatever stands in the
ignored ones.  Several masks together catch most patterns of replaced words.  Around every
hit the item is laid over the document word by word, and the overlap counts if enough of the
item's words agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.llm.words import mix, word_hashes

#: Which positions of a window count (1); each mask keeps five or six of up to nine words.
MASKS = ("11111", "1101011", "111001011", "110010111")
#: Shortest overlap to report, in words, unless the whole item is shorter.
LEAST_WORDS = 13
#: Least share of an overlap's words, in percent, that must agree.
AGREE = 70
#: Benchmark words per pass over the documents; larger benchmarks take more passes.
PASS_WORDS = 2_000_000


def _seeds(words: np.ndarray, first: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the mask's counted words at every place where the window fits, and the places."""
    sizes = np.diff(first)
    left = np.repeat(first[1:], sizes) - np.arange(first[0], first[-1])
    place = np.flatnonzero(left >= len(mask))
    total = np.zeros(len(place), np.uint64)
    for k, counted in enumerate(mask):
        if counted == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[place + k]
    return mix(total), place


class _Items:
    """Benchmark items as word hashes, with a sorted table of their seeds for each mask."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        self.words, self.first = word_hashes(pa.array(texts, pa.large_string()))
        self.owner = np.repeat(np.arange(len(ids)), np.diff(self.first))
        self.seeds = []
        for mask in MASKS:
            seeds, place = _seeds(self.words, self.first, mask)
            order = np.argsort(seeds, kind="stable")
            seeds, place = seeds[order], place[order]
            # A bit per hash prefix tells most words apart from all seeds at once.
            seen = np.zeros(1 << 22, bool)
            seen[seeds >> np.uint64(42)] = True
            self.seeds.append((mask, seeds, place, seen))

    def overlaps(self, words: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """By (text, item): words that agree, words compared, and the overlap's first word."""
        hits = []
        for mask, seeds, place, seen in self.seeds:
            found, at = _seeds(words, first, mask)
            likely = np.flatnonzero(seen[found >> np.uint64(42)])
            low = np.searchsorted(seeds, found[likely], "left")
            many = np.searchsorted(seeds, found[likely], "right") - low
            here = np.repeat(at[likely], many)
            there = place[np.arange(len(here)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)]
            hits.append(np.stack([here - there, self.owner[there], np.searchsorted(first, here, "right") - 1], 1))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for shift, item, text in np.unique(np.concatenate(hits), axis=0).tolist():
            a = max(self.first[item], first[text] - shift)
            b = min(self.first[item + 1], first[text + 1] - shift)
            same = self.words[a:b] == words[a + shift : b + shift]
            # Every agreement counts for a stretch and every replaced word against it, so enough
            # agree in a stretch where the sum does not fall.  Take the best of those long enough.
            gain = np.concatenate([[0], np.cumsum(np.where(same, 100 - AGREE, -AGREE))])
            whole = int(self.first[item + 1] - self.first[item])
            least = min(LEAST_WORDS, math.ceil(whole * AGREE / 100))
            if len(same) < least:
                continue
            lowest = np.minimum.accumulate(gain[: len(gain) - least])
            stop = int(np.argmax(gain[least:] - lowest)) + least
            if gain[stop] >= lowest[stop - least]:
                start = int(np.argmin(gain[: stop - least + 1]))
                old = best.get((text, item), (0, 0, 0))
                found = int(same[start:stop].sum()), stop - start, int(a + shift + start - first[text])
                best[text, item] = max(old, found)
        return best


def _passes(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The ids and texts of the benchmark's items, about ``PASS_WORDS`` words at a time."""
    ids, texts, size = [], [], 0
    for item in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        ids.append(item[0]), texts.append(item[1])
        size += len(item[1].split())
        if size >= PASS_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps between documents and benchmark items.

    ``docs`` needs (doc_id, text), ``benchmark`` (item_id, text); other columns are ignored.
    Returns one row per document row and item that overlap: doc_id, item_id, n_agree, n_words
    (the overlap's length) and first_word (where it begins in the document, in words).  An
    overlap has ``LEAST_WORDS`` words or covers most of a shorter item, and ``AGREE`` percent
    of it agree.  Words are compared with A-Z read as a-z.

    Null and empty texts overlap with nothing, and neither do items with fewer than five
    words.  Repeated rows are reported as often as they occur, in documents and benchmark.

    The benchmark is taken in passes of ``PASS_WORDS`` words, so that what is sent to the
    executors stays bounded; each pass reads the documents once.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kinds = [f.dataType.simpleString() for f in (docs.schema["doc_id"], benchmark.schema["item_id"])]
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    result = f"doc_id {kinds[0]}, item_id {kinds[1]}, n_agree long, n_words long, first_word long"

    def one_pass(ids: list, texts: list[str]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def match(batches):
            items = _Items(*shared.value)
            for batch in batches:
                for begin in range(0, batch.num_rows, 200):
                    part = batch.slice(begin, 200)
                    found = items.overlaps(*word_hashes(part.column(1)))
                    if found:
                        rows = list(zip(*((t, items.ids[i], *v) for (t, i), v in found.items())))
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array(rows[0])), pa.array(rows[1], item_type), *(pa.array(r, pa.int64()) for r in rows[2:])],
                            ["doc_id", "item_id", "n_agree", "n_words", "first_word"],
                        )

        return docs.mapInArrow(match, result)

    found = docs.sparkSession.createDataFrame([], result)
    for ids, texts in _passes(benchmark):
        found = found.union(one_pass(ids, texts))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that overlap with no benchmark item, as ``find_leaks`` has it.

    Each row is judged by its own text, so null and repeated doc_ids do no harm.
    """
    for items in _passes(benchmark):
        docs = _without(docs, docs.sparkSession.sparkContext.broadcast(items))
    return docs


def _without(docs: DataFrame, shared: Broadcast) -> DataFrame:
    text = docs.columns.index("text")

    def keep(batches):
        items = _Items(*shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                clean = np.ones(part.num_rows, bool)
                clean[[t for t, _ in items.overlaps(*word_hashes(part.column(text)))]] = False
                yield part.filter(pa.array(clean))

    return docs.mapInArrow(keep, docs.schema)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find a folder's benchmark items in its documents."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return find_leaks(read("documents"), read("benchmark"))
