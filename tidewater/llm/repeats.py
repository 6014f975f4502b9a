"""Find passages that several documents share, by content-defined chunking.

A gear rolling hash of the last 16 bytes decides where a chunk begins, always at a word.  So
cuts depend on the text around them only: an insertion moves the text behind it but changes
one or two chunks.  Short chunks recur by chance, so what is compared over the whole corpus is
the digest of stretches: from each chunk on, as many chunks as make up the least passage
length.  Stretches that another document holds as a whole are reported as repeated passages,
and all copies but the first can be cut out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.tally import count_keys, read_answers
from tidewater.llm.words import located_words, mix, powers, utf8
from tidewater.session import materialize

#: Bytes of text in a block.
BLOCK = 6 << 20
#: Rows drawn for each block to find its bounds, about.
DRAWN = 32
#: One in so many words begins a chunk, so a chunk has four words on average.
CHUNK = 4
#: Words from which on a shared passage is found: nine in ten with so many, nearly all with 40.
#: Passages are compared in stretches of whole chunks with at least half as many words, since a
#: passage loses a part of a chunk at either end.
LEAST_WORDS = 32
GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
GEAR[ord("A") : ord("Z") + 1] = GEAR[ord("a") : ord("z") + 1]


def gear(data: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash after each byte: shift left, add the byte's value."""
    hashed = GEAR[data]
    for step in (1, 2, 4, 8):
        hashed[step:] += hashed[:-step] << np.uint16(step)
    return hashed


class Stretches(NamedTuple):
    """Chunks of texts, and the stretches of whole chunks that are compared."""

    #: For each chunk its text, its number of words, and the bytes it begins and ends at.
    owner: np.ndarray
    words: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: For each stretch its digest, its first chunk and the chunk after its last.
    digest: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def stretches(texts: pa.ChunkedArray, least_words: int) -> Stretches:
    """Cut texts into chunks; from each chunk on, the fewest chunks with ``least_words`` words are a stretch."""
    data, at = utf8(texts)
    words, first, place = located_words(texts)
    if not len(words):
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none, np.zeros(0, np.uint64), none, none)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    base = int(at[0])
    hashed = gear(data[base : int(at[-1])])
    # The hash must not reach back into the text before.
    cut = (hashed[place - base - 1] < (1 << 16) // CHUNK) & (place - at[owner] >= 16)
    cut[first[:-1][np.diff(first) > 0]] = True
    start = np.flatnonzero(cut)
    after = np.append(start[1:], len(words))
    last = owner[start] != np.append(owner[start[1:]], -1)
    end = np.where(last, at[owner[start] + 1], np.append(place[start[1:]], 0))
    # A stretch ends with a chunk of its own text.
    stop = np.searchsorted(after, start + least_words) + 1
    whole = np.flatnonzero(stop <= np.searchsorted(start, first[owner[start] + 1]))
    stop = stop[whole]
    # The last stretch of a text can stop short of its end; one more goes up to there.
    final = np.flatnonzero(np.diff(owner[start[whole]], append=-1) != 0)
    ends = np.searchsorted(start, first[owner[start[whole[final]]] + 1])
    short = stop[final] < ends
    whole, stop = np.insert(whole, final[short] + 1, whole[final[short]]), np.insert(stop, final[short] + 1, ends[short])
    up, down = powers(1 << max(20, len(words).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])
    digest = mix((sums[after[stop - 1]] - sums[start[whole]]) * down[start[whole]])
    return Stretches(owner[start], after - start, place[start], end, digest, whole, stop)


def _covered(parts: Stretches, which: np.ndarray) -> np.ndarray:
    """The chunks that lie in any of the given stretches."""
    n = len(parts.owner) + 1
    return np.cumsum(np.bincount(parts.first[which], minlength=n) - np.bincount(parts.stop[which], minlength=n))[:-1] > 0


def _places(ids: pa.Array, chance: pa.Array) -> list[tuple]:
    """What rows are ordered by: doc_id, nulls first, then the hash of the text."""
    return [(i is not None, i, c) for i, c in zip(ids.to_pylist(), chance.to_pylist())]


def _deal(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add ``chance``, a hash of the text, and ``block``; also return the number of blocks.

    Blocks have about ``BLOCK`` bytes each and follow the order of ``_places``, so their numbers
    tell which of two rows comes first.  A sample, drawn by length, gives their bounds.
    """
    rows = rows.withColumn("chance", F.xxhash64("text"))
    weight = F.octet_length("text") * F.lit(DRAWN / BLOCK)
    draw = F.pmod(F.xxhash64("doc_id", "chance"), F.lit(1 << 40)) / F.lit(1 << 40)
    drawn = rows.where(draw < weight).select("doc_id", "chance", F.greatest(weight, F.lit(1.0)).alias("weight")).toArrow()
    bounds, filled = [], 0.0
    for place, size in sorted(zip(_places(drawn["doc_id"], drawn["chance"]), drawn["weight"].to_pylist())):
        filled += size
        if filled >= DRAWN:
            bounds.append(place)
            filled = 0.0

    @F.arrow_udf("long")
    def block(ids: pa.Array, chance: pa.Array) -> pa.Array:
        return pa.array([bisect_left(bounds, place) for place in _places(ids, chance)], pa.int64())

    return rows.withColumn("block", block("doc_id", "chance")), len(bounds) + 1


def _compare(rows: DataFrame, least_words: int, result: Callable[..., pa.Table], schema: StructType | str) -> DataFrame:
    """Apply ``result`` to blocks of rows with doc_id and text.

    It gets the rows in order, their stretches, how many texts hold each stretch, and which
    stretches are later copies: a text before, or the same text further up, has them too.
    """
    rows, blocks = _deal(rows)
    least_words //= 2  # of a stretch

    def kinds(texts: pa.Table) -> list[tuple[np.ndarray, list[np.ndarray]]]:
        """Digests of stretches, counted once for each text that holds them."""
        parts = stretches(texts["text"], least_words)
        digest, owner = parts.digest, parts.owner[parts.first]
        order = np.lexsort((owner, digest))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (np.diff(digest[order]) != 0) | (np.diff(owner[order]) != 0)
        once = np.zeros(len(order), bool)
        once[order] = fresh
        return [(digest, [once, np.zeros(len(order), bool)])]

    counted = count_keys(rows, kinds, blocks, earliest=True)
    answers = materialize(counted.select("block", "kind", "part", "counts"), "stretches")

    def apply(texts: pa.Table, counts: pa.Table) -> pa.Table:
        places = _places(texts["doc_id"], texts["chance"])
        texts = texts.take(pa.array(sorted(range(len(places)), key=places.__getitem__), pa.int64()))
        parts = stretches(texts["text"], least_words)
        holders, *_, earliest = read_answers(counts, 0, parts.digest)
        _, at, which = np.unique(parts.digest, return_index=True, return_inverse=True)
        # A stretch that overlaps its own first copy is no second one.
        later = (earliest == 0) | (parts.first >= parts.stop[at[which]])
        return result(texts, parts, holders, later)

    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(apply, schema)


def find_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that share passages of ``least_words`` words or more with others.

    Shorter passages, from half as many words on, are found too if they begin and end with chunks.

    ``docs`` needs (doc_id, text); other columns are ignored.  Returns (doc_id, n_words,
    passages) for each row with a repeated passage: the words in its passages, and for each
    passage where it starts and ends (in characters, end exclusive), its words, the number of
    documents that hold its rarest stretch of half as many, and how many of its words
    are a later copy: none in the first holder, which has the smallest doc_id.  Stretches that
    overlap or touch are one passage, also if different documents hold them.  Words are
    compared with A-Z read as a-z and blanks ignored.

    Repeats within one text alone do not count.  Rows that repeat a text or a doc_id count as
    separate documents.  Null and empty texts, and empty tables, give no rows.
    """

    def report(texts: pa.Table, parts: Stretches, holders: np.ndarray, later: np.ndarray) -> pa.Table:
        ids, n_words, passages = [], [], []
        shared = holders > 1
        repeated = np.flatnonzero(_covered(parts, shared))
        if len(repeated):
            owner, start, end = parts.owner[repeated], parts.start[repeated], parts.end[repeated]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(repeated) > 1) | (np.diff(owner) != 0)]))
            last = np.append(first[1:], len(repeated)) - 1
            length = np.add.reduceat(parts.words[repeated], first)
            copied = np.add.reduceat((parts.words * _covered(parts, shared & later))[repeated], first)
            begin = np.searchsorted(parts.first[shared], repeated[first])
            fewest = np.minimum.reduceat(holders[shared], begin)
            data, at = utf8(texts["text"])
            columns = owner[first], start[first], end[last], length.tolist(), fewest.tolist(), copied.tolist()
            for text, a, b, n, held, again in zip(*columns):
                if not ids or ids[-1] != text:
                    ids.append(text), n_words.append(0), passages.append([])
                    done, chars = at[text], 0
                chars += int(np.count_nonzero((data[done:a] & 0xC0) != 0x80))
                size = int(np.count_nonzero((data[a:b] & 0xC0) != 0x80))
                passages[-1].append({"start": chars, "end": chars + size, "words": n, "documents": held, "copied": again})
                n_words[-1] += n
                done, chars = b, chars + size
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "end", "words", "documents", "copied")]))
        return pa.Table.from_arrays(
            [texts["doc_id"].take(pa.array(ids, pa.int64())), pa.array(n_words, pa.int64()), pa.array(passages, kind)],
            ["doc_id", "n_words", "passages"],
        )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("length(text) > 0")
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "passages array<struct<start: long, end: long, words: long, documents: long, copied: long>>"
    )
    return _compare(rows, least_words, report, schema)


def drop_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with each repeated passage left only where it comes first.

    The first copy is the one in the row with the smallest doc_id (nulls first), and there the
    one furthest up; later ones are cut out of ``text``, also where one text repeats itself.
    A few words at either end of a copy can stay, as passages are compared in whole chunks.
    All rows and columns are kept; a text that is a copy as a whole becomes empty.
    """

    def cut(texts: pa.Table, parts: Stretches, holders: np.ndarray, later: np.ndarray) -> pa.Table:
        data, at = utf8(texts["text"])
        gone = _covered(parts, later)
        edges = np.zeros(len(data) + 1, np.int8)
        edges[parts.start[gone]] += 1
        edges[parts.end[gone]] -= 1
        kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
        offsets = np.concatenate([[0], np.cumsum(kept)])[at]
        left = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[kept]))
        return pa.Table.from_arrays([texts["row"], left.cast(pa.string())], ["row", "text"])

    row = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    rows = docs.select(row, "doc_id", F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["row"], rows.schema["text"]])
    left = _compare(rows.where("length(text) > 0"), least_words, cut, schema)
    left = left.union(rows.where("text is null or length(text) = 0").select("row", "text"))
    return left.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the passages that a folder's documents share."""
    return find_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
