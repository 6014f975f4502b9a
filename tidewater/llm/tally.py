"""Tell blocks of rows how often each of their keys occurs in the whole table.

Each block asks for its distinct keys, packed as sorted 64-bit hashes.  The task that owns a
range of hashes adds up what all blocks hold and answers every block in the order it asked.
A key costs a few bytes per block instead of a shuffled row per occurrence, a frequent key
costs each block once, and no task sees more than a block or a range.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Kinds = Callable[[pa.Table], list[tuple[np.ndarray, list[np.ndarray]]]]
_ASKED = "part long, kind int, block long, keys binary, weights array<binary>"
_ANSWER = "block long, kind int, part long, counts array<binary>, first long, firsts long, second long, seconds long"


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, so that small differences compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def count_keys(rows: DataFrame, kinds: Kinds, blocks: int, earliest: bool = False) -> DataFrame:
    """Sum two weights of every key over all rows.

    ``rows`` has a long column ``block``; ``kinds`` turns a block's rows into its keys, one
    array for each kind, each with two arrays of weights that are 0 or 1.  Returns packed
    answers per block for ``read_answers``.  Their columns first and second add up to the
    weights of all keys of a kind, firsts to the number of keys with a first weight, and
    seconds to those whose weights all count as second too.  With ``earliest``, a third number
    for each key is 1 in the block with the smallest number that holds it, and 0 in the others.
    """
    bits = int(blocks - 1).bit_length()

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        out = []
        for kind, (keys, weights) in enumerate(kinds(table)):
            found, place = np.unique(keys, return_inverse=True)
            sums = [np.bincount(place, w, len(found)).astype(np.uint32) for w in weights]
            part = (found >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(found), np.int64)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    out.append((int(part[a]), kind, key[0].as_py(), _pack(found[a:b]), [s[a:b].tobytes() for s in sums]))
        types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.binary())]
        columns = zip(*out) if out else [[]] * 5
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "kind", "block", "keys", "weights"])

    def answer(table: pa.Table) -> pa.Table:
        keys = [_unpack(k) for k in table["keys"].to_pylist()]
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        cuts = np.cumsum([0, *map(len, keys)])
        totals = [
            np.bincount(place, np.frombuffer(b"".join(part), np.uint32), len(found)).astype(np.uint32)
            for part in zip(*table["weights"].to_pylist())
        ]
        if earliest:
            block = np.repeat(table["block"].to_numpy(), list(map(len, keys)))
            order = np.lexsort((block, place))
            leads = np.diff(place[order], prepend=-1) != 0
            mine = np.zeros(len(place), np.uint32)
            mine[order] = leads
        back = [[t[place[a:b]].tobytes() for t in totals] + ([mine[a:b].tobytes()] if earliest else []) for a, b in zip(cuts, cuts[1:])]
        once = np.zeros(len(keys), np.int64)
        once[0] = 1  # the range's sums go with one of its answers
        first, second = totals
        sums = (first.sum(dtype=np.int64), (first > 0).sum(), second.sum(dtype=np.int64), ((first > 0) & (first == second)).sum())
        return pa.Table.from_arrays(
            [table["block"], table["kind"], table["part"], pa.array(back, pa.list_(pa.binary())), *(pa.array(once * int(s)) for s in sums)],
            ["block", "kind", "part", "counts", "first", "firsts", "second", "seconds"],
        )

    return rows.groupBy("block").applyInArrow(ask, _ASKED).groupBy("part", "kind").applyInArrow(answer, _ANSWER)


def read_answers(answers: pa.Table, kind: int, keys: np.ndarray) -> list[np.ndarray]:
    """The numbers answered for each of a block's keys, given in the order of ``keys``."""
    mine = answers.filter(pa.array(answers["kind"].to_numpy() == kind)).sort_by("part")
    place = np.unique(keys, return_inverse=True)[1]
    counts = list(zip(*mine["counts"].to_pylist())) or [(), ()]
    return [np.frombuffer(b"".join(c), np.uint32).astype(np.int64)[place] for c in counts]
