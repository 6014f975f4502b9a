"""Interleave documents of several sources so that every stretch holds the target mixture.

Each source's documents are cut into blocks of about equal text.  With a target weight w, the
source's i-th block may start at time i / w and is due at (i + 1) / w.  Always taking the
released block that is due first keeps every source within one block of its target at any
time (proportionate-fair scheduling).  Weights are taken as exact fractions and the schedule
runs over the whole length, so no rounding adds up however long the text is.  It is worked out
on the driver, one step per block (10,000 per GB); Spark looks every document's slot up in it.

When a source runs out, the others share its weight from there on: a new phase.  So every
document gets a place, and phase 0 is the part that holds the full target mixture.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Iterable, Iterator
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Characters of text in a block.
BLOCK = 100_000
#: Blocks of a source whose slots are sent to the executors as one row.
PART = 1000
#: Documents that are numbered together, about.
BUCKET = 5000


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, array]:
    """The slots of each source's blocks, up to the slot where the first source runs out."""
    exact = {s: Fraction(weights[s]) for s in blocks}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    share = {s: int(w * unit) for s, w in exact.items()}
    total = sum(share.values())
    slots = {s: array("q") for s in blocks}
    # Only the next block of each source: waiting for its release, or ready and due.
    waiting, ready, slot = [(0, s) for s in sorted(blocks)], [], 0
    while True:
        while waiting and waiting[0][0] <= slot:
            s = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[s]) + 1) * total // share[s]), s))
        s = heapq.heappop(ready)[1]
        slots[s].append(slot)
        if len(slots[s]) == blocks[s]:
            return slots
        heapq.heappush(waiting, (len(slots[s]) * total // share[s], s))
        slot += 1


def phases(lengths: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int, int, array]]:
    """(source, phase, first block, slots from there on) until all blocks are placed."""
    done, start, phase = dict.fromkeys(lengths, 0), 0, 0
    while left := {s: n - done[s] for s, n in lengths.items() if done[s] < n}:
        placed = schedule(left, weights)
        for s, slots in placed.items():
            yield s, phase, done[s], array("q", (start + slot for slot in slots))
            done[s] += len(slots)
        start, phase = start + sum(map(len, placed.values())), phase + 1


def _parts(plan: Iterable[tuple[str, int, int, array]]) -> Iterator[tuple]:
    """Rows (source, part, phase, first block, end block, slots), none across parts of ``PART`` blocks."""
    for s, phase, first, slots in plan:
        at, stop = first, first + len(slots)
        while at < stop:
            end = min(stop, (at // PART + 1) * PART)
            yield s, at // PART, phase, at, end, slots[at - first : end - first].tolist()
            at = end


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK) -> DataFrame:
    """Place every document in the mixture: struct columns ``row`` (the input) and ``found``.

    ``docs`` needs (doc_id, text, source).  ``found`` holds slot (the document's block in the
    mixed order), start (where its text starts within the source, in characters), block and
    phase; read in the order of slot and start to get the mixture.  A document longer than a
    block takes the slot of the block that it starts in.

    ``weights`` are positive and in any unit.  Without them a source weighs the square root
    of its text.  Sources that ``weights`` leaves out weigh as much as the lightest one.  A
    null source is a source of its own; null and empty texts count one character.  Repeated
    rows are placed one after the other, and an empty table stays empty.  There is one row per
    source and one number per block on the driver, so sources should be thousands at most.
    """
    row = docs.select(F.struct("*").alias("row"))
    rows = row.select(
        "row",
        F.coalesce(F.concat(F.lit("="), F.col("row.source").cast("string")), F.lit("")).alias("name"),
        F.greatest(F.coalesce(F.char_length("row.text"), F.lit(1)), F.lit(1)).cast("long").alias("chars"),
        F.xxhash64("row.doc_id", "row.text").alias("chance"),
    )
    buckets = 1 + docs.count() // BUCKET
    rows = rows.withColumn("bucket", F.pmod("chance", F.lit(buckets)))
    sums = rows.groupBy("name", "bucket").agg(F.sum("chars").alias("chars"))
    before = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("name", "bucket", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("offset"))
    sizes = {r.name: r.chars for r in sums.groupBy("name").agg(F.sum("chars").alias("chars")).collect()}
    if weights is None:
        given = {name: chars**0.5 for name, chars in sizes.items()}
    else:
        given = {name: weights.get(name[1:] if name else None, min(weights.values())) for name in sizes}
    plan = _parts(phases({s: -(-n // block) for s, n in sorted(sizes.items())}, given))
    plan = docs.sparkSession.createDataFrame(
        list(plan), "name string, part long, phase int, first long, stop long, slots array<long>"
    )
    inside = Window.partitionBy("name", "bucket").orderBy("chance").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("inside", F.coalesce(F.sum("chars").over(inside), F.lit(0)))
        .join(offsets, ["name", "bucket"])
        .withColumn("start", F.col("offset") + F.col("inside"))
        .withColumn("block", F.floor(F.col("start") / block))
    )
    # One number per block of text: small beside the documents.
    same_part = (placed["name"] == plan["name"]) & (F.floor(F.col("block") / PART) == plan["part"])
    placed = placed.join(F.broadcast(plan), same_part & (F.col("block") >= F.col("first")) & (F.col("block") < F.col("stop")))
    slot = F.get("slots", (F.col("block") - F.col("first")).cast("int"))
    return placed.select("row", F.struct(slot.alias("slot"), "start", "block", "phase").alias("found"))


def interleave(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The documents in mixed order, with ``mix_slot`` and ``mix_phase`` in place of any such columns."""
    mixed = mix_sources(docs, weights)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("mix_slot", "mix_phase")]
    ordered = mixed.repartitionByRange("found.slot", "found.start").sortWithinPartitions("found.slot", "found.start")
    return ordered.select(*kept, F.col("found.slot").alias("mix_slot"), F.col("found.phase").alias("mix_phase"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place a folder's documents in a mixture where each source weighs the root of its text."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "row.source", "found.*")
