"""Find documents whose sets of word shingles are nearly equal, by an exact Jaccard join.

Two documents link when their sets' Jaccard similarity reaches ``percent``.  Shingles are
put in one global order, roughly rarest first.  Linked sets share at least ``percent`` of
their shingles, so they must meet in the first few of each.  Only these prefixes are indexed:
a rare shingle by itself, frequent shingles as pairs, for which prefixes reach a little
further.  What meets in the index is compared by the parity bits of the sets, which bound
their difference from below, and what may still link is verified on the whole sets.

Groups of thousands of near copies would still give millions of pairs.  So each index entry
first compares its members with one of them, the one with the fewest shingles of its own.
Only members that this leaves in different components are compared with each other.  No link
between components is lost, and the pairs inside one component are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.graph import components
from tidewater.llm.words import mix, shingle_hashes, word_hashes
from tidewater.session import materialize

#: Counters of the frequency sketch that orders shingles; the order decides speed, never results.
SKETCH_BITS = 18
#: Index entries longer than this are split by indexing pairs of shingles.
RARE = 16
#: So many document ids at most, a few dozen MB, are sent to every executor.
MOST_SENT = 1_000_000
#: Texts are turned into sets so many rows at a time.
ROWS = 500


def _sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's row number and its distinct shingles, sorted by hash."""
    column = batch.schema.get_field_index("text")
    for begin in range(0, batch.num_rows, ROWS):
        hashes, at = shingle_hashes(*word_hashes(batch.column(column).slice(begin, ROWS)), n)
        for i in range(len(at) - 1):
            yield begin + i, np.unique(hashes[at[i] : at[i + 1]])


def _sketch(docs: DataFrame, n: int) -> np.ndarray:
    """About how many documents hold a shingle, by the top bits of its hash."""

    def count(batches):
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for _, found in _sets(batch, n):
                slots = (found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
                np.add.at(total, slots, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # at most 2**SKETCH_BITS rows
    sketch = np.zeros(1 << SKETCH_BITS, np.int64)
    sketch[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return sketch


def _parity(found: np.ndarray) -> np.ndarray:
    """One bit per slot, about as many slots as shingles: whether the slot holds an odd number.

    Every shingle that only one of two sets holds flips one bit, so the sets differ in at
    least as many shingles as their parities differ in bits.
    """
    slots = 1 << max(6, (len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _bands(percent: int) -> np.ndarray:
    """Set sizes at which bands begin; linked sets lie in the same band or in neighbours."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100 // percent)))
    return np.array(edges)


def _classes(band: int, edges: np.ndarray, percent: int) -> int:
    """How many classes a band's frequent shingles fall into; pairs are formed within a class."""
    return max(1, int(edges[band]) * (100 - percent) // 400)


def _prefixes(docs: DataFrame, n: int, percent: int, sketch: np.ndarray) -> DataFrame:
    """Per document: size, identity and parity of its set, and the prefix that must be indexed."""
    edges = _bands(percent)

    def describe(batches):
        for batch in batches:
            size, one, two, prefix, parity = [], [], [], [], []
            for _, found in _sets(batch, n):
                m = len(found)
                size.append(m)
                one.append(int(np.bitwise_xor.reduce(mix(found)) if m else 0))
                two.append(int(np.add.reduce(mix(found ^ np.uint64(0x5BD1E995))) if m else 0))
                if m * (100 - percent) < percent:  # too small to link with any other set
                    prefix.append(None)
                    parity.append(None)
                    continue
                parity.append(_parity(found))
                order = np.lexsort((found, sketch[(found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]))
                found = found[order]
                spare = m + (-percent * m // 100)  # shingles that a linked set may lack
                reach = 0
                band = int(np.searchsorted(edges, m, "right")) - 1
                for classes in {_classes(b, edges, percent) for b in (band, band + 1)}:
                    fresh = np.zeros(m, np.int64)
                    fresh[np.unique(found % np.uint64(classes), return_index=True)[1]] = 1
                    enough = np.arange(1, m + 1) - np.cumsum(fresh) > spare
                    reach = max(reach, int(np.argmax(enough)) + 1 if enough.any() else m)
                prefix.append(found[:reach].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(batch.schema.get_field_index("doc_id")).cast(pa.int64()),
                    pa.array(size, pa.int64()),
                    pa.array(np.array(one, np.uint64).view(np.int64)),
                    pa.array(np.array(two, np.uint64).view(np.int64)),
                    pa.array(prefix, pa.list_(pa.int64())),
                    pa.array(parity, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "key1", "key2", "prefix", "parity"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, key1 long, key2 long, prefix array<long>, parity array<long>"
    )


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """Index entries (entry, doc_id, size, own) of distinct sets; ``own`` counts shingles, before
    the entry's in the global order, that no other prefix holds."""
    edges = _bands(percent)
    tokens = sets.select("doc_id", F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("place", "token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    mine = (
        tokens.join(shared, "token")
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("place", "token", (F.col("n") > RARE).alias("frequent")))).alias("t"))
        .select("doc_id", "size", "t.place", "t.token", "t.frequent")
    )

    def entries(batches):
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], []]
            for doc, size, place, token, frequent in zip(*(c.to_pylist() for c in batch.columns)):
                token, frequent = np.array(token, np.int64).view(np.uint64), np.array(frequent)
                own = np.array(place) - np.arange(len(place))
                found, least = [token[~frequent]], [own[~frequent]]
                token, own = token[frequent], own[frequent]
                band = int(np.searchsorted(edges, size, "right")) - 1
                for b in (band, band + 1) if len(token) > 1 else ():
                    kind = token % np.uint64(_classes(b, edges, percent))
                    for k in np.unique(kind):
                        t, o = token[kind == k], own[kind == k]
                        i, j = np.triu_indices(len(t), 1)
                        found.append(mix(t[i] * np.uint64(3) + mix(t[j] + np.uint64(b))))
                        least.append(o[j])
                found, least = np.concatenate(found), np.concatenate(least)
                for column, values in zip(
                    out, (found.view(np.int64), np.full(len(found), doc), np.full(len(found), size), least)
                ):
                    column.append(values)
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in out], ["entry", "doc_id", "size", "own"]
                )

    return mine.mapInArrow(entries, "entry long, doc_id long, size long, own long")


def _may_link(percent: int):
    """What the sizes and own shingles of members a and b of an entry still allow."""
    most = F.least(F.col("a.size") - F.col("a.own"), F.col("b.size") - F.col("b.own"))
    return most * (100 + percent) >= percent * (F.col("a.size") + F.col("b.size"))


def _close(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose parities leave room for a link."""

    def fitted(mine, other):
        """The parity with half the slots, where the other set has only half as many."""
        half = F.size(mine) / 2
        halves = F.slice(mine, 1, half.cast("int")), F.slice(mine, half.cast("int") + 1, half.cast("int"))
        folded = F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(mine) > F.size(other), folded).otherwise(mine)

    x, y = F.col("x.parity"), F.col("y.parity")
    bits = F.zip_with(fitted(x, y), fitted(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    sets = described.where("parity is not null").select("doc_id", F.struct("n_shingles", "parity").alias("set"))
    return (
        pairs.join(sets.toDF("a", "x"), "a")
        .join(sets.toDF("b", "y"), "b")
        .where(differ * (100 + percent) <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles")))
        .select("a", "b")
        .distinct()
    )


def _verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""

    def whole(batches):
        for batch in batches:
            found = [s.view(np.int64) for _, s in _sets(batch, n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    wanted = pairs.select("a").distinct().union(pairs.select("b").distinct()).distinct().toDF("doc_id")
    if wanted.limit(MOST_SENT + 1).count() <= MOST_SENT:
        wanted = F.broadcast(wanted)  # else both sides are shuffled, with all texts
    sets = materialize(
        docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(whole, "doc_id long, shingles array<long>"),
        "sets",
    )
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(shared * (100 + percent) >= percent * (F.size("x") + F.size("y")))
        .select("a", "b")
    )


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that links of Jaccard similarity >= ``percent`` / 100 connect.

    ``docs`` needs (doc_id, text); other columns are ignored.  Words are runs of non-blanks,
    A-Z read as a-z.  A text's set holds its runs of ``n`` words, or all its words as one run
    if it has fewer.  Returns one row (doc_id, n_shingles, component_id) per input row, where
    component_id is the smallest doc_id that links reach.

    A null or empty text has an empty set and links with nothing.  Rows that repeat a doc_id
    are each placed by their own text, and groups that meet in one doc_id may merge.  Rows
    without a doc_id get a null component and link nothing.  An empty table gives an empty result.
    """
    if not 67 <= percent <= 99:
        raise ValueError("percent must lie in 67..99")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = materialize(_prefixes(docs, n, percent, _sketch(docs, n)), "prefixes")
    kept = described.where("doc_id is not null and n_shingles > 0")
    classes = kept.groupBy("key1", "key2", "n_shingles").agg(F.min("doc_id").alias("first"))
    distinct = (
        kept.where("prefix is not null")
        .join(classes.select("key1", "key2", F.col("first").alias("doc_id")), ["key1", "key2", "doc_id"], "left_semi")
        .dropDuplicates(["doc_id", "key1", "key2"])
    )
    index = materialize(_index(distinct, percent), "index")

    hubs = index.groupBy("entry").agg(F.min(F.struct("own", "doc_id", "size")).alias("hub"), F.count("*").alias("n"))
    hubs = hubs.where("n > 1").select("entry", "hub.*")
    near = (
        index.alias("a").join(hubs.alias("b"), "entry")
        .where((F.col("a.doc_id") != F.col("b.doc_id")) & _may_link(percent))
        .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))
        .distinct()
    )
    links = materialize(_verified(materialize(_close(near, described, percent), "pairs"), docs, n, percent), "links")
    label = materialize(components(links), "components")

    # Members and centre by centre, not by entry: near copies share many entries, but few centres.
    named = label.withColumnRenamed("node", "doc_id")
    members = (
        index.join(hubs.select("entry", F.col("doc_id").alias("centre")), "entry")
        .groupBy("centre", "doc_id", "size")
        .agg(F.min("own").alias("own"), F.collect_list("entry").alias("entries"))
        .join(named, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    homes = named.select(F.col("doc_id").alias("centre"), F.col("component").alias("home"))
    members = members.join(homes, "centre", "left").withColumn(
        "loose", F.col("component") != F.coalesce("home", "centre")
    )
    once = ~F.col("b.loose") | (F.col("a.doc_id") < F.col("b.doc_id"))
    rest = (
        members.where("loose").alias("a").join(members.alias("b"), "centre")
        .where(once)
        .where((F.col("a.component") != F.col("b.component")) & _may_link(percent) & F.arrays_overlap("a.entries", "b.entries"))
        .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))
        .distinct()
        .join(near, ["a", "b"], "left_anti")
    )
    more = _verified(materialize(_close(rest, described, percent), "pairs"), docs, n, percent)
    label = components(links.union(more))
    return (
        described.join(classes, ["key1", "key2", "n_shingles"], "left")
        .join(label.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("component_id"),
        )
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near copies of a folder's documents: three-word shingles, similarity 0.9."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), n=3, percent=90)
