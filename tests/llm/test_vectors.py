"""Search, hard negatives and clustering against plain loops over all rows."""

import random

import pytest

import tidewater.llm.centroids as centroids
import tidewater.llm.nearest as nearest
from tidewater.llm.hard_negatives import hard_negatives
from tidewater.llm.sampling import first_by_hash
from tidewater.llm.vectors import whole_vectors

SCHEMA = "embedding array<double>, vec_id long, label int, part string, query int, scaled int, hash int, cluster string"


def table(spark, rows):
    """Vectors with further columns that share names with what the operators add."""
    return spark.createDataFrame([(v, i, label, "x", 1, None, 2, "y") for i, v, label in rows], SCHEMA).repartition(5)


def invented(seed, count, size=3):
    """Made-up vectors of few distinct values, so that scores tie; some rows occur twice."""
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-0.5, -0.26, 0.0, 0.25, 0.5, 0.8]) for _ in range(size)], rng.randrange(3)) for i in range(count)]
    rows += rows[:7] + [(1000 + i, rows[0][1], 1) for i in range(30)]
    return rows


ODD = [
    (None, [1.0, 1.0, 1.0], 1), (2001, None, 1), (2002, [1.0, None, 1.0], 1), (2003, [float("nan"), 1.0, 1.0], 0),
    (2004, [1.0, float("inf"), 1.0], 2), (2005, [1e300, 1.0, 1.0], 2),
]


def whole(rows, scale):
    return [(i, [int(x * scale // 1) for x in v], label) for i, v, label in rows]


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def ranked(anchor, rows):
    return sorted((-product(anchor, v), i, label) for i, v, label in rows)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 9)
    monkeypatch.setattr(nearest, "FAN", 3)
    monkeypatch.setattr(nearest, "SCORES", 20)


def test_nearest_equals_a_comparison_with_every_row(spark, small_tiles):
    rows = [*invented(1, 60), (500, [0.5], 1), (505, [], 1)]  # missing components count as zero
    vectors = whole_vectors(table(spark, rows + ODD), 64)
    got = nearest.nearest(vectors.where("vec_id % 5 = 0"), vectors, k=6).collect()
    want = []
    exact = whole(rows, 64)
    for i, v, _ in exact:
        if i % 5 == 0:
            best = [x for x in ranked(v, exact) if x[1] != i][:6]
            want += [(i, rank, other, -minus) for rank, (minus, other, _) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_few_or_no_candidates(spark):
    vectors = whole_vectors(table(spark, [(1, [1.0], 1), (2, [2.0], 1)]), 1)
    assert sorted(map(tuple, nearest.nearest(vectors, vectors).collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    nothing = whole_vectors(table(spark, ODD), 1)
    assert nearest.nearest(nothing, vectors).collect() == nearest.nearest(vectors, nothing).collect() == []


def test_products_are_exact_beyond_floating_point(spark):
    rows = [(1, [67108863.0, 3.0, 1.0], 1), (2, [67108861.0, 67108859.0, 0.0], 1), (3, [67108861.0, 67108859.0, 1.0], 1)]
    vectors = whole_vectors(table(spark, rows), 1)
    got = {(r.query_id, r.vec_id): r.score for r in nearest.nearest(vectors, vectors).collect()}
    assert got == {(i, j): int(product(v, [int(x) for x in w])) for i, v, _ in whole(rows, 1) for j, w, _ in rows if i != j}


def test_hard_negatives_equal_a_search_of_every_window(spark, small_tiles):
    for low, high in ((80, 100), (50, 95)):
        rows = invented(2, 80) + [(600 + i, [0.5, 0.5, 0.5], None) for i in range(3)]
        vectors = whole_vectors(table(spark, rows + ODD), 256, "label")
        got = hard_negatives(vectors.where("vec_id % 10 = 0"), vectors, 4, 3, low, high).collect()
        exact = [r for r in whole(rows, 256) if r[2] is not None]
        want = []
        for i, v, label in exact:
            if i % 10 == 0:
                order = ranked(v, exact)
                for minus, positive, _ in [x for x in order if x[2] == label and x[1] != i][:4]:
                    fits = [x for x in order if x[2] != label and low * -minus <= 100 * -x[0] <= high * -minus][:3]
                    want += [(i, positive, rank, x[1], -minus, -x[0]) for rank, x in enumerate(fits, 1)]
        assert want and sorted(map(tuple, got)) == sorted(want)


def test_hard_negatives_of_lone_labels_and_empty_tables(spark):
    vectors = whole_vectors(table(spark, [(1, [1.0], 1), (2, [1.0], 2)]), 1, "label")
    assert hard_negatives(vectors, vectors).collect() == []
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).collect() == []


def moved(rows, centres, rounds):
    """Assignments after some rounds, by plain loops."""
    for turn in range(rounds + 1):
        placed = [min((sum((x - c) ** 2 for x, c in zip(v, centre)), n) for n, centre in enumerate(centres)) for _, v, _ in rows]
        if turn < rounds:
            groups = [[v for (_, v, _), p in zip(rows, placed) if p[1] == n] for n in range(len(centres))]
            centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    sums = [sum(d for d, n in placed if n == k) for k in range(len(centres))]
    return [(i, n, d, sums[n], sum(sums), centres[n]) for (i, _, _), (d, n) in zip(rows, placed)]


@pytest.mark.parametrize("size", [1, 3, 4])
def test_clusters_equal_plain_rounds(spark, monkeypatch, size):
    monkeypatch.setattr(centroids, "PACK", 10)
    rows = invented(3, 90, size)
    vectors = whole_vectors(table(spark, rows + ODD + [(3000, [0.5] * (size + 1), 1), (3001, [], 1)]), 64, size=size)
    first = centroids.first_centroids(vectors, 6, "a")
    got = [(r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in centroids.cluster_vectors(vectors, first, 3).collect()]
    assert sorted(got) == sorted(moved(whole(rows, 64), [list(map(int, c)) for c in first], 3))


def test_fewer_vectors_than_centroids(spark):
    vectors = whole_vectors(table(spark, [(1, [1.0], 1), (2, [5.0], 1)]), 1, size=1)
    got = centroids.cluster_vectors(vectors, centroids.first_centroids(vectors, 16, "a"), 2).collect()
    assert sorted(r.vec_id for r in got) == [1, 2] and {r.distance for r in got} == {0}
    nothing = vectors.limit(0)
    assert centroids.cluster_vectors(nothing, centroids.first_centroids(nothing, 16, "a"), 2).collect() == []


def test_first_rows_by_hash_are_those_of_a_full_sort(spark):
    from pyspark.sql import functions as F

    rows = spark.range(5000)
    hashed = F.sha2(F.col("id").cast("string"), 256)
    want = [r.id for r in rows.orderBy(hashed).limit(9).collect()]
    assert [r.id for r in first_by_hash(rows, hashed, 9)] == want
    repeated = rows.union(rows).union(rows.where("id = 7").crossJoin(spark.range(9000).toDF("n")).select("id"))
    assert [r.id for r in first_by_hash(repeated, hashed, 9)] == want
    same = spark.range(50).select("id", F.lit("ff").alias("h"))  # all hashes alike, beyond any cut-off
    assert [r.id for r in first_by_hash(same, F.col("h"), 3, "id")] == [0, 1, 2]
