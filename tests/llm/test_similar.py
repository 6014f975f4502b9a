import random
import re

from tidewater.llm.similar import similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(rows, n, percent):
    sets = {}
    for doc, text in rows:
        words = WORD.findall(lowered(text))
        sets[doc] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {doc: doc for doc in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {doc: (len(sets[doc]), root(doc)) for doc in ids}


def invented_texts(seed, copies):
    """Made-up texts: families of copies with a few changed words, chains, short and empty ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = ["", None, "  \n", "One", "one", "one two", "ONE two", "one two three", "é É"]
    for length in (9, 12, 40, 120):
        base = rng.choices(vocabulary, k=length)
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        for _ in range(10):  # a chain: each text drifts a little from the one before
            base = base[1:] + [rng.choice(vocabulary)]
            texts.append("\t".join(base))
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def check(spark, rows, n, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r[0]: (r[1], r[2]) for r in similar_groups(docs, n, percent).collect()}
    assert got == brute_force(rows, n, percent)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    check(spark, invented_texts(1, 40), 3, 90)
    check(spark, invented_texts(2, 25), 5, 80)


def test_odd_rows(spark):
    schema = "text string, doc_id long, component string, size int"
    rows = [("a b c d", 3, "x", 1), ("a b c d", 3, None, 1), ("a b c d", None, "x", 1), (None, 4, None, None), ("A b c d", 1, "", 2)]
    got = sorted(map(tuple, similar_groups(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(1, 1, 1), (3, 1, 1), (3, 1, 1), (4, 0, 4), (None, 1, None)]
    assert similar_groups(spark.createDataFrame([], schema)).collect() == []
