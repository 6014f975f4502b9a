import math
import random
import re
from collections import Counter

import tidewater.llm.language_model as lm
from pyspark.sql import functions as F


def test_counts_are_exact_and_pairs_help(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK", 20_000)  # several blocks and ranges
    rng = random.Random(5)
    follow = {i: rng.sample(range(200), 3) for i in range(200)}
    texts = [None, "", "Ä B\tb"]
    for _ in range(400):  # each word may be followed by three others only
        word, text = rng.randrange(200), []
        for _ in range(rng.randrange(1, 120)):
            text.append(f"W{word}")
            word = rng.choice(follow[word])
        texts.append(" ".join(text))
    rows = [(i, t, i % 7 != 2) for i, t in enumerate(texts)]
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    counts = Counter(w for _, t, learn in rows if learn for w in split(t))
    total = sum(counts.values())
    docs = spark.createDataFrame(rows, "doc_id long, text string, score boolean").repartition(3)
    got = {r.doc_id: r for r in lm.score_texts(docs, F.col("score")).collect()}
    assert len(got) == len(rows)
    for i, t, learn in rows:
        tokens, r = split(t), got[i]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (learn, len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    unseen = [r for r in got.values() if not r.learned]
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)


def test_odd_tables(spark):
    docs = spark.createDataFrame([("a", None), ("a", None), (None, 3)], "text string, doc_id int")
    got = lm.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert sorted(r.n_tokens for r in got) == [1, 2, 2] and {r.train_tokens for r in got} == {0}
    assert lm.score_texts(docs.limit(0), F.lit(True)).collect() == []
