import os
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm.personal_data import KINDS, all_spans, find_personal_data, mask_personal_data, pattern_spans, train
from tidewater.llm.tagger import Tagger, encode


def plain(text):
    """The same patterns, written as plain as possible."""
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            out.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d[-1::-2]) + sum(x * 2 - 9 * (x > 4) for x in d[-2::-2])
        if 16 <= len(d) <= 19 and total % 10 == 0:
            out.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((3, *m.span()))
    return out


@settings(max_examples=1500, deadline=None)
@given(st.text("aB0019.@@+-( )\né", max_size=60) | st.text("0123456789 -", min_size=16, max_size=24))
def test_patterns_equal_plain_ones(text):
    assert pattern_spans(text) == plain(text)


def test_gradients():
    tagger, chance = Tagger(5), np.random.default_rng(1)
    tagger.params = {k: v.astype(np.float64) for k, v in tagger.params.items()}
    codes, tags = chance.integers(0, 9, (3, 7)), chance.integers(0, 5, (3, 7))

    def loss():
        scores, move, total = tagger.scores(codes), tagger.params["move"], 0
        for s, y in zip(scores, tags):
            paths = s[0]
            for t in range(1, 7):
                paths = np.log(np.exp(paths[:, None] + move).sum(0)) + s[t]
            own = s[np.arange(7), y].sum() + move[y[:-1], y[1:]].sum()
            total += np.log(np.exp(paths).sum()) - own
        return total / 3

    for name, gradient in tagger._gradients(codes, tags).items():
        place = tuple(chance.integers(0, n) for n in gradient.shape)
        values, steps = tagger.params[name], []
        for move in (1e-2, -2e-2):
            values[place] += move
            steps.append(loss())
        values[place] += 1e-2
        assert abs((steps[0] - steps[1]) / 2e-2 - gradient[place]) < 2e-3, name


def test_tagger_adds_irregular_numbers_and_masks(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tagger, rng = train(docs), random.Random(2)
    # Invented phone numbers, made up for this test.
    texts = [f"thion eran ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} onth ereth" for _ in range(50)]
    texts = [t.replace("(", "1 (") for t in texts]
    assert sum(any(KINDS[k] == "phone" for k, *_ in s) for s in all_spans(texts, tagger)) >= 25
    clean = ["The version 4.0 of 2024 has 1250 pages.", "Room 12, floor 3.", "no digits"] * 10
    assert not any(all_spans(clean, tagger))

    rows = [("a bc@de.fr or 10.0.0.1", 1, 5, "x"), (None, 2, None, None), ("", None, 0, "y")]
    odd = spark.createDataFrame(rows, "text string, doc_id long, n_chars int, spans string")
    masked = sorted(map(tuple, mask_personal_data(odd, tagger).collect()), key=str)
    assert masked == sorted([("a [email] or [ip]", 1, 17, "x"), (None, 2, 0, None), ("", None, 0, "y")], key=str)
    assert sorted(len(r.spans) for r in find_personal_data(odd, tagger).collect()) == [0, 0, 2]
    assert find_personal_data(odd.limit(0), train(odd.limit(0))).collect() == []
    assert encode("a😀").tolist() == [2, 5]


def test_memory_does_not_grow_with_the_longest_text_times_all_texts():
    import tracemalloc

    texts = [encode("12 34 " * 170_000)] + [encode("call 555 12") for _ in range(300)]
    tracemalloc.start()
    found = Tagger(9).tag(texts, np.array([1]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {i for i, *_ in found} == set(range(301)) and sum(len(tags) for i, _, tags, _ in found if i == 0) == 1_020_000
    assert peak < 600e6
