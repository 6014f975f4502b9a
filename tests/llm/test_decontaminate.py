import random

import tidewater.llm.decontaminate as leaks


def test_items_are_found_despite_replaced_words(spark, monkeypatch):
    monkeypatch.setattr(leaks, "PASS_WORDS", 300)  # several passes
    rng = random.Random(4)
    words = [f"v{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([8, 20, 40, 60])))) for i in range(40)] + [(90, None), (91, "a b")]
    docs, want = [(900, None), (901, ""), (902, "a b"), (903, " ".join(rng.choices(words, k=5000)))], set()
    for i, text in items[:40]:
        body = text.upper().split()
        if len(body) >= 20:
            for k in range(6, len(body), 9):  # every ninth word is another one
                body[k] = "other"
        docs.append((i, " ".join(rng.choices(words, k=50)) + "\n" + " ".join(body) + " " + " ".join(rng.choices(words, k=50))))
        want.add((i, i))
    docs.append((902, "a b"))
    make = lambda rows, names: spark.createDataFrame(rows, names)
    got = leaks.find_leaks(make(docs, "doc_id long, text string"), make(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert all(abs(r.first_word - 50) <= 2 for r in got)
    empty = make([], "item_id int, text string")
    assert leaks.find_leaks(make(docs, "doc_id long, text string"), empty).collect() == []


def overlap(item, text):
    """Whether any placement of an item over a text has a stretch that is long and alike enough."""
    least = min(leaks.LEAST_WORDS, -(-len(item) * leaks.AGREE // 100))
    for shift in range(least - len(item), len(text) - least + 1):
        a, b = max(0, -shift), min(len(item), len(text) - shift)
        same = [item[i] == text[i + shift] for i in range(a, b)]
        for i in range(len(same)):
            agree = 0
            for j in range(i, len(same)):
                agree += same[j]
                if j - i + 1 >= least and agree * 100 >= leaks.AGREE * (j - i + 1):
                    return True
    return False


def test_nearly_all_overlaps_of_a_plain_search_are_found(spark):
    """Items with as many replaced words as may be, in any places, against all placements."""
    rng = random.Random(6)
    words = [f"v{i}" for i in range(3000)]
    items, docs, planted = [], [], set()
    for size, replaced in ((13, 2), (13, 3), (20, 4), (20, 6), (40, 12)):
        for _ in range(60):
            i = len(items)
            item = rng.choices(words, k=size)
            text = list(item)
            for k in rng.sample(range(size), replaced):
                text[k] = "other"
            items.append((i, " ".join(item)))
            docs.append((i, " ".join(rng.choices(words, k=15) + text + rng.choices(words, k=15))))
            if overlap(item, docs[-1][1].split()):
                planted.add((i, i))
    make = lambda rows, names: spark.createDataFrame(rows, names)
    found = leaks.find_leaks(make(docs, "doc_id long, text string"), make(items, "item_id int, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got <= planted and len(planted) > 290
    for start in range(0, 300, 60):  # each size by itself
        assert sum((i, i) in got for i in range(start, start + 60)) >= 0.9 * sum((i, i) in planted for i in range(start, start + 60))


def test_empty_tables_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text, 5, "x")], "doc_id long, text string, item_id int, n_words string")
    benchmark = spark.createDataFrame([(7, text, 1)], "item_id int, text string, doc_id int")
    assert [tuple(r) for r in leaks.find_leaks(docs, benchmark).collect()] == [(1, 7, 20, 20, 0)]
    assert leaks.find_leaks(docs.limit(0), benchmark).collect() == []
    assert leaks.drop_leaks(docs, benchmark).collect() == leaks.drop_leaks(docs.limit(0), benchmark).collect() == []
