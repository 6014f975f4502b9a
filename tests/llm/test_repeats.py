import random

import tidewater.llm.repeats as repeats


def test_shared_passages_are_found_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 50_000)
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdeéü", k=rng.randrange(2, 9))) for _ in range(n))
    shared = [prose(60) for _ in range(40)]
    rows, where = [], {}
    for i in range(400):
        text, k = prose(rng.randrange(5, 300)), i // 3
        if k < len(shared):
            text += " \n"
            where[i] = (len(text), len(text) + len(shared[k]))
            text += (shared[k].upper() if i % 3 == 2 else shared[k]) + "\n" + prose(30)
        rows.append((i, text.replace("É", "é").replace("Ü", "ü"), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, "short", "x"), (903, "short", "x")]
    got = {r.doc_id: r for r in repeats.find_repeats(spark.createDataFrame(rows, "doc_id int, text string, passages string")).collect()}
    assert got.keys() == where.keys()
    for i, (start, end) in where.items():
        assert len(got[i].passages) == 1 and got[i].passages[0].documents in (2, 3)
        assert start <= got[i].passages[0].start < got[i].passages[0].end <= end + 40
    assert repeats.find_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_short_runs_that_recur_in_different_documents_are_no_passage(spark):
    # Made-up words.  Each document has its own order of phrases that all others use too.
    rng = random.Random(3)
    phrases = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(6)) for _ in range(2000)]
    rows = [(i, " ".join(rng.sample(phrases, 100))) for i in range(60)]
    assert repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect() == []


def test_only_the_first_copy_of_a_passage_stays(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 20_000)
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdeéü", k=rng.randrange(3, 9))) for _ in range(n))
    shared = [prose(80) for _ in range(30)]
    rows = [(f"d{i:03}", f"{prose(40)}\n{shared[i % 30]}\n{prose(40)}", i) for i in range(300)]
    rows += [("e1", rows[7][1], -1), ("e2", None, -2), ("e3", "", -3), (None, "few words", -4), ("e4", "few words", -5)]
    own = prose(60)
    rows.append(("e5", f"{own}\n{prose(30)}\n{own}", -6))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id string, text string, block int").repartition(5)
    got = {r.block: r for r in repeats.drop_repeats(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, i in rows:
        left = got[i].text
        assert got[i].doc_id == doc_id
        if i >= 30:
            before, passage, after = text.split("\n")
            assert len(left.split()) < 80 + 40 and shared[i % 30][200:300] not in left
            assert left.startswith(before[:100]) and left.endswith(after[-100:])
        elif i == -1:
            assert left == ""
        elif i == -6:
            assert left.count(own[150:200]) == 1 and left.startswith(own)
        else:
            assert left == text
    for r in repeats.find_repeats(docs).collect():
        assert all((p.copied == 0) == (r.doc_id < "d030") for p in r.passages)


def test_texts_too_short_for_a_passage_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "short"), (2, "short")], "doc_id long, text string")
    assert repeats.find_repeats(docs).collect() == []
    assert sorted(repeats.drop_repeats(docs).collect()) == [(1, "short"), (2, "short")]


def test_passages_of_the_least_length_are_found(spark):
    """Recall at the stated length, and of shorter and longer passages, among texts of random words."""
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))
    for length, recall in ((repeats.LEAST_WORDS, 0.9), (40, 0.97)):
        shared = [prose(length) for _ in range(400)]
        rows = [(i, f"{prose(40)} {shared[i // 2]} {prose(40)}") for i in range(800)] + [(1000 + i, prose(120)) for i in range(100)]
        got = {r.doc_id for r in repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert max(got) < 1000 and len(got) >= recall * 800
