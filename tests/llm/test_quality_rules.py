import random
import re

from tidewater.llm.quality_rules import judge_documents, keep_clean_documents


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "x", "a b c d e f g h", "é ü\x0bb\n\nb\nb\r\n", "a " * 40, "a b c d e f g h i " * 3]
    for size in (9, 30, 200, 3000):
        texts += [" ".join(rng.choices(["a", "b\n", "C|", "é", "😀#"], k=size)) for _ in range(3)]
        texts += [" ".join(f"w{rng.randrange(size * 20)}" for _ in range(size)) + " tail a b c d e f g h" * 2]
    rows = judge_documents(spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, found int"))
    for r in rows.collect():
        f = r.found
        got = (f.n_words, f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words)
        assert got == measures(texts[r.row.found]), texts[r.row.found]
        assert f.base_failed == (got[0] < 20 or 100 * got[4] > 30 * got[0])


def test_bad_lines_go_and_ruined_documents_are_rejected(spark):
    # Invented lines, made up for this test.
    prose = "\n".join(f"Line {i} tells of rivers, towns {i * 7} and the roads between them." for i in range(6))
    notice = "Licensed under the Apache License, Version 2.0."
    menu = "Home | News | Sport | Contact"
    docs = [
        (1, prose, 0),
        (2, f"{menu}\n{prose}\n{notice}", 0),
        (3, " | ".join(f"item{i}" for i in range(40)), 0),
        (4, " ".join(f"WORD{i}!!" for i in range(40)), 0),
        (5, None, None),
    ]
    kept = keep_clean_documents(spark.createDataFrame(docs, "doc_id long, text string, n_chars long"))
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {1: (prose, len(prose)), 2: (prose, len(prose))}
    assert keep_clean_documents(spark.createDataFrame([], "text string, kept int")).collect() == []
