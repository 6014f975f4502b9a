import random
from collections import Counter

import tidewater.llm.mix_sources as mixing
from tidewater.llm.mix_sources import interleave, mix_sources, schedule


def test_every_source_stays_within_a_block_of_its_target():
    rng = random.Random(1)
    cases = [{f"s{i}": rng.random() ** 3 + 1e-4 for i in range(rng.randrange(1, 30))} for _ in range(30)]
    # One large source and many small ones, and one far below a thousandth of the whole.
    cases += [{"large": 10**0.5} | {f"s{i}": 1.0 for i in range(20)}, {"large": 1.0, "tiny": 1e-4}]
    for weights in cases:
        total = sum(weights.values())
        slots = schedule({s: int(20_000 * w / total) + 1 for s, w in weights.items()}, weights)
        owner = {slot: s for s, taken in slots.items() for slot in taken}
        assert sorted(owner) == list(range(len(owner))) and len(owner) > 5000
        taken = Counter()
        for slot in range(len(owner)):
            taken[owner[slot]] += 1
            assert all(abs(taken[s] - w / total * (slot + 1)) < 1 + 1e-6 for s, w in weights.items())


def test_slots_are_found_across_parts_of_the_schedule(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART", 7)
    rows = [(i, "x" * 100, "abc"[min(i % 10, 2)]) for i in range(1000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"a": 3, "b": 1, "c": 2}, block=100).collect()
    assert sorted(r.found.slot for r in got) == list(range(1000))
    taken = Counter(r.row.source for r in got if r.found.slot < 180)
    assert taken == {"a": 90, "b": 30, "c": 60}


def test_all_documents_are_placed_by_weight(spark):
    rows = [(i, "x" * 50, "big" if i % 3 else "small") for i in range(6000)] + [(7000, None, None), (7000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("slot", docs_clash())
    got = mix_sources(docs, {"big": 1, "small": 1}, block=1000).collect()
    assert Counter(r.row.doc_id for r in got) == Counter(r[0] for r in rows)
    # "small" has 2000 documents, 100 blocks: they last for about 200 slots of equal shares.
    taken = Counter(r.row.source for r in got if r.found.slot < 150)
    assert abs(taken["big"] - taken["small"]) <= 20 * 2
    assert max(r.found.slot for r in got) <= 302
    mixed = interleave(docs).collect()
    assert len(mixed) == len(rows) and [r.mix_slot for r in mixed] == sorted(r.mix_slot for r in mixed)
    assert mix_sources(docs.limit(0)).collect() == []


def docs_clash():
    from pyspark.sql import functions as F

    return F.lit("a column of the input that shares a result's name")
