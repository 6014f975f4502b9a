"""Find and mask e-mail addresses, IP addresses, card and phone numbers.

Exact patterns find the regular forms.  A character tagger, trained on spans that the patterns
label, adds irregular ones, such as phone numbers without the leading plus.  Every kind needs
a digit or an ``@``, so the tagger only reads the stretches around these.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tagger import STEP, Tagger, encode

KINDS = ("email", "ip", "card", "phone")
#: At most so many texts with a digit or ``@`` are used for training, chosen by hash.
MOST_LABELLED = 3000
#: Least mean chance of the characters of a span that only the tagger finds.
SURE = 0.9
_HINT = re.compile("[0-9@]")
_HINT_CODES = np.unique(encode("0@"))
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats: none of these can match better by giving characters back.
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all regular forms, by kind and start."""
    found, done = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            done = m.end()
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _plausible(kind: int, text: str) -> bool:
    """Whether a span of the tagger can be what it is taken for."""
    n = len(_digits(text))
    return (
        re.fullmatch(r"\S+@\S+\w", text) is not None,
        text.count(".") == 3 and 4 <= n <= 12,
        13 <= n <= 19,
        8 <= n <= 15 and re.fullmatch(r"[ ().0-9+/-]+", text) is not None,
    )[kind]


def all_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, regular) for each text; the tagger's spans never overlap regular ones."""
    spans = [[(*s, True) for s in pattern_spans(t)] if _HINT.search(t) else [] for t in texts]
    hinted = [i for i, t in enumerate(texts) if _HINT.search(t)]
    for k, start, tags, sure in tagger.tag([encode(texts[i]) for i in hinted], _HINT_CODES):
        text, mine = texts[hinted[k]], spans[hinted[k]]
        kinds = np.where(tags > 0, (tags + 1) // 2, 0)  # tags 2k+1 begin and 2k+2 continue kind k
        edges = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | ((tags % 2 == 1) & (tags > 0)))
        for a, b in zip(edges, np.append(edges[1:], len(tags))):
            kind, s, e = int(kinds[a]) - 1, start + int(a), start + int(b)
            if kind >= 0 and sure[a:b].mean() >= SURE and _plausible(kind, text[s:e]):
                if not any(s < y and x < e for _, x, y, _ in mine):
                    mine.append((kind, s, e, False))
    return [sorted(s) for s in spans]


def _variants(text: str, spans: list[tuple[int, int, int]], chance: np.random.Generator) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with some of its numbers written less regularly, and where they are then."""
    out, moved, done = [], [], 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < done:
            continue
        piece, way = text[a:b], chance.integers(4)
        if kind == 3 and way < 2:
            piece = piece.lstrip("+") if way else piece.replace("+", "00", 1)
        if kind == 2 and way < 2:
            piece = " ".join(re.findall(".{1,4}", _digits(piece)))
        out += [text[done:a], piece]
        start = sum(map(len, out)) - len(piece)
        moved.append((kind, start, start + len(piece)))
        done = b
    return "".join([*out, text[done:]]), moved


def train(docs: DataFrame) -> Tagger:
    """Train a tagger on texts (``text``) labelled by the patterns.

    Of more than ``MOST_LABELLED`` texts with a digit or ``@`` only the first by hash are
    used, and of each only the stretches around these.  Without any, the tagger finds nothing.
    """

    def stretches(batches):
        for batch in batches:
            out = []
            for text in batch.column(0).to_pylist():
                out += [text[max(0, m.start() - 60) : m.end()] for m in re.finditer(r"[0-9@][^\n]{0,90}", text)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["text"])

    hinted = docs.select(F.col("text").cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    chosen = hinted.mapInArrow(stretches, "text string").distinct().orderBy(F.xxhash64("text"), "text").limit(MOST_LABELLED)
    chance, tagger = np.random.default_rng(3), Tagger(1 + 2 * len(KINDS))
    codes, tags = [], []
    for (text,) in chosen.collect():
        text, spans = _variants(text, pattern_spans(text), chance)
        code, tag = encode(text), np.zeros(len(text), np.int64)
        for kind, a, b in spans:
            tag[a], tag[a + 1 : b] = 2 * kind + 1, 2 * kind + 2
        for begin in range(0, len(text), STEP):
            part = slice(begin, begin + 2 * STEP)
            pad = (0, 2 * STEP - len(code[part]))
            codes.append(np.pad(code[part], pad)), tags.append(np.pad(tag[part], pad))
    if codes:
        tagger.fit(np.stack(codes), np.stack(tags))
    else:
        tagger.params["bias"][0] = 50
    return tagger


def _batches(batches: Iterator[pa.RecordBatch], column: int, tagger: Tagger):
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            part = batch.slice(begin, 500)
            texts = [t or "" for t in part.column(column).to_pylist()]
            yield part, texts, all_spans(texts, tagger)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    A span has kind, start, end (in characters, end exclusive) and whether it has a regular
    form; spans are in the order of ``KINDS`` and start.  Null and empty texts have none,
    repeated rows each get a row, and other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("regular", pa.bool_())]))

    def find(batches):
        for part, _, spans in _batches(batches, 1, tagger):
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "regular": r} for k, a, b, r in s] for s in spans]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        find,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "spans array<struct<kind: string, start: long, end: long, regular: boolean>>",
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The same rows with every span of ``text`` replaced by its kind, like ``[email]``.

    ``n_chars``, if there, is recounted; all other columns stay as they are.
    """
    column = docs.columns.index("text")

    def mask(batches):
        for part, texts, spans in _batches(batches, column, tagger):
            for i, found in enumerate(spans):
                pieces, done = [], 0
                for kind, a, b, _ in sorted(found, key=lambda s: s[1:]):
                    if a >= done:
                        pieces += [texts[i][done:a], f"[{KINDS[kind]}]"]
                    done = max(done, b)
                texts[i] = "".join([*pieces, texts[i][done:]])
            known = part.column(column).is_valid().to_pylist()
            fresh = {"text": pa.array([t if k else None for t, k in zip(texts, known)], part.schema.field(column).type)}
            if "n_chars" in part.schema.names:
                fresh["n_chars"] = pa.array(list(map(len, texts)), part.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays([fresh.get(n, c) for n, c in zip(part.schema.names, part.columns)], part.schema.names)

    return docs.mapInArrow(mask, docs.schema)


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in a folder's documents: counts and places of regular and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_personal_data(docs, train(docs)).withColumn("regular", F.filter("spans", lambda s: s["regular"]))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("regular", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written("regular"), 256).alias("base_sha256"), written("spans").alias("spans"))
