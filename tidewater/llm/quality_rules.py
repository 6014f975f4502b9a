"""Clean documents line by line, then reject those that lose too much of their text.

A line is removed when it is crowded with marks, a navigation strip, says a word five times
running, or is one of the boilerplate notices below.  The document is judged by what is left of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.columns import let, words

SYMBOLS = "[#*$%&|<>]"
#: Marks that prose uses sparingly; more than one in ten characters makes a line unreadable.
MARKS = r"#*$%&|<>!?=_~^{}\[\]\\/@"
#: Notices that pages add around their content.
BOILERPLATE = (
    r"(?i)^\s*(licensed under|released under the|this work is licensed|all rights reserved|copyright (\(c\)|©|\d)"
    r"|click here|read more|sign up|log in|subscribe|share this|terms of (use|service)|privacy policy"
    r"|(this site|we) uses? cookies|accept (all )?cookies|please enable javascript)"
)
#: Least share of a document's characters, in percent, that cleaning must leave.
LEAST_LEFT = 50
MIN_WORDS = 20
MAX_REPEATED = 30
WINDOW = 8


def line_is_good(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation, repetition and boilerplate rules."""
    crowded = F.regexp_count(line, F.lit(f"[{MARKS}]")) * 10 > F.char_length(line)
    navigation = line.rlike(r"\s[|»›•·]\s+\S+\s+[|»›•·]\s")
    stutter = line.rlike(r"(?:^|\s)(\S++)(?:\s+\1){4}(?:\s|$)")
    return ~(crowded | navigation | stutter | line.rlike(BOILERPLATE))


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that the text holds at least twice."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def repeats(runs: Column) -> Column:
        same = lambda i, x: F.coalesce(F.get(runs, i)["h"] == x, F.lit(False))
        found = F.filter(runs, lambda r, i: same(i - 1, r["h"]) | same(i + 1, r["h"]))
        return let(F.array_sort(F.transform(found, lambda r: r["i"])), covered)

    def count(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(ordered, repeats))

    def joined(hashes: Column, reach: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + reach)))

    def runs(one: Column) -> Column:  # of 8 words, from runs of 2 and 4
        eight = let(joined(one, 1), lambda two: let(joined(two, 2), lambda four: joined(four, 4)))
        return F.slice(eight, 1, F.size(one) - WINDOW + 1)

    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) > WINDOW, let(let(hashed, runs), count)).otherwise(0)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Clean and judge every document: struct columns ``row`` (the input) and ``found``.

    ``found`` holds clean_text, n_words, word_chars, n_symbols, n_dup_lines (non-blank lines
    equal to an earlier one), n_repeat_words, base_failed and kept.  A document fails outright
    with fewer than ``MIN_WORDS`` words or more than ``MAX_REPEATED`` percent repeated words;
    else it is kept if its good lines hold ``LEAST_LEFT`` percent of its characters.

    ``docs`` needs only ``text``.  Null texts count as empty and fail.  Rows are judged one by
    one, so repeated rows get equal results, and the input's own columns stay inside ``row``,
    whatever their names.
    """
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    parts = docs.select(F.struct("*").alias("row")).select(
        "row", text.alias("text"), words(text).alias("tokens"), F.split(text, "\n").alias("lines")
    )
    full = F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = parts.select(
        "row",
        "text",
        F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", line_is_good), "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    enough = 100 * F.char_length("clean_text") >= LEAST_LEFT * F.char_length("text")
    return measured.select(
        "row",
        F.struct(
            "clean_text",
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & enough).alias("kept"),
        ).alias("found"),
    )


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their bad lines removed and ``n_chars``, if there, recounted."""
    changed = {"text": F.col("found.clean_text"), "n_chars": F.char_length("found.clean_text").cast("long")}
    columns = [changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns]
    return judge_documents(docs).where("found.kept").select(*columns)


def judge_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Judge a folder's documents and report each one's measures and verdict."""
    judged = judge_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return judged.select("row.doc_id", "found.*").drop("clean_text")
