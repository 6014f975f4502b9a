"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair occurred
given the first word, how often the word occurred, and a uniform share.  The mixture weights
depend on how often the first word occurred.  They are learned by expectation-maximisation on
part of the training texts, held against the counts of the other part.  Final estimates count
all training texts.

Every text's counts are exact and cover the whole corpus.  Texts are spread over blocks of a
few megabytes, which ``tally`` tells how often each of their words and pairs occurs anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tally import count_keys, read_answers
from tidewater.llm.words import mix, word_hashes
from tidewater.session import materialize

#: Bytes of text in a block.
BLOCK = 6 << 20
#: One in so many training texts is held out to learn the mixture weights.
HELD = 10
#: The token after the last word of each text, which also stands before the first.
END = np.uint64(0x0123456789ABCDEF)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens, the pair that each one ends, and where each text starts."""
    words, first = word_hashes(texts)
    tokens = np.insert(words, first[1:], END)
    pairs = mix(np.concatenate([[END], tokens[:-1]]) * np.uint64(3) + mix(tokens))
    return tokens, pairs, first + np.arange(len(first))


def _kinds(table: pa.Table) -> list[tuple[np.ndarray, list[np.ndarray]]]:
    """Words and pairs, each with whether it counts as learned and as held out."""
    tokens, pairs, at = _tokens(table["text"])
    flags = [np.repeat(table[flag].to_numpy(), np.diff(at)) for flag in ("learned", "held")]
    return [(tokens, flags), (pairs, flags)]


def _counts(answers: pa.Table, tokens: np.ndarray, pairs: np.ndarray, at: np.ndarray, less_held: bool):
    """For each token: how often it, its pair and the token before it occurred in training."""
    word, pair = (
        first - second if less_held else first
        for first, second in (read_answers(answers, kind, keys) for kind, keys in enumerate((tokens, pairs)))
    )
    before = np.concatenate([[0], word[:-1]])
    before[at[:-1]] = word[at[1:] - 1]  # every text begins after the end of one
    return word, pair, before


def _band(before: np.ndarray) -> np.ndarray:
    """The bucket of a context, by the power of two of its frequency; 0 if it never occurred."""
    return np.where(before > 0, np.log2(np.maximum(before, 1)).astype(np.int64) + 1, 0)


def _learn_weights(rows: list, uniform: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per bucket from held-out counts, by EM."""
    weights = np.tile([0.4, 0.4, 0.2], (64, 1))
    if not rows:
        return weights
    band, pair, word, n = (np.array(c, float) for c in zip(*rows))
    band = band.astype(int)
    odds = np.stack([np.where(pair > -99, 2.0 ** (pair / 4), 0), np.where(word > -999, 2.0 ** (word / 4), 0), np.full(len(n), uniform)], 1)
    for _ in range(rounds):
        share = weights[band] * odds
        share *= (n / share.sum(1))[:, None]
        for k in range(3):
            # One count of each kind in every bucket keeps all weights above zero.
            weights[:, k] = np.bincount(band, share[:, k], 64) + 1
        weights /= weights.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Learn from the rows where ``learn`` holds and score all rows.

    ``docs`` needs (doc_id, text); other columns may serve ``learn`` and are dropped.  Returns
    per row doc_id, learned, n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram) and score (this model), both the log10
    probability of the whole text.

    A null or empty text is the end token alone.  A null ``learn`` counts as false, repeated
    rows count and are scored as often as they occur, and without training texts only the
    uniform share is left.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learned"),
    )
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = 1 + size // BLOCK
    few = 1 + blocks // HELD
    chance = F.xxhash64("text", "doc_id", F.lit(1))
    held = F.col("learned") & (F.pmod(chance, F.lit(HELD)) == 0)
    place = F.xxhash64("doc_id", "text")
    rows = rows.withColumn("held", held).withColumn(
        "block", F.when(F.col("held"), F.pmod(place, F.lit(few))).otherwise(few + F.pmod(place, F.lit(blocks)))
    )
    answers = materialize(count_keys(rows, _kinds, blocks), "counts")
    sums = answers.where("kind = 0").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("first", "firsts", "second", "seconds"))).first()
    total, words, held_total, held_only = sums
    answers = answers.select("block", "kind", "part", "counts")

    def tune(texts: pa.Table, counts: pa.Table) -> pa.Table:
        tokens, pairs, at = _tokens(texts["text"])
        word, pair, before = _counts(counts, tokens, pairs, at, True)
        with np.errstate(divide="ignore", invalid="ignore"):
            two = np.where(pair > 0, np.round(4 * np.log2(pair / before)), -99)
            one = np.where(word > 0, np.round(4 * np.log2(word / max(1, total - held_total))), -999)
        found, n = np.unique(np.stack([_band(before), two, one], 1).astype(np.int64), axis=0, return_counts=True)
        return pa.Table.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(found[:, 2]), pa.array(n)], ["band", "two", "one", "n"])

    sample = rows.where("held").groupBy("block").cogroup(answers.where(F.col("block") < few).groupBy("block"))
    seen = sample.applyInArrow(tune, "band long, two long, one long, n long")
    seen = seen.groupBy("band", "two", "one").agg(F.sum("n").alias("n"))
    # Rounded logarithms of counts: a few thousand combinations, whatever the size of the corpus.
    weights = _learn_weights([tuple(r) for r in seen.collect()], 1 / (words - held_only + 1))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        tokens, pairs, at = _tokens(texts["text"])
        word, pair, before = _counts(counts, tokens, pairs, at, False)
        mixed = weights[_band(before)]
        chance = mixed[:, 0] * pair / np.maximum(before, 1) + mixed[:, 1] * word / max(1, total) + mixed[:, 2] / (words + 1)
        per_text = lambda x: pa.array(np.add.reduceat(x, at[:-1]))
        return pa.Table.from_arrays(
            [
                texts["doc_id"], texts["learned"], pa.array(np.diff(at)), per_text((word > 0).astype(np.int64)),
                pa.array(np.full(len(texts), total, np.int64)),
                per_text(np.log10((word + 1) / (total + words + 1))), per_text(np.log10(chance)),
            ],
            ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, result)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score a folder's documents with a model of six sevenths of them, chosen by id."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    scored = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), learn)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")
