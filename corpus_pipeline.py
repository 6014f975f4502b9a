"""Turn raw documents into a training corpus, stage by stage.

Each stage takes (spark, documents, table folder) and returns the documents that go on, with
the columns of ``documents``; the last adds their places in the mixture.  ``run`` writes every
stage's result to shared storage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontaminate
from tidewater.llm.mix_sources import interleave
from tidewater.llm.personal_data import mask_personal_data, train
from tidewater.llm.quality_rules import keep_clean_documents
from tidewater.llm.similar import similar_groups
from tidewater.session import materialize


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove bad lines and the documents that lose too much by it."""
    return keep_clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Rows that share a doc_id stay or go together, and rows without one stay.
    """
    copies = similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs, train(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Interleave the sources, each weighing the square root of its text."""
    return interleave(docs)


STAGES = [
    ("quality rules", clean),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
