"""From raw documents to token IDs for language-model training.

``STAGES`` are functions of (session, documents, folder of the raw tables).
Each gets what the stage before it kept; all but the last return documents with
their columns as they came.  ``run`` writes each stage's result to the session's
shared folder and reads it from there, so a lost executor costs at most one
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sailleague.llm.batches import read_table
from sailleague.llm.bpe import encode_documents
from sailleague.llm.decontamination import drop_contaminated
from sailleague.llm.near_duplicates import drop_near_duplicates
from sailleague.llm.packed import write_table
from sailleague.llm.quality import drop_low_quality
from sailleague.llm.toxicity import drop_toxic


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not predicted toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not predicted to be of low quality."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: four fifths of their runs of five words are the same."""
    return drop_near_duplicates(docs, width=5, similar=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passages of benchmark items, or hardly any."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token IDs of each document."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", keep_civil),
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
