"""Prepare a corpus for training: choose good documents, take out what repeats,
and pack the rest into sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder of the landed tables; all but the
last return documents again.  ``run`` applies them to the whole ``documents``
table and stores each step's result, so that a lost executor repeats one step
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import WORD_VOCABULARY, read_vocabulary
from tidemark.llm.ngram_join import similar_sets
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import fit_quality_model, score_quality
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.rules import apply_rules
from tidemark.sources.storage import fresh_path, write_and_release
from tidemark.sources.tables import read_table


def choose_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, finds good."""
    model = fit_quality_model(docs, read_table(spark, root, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the rules on repetition and boilerplate, without their boilerplate lines."""
    cleaned = apply_rules(docs).where("kept").withColumn("text", F.col("cleaned_text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of nearly equal ones, and all others."""
    return similar_sets(docs, words=5, percent=80).where("component_id is null or component_id = doc_id").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those that had nothing else go."""
    cut = remove_repeats(docs, whole_characters=True).where("n_removed = 0 or text != ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' ids in pieces, each with its place in a training sequence."""
    return pack_documents(docs, read_vocabulary(WORD_VOCABULARY), with_ids=True)


STAGES = [
    ("quality classifier", choose_good),
    ("quality rules", apply_quality_rules),
    ("n-gram join", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = write_and_release(stage(spark, docs, root), fresh_path(spark, "corpus"))
    return docs
