"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept and returns the documents it keeps, with their columns; the last
one returns the token index.  ``run`` stores every stage's result and reads it back, so a lost executor never costs more than
the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.llm.decontamination import drop_contaminated
from basketcast.llm.jobs import tokenizer_file
from basketcast.llm.mixing import mixed_documents
from basketcast.llm.near_duplicates import drop_near_duplicates
from basketcast.llm.quality import keep_good_documents
from basketcast.llm.token_files import token_index
from basketcast.session import materialize, new_work_dir
from basketcast.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents mixed to the target weights of their sources, each as often as the mix takes it."""
    return mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix and what they hold of each document."""
    return token_index(docs, tokenizer_file(), new_work_dir(spark, "token-files"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
