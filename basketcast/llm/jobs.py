"""Named jobs over a folder of tables: each reads its tables, calls one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.decontamination import find_passages
from basketcast.llm.fill_in_middle import fill_in_middle_digests
from basketcast.llm.main_text import LABELLED_PAGES, extract_texts
from basketcast.llm.mixing import mix_summary
from basketcast.llm.near_duplicates import near_duplicates
from basketcast.llm.nearest_neighbours import nearest_neighbours
from basketcast.llm.personal_data import personal_data_report
from basketcast.llm.quality import judge_documents
from basketcast.llm.repeated_passages import repeat_report
from basketcast.llm.token_files import token_index
from basketcast.llm.url_rules import judge_addresses
from basketcast.llm.warc_files import archive_pages
from basketcast.session import new_work_dir
from basketcast.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every document as token ids and describe what the files hold."""
    docs = read_table(spark, data_dir, "documents")
    return token_index(docs, tokenizer_file(), out_dir or new_work_dir(spark, "token-files"))


def page_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every page in web archives and describe what the archives hold."""
    return archive_pages(read_table(spark, data_dir, "pages"), out_dir or new_work_dir(spark, "archives"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents of all sources to their target weights."""
    return mix_summary(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the personal data of every document."""
    return personal_data_report(read_table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that are near duplicates of each other by their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=4)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and decide whether it is good enough."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all benchmark passages in all documents."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def _with_document(pages: DataFrame) -> DataFrame:
    """Pages with the id of the document that was made from them: the last number in the path of their url."""
    number = F.regexp_extract(F.regexp_replace("url", "[?#].*$", ""), r"/([0-9]+)(?:\.[a-z]+|/)?$", 1)
    return pages.withColumn("doc_id", number.try_cast("long")).where("doc_id is not null")


def page_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every page; addresses of labelled documents teach which ones are unwanted."""
    pages, labels = read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "labels")
    labelled = _with_document(pages.select("url")).join(labels, "doc_id").select(
        "url", F.expr("coalesce(quality = 0, false) or coalesce(toxic = 1, false)").alias("unwanted"))
    return judge_addresses(pages, labelled)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page; pages whose document is known teach what tags surround the text."""
    pages, docs = read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents")
    known = _with_document(pages.select("page_id", "url")).orderBy(F.xxhash64("page_id")).limit(LABELLED_PAGES)
    labelled = pages.select("page_id", "html").join(known, "page_id").join(docs.select("doc_id", "text"), "doc_id")
    return extract_texts(pages, labelled)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take out of every document what documents of smaller id have already said."""
    return repeat_report(read_table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector among all vectors."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn every document into a text that trains a model to fill in its middle."""
    return fill_in_middle_digests(read_table(spark, data_dir, "documents"))
