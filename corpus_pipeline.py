"""Prepare a document table for language-model training.

Five stages, each over everything its predecessor kept: drop texts that are in
no language, keep one of each group of near duplicates, redact personal data,
mix the sources to their target weights, pack what results into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqmark.llm.language import UNDETERMINED, fit_languages, predict_languages
from seqmark.llm.mixing import mix_sources, repeat_documents
from seqmark.llm.near_texts import near_duplicates
from seqmark.llm.packing import pack_documents
from seqmark.llm.personal_data import fit_spans, redact
from seqmark.llm.text import word_count
from seqmark.session import job_folder
from seqmark.sources.tables import table_path


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in some language; null texts and texts without a
    letter go."""
    judged = predict_languages(docs, fit_languages(docs))
    return judged.filter(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its 5-word
    shingles: the one with the smallest id. Of rows with equal id and text one
    stays. Different texts under one id stay or go together; rows without an id
    are in no group."""
    kept = near_duplicates(spark, docs).filter("kept").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").select(*docs.columns)  # already dealt by id
    return (named.dropDuplicates(["doc_id", "text"])
            .union(docs.filter("doc_id is null").dropDuplicates(["doc_id", "text"])))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return redact(docs, fit_spans(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as its source's target weight asks for."""
    return repeat_documents(mix_sources(spark, docs, word_count(F.col("text")))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: one row per document piece with its place."""
    return pack_documents(docs)


STAGES = [
    ("language", in_a_language),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``. Each result is written below the
    session's checkpoint folder, so a later stage never repeats an earlier one."""
    folder, docs = job_folder(spark, "corpus"), spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
