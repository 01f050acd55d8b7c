"""Runnable corpus jobs: each takes a session and the folder holding the
parquet tables ``documents``, ``pages``, ``embeddings`` and ``labels``, and
returns the job's whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqmark.llm.infilling import fill_in_middle, restored_text
from seqmark.llm.language import fit_languages, predict_languages
from seqmark.llm.main_text import extract_main_text
from seqmark.llm.mixing import mix_sources
from seqmark.llm.near_texts import near_duplicates
from seqmark.llm.near_vectors import near_vectors
from seqmark.llm.packing import pack_documents
from seqmark.llm.personal_data import find_personal_data, fit_spans
from seqmark.llm.quality import fit_quality, judge_quality
from seqmark.llm.text import word_count
from seqmark.llm.token_counts import count_tokens
from seqmark.llm.url_rules import judge_urls
from seqmark.llm.warc import read_archives, write_archives
from seqmark.session import job_folder
from seqmark.sources.tables import table_path

# Hosts and path prefixes to keep or leave out when pages are crawled.
CRAWL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
               ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 words."""
    return pack_documents(_table(spark, data_dir, "documents", "doc_id", "source", "text"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    judged = judge_urls(spark, _table(spark, data_dir, "pages", "page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, against its source's target."""
    sizes = (_table(spark, data_dir, "documents", "doc_id", "source", "text")
             .select("doc_id", "source", word_count(F.col("text")).alias("words")))
    return (mix_sources(spark, sizes, F.col("words"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents, by a
    hash of the id, is held out: nothing is learned from them."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    samples = fit_languages(docs.filter(~F.col("held_out")))
    return predict_languages(docs, samples).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document's text, and whether it is kept."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    labels = _table(spark, data_dir, "labels", "doc_id", "quality")
    return judge_quality(docs, fit_quality(docs, labels))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document's text."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return find_personal_data(docs, fit_spans(docs))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives below the session's checkpoint
    folder, and the records read back from there."""
    folder = job_folder(spark, "warc")
    write_archives(_table(spark, data_dir, "pages", "page_id", "url", "html"), folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages", "page_id", "url", "html"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their 3-word shingles."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return near_duplicates(spark, docs, width=3, percent=85)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return near_vectors(spark, _table(spark, data_dir, "embeddings", "vec_id", "embedding"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, by the byte-level BPE vocabulary in the folder
    that the environment variable TOKENIZER_DIR names, and whether they exceed
    1,024."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(_table(spark, data_dir, "documents", "doc_id", "text"), vocabulary)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut at two line ends, its middle moved to the end: form,
    sizes, and hashes of the result and of the text restored from it."""
    cut = fill_in_middle(_table(spark, data_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
