"""Jobs over the stored corpus tables: each takes a session and a folder of tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.llm.alignment import align_documents
from hubscope.llm.divergence import source_divergence
from hubscope.llm.language import identify_languages, learn_languages
from hubscope.llm.minhash import near_duplicates
from hubscope.llm.notices import find_notices, notice_digest
from hubscope.llm.packing import pack_documents
from hubscope.llm.pieces import encoding_digests
from hubscope.llm.quality import judge_quality
from hubscope.llm.secrets import find_secrets
from hubscope.llm.stored import new_folder
from hubscope.llm.tokenfiles import read_token_files, write_token_files
from hubscope.llm.tokenize import default_tokenizer
from hubscope.llm.toxicity import labelled_texts, learn_toxicity, score_toxicity
from hubscope.llm.vectors import near_vectors
from hubscope.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings that point the same way: links, groups and the one to keep."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, as counts and places."""
    return find_secrets(_table(spark, tables_dir, "documents"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 4096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer())


def near_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with mostly equal wording: groups and the one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as files of token sequences and list what the files hold."""
    folder = new_folder(spark, "token-files")
    parts = write_token_files(_table(spark, tables_dir, "documents"), folder, default_tokenizer())
    return read_token_files(spark, folder, parts)


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models learned from two thirds of them; the rest is held out."""
    documents = _table(spark, tables_dir, "documents")
    model = learn_languages(documents.filter(_fold(3) != 1))
    return (identify_languages(documents, model)
            .select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "doubtful"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether its quality suffices."""
    judged = judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back."""
    folder = new_folder(spark, "web-archives")
    packages = write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_archives(packages, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode it again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_digests(_table(spark, tables_dir, "documents"), model)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labels; the rest is held out."""
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").filter(_fold(4) != 2).select("doc_id", "toxic")
    model = learn_toxicity(labelled_texts(documents, labels))
    return (score_toxicity(documents, model)
            .select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted"))


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tokens of a byte-level tokenizer and of a SentencePiece model cover the same bytes of every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def licence_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document, with the places of the plain phrases."""
    return notice_digest(find_notices(_table(spark, tables_dir, "documents")))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their word use, and by which terms."""
    return source_divergence(_table(spark, tables_dir, "documents"))
