"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept. The first four return documents; the last returns where the
tokens of the remaining documents lie in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.llm.minhash import near_duplicates
from hubscope.llm.packing import pack_documents
from hubscope.llm.quality import without_low_quality
from hubscope.llm.secrets import redact_documents
from hubscope.llm.stored import stored
from hubscope.llm.tokenize import default_tokenizer
from hubscope.llm.toxicity import labelled_texts, learn_toxicity, without_toxic


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; each row is judged by its own text."""
    return without_low_quality(docs, _labels(spark, sf_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic; each row is judged by its own text."""
    return without_toxic(docs, learn_toxicity(labelled_texts(docs, _labels(spark, sf_dir))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Texts are compared by their runs of five words. Every row counts for itself, also if its id is missing
    or stands for several texts. The keys of dropped rows are stored before the last join: Spark then knows
    their size, and moves the texts only if these keys are too many to be sent to every task.
    """
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows, id_column="row_key", shingle_words=5).select(F.col("doc_id").alias("row_key"), "component_id")
    members = stored(rows.select("row_key", "doc_id").join(groups, "row_key"), "members")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    dropped = stored(members.join(first.select("first.row_key"), "row_key", "left_anti").select("row_key"), "dropped")
    return rows.join(dropped, "row_key", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; documents without any pass unchanged.

    Every distinct text is scanned once, and a ledger notes what was found in it.
    """
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all remaining documents into sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
