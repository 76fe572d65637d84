"""From raw documents to training tokens: filter, deduplicate, decontaminate, mask, encode.

``STAGES`` lists the steps. Each takes ``(spark, docs, data_dir)`` and returns a DataFrame; all
but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.config import checkpoint_root, run_id
from lakestrata.llm import byte_bpe, decontamination, personal_data, quality_rules, simhash
from lakestrata.llm.jobs import read_vocabulary
from lakestrata.sources.files import read_input


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality_rules.judge_documents(docs, read_input(spark, data_dir, "labels"))
    # the verdict is the last column added
    return judged.where(F.col(judged.columns[-1])).drop(*judged.columns[len(docs.columns) :])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.without_test_items(docs, read_input(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = personal_data.find_personal_data(docs)
    spans = found.columns[-1]
    return found.withColumn("text", personal_data.masked(F.col("text"), F.col(spans))).drop(spans)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return byte_bpe.encode_texts(docs, read_vocabulary(), decoded=True).select(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.decode("decoded", "UTF-8").alias("text"),
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_test_items),
    ("personal data", mask_personal_data),
    ("byte-level tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is stored before the next reads it."""
    folder = f"{checkpoint_root(spark)}/corpus-{run_id()}"
    docs = read_input(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
