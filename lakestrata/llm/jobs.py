"""The corpus operators applied to the stored tables.

Each job takes ``(spark, data_dir)``, reads whole tables and returns one row per document (or
page). Long lists such as token ids appear as SHA-256 digests, so that results can be compared
without storing them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import (
    byte_bpe,
    decontamination,
    fill_in_middle,
    filter_audit,
    language_id,
    personal_data,
    quality_rules,
    repeated_spans,
    secret_scan,
    simhash,
    site_quality,
    unigram_counts,
    warc_archive,
)
from lakestrata.sources.files import read_input

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def _spans(spans: Column) -> Column:
    """Each span as ``kind:start:end``."""
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to, as digests."""
    documents = read_input(spark, data_dir, "documents")
    return byte_bpe.encode_texts(documents, read_vocabulary(), decoded=True).select(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned rules."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge_documents(documents, read_input(spark, data_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"statistics.{c}" for c in counts], "base_failed", "kept", "rule")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents)
    spans = F.col("personal_data")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS]
    return found.select(
        "doc_id", *counts,
        _digest(_spans(of(*personal_data.BASE_KINDS))).alias("base_sha256"),
        F.array_join(_spans(spans), ",").alias("spans"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(read_input(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in every document and the words they cover."""
    found = decontamination.find_test_items(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark")
    )
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    found = secret_scan.find_secrets(read_input(spark, data_dir, "documents"))
    spans = F.col("secrets")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        _digest(_spans(of(*secret_scan.BASE_KINDS))).alias("base_sha256"),
        F.array_join(_spans(spans), ",").alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document under a unigram model of the vocabulary."""
    counts = unigram_counts.count_tokens(read_input(spark, data_dir, "documents"), read_vocabulary())
    return counts.withColumnRenamed("id", "doc_id")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    cut = repeated_spans.cut_repeated_passages(read_input(spark, data_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its source; languages are a source's paths."""
    scored = site_quality.score_documents(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels"), "source", "lang"
    )
    return scored.withColumnRenamed("id", "doc_id")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report what each record holds."""
    pages = read_input(spark, data_dir, "pages")
    archives = warc_archive.write_archives(pages, warc_archive.new_archive_folder(pages))
    return warc_archive.read_archives(archives, with_payload=False).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    counts = filter_audit.failure_counts(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )
    return filter_audit.audit_orders(counts)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one in three is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text", "lang")
    languages, network = language_id.learn_languages(documents.where(~held_out))
    found = language_id.identify_languages(documents, languages, network).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_middle_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle part moved to the end, as digests, and the text got back."""
    moved = fill_in_middle.rearrange_texts(read_input(spark, data_dir, "documents"))
    return moved.select(
        F.col("id").alias("doc_id"), F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
