"""The text operators applied to a folder of tables: one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (byte_bpe, chat_format, clustering, decontamination, html_text, language_id, line_dedup, mixing, quality,
                            ranked_search, simhash)
from ledgerloom.llm.byte_bpe import default_rank_file
from ledgerloom.llm.tables import read_text_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to keep: text counts, base rules and verdict for each."""
    return quality.judge_quality(read_text_table(spark, folder, "documents"), read_text_table(spark, folder, "labels"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other: fingerprint (hex) and group of each."""
    groups = simhash.near_duplicates(read_text_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def line_dedup_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that earlier ones have: doc_id, text, n_chars."""
    return line_dedup.drop_repeated_chunks(read_text_table(spark, folder, "documents").select("doc_id", "text", "n_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of the benchmark: one row per document and item."""
    return decontamination.leaks(read_text_table(spark, folder, "documents"), read_text_table(spark, folder, "benchmark"))


def byte_bpe_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token ids of every whole text and the text decoded from them, as counts and SHA-256 digests.

    ``rank_file`` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    encoded = byte_bpe.encode_documents(read_text_table(spark, folder, "documents"), rank_file or default_rank_file())
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Which language is each document in?"""
    documents = read_text_table(spark, folder, "documents")
    return language_id.predict_languages(documents, language_id.learn(documents))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and read them back: turns and learned text, as digests."""
    messages = conversations.select("conv_id", "turn", "role", chat_format.text_part("text").alias("parts"))
    chats = chat_format.format_conversations(messages).withColumn("learned", chat_format.read_learned("formatted", "loss_mask"))
    told = F.array_join(F.transform(chat_format.read_turns("formatted"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", "n_turns", F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What does the article on each web page say?"""
    return html_text.extract_text(read_text_table(spark, folder, "pages"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which 50 documents match each benchmark item best?"""
    return ranked_search.search(read_text_table(spark, folder, "documents"), read_text_table(spark, folder, "benchmark"), k=50)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 40 clusters is each embedding in, and how tight are they?"""
    clusters = clustering.cluster(read_text_table(spark, folder, "embeddings"), k=40, rounds=5)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words does a mix of all sources by weight take from each document?"""
    return mixing.taken_words(mixing.mix(read_text_table(spark, folder, "documents")))
