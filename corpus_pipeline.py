"""From raw documents to token ids: quality rules, removal of repeated passages, near-duplicate
removal, benchmark decontamination, and byte-level BPE encoding.

Each stage takes (spark, docs, folder) and works on all that the stage before kept; ``folder``
holds the tables of labels and benchmark items. ``run`` writes each stage's result as Parquet
under the shared checkpoint folder and reads it back for the next one, so a lost executor costs
no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import byte_bpe, decontamination, line_dedup, quality, simhash
from ledgerloom.llm.tables import read_text_table
from ledgerloom.session import materialize, run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs, read_text_table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return line_dedup.drop_repeated_chunks(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_text_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, ids, and the text decoded from them again as UTF-8 bytes."""
    return byte_bpe.encode_documents(docs, byte_bpe.default_rank_file())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_passages),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("byte-level BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_text_table(spark, folder, "documents")
    output = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), output, f"stage-{number}")
    return docs
