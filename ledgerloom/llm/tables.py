"""Reading the text tables, and the types their columns must have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import configure, join_path

#: Columns and types of each text table.
TYPES = {
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string", "n_chars": "bigint"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
}

#: Rows of one Arrow batch: with texts of a few kilobytes, a batch is a few megabytes, and a
#: batch that happens to hold only very long texts still fits a Python worker.
BATCH_ROWS = 512


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the columns and types above; others are dropped."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    df = spark.read.parquet(join_path(folder, f"{name}.parquet"))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in TYPES[name].items()])


def fold(doc_id: str = "doc_id") -> F.Column:
    """Which fifth (0 to 4) a document is in, by its id; 1 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5, F.lit(1))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept out of all training: the fifth number 0."""
    return fold(doc_id) == 0
