"""Continuous ingest of raw HTTP deliveries with deduplication that never expires.

Requests are read as a file stream and judged row by row. The ids seen so far are keyed state, which the
state store keeps on the executors' disks (RocksDB) and saves under the query's checkpoint. It starts with
the ids of the log, read as a second stream, so a micro-batch reads no stored ids again: its cost follows
its own size. There is no watermark; nothing is dropped for lateness and no id is forgotten.

For each id the state holds the first delivery, by batch, arrival, request and position. An event is new if
its id's first delivery belongs to the running batch. A micro-batch that runs again after a stop starts from
the same state, finds the same events and replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import ingest
from ledgerloom.plans.event_log import EVENT_SCHEMA
from ledgerloom.session import join_path, subfolders
from ledgerloom.sources.tables import CASTS, COLUMNS

REQUEST_SCHEMA = ("request_id bigint, received_at timestamp, path string, client string, "
                  "content_type string, body string")
_FIRST = ("struct<seen:timestamp,received_at:timestamp,request_id:bigint,position:int,customer_id:string,meter:string,"
          "quantity:decimal(20,6),occurred_at:timestamp>")
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # a commit saves what changed, not the whole state
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def request_stream(spark: SparkSession, folder: str, file_glob: str, files_per_batch: int = 1) -> DataFrame:
    raw = (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
           .option("pathGlobFilter", file_glob).parquet(folder))
    casts = CASTS["ingest_requests"]
    return raw.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in COLUMNS["ingest_requests"]])


def id_stream(spark: SparkSession, folder: str, file_glob: str) -> DataFrame:
    """The event ids of stored log files as a stream, all that are there with the first batch."""
    return spark.readStream.schema("event_id string").option("pathGlobFilter", file_glob).parquet(folder)


def new_event_stream(requests: DataFrame, stored_ids: DataFrame | None) -> DataFrame:
    """Per micro-batch the events to store: first deliveries of ids that neither ``stored_ids`` (a stream)
    nor an earlier batch had."""
    now = F.current_timestamp()  # one instant for the whole micro-batch, the same when it runs again
    delivered = ingest.accepted_row_by_row(requests).select(
        "event_id", F.struct(now.alias("seen"), "received_at", "request_id", "position", "customer_id", "meter", "quantity", "occurred_at").cast(_FIRST).alias("first"))
    if stored_ids is not None:
        nothing = [F.lit(None)] * 7
        before = F.struct(F.timestamp_seconds(F.lit(0)), *nothing).cast(_FIRST)
        delivered = delivered.union(stored_ids.select("event_id", before.alias("first")))
    first = delivered.groupBy("event_id").agg(F.min("first").alias("first"))
    return first.where(F.col("first.seen") == now).select(
        "event_id", *[f"first.{c}" for c in ("customer_id", "meter", "quantity", "occurred_at", "received_at", "request_id")])


def start_ingest(requests: DataFrame, stored_ids: DataFrame | None, store: Callable[[DataFrame, int], None], checkpoint: str):
    """Start the stream; ``store`` takes each micro-batch's new events and its number, and must replace
    what it stored under that number before. Returns the query handle (``availableNow`` trigger: drain
    what is there, then stop)."""
    for name, value in STATE_CONF.items():
        requests.sparkSession.conf.set(name, value)
    return (new_event_stream(requests, stored_ids).writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def appended(spark: SparkSession, path: str) -> DataFrame:
    """Everything that :func:`stream_ingest` stored under ``path`` so far."""
    folders = subfolders(spark, path)
    return spark.read.schema(EVENT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], EVENT_SCHEMA)


def stream_ingest(spark: SparkSession, folder: str, file_glob: str, stored_ids: DataFrame | None, appended_path: str,
                  checkpoint: str, files_per_batch: int = 1):
    """Ingest the request files of ``folder`` and append their new events under ``appended_path``."""
    def store(events: DataFrame, batch_id: int) -> None:
        events.write.mode("overwrite").parquet(join_path(appended_path, f"batch-{batch_id:012d}"))

    return start_ingest(request_stream(spark, folder, file_glob, files_per_batch), stored_ids, store, checkpoint)
