"""Typed readers for the stored billing tables.

Every table is Parquet with a fixed schema. Readers select the documented columns by name so
that column pruning reaches the scan and an unexpected extra column never leaks into a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import configure, join_path

#: Columns of each stored table, in schema order.
COLUMNS = {
    "usage_events": ["event_id", "customer_id", "meter", "quantity", "occurred_at", "received_at"],
    "ingest_requests": ["request_id", "received_at", "path", "client", "content_type", "body"],
    "price_plans": [
        "plan_id", "meter", "model", "unit_price", "tiers", "min_commit_cents", "effective_from", "created_at",
    ],
    "billing_periods": ["period", "closed_at", "created_at"],
    "crm_records": [
        "entity", "external_id", "account_customer_id", "name", "meter", "period", "quantity", "total",
        "status", "sf_id", "last_modified",
    ],
    "sync_log": ["entity", "external_id", "payload_hash", "status", "sf_id", "error", "synced_at"],
    "bulk_uploads": ["upload_id", "job_id", "entity", "external_id", "payload", "sent_at"],
    "bulk_results": ["file_id", "job_id", "entity", "result", "body", "fetched_at"],
    "stored_invoices": ["id", "customer_id", "period", "status", "total_cents", "content_hash", "created_at"],
    "stored_invoice_lines": [
        "invoice_id", "line_no", "kind", "meter", "usage_period", "description", "quantity", "unit_price", "amount_cents",
    ],
    "event_files": ["file_id", "name", "landed_at", "body"],
    "ledger_crm_records": [
        "entity", "external_id", "account_customer_id", "name", "meter", "period", "quantity", "total",
        "status", "sf_id", "last_modified",
    ],
    "ledger_sync_log": ["entity", "external_id", "payload_hash", "status", "sf_id", "error", "synced_at"],
}

#: Types that the billing logic depends on; each column is cast so that a file written with a
#: narrower or zone-less type still reads the same way.
CASTS = {
    "usage_events": {"quantity": "decimal(20,6)", "occurred_at": "timestamp", "received_at": "timestamp"},
    "ingest_requests": {"request_id": "bigint", "received_at": "timestamp"},
    "price_plans": {"plan_id": "bigint", "min_commit_cents": "bigint", "effective_from": "date",
                    "created_at": "timestamp"},
    "billing_periods": {"closed_at": "timestamp", "created_at": "timestamp"},
    "crm_records": {"last_modified": "timestamp"},
    "sync_log": {"synced_at": "timestamp"},
    "event_files": {"file_id": "bigint", "landed_at": "timestamp"},
    "ledger_crm_records": {"last_modified": "timestamp"},
    "ledger_sync_log": {"synced_at": "timestamp"},
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``folder`` (``{folder}/{name}.parquet``)."""
    configure(spark)
    df = spark.read.parquet(join_path(folder, f"{name}.parquet"))
    casts = CASTS.get(name, {})
    cols = [F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in COLUMNS[name]]
    return df.select(*cols)


class Tables:
    """Lazy access to the stored tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in COLUMNS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
