"""ledgerloom: usage metering and billing as Spark jobs.

Raw usage events go in; hourly and daily rollups, priced invoice lines, content-hashed invoices,
late-usage adjustments, re-rating and replay checks, and CRM sync and reconciliation come out.
Every operator is a function from DataFrames to DataFrames; the jobs in ``ledgerloom.plans`` and
``ledgerloom.streaming`` compose them and write results as Parquet tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "queries"]
